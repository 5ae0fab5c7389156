"""Token-id matrices for training: packed rows of fixed width with their segment bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelguard.llm.packing import END_OF_TEXT, SEQUENCE_TOKENS, plan_bins
from panelguard.llm.tables import read
from panelguard.llm.tokens import encoder, tokenizer_definition

SCHEMA = "ids binary, lengths array<int>, resets array<int>, doc_ids array<bigint>, starts array<bigint>"


def _matrix(ids: np.ndarray, offsets: np.ndarray, doc_ids: list, width: int) -> pa.RecordBatch:
    """Pack the documents ids[offsets[r]:offsets[r + 1]] into rows of ``width`` ids, padded with zeros."""
    bounds = [(r, a, min(a + width, high)) for r, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())) for a in range(low, high, width)]
    by_length: dict[int, list[tuple[int, int, int]]] = {}
    for piece in bounds:
        by_length.setdefault(piece[2] - piece[1], []).append(piece)
    rows: dict[int, list[tuple[int, tuple[int, int, int]]]] = {}
    for length, rank, items, first, offset in plan_bins({n: len(p) for n, p in by_length.items()}, width):
        for k in range(items):
            rows.setdefault(first + k, []).append((offset, by_length[length][rank + k]))
    matrix = np.zeros((len(rows), width), "<u4")
    for row, segments in rows.items():
        segments.sort()
        for offset, (_, a, b) in segments:
            matrix[row, offset : offset + b - a] = ids[a:b]
    segments = [rows[row] for row in range(len(rows))]
    return pa.RecordBatch.from_arrays(
        [pa.array([row.tobytes() for row in matrix], pa.binary()),
         pa.array([[0, *(o + b - a for o, (_, a, b) in s)] for s in segments], pa.list_(pa.int32())),
         pa.array([[o for o, _ in s] for s in segments], pa.list_(pa.int32())),
         pa.array([[doc_ids[r] for _, (r, _, _) in s] for s in segments], pa.list_(pa.int64())),
         pa.array([[a - int(offsets[r]) for _, (r, a, _) in s] for s in segments], pa.list_(pa.int64()))],
        ["ids", "lengths", "resets", "doc_ids", "starts"])


def token_matrices(docs: DataFrame, definition: str, width: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize documents (doc_id, text) and pack them into matrix rows of ``width`` ids.

    Every run of neighbouring documents makes a matrix of its own by best-fit
    decreasing, so no ids are shuffled. Each row has ids (little-endian
    unsigned 32-bit, zeros behind the last segment), lengths (cumulative segment
    lengths from 0), resets (where positions start again at 0), and for each
    segment its doc_id and the place of its first id in the document. Documents
    end with an end-of-text id; longer ones are split, with no id lost. Null and
    empty texts are the end-of-text id alone.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for run in encoder(definition).encode(batch.column(1)):
                ids = np.insert(run.ids, run.offsets[1:], END_OF_TEXT)
                offsets = run.offsets + np.arange(len(run.offsets))
                yield _matrix(ids, offsets, doc_ids[run.first_row : run.first_row + len(offsets) - 1], width)

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def document_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 1,024 token ids."""
    return token_matrices(read(spark, folder, "documents"), tokenizer_definition())
