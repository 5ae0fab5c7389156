"""Benchmark passages in training documents, found by suffix arrays of the documents.

Documents are read in shards of neighbouring rows. Each shard gets a suffix array
over its words, and every suffix of every benchmark item is looked up in it by binary
search. Suffixes of words that no benchmark item has can't match and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelguard.llm.bytescan import LOWER_CODES, WORD_BYTE, find_words, prefix_hashes, span_hashes, text_runs
from panelguard.llm.tables import read, written

WINDOW_WORDS = 10
#: Benchmark text that is sent to the tasks at once; a larger benchmark takes several passes.
BLOCK_BYTES = 32 << 20

STATE = "n_words bigint, n_hit bigint, hits array<int>, items array<string>, longest int"


class Suffixes(NamedTuple):
    """The benchmark's suffixes, cut to one window each.

    Window w has the word numbers keys[w] and the positions from first[w] up to
    first[w + 1] of ``item`` and ``place``, which say where it stands.
    """

    words: np.ndarray
    shortest: int
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    size: np.ndarray
    names: list[str | None]


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for run in text_runs(texts):
        words = find_words(run, WORD_BYTE)
        yield span_hashes(prefix_hashes(run.data, LOWER_CODES), words.starts, words.ends), words.rows


def _keys(numbers: np.ndarray, known: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Fixed-size byte keys that sort as the word sequences from ``at`` on, ``known`` words each."""
    padded = np.append(numbers, np.zeros(width, numbers.dtype))
    steps = np.arange(width)
    keys = np.where(steps < known[:, None], padded[at[:, None] + steps], 0).astype(">u4")
    return np.ascontiguousarray(keys).view(f"S{4 * width}").ravel()


def benchmark_suffixes(names: list[str | None], texts: list[str | None], window: int) -> Suffixes:
    """Cut benchmark items into windows; an item with fewer words is one window."""
    items = [hashes[a:b] for hashes, rows in _words(pa.array(texts, pa.string())) for a, b in zip(rows[:-1], rows[1:])]
    vocabulary = np.unique(np.concatenate([*items, np.zeros(0, np.uint64)]))
    found = [(i, p, min(window, len(words))) for i, words in enumerate(items) if len(words) for p in range(max(1, len(words) - window + 1))]
    item, place, size = np.array(found, np.int64).reshape(-1, 3).T
    starts = np.append(0, np.cumsum([len(w) for w in items])).astype(np.int64)
    numbers = np.searchsorted(vocabulary, np.concatenate([*items, np.zeros(0, np.uint64)])) + 1
    keys = _keys(numbers, size, starts[item] + place, window)
    keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
    order = np.argsort(which, kind="stable")
    bounds = np.searchsorted(which[order], np.arange(len(keys) + 1))
    high = keys.copy().view(np.uint8).reshape(-1, 4 * window)
    high[np.arange(4 * window) >= 4 * size[first][:, None]] = 255
    return Suffixes(vocabulary, int(size.min(initial=window)), keys, high.view(keys.dtype).ravel(), bounds, item[order], place[order], size[first], names)


def shard_matches(hashes: np.ndarray, rows: np.ndarray, suffixes: Suffixes, window: int) -> tuple[np.ndarray, ...]:
    """Look every benchmark suffix up in a shard's suffix array.

    Returns arrays with one entry per verbatim occurrence of a window: the word
    where it starts, its size, the item and the window's place in the item.
    """
    if not len(hashes) or not len(suffixes.low):
        return (np.zeros(0, np.int64),) * 4
    numbers = np.searchsorted(suffixes.words, hashes)
    numbers[suffixes.words[np.minimum(numbers, len(suffixes.words) - 1)] != hashes] = -1
    numbers += 1
    # Known words in a row from each word on, up to the end of its text.
    stops = np.where(numbers == 0, np.arange(len(numbers)), len(numbers))
    stops = np.minimum.accumulate(stops[::-1])[::-1]
    known = np.minimum(stops, np.repeat(rows[1:], np.diff(rows))) - np.arange(len(numbers))
    at = np.flatnonzero(known >= suffixes.shortest)
    keys = _keys(numbers, known[at], at, window)
    order = np.argsort(keys, kind="stable")
    array = keys[order]
    low = np.searchsorted(array, suffixes.low, "left")
    high = np.searchsorted(array, suffixes.high, "right")
    # One entry per window and occurrence, then one per place of that window in the benchmark.
    n = high - low
    which = np.repeat(np.arange(len(n)), n)
    start = at[order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]]
    m = np.diff(suffixes.first)[which]
    use = np.arange(m.sum()) - np.repeat(np.cumsum(m) - m, m) + np.repeat(suffixes.first[which], m)
    return np.repeat(start, m), np.repeat(suffixes.size[which], m), suffixes.item[use], suffixes.place[use]


def _longest(start: np.ndarray, size: np.ndarray, item: np.ndarray, place: np.ndarray) -> int:
    """Words of the longest match: windows of one item that follow each other in both texts."""
    order = np.lexsort((start, start - place, item))
    start, size, shift, item = start[order], size[order], (start - place)[order], item[order]
    new = np.append(True, (np.diff(start) != 1) | (np.diff(shift) != 0) | (np.diff(item) != 0))
    first = np.flatnonzero(new)
    return int((np.diff(first, append=len(start)) - 1 + size[first]).max())


def _search(suffixes: Suffixes, window: int, last: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = {name: batch.column(name).to_pylist() for name in ("hits", "items", "longest")}
            n_words, n_hit, hits, items, longest = [], [], [], [], []
            for hashes, rows in _words(batch.column("text")):
                start, size, item, place = shard_matches(hashes, rows, suffixes, window)
                order = np.argsort(start, kind="stable")
                start, size, item, place = start[order], size[order], item[order], place[order]
                bounds = np.searchsorted(start, rows)
                for low, high, a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    r = len(n_words)
                    n_words.append(high - low)
                    own, named, most = before["hits"][r], before["items"][r], before["longest"][r]
                    if a < b:
                        change = np.zeros(high - low + 1, np.int64)
                        np.add.at(change, start[a:b] - low, 1)
                        np.add.at(change, start[a:b] - low + size[a:b], -1)
                        for s, e in zip(own[::2], own[1::2]):
                            change[s] += 1
                            change[e] -= 1
                        inside = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
                        own = np.flatnonzero(inside[1:] != inside[:-1]).tolist()
                        found = {suffixes.names[i] for i in np.unique(item[a:b]).tolist()} - {None}
                        named = sorted(found.union(named))
                        most = max(most, _longest(start[a:b], size[a:b], item[a:b], place[a:b]))
                    n_hit.append(sum(own[1::2]) - sum(own[::2]))
                    hits.append(own)
                    items.append(named)
                    longest.append(most)
            columns = {"document": batch.column("document")} | ({} if last else {"text": batch.column("text")}) | {
                "n_words": pa.array(n_words, pa.int64()), "n_hit": pa.array(n_hit, pa.int64()), "hits": pa.array(hits, pa.list_(pa.int32())),
                "items": pa.array(items, pa.list_(pa.string())), "longest": pa.array(longest, pa.int32())}
            yield pa.RecordBatch.from_pydict(columns)

    return search


def _hits(docs: DataFrame, benchmark: DataFrame, window: int, carry: list[str]) -> DataFrame:
    """Matches of each row, with its columns ``carry`` in a struct ``document``."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    state = docs.select(F.struct(*carry).alias("document"), "text", F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_hit"),
                        F.expr("array() :: array<int>").alias("hits"), F.expr("array() :: array<string>").alias("items"), F.lit(0).alias("longest"))
    kind = docs.select(*carry).schema.simpleString()
    for block in range(blocks):
        last = block == blocks - 1
        items = benchmark.select(F.col("item_id").cast("string"), "text").where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        suffixes = benchmark_suffixes([r[0] for r in items], [r[1] for r in items], window)
        state = state.mapInArrow(_search(suffixes, window, last), f"document {kind}, {'' if last else 'text string, '}{STATE}")
        state = state if last else written(state, "hits")
    return state


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find each document's words that also stand in a benchmark item, ``window`` or more in a row.

    Takes documents (doc_id, text) and items (item_id, text). Words are runs of
    ASCII letters, digits and other characters outside ASCII, with A-Z in lower
    case. An item with fewer words counts as a whole; one without words, or a
    null text, never matches. Returns a row per document: doc_id, n_words, n_hit
    (words inside a match), hits (word positions where matched stretches start
    and end, in turn), items (the matched item_ids, sorted as strings; null ids
    are not listed) and longest (words of the longest match).

    The benchmark is sent to the tasks in blocks of bounded size, one pass over
    the documents for each.
    """
    return _hits(docs, benchmark, window, ["doc_id"]).select("document.*", "n_words", "n_hit", "hits", "items", "longest")


def without_benchmarks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents, with all their columns, that share no such passage with the benchmark."""
    return _hits(docs, benchmark, window, docs.columns).where("n_hit = 0").select("document.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    hits = benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest")
