"""Spelling variants: words of a corpus one edit apart, and the common form behind each.

Words are compared by how often they use each letter. One product of matrices gives the
squared distances between all letter counts of a block; one edit changes them by two at
most, so only pairs within two are compared letter by letter. Blocks hold words of equal
or adjacent lengths that share their first or their last half, as any two words one edit
apart do.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelguard.llm.tables import prepare, small_side, written

#: Words of fewer letters or occurrences are left out, and a form is at least so many times as common as its variant.
LEAST_LETTERS, LEAST_COUNT, TIMES_COMMONER = 6, 5, 5
#: Words that share a half are compared in blocks of at most this size, and tasks get about this many rows.
BLOCK_WORDS, TASK_ROWS = 8192, 50_000
#: Counters of letters. Letters that share one only bring words closer, so no pair is lost.
COUNTERS = 64
#: Distances held at once, and letters of words handled at once.
_CELLS, _LETTERS = 1 << 22, 1 << 20

#: Latin-1 bytes of letters, A-Z in lower case; everything else parts runs.
_RUN_BYTES = bytes(c if c >= 0xC0 or c < 128 and chr(c).isalpha() else 32 for c in range(256)).lower()
LINKS = "word string, near string, near_n bigint"


def letter_runs(documents: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """Count the runs of at least ``least`` Latin letters in each document (doc_id, text), A-Z lower-cased.

    Returns (doc_id, word, n), one row per word of a document. Null texts have no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner: list[int] = []
            words: list[str] = []
            times: list[int] = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                runs = Counter((text or "").encode("latin-1", "replace").translate(_RUN_BYTES).split())
                counts = {run.decode("latin-1"): n for run, n in runs.items() if len(run) >= least}
                owner += [row] * len(counts)
                words += counts
                times += counts.values()
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner, pa.int64())), pa.array(words, pa.string()), pa.array(times, pa.int64())], ["doc_id", "word", "n"])

    prepare(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, word string, n bigint")


def one_edit_apart(a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether each word in ``a`` turns into that in ``b`` by one edit.

    Both hold code points, zero after a word's end; words in ``a`` have ``length``
    letters, those in ``b`` as many or one more.
    """
    same = a[:, :length] == b[:, :length]
    ahead = np.logical_and.accumulate(same, 1).sum(1)
    behind = np.logical_and.accumulate((a[:, :length] == b[:, 1 : length + 1])[:, ::-1], 1).sum(1)
    return np.where(b[:, length] == 0, (~same).sum(1) == 1, ahead + behind >= length)


def _close_pairs(codes: np.ndarray, short: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) of rows whose letter counts lie within a squared distance of two; i is short, and j is long or comes later."""
    rows, letters = np.nonzero(codes)
    counts = np.bincount(rows * COUNTERS + codes[rows, letters] % COUNTERS, minlength=len(codes) * COUNTERS)
    counts = counts.reshape(-1, COUNTERS).astype(np.float64 if codes.shape[1] > 2000 else np.float32)
    squares = (counts**2).sum(1)
    first = np.flatnonzero(short)
    step = max(1, _CELLS // len(codes))
    for at in range(0, len(first), step):
        i = first[at : at + step]
        a, j = (squares[i, None] + squares - 2 * (counts[i] @ counts.T) < 2.5).nonzero()
        i = i[a]
        keep = ~short[j] | (i < j)
        yield i[keep], j[keep]


def _blocks(length: np.ndarray, key: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut rows sorted by length and key into stretches of whole keys and one length, joining small ones."""
    ends = np.append(np.flatnonzero((np.diff(length) != 0) | (np.diff(key) != 0)) + 1, len(key)).tolist()
    start = last = 0
    for end in ends:
        if last > start and (length[last] != length[start] or end - start > 1024 or (end - start) * int(length[start]) > _LETTERS):
            yield start, last
            start = last
        last = end
    if last > start:
        yield start, last


def _compare(table: pa.Table) -> pa.Table:
    """Link the words of one task: those of a key that are one edit apart, each way."""
    table = table.sort_by([("length", "ascending"), ("key", "ascending")])
    length, key, side, block, n = (table[c].to_numpy() for c in ("length", "key", "side", "block", "n"))
    short, crossed = (table[c].to_numpy(zero_copy_only=False) for c in ("short", "crossed"))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for start, end in _blocks(length, key):
        size = int(length[start])
        words = np.array(table["word"][start:end].to_pylist(), f"U{size + 1}")
        codes = words.view(np.uint32).reshape(-1, size + 1)
        for i, j in _close_pairs(codes, short[start:end]):
            a, b = i + start, j + start
            keep = (key[a] == key[b]) & (~crossed[a] | (block[a] != block[b]))
            i, j, a, b = i[keep], j[keep], a[keep], b[keep]
            # Words that share both halves are linked by the first.
            twice = (side[a] == 1) & (codes[i, : size // 2] == codes[j, : size // 2]).all(1)
            keep = ~twice & one_edit_apart(codes[i], codes[j], size)
            found.append((a[keep], b[keep]))
    a, b = (np.concatenate([f[k] for f in found] or [np.zeros(0, int)]) for k in (0, 1))
    one, other = np.concatenate([a, b]), np.concatenate([b, a])
    return pa.table({"word": table["word"].take(one), "near": table["word"].take(other), "near_n": n[other]})


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words (word, n) that are one inserted, deleted or replaced letter apart.

    Returns (word, near, near_n), each pair both ways. A half shared by very many
    words is split into blocks, and each pair of its blocks is compared on its own.
    """
    prepare(words.sparkSession)
    length, half = F.col("length"), F.expr("length div 2")
    # A word is compared with those of its own length and one more as the short one, and with those of one less as the long one.
    rows = words.withColumn("length", F.explode(F.array(F.length("word"), F.length("word") - 1))).withColumn("short", F.length("word") == length)
    shared = F.when(F.col("side") == 0, F.left("word", half)).otherwise(F.right("word", length - half))
    rows = rows.withColumn("side", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("key", F.xxhash64("length", "side", shared))
    common = written(rows.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("blocks")).where("blocks > 1"), "common-halves")
    blocks = F.coalesce("blocks", F.lit(1))
    rows = rows.join(small_side(common), "key", "left").withColumn("block", F.pmod(F.xxhash64("word"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    pair = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    tasks = max(1, 4 * words.count() // TASK_ROWS)
    rows = rows.select("word", "n", "length", "short", "side", "block", (F.col("block") != F.col("other")).alias("crossed"), pair.alias("key"))
    return rows.groupBy(F.pmod("key", F.lit(tasks)).alias("task")).applyInArrow(_compare, LINKS)


def spelling_variants(counts: DataFrame) -> DataFrame:
    """Group the words of a corpus by the common form they vary.

    ``counts`` holds words and their occurrences (word, n) in any number of rows each.

    Returns for each word of at least six letters and five occurrences: word, n
    (occurrences), n_near (words one edit apart), form and form_n (the most common
    of these, the first in code-point order on a tie, if it is at least five times
    as common; else null) and root (where the forms lead in the end; the word itself
    without one). Null words don't count; other columns are ignored.
    """
    words = counts.groupBy("word").agg(F.sum("n").alias("n")).where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT))
    words = written(words, "words")
    # The least of (-n, word) is the most common word, and the first of equals.
    found = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    joined = words.join(found, "word", "left").withColumn("has_form", -F.col("best.n") >= TIMES_COMMONER * F.col("n"))
    joined = written(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(F.col("has_form"), F.col("best.near")).alias("form"), F.when(F.col("has_form"), -F.col("best.n")).alias("form_n")), "near-words")
    return joined.join(_roots(joined.where("form IS NOT NULL")), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow (word, form) to the last form; each round doubles the steps taken, and forms grow fivefold at each step."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots
