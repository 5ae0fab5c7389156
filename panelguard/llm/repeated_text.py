"""Long repeated passages, removed from every place where they stand.

Prefix-free parsing makes suffix order affordable for repetitive text. A rolling hash
sets triggers that depend on nothing but the bytes round them, and texts are cut into
phrases at the triggers. Each phrase reaches far enough behind its end to hold every
passage that starts in it whole. Most repetition is settled by counting: a trigger
seen once has no repeated passage, and a phrase that recurs whole is repeated whole.
Only distinct phrases that share a trigger but differ have their suffixes compared.

A trigger is the least of all rolling hashes in some passage, so every passage has one
and equal passages have the same. Suffixes are put in order by hash, as only equality
of their first bytes matters here.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelguard.llm.bytescan import Texts, prefix_hashes, span_hashes, text_runs, window_hashes
from panelguard.llm.tables import read, row_key, written

PASSAGE_BYTES = 200
TRIGGER_BYTES = 64
#: Distinct phrases of one trigger that one task compares; more are dealt out by the hashes of their suffixes.
GROUP_PHRASES = 20_000

ROW = "row struct<a: bigint, b: int>"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def phrases(texts: Texts, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Parse each text that is at least ``length`` bytes long.

    Yields its row, the triggers' hashes, the phrases' hashes, their starts in the
    text, and the number of passages that start in each. A phrase's bytes are
    those of its passages: from its start, that number less one plus ``length``.
    """
    trigger = min(TRIGGER_BYTES, length)
    sums = prefix_hashes(texts.data)
    rolling = window_hashes(sums, trigger)
    high = np.uint64(0xFFFFFFFF00000000)
    for row, (low, end) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())):
        if end - low < length:
            continue
        own = rolling[low : end - trigger + 1]
        # The low half of each value is its place, so of equal hashes the first one counts.
        least = _sliding_least((own & high) | np.arange(len(own), dtype=np.uint64), length - trigger + 1)
        starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        passages = np.diff(starts, append=len(least))
        place = (least[starts] & ~high).astype(np.int64)
        yield row, own[place], span_hashes(sums, low + starts, low + starts + passages - 1 + length), starts, passages


def _parse(length: int, placed: bool):
    """The parse as rows: trigger and phrase, with their place if asked for."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_runs(batch.column(1)):
                found = list(phrases(run, length))
                if not found:
                    continue
                rows = np.repeat([run.first_row + f[0] for f in found], [len(f[1]) for f in found])
                trigger, phrase, start, passages = (np.concatenate([f[i] for f in found]) for i in range(1, 5))
                columns = [pa.array(trigger.view(np.int64)), pa.array(phrase.view(np.int64))]
                if placed:
                    columns += [batch.column(0).take(pa.array(rows)), pa.array(start.astype(np.int32)), pa.array(passages.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["trigger", "phrase", "row", "start", "passages"][: len(columns)])

    return parse


def _cut_out(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of the phrases listed for each text."""
        for batch in batches:
            rows, out = [], []
            texts, listed = batch.column("text"), batch.column("listed")
            for r in range(len(batch)):
                data = texts[r].as_py().encode("utf-8")
                for p in listed[r].as_py():
                    rows.append(r)
                    out.append((p["trigger"], p["phrase"], p["start"], data[p["start"] : p["start"] + p["passages"] - 1 + length]))
            if rows:
                trigger, phrase, start, data = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(trigger, pa.int64()), pa.array(phrase, pa.int64()), batch.column("row").take(pa.array(rows)), pa.array(start, pa.int32()), pa.array(data, pa.binary())],
                    ["trigger", "phrase", "row", "start", "data"])

    return cut


def _suffixes(data: bytes, length: int) -> np.ndarray:
    return window_hashes(prefix_hashes(np.frombuffer(data, np.uint8)), length)


def _deal(length: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Phrases as they are where one task takes all of a trigger; else their suffixes, by hash, for several."""
        names = ["trigger", "part", "phrase", "copies", "data", "hashes", "places"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                fixed = (r["trigger"], r["phrase"], r["copies"])
                if r["parts"] == 1:
                    out.append((fixed[0], 0, *fixed[1:], r["data"], None, None))
                    continue
                hashes = _suffixes(r["data"], length)
                part = hashes % np.uint64(r["parts"])
                for p in np.unique(part):
                    at = np.flatnonzero(part == p)
                    out.append((fixed[0], int(p), *fixed[1:], None, hashes[at].tobytes(), at.astype(np.int32).tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    return deal


def _compare(length: int):
    def compare(key: tuple, group: pa.Table) -> pa.Table:
        """Stretches of passages that two phrases of a trigger share, or that a recurring phrase has."""
        rows = group.select(["trigger", "phrase", "copies", "data", "hashes", "places"]).to_pylist()
        hashes = [np.frombuffer(r["hashes"], np.uint64) if r["data"] is None else _suffixes(r["data"], length) for r in rows]
        places = [np.frombuffer(r["places"], np.int32) if r["data"] is None else np.arange(len(h)) for r, h in zip(rows, hashes)]
        _, which = np.unique(np.concatenate(hashes), return_inverse=True)
        sizes = [len(h) for h in hashes]
        repeated = np.bincount(which, weights=np.repeat([r["copies"] for r in rows], sizes))[which] > 1
        out, at = [], 0
        for r, place, size in zip(rows, places, sizes):
            found = place[repeated[at : at + size]]
            at += size
            if len(found):
                new = np.flatnonzero(np.append(True, np.diff(found) != 1))
                out += [(r["trigger"], r["phrase"], int(a), int(b) + 1) for a, b in zip(found[new], found[np.append(new[1:], len(found)) - 1])]
        columns = zip(*out) if out else [[]] * 4
        return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], names=["trigger", "phrase", "first", "last"])

    return compare


def repeated_spans(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Find all bytes in passages of ``length`` bytes that start in more than one place.

    Takes (row, text), where ``row`` is the key of each row's content. Returns row and
    spans (start and end in turn, in bytes of UTF-8, in no order and with overlaps)
    for texts that have any. Rows with equal content count as many places.
    """
    counted = docs.mapInArrow(_parse(length, False), "trigger bigint, phrase bigint").groupBy("trigger").agg(
        F.count("*").alias("n"), (F.min("phrase") == F.max("phrase")).alias("whole")).where("n > 1").drop("n")
    # Both sides of this join and the last one are written, so that Spark may split the rows of a frequent trigger or phrase.
    counted = written(counted, "triggers")
    parse = docs.mapInArrow(_parse(length, True), f"trigger bigint, phrase bigint, {ROW}, start int, passages int")
    shared = written(parse.join(counted, "trigger"), "phrases")

    # Phrases that share a trigger and differ: the dictionary whose suffixes are compared.
    mixed = written(shared.where("not whole").groupBy("row").agg(F.collect_list(F.struct("trigger", "phrase", "start", "passages")).alias("listed")), "mixed")
    cut = written(docs.join(mixed, "row").select("row", "text", "listed").mapInArrow(
        _cut_out(length), f"trigger bigint, phrase bigint, {ROW}, start int, data binary"), "dictionary")
    dictionary = written(cut.groupBy("trigger", "phrase").agg(F.count("*").alias("copies"), F.first("data").alias("data")), "distinct-phrases")
    parts = dictionary.groupBy("trigger").agg(F.ceil(F.count("*") / GROUP_PHRASES).alias("parts"))
    dealt = dictionary.join(parts, "trigger").mapInArrow(
        _deal(length), "trigger bigint, part bigint, phrase bigint, copies bigint, data binary, hashes binary, places binary")
    found = dealt.groupBy("trigger", "part").applyInArrow(_compare(length), "trigger bigint, phrase bigint, first int, last int")

    found = written(found.groupBy("trigger", "phrase").agg(_joined(F.array_sort(F.collect_list(F.struct("first", "last")))).alias("stretches")), "stretches")

    span = lambda start, passages: F.array(start, start + passages - 1 + length)
    whole = shared.where("whole").select("row", span(F.col("start"), F.col("passages")).alias("span"))
    partly = cut.select("row", "trigger", "phrase", "start").join(found, ["trigger", "phrase"]).select(
        "row", F.flatten(F.transform("stretches", lambda s: span(F.col("start") + s["first"], s["last"] - s["first"]))).alias("span"))
    return whole.unionByName(partly).groupBy("row").agg(F.flatten(F.collect_list("span")).alias("spans"))


def _joined(stretches: Column) -> Column:
    """Sorted stretches (first, last) with those that touch joined; the parts of a trigger find them piece by piece."""
    def add(done: Column, new: Column) -> Column:
        before = F.try_element_at(done, F.lit(-1))
        longer = F.struct(before["first"].alias("first"), new["last"].alias("last"))
        return F.when(before["last"] >= new["first"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(new)))

    return F.aggregate(stretches, F.expr("array() :: array<struct<first: int, last: int>>"), add)


def kept_parts(text: str | None, spans: list[int] | None) -> tuple[int, int, int, bytes]:
    """A text's bytes, removed bytes and removed stretches, and what remains."""
    data = (text or "").encode("utf-8")
    kept, end, removed, stretches = [], 0, 0, 0
    for start, stop in sorted(zip((spans or [])[::2], (spans or [])[1::2])):
        if start > end or not stretches:
            kept.append(data[end:start])
            stretches += 1
            removed += stop - start
        else:
            removed += max(0, stop - end)
        end = max(end, stop)
    return len(data), removed, stretches, b"".join([*kept, data[end:]])


def remove_repeats(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Remove repeated passages from documents (doc_id, text).

    Returns doc_id, n_bytes, n_removed, n_spans (removed stretches) and kept, the
    remaining bytes. Null texts are empty, and texts below ``length`` bytes stay
    whole. Passages are judged on the input; they never reach across documents,
    but rows that are copies of each other lose all that is long enough.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [kept_parts(t, s) for t, s in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            n_bytes, n_removed, n_spans, kept = zip(*parts) if parts else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (n_bytes, n_removed, n_spans)), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    keyed = docs.select(row_key("doc_id", "text").alias("row"), "doc_id", "text")
    spans = written(repeated_spans(keyed.select("row", "text"), length), "spans")
    joined = keyed.join(spans, "row", "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to repeated passages of 200 bytes, and a digest of what remains."""
    return remove_repeats(read(spark, folder, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
