"""Near-duplicate documents: HyperMinHash candidates, confirmed on full shingle sets.

A document is the set of its distinct five-word shingles. Its HyperMinHash sketch
splits the hashes of the set over 128 buckets and keeps, per bucket, the least hash
as a count of leading zeros and ten mantissa bits. Documents that agree on all
registers of a band are candidates. Bands are as long as the threshold allows: of the
pairs right at it, at most one in 20,000 agrees on none (21 bands of six registers at
a similarity of 0.85, 25 of five at 0.8). Groups of candidates are then linked by comparing full sets,
where the sketch, corrected for chance collisions, only spares comparisons that
are out of reach of the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelguard.llm.bytescan import LOWER_CODES, NOT_SPACE, find_words, mix, prefix_hashes, span_hashes, text_runs
from panelguard.llm.components import connected_components
from panelguard.llm.tables import read, row_key, small_side, written

SHINGLE_WORDS = 5
BUCKETS, MANTISSA_BITS = 128, 10
#: Share of pairs at the threshold that may agree on no band.
MISSED_PAIRS = 1 / 20_000
#: Documents and shingles that one linking task compares; larger candidate groups are split into pairs of blocks.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 4_000, 4_000_000

_REST_BITS = 64 - int(math.log2(BUCKETS))
_BOUNDS = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(_REST_BITS)
_WORD_FACTORS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its five-word shingles.

    ASCII letters are lower-cased; words are runs of anything but white space.
    Fewer words than five form one shingle; null and blank texts have none.
    """
    for run in text_runs(texts):
        words = find_words(run, NOT_SPACE)
        hashes = span_hashes(prefix_hashes(run.data, LOWER_CODES), words.starts, words.ends)
        n = max(0, len(hashes) - SHINGLE_WORDS + 1)
        shingles = np.zeros(n, np.uint64)
        for k, factor in enumerate(_WORD_FACTORS):
            shingles += hashes[k : k + n] * factor
        shingles = mix(shingles)
        for low, high in zip(words.rows[:-1], words.rows[1:]):
            if high - low >= SHINGLE_WORDS:
                found = np.sort(shingles[low : high - SHINGLE_WORDS + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            else:
                yield mix((hashes[low:high] * _WORD_FACTORS[: high - low]).sum(keepdims=True) + np.uint64(high - low)) if high > low else hashes[:0]


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """HyperMinHash registers, one row per non-empty set: leading zeros, then mantissa bits.

    An empty bucket takes the register of a bucket drawn by a fixed sequence, so
    short documents agree on a bucket as often as their sets overlap.
    """
    least = np.zeros((len(sets), BUCKETS), np.uint64)
    filled = np.zeros((len(sets), BUCKETS), bool)
    for i, s in enumerate(sets):
        at = np.searchsorted(s, _BOUNDS)
        filled[i] = np.diff(at, append=len(s)) > 0
        least[i, filled[i]] = s[at[filled[i]]]
    rest = least & np.uint64((1 << _REST_BITS) - 1)
    _, exponent = np.frexp((rest >> np.uint64(_REST_BITS - 52)).astype(np.float64))
    zeros = np.minimum(52 - exponent, 40)
    mantissa = (rest >> (_REST_BITS - 1 - MANTISSA_BITS - zeros).astype(np.uint64)) & np.uint64((1 << MANTISSA_BITS) - 1)
    out = (zeros.astype(np.uint32) << MANTISSA_BITS | mantissa.astype(np.uint32)).astype(np.uint16)
    draw = np.random.default_rng(7)
    known = filled.copy()
    for attempt in range(40 * BUCKETS):
        rows = np.flatnonzero(~known.all(1))
        if not len(rows):
            break
        source = draw.integers(0, BUCKETS, BUCKETS)
        take = ~known[rows] & filled[rows][:, source]
        out[rows] = np.where(take, out[rows][:, source], out[rows])
        known[rows] |= take
    return out


def chance_collision(n: float, m: float) -> float:
    """Probability that the registers of two disjoint sets of n and m shingles agree."""
    zeros = np.arange(41)
    high, low = 0.5**zeros, 0.5 ** (zeros + 1)
    within = lambda size: (1 - low / BUCKETS) ** size - (1 - high / BUCKETS) ** size
    return float((within(n) * within(m)).sum() / 2**MANTISSA_BITS)


def banding(percent: int) -> tuple[int, int]:
    """Number of bands and registers in each: the longest that miss no more than MISSED_PAIRS at the threshold."""
    for length in range(BUCKETS, 1, -1):
        if (1 - (percent / 100) ** length) ** (BUCKETS // length) <= MISSED_PAIRS:
            return BUCKETS // length, length
    return BUCKETS, 1


def _sketch(percent: int):
    n_bands, length = banding(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(2)))
            full = [i for i, s in enumerate(sets) if len(s)]
            values = registers([sets[i] for i in full])
            factors = mix(np.arange(n_bands * length, dtype=np.uint64) + np.uint64(99)) | np.uint64(1)
            parts = (values[:, : n_bands * length] + np.uint64(1)) * factors
            keys = mix(parts.reshape(len(full), n_bands, length).sum(2, dtype=np.uint64)).view(np.int64)
            bands: list = [None] * len(sets)
            node: list = [None] * len(sets)
            for i, k in zip(full, keys):
                bands[i], node[i] = k, node_of(sets[i])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array(node, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["row", "doc_id", "n_shingles", "node", "bands"])

    return sketch


def node_of(shingles: np.ndarray) -> bytes:
    """A 16-byte name of a shingle set; documents with equal sets are one node."""
    return np.array([shingles.sum(), mix(shingles ^ np.uint64(len(shingles))).sum()], np.uint64).tobytes()


def _link(percent: int):
    def link(key: tuple, group: pa.Table) -> pa.Table:
        """Links that join the documents of a group (of two blocks, those across them) as all links would."""
        sets, side, seen = [], [], {}
        sides = group.column("side").to_pylist()
        for s, b in zip((s for chunk in group.column("text").chunks for s in shingle_sets(chunk)), sides):
            if len(s) and (name := node_of(s)) not in seen:
                seen[name] = len(sets)
                sets.append(s)
                side.append(b)
        links = spanning_links(sets, np.array(side), percent)
        names = list(seen)
        return pa.table({"a": pa.array([names[i] for i, _ in links], pa.binary()), "b": pa.array([names[j] for _, j in links], pa.binary())})

    return link


def spanning_links(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Confirmed links between sets, enough to connect whatever all links connect.

    Where ``side`` has two values, only links between the two sides count. Each
    set is compared with those that are not yet in its component and that the
    sketch can't rule out by five standard errors.
    """
    if len(sets) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    joined = np.concatenate(sets)
    _, codes = np.unique(joined, return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(codes, kind="stable")
    holders, first = owner[order], np.searchsorted(codes[order], np.arange(codes.max() + 2))
    begins = np.append(0, np.cumsum(sizes))
    sketches, least = registers(sets), percent / 100
    two_sided = len(set(side.tolist())) > 1
    component, links = np.arange(len(sets)), []
    for i in range(1, len(sets)):
        others = np.flatnonzero(component[:i] != component[i])
        if two_sided:
            others = others[side[others] != side[i]]
        others = others[np.minimum(sizes[others], sizes[i]) >= least * np.maximum(sizes[others], sizes[i])]
        if not len(others):
            continue
        agree = (sketches[others] == sketches[i]).mean(1)
        chance = chance_collision(sizes[i], sizes[i])
        distinct = BUCKETS * (1 - np.exp(-sizes[i] / BUCKETS))
        others = others[(agree - chance) / (1 - chance) >= least - 5 * math.sqrt(least * (1 - least) / distinct)]
        if not len(others):
            continue
        if len(others) < 8:
            shared = np.array([np.isin(sets[j], sets[i], assume_unique=True).sum() for j in others])
        else:
            own = codes[begins[i] : begins[i + 1]]
            shared = np.bincount(np.concatenate([holders[first[c] : first[c + 1]] for c in own]), minlength=len(sets))[others]
        for j in others[100 * shared >= percent * (sizes[others] + sizes[i] - shared)]:
            if component[j] != component[i]:
                links.append((i, int(j)))
                component[component == component[j]] = component[i]
    return links


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Takes doc_id and text; other columns are ignored. Returns, for every row,
    row (its key, see ``row_key``), doc_id, n_shingles, component (a name of its
    group, null without words), component_id (the least doc_id it is linked with, directly or through
    others, or its own) and kept (doc_id = component_id). Texts without words
    are linked with nothing. Rows that repeat a doc_id are judged by their own
    text; a null doc_id is never a component_id if another id is there.
    """
    docs = docs.select(row_key("doc_id", "text").alias("row"), "doc_id", "text")
    sketched = written(docs.mapInArrow(_sketch(percent), "row struct<a: bigint, b: int>, doc_id bigint, n_shingles bigint, node binary, bands array<bigint>"), "sketches")
    nodes = written(
        sketched.where("node is not null").groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), F.min("row").alias("row"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")), "nodes")

    # Candidates: every node of a band's bucket is tied to the bucket's least node.
    banded = nodes.select("node", F.posexplode("bands").alias("band", "key")).select("node", F.xxhash64("band", "key").alias("key"))
    shared = banded.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b != last").drop("last")
    groups = connected_components(banded.join(shared, "key").select(F.col("node").alias("a"), "b"))

    # Confirmed links, by group; a large group is dealt as pairs of blocks.
    members = nodes.join(groups, "node").select("row", "root", "size", "node")
    blocks = members.groupBy("root").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = written(members.join(blocks, "root").select("row", "root", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("side")), "members")
    dealt = docs.select("row", "text").join(small_side(members), "row").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("root", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "side", "text")
    links = connected_components(dealt.groupBy("root", "i", "j").applyInArrow(_link(percent), "a binary, b binary"))

    named = nodes.select("node", "doc_id").join(links, "node", "left")
    named = named.select("node", F.coalesce("root", "node").alias("root"), "doc_id")
    named = named.select("node", "root").join(named.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root")
    return sketched.drop("bands").join(named, "node", "left").select(
        "row", "doc_id", "n_shingles", F.col("root").alias("component"), F.coalesce("component_id", "doc_id").alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One document of each group, that with the least doc_id, with all its columns.

    Texts without words stay. Of equal rows, and of group members that share the
    least doc_id, one stays.
    """
    groups = written(near_duplicates(docs, percent), "groups")
    first = groups.where("component is not null").groupBy("component").agg(F.min(F.struct("doc_id", "row")).getField("row").alias("first"))
    others = groups.join(first, "component").where("row != first").select("row")
    copies = groups.groupBy("row").agg(F.count("*").alias("n")).where("n > 1").select("row")
    copies, gone = written(copies, "copies"), written(others.union(copies).distinct(), "others")
    docs, names = docs.withColumn("__row", row_key("doc_id", "text")), docs.columns
    single = docs.join(small_side(gone.withColumnRenamed("row", "__row")), "__row", "left_anti")
    repeated = docs.join(small_side(copies.join(others.distinct(), "row", "left_anti").withColumnRenamed("row", "__row")), "__row").dropDuplicates(["__row"])
    return single.unionByName(repeated).select(names)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: size of each set, group and whether the document stays."""
    return near_duplicates(read(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id", "kept")
