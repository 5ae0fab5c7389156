"""Ranked search: the documents that match each of many texts best, exactly.

Searched texts (items) and documents are vectors over terms. Both are arranged in
trees whose nodes hold the largest value of each coordinate, so that the product of two
nodes bounds the score of every item and document below them. Where that bound is under
the weakest of the best scores that a node's items have already, the whole pair of nodes
is passed over.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelguard.llm.tables import prepare, read, written

#: Documents listed for each item.
BEST = 10
#: Items are sent to the tasks in blocks of at most about this much text, one search of the documents for each.
BLOCK_BYTES = 4 << 20
#: Numbers in one matrix of vectors, terms of items that share a tree, and vectors in a leaf.
CELLS, TREE_TERMS, LEAF = 1 << 21, 8192, 16

#: Letters and digits of ASCII, A-Z in lower case, and all bytes of other characters; everything else parts terms.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

COUNTS = "doc_id bigint, n bigint, terms array<int>, counts array<int>"


def text_terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


class Items(NamedTuple):
    """Searched texts: per item its number, the terms it holds (sorted numbers) and their weights, repeats included."""

    numbers: list[int]
    terms: list[np.ndarray]
    weights: list[np.ndarray]


class Tree(NamedTuple):
    """Vectors in the order of the leaves and, per level from the root, where each node starts and its coordinates' maxima."""

    order: np.ndarray
    starts: list[np.ndarray]
    maxima: list[np.ndarray]


def build_tree(vectors: np.ndarray, leaf: int = LEAF) -> Tree:
    """Halve the vectors again and again between two that lie far apart, down to leaves of at most ``leaf``."""
    order, starts = np.arange(len(vectors)), [np.zeros(1, int)]
    squares = np.einsum("ij,ij->i", vectors, vectors)
    while len(order) > leaf * len(starts[-1]):
        ends, cuts = np.append(starts[-1][1:], len(order)), []
        for start, end in zip(starts[-1].tolist(), ends.tolist()):
            own, middle = order[start:end], (end - start + 1) // 2
            near = vectors[own] if end - start < len(vectors) else vectors
            one = near[np.argmax(squares[own])]
            other = near[np.argmax(squares[own] - 2 * (near @ one))]
            order[start:end] = own[np.argpartition(near @ (one - other), middle - 1)]
            cuts += [start, start + middle]
        starts.append(np.array(cuts))
    maxima = [np.maximum.reduceat(vectors[order], starts[-1])]
    for _ in starts[1:]:
        maxima.append(np.maximum(maxima[-1][::2], maxima[-1][1::2]))
    return Tree(order, starts, maxima[::-1])


def open_pairs(items: Tree, documents: Tree, least: np.ndarray) -> np.ndarray:
    """Which leaves of items (rows) and documents may hold a score above zero that reaches the items' ``least``."""
    pairs = np.ones((1, 1), bool)
    for level in range(max(len(items.starts), len(documents.starts))):
        a, b = min(level, len(items.starts) - 1), min(level, len(documents.starts) - 1)
        pairs = pairs.repeat(len(items.starts[a]) // len(pairs), 0).repeat(len(documents.starts[b]) // pairs.shape[1], 1)
        rows, columns = np.flatnonzero(pairs.any(1)), np.flatnonzero(pairs.any(0))
        bounds = items.maxima[a][rows] @ documents.maxima[b][columns].T
        weakest = np.minimum.reduceat(least[items.order], items.starts[a])[rows, None]
        pairs[np.ix_(rows, columns)] &= (bounds > 0) & (bounds >= weakest)
    return pairs


class Group:
    """Items that share a tree, with the best documents found for each so far."""

    def __init__(self, items: Items, best: int):
        self.numbers, self.best = items.numbers, best
        self.terms = np.unique(np.concatenate(items.terms))
        # Scores are whole numbers; doubles hold them exactly, and multiply faster, unless an item is very long.
        heaviest = max((int(w.sum()) for w in items.weights), default=0) * 1_000_000
        self.vectors = np.zeros((len(items.numbers), len(self.terms)), np.float64 if heaviest < 1 << 53 else np.int64)
        for row, (terms, weights) in enumerate(zip(items.terms, items.weights)):
            self.vectors[row, np.searchsorted(self.terms, terms)] = weights
        self.tree = build_tree(self.vectors)
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items.numbers]
        self.least = np.zeros(len(items.numbers), np.int64)

    def search(self, ids: np.ndarray, first: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Add documents, whose terms start at ``first``, to what the items have found."""
        places = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[places] == terms
        rows = np.repeat(np.arange(len(ids)), np.diff(first))[known]
        places, impacts = places[known], impacts[known]
        step = max(1, CELLS // len(self.terms))
        for start in range(0, len(ids), step):
            a, b = np.searchsorted(rows, [start, start + step])
            if a < b:
                vectors = np.zeros((min(step, len(ids) - start), len(self.terms)), self.vectors.dtype)
                vectors[rows[a:b] - start, places[a:b]] = impacts[a:b]
                self._add(ids[start : start + step], vectors)

    def _add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        tree = build_tree(vectors)
        pairs = open_pairs(self.tree, tree, self.least)
        sizes = np.diff(np.append(tree.starts[-1], len(ids)))
        for leaf, start, end in zip(pairs, self.tree.starts[-1], np.append(self.tree.starts[-1][1:], len(self.numbers))):
            if not leaf.any():
                continue
            documents, items = tree.order[np.repeat(leaf, sizes)], self.tree.order[start:end]
            for item, scores in zip(items.tolist(), (self.vectors[items] @ vectors[documents].T).astype(np.int64)):
                use = (scores > 0) & (scores >= self.least[item])
                if use.any():
                    scores, owners = np.append(self.found[item][0], scores[use]), np.append(self.found[item][1], ids[documents[use]])
                    order = np.lexsort((owners, -scores))[: self.best]
                    self.found[item] = scores[order], owners[order]
                    self.least[item] = self.found[item][0][-1] if len(order) == self.best else 0


def _groups(items: Items, best: int) -> Iterator[Group]:
    """Share trees among items as long as their terms and vectors stay few."""
    taken, terms = 0, 0
    for end in range(1, len(items.numbers) + 1):
        terms += len(items.terms[end - 1])
        if end == len(items.numbers) or terms + len(items.terms[end]) > TREE_TERMS or (end + 1 - taken) * TREE_TERMS > CELLS:
            yield Group(Items(*(part[taken:end] for part in items)), best)
            taken, terms = end, 0


def _count_terms(vocabulary: dict[bytes, int]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, first, terms, counts = [], [0], [], []
            for text in batch.column(1).to_pylist():
                words = text_terms(text)
                held = Counter(words)
                n.append(len(words))
                for word in held.keys() & vocabulary.keys():
                    terms.append(vocabulary[word])
                    counts.append(held[word])
                first.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(part, pa.int32())) for part in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return count


def _search(items: Items, best: int, documents: int, terms: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = list(_groups(items, best))
        for batch in batches:
            ids, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            first = np.append(0, np.cumsum(batch.column(2).value_lengths().to_numpy()))
            times = batch.column(3).flatten().to_numpy().astype(np.int64)
            long = np.repeat(25 + 75 * n * documents // terms, np.diff(first))
            impacts = 1_000_000_000 * times // (1000 * times + 8 * long)
            for group in groups:
                group.search(ids, first, batch.column(2).flatten().to_numpy(), impacts)
        found = [(number, *scored) for group in groups for number, scored in zip(group.numbers, group.found)]
        numbers = np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int32)
        scores, owners = (np.concatenate([f[k] for f in found]) for k in (1, 2))
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(owners), pa.array(scores)], ["item", "doc_id", "score"])

    return search


def _top(found: DataFrame, best: int, *groups: str) -> DataFrame:
    order = Window.partitionBy("item", *groups).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search_documents(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """Rank the documents (doc_id, text) for each item (item_id, text).

    Terms are runs of ASCII letters, digits and characters outside ASCII, with A-Z in
    lower case. A term weighs more the fewer documents hold it, and counts more the
    more often it occurs, the less so in long documents; repeats in the item count.
    Returns item_id, rank (from 1), doc_id and score: the ``best`` documents of each
    item with a score above zero, equal scores by ascending doc_id. Null texts have
    no terms. A document without an id counts in the weights but is not listed;
    repeated documents and repeated items are ranked and answered each.
    """
    prepare(documents.sparkSession)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    parts = [_search_block(documents, items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block), best) for block in range(blocks)]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _search_block(documents: DataFrame, items: DataFrame, best: int) -> DataFrame:
    rows = items.select("item_id", "text").where("text IS NOT NULL").collect()
    held = [Counter(text_terms(row.text)) for row in rows]
    vocabulary = {word: number for number, word in enumerate(sorted(set().union(*held)))}
    counts = documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_count_terms(vocabulary), COUNTS)
    counts = written(counts, "term-counts")
    filled, terms = counts.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    # One row per term of the block's items, however many documents there are.
    holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {term: math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for term, n in holding.items()}
    searched = Items([], [], [])
    for number, words in enumerate(held):
        known = sorted((term, times * weight[term]) for word, times in words.items() if weight.get(term := vocabulary[word]))
        if known:
            searched.numbers.append(number)
            searched.terms.append(np.array([k[0] for k in known], np.int32))
            searched.weights.append(np.array([k[1] for k in known], np.int64))
    kind = items.schema["item_id"].dataType.simpleString()
    names = documents.sparkSession.createDataFrame([(number, row.item_id) for number, row in enumerate(rows)], f"item int, item_id {kind}")
    if not searched.numbers:
        return names.selectExpr("item_id", "0 AS rank", "0L AS doc_id", "0L AS score").limit(0)
    found = counts.where("doc_id IS NOT NULL").mapInArrow(_search(searched, best, filled, terms), "item int, doc_id bigint, score bigint")
    # Tasks return a few rows per item each; those of very many tasks are first thinned out side by side.
    found = _top(_top(found.withColumn("part", F.pmod("doc_id", F.lit(64))), best, "part"), best)
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
