"""Ranked search against scoring every document, on invented texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from panelguard.llm import search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_ranks(documents, items, best=10):
    terms = [Counter(TERMS.findall((t or "").translate(LOWER))) for _, t in documents]
    length = [sum(c.values()) for c in terms]
    filled, total = sum(n > 0 for n in length), sum(length)
    holding = Counter(word for c in terms for word in c)
    out = []
    for item, text in items:
        scores = []
        for (doc, _), own, n in zip(documents, terms, length):
            score = sum(times * math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[w] + 1))) * (
                1_000_000_000 * own[w] // (1000 * own[w] + 8 * (25 + 75 * n * filled // total)))
                for w, times in Counter(TERMS.findall((text or "").translate(LOWER))).items() if w in own)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(9)
    tongues = [["".join(draw.choices(letters, k=draw.randint(1, 4))) for _ in range(80)] for letters in ("abcdE", "xyzé9", "日本語ü")]
    say = lambda n: draw.choice([" ", "-", "\n"]).join(draw.choices(draw.choice(tongues), k=n))
    documents = [(i, say(draw.randint(1, 60))) for i in range(300)]
    documents += [(300 + i, documents[i % 3][1]) for i in range(40)] + [(900, None), (901, ""), (902, "?!"), (903, "a " * 30000), (None, "ab cd"), (7, "ab cd")]
    items = [(i, say(draw.randint(1, 25))) for i in range(40)] + [(50, None), (51, ""), (52, "unheard0"), (None, documents[0][1]), (53, "a b " * 9000)]
    return documents, items


@pytest.mark.parametrize("block, tree_terms", [(4 << 20, 8192), (60_000, 30)])
def test_best_documents(spark, texts, monkeypatch, block, tree_terms):
    monkeypatch.setattr(search, "BLOCK_BYTES", block)
    monkeypatch.setattr(search, "TREE_TERMS", tree_terms)
    documents, items = texts
    docs = spark.createDataFrame([(*d, "clash") for d in documents], "doc_id bigint, text string, score string").repartition(3)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, rank int")
    got = [tuple(r) for r in search.search_documents(docs, asked).collect()]
    known = lambda rows: sorted(r for r in rows if r[0] is not None)
    assert known(got) == known(plain_ranks(documents, [i for i in items if i[0] is not None]))
    assert sorted(r[1:] for r in got if r[0] is None) == [r[1:] for r in plain_ranks(documents, [(0, documents[0][1])])]
    assert search.search_documents(docs.limit(0), asked).count() == search.search_documents(docs, asked.limit(0)).count() == 0


def test_passed_over_pairs_hold_no_better_score():
    draw = np.random.default_rng(1)
    sparse = lambda rows: draw.integers(1, 99, (rows, 60)) * (np.arange(60) // 20 == draw.integers(0, 3, (rows, 1))) * (draw.random((rows, 60)) < 0.4)
    items, documents = sparse(70).astype(float), sparse(500).astype(float)
    scores = items @ documents.T
    least = np.sort(scores, 1)[:, -10]
    a, b = search.build_tree(items), search.build_tree(documents)
    pairs = search.open_pairs(a, b, least)
    leaf = lambda tree: np.searchsorted(tree.starts[-1], np.argsort(tree.order), "right") - 1
    opened = pairs[np.ix_(leaf(a), leaf(b))]
    assert opened[(scores > 0) & (scores >= least[:, None])].all()
    assert opened.mean() < 0.6
    assert sorted(a.order) == list(range(70)) and max(np.diff(np.append(b.starts[-1], 500))) <= search.LEAF
