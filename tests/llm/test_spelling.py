"""Spelling variants against a comparison of all words, on invented words."""

import random
from collections import Counter

import pytest

from panelguard.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 5 * words[w]:
            form[w] = best
    root = lambda w: root(form[w]) if w in form else w
    return {w: (n, len(near[w]), form.get(w), words.get(form.get(w)), root(w)) for w, n in words.items()}


@pytest.fixture(scope="module")
def counts():
    draw = random.Random(8)
    words = Counter()
    for _ in range(30):
        word = "".join(draw.choices("abé", k=draw.randint(5, 9)))
        for n in (4000, 700, 120, 20, 5):
            words[word] += n
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", "bé", "é"]) + word[at + draw.randint(0, 1):]
    # Words of one letter throughout share both halves at adjacent lengths; two very long ones differ by one letter.
    return words + Counter({"a" * n: 6 * n for n in range(5, 12)} | {"ab" * 4000: 50, "ab" * 4000 + "b": 5, "rareword": 4})


@pytest.mark.parametrize("block", [8192, 4])
def test_variants(spark, counts, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rows = [(w, n - n // 2, "clash") for w, n in counts.items()] + [(w, n // 2, None) for w, n in counts.items()] + [(None, 9, None)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n bigint, form string")).collect()
    want = plain_variants(counts)
    assert any(r[4] != r[2] and r[2] for r in want.values())
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == want and len(got) == len(want)


def test_letter_runs(spark):
    texts = ["Straße straße STRAßE über-müde x", "", None, "ÀÉÎõü×÷ abc1defghi", "short words only"]
    runs = spelling.letter_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert sorted(map(tuple, runs.collect())) == [(0, "straße", 3), (3, "defghi", 1), (3, "ÀÉÎõü×÷", 1)]
    assert spelling.spelling_variants(runs.where("doc_id > 9")).count() == 0
