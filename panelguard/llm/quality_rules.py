"""Quality verdicts by a learned decision list over text statistics, all in Spark expressions.

Labelled documents teach an ordered list of rules, each a few thresholds joined by
"and", that say which documents to drop. The list is learned by sequential covering
and becomes one conditional expression, so scoring a corpus is a plain projection.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelguard.llm.tables import read, written

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30

#: Statistics that rules may test, and the thresholds they may test them at.
THRESHOLDS = {
    "symbol_share": (0.01, 0.03, 0.06, 0.1, 0.2),
    "capital_share": (0.02, 0.05, 0.1, 0.3, 0.6),
    "mark_share": (0.01, 0.03, 0.06, 0.1, 0.2),
    "duplicate_line_share": (0.05, 0.1, 0.2, 0.4, 0.6),
    "repeat_share": (0.02, 0.05, 0.1, 0.2, 0.3),
    "word_length": (3.0, 4.0, 6.0, 8.0, 10.0),
}
#: Longest list, longest rule, and the share of bad documents that a rule must reach among those it drops.
MAX_RULES, MAX_TESTS, MIN_PRECISION = 12, 3, 0.9


class Test(NamedTuple):
    """Whether a statistic is at least (or, if not ``above``, below) its n-th threshold."""

    feature: int
    step: int
    above: bool

    def holds(self, bins: tuple[int, ...]) -> bool:
        return (bins[self.feature] > self.step) == self.above


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use the result any number of times."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words that stand in an eight-word window which the text has more than once."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, REPEAT_WINDOW)))

    def covered(ordered: Column) -> Column:
        same = lambda window, k: F.coalesce(F.get(ordered, k)["hash"] == window["hash"], F.lit(False))
        repeats = F.filter(ordered, lambda window, k: same(window, k - 1) | same(window, k + 1))
        return F.aggregate(
            F.sort_array(F.transform(repeats, lambda window: window["at"])),
            F.struct(F.lit(0).alias("words"), F.lit(-REPEAT_WINDOW).alias("last")),
            lambda sums, at: F.struct((sums["words"] + F.least(F.lit(REPEAT_WINDOW), at - sums["last"])).alias("words"), at.alias("last")),
            lambda sums: sums["words"])

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(_let(ordered, covered))

    return F.when(F.size(words) > REPEAT_WINDOW, _let(hashes, count)).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Count words, symbols and repetitions in every whole text; null texts have none.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines (lines with a
    word that equal an earlier line), n_repeat_words, and n_lines, n_capitals
    and n_marks, from which the shares that rules test are taken.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = _let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
    listed = _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")))
    long = lambda column, name: column.cast("bigint").alias(name)
    return docs.select("doc_id", text.alias("text"), counted.alias("words"), listed.alias("lines")).select(
        "doc_id", long(F.col("words.n"), "n_words"), long(_without(F.col("text"), SPACES), "word_chars"),
        long(F.char_length("text") - _without(F.col("text"), SYMBOLS), "n_symbols"),
        long(F.col("lines.repeated"), "n_dup_lines"), long(F.col("words.repeated"), "n_repeat_words"), long(F.col("lines.n"), "n_lines"),
        long(F.char_length("text") - _without(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "n_capitals"),
        long(F.char_length("text") - _without(F.col("text"), "!?"), "n_marks"))


def _features() -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "symbol_share": share("n_symbols", "word_chars"), "capital_share": share("n_capitals", "word_chars"), "mark_share": share("n_marks", "word_chars"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"), "repeat_share": share("n_repeat_words", "n_words"), "word_length": share("word_chars", "n_words")}


Cells = dict[tuple[int, ...], tuple[int, int]]


def _covered(cells: Cells, rule: list[Test]) -> tuple[int, int]:
    """Bad and good documents in the cells where all tests of a rule hold."""
    found = [n for bins, n in cells.items() if all(test.holds(bins) for test in rule)]
    return sum(n[0] for n in found), sum(n[1] for n in found)


def _grow(cells: Cells, tests: list[Test]) -> list[Test]:
    """Add the test that gains most information about bad documents until none helps."""
    rule: list[Test] = []
    while len(rule) < MAX_TESTS:
        bad, good = _covered(cells, rule)
        if not bad or not good:
            break
        before = math.log2(bad / (bad + good))
        gain, best = max((b * (math.log2(b / (b + g)) - before) if b else 0.0, test) for test in tests for b, g in [_covered(cells, [*rule, test])])
        if gain <= 1e-9:
            break
        rule.append(best)
        cells = {bins: n for bins, n in cells.items() if best.holds(bins)}
    return rule


def _prune(cells: Cells, rule: list[Test]) -> list[Test]:
    """Drop last tests while that doesn't lower the rule's worth on other documents."""
    def worth(tests: list[Test]) -> float:
        bad, good = _covered(cells, tests)
        return (bad - good) / (bad + good + 1)

    return max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: (worth(r), -len(r)), default=[])


def cover(growing: Cells, pruning: Cells) -> list[list[Test]]:
    """Learn rules one by one, each from the documents that earlier rules leave."""
    tests = [Test(f, s, above) for f, steps in enumerate(THRESHOLDS.values()) for s in range(len(steps)) for above in (True, False)]
    rules: list[list[Test]] = []
    while len(rules) < MAX_RULES:
        rule = _prune(pruning, _grow(growing, tests))
        bad, good = (a + b for a, b in zip(_covered(growing, rule), _covered(pruning, rule)))
        if not rule or bad < MIN_PRECISION * (bad + good) or not bad:
            break
        rules.append(rule)
        growing, pruning = ({bins: n for bins, n in cells.items() if not all(t.holds(bins) for t in rule)} for cells in (growing, pruning))
    return rules


def learn_rules(statistics: DataFrame, labels: DataFrame) -> list[list[Test]]:
    """Learn a decision list from all labelled documents (doc_id, quality 0 or 1).

    Documents are counted by the steps between which their statistics lie; the
    driver gets those counts, at most one for each combination of steps. A third
    of the documents, by a hash of their number, prunes the rules. Null labels
    are ignored; without labels there are no rules.
    """
    steps = [sum((value >= t).cast("int") for t in THRESHOLDS[name]).alias(name) for name, value in _features().items()]
    cells = statistics.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id").select(
        *steps, "quality", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("prunes"))
    counted = cells.groupBy(*THRESHOLDS, "prunes").agg(F.sum((F.col("quality") == 0).cast("int")), F.sum((F.col("quality") != 0).cast("int")))
    growing, pruning = {}, {}
    for *bins, prunes, bad, good in counted.collect():
        (pruning if prunes else growing)[tuple(bins)] = (bad, good)
    return cover(growing, pruning)


def verdict(rules: list[list[Test]]) -> Column:
    """The decision list as an expression: the first rule that holds drops a document, else it is kept."""
    features, out = list(_features().items()), F.lit(True)
    for rule in reversed(rules):
        holds = F.lit(True)
        for test in rule:
            name, value = features[test.feature]
            limit = THRESHOLDS[name][test.step]
            holds = holds & (value >= limit if test.above else value < limit)
        out = F.when(holds, False).otherwise(out)
    return out


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it is kept: by fixed limits first, then by the learned list."""
    statistics = written(text_statistics(read(spark, folder, "documents")), "statistics")
    rules = learn_rules(statistics, read(spark, folder, "labels"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return statistics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"))
