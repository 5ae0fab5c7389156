"""Language identification in two steps: the family, then the language within it.

Texts are described by how often each hashed run of one to three letters occurs.
Linear support vector machines, one for each pair of classes, first vote for a
language family and then for one of its languages, so that close relatives are told
apart by machines that saw nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelguard.llm.tables import read, written

#: Hash buckets of letter runs.
FEATURES = 4096
#: Labelled documents, per language and on average, that the machines learn from.
TRAINING_DOCUMENTS = 1_000
#: Texts whose letter runs a task holds at once.
HELD_TEXTS = 100
UNDETERMINED = "und"

#: ISO 639-1 codes of languages that are easily mistaken for each other; any other language is its own family.
FAMILIES = {
    "germanic": "en de nl af fy lb sv da no nb nn is fo",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be bg mk sr hr bs sl cs sk pl",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz tk",
    "indic": "hi mr ne bn gu pa ur",
    "semitic": "ar he mt",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def family(language: str) -> str:
    return _FAMILY.get(language, language)


class Machine(NamedTuple):
    """Separates two classes: a positive margin speaks for ``yes``."""

    yes: str
    no: str
    weights: np.ndarray
    bias: float


class Model(NamedTuple):
    families: dict[str, list[str]]
    machines: list[Machine]


def letter_runs(text: str) -> np.ndarray | None:
    """Square roots of the shares of hashed letter runs; None without any letter.

    Case, digits and signs don't count; a gap between words counts as one space.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    present = np.unique(codes)
    letters = present[[chr(c).isalpha() for c in present]]
    if not len(letters):
        return None
    codes = np.where(np.isin(codes, letters), codes, 32).astype(np.uint64)
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
    codes = np.concatenate([[np.uint64(32)], codes, [np.uint64(32)]])
    counts, run = np.zeros(FEATURES), np.zeros(len(codes), np.uint64)
    for n in range(3):
        run = run[: len(codes) - n] * np.uint64(0x9E3779B1) + codes[n:]
        counts += np.bincount((run * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(52)).astype(np.int64), minlength=FEATURES)
    return np.sqrt(counts / counts.sum())


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), HELD_TEXTS):
            part = batch.slice(low, HELD_TEXTS)
            rows = [letter_runs(text or "") for text in part.column(1).to_pylist()]
            kept = pa.array([r is not None for r in rows])
            yield pa.RecordBatch.from_arrays(
                [part.column(0).filter(kept), pa.array([r for r in rows if r is not None], pa.list_(pa.float64()))], ["lang", "runs"])


def train_languages(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> Model:
    """Learn from (text, lang) rows: about ``per_language`` documents of each language, drawn by a hash of the text.

    Rows without a language or without letters are ignored. With one language,
    or none, there is nothing to separate and no machine.
    """
    # Only training needs Spark ML; tasks that load this module for its features do without.
    from pyspark.ml.classification import LinearSVC
    from pyspark.ml.functions import array_to_vector

    labelled = labelled.where("lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return Model({}, [])
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))))
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    samples = written(drawn.select("lang", "text").repartition(4).mapInArrow(_features, "lang string, runs array<double>"), "language-samples")
    samples = samples.select("lang", array_to_vector("runs").alias("features")).persist()
    families: dict[str, list[str]] = {}
    for language in sorted(counts):
        families.setdefault(family(language), []).append(language)
    rivals = [({f: families[f] for f in pair}) for pair in combinations(sorted(families), 2)]
    rivals += [{a: [a], b: [b]} for languages in families.values() for a, b in combinations(languages, 2)]
    machines = []
    for classes in rivals:
        (yes, first), (no, second) = classes.items()
        rows = samples.where(F.col("lang").isin(first + second)).withColumn("label", F.col("lang").isin(first).cast("double"))
        fitted = LinearSVC(maxIter=25, regParam=1e-4, standardization=False).fit(rows)
        machines.append(Machine(yes, no, fitted.coefficients.toArray(), fitted.intercept))
    samples.unpersist()
    return Model(families, machines)


def _vote(classes: list[str], machines: dict[tuple[str, str], int], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class with the largest sum of certainties over its pairs, and its mean certainty."""
    if len(classes) == 1:
        return np.zeros(len(margins), np.int64), np.ones(len(margins))
    votes = np.zeros((len(margins), len(classes)))
    for (i, a), (j, b) in combinations(enumerate(classes), 2):
        sure = 1 / (1 + np.exp(-3 * margins[:, machines[a, b]]))
        votes[:, i] += sure
        votes[:, j] += 1 - sure
    best = votes.argmax(1)
    return best, votes[np.arange(len(votes)), best] / (len(classes) - 1)


def predict_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Add lang_pred and score (0 to 1) to documents, judging by ``text`` alone.

    Texts that are null or have no letter are ``und`` with score 0. Columns of
    these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    machines = {(m.yes, m.no): i for i, m in enumerate(model.machines)}
    weights = np.array([m.weights for m in model.machines]).reshape(-1, FEATURES).T
    bias = np.array([m.bias for m in model.machines])
    families = sorted(model.families)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            for low in range(0, len(texts), HELD_TEXTS):
                runs = {low + i: r for i, text in enumerate(texts[low : low + HELD_TEXTS]) if (r := letter_runs(text or "")) is not None}
                if not runs or not families:
                    continue
                rows = np.array(list(runs))
                margins = np.array(list(runs.values())) @ weights + bias
                which, sure = _vote(families, machines, margins)
                for f, name in enumerate(families):
                    own = which == f
                    language, within = _vote(model.families[name], machines, margins[own])
                    scores[rows[own]] = sure[own] * within
                    for row, best in zip(rows[own], language):
                        names[row] = model.families[name][best]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)], [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)


def held_out(doc_id: str = "doc_id"):
    """A third of all documents, by their number: never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model of the documents that are not held out."""
    docs = read(spark, folder, "documents")
    model = train_languages(docs.where(~held_out()).select("text", "lang"))
    return predict_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
