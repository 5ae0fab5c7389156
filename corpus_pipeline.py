"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns those it keeps;
the last returns the place of every piece in the packed sequences. ``run`` writes
each stage's result to shared storage before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelguard.llm.decontamination import without_benchmarks
from panelguard.llm.language import UNDETERMINED, predict_languages, train_languages
from panelguard.llm.near_duplicates import without_near_duplicates
from panelguard.llm.packing import pack_documents
from panelguard.llm.personal_data import mask_personal_data
from panelguard.llm.tables import read, written
from panelguard.llm.tokens import tokenizer_definition


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and texts without letters.

    Documents without a ``lang`` get the predicted one. Texts with letters stay even if
    too few documents are labelled to name their language.
    """
    model = train_languages(docs.select("text", "lang"))
    told = (F.col("lang_pred") != UNDETERMINED) | F.col("text").rlike(r"\p{L}")
    # The other columns travel apart, so that none clashes with the prediction's.
    others = F.struct(*(name for name in docs.columns if name != "text")).alias("others")
    named = predict_languages(docs.select("text", others), model).where(told)
    lang = F.coalesce("others.lang", F.nullif("lang_pred", F.lit(UNDETERMINED))).alias("lang")
    return named.select(*(lang if name == "lang" else "text" if name == "text" else F.col("others")[name].alias(name) for name in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: those that share four fifths of their five-word runs."""
    return without_near_duplicates(docs, percent=80)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_benchmarks(docs, read(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; lengths follow the new texts."""
    masked = mask_personal_data(docs)
    return masked.withColumns({name: F.char_length("text").cast(kind) for name, kind in docs.dtypes if name == "n_chars"})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_definition())


STAGES = [
    ("language", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmarks),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
