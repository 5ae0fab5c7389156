"""Validate the pre-split training extract and quarantine bad rows.

A row is usable when its split is train, validation or test, its features
hold exactly eight numbers with no NULL or NaN, and its label is 0.0 or 1.0.
Exact repeated rows count once. A sample that still has more than one
usable row (for example under two splits) is quarantined with all its rows,
so no model trains on one split and is scored on another with the same
sample.

The duplicate check is a single aggregate per sample: the smallest and the
largest row of a sample are equal exactly when the sample has one distinct
row. ``min``/``max`` merge map-side, so a sample holding a third of the
table costs no more than any other. Reports that only mind samples under
several splits can keep the others with ``one_split``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLITS = ["train", "validation", "test"]
WIDTH = 8


def _row_problem() -> F.Column:
    f = F.col("features")
    ok_values = F.forall(f, lambda x: x.isNotNull() & ~F.isnan(x))
    return (
        F.when(F.col("split").isNull() | ~F.col("split").isin(SPLITS), F.lit("unknown split"))
        .when(f.isNull() | (F.size(f) != WIDTH), F.lit("feature vector length"))
        .when(~ok_values, F.lit("missing feature value"))
        .when(F.col("label").isNull() | ~F.col("label").isin(0.0, 1.0), F.lit("label not 0 or 1"))
    )


def valid_rows(raw: DataFrame) -> DataFrame:
    """Rows with a known split, eight numbers and a label, exact repeats once; samples may have several."""
    return raw.select("sample_id", "split", "features", "label").filter(_row_problem().isNull()).distinct()


def validate_splits(raw: DataFrame, one_split: bool = False) -> tuple[DataFrame, DataFrame]:
    """Return (usable rows, rejected rows with a ``reason``).

    A sample with several different rows is rejected; with ``one_split`` only
    if they lie in more than one split.
    """
    checked = raw.select("sample_id", "split", "features", "label",
                         _row_problem().alias("reason"))
    invalid = checked.filter(F.col("reason").isNotNull())
    valid = checked.filter(F.col("reason").isNull()).drop("reason")
    row = F.struct("split") if one_split else F.struct("split", "features", "label")
    per_sample = valid.groupBy("sample_id").agg(
        F.min(row).alias("lo"), F.max(row).alias("hi"))
    clashing = per_sample.filter(F.col("lo") != F.col("hi")).select("sample_id")
    if one_split:
        usable = valid.distinct().join(clashing, "sample_id", "left_anti")
    else:
        usable = per_sample.filter(F.col("lo") == F.col("hi")).select(
            "sample_id", "lo.split", "lo.features", "lo.label")
    quarantined = (
        valid.join(clashing, "sample_id", "left_semi").distinct()
        .withColumn("reason", F.lit(f"sample under more than one {'split' if one_split else 'row'}"))
    )
    rejected = invalid.unionByName(quarantined)
    return usable, rejected


def split_overlap(raw: DataFrame) -> DataFrame:
    """Samples with more than one distinct row: count, splits, same features?"""
    d = raw.select("sample_id", "split", "features", "label").distinct()
    row = F.struct("split", "features", "label")
    clashing = d.groupBy("sample_id").agg(F.min(row).alias("lo"), F.max(row).alias("hi")) \
        .filter(~F.col("lo").eqNullSafe(F.col("hi"))).select("sample_id")
    rows = d.join(clashing, "sample_id", "left_semi")
    return rows.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_set("split")).alias("splits"),
        F.min("features").eqNullSafe(F.max("features")).alias("same_features"),
    )
