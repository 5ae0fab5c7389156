"""The cleaning recipe: encode the call, keep the panel, clamp, drop.

All steps are narrow column expressions, so the whole recipe runs in one
scan stage with the completeness filter pushed to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import ANALYTES
from ..functions.columns import all_present, clamp_negative, encode_label, encode_label_signed


def select_panel(df: DataFrame, signed: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Key, the eight analytes in fixed order and the encoded label, then the columns ``keep``."""
    label = encode_label_signed("cont") if signed else encode_label("cont")
    return df.select("sample_id", *ANALYTES, label.alias("label"), *keep)


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows where any analyte is NULL or NaN; other columns do not matter."""
    return df.filter(all_present(cols or ANALYTES))


def clamp_calcium(df: DataFrame) -> DataFrame:
    return df.withColumn("ca", clamp_negative("ca"))


def clean_panel(df: DataFrame, signed: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode, select, clamp negative calcium, drop incomplete rows.

    The label is encoded before rows are dropped, so a missing call counts as
    contaminated. Missing calcium stays missing when clamped and drops the row.
    Repeated rows are kept.
    """
    return drop_incomplete(clamp_calcium(select_panel(df, signed=signed, keep=keep)))


def assemble_features(df: DataFrame, label_type: str = "double") -> DataFrame:
    """Pack the analytes into one ``features`` array next to the label."""
    return df.select(
        "sample_id",
        F.array(*[F.col(a) for a in ANALYTES]).alias("features"),
        F.col("label").cast(label_type).alias("label"),
    )
