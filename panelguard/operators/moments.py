"""Per-analyte moments, z-scores and the class prior.

Moments are one global aggregate (partial per task, merged once), collected
as sixteen numbers and embedded in later plans as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import ANALYTES


@dataclass(frozen=True)
class Moments:
    """Mean and population standard deviation per feature."""

    names: tuple[str, ...]
    mean: tuple[float, ...]
    std: tuple[float, ...]

    def as_rows(self):
        return list(zip(self.names, self.mean, self.std))


def moments_frame(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per feature: ``feature``, ``mean``, ``std`` (divide by N)."""
    cols = cols or ANALYTES
    agg = df.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)],
    )
    stacked = ", ".join(f"'{c}', m_{i}, s_{i}" for i, c in enumerate(cols))
    return agg.selectExpr(f"stack({len(cols)}, {stacked}) as (feature, mean, std)")


def fit_moments(df: DataFrame, cols: list[str] | None = None) -> Moments:
    cols = cols or ANALYTES
    row = df.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)],
    ).first()
    means = tuple(float(row[f"m_{i}"]) if row[f"m_{i}"] is not None else 0.0 for i in range(len(cols)))
    stds = tuple(float(row[f"s_{i}"]) if row[f"s_{i}"] is not None else 0.0 for i in range(len(cols)))
    return Moments(tuple(cols), means, stds)


def standardize(df: DataFrame, m: Moments) -> DataFrame:
    """(x - mean) / std per feature; a constant feature maps to 0."""
    out = df
    for c, mu, sd in zip(m.names, m.mean, m.std):
        z = (F.col(c) - F.lit(mu)) / F.lit(sd) if sd > 0 else F.lit(0.0)
        out = out.withColumn(c, z.cast("double"))
    return out


def destandardize(df: DataFrame, m: Moments) -> DataFrame:
    """z * std + mean per feature, back to original units."""
    out = df
    for c, mu, sd in zip(m.names, m.mean, m.std):
        out = out.withColumn(c, (F.col(c) * F.lit(sd) + F.lit(mu)).cast("double"))
    return out


def standardize_array(col: str, m: Moments):
    """Z-score each element of an array column by position."""
    mu = F.array(*[F.lit(v) for v in m.mean])
    sd = F.array(*[F.lit(v if v > 0 else 0.0) for v in m.std])
    return F.zip_with(
        F.zip_with(F.col(col), mu, lambda x, a: x - a),
        sd,
        lambda d, s: F.when(s > 0, d / s).otherwise(F.lit(0.0)),
    )


def array_moments(df: DataFrame, col: str, width: int) -> Moments:
    """Moments of the elements of a fixed-width array column."""
    row = df.agg(
        *[F.avg(F.col(col)[i]).alias(f"m_{i}") for i in range(width)],
        *[F.stddev_pop(F.col(col)[i]).alias(f"s_{i}") for i in range(width)],
    ).first()
    means = tuple(float(row[f"m_{i}"] or 0.0) for i in range(width))
    stds = tuple(float(row[f"s_{i}"] or 0.0) for i in range(width))
    return Moments(tuple(f"f{i}" for i in range(width)), means, stds)


def class_prior(df: DataFrame, label: str = "label") -> DataFrame:
    """Row count, positive count and their ratio (NULL for an empty table)."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(label) > 0).alias("n_positive"),
    ).select(
        "n_rows",
        "n_positive",
        F.try_divide(F.col("n_positive"), F.col("n_rows")).alias("prior"),
    )
