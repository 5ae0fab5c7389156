"""Column-level rules of the panel recipe, all JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import ANALYTES


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_label(cont: str | Column = "cont") -> Column:
    """0 when the call is exactly ``NO``; 1 otherwise, missing calls included.

    Case and spaces count: ``no``, `` NO`` and NULL are all contaminated.
    """
    return F.when(col_of(cont) == F.lit("NO"), F.lit(0)).otherwise(F.lit(1)).cast("bigint")


def encode_label_signed(cont: str | Column = "cont") -> Column:
    """-1 when the call is exactly ``NO``; +1 otherwise (for generative models)."""
    return F.when(col_of(cont) == F.lit("NO"), F.lit(-1)).otherwise(F.lit(1)).cast("bigint")


def clamp_negative(c: str | Column = "ca") -> Column:
    """Negative values become 0.0; NULL and NaN stay as they are."""
    x = col_of(c)
    return F.when(x < F.lit(0.0), F.lit(0.0)).otherwise(x)


def is_present(c: str | Column) -> Column:
    """True when a numeric value is neither NULL nor NaN."""
    x = col_of(c)
    return x.isNotNull() & ~F.isnan(x)


def all_present(cols: list[str] | None = None) -> Column:
    cond = F.lit(True)
    for c in cols or ANALYTES:
        cond = cond & is_present(c)
    return cond


def portable_hash(tag: str, key: str | Column) -> Column:
    """First eight hex digits of MD5('<tag>:<key>') as a non-negative integer.

    The same value is easy to compute outside Spark, so splits made with it
    can be reproduced by any SQL engine.
    """
    text = F.concat(F.lit(f"{tag}:"), col_of(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def call(score: str | Column = "score", threshold: float | Column = 0.5,
         inclusive: bool = False) -> Column:
    """0/1 call from a score: above the threshold, or at or above it if inclusive."""
    s = col_of(score)
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    cond = (s >= t) if inclusive else (s > t)
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def repair_label(raw: str | Column) -> Column:
    """Continuous sampled label back to 0/1: above 0.5 is 1 (0.5 itself is 0).

    NULL or NaN stay NULL. This equals rounding half to even and clipping.
    """
    x = col_of(raw)
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None))
        .when(x > F.lit(0.5), F.lit(1))
        .otherwise(F.lit(0))
        .cast("bigint")
    )
