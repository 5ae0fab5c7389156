"""Jobs over the pre-split training extract: validate, quarantine, inspect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_dir
from ..sources.splits import split_overlap, validate_splits
from ..sources.tables import read_table


def usable_splits(spark: SparkSession, folder: str,
                  quarantine_dir: str | None = None) -> DataFrame:
    """Validated extract rows tagged by split; rejected rows go to a folder.

    The quarantine table holds every rejected row with its ``reason``.
    """
    raw = read_table(spark, folder, "feature_splits")
    usable, rejected = validate_splits(raw)
    quarantine_dir = quarantine_dir or scratch_dir(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(quarantine_dir)
    return usable.select("sample_id", "split", "features", "label")


def load_usable_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Validated rows without writing the quarantine (for model jobs)."""
    usable, _ = validate_splits(read_table(spark, folder, "feature_splits"))
    return usable.select("sample_id", "split", "features", "label")


def quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many extract rows were rejected, by reason."""
    _, rejected = validate_splits(read_table(spark, folder, "feature_splits"))
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


def overlapping_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Samples with more than one distinct extract row, before any training."""
    return split_overlap(read_table(spark, folder, "feature_splits"))


_VALID = """
SELECT DISTINCT sample_id, split, features, label FROM feature_splits
WHERE split IN ('train', 'validation', 'test') AND len(features) = 8
  AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x)))
  AND label IN (0.0, 1.0)
"""

SPLIT_SCAN_SQL = f"""
WITH v AS ({_VALID})
SELECT sample_id, split, features, label FROM v
WHERE sample_id IN (SELECT sample_id FROM v GROUP BY sample_id HAVING count(*) = 1)
"""

SPLIT_OVERLAP_SQL = """
WITH d AS (SELECT DISTINCT sample_id, split, features, label FROM feature_splits)
SELECT sample_id, count(*) AS n_rows, list_sort(list_distinct(list(split))) AS splits,
       count(DISTINCT features) = 1 AS same_features
FROM d GROUP BY sample_id HAVING count(*) > 1
"""
