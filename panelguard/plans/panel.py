"""Jobs over the raw panel export: scan, clean, profile, order and split.

Each job takes the folder holding the tables. Jobs that write results take
an output folder; without one they write below the session's checkpoint
folder, which a cluster points at shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import ANALYTES
from ..functions.columns import encode_label, encode_label_signed, clamp_negative
from ..operators import clean, moments, order
from ..session import scratch_dir
from ..sources.tables import csv_panel_scan, panel_scan, read_table, write_panel_csv


def raw_panels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "panel_results")


def clean_panels(spark: SparkSession, folder: str, signed: bool = False) -> DataFrame:
    """The cleaned panel table: key, eight analytes, 0/1 (or -1/+1) label."""
    return clean.clean_panel(raw_panels(spark, folder), signed=signed)


def scan_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Key, analytes (NaN as NULL) and the call, read with a declared schema."""
    return panel_scan(spark, folder)


def label_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Key, call and the 0/1 label (exactly ``NO`` is clean)."""
    return raw_panels(spark, folder).select("sample_id", "cont", encode_label("cont").alias("label"))


def label_panels_signed(spark: SparkSession, folder: str) -> DataFrame:
    """Key, call and the -1/+1 label used by the generative models."""
    return raw_panels(spark, folder).select(
        "sample_id", "cont", encode_label_signed("cont").alias("label"))


def select_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Key, analytes unchanged and the encoded label; nothing else."""
    return clean.select_panel(raw_panels(spark, folder))


def clamp_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Negative calcium becomes 0; every other value stays as it is."""
    raw = raw_panels(spark, folder)
    return raw.select("sample_id", *[clamp_negative(a).alias(a) if a == "ca" else F.col(a)
                                     for a in ANALYTES])


def complete_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with all eight analytes present (neither NULL nor NaN)."""
    raw = raw_panels(spark, folder)
    return clean.drop_incomplete(raw).select("sample_id", *ANALYTES, "cont")


def write_clean_panels(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean the panels, write them as Parquet and return the written table."""
    out_dir = out_dir or scratch_dir(spark, "clean_panel")
    clean_panels(spark, folder).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def import_panel_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export the raw panels as CSV, read the export back and write the clean panel table.

    ``out_dir`` keeps the export (``csv``) and the clean table (``clean``), which is returned.
    """
    out_dir = out_dir or scratch_dir(spark, "csv_import")
    write_panel_csv(raw_panels(spark, folder), f"{out_dir}/csv")
    clean.clean_panel(csv_panel_scan(spark, f"{out_dir}/csv")).write.mode("overwrite").parquet(f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/clean")


def panel_features(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned panels as (sample_id, features array, label double)."""
    return clean.assemble_features(clean_panels(spark, folder))


def panel_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of each cleaned analyte."""
    return moments.moments_frame(clean_panels(spark, folder))


def standardized_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned panels with each analyte z-scored over all cleaned rows."""
    c = clean_panels(spark, folder)
    return moments.standardize(c, moments.fit_moments(c))


def destandardized_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize, then map back with the same moments (a round trip)."""
    c = clean_panels(spark, folder)
    m = moments.fit_moments(c)
    return moments.destandardize(moments.standardize(c, m), m)


def panel_prior(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, contaminated rows and their share among cleaned panels."""
    return moments.class_prior(clean_panels(spark, folder))


def panel_row_at(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """The cleaned row at position n in (sample_id, analytes, label) order."""
    return order.row_at(clean_panels(spark, folder), n)


def identified_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned panels with ``identity``, which tells the results of one sample apart.

    Random order uses it, so that a sample with many results is spread over
    the whole order.
    """
    identity = F.xxhash64("sample_id", "accession", "collected_at", "resulted_at")
    return clean.clean_panel(raw_panels(spark, folder).withColumn("identity", identity), keep=("identity",))


def shuffled_panels(spark: SparkSession, folder: str, seed: int = order.SEED) -> DataFrame:
    """Cleaned panels with a random position 0..N-1 each."""
    return order.shuffle_rows(identified_panels(spark, folder), seed, "identity").drop("identity")


def split_panels_two_way(spark: SparkSession, folder: str, seed: int = order.SEED) -> DataFrame:
    """Exactly floor(0.2N) test rows at random, the rest train."""
    return order.exact_split(identified_panels(spark, folder), order.floor_test, seed, "identity").drop("identity")


def split_panels_three_way(spark: SparkSession, folder: str, seed: int = order.SEED,
                           out_dir: str | None = None) -> DataFrame:
    """floor(0.2N) test, floor(0.2N) validation, rest train; written by split."""
    out_dir = out_dir or scratch_dir(spark, "split_three_way")
    split = order.exact_split(identified_panels(spark, folder), order.floor_test_val, seed, "identity").drop("identity")
    split.write.mode("overwrite").partitionBy("split").parquet(out_dir)
    return spark.read.parquet(out_dir).select("sample_id", *ANALYTES, "label", "split")


def split_panels_rounded(spark: SparkSession, folder: str, seed: int = order.SEED) -> DataFrame:
    """round(0.6N) train, round(0.2N) validation, rest test, at random."""
    return order.exact_split(identified_panels(spark, folder), order.rounded_train_val, seed, "identity").drop("identity")


def write_hashed_split(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Hashed 60/20/20 split written partitioned by split and read back."""
    out_dir = out_dir or scratch_dir(spark, "split_write")
    order.hashed_split(clean_panels(spark, folder)).write.mode("overwrite") \
        .partitionBy("split").parquet(out_dir)
    return spark.read.parquet(out_dir).select("sample_id", *ANALYTES, "label", "split")


def bootstrap_panels(spark: SparkSession, folder: str, n: int | None = None,
                     seed: int = order.SEED) -> DataFrame:
    """Exactly n cleaned rows drawn uniformly with replacement."""
    return order.bootstrap_sample(clean_panels(spark, folder), n, seed)


# ---- SQL statements of the same results, for checking with another engine ----

CLEAN_PANEL_SQL = """
SELECT sample_id, bun, CASE WHEN ca < 0 THEN 0.0 ELSE ca END AS ca, cl, co2, cret, glu, k, na,
       CAST(CASE WHEN cont = 'NO' THEN 0 ELSE 1 END AS BIGINT) AS label
FROM panel_results
WHERE bun IS NOT NULL AND NOT isnan(bun) AND ca IS NOT NULL AND NOT isnan(ca)
  AND cl IS NOT NULL AND NOT isnan(cl) AND co2 IS NOT NULL AND NOT isnan(co2)
  AND cret IS NOT NULL AND NOT isnan(cret) AND glu IS NOT NULL AND NOT isnan(glu)
  AND k IS NOT NULL AND NOT isnan(k) AND na IS NOT NULL AND NOT isnan(na)
"""

PANEL_SCAN_SQL = """
SELECT sample_id,
  CASE WHEN isnan(bun) THEN NULL ELSE bun END AS bun, CASE WHEN isnan(ca) THEN NULL ELSE ca END AS ca,
  CASE WHEN isnan(cl) THEN NULL ELSE cl END AS cl, CASE WHEN isnan(co2) THEN NULL ELSE co2 END AS co2,
  CASE WHEN isnan(cret) THEN NULL ELSE cret END AS cret, CASE WHEN isnan(glu) THEN NULL ELSE glu END AS glu,
  CASE WHEN isnan(k) THEN NULL ELSE k END AS k, CASE WHEN isnan(na) THEN NULL ELSE na END AS na, cont
FROM panel_results
"""

ENCODE_LABEL_SQL = """
SELECT sample_id, cont, CAST(CASE WHEN cont = 'NO' THEN 0 ELSE 1 END AS BIGINT) AS label
FROM panel_results
"""

ENCODE_LABEL_SIGNED_SQL = """
SELECT sample_id, cont, CAST(CASE WHEN cont = 'NO' THEN -1 ELSE 1 END AS BIGINT) AS label
FROM panel_results
"""

SELECT_PANEL_SQL = """
SELECT sample_id, bun, ca, cl, co2, cret, glu, k, na,
       CAST(CASE WHEN cont = 'NO' THEN 0 ELSE 1 END AS BIGINT) AS label
FROM panel_results
"""

CLAMP_NEGATIVE_SQL = """
SELECT sample_id, bun, CASE WHEN ca < 0 THEN 0.0 ELSE ca END AS ca, cl, co2, cret, glu, k, na
FROM panel_results
"""

DROP_INCOMPLETE_SQL = """
SELECT sample_id, bun, ca, cl, co2, cret, glu, k, na, cont
FROM panel_results
WHERE bun IS NOT NULL AND NOT isnan(bun) AND ca IS NOT NULL AND NOT isnan(ca)
  AND cl IS NOT NULL AND NOT isnan(cl) AND co2 IS NOT NULL AND NOT isnan(co2)
  AND cret IS NOT NULL AND NOT isnan(cret) AND glu IS NOT NULL AND NOT isnan(glu)
  AND k IS NOT NULL AND NOT isnan(k) AND na IS NOT NULL AND NOT isnan(na)
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT sample_id, [bun, ca, cl, co2, cret, glu, k, na] AS features, CAST(label AS DOUBLE) AS label
FROM ({CLEAN_PANEL_SQL})
"""

FEATURE_MOMENTS_SQL = f"""
WITH c AS ({CLEAN_PANEL_SQL})
SELECT 'bun' AS feature, avg(bun) AS mean, stddev_pop(bun) AS std FROM c UNION ALL
SELECT 'ca', avg(ca), stddev_pop(ca) FROM c UNION ALL
SELECT 'cl', avg(cl), stddev_pop(cl) FROM c UNION ALL
SELECT 'co2', avg(co2), stddev_pop(co2) FROM c UNION ALL
SELECT 'cret', avg(cret), stddev_pop(cret) FROM c UNION ALL
SELECT 'glu', avg(glu), stddev_pop(glu) FROM c UNION ALL
SELECT 'k', avg(k), stddev_pop(k) FROM c UNION ALL
SELECT 'na', avg(na), stddev_pop(na) FROM c
"""

_Z = ", ".join(
    f"CASE WHEN s.s_{a} > 0 THEN (c.{a} - s.m_{a}) / s.s_{a} ELSE 0.0 END AS {a}" for a in ANALYTES)
_M = ", ".join(f"avg({a}) AS m_{a}, stddev_pop({a}) AS s_{a}" for a in ANALYTES)

STANDARDIZE_SQL = f"""
WITH c AS ({CLEAN_PANEL_SQL}), s AS (SELECT {_M} FROM c)
SELECT c.sample_id, {_Z}, c.label FROM c CROSS JOIN s
"""

DESTANDARDIZE_SQL = CLEAN_PANEL_SQL

CLASS_PRIOR_SQL = f"""
SELECT count(*) AS n_rows, count(*) FILTER (WHERE label = 1) AS n_positive,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE label = 1)) / count(*) END AS prior
FROM ({CLEAN_PANEL_SQL})
"""

ROW_AT_SQL = f"""
SELECT * FROM ({CLEAN_PANEL_SQL})
ORDER BY sample_id, bun, ca, cl, co2, cret, glu, k, na, label
LIMIT 1 OFFSET 1000
"""

SPLIT_WRITE_SQL = f"""
WITH c AS ({CLEAN_PANEL_SQL}),
h AS (SELECT *, CAST(('0x' || substr(md5('4321:' || CAST(sample_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 AS h FROM c)
SELECT sample_id, bun, ca, cl, co2, cret, glu, k, na, label,
       CASE WHEN h < 60 THEN 'train' WHEN h < 80 THEN 'validation' ELSE 'test' END AS split
FROM h
"""
