"""Per-site contaminated-panel rates of cleaned panels.

The panel table is reduced to one row per site before it meets the site
table, so the join is between two tables of site count size and the large
table is aggregated map-side (a site holding a large share of rows is merged
in partial aggregates, not in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import ANALYTES
from ..functions.columns import all_present, clamp_negative, encode_label
from ..operators.tasks import in_tasks
from ..sources.tables import read_table


def site_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and month of collection (UTC): mean analytes and flagged share of clean rows, to spot analyzer drift.

    Exact repeats count once. Months are taken from seconds since 1970, so the
    session's time zone plays no part.
    """
    rows = read_table(spark, folder, "panel_results").distinct().withColumn("ca", clamp_negative("ca")).filter(all_present())
    day = F.date_from_unix_date(F.floor(F.unix_seconds("collected_at") / 86_400).cast("int"))
    return rows.groupBy("site_id", F.trunc(day, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_clean"), *[F.avg(a).alias(a) for a in ANALYTES],
        F.avg(encode_label("cont")).alias("flag_rate"))


SITE_DRIFT_SQL = """
WITH r AS (SELECT DISTINCT * FROM panel_results),
c AS (SELECT site_id, CAST(date_trunc('month', collected_at) AS DATE) AS month, cont,
  bun, CASE WHEN ca < 0 THEN 0.0 ELSE ca END AS ca, cl, co2, cret, glu, k, na FROM r
  WHERE bun IS NOT NULL AND NOT isnan(bun) AND ca IS NOT NULL AND NOT isnan(ca)
  AND cl IS NOT NULL AND NOT isnan(cl) AND co2 IS NOT NULL AND NOT isnan(co2)
  AND cret IS NOT NULL AND NOT isnan(cret) AND glu IS NOT NULL AND NOT isnan(glu)
  AND k IS NOT NULL AND NOT isnan(k) AND na IS NOT NULL AND NOT isnan(na))
SELECT site_id, month, count(*) AS n_clean, avg(bun) AS bun, avg(ca) AS ca, avg(cl) AS cl, avg(co2) AS co2,
  avg(cret) AS cret, avg(glu) AS glu, avg(k) AS k, avg(na) AS na,
  avg(CASE WHEN cont = 'NO' THEN 0.0 ELSE 1.0 END) AS flag_rate
FROM c GROUP BY site_id, month
"""


#: Whole rows that one task compares with each other before copies are dropped across tasks.
ROWS_PER_TASK = 250_000


def site_flag_rates(spark: SparkSession, folder: str) -> DataFrame:
    raw = in_tasks(read_table(spark, folder, "panel_results"), ROWS_PER_TASK).distinct()
    ca = F.when(F.col("ca") < 0, F.lit(0.0)).otherwise(F.col("ca"))
    kept = all_present(["bun", "cl", "co2", "cret", "glu", "k", "na"]) & ca.isNotNull() & ~F.isnan(ca)
    per_site = raw.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(kept).alias("n_clean"),
        F.count_if(kept & (encode_label("cont") == 1)).alias("n_flagged"),
    )
    sites = read_table(spark, folder, "sites").select("site_id", "site_code", "kind")
    return per_site.join(sites, "site_id").select(
        "site_id", "site_code", "kind", "n_raw", "n_clean", "n_flagged",
        F.try_divide(F.col("n_flagged"), F.col("n_clean")).alias("flag_rate"))


SITE_FLAG_RATES_SQL = """
WITH r AS (SELECT DISTINCT * FROM panel_results),
c AS (SELECT site_id, cont,
  bun IS NOT NULL AND NOT isnan(bun) AND ca IS NOT NULL AND NOT isnan(ca)
  AND cl IS NOT NULL AND NOT isnan(cl) AND co2 IS NOT NULL AND NOT isnan(co2)
  AND cret IS NOT NULL AND NOT isnan(cret) AND glu IS NOT NULL AND NOT isnan(glu)
  AND k IS NOT NULL AND NOT isnan(k) AND na IS NOT NULL AND NOT isnan(na) AS kept FROM r)
SELECT c.site_id, s.site_code, s.kind, count(*) AS n_raw,
  count(*) FILTER (WHERE kept) AS n_clean,
  count(*) FILTER (WHERE kept AND (cont IS NULL OR cont <> 'NO')) AS n_flagged,
  CASE WHEN count(*) FILTER (WHERE kept) > 0 THEN
    (count(*) FILTER (WHERE kept AND (cont IS NULL OR cont <> 'NO'))) / (count(*) FILTER (WHERE kept)) END AS flag_rate
FROM c JOIN sites s ON c.site_id = s.site_id GROUP BY c.site_id, s.site_code, s.kind
"""
