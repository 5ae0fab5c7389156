"""Delta checks: each panel against the same patient's previous one.

A laboratory notices contaminated or swapped samples by analytes that change more
between two draws than a patient's own can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import ANALYTES
from ..operators.clean import clean_panel
from ..session import checkpoint_dir
from ..sources.tables import read_table

DRAW = ["patient_ref", "collected_at"]


def previous_draws(panels: DataFrame) -> DataFrame:
    """Per patient and time of collection, the panel of the patient's latest earlier collection as ``previous``.

    Of several panels collected at one time, the one resulted last counts, then the
    highest sample number, then the highest analytes. Draws are sorted in ranges
    of patient and time, so a patient with a large share of all rows is spread over
    many tasks; a range's first draw looks at the last one of the ranges before.
    """
    checkpoint_dir(panels.sparkSession)
    last = F.max(F.struct("resulted_at", "sample_id", *ANALYTES))
    draws = panels.groupBy(*DRAW).agg(last.alias("last")).repartitionByRange(*DRAW)
    draws = draws.withColumn("part", F.spark_partition_id()).checkpoint()
    # One row per range: the last draw of all ranges before it.
    ends = draws.groupBy("part").agg(F.max(F.struct(*DRAW, "last")).alias("end"))
    ends = ends.select("part", F.lag("end").over(Window.orderBy("part")).alias("before"))
    own = F.lag(F.struct("collected_at", "last")).over(Window.partitionBy("part", "patient_ref").orderBy("collected_at"))
    carried = F.when(F.col("before.patient_ref") == F.col("patient_ref"), F.struct("before.collected_at", "before.last"))
    return draws.withColumn("own", own).join(F.broadcast(ends), "part").select(*DRAW, F.coalesce("own", carried).alias("previous"))


def patient_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean panel with the change of each analyte since the patient's previous panel.

    Exact repeats count once, corrected results are rows of their own, and pending
    ones take part. A patient's first panels have no changes (NULL).
    """
    raw = read_table(spark, folder, "panel_results").distinct()
    panels = clean_panel(raw, keep=("patient_ref", "collected_at", "resulted_at"))
    before = F.col("previous.last")
    hours = (F.unix_micros("collected_at") - F.unix_micros("previous.collected_at")) / F.lit(3.6e9)
    return panels.join(previous_draws(panels), DRAW, "left").select(
        "sample_id", *DRAW, "resulted_at", "label", before["sample_id"].alias("previous_sample_id"), hours.alias("hours_since"),
        *[(F.col(a) - before[a]).alias(a) for a in ANALYTES])


PATIENT_DELTAS_SQL = """
WITH c AS (SELECT sample_id, patient_ref, collected_at, resulted_at, CASE WHEN cont = 'NO' THEN 0 ELSE 1 END AS label,
  bun, CASE WHEN ca < 0 THEN 0.0 ELSE ca END AS ca, cl, co2, cret, glu, k, na FROM (SELECT DISTINCT * FROM panel_results)
  WHERE bun IS NOT NULL AND NOT isnan(bun) AND ca IS NOT NULL AND NOT isnan(ca)
  AND cl IS NOT NULL AND NOT isnan(cl) AND co2 IS NOT NULL AND NOT isnan(co2)
  AND cret IS NOT NULL AND NOT isnan(cret) AND glu IS NOT NULL AND NOT isnan(glu)
  AND k IS NOT NULL AND NOT isnan(k) AND na IS NOT NULL AND NOT isnan(na)),
d AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY patient_ref, collected_at
  ORDER BY resulted_at DESC NULLS LAST, sample_id DESC, bun DESC, ca DESC, cl DESC, co2 DESC, cret DESC, glu DESC, k DESC, na DESC) = 1)
SELECT c.sample_id, c.patient_ref, c.collected_at, c.resulted_at, c.label, d.sample_id AS previous_sample_id,
  (epoch_us(c.collected_at) - epoch_us(d.collected_at)) / 3.6e9 AS hours_since,
  c.bun - d.bun AS bun, c.ca - d.ca AS ca, c.cl - d.cl AS cl, c.co2 - d.co2 AS co2,
  c.cret - d.cret AS cret, c.glu - d.glu AS glu, c.k - d.k AS k, c.na - d.na AS na
FROM c ASOF LEFT JOIN d ON c.patient_ref = d.patient_ref AND c.collected_at > d.collected_at
"""
