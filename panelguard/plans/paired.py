"""Whether one model run ranks samples better than another, or was only lucky.

Both runs are compared on the samples that both scored. A sample's place in a run is the
share of the other label's samples that the run orders correctly against it; AUC
is the mean place of the positives, and the variance of the difference of places gives
the standard error of the difference of two AUCs (DeLong, DeLong and Clarke-Pearson 1988).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as M
from ..session import scratch_dir
from ..sources.tables import read_table

PAIR = ["run_a", "run_b"]


def shared_samples(scores: DataFrame) -> DataFrame:
    """One row per pair of runs and sample that both scored, with the score of each."""
    key = ["sample_id", "split", "label"]
    a, b = (scores.select(*key, F.col("run_id").alias(f"run_{x}"), F.col("score").alias(f"score_{x}")) for x in "ab")
    return a.join(b, key).filter("run_a < run_b").select(*PAIR, "sample_id", "label", "score_a", "score_b")


def places(shared: DataFrame, run: str) -> DataFrame:
    """Per pair and score of run ``a`` or ``b``: the place of positives and of negatives with that score."""
    histogram = M.counts_below(M.score_histogram(shared, PAIR, f"score_{run}"), PAIR)
    totals = histogram.groupBy(*PAIR).agg(F.sum("n_pos").alias("positives"), F.sum("n_neg").alias("negatives"))
    return histogram.join(totals, PAIR).select(
        *PAIR, F.col("score").alias(f"score_{run}"),
        F.try_divide(F.col("neg_below") + F.col("n_neg") / 2, "negatives").alias(f"positive_{run}"),
        F.try_divide(F.col("pos_below") + F.col("n_pos") / 2, "positives").alias(f"negative_{run}"))


def paired_auc_test(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Difference of AUC and its standard error for every two runs with shared samples.

    Exact repeats count once. AUCs are NULL without both labels, and the error with
    fewer than two samples of either. ``out_dir`` keeps the shared samples.
    """
    out_dir = out_dir or scratch_dir(spark, "paired_runs")
    scores = M.valid_scores(read_table(spark, folder, "model_scores"))
    shared_samples(scores).write.mode("overwrite").parquet(out_dir)
    shared = spark.read.parquet(out_dir)
    placed = shared.join(places(shared, "a"), [*PAIR, "score_a"]).join(places(shared, "b"), [*PAIR, "score_b"])
    positive, negative = F.col("label") == 1, F.col("label") == 0
    per_pair = placed.groupBy(*PAIR).agg(
        F.count_if(positive).alias("n_positive"), F.count_if(negative).alias("n_negative"),
        F.avg(F.when(positive, F.col("positive_a"))).alias("auc_a"), F.avg(F.when(positive, F.col("positive_b"))).alias("auc_b"),
        F.var_samp(F.when(positive, F.col("positive_a") - F.col("positive_b"))).alias("v1"),
        F.var_samp(F.when(negative, F.col("negative_a") - F.col("negative_b"))).alias("v0"))
    error = F.when((F.col("n_positive") > 1) & (F.col("n_negative") > 1), F.sqrt(F.col("v1") / F.col("n_positive") + F.col("v0") / F.col("n_negative")))
    return per_pair.select(*PAIR, "n_positive", "n_negative", "auc_a", "auc_b",
                           F.round(F.col("auc_a") - F.col("auc_b"), 9).alias("difference"), F.round(error, 9).alias("std_error"))


PAIRED_AUC_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1)),
j AS (SELECT a.run_id AS run_a, b.run_id AS run_b, a.label, a.score AS sa, b.score AS sb
  FROM s a JOIN s b ON a.sample_id = b.sample_id AND a.split = b.split AND a.label = b.label AND a.run_id < b.run_id),
r AS (SELECT *, count(*) FILTER (WHERE label = 1) OVER p AS n1, count(*) FILTER (WHERE label = 0) OVER p AS n0,
  count(*) FILTER (WHERE label = 0) OVER a AS below_or_at_a0, count(*) FILTER (WHERE label = 1) OVER a AS below_or_at_a1,
  count(*) FILTER (WHERE label = 0) OVER b AS below_or_at_b0, count(*) FILTER (WHERE label = 1) OVER b AS below_or_at_b1,
  count(*) FILTER (WHERE label = 0) OVER ta AS at_a0, count(*) FILTER (WHERE label = 1) OVER ta AS at_a1,
  count(*) FILTER (WHERE label = 0) OVER tb AS at_b0, count(*) FILTER (WHERE label = 1) OVER tb AS at_b1
  FROM j WINDOW p AS (PARTITION BY run_a, run_b), a AS (PARTITION BY run_a, run_b ORDER BY sa), b AS (PARTITION BY run_a, run_b ORDER BY sb),
  ta AS (PARTITION BY run_a, run_b, sa), tb AS (PARTITION BY run_a, run_b, sb)),
q AS (SELECT run_a, run_b, label, n1, n0,
  CASE WHEN label = 1 AND n0 > 0 THEN (below_or_at_a0 - at_a0 / 2) / n0 WHEN label = 0 AND n1 > 0 THEN (below_or_at_a1 - at_a1 / 2) / n1 END AS pa,
  CASE WHEN label = 1 AND n0 > 0 THEN (below_or_at_b0 - at_b0 / 2) / n0 WHEN label = 0 AND n1 > 0 THEN (below_or_at_b1 - at_b1 / 2) / n1 END AS pb
  FROM r)
SELECT run_a, run_b, any_value(n1) AS n_positive, any_value(n0) AS n_negative,
  avg(pa) FILTER (WHERE label = 1) AS auc_a, avg(pb) FILTER (WHERE label = 1) AS auc_b,
  round(avg(pa) FILTER (WHERE label = 1) - avg(pb) FILTER (WHERE label = 1), 9) AS difference,
  CASE WHEN any_value(n1) > 1 AND any_value(n0) > 1 THEN round(sqrt(var_samp(pa - pb) FILTER (WHERE label = 1) / any_value(n1)
    + var_samp(pa - pb) FILTER (WHERE label = 0) / any_value(n0)), 9) END AS std_error
FROM q GROUP BY run_a, run_b
"""
