"""Jobs over exported model scores: calls, confusion counts, rates, AUC.

Each job filters the scores to usable rows (a score that is neither NULL nor
NaN, a 0/1 label, exact repeated rows once) and reduces them to a score
histogram per run, from which all metrics follow (see operators.metrics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import call, is_present
from ..operators import metrics as M
from ..session import scratch_dir
from ..sources.tables import read_table

THRESHOLD = 0.5


def usable_scores(spark: SparkSession, folder: str, split: str | None = None) -> DataFrame:
    s = read_table(spark, folder, "model_scores")
    if split is not None:
        s = s.filter(F.col("split") == F.lit(split))
    return M.valid_scores(s)


def _hist(spark, folder, by=("run_id",), split=None) -> DataFrame:
    """The score histogram, materialized once: every metric of a job reads it."""
    return M.materialize(M.score_histogram(usable_scores(spark, folder, split), list(by)), list(by))


def run_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: tn, fp, fn, tp of calls ``score > 0.5``."""
    called = usable_scores(spark, folder).withColumn("prediction", call("score", THRESHOLD))
    return M.confusion(called, ["run_id"]).select("run_id", "tn", "fp", "fn", "tp")


def run_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    c = run_confusion(spark, folder)
    return c.select("run_id", (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")).alias("n_rows"),
                    M.accuracy().alias("accuracy"))


def run_lift(spark: SparkSession, folder: str) -> DataFrame:
    return run_confusion(spark, folder).select("run_id", M.round5(M.baseline_lift()).alias("lift"))


def run_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return run_confusion(spark, folder).select("run_id", M.round5(M.sensitivity()).alias("sensitivity"))


def run_specificity(spark: SparkSession, folder: str) -> DataFrame:
    return run_confusion(spark, folder).select("run_id", M.round5(M.specificity()).alias("specificity"))


def run_predictive_values(spark: SparkSession, folder: str) -> DataFrame:
    return run_confusion(spark, folder).select("run_id", M.ppv().alias("ppv"), M.npv().alias("npv"))


def run_balanced_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return run_confusion(spark, folder).select("run_id", M.balanced_accuracy().alias("balanced_auc"))


def run_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: exact ROC AUC of scores, ties counting half."""
    return M.auc_from_histogram(_hist(spark, folder), ["run_id"]) \
        .select("run_id", "n_positive", "n_negative", "auc")


def run_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and distinct score: the rates of calls at or above it, to choose a run's cut."""
    points = M.counts_below(_hist(spark, folder), ["run_id"])
    totals = points.groupBy("run_id").agg(F.sum("n_pos").alias("positives"), F.sum("n_neg").alias("negatives"))
    tp, fp = F.col("positives") - F.col("pos_below"), F.col("negatives") - F.col("neg_below")
    return points.join(totals, "run_id").select(
        "run_id", F.col("score").alias("threshold"), tp.alias("tp"), fp.alias("fp"),
        F.try_divide(tp, "positives").alias("sensitivity"), F.try_divide(fp, "negatives").alias("false_positive_rate"))


ROC_CURVE_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1)),
h AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM s GROUP BY run_id, score),
c AS (SELECT run_id, score AS threshold,
  CAST(sum(p) OVER (PARTITION BY run_id ORDER BY score DESC) AS BIGINT) AS tp,
  CAST(sum(n) OVER (PARTITION BY run_id ORDER BY score DESC) AS BIGINT) AS fp,
  sum(p) OVER (PARTITION BY run_id) AS all_p, sum(n) OVER (PARTITION BY run_id) AS all_n FROM h)
SELECT run_id, threshold, tp, fp, CASE WHEN all_p > 0 THEN tp / all_p END AS sensitivity,
  CASE WHEN all_n > 0 THEN fp / all_n END AS false_positive_rate FROM c
"""


def run_auc_binned(spark: SparkSession, folder: str, max_error: float = 0.01) -> DataFrame:
    """Per run: ROC AUC from logit-spaced score bins, within ``max_error`` of the exact value."""
    def rows_of(runs: DataFrame) -> DataFrame:
        return usable_scores(spark, folder).join(runs.select("run_id"), "run_id", "left_semi")

    # Rows go straight into bins: one aggregate, no distinct-score table.
    rows = usable_scores(spark, folder).select(
        "run_id", "score", (F.col("label") == 1).cast("bigint").alias("n_pos"),
        (F.col("label") == 0).cast("bigint").alias("n_neg"))
    binned = M.approx_auc_from_histogram(rows, ["run_id"])
    # Runs whose scores lie too close together for the bins are ranked exactly.
    close = F.coalesce(F.col("error") > max_error, F.lit(False))
    exact = M.auc_from_histogram(M.score_histogram(rows_of(binned.filter(close)), ["run_id"]), ["run_id"])
    a = binned.filter(~close).drop("error").unionByName(exact)
    return a.select("run_id", (F.col("n_positive") + F.col("n_negative")).alias("n_rows"), "auc")


def run_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    return M.log_loss_from_histogram(M.score_histogram(usable_scores(spark, folder), ["run_id"]), ["run_id"])


def run_positive_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: distinct rows, scores above 0.4, rows labelled positive."""
    s = read_table(spark, folder, "model_scores").distinct()
    return s.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_present("score") & (F.col("score") > F.lit(0.4))).alias("n_score_above"),
        F.count_if(F.col("label") > 0).alias("n_label_positive"),
    )


def threshold_scores(spark: SparkSession, folder: str, t: float = THRESHOLD,
                     inclusive: bool = False) -> DataFrame:
    """Per (run, sample): the score and its 0/1 call at threshold ``t``."""
    s = read_table(spark, folder, "model_scores").filter(is_present("score")).distinct()
    return s.select("run_id", "sample_id", "score", call("score", t, inclusive).alias("prediction"))


_OUTCOMES = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}


def filter_outcome(spark: SparkSession, folder: str, outcome: str = "tp") -> DataFrame:
    """Scored rows of one outcome class: tp, fp, fn or tn."""
    pred, lab = _OUTCOMES[outcome]
    s = usable_scores(spark, folder)
    return s.filter((call("score", THRESHOLD) == pred) & (F.col("label") == lab)) \
        .select("run_id", "sample_id", "split", "score", "label")


def _report(hist: DataFrame, by: list[str]) -> DataFrame:
    conf = M.confusion_from_histogram(hist, by, THRESHOLD)
    auc = M.auc_from_histogram(hist, by).select(*by, "auc")
    return conf.join(auc, by)


def test_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, on test rows: AUC, accuracy, lift, sensitivity, specificity."""
    r = _report(_hist(spark, folder, split="test"), ["run_id"])
    return r.select("run_id", "auc", M.accuracy().alias("accuracy"),
                    M.round5(M.baseline_lift()).alias("lift"),
                    M.round5(M.sensitivity()).alias("sensitivity"),
                    M.round5(M.specificity()).alias("specificity"))


def training_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, on training rows: AUC, accuracy and lift over baseline."""
    r = _report(_hist(spark, folder, split="train"), ["run_id"])
    return r.select("run_id", "auc", M.accuracy().alias("accuracy"),
                    M.round5(M.baseline_lift()).alias("lift"))


def split_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and split: AUC, four rates under their true names, accuracy."""
    r = _report(_hist(spark, folder, by=("run_id", "split")), ["run_id", "split"])
    return r.select("run_id", "split", "auc", M.sensitivity().alias("sensitivity"),
                    M.specificity().alias("specificity"), M.ppv().alias("ppv"),
                    M.npv().alias("npv"), M.accuracy().alias("accuracy"))


def run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One row per known run: kind, scored split, AUC and rates at its threshold.

    Scores are reduced to the per-run histogram before the join with the run
    table, so the join sees one row per distinct score, not one per row.
    """
    runs = read_table(spark, folder, "model_runs").select(
        "run_id", "model_kind", "scored_split", "threshold")
    hist = _hist(spark, folder).join(runs.select("run_id", "threshold"), "run_id")
    conf = M.confusion_from_histogram(hist, ["run_id"], F.col("threshold"))
    auc = M.auc_from_histogram(hist.drop("threshold"), ["run_id"]).select("run_id", "auc")
    return conf.join(auc, "run_id").join(runs.drop("threshold"), "run_id").select(
        "run_id", "model_kind", "scored_split",
        (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")).alias("n_rows"),
        "auc", M.accuracy().alias("accuracy"), M.sensitivity().alias("sensitivity"),
        M.specificity().alias("specificity"))


def classifier_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per model kind: number of runs, mean and best test AUC and the best run."""
    runs = read_table(spark, folder, "model_runs").select("run_id", "model_kind")
    hist = _hist(spark, folder, split="test").join(runs.select("run_id"), "run_id", "left_semi")
    auc = M.auc_from_histogram(hist, ["run_id"]).filter(F.col("auc").isNotNull()) \
        .join(runs, "run_id")
    best = F.max_by(F.struct(F.col("auc"), F.col("run_id")),
                    F.struct(F.col("auc"), (-F.col("run_id")).alias("neg_run")))
    return auc.groupBy("model_kind").agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("auc").alias("mean_auc"), best.alias("b")
    ).select("model_kind", "n_runs", "mean_auc", F.col("b.auc").alias("best_auc"),
             F.col("b.run_id").alias("best_run_id"))


def export_predictions(spark: SparkSession, folder: str, run_id: int | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Write (sample_id, score, label) of one run's test rows and read them back.

    Without a ``run_id`` the lowest run id present in the scores is exported.
    """
    s = usable_scores(spark, folder, split="test")
    if run_id is None:
        first = read_table(spark, folder, "model_scores").agg(F.min("run_id")).first()[0]
        run_id = -1 if first is None else int(first)
    out_dir = out_dir or scratch_dir(spark, "prediction_export")
    s.filter(F.col("run_id") == F.lit(int(run_id))).select("sample_id", "score", "label") \
        .write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


# ---- SQL statements of the same results -------------------------------------

USABLE_SCORES_SQL = """
SELECT DISTINCT run_id, sample_id, split, score, label FROM model_scores
WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1)
"""

CONFUSION_SQL = f"""
SELECT run_id,
  count(*) FILTER (WHERE score <= 0.5 AND label = 0) AS tn,
  count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
  count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn,
  count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp
FROM ({USABLE_SCORES_SQL}) GROUP BY run_id
"""

ACCURACY_SQL = f"""
SELECT run_id, tn + fp + fn + tp AS n_rows, (tp + tn) / (tn + fp + fn + tp) AS accuracy
FROM ({CONFUSION_SQL})
"""

BASELINE_LIFT_SQL = f"""
SELECT run_id, CASE WHEN tn + fp > 0 THEN
  round(100.0 * (((tp + tn) / (tn + fp + fn + tp)) / ((tn + fp) / (tn + fp + fn + tp)) - 1), 5) END AS lift
FROM ({CONFUSION_SQL})
"""

SENSITIVITY_SQL = f"""
SELECT run_id, CASE WHEN tp + fn > 0 THEN round(tp / (tp + fn), 5) END AS sensitivity FROM ({CONFUSION_SQL})
"""

SPECIFICITY_SQL = f"""
SELECT run_id, CASE WHEN tn + fp > 0 THEN round(tn / (tn + fp), 5) END AS specificity FROM ({CONFUSION_SQL})
"""

PREDICTIVE_VALUES_SQL = f"""
SELECT run_id, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS ppv,
       CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END AS npv FROM ({CONFUSION_SQL})
"""

HARD_LABEL_AUC_SQL = f"""
SELECT run_id, CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS balanced_auc
FROM ({CONFUSION_SQL})
"""

# Exact AUC by pair counting, written out as a rank-sum over distinct scores.
_AUC_CORE = """
h AS (SELECT {by}, score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
      FROM s GROUP BY {by}, score),
c AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY {by} ORDER BY score
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM h),
a AS (SELECT {by}, sum(p) AS n_positive, sum(n) AS n_negative, sum(p * (below + n / 2.0)) AS u FROM c GROUP BY {by})
"""

ROC_AUC_SQL = f"""
WITH s AS ({USABLE_SCORES_SQL}), {_AUC_CORE.format(by='run_id')}
SELECT run_id, n_positive, n_negative,
  CASE WHEN n_positive > 0 AND n_negative > 0 THEN u / (n_positive * n_negative) END AS auc FROM a
"""

LOG_LOSS_SQL = f"""
SELECT run_id, count(*) AS n_rows,
  avg(-(label * ln(least(greatest(score, 1e-7), 1 - 1e-7)) + (1 - label) * ln(1 - least(greatest(score, 1e-7), 1 - 1e-7)))) AS log_loss
FROM ({USABLE_SCORES_SQL}) GROUP BY run_id
"""

POSITIVE_COUNTS_SQL = """
SELECT run_id, count(*) AS n_rows,
  count(*) FILTER (WHERE score > 0.4 AND NOT isnan(score)) AS n_score_above,
  count(*) FILTER (WHERE label > 0) AS n_label_positive
FROM (SELECT DISTINCT * FROM model_scores) GROUP BY run_id
"""

THRESHOLD_SCORE_SQL = """
SELECT DISTINCT run_id, sample_id, score, CAST(CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS BIGINT) AS prediction
FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score)
"""

FILTER_OUTCOME_SQL = f"""
SELECT run_id, sample_id, split, score, label FROM ({USABLE_SCORES_SQL}) WHERE score > 0.5 AND label = 1
"""


def _report_sql(split: str | None, by: str) -> str:
    where = f"WHERE split = '{split}'" if split else ""
    return f"""
WITH s AS (SELECT * FROM ({USABLE_SCORES_SQL}) {where}), {_AUC_CORE.format(by=by)},
k AS (SELECT {by},
  count(*) FILTER (WHERE score <= 0.5 AND label = 0) AS tn, count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
  count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp
  FROM s GROUP BY {by})
SELECT k.*, CASE WHEN n_positive > 0 AND n_negative > 0 THEN u / (n_positive * n_negative) END AS auc
FROM k JOIN a USING ({by})
"""


TEST_REPORT_SQL = f"""
SELECT run_id, auc, (tp + tn) / (tn + fp + fn + tp) AS accuracy,
  CASE WHEN tn + fp > 0 THEN round(100.0 * (((tp + tn) / (tn + fp + fn + tp)) / ((tn + fp) / (tn + fp + fn + tp)) - 1), 5) END AS lift,
  CASE WHEN tp + fn > 0 THEN round(tp / (tp + fn), 5) END AS sensitivity,
  CASE WHEN tn + fp > 0 THEN round(tn / (tn + fp), 5) END AS specificity
FROM ({_report_sql('test', 'run_id')})
"""

TRAINING_REPORT_SQL = f"""
SELECT run_id, auc, (tp + tn) / (tn + fp + fn + tp) AS accuracy,
  CASE WHEN tn + fp > 0 THEN round(100.0 * (((tp + tn) / (tn + fp + fn + tp)) / ((tn + fp) / (tn + fp + fn + tp)) - 1), 5) END AS lift
FROM ({_report_sql('train', 'run_id')})
"""

SPLIT_REPORT_SQL = f"""
SELECT run_id, split, auc,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
  CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS ppv,
  CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END AS npv,
  (tp + tn) / (tn + fp + fn + tp) AS accuracy
FROM ({_report_sql(None, 'run_id, split')})
"""

RUN_REPORTS_SQL = f"""
WITH s AS (SELECT u.*, r.threshold FROM ({USABLE_SCORES_SQL}) u JOIN model_runs r USING (run_id)),
{_AUC_CORE.format(by='run_id')},
k AS (SELECT run_id,
  count(*) FILTER (WHERE score <= threshold AND label = 0) AS tn, count(*) FILTER (WHERE score > threshold AND label = 0) AS fp,
  count(*) FILTER (WHERE score <= threshold AND label = 1) AS fn, count(*) FILTER (WHERE score > threshold AND label = 1) AS tp
  FROM s GROUP BY run_id)
SELECT k.run_id, r.model_kind, r.scored_split, tn + fp + fn + tp AS n_rows,
  CASE WHEN n_positive > 0 AND n_negative > 0 THEN u / (n_positive * n_negative) END AS auc,
  (tp + tn) / (tn + fp + fn + tp) AS accuracy,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
  CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity
FROM k JOIN a USING (run_id) JOIN model_runs r USING (run_id)
"""

CLASSIFIER_COMPARISON_SQL = f"""
WITH s AS (SELECT u.* FROM ({USABLE_SCORES_SQL}) u WHERE split = 'test' AND run_id IN (SELECT run_id FROM model_runs)),
{_AUC_CORE.format(by='run_id')},
r AS (SELECT a.run_id, m.model_kind, u / (n_positive * n_negative) AS auc
      FROM a JOIN model_runs m USING (run_id) WHERE n_positive > 0 AND n_negative > 0)
SELECT model_kind, count(*) AS n_runs, avg(auc) AS mean_auc, max(auc) AS best_auc,
       arg_max(run_id, (auc, -run_id)) AS best_run_id
FROM r GROUP BY model_kind
"""

PREDICTION_EXPORT_SQL = f"""
SELECT sample_id, score, label FROM ({USABLE_SCORES_SQL})
WHERE split = 'test' AND run_id = (SELECT min(run_id) FROM model_scores)
"""
