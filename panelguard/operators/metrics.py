"""Diagnostic metrics of scored rows, computed from a score histogram.

Every metric here is a function of the *score histogram*: for each group
and distinct score, the number of positive and negative rows. The big table
is reduced to that histogram in one partially aggregated shuffle; confusion
counts at any threshold, exact and binned ROC AUC and log loss all follow
from it without touching the rows again.

Exact AUC uses the rank-sum identity: with p and n the positive and negative
counts at a score and c the number of negatives below it,
AUC = sum(p * (c + n/2)) / (P * N). The running count c comes from a
two-level prefix sum: the histogram is range-partitioned by group and score,
the totals of its partitions get a prefix over a small table, and only rows
of one partition share a window. Ranges follow the scores as they are, so
billions of distinct scores are spread over many tasks however close together
they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import call, is_present
from ..session import checkpoint_dir


def valid_scores(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Rows with a usable score and a 0/1 label; exact repeated rows once."""
    return df.filter(is_present(score) & F.col(label).isin(0, 1)).distinct()


def score_histogram(df: DataFrame, by: list[str], score: str = "score",
                    label: str = "label") -> DataFrame:
    """Per group and distinct score: ``n_pos`` and ``n_neg`` row counts."""
    return df.groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("n_pos"),
        F.count_if(F.col(label) == 0).alias("n_neg"),
    )


def materialize(hist: DataFrame, by: list[str]) -> DataFrame:
    """Checkpoint a score histogram in ranges of group and score.

    It feeds confusion counts and both levels of the AUC prefix sum; without
    this, each branch would scan and deduplicate the scored rows again (column
    pruning makes the branches differ, so Spark cannot reuse the exchange).
    ``_part`` numbers the ranges in order.
    """
    checkpoint_dir(hist.sparkSession)
    ranged = hist.repartitionByRange(*by, "score").withColumn("_part", F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def counts_below(hist: DataFrame, by: list[str]) -> DataFrame:
    """Add ``pos_below`` and ``neg_below``: rows of the group with a lower score."""
    h = hist if "_part" in hist.columns else materialize(hist, by)

    def before(column: str, keys: list[str], order: str) -> Column:
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(w), F.lit(0))

    parts = h.groupBy(*by, "_part").agg(F.sum("n_pos").alias("_p"), F.sum("n_neg").alias("_n"))
    parts = parts.select(*by, "_part", before("_p", by, "_part").alias("_pos"), before("_n", by, "_part").alias("_neg"))
    return h.join(parts, [*by, "_part"]).select(
        *by, "score", "n_pos", "n_neg",
        (F.col("_pos") + before("n_pos", [*by, "_part"], "score")).alias("pos_below"),
        (F.col("_neg") + before("n_neg", [*by, "_part"], "score")).alias("neg_below"))


def logit_bucket(score: Column, per_unit: int) -> Column:
    """A monotone integer bucket of a score, ``per_unit`` buckets per logit unit.

    Probabilities pile up near 0 and 1, and logit spacing spreads them out.
    Scores outside [0, 1] get their own monotone ranges below and above.
    """
    eps = 1e-15
    p = F.least(F.greatest(score, F.lit(eps)), F.lit(1.0 - eps))
    inside = F.floor(F.log(p / (F.lit(1.0) - p)) * F.lit(float(per_unit)))
    below = F.lit(-(10**12)) + F.floor(F.greatest(score, F.lit(-1e9)))
    above = F.lit(10**12) + F.floor(F.least(score, F.lit(1e9)))
    return (
        F.when(score < 0, below).when(score > 1, above).otherwise(inside).cast("bigint")
    )


def _keyed(by: list[str], df: DataFrame) -> tuple[list[str], DataFrame]:
    if by:
        return by, df
    return ["_all"], df.withColumn("_all", F.lit(0))


def auc_from_histogram(hist: DataFrame, by: list[str]) -> DataFrame:
    """Exact ROC AUC per group (ties count half); NULL without both labels.

    Returns ``by`` + ``n_positive``, ``n_negative``, ``auc``.
    """
    keys, h = _keyed(by, hist)
    h = counts_below(h, keys)
    dec = "decimal(38,0)"
    twice_u = F.col("n_pos").cast(dec) * (F.lit(2) * F.col("neg_below") + F.col("n_neg")).cast(dec)
    out = h.groupBy(*keys).agg(
        F.sum("n_pos").alias("n_positive"),
        F.sum("n_neg").alias("n_negative"),
        F.sum(twice_u).alias("_u2"),
    )
    auc = F.when(
        (F.col("n_positive") > 0) & (F.col("n_negative") > 0),
        F.col("_u2").cast("double")
        / (F.lit(2.0) * F.col("n_positive").cast("double") * F.col("n_negative").cast("double")),
    )
    out = out.select(*keys, "n_positive", "n_negative", auc.alias("auc"))
    return out if by else out.drop("_all")


def approx_auc_from_histogram(hist: DataFrame, by: list[str], per_unit: int = 1024) -> DataFrame:
    """ROC AUC from logit-spaced score bins; pairs inside one bin count half.

    One aggregate to at most about 70,000 bins per group and a window over
    that small table. The error is at most half the share of
    (positive, negative) pairs that share a bin with different scores; bins
    are 1/1024 of a logit unit wide (under 0.00025 in probability). ``error``
    is that bound for each group's own scores.
    """
    keys, h = _keyed(by, hist)
    bins = h.groupBy(*keys, logit_bucket(F.col("score"), per_unit).alias("_b")).agg(
        F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg"),
        (F.min("score") < F.max("score")).cast("double").alias("_mixed"))
    w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("_before", F.coalesce(F.sum("n_neg").over(w), F.lit(0)))
    dec = "decimal(38,0)"
    twice_u = F.col("n_pos").cast(dec) * (F.lit(2) * F.col("_before") + F.col("n_neg")).cast(dec)
    out = bins.groupBy(*keys).agg(
        F.sum("n_pos").alias("n_positive"), F.sum("n_neg").alias("n_negative"),
        F.sum(twice_u).alias("_u2"),
        F.sum(F.col("_mixed") * F.col("n_pos") * F.col("n_neg")).alias("_close"))
    pairs = F.lit(2.0) * F.col("n_positive").cast("double") * F.col("n_negative").cast("double")
    both = (F.col("n_positive") > 0) & (F.col("n_negative") > 0)
    out = out.select(*keys, "n_positive", "n_negative", F.when(both, F.col("_u2").cast("double") / pairs).alias("auc"),
                     F.when(both, F.col("_close") / pairs).alias("error"))
    return out if by else out.drop("_all")


def confusion_from_histogram(hist: DataFrame, by: list[str],
                             threshold: float | Column = 0.5,
                             inclusive: bool = False) -> DataFrame:
    """tn, fp, fn, tp per group for calls ``score > threshold``.

    ``threshold`` may be a column (for example each run's own cut).
    """
    keys, h = _keyed(by, hist)
    called = call("score", threshold, inclusive) == 1
    z = F.lit(0).cast("bigint")
    out = h.groupBy(*keys).agg(
        F.sum(F.when(~called, F.col("n_neg")).otherwise(z)).alias("tn"),
        F.sum(F.when(called, F.col("n_neg")).otherwise(z)).alias("fp"),
        F.sum(F.when(~called, F.col("n_pos")).otherwise(z)).alias("fn"),
        F.sum(F.when(called, F.col("n_pos")).otherwise(z)).alias("tp"),
    )
    return out if by else out.drop("_all")


def confusion(df: DataFrame, by: list[str], prediction: str = "prediction",
              label: str = "label") -> DataFrame:
    """tn, fp, fn, tp per group from 0/1 predictions already on the rows."""
    keys, d = _keyed(by, df)
    p, y = F.col(prediction), F.col(label)
    out = d.groupBy(*keys).agg(
        F.count_if((p == 0) & (y == 0)).alias("tn"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count_if((p == 1) & (y == 1)).alias("tp"),
    )
    return out if by else out.drop("_all")


def log_loss_from_histogram(hist: DataFrame, by: list[str], eps: float = 1e-7) -> DataFrame:
    """Mean binary cross-entropy with scores clipped to [eps, 1 - eps]."""
    keys, h = _keyed(by, hist)
    p = F.least(F.greatest(F.col("score"), F.lit(eps)), F.lit(1.0 - eps))
    loss = -(F.col("n_pos") * F.log(p) + F.col("n_neg") * F.log(F.lit(1.0) - p))
    out = h.groupBy(*keys).agg(
        (F.sum("n_pos") + F.sum("n_neg")).alias("n_rows"), F.sum(loss).alias("_loss"))
    out = out.select(*keys, "n_rows", (F.col("_loss") / F.col("n_rows")).alias("log_loss"))
    return out if by else out.drop("_all")


def rates_by(scored: DataFrame, by: list[str], threshold: float = 0.5) -> DataFrame:
    """Per group of scored rows: ``n_rows``, ``n_positive``, ``auc``, ``sensitivity`` and ``specificity``, NULL where undefined."""
    hist = materialize(score_histogram(scored, by), by)
    counts = confusion_from_histogram(hist, by, threshold).select(
        *by, _n(None).alias("n_rows"), (F.col("tp") + F.col("fn")).alias("n_positive"), sensitivity().alias("sensitivity"), specificity().alias("specificity"))
    auc = auc_from_histogram(hist, by).select(*by, "auc")
    return counts.join(auc, by).select(*by, "n_rows", "n_positive", "auc", "sensitivity", "specificity")


# ---- rates from confusion counts -------------------------------------------

def _n(c: DataFrame) -> Column:
    return F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")


def accuracy() -> Column:
    return F.try_divide(F.col("tp") + F.col("tn"), _n(None))


def sensitivity() -> Column:
    return F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))


def specificity() -> Column:
    return F.try_divide(F.col("tn"), F.col("tn") + F.col("fp"))


def ppv() -> Column:
    return F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))


def npv() -> Column:
    return F.try_divide(F.col("tn"), F.col("tn") + F.col("fn"))


def baseline_lift() -> Column:
    """100 * (accuracy / share of label 0 - 1); label 0 is always the baseline."""
    base = F.try_divide(F.col("tn") + F.col("fp"), _n(None))
    return F.lit(100.0) * (F.try_divide(accuracy(), base) - F.lit(1.0))


def balanced_accuracy() -> Column:
    """Mean of sensitivity and specificity: the AUC of 0/1 calls."""
    return (sensitivity() + specificity()) / F.lit(2.0)


def round5(c: Column) -> Column:
    """Round half away from zero to five places, as the reports print."""
    return F.round(c, 5)
