"""Hyperparameter trial logs: the best trial and a ranked, clean history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_present


def _competes() -> F.Column:
    return (F.col("status") == F.lit("ok")) & is_present("objective")


def trial_history(trials: DataFrame) -> DataFrame:
    """Each (search, trial) once, ranked by objective among usable trials.

    Rank 1 is the highest objective; ties go to the lower trial number.
    Failed trials or those without an objective get no rank.
    """
    t = trials.distinct()
    w = Window.partitionBy("search_id", F.when(_competes(), 1)).orderBy(
        F.col("objective").desc(), F.col("trial").asc())
    return t.select(
        "search_id", "trial", "model_kind", "params", "objective", "status",
        F.when(_competes(), F.row_number().over(w)).cast("int").alias("rank"),
    )


def best_trial(trials: DataFrame) -> DataFrame:
    """Per search, the trial with the highest objective; earliest wins a tie.

    One aggregate per search (``max_by`` over a sortable key), so a search of
    any length is merged map-side instead of being sorted in one task.
    """
    t = trials.filter(_competes()).distinct()
    key = F.struct(F.col("objective"), (-F.col("trial")).alias("neg_trial"))
    best = t.groupBy("search_id").agg(
        F.max_by(F.struct("trial", "model_kind", "objective", "params"), key).alias("b"))
    return best.select(
        "search_id", "b.trial", "b.model_kind", "b.objective", "b.params")
