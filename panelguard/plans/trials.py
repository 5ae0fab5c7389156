"""Jobs over the hyperparameter search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import trials as T
from ..sources.tables import read_table


def best_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Per search: the winning trial, its kind, objective and parameters."""
    return T.best_trial(read_table(spark, folder, "search_trials"))


def trial_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every (search, trial) once with its objective, status and rank."""
    return T.trial_history(read_table(spark, folder, "search_trials"))


BEST_TRIAL_SQL = """
WITH t AS (SELECT DISTINCT * FROM search_trials WHERE status = 'ok' AND objective IS NOT NULL AND NOT isnan(objective)),
r AS (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY objective DESC, trial ASC) AS rn FROM t)
SELECT search_id, trial, model_kind, objective, params FROM r WHERE rn = 1
"""

TRIAL_HISTORY_SQL = """
WITH t AS (SELECT DISTINCT * FROM search_trials),
c AS (SELECT *, status = 'ok' AND objective IS NOT NULL AND NOT isnan(objective) AS competes FROM t)
SELECT search_id, trial, model_kind, params, objective, status,
  CASE WHEN competes THEN CAST(row_number() OVER (PARTITION BY search_id, competes ORDER BY objective DESC, trial ASC) AS INTEGER) END AS rank
FROM c
"""
