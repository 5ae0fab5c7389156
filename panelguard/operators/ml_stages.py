"""The panel recipe as Spark ML stages, so that one saved pipeline takes raw panels to scores."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from .. import ANALYTES
from .classifiers import estimator
from .clean import clean_panel
from .moments import Moments, fit_moments


def cleaning_stage(keep: tuple[str, ...] = ("sample_id",)) -> SQLTransformer:
    """Raw panels to the columns ``keep``, the eight analytes and a label of 0 or 1.

    Exactly ``NO`` is clean; negative calcium becomes 0; rows missing an analyte are
    dropped. A column ``cont`` must be there, but may be NULL throughout.
    """
    analytes = ["CASE WHEN ca < 0 THEN 0D ELSE ca END AS ca" if a == "ca" else a for a in ANALYTES]
    complete = " AND ".join(f"{a} IS NOT NULL AND NOT isnan({a})" for a in ANALYTES)
    label = "CASE WHEN cont = 'NO' THEN 0D ELSE 1D END AS label"
    return SQLTransformer(statement=f"SELECT {', '.join([*keep, *analytes, label])} FROM __THIS__ WHERE {complete}")


def standardizing_stage(moments: Moments) -> SQLTransformer:
    """Analytes to standardized copies (``z_bun`` and so on); an analyte without spread is only centred."""
    scaled = [f"({c} - {m!r}D) / {s or 1.0!r}D AS z_{c}" for c, m, s in zip(moments.names, moments.mean, moments.std)]
    return SQLTransformer(statement=f"SELECT *, {', '.join(scaled)} FROM __THIS__")


def fit_panel_pipeline(raw: DataFrame, kind: str = "logistic", keep: tuple[str, ...] = ("sample_id",), **params) -> PipelineModel:
    """Fit a classifier to raw panels and return it with the stages that prepare its input."""
    assembler = VectorAssembler(inputCols=[f"z_{a}" for a in ANALYTES], outputCol="features")
    stages = [cleaning_stage(keep), standardizing_stage(fit_moments(clean_panel(raw))), assembler, estimator(kind, **params)]
    return Pipeline(stages=stages).fit(raw)
