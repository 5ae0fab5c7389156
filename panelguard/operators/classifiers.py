"""Spark ML classifiers of the panel features: fit, score, save and reload.

Inputs are rows with ``features`` (array of eight doubles) and a 0/1
``label``. Fitting, scoring and saving are Spark ML's own distributed
estimators; this module only fixes the conventions: the score is the
probability of class 1 and a call is 1 when the score is above 0.5.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import call

SEED = 4321

# Default parameters: a tuned logistic penalty, a tree grid winner, a forest
# size and boosted-tree settings.
LOGISTIC = {"maxIter": 500, "regParam": 1e-5, "elasticNetParam": 0.11513282874291846}
TREE = {"maxDepth": 4, "maxBins": 16, "maxMemoryInMB": 1024, "seed": SEED}
FOREST = {"numTrees": 144, "seed": SEED}
BOOSTED = {"maxDepth": 6, "maxBins": 40, "maxIter": 25, "stepSize": 0.1,
           "subsamplingRate": 0.8, "seed": SEED}


def as_vectors(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector column Spark ML expects (from the array)."""
    return df.withColumn("features", array_to_vector(F.col("features")))


def estimator(kind: str, **params):
    """A Spark ML estimator of one kind with the given parameters."""
    cls = {
        "logistic": LogisticRegression,
        "tree": DecisionTreeClassifier,
        "forest": RandomForestClassifier,
        "boosted_trees": GBTClassifier,
    }[kind]
    return cls(featuresCol="features", labelCol="label", **params)


def fit(kind: str, train: DataFrame, **params):
    """Fit a classifier on rows with vector features."""
    return estimator(kind, **params).fit(train)


def score(model, df: DataFrame, keep: list[str] | None = None,
          threshold: float = 0.5) -> DataFrame:
    """Rows with ``score`` = probability of class 1 and the 0/1 ``prediction``."""
    keep = keep if keep is not None else ["sample_id"]
    scored = model.transform(df)
    p1 = vector_to_array(F.col("probability"))[1]
    return scored.select(*keep, p1.alias("score")).withColumn(
        "prediction", call("score", threshold))
