"""Whether synthetic training rows pay: one classifier with and without them, on the same real test rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import ANALYTES
from ..functions.columns import repair_label
from ..operators import classifiers as C
from ..operators import metrics as M
from ..operators import mixture as X
from ..operators.tasks import in_tasks
from ..session import scratch_dir
from ..sources.splits import validate_splits
from ..sources.tables import read_table

REAL, AUGMENTED = "real", "augmented"

#: Rows that one task of a forest fit reads. A fit keeps a number for every tree with each row, in each of its steps.
ROWS_PER_TASK = 250_000


def augmented_training_rows(spark: SparkSession, train: DataFrame, k: int, seed: int = X.SEED) -> DataFrame:
    """Training rows (features, label 0 or 1) and as many drawn from a mixture fitted to them, told apart by ``origin``.

    The mixture models the features and the signed label together; a drawn label
    above 0.5 becomes 1, any other 0.
    """
    columns = [F.col("features")[i].alias(a) for i, a in enumerate(ANALYTES)]
    signed = train.select(*columns, (2 * F.col("label") - 1).alias("label")).persist()
    mixture = X.fit_mixture(signed, k, seed)
    drawn = X.sample(spark, mixture, signed.count(), seed)
    signed.unpersist()
    return train.select("features", "label", F.lit(REAL).alias("origin")).unionByName(drawn.select(
        F.array(*ANALYTES).alias("features"), repair_label("label").cast("double").alias("label"), F.lit("synthetic").alias("origin")))


def augmentation_gain(spark: SparkSession, folder: str, k: int = 2, out_dir: str | None = None, **forest) -> DataFrame:
    """Fit a forest on the training rows alone and with synthetic ones, and report both on the real test rows.

    ``out_dir`` keeps the augmented training table and the report; ``forest`` overrides the
    forest's parameters. Without test rows of both labels the AUC is NULL, as is any other undefined rate.
    """
    out_dir = out_dir or scratch_dir(spark, "augmentation_gain")
    usable = validate_splits(read_table(spark, folder, "feature_splits"))[0].persist()
    table = augmented_training_rows(spark, usable.filter("split = 'train'"), k)
    table.write.mode("overwrite").parquet(f"{out_dir}/train")
    table = C.as_vectors(in_tasks(spark.read.schema(table.schema).parquet(f"{out_dir}/train"), ROWS_PER_TASK)).persist()
    test = C.as_vectors(usable.filter("split = 'test'")).persist()
    sizes = {REAL: table.filter(F.col("origin") == REAL).count(), AUGMENTED: table.count()}
    scored = None
    for name in sizes:
        rows = table if name == AUGMENTED else table.filter(F.col("origin") == REAL)
        model = C.fit("forest", rows, **{**C.FOREST, **forest})
        part = C.score(model, test, keep=["label"]).withColumn("training_set", F.lit(name))
        scored = part if scored is None else scored.unionByName(part)
    by = ["training_set"]
    histogram = M.materialize(M.score_histogram(scored, by), by)
    rates = M.confusion_from_histogram(histogram, by, 0.5).select(
        *by, (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n_test"),
        M.accuracy().alias("accuracy"), M.sensitivity().alias("sensitivity"), M.specificity().alias("specificity"))
    trained = F.when(F.col("training_set") == REAL, sizes[REAL]).otherwise(sizes[AUGMENTED]).cast("bigint")
    report = rates.join(M.auc_from_histogram(histogram, by).select(*by, "auc"), by, "left").select(
        *by, trained.alias("n_train"), "n_test", "auc", "accuracy", "sensitivity", "specificity")
    report.write.mode("overwrite").parquet(f"{out_dir}/report")
    for kept in (usable, table, test):
        kept.unpersist()
    return spark.read.parquet(f"{out_dir}/report")
