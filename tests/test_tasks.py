"""No task of a fit works on more rows than its bound, however the table's files are cut."""

from pyspark.sql import functions as F

from panelguard.operators import classifiers as C
from panelguard.plans import augmentation


def _sizes(rows):
    return [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]


def test_forests_on_augmented_rows_read_bounded_tasks(spark, sf0001, monkeypatch):
    fit, seen = C.fit, []

    def watched(kind, rows, **params):
        seen.append(max(_sizes(rows)))
        return fit(kind, rows, **params)

    monkeypatch.setattr(augmentation, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(C, "fit", watched)
    assert augmentation.augmentation_gain(spark, sf0001, k=1, numTrees=3).count() == 2
    assert len(seen) == 2 and max(seen) <= 60
