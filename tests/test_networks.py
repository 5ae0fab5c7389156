"""Network arithmetic: gradients, saved-network scoring, partition sums."""

import os
import tempfile
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelguard.operators import training as TR


def test_saved_logistic_network_scores_like_formula(spark, sf0001):
    from panelguard.plans.networks import saved_networks

    role, net = saved_networks(spark, sf0001)[601]
    x = np.array([[20.0, 9.0, 100.0, 25.0, 1.0, 110.0, 4.2, 140.0]])
    z = net.biases[0][0] + ((x - net.in_mean) / net.in_std) @ net.weights[0][:, 0]
    assert net.predict(x)[0, 0] == pytest.approx(1 / (1 + np.exp(-z[0])))


def test_score_table_rows_and_range(spark, sf0001):
    from panelguard.plans.networks import score_table

    out = score_table(spark, sf0001, 602)
    r = out.agg(F.min("score"), F.max("score"), F.count("*")).first()
    assert 0.0 <= r[0] <= r[1] <= 1.0 and r[2] > 0
    assert out.groupBy("sample_id", "split").count().filter("count > 1").count() == 0


def test_training_has_a_task_for_each_core_at_most(spark):
    rows = spark.range(100).selectExpr("id AS sample_id", "array(1D) AS x", "id % 2 AS label")
    frame = TR.training_frame(rows, None, rows_per_task=2)
    assert frame.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    frame.unpersist()


def test_epochs_leave_no_shuffled_parameters(spark):
    def bytes_on_disk():
        files = Path(os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir())).glob("blockmgr-*/*/shuffle_*.data")
        return sum(f.stat().st_size for f in files)

    rows = spark.range(64).selectExpr("id AS sample_id", "array(id / 64D) AS x", "id % 2 AS label")
    frame = TR.training_frame(rows, None, rows_per_task=16)
    frame.count()
    before = bytes_on_disk()
    with TR.removed_shuffles(spark):
        TR.train_mlp(frame, TR.MlpConfig(hidden=(256, 256), max_epochs=4, patience=9, monitor="train", width=1))
    assert bytes_on_disk() < before + 1e6
    assert spark.conf.get(TR.SHUFFLE_CLEANUP) == "false"
    frame.unpersist()
