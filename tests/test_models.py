"""Classifier jobs recover the planted signal and agree with their own calls."""

import pytest
from pyspark.sql import functions as F

from panelguard.plans import models
from panelguard.plans.panel import clean_panels


def _auc_on_test(spark, folder, scored):
    labels = models.load_splits(spark, folder).test.select("sample_id", "label")
    return models.exact_auc(scored.join(labels, "sample_id"))


def test_logistic_recovers_signal(spark, sf001):
    auc = _auc_on_test(spark, sf001, models.fit_logistic(spark, sf001))
    assert auc >= 0.85


def test_predictions_follow_scores(spark, sf0001):
    out = models.fit_tree(spark, sf0001)
    bad = out.filter((F.col("score") > 0.5) != (F.col("prediction") == 1)).count()
    assert bad == 0


def test_reloaded_model_scores_the_same(spark, sf0001):
    out = models.model_reload_score(spark, sf0001)
    assert out.count() > 0
    assert out.filter(F.col("score") != F.col("reloaded_score")).count() == 0


def test_grid_marks_one_best(spark, sf0001):
    grid = models.tree_grid(spark, sf0001, depths=(2, 3), bins=(16, 32)).collect()
    assert [r["trial"] for r in grid] == [0, 1, 2, 3]
    assert [(r["max_depth"], r["max_bins"]) for r in grid] == [(2, 16), (2, 32), (3, 16), (3, 32)]
    best = [r for r in grid if r["best"]]
    assert len(best) == 1
    top = max(r["objective"] for r in grid)
    assert best[0]["objective"] == top
    assert best[0]["trial"] == min(r["trial"] for r in grid if r["objective"] == top)


def test_bayes_search_stays_in_bounds(spark, sf0001):
    log = models.logistic_search(spark, sf0001, init_points=2, n_iter=3).collect()
    assert len(log) == 5
    for r in log:
        assert 1e-5 <= r["reg_param"] <= 1 and 1e-5 <= r["elastic_net_param"] <= 1
    assert sum(r["best"] for r in log) == 1


def test_saved_model_flags_every_complete_panel(spark, sf0001):
    flags = models.tuned_model_flags(spark, sf0001, init_points=2, n_iter=1)
    assert flags.count() == clean_panels(spark, sf0001).count()
    assert flags.where("flagged != (score > 0.5) or score not between 0 and 1").count() == 0


def test_fits_of_large_tables_have_few_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [models.fit_tasks(spark, n) for n in (0, 50_000, 50_001, 250_000 * cores, 250_000 * 60)] == [1, 1, 2, cores, 60]
    assert models.fit_tasks(spark, 1_500_000 * 60, models.LOGISTIC_ROWS_PER_TASK) == 60
