"""Rules of the jobs' results, with expected rows written out by hand."""

import datetime as dt

import pytest
from panelguard.plans import augmentation, models
from panelguard.session import scratch_dir
from panelguard.sources.splits import validate_splits
from panelguard.streaming.flags import latest_per_sample


def test_latest_flag_of_equal_results(spark):
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [
        (1, 1005, early, 0.9, True, 1), (1, 1002, late, 0.2, False, 0), (1, 1003, late, 0.3, False, 0),
        (2, 1001, late, 0.3, False, 0), (2, 1009, late, 0.3, False, 1), (2, 1008, late, 0.3, False, 1)]
    frame = spark.createDataFrame(rows, "sample_id bigint, site_id bigint, resulted_at timestamp, score double, flagged boolean, label bigint")
    got = latest_per_sample(frame).orderBy("sample_id").collect()
    assert [(r.sample_id, r.site_id, r.score, r.flagged, r.label) for r in got] == [(1, 1003, 0.3, False, 0), (2, 1008, 0.3, False, 1)]


def test_samples_with_several_rows(spark):
    x, y = [1.0] * 8, [2.0] * 8
    rows = [(1, "train", x, 0.0), (1, "train", x, 0.0), (2, "train", x, 0.0), (2, "train", y, 0.0), (3, "train", x, 0.0), (3, "test", x, 0.0), (4, "test", x, None)]
    raw = spark.createDataFrame(rows, "sample_id bigint, split string, features array<double>, label double")
    kept = lambda one_split: sorted((r.sample_id, r.features[0]) for r in validate_splits(raw, one_split)[0].collect())
    assert kept(False) == [(1, 1.0)] and kept(True) == [(1, 1.0), (2, 1.0), (2, 2.0)]
    reasons = {r.sample_id: r.reason for r in validate_splits(raw, True)[1].collect()}
    assert reasons == {3: "sample under more than one split", 4: "label not 0 or 1"}


def test_search_keeps_its_log(spark, sf0001):
    out = scratch_dir(spark, "log")
    got = models.logistic_search(spark, sf0001, 2, 1, out).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, spark.read.parquet(out).collect()))
    assert [r.trial for r in sorted(got)] == [0, 1, 2] and sum(r.best for r in got) == 1


def test_forest_report(spark, sf0001, monkeypatch):
    monkeypatch.setitem(models.FOREST_BOUNDS, "numTrees", (5.0, 20.0))
    out = scratch_dir(spark, "forest")
    row = models.forest_tuned_report(spark, sf0001, 2, 2, out).first()
    trials = spark.read.parquet(f"{out}/trials").collect()
    best = max(trials, key=lambda t: (t.objective, -t.trial))
    assert len(trials) == 4 and row.best_num_trees == best.num_trees and 5 <= row.best_num_trees <= 20 and best.best


def test_augmentation_gain(spark, sf0001):
    out = scratch_dir(spark, "gain")
    rows = {r.training_set: r for r in augmentation.augmentation_gain(spark, sf0001, out_dir=out, numTrees=10).collect()}
    usable = validate_splits(spark.read.parquet(f"{sf0001}/feature_splits.parquet"))[0]
    n = {r.split: r["count"] for r in usable.groupBy("split").count().collect()}
    assert {k: (r.n_train, r.n_test) for k, r in rows.items()} == {"real": (n["train"], n["test"]), "augmented": (2 * n["train"], n["test"])}
    table = spark.read.parquet(f"{out}/train")
    assert {tuple(r) for r in table.select("origin", "label").distinct().collect()} <= {(o, v) for o in ("real", "synthetic") for v in (0.0, 1.0)}
    assert table.where("size(features) != 8 OR exists(features, x -> x IS NULL OR isnan(x))").count() == 0
