"""Edge cases of the operators on small tables built here (values made up)."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelguard import ANALYTES
from panelguard.functions.columns import call, clamp_negative, encode_label, repair_label
from panelguard.operators import metrics as M
from panelguard.operators import moments as MO
from panelguard.operators.trials import best_trial
from panelguard.plans import sites


def test_encode_label_exact_no_only(spark):
    df = spark.createDataFrame([("NO",), ("YES",), ("no",), (None,), (" NO",), ("NO ",)], "cont string")
    got = [r[0] for r in df.select(encode_label("cont")).collect()]
    assert got == [0, 1, 1, 1, 1, 1]


def test_clamp_keeps_missing(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (9.2,), (None,), (float("nan"),)], "ca double")
    got = [r[0] for r in df.select(clamp_negative("ca")).collect()]
    assert got[:4] == [0.0, 0.0, 9.2, None] and math.isnan(got[4])


def _panel(spark, rows):
    return spark.createDataFrame(rows, "sample_id long, " + ", ".join(f"{a} double" for a in ANALYTES)
                                 + ", cont string, note string")


def test_clean_panel_rules(spark):
    from panelguard.operators.clean import clean_panel

    base = [10.0, 9.0, 100.0, 25.0, 1.0, 100.0, 4.0, 140.0]
    rows = [
        (1, *base[:5], -1.0, *base[6:], "NO", None),        # negative glucose stays
        (2, base[0], -0.2, *base[2:], "NO", "x"),             # negative calcium becomes 0
        (3, base[0], None, *base[2:], "NO", None),            # missing calcium drops the row
        (4, *base[:7], float("nan"), "YES", None),            # NaN sodium drops the row
        (5, *base, None, None),                               # missing call kept, label 1
        (5, *base, None, None),                               # repeated row kept
    ]
    out = {(r["sample_id"], r["ca"], r["glu"], r["label"]) for r in clean_panel(_panel(spark, rows)).collect()}
    assert out == {(1, 9.0, -1.0, 0), (2, 0.0, 100.0, 0), (5, 9.0, 100.0, 1)}
    assert clean_panel(_panel(spark, rows)).count() == 4


def test_standardize_population_deviation_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    m = MO.fit_moments(df, ["a", "b"])
    got = sorted((r["a"], r["b"]) for r in MO.standardize(df, m).collect())
    assert [round(x, 6) for x, _ in got] == [-1.224745, 0.0, 1.224745]
    assert all(b == 0.0 for _, b in got)


def test_repair_label_cut_above_half(spark):
    vals = [-1.2, 0.2, 0.5, 0.51, 1.5, 2.7, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    assert [r[0] for r in df.select(repair_label("x")).collect()] == [0, 0, 0, 1, 1, 1, None, None]


def test_threshold_inclusive(spark):
    df = spark.createDataFrame([(0.5,)], "score double")
    assert df.select(call("score", 0.5)).first()[0] == 0
    assert df.select(call("score", 0.5, inclusive=True)).first()[0] == 1


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    win = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return win / (len(pos) * len(neg))


def test_exact_auc_matches_pair_count(spark):
    import random

    rnd = random.Random(3)
    rows = [(round(rnd.random(), 2), int(rnd.random() < 0.3)) for _ in range(300)]
    rows += [(0.0, 0), (0.0, 1), (1.0, 1), (-2.0, 0), (3.5, 1)]
    df = spark.createDataFrame(rows, "score double, label long")
    got = M.auc_from_histogram(M.score_histogram(df, []), []).first()["auc"]
    assert got == pytest.approx(_brute_auc(rows), abs=1e-12)
    approx = M.approx_auc_from_histogram(M.score_histogram(df, []), []).first()["auc"]
    assert abs(approx - got) <= 0.01


def test_exact_auc_splits_a_narrow_score_range(spark):
    # All scores within 0.0002 of each other, every positive above every negative.
    df = spark.range(20_000).select((0.5 + F.col("id") * 1e-8).alias("score"), (F.col("id") >= 12_000).cast("long").alias("label"))
    hist = M.materialize(M.score_histogram(df.repartition(8), []), []).cache()
    assert M.auc_from_histogram(hist, []).first()["auc"] == 1.0
    wide = M.score_histogram(df, []).repartitionByRange(8, "score").withColumn("_part", F.spark_partition_id()).cache()
    assert wide.groupBy("_part").count().agg(F.max("count")).first()[0] < 5_000
    assert M.auc_from_histogram(wide, []).first()["auc"] == 1.0


def test_auc_all_tied_and_one_class(spark):
    tied = spark.createDataFrame([(0.3, 0), (0.3, 1), (0.3, 1)], "score double, label long")
    assert M.auc_from_histogram(M.score_histogram(tied, []), []).first()["auc"] == 0.5
    one = spark.createDataFrame([(0.3, 0), (0.4, 0)], "score double, label long")
    assert M.auc_from_histogram(M.score_histogram(one, []), []).first()["auc"] is None


@pytest.mark.parametrize("tp,fn,fp,tn,acc,lift,sens,spec", [
    (30, 7, 3, 2696, 0.99634502924, 1.00037, 0.81081, 0.99889),
    (32, 5, 3, 2696, 0.997076023392, 1.07447, 0.86486, 0.99889),
    (13, 24, 5, 2694, 0.989400584795, 0.29641, 0.35135, 0.99815),
])
def test_golden_rates(spark, tp, fn, fp, tn, acc, lift, sens, spec):
    df = spark.createDataFrame([(tn, fp, fn, tp)], "tn long, fp long, fn long, tp long")
    r = df.select(M.accuracy().alias("a"), M.round5(M.baseline_lift()).alias("l"),
                  M.round5(M.sensitivity()).alias("s"), M.round5(M.specificity()).alias("p"),
                  M.balanced_accuracy().alias("b")).first()
    assert r["a"] == pytest.approx(acc, abs=1e-11)
    assert (r["l"], r["s"], r["p"]) == (lift, sens, spec)
    if (tp, fn) == (32, 5):
        assert r["b"] == pytest.approx(0.931876671039, abs=1e-11)


def test_predictive_values_golden(spark):
    df = spark.createDataFrame([(8241, 5, 52, 69)], "tn long, fp long, fn long, tp long")
    r = df.select(M.ppv().alias("ppv"), M.npv().alias("npv")).first()
    assert r["ppv"] == pytest.approx(0.9324324324324325, abs=1e-15)
    assert r["npv"] == pytest.approx(0.9937296515133245, abs=1e-15)


def test_best_trial_earliest_on_tie(spark):
    df = spark.createDataFrame(
        [(1, 0, "tree", [], 0.9, "ok"), (1, 1, "tree", [], 0.95, "ok"), (1, 2, "tree", [], 0.95, "ok"),
         (1, 3, "tree", [], None, "failed")],
        "search_id long, trial int, model_kind string, params array<struct<name:string,value:double>>, "
        "objective double, status string")
    assert best_trial(df).first()["trial"] == 1


def test_site_rates_do_not_depend_on_tasks(spark, sf0001, monkeypatch):
    whole = sorted(map(tuple, sites.site_flag_rates(spark, sf0001).collect()))
    monkeypatch.setattr(sites, "ROWS_PER_TASK", 300)
    assert sorted(map(tuple, sites.site_flag_rates(spark, sf0001).collect())) == whole
