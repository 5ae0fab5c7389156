"""Delta checks of patients and the comparison of two runs, on small tables made up for these tests."""

import datetime as dt
import random

import duckdb
import pytest

from oracle import assert_same, duck
from panelguard import ANALYTES
from panelguard.plans import paired, patients


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_patient_deltas_match_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same(patients.patient_deltas(spark, folder), duck(folder), patients.PATIENT_DELTAS_SQL)


def test_previous_draw_across_ranges(spark):
    start = dt.datetime(2026, 1, 1)
    rows = [("hot", start + dt.timedelta(hours=i), None, i, *[float(i)] * 8) for i in range(300)] + [("other", start, None, 999, *[1.0] * 8)]
    # Two more panels of one draw: a later result counts before a higher sample number.
    rows += [("hot", start + dt.timedelta(hours=7), start, 5000, *[0.0] * 8), ("hot", start + dt.timedelta(hours=7), None, 9000, *[0.0] * 8)]
    random.Random(1).shuffle(rows)
    columns = "patient_ref string, collected_at timestamp, resulted_at timestamp, sample_id bigint, " + ", ".join(f"{a} double" for a in ANALYTES)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = patients.previous_draws(spark.createDataFrame(rows, columns)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    previous = {(r.patient_ref, (r.collected_at - start) // dt.timedelta(hours=1)): r.previous and r.previous.last.sample_id for r in got}
    expected = {("hot", i): i - 1 if i else None for i in range(300)} | {("hot", 8): 5000, ("other", 0): None}
    assert len(got) == 301 and previous == expected


def test_paired_runs(spark, tmp_path):
    rng = random.Random(7)
    labels = {i: int(rng.random() < 0.3) for i in range(120)}
    rows = [(run, i, "test", round(0.5 * y + rng.random(), 1), y) for run in (1, 2, 3) for i, y in labels.items() if (i + run) % 4]
    # Run 4 has one positive in common with the others, run 5 only negatives, run 6 nothing; run 1 has a repeated and two unusable rows.
    one, none = next(i for i, y in labels.items() if y and i % 4 == 0), [i for i, y in labels.items() if not y][:9]
    rows += [(4, one, "test", 0.4, 1)] + [(4, i, "test", 0.1, 0) for i in none] + [(5, i, "test", i / 99, 0) for i in none]
    rows += [(6, 1, "train", 0.5, labels[1]), rows[0], (1, 900, "test", float("nan"), 1), (1, 901, "test", None, 1)]
    frame = spark.createDataFrame(rows, "run_id bigint, sample_id bigint, split string, score double, label bigint")
    frame.write.parquet(str(tmp_path / "model_scores.parquet"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW model_scores AS SELECT * FROM read_parquet('{tmp_path}/model_scores.parquet/*.parquet')")
    got = paired.paired_auc_test(spark, str(tmp_path))
    assert_same(got, con, paired.PAIRED_AUC_SQL, places=8)
    pairs = {(r.run_a, r.run_b): r for r in got.collect()}
    assert all(6 not in pair for pair in pairs) and pairs[1, 2].std_error > 0
    assert pairs[1, 4].auc_a is not None and pairs[1, 4].std_error is None and pairs[1, 5].auc_a is None
