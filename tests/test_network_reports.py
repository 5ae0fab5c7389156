"""The tuned network report: its trial log, best network and rows by split."""

from panelguard.operators import training as TR
from panelguard.plans import networks
from panelguard.session import scratch_dir


def test_deep_report_keeps_its_best_network(spark, sf0001, monkeypatch):
    monkeypatch.setattr(networks, "DEEP", TR.MlpConfig(hidden=(8, 4), batch=256, max_epochs=2))
    out = scratch_dir(spark, "deep")
    rows = {r.split: r.n_rows for r in networks.deep_net_tuned_report(spark, sf0001, 2, 1, out).collect()}
    n = sum(rows.values())
    assert rows["test"] == rows["validation"] == n // 5
    trials = spark.read.parquet(f"{out}/trials").collect()
    assert len(trials) == 3 and [t.trial for t in trials if t.best] == [max(trials, key=lambda t: (t.objective, -t.trial)).trial]
    # The saved copy scores raw analytes as the report scored standardized ones.
    assert networks.load_network(spark, f"{out}/network").in_mean is not None
    assert spark.read.parquet(f"{out}/test_scores").count() == rows["test"]
