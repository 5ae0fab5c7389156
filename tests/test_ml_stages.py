"""One saved pipeline treats raw panels as the separate steps do."""

import math

from pyspark.ml import PipelineModel

from panelguard import ANALYTES
from panelguard.operators.moments import fit_moments
from panelguard.plans import models
from panelguard.plans.panel import clean_panels
from panelguard.session import scratch_dir


def test_saved_pipeline_equals_separate_steps(spark, odd):
    out = scratch_dir(spark, "pipeline")
    flags = models.saved_pipeline_flags(spark, odd, out, maxIter=20)
    clean = clean_panels(spark, odd)
    assert sorted((r.sample_id, r.label) for r in flags.select("sample_id", "label").collect()) == sorted((r.sample_id, r.label) for r in clean.select("sample_id", "label").collect())
    model = PipelineModel.load(out).stages[-1]
    trained = {r.sample_id for r in flags.where("NOT held_out").select("sample_id").distinct().collect()}
    assert 0.7 < len(trained) / clean.select("sample_id").distinct().count() < 0.9
    once = clean.groupBy("sample_id").count().where("count = 1").select("sample_id").limit(50)
    moments = fit_moments(clean.join(flags.where("NOT held_out").select("sample_id").distinct(), "sample_id", "left_semi"))
    scores = {r.sample_id: r.score for r in flags.join(once, "sample_id").collect()}
    for row in clean.join(once, "sample_id").collect():
        z = model.intercept + sum(w * (row[a] - m) / s for w, a, m, s in zip(model.coefficients, ANALYTES, moments.mean, moments.std))
        assert math.isclose(scores[row.sample_id], 1 / (1 + math.exp(-z)), rel_tol=1e-6)
