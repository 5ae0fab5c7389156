"""Classifier jobs on the validated extract: fit, score, tune and report.

The extract is read with a declared schema and validated (see
sources.splits); the usable rows are persisted once per job because a
search fits dozens of models on the same train and validation rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import ANALYTES
from ..functions.columns import all_present, clamp_negative, portable_hash
from ..operators import classifiers as C
from ..operators import metrics as M
from ..operators import tuning
from ..operators.forest import RunningVotes
from ..operators.ml_stages import fit_panel_pipeline
from ..session import scratch_dir
from ..sources.splits import validate_splits
from ..sources.tables import read_table


#: Rows of eight numbers that one task of a fit reads at least, and at most once every core has a task.
ROWS_PER_TASK = 50_000, 250_000

#: The same for a search of logistic regressions. They pack rows into blocks of numbers, so a task holds more of them, and take hundreds of iterations.
LOGISTIC_ROWS_PER_TASK = 50_000, 1_500_000


def fit_tasks(spark: SparkSession, n_rows: int, rows_per_task: tuple[int, int] = ROWS_PER_TASK) -> int:
    """Tasks to read ``n_rows`` in. Every task of every iteration reports to the driver, so there are no more than needed."""
    least, most = (-(-n_rows // size) for size in reversed(rows_per_task))
    return max(1, least, min(most, spark.sparkContext.defaultParallelism))


@dataclass
class Splits:
    usable: DataFrame
    train: DataFrame
    validation: DataFrame
    test: DataFrame
    rejected: DataFrame

    def release(self):
        for d in (self.usable, self.train, self.validation):
            d.unpersist()


def load_splits(spark: SparkSession, folder: str, one_split: bool = False, rows_per_task: tuple[int, int] = ROWS_PER_TASK) -> Splits:
    """Validated train, validation and test rows with vector features.

    ``one_split`` keeps samples with several rows as long as one split holds them.

    Train and validation rows are persisted because searches fit many
    models on them; ``release`` drops them once a job is done fitting.
    """
    usable, rejected = validate_splits(read_table(spark, folder, "feature_splits"), one_split)
    vec = C.as_vectors(usable).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = {r["split"]: r["count"] for r in vec.groupBy("split").count().collect()}
    parts = {}
    for name in ("train", "validation", "test"):
        parts[name] = vec.filter(F.col("split") == F.lit(name)).drop("split")
        if name != "test":
            parts[name] = parts[name].coalesce(fit_tasks(spark, sizes.get(name, 0), rows_per_task)).persist(StorageLevel.MEMORY_AND_DISK)
    return Splits(vec, parts["train"], parts["validation"], parts["test"], rejected)


def exact_auc(scored: DataFrame) -> float | None:
    """Exact ROC AUC (ties half) of ``score`` against ``label``, as a number."""
    row = M.auc_from_histogram(M.score_histogram(scored, []), []).first()
    return None if row is None else row["auc"]


def _fit_and_score(spark, folder, kind, params) -> DataFrame:
    s = load_splits(spark, folder)
    model = C.fit(kind, s.train, **params)
    s.release()
    return C.score(model, s.test)


def fit_logistic(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Elastic-net logistic regression fitted on train; test rows scored."""
    return _fit_and_score(spark, folder, "logistic", {**C.LOGISTIC, **params})


def fit_tree(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Decision tree fitted on train; test rows scored by leaf probability."""
    return _fit_and_score(spark, folder, "tree", {**C.TREE, **params})


def fit_forest(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Random forest fitted on train; test rows scored."""
    return _fit_and_score(spark, folder, "forest", {**C.FOREST, **params})


def fit_boosted_trees(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Gradient-boosted trees with row subsampling; test rows scored."""
    return _fit_and_score(spark, folder, "boosted_trees", {**C.BOOSTED, **params})


def holdout_score(spark: SparkSession, folder: str, maxIter: float = 500,
                  regParam: float = 0.1, elasticNetParam: float = 1.0) -> DataFrame:
    """Training and validation AUC of a logistic fit: a search's objective."""
    s = load_splits(spark, folder)
    model = C.fit("logistic", s.train, maxIter=int(round(maxIter)), regParam=regParam,
                  elasticNetParam=elasticNetParam)
    tr = exact_auc(C.score(model, s.train, keep=["label"]))
    va = exact_auc(C.score(model, s.validation, keep=["label"]))
    s.release()
    return spark.createDataFrame([(tr, va)], "train_auc double, validation_auc double")


def _has_both_labels(rows: DataFrame) -> bool:
    return rows.select("label").distinct().count() == 2


def _objective(kind: str, s: Splits, fixed: dict, integer: tuple[str, ...] = ()):
    """Validation AUC of a fit, exact (ties half); NaN where a label is missing."""
    ranked = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    both = _has_both_labels(s.validation)

    def run(params: dict) -> float:
        p = {**fixed, **params}
        for n in integer:
            p[n] = int(round(p[n]))
        model = C.fit(kind, s.train, **p)
        return ranked.evaluate(C.score(model, s.validation, keep=["label"])) if both else float("nan")
    return run


def tree_grid(spark: SparkSession, folder: str, depths=(2, 4, 6, 8), bins=(16, 32, 64)) -> DataFrame:
    """Validation AUC of a decision tree at every (depth, bins) pair."""
    s = load_splits(spark, folder)
    res = _tree_grid(s, depths, bins)
    s.release()
    return _grid_frame(spark, res)


def _tree_grid(s: Splits, depths, bins) -> tuning.SearchResult:
    grid = [{"maxDepth": int(d), "maxBins": int(b)} for d in depths for b in bins]
    obj = _objective("tree", s, {"maxMemoryInMB": 1024, "seed": C.SEED})
    return tuning.grid_search(obj, grid)


def _grid_frame(spark, res: tuning.SearchResult) -> DataFrame:
    best = res.best.trial
    rows = [(t.trial, t.params["maxDepth"], t.params["maxBins"], t.objective, t.trial == best)
            for t in res.trials]
    return spark.createDataFrame(
        rows, "trial int, max_depth int, max_bins int, objective double, best boolean")


LOGISTIC_BOUNDS = {"regParam": (1e-5, 1.0), "elasticNetParam": (1e-5, 1.0)}
FOREST_BOUNDS = {"numTrees": (5.0, 1000.0)}
BOOSTED_BOUNDS = {"stepSize": (1e-5, 0.3), "subsamplingRate": (0.6, 1.0)}


def logistic_search(spark: SparkSession, folder: str, init_points: int = 5,
                    n_iter: int = 50, out_dir: str | None = None) -> DataFrame:
    """Bayesian search of the logistic penalties by validation AUC; the trial log is kept in ``out_dir``."""
    out_dir = out_dir or scratch_dir(spark, "logistic_trials")
    s = load_splits(spark, folder, rows_per_task=LOGISTIC_ROWS_PER_TASK)
    res = tuning.bayes_search(_objective("logistic", s, {"maxIter": 500}), LOGISTIC_BOUNDS,
                              init_points, n_iter, batch=1)
    s.release()
    log = _trial_frame(spark, res, {"regParam": "reg_param", "elasticNetParam": "elastic_net_param"})
    log.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(log.schema).parquet(out_dir)


def _trial_frame(spark, res: tuning.SearchResult, names: dict[str, str]) -> DataFrame:
    best = res.best.trial
    rows = [(t.trial, *[float(t.params[k]) for k in names], t.objective, t.trial == best)
            for t in res.trials]
    cols = ", ".join(f"{v} double" for v in names.values())
    return spark.createDataFrame(rows, f"trial int, {cols}, objective double, best boolean")


# ---- tuned reports ---------------------------------------------------------

def _test_metrics(scored: DataFrame) -> DataFrame:
    """One row: auc, balanced_auc, accuracy, lift, sensitivity, specificity."""
    hist = M.materialize(M.score_histogram(scored, []), [])
    conf = M.confusion_from_histogram(hist, [], 0.5)
    auc = M.auc_from_histogram(hist, []).select("auc")
    return conf.crossJoin(auc).select(
        "auc", M.balanced_accuracy().alias("balanced_auc"), M.accuracy().alias("accuracy"),
        M.round5(M.baseline_lift()).alias("lift"), M.round5(M.sensitivity()).alias("sensitivity"),
        M.round5(M.specificity()).alias("specificity"))


def _training_report(scored: DataFrame) -> DataFrame:
    return _test_metrics(scored).select("auc", "accuracy", "lift")


def _finish(spark, s: Splits, kind: str, params: dict, res: tuning.SearchResult | None,
            out_dir: str | None, trial_names: dict[str, str]) -> DataFrame:
    """Refit on train, keep model, trials, quarantine and reports, return the test metrics row."""
    out_dir = out_dir or scratch_dir(spark, f"{kind}_report")
    s.rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    if res is not None:
        _trial_frame(spark, res, trial_names).write.mode("overwrite").parquet(f"{out_dir}/trials")
    model = C.fit(kind, s.train, **params)
    model.write().overwrite().save(f"{out_dir}/model")
    _training_report(C.score(model, s.train, keep=["label"])).write.mode("overwrite") \
        .parquet(f"{out_dir}/training_report")
    test = C.score(model, s.test, keep=["label"])
    _test_metrics(test).write.mode("overwrite").parquet(f"{out_dir}/test_report")
    s.release()
    return spark.read.parquet(f"{out_dir}/test_report")


def logistic_tuned_report(spark: SparkSession, folder: str, init_points: int = 5,
                          n_iter: int = 50, out_dir: str | None = None) -> DataFrame:
    """Tune the logistic penalties, refit on train, report on test."""
    s = load_splits(spark, folder, one_split=True, rows_per_task=LOGISTIC_ROWS_PER_TASK)
    res = tuning.bayes_search(_objective("logistic", s, {"maxIter": 500}), LOGISTIC_BOUNDS,
                              init_points, n_iter)
    b = res.best.params
    rep = _finish(spark, s, "logistic", {"maxIter": 500, **b}, res, out_dir,
                  {"regParam": "reg_param", "elasticNetParam": "elastic_net_param"})
    return rep.select("auc", "accuracy", "lift", "sensitivity", "specificity",
                      F.lit(b["regParam"]).alias("best_reg_param"),
                      F.lit(b["elasticNetParam"]).alias("best_elastic_net_param"))


def saved_model_flags(spark: SparkSession, folder: str, model_dir: str) -> DataFrame:
    """Score and flag every complete raw panel with a saved logistic model."""
    panels = read_table(spark, folder, "panel_results").withColumn("ca", clamp_negative("ca")).filter(all_present())
    rows = C.as_vectors(panels.select("sample_id", "resulted_at", F.array(*ANALYTES).alias("features")))
    scored = C.score(LogisticRegressionModel.load(model_dir), rows, keep=["sample_id", "resulted_at"])
    return scored.select("sample_id", "resulted_at", "score", (F.col("prediction") == 1).alias("flagged"))


def tuned_model_flags(spark: SparkSession, folder: str, init_points: int = 5,
                      n_iter: int = 50, out_dir: str | None = None) -> DataFrame:
    """Tune and save a logistic model, then flag all raw panels with the saved copy.

    ``out_dir`` keeps the rejected extract rows, trials, model, reports and flags.
    """
    out_dir = out_dir or scratch_dir(spark, "tuned_model")
    logistic_tuned_report(spark, folder, init_points, n_iter, out_dir)
    saved_model_flags(spark, folder, f"{out_dir}/model").write.mode("overwrite").parquet(f"{out_dir}/flags")
    return spark.read.parquet(f"{out_dir}/flags")


def saved_pipeline_flags(spark: SparkSession, folder: str, out_dir: str | None = None, **params) -> DataFrame:
    """Fit one pipeline from raw panels to scores, save it, and flag every raw panel with the saved copy.

    A hashed fifth of the samples is never trained on (``held_out``), so the flags can
    be judged on it. ``params`` override those of the logistic regression.
    """
    out_dir = out_dir or scratch_dir(spark, "panel_pipeline")
    raw = read_table(spark, folder, "panel_results").withColumn("held_out", portable_hash("4321", "sample_id") % 100 < 20)
    fit_panel_pipeline(raw.filter("NOT held_out"), keep=("sample_id", "resulted_at", "held_out"), **{**C.LOGISTIC, **params}) \
        .write().overwrite().save(out_dir)
    scored = C.score(PipelineModel.load(out_dir), raw, keep=["sample_id", "resulted_at", "held_out", "label"])
    return scored.select("sample_id", "resulted_at", "held_out", F.col("label").cast("bigint").alias("label"), "score", (F.col("prediction") == 1).alias("flagged"))


def tree_grid_report(spark: SparkSession, folder: str, depths=(2, 3, 4, 5, 6, 7, 8),
                     bins=(16, 32, 64), out_dir: str | None = None) -> DataFrame:
    """Grid-search a tree by validation AUC, refit the best, report on test."""
    s = load_splits(spark, folder, one_split=True)
    res = _tree_grid(s, depths, bins)
    b = res.best.params
    out_dir = out_dir or scratch_dir(spark, "tree_report")
    _grid_frame(spark, res).write.mode("overwrite").parquet(f"{out_dir}/grid")
    rep = _finish(spark, s, "tree", {"maxMemoryInMB": 1024, "seed": C.SEED, **b}, None,
                  out_dir, {})
    return rep.select("auc", "accuracy", "lift", "sensitivity", "specificity",
                      F.lit(int(b["maxDepth"])).alias("best_max_depth"),
                      F.lit(int(b["maxBins"])).alias("best_max_bins"))


def forest_tuned_report(spark: SparkSession, folder: str, init_points: int = 5,
                        n_iter: int = 50, out_dir: str | None = None) -> DataFrame:
    """Tune the forest size, refit on train, report ranked and 0/1 metrics.

    A forest's trees don't depend on each other, so the first n trees of one
    large forest are a forest of n trees. The search fits the largest size once
    and reads every other size from its running votes.
    """
    s = load_splits(spark, folder, one_split=True)
    out_dir = out_dir or scratch_dir(spark, "forest_report")
    largest = C.fit("forest", s.train, numTrees=int(FOREST_BOUNDS["numTrees"][1]), seed=C.SEED)
    votes = RunningVotes(largest, f"{out_dir}/largest_forest")
    ranked, both = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0), _has_both_labels(s.validation)
    res = tuning.bayes_search(
        lambda p: ranked.evaluate(votes.score(s.validation, int(p["numTrees"]))) if both else float("nan"),
        FOREST_BOUNDS, init_points, n_iter, integer=("numTrees",))
    n = int(round(res.best.params["numTrees"]))
    rep = _finish(spark, s, "forest", {"numTrees": n, "seed": C.SEED}, res, out_dir,
                  {"numTrees": "num_trees"})
    return rep.select("auc", "balanced_auc", "accuracy", "lift", "sensitivity", "specificity",
                      F.lit(n).alias("best_num_trees"))


def boosted_tuned_report(spark: SparkSession, folder: str, init_points: int = 5,
                         n_iter: int = 50, out_dir: str | None = None) -> DataFrame:
    """Tune boosted-tree step size and subsampling, refit, report on test."""
    fixed = {"maxDepth": 6, "maxBins": 40, "maxIter": 25, "seed": C.SEED}
    s = load_splits(spark, folder, one_split=True)
    res = tuning.bayes_search(_objective("boosted_trees", s, fixed), BOOSTED_BOUNDS,
                              init_points, n_iter)
    b = res.best.params
    rep = _finish(spark, s, "boosted_trees", {**fixed, **b}, res, out_dir,
                  {"stepSize": "step_size", "subsamplingRate": "subsampling_rate"})
    return rep.select("auc", "balanced_auc", "accuracy", "lift", "sensitivity", "specificity",
                      F.lit(b["stepSize"]).alias("best_step_size"),
                      F.lit(b["subsamplingRate"]).alias("best_subsampling_rate"))


def model_reload_score(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit logistic regression, save, reload and score test rows with both."""
    s = load_splits(spark, folder)
    model = C.fit("logistic", s.train, **C.LOGISTIC)
    s.release()
    out_dir = out_dir or scratch_dir(spark, "logistic_model")
    model.write().overwrite().save(out_dir)
    reloaded = LogisticRegressionModel.load(out_dir)
    a = C.score(model, s.test).select("sample_id", "score")
    b = C.score(reloaded, s.test).select("sample_id", F.col("score").alias("reloaded_score"))
    return a.join(b, "sample_id")
