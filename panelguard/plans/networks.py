"""Neural jobs: score with saved networks, train classifiers, report.

Classifier inputs are z-scored by the training rows' mean and population
deviation; the moments travel with a saved network (``in_mean``/``in_std``
on its first layer) so a reloaded network scores raw rows the same way.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import ANALYTES
from ..operators import metrics as M
from ..operators import moments as MO
from ..operators import order
from ..operators import training as TR
from ..operators import tuning
from ..operators.network import Net
from ..session import scratch_dir
from ..sources.splits import WIDTH
from ..sources.tables import read_table
from .extract import load_usable_splits
from .panel import identified_panels

SMALL = TR.MlpConfig(hidden=(128, 64), dropout=0.5, l2=0.01, lr=1e-3, batch=32)
DEEP = TR.MlpConfig(hidden=(128, 64, 32), dropout=0.5, l2=0.01, lr=0.01, batch=32)
WIDE = TR.MlpConfig(hidden=(1024, 512, 256), dropout=0.5, l2=0.026254263965213388, lr=1e-4,
                    batch=64, monitor="train", min_delta=1e-4, rows_per_task=2500)


def saved_networks(spark: SparkSession, folder: str) -> dict[int, tuple[str, Net]]:
    return TR.load_networks(read_table(spark, folder, "saved_networks"))


def score_table(spark: SparkSession, folder: str, net_id: int = 602) -> DataFrame:
    """Score every usable extract row with a saved classifier network.

    Of several different rows of one sample in one split, the one whose
    features sort first is scored.
    """
    _, net = saved_networks(spark, folder)[net_id]
    fs = read_table(spark, folder, "feature_splits")
    ok = (F.size("features") == WIDTH) & F.forall(
        "features", lambda x: x.isNotNull() & ~F.isnan(x))
    rows = fs.filter(F.col("features").isNotNull() & ok).groupBy("sample_id", "split").agg(F.min("features").alias("features"))
    return TR.score_rows(rows, net, "features", 8, keep=["sample_id", "split"])


def standardized_splits(spark: SparkSession, folder: str):
    """Usable extract rows with ``x`` z-scored by the training rows' moments."""
    usable = load_usable_splits(spark, folder)
    m = MO.array_moments(usable.filter(F.col("split") == "train"), "features", WIDTH)
    data = usable.withColumn("x", MO.standardize_array("features", m))
    return data, m


def _with_moments(net: Net, m: MO.Moments) -> Net:
    return Net(net.weights, net.biases, net.activations, np.array(m.mean), np.array(m.std))


def _fit_on_extract(spark, folder, cfg: TR.MlpConfig):
    data, m = standardized_splits(spark, folder)
    frame = TR.training_frame(data.filter(F.col("split") == "train"),
                              data.filter(F.col("split") == "validation"),
                              rows_per_task=cfg.rows_per_task)
    with TR.removed_shuffles(spark):
        net, history = TR.train_mlp(frame, cfg)
    frame.unpersist()
    return data, net, history, m


def _fit_and_score(spark, folder, cfg) -> DataFrame:
    data, net, _, _ = _fit_on_extract(spark, folder, cfg)
    return TR.score_rows(data.filter(F.col("split") == "test"), net, "x", 8, keep=["sample_id"])


def fit_mlp_small(spark: SparkSession, folder: str) -> DataFrame:
    """Small classifier 8-128-64-1 trained with early stopping; test rows scored."""
    return _fit_and_score(spark, folder, SMALL)


def fit_mlp_deep(spark: SparkSession, folder: str) -> DataFrame:
    """Deeper classifier 8-128-64-32-1; test rows scored."""
    return _fit_and_score(spark, folder, DEEP)


def fit_mlp_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Wide classifier 8-1024-512-256-1 stopped on training loss; test rows scored."""
    return _fit_and_score(spark, folder, WIDE)


def early_stop_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Loss series of the small classifier until validation loss stops improving.

    The validation rows scored by the stopped network are written next to it.
    """
    data, net, history, _ = _fit_on_extract(spark, folder, SMALL)
    out_dir = out_dir or scratch_dir(spark, "early_stop")
    TR.score_rows(data.filter(F.col("split") == "validation"), net, "x", 8,
                  keep=["sample_id", "label"]).write.mode("overwrite").parquet(f"{out_dir}/validation_scores")
    return spark.createDataFrame(history, "epoch int, train_loss double, validation_loss double")


# ---- saving networks --------------------------------------------------------

def network_frame(spark: SparkSession, net: Net, net_id: int, role: str) -> DataFrame:
    """A network as rows in the saved-network layout (one row per layer)."""
    rows = []
    for i, (w, b, act) in enumerate(zip(net.weights, net.biases, net.activations)):
        first = i == 0 and net.in_mean is not None
        rows.append((net_id, role, i, int(w.shape[0]), int(w.shape[1]), act,
                     [float(v) for v in w.ravel()], [float(v) for v in b],
                     [float(v) for v in net.in_mean] if first else None,
                     [float(v) for v in net.in_std] if first else None))
    return spark.createDataFrame(
        rows, "net_id long, role string, layer int, n_in int, n_out int, activation string, "
              "weights array<double>, bias array<double>, in_mean array<double>, in_std array<double>")


def save_network(spark: SparkSession, net: Net, path: str, net_id: int = 0,
                 role: str = "classifier") -> None:
    network_frame(spark, net, net_id, role).coalesce(1).write.mode("overwrite").parquet(path)


def load_network(spark: SparkSession, path: str) -> Net:
    return next(iter(TR.load_networks(spark.read.parquet(path)).values()))[1]


# ---- reports ----------------------------------------------------------------

def _split_metrics(scored: DataFrame) -> DataFrame:
    """Per split: n_rows, auc, sensitivity, specificity, ppv, npv, accuracy (unrounded)."""
    hist = M.materialize(M.score_histogram(scored, ["split"]), ["split"])
    conf = M.confusion_from_histogram(hist, ["split"], 0.5)
    auc = M.auc_from_histogram(hist, ["split"]).select("split", "auc")
    return conf.join(auc, "split").select(
        "split", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n_rows"), "auc", M.sensitivity().alias("sensitivity"), M.specificity().alias("specificity"),
        M.ppv().alias("ppv"), M.npv().alias("npv"), M.accuracy().alias("accuracy"))


def _auc_of(net: Net, rows: DataFrame) -> float:
    scored = TR.score_rows(rows, net, "x", 8, keep=["label"])
    r = M.auc_from_histogram(M.score_histogram(scored, []), []).first()
    return float("nan") if r is None or r["auc"] is None else float(r["auc"])


def _tuned_report(spark: SparkSession, folder: str, base: TR.MlpConfig, bounds: dict[str, tuple[float, float]],
                  init_points: int, n_iter: int, out_dir: str) -> DataFrame:
    """Clean, standardize and split the panels 60/20/20, tune a network on validation AUC, report the best by split.

    ``out_dir`` keeps the splits, the trial log, the best network and its test scores.
    """
    panels = identified_panels(spark, folder)
    m = MO.fit_moments(panels)
    split = order.exact_split(MO.standardize(panels, m), order.floor_test_val, key="identity").drop("identity")
    split.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/splits")
    rows = spark.read.parquet(f"{out_dir}/splits").withColumn("x", F.array(*ANALYTES))
    validation = rows.filter("split = 'validation'").select("x", "label").persist()
    frame = TR.training_frame(rows.filter("split = 'train'"), rows.filter("split = 'validation'"), rows_per_task=base.rows_per_task)
    nets: dict[tuple[float, float], Net] = {}

    def objective(p: dict) -> float:
        net, _ = TR.train_mlp(frame, replace(base, lr=p["lr"], l2=p["weightReg"]))
        nets[p["lr"], p["weightReg"]] = net
        return _auc_of(net, validation)

    with TR.removed_shuffles(spark):
        res = tuning.bayes_search(objective, bounds, init_points, n_iter)
    net = nets[res.best.params["lr"], res.best.params["weightReg"]]
    frame.unpersist()
    validation.unpersist()
    spark.createDataFrame([(t.trial, t.params["lr"], t.params["weightReg"], t.objective, t is res.best) for t in res.trials],
                          "trial int, lr double, weight_reg double, objective double, best boolean") \
        .write.mode("overwrite").parquet(f"{out_dir}/trials")
    # The saved network carries the moments, so it scores raw analytes.
    save_network(spark, _with_moments(net, m), f"{out_dir}/network")
    scored = TR.score_rows(rows, net, "x", 8, keep=["sample_id", "split", "label"])
    scored.filter("split = 'test'").select("sample_id", "score", "label").write.mode("overwrite").parquet(f"{out_dir}/test_scores")
    return _split_metrics(scored)


def small_net_report(spark: SparkSession, folder: str, init_points: int = 5, n_iter: int = 30,
                     out_dir: str | None = None) -> DataFrame:
    """Tune and train the small network on the panels and report it by split."""
    return _tuned_report(spark, folder, SMALL, {"lr": (1e-5, 0.01), "weightReg": (0.0, 0.5)}, init_points, n_iter,
                         out_dir or scratch_dir(spark, "small_net")).drop("n_rows")


def deep_net_tuned_report(spark: SparkSession, folder: str, init_points: int = 5, n_iter: int = 50,
                          out_dir: str | None = None) -> DataFrame:
    """Tune and train the deeper network on the panels and report it, with row counts, by split."""
    return _tuned_report(spark, folder, DEEP, {"lr": (1e-4, 0.1), "weightReg": (0.0, 0.5)}, init_points, n_iter,
                         out_dir or scratch_dir(spark, "deep_net"))


def wide_net_augmented_report(spark: SparkSession, folder: str, mixture_id: int = 504,
                              m: int | None = None, out_dir: str | None = None,
                              max_epochs: int = 100) -> DataFrame:
    """Train the wide net on train rows plus mixture rows; report by split."""
    from ..functions.columns import repair_label
    from ..operators import mixture as X

    out_dir = out_dir or scratch_dir(spark, "wide_net")
    split = order.exact_split(identified_panels(spark, folder), order.rounded_train_val, key="identity").drop("identity")
    split.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/splits")
    rows = spark.read.parquet(f"{out_dir}/splits")
    train_real = rows.filter(F.col("split") == "train")
    mix = X.load_mixtures(read_table(spark, folder, "mixture_components"))[mixture_id]
    n_syn = train_real.count() if m is None else m
    top = rows.agg(F.max("sample_id")).first()[0] or 0
    synth = X.sample(spark, mix, n_syn).select(
        (F.col("row_id") + F.lit(int(top) + 1)).alias("sample_id"), *ANALYTES,
        repair_label("label").alias("label"), F.lit("train").alias("split"))
    train = train_real.select(*synth.columns).unionByName(synth)
    train.write.mode("overwrite").parquet(f"{out_dir}/augmented_train")
    train = spark.read.parquet(f"{out_dir}/augmented_train")
    mo = MO.fit_moments(train)

    def prep(d: DataFrame) -> DataFrame:
        return MO.standardize(d, mo).withColumn("x", F.array(*[F.col(a) for a in ANALYTES]))

    cfg = TR.MlpConfig(**{**WIDE.__dict__, "max_epochs": max_epochs})
    frame = TR.training_frame(prep(train), None, rows_per_task=cfg.rows_per_task)
    with TR.removed_shuffles(spark):
        net, _ = TR.train_mlp(frame, cfg)
    frame.unpersist()
    save_network(spark, _with_moments(net, mo), f"{out_dir}/network")
    reloaded = load_network(spark, f"{out_dir}/network")
    evals = train.unionByName(rows.filter(F.col("split") != "train").select(*train.columns))
    raw = evals.withColumn("x", F.array(*[F.col(a) for a in ANALYTES]))
    scored = TR.score_rows(raw, reloaded, "x", 8, keep=["sample_id", "split", "label"])
    scored.filter(F.col("split") == "test").select("sample_id", "score", "label") \
        .write.mode("overwrite").parquet(f"{out_dir}/test_scores")
    return _split_metrics(scored).drop("n_rows")
