"""Spark side of the neural jobs: scoring with saved networks and training.

Scoring runs the NumPy forward pass in an Arrow function: only the inputs'
column travels to Python, as one flat buffer per batch.

Training is data parallel (McMahan et al. 2017): rows are hash-partitioned
into tasks and persisted, at most one for each core, because every task
returns a copy of the parameters; each
epoch is one Spark job in which every task starts from the broadcast
weights and Adam state, takes mini-batch steps over its own rows, and emits
its result scaled by its row count. Results are summed chunk by chunk with
``Summarizer.sum`` (partial sums merge on executors, one chunk per reducer),
so the driver only ever receives one copy of the parameters. The same job
also measures the loss of the incoming weights on training and validation
rows, which drives early stopping without an extra pass.

Full-batch steps (the adversarial jobs) use the same chunked sum for
gradients instead of weights.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_code
from ..functions.random import np_uniform
from .network import Adam, Net, bce, init_net, sgd_epoch

CHUNK = 8192
ROWS_PER_TASK = 20000


def load_networks(saved: DataFrame) -> dict[int, tuple[str, Net]]:
    """Collect the saved networks (parameters only): id -> (role, Net)."""
    rows = saved.dropDuplicates(["net_id", "layer"]).orderBy("net_id", "layer").collect()
    nets: dict[int, list] = {}
    for r in rows:
        nets.setdefault(int(r["net_id"]), []).append(r)
    out = {}
    for nid, layers in nets.items():
        ws = [np.array(r["weights"], dtype=float).reshape(r["n_in"], r["n_out"]) for r in layers]
        bs = [np.array(r["bias"], dtype=float) for r in layers]
        acts = [r["activation"] for r in layers]
        first = layers[0]
        mean = np.array(first["in_mean"], dtype=float) if first["in_mean"] is not None else None
        std = np.array(first["in_std"], dtype=float) if first["in_std"] is not None else None
        out[nid] = (layers[0]["role"], Net(ws, bs, acts, mean, std))
    return out


def _stack(col: pd.Series, width: int) -> np.ndarray:
    if len(col) == 0:
        return np.zeros((0, width))
    return np.stack([np.asarray(v, dtype=float) for v in col.to_numpy()])


def apply_net(df: DataFrame, net: Net, in_col: str, out_col: str, width: int) -> DataFrame:
    """Add ``out_col``: the network's output array for the ``in_col`` array of ``width`` numbers."""
    def run(inputs: pa.Array) -> pa.Array:
        x = inputs.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        y = net.predict(x) if len(x) else np.zeros((0, net.sizes[-1]))
        ends = np.arange(len(y) + 1, dtype="int32") * y.shape[1]
        return pa.ListArray.from_arrays(ends, np.ascontiguousarray(y, dtype=float).ravel())

    ship_code(df.sparkSession)
    return df.withColumn(out_col, F.arrow_udf(run, "array<double>")(F.col(in_col).cast("array<double>")))


def sum_chunks(parts: DataFrame) -> dict[int, np.ndarray]:
    """Sum ``vec`` arrays per ``chunk`` on the executors; return chunk -> sum."""
    agg = parts.groupBy("chunk").agg(Summarizer.sum(array_to_vector(F.col("vec"))).alias("s"))
    return {int(r["chunk"]): r["s"].toArray() for r in agg.collect()}


def chunks(vec: np.ndarray) -> list[tuple[int, list[float]]]:
    return [(i // CHUNK, vec[i:i + CHUNK].tolist()) for i in range(0, len(vec), CHUNK)]


def join_chunks(sums: dict[int, np.ndarray]) -> np.ndarray:
    keys = sorted(k for k in sums if k >= 0)
    return np.concatenate([sums[k] for k in keys]) if keys else np.zeros(0)


def partial_sums(stats: list[float], vec: np.ndarray | None = None) -> pa.RecordBatch:
    """One task's share for ``sum_chunks``: statistics as chunk -1, then the vector in chunks."""
    vec = np.zeros(0) if vec is None else vec
    starts = np.arange(0, len(vec), CHUNK)
    ends = np.concatenate([[0, len(stats)], len(stats) + np.minimum(starts + CHUNK, len(vec))])
    values = np.concatenate([np.asarray(stats, dtype=float), vec])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(-1, len(starts)), pa.int32()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.float64()))], ["chunk", "vec"])


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def removed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of every query that is built and run inside.

    Each epoch shuffles one copy of the parameters a task. Without this they all stay on
    disk until the driver happens to collect garbage.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def task_count(n_rows: int, rows_per_task: int = ROWS_PER_TASK) -> int:
    return max(1, math.ceil(n_rows / rows_per_task))


def training_frame(train: DataFrame, validation: DataFrame | None, key: str = "sample_id",
                   x: str = "x", y: str = "label", seed: int = 4321,
                   rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Rows (key, x, y, role) hash-partitioned by key and persisted for epochs.

    Tasks hold ``rows_per_task`` training rows, or more where that would be more tasks than cores.
    """
    parts = [train.select(F.col(key).alias("key"), F.col(x).alias("x"),
                          F.col(y).cast("double").alias("y"), F.lit("train").alias("role"))]
    if validation is not None:
        parts.append(validation.select(F.col(key).alias("key"), F.col(x).alias("x"),
                                       F.col(y).cast("double").alias("y"),
                                       F.lit("validation").alias("role")))
    df = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    tasks = min(task_count(train.count(), rows_per_task), df.sparkSession.sparkContext.defaultParallelism)
    h = F.xxhash64(F.lit(seed), F.col("key"))
    return df.repartition(tasks, h).sortWithinPartitions(h, "role", "x") \
        .persist(StorageLevel.MEMORY_AND_DISK)


@dataclass
class MlpConfig:
    hidden: tuple[int, ...] = (128, 64)
    dropout: float = 0.5
    l2: float = 0.01
    lr: float = 1e-3
    batch: int = 32
    max_epochs: int = 100
    patience: int = 3
    monitor: str = "validation"       # or "train"
    min_delta: float = 0.0
    seed: int = 4321
    width: int = 8
    rows_per_task: int = ROWS_PER_TASK
    dtype: str = "float32"


def _stop_epoch(history: list[tuple[int, float, float]], cfg: MlpConfig) -> bool:
    """Patience rule: stop once ``patience`` epochs in a row brought no improvement."""
    idx = 2 if cfg.monitor == "validation" else 1
    best, wait = math.inf, 0
    for row in history:
        cur = row[idx]
        if cur < best - cfg.min_delta:
            best, wait = cur, 0
        else:
            wait += 1
    return wait >= cfg.patience


def train_mlp(frame: DataFrame, cfg: MlpConfig) -> tuple[Net, list[tuple[int, float, float]]]:
    """Train a dense classifier with early stopping; return (net, loss history).

    History rows are (epoch, mean training cross-entropy, mean validation
    cross-entropy), each measured after that epoch without dropout.
    """
    net = init_net([cfg.width, *cfg.hidden, 1], seed=cfg.seed, dtype=np.dtype(cfg.dtype))
    opt = Adam.for_net(net, cfg.lr)
    size = len(net.flat())
    history: list[tuple[int, float, float]] = []
    epoch = 1
    while True:
        train = epoch <= cfg.max_epochs
        sums = sum_chunks(_epoch_job(frame, net, opt, cfg, epoch, train))
        stats = sums[-1]
        tr = stats[0] / stats[1] if stats[1] > 0 else float("nan")
        va = stats[2] / stats[3] if stats[3] > 0 else float("nan")
        if epoch > 1:
            history.append((epoch - 1, float(tr), float(va)))
            if _stop_epoch(history, cfg):
                break
        if not train:
            break
        n_tr = stats[1]
        state = join_chunks(sums) / max(n_tr, 1.0)
        steps = int(round(state[3 * size]))
        state = state.astype(cfg.dtype)
        net = net.with_flat(state[:size])
        opt = Adam(cfg.lr, state[size:2 * size], state[2 * size:3 * size], steps)
        epoch += 1
    return net, history


def _epoch_job(frame: DataFrame, net: Net, opt: Adam, cfg: MlpConfig, epoch: int,
               train: bool) -> DataFrame:
    dropout = [cfg.dropout] * len(cfg.hidden)
    width = cfg.width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(zero_copy_only=False), b.column(1).flatten().to_numpy(zero_copy_only=False).astype(cfg.dtype).reshape(-1, width),
                  b.column(2).to_numpy(zero_copy_only=False).astype(cfg.dtype), b.column(3).to_numpy(zero_copy_only=False)) for b in batches if b.num_rows]
        if not parts:
            return
        keys, x, y, is_tr = map(np.concatenate, zip(*parts))
        loss = bce(net.predict(x)[:, 0], y)
        stats = [float(loss[is_tr].sum()), float(is_tr.sum()),
                 float(loss[~is_tr].sum()), float((~is_tr).sum())]
        vec = None
        if train and is_tr.any():
            keys = keys[is_tr]
            order = np.argsort(np_uniform(cfg.seed, f"epoch/{epoch}", keys), kind="stable")
            xt, yt = x[is_tr][order], y[is_tr][order]
            rng = np.random.default_rng([cfg.seed, epoch, int(keys.min()) & 0x7FFFFFFF])
            local = Adam(opt.lr, opt.m.copy(), opt.v.copy(), opt.t)
            trained = sgd_epoch(net, local, xt, yt, cfg.batch, dropout, cfg.l2, rng)
            vec = np.concatenate([trained.flat(), local.m, local.v, [local.t]]).astype(float) * len(xt)
        yield partial_sums(stats, vec)

    ship_code(frame.sparkSession)
    return frame.select("key", "x", "y", F.col("role") == "train").mapInArrow(run, "chunk int, vec array<double>")


def score_rows(df: DataFrame, net: Net, x: str = "x", width: int = 8,
               keep: list[str] | None = None) -> DataFrame:
    """Rows with ``score`` (the network's single output) and ``prediction``."""
    keep = keep or [c for c in df.columns if c != x]
    out = apply_net(df.select(*keep, x), net, x, "_out", width)
    score = F.col("_out")[0]
    return out.select(*keep, score.alias("score"),
                      F.when(score > 0.5, 1).otherwise(0).cast("bigint").alias("prediction"))


def gradient_sum(df: DataFrame, fn: Callable[[pd.DataFrame], tuple[np.ndarray, list[float]]]) -> tuple[np.ndarray, np.ndarray]:
    """Sum a per-task gradient vector and a few statistics over all tasks."""

    def run(batches):
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        if len(pdf) == 0:
            return
        grad, stats = fn(pdf)
        rows = [(-1, list(map(float, stats)))] + chunks(np.asarray(grad, dtype=float))
        yield pd.DataFrame({"chunk": [c for c, _ in rows], "vec": [v for _, v in rows]})

    ship_code(df.sparkSession)
    sums = sum_chunks(df.mapInPandas(run, "chunk int, vec array<double>"))
    return join_chunks(sums), sums.get(-1, np.zeros(0))
