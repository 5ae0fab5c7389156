"""Score panel results as they arrive and keep each sample's latest flag.

The stream reads the panel export with a declared schema, cleans each
micro-batch with the batch recipe, scores it with a saved logistic network
(a plain column expression, so it stays in generated code), and reduces the
batch to one row per sample: the result with the latest ``resulted_at``
(on a tie the highest score, then the contaminated call, then the lowest site).

"Latest" is a maximum, which is associative and commutative, so the output
table is kept as one folder per micro-batch holding that batch's maxima,
and a read takes the maximum per sample across folders. That makes the
upsert exact for rows arriving in any order and however late, needs no
state store, and makes each batch's write idempotent: a batch replayed after
a restart overwrites its own folder, and the checkpoint records which
batches are done, so nothing is lost or counted twice. ``compact`` folds
the folders into a base, kept apart from them, when they pile up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import ANALYTES
from ..functions.columns import all_present, clamp_negative, encode_label
from ..schema import PANEL_RESULTS
from ..session import scratch_dir
from ..sources.tables import read_table, table_path

LOGISTIC_NET = 601


def logistic_score(spark: SparkSession, folder: str, net_id: int = LOGISTIC_NET) -> Column:
    """sigmoid(bias + sum w_i (x_i - mean_i) / std_i) as a column expression."""
    layer = read_table(spark, folder, "saved_networks").filter(
        (F.col("net_id") == net_id) & (F.col("layer") == 0)).first()
    z = F.lit(float(layer["bias"][0]))
    for i, a in enumerate(ANALYTES):
        std = float(layer["in_std"][i]) or 1.0
        z = z + F.lit(float(layer["weights"][i])) * (F.col(a) - F.lit(float(layer["in_mean"][i]))) / F.lit(std)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def flag_rows(rows: DataFrame, score: Column) -> DataFrame:
    """Clean and score result rows; keep the flag fields."""
    kept = rows.filter(F.col("resulted_at").isNotNull()) \
        .withColumn("ca", clamp_negative("ca")).filter(all_present())
    return kept.select("sample_id", "site_id", "resulted_at", score.alias("score"),
                       encode_label("cont").alias("label")) \
        .withColumn("flagged", F.col("score") > F.lit(0.5))


def latest_per_sample(flags: DataFrame) -> DataFrame:
    """One row per sample: latest result; on a tie highest score, then label 1, then lowest site."""
    latest = F.max(F.struct("resulted_at", "score", "label", (-F.col("site_id")).alias("site"), "flagged")).alias("f")
    return flags.groupBy("sample_id").agg(latest).select(
        "sample_id", (-F.col("f.site")).alias("site_id"), "f.resulted_at", "f.score", "f.flagged", "f.label")


def run_flag_stream(spark: SparkSession, folder: str, out_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Process every available panel file into ``out_dir`` and stop."""
    score = logistic_score(spark, folder)
    reader = spark.readStream.schema(PANEL_RESULTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, "panel_results")
    if _is_dir(spark, path):
        stream = reader.parquet(path)
    else:
        # A single exported file: watch its folder for that file name.
        stream = reader.option("pathGlobFilter", "panel_results.parquet").parquet(folder)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest_per_sample(flag_rows(batch, score)) \
            .write.mode("overwrite").parquet(f"{out_dir}/batches/batch_id={batch_id}")

    query = (stream.writeStream.foreachBatch(upsert)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _compacted(spark: SparkSession, out_dir: str) -> int | None:
    """The last batch that a finished compaction covers."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/bases/through=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found), default=None)


def read_flags(spark: SparkSession, out_dir: str) -> DataFrame:
    """The output table: each sample's latest flag, from the newest base and the batches after it."""
    batches = spark.read.parquet(f"{out_dir}/batches")
    through = _compacted(spark, out_dir)
    if through is None:
        return latest_per_sample(batches.drop("batch_id"))
    later = batches.filter(F.col("batch_id") > through).drop("batch_id")
    return latest_per_sample(spark.read.parquet(f"{out_dir}/bases/through={through}").unionByName(later))


def compact(spark: SparkSession, out_dir: str) -> int | None:
    """Fold all batches so far into a new base and return the number of the last one.

    Folders of batches up to that number, and older bases, are not read any
    more. They stay until the owner of ``out_dir`` removes them.
    """
    last = spark.read.parquet(f"{out_dir}/batches").agg(F.max("batch_id")).first()[0]
    if last is not None and last != _compacted(spark, out_dir):
        read_flags(spark, out_dir).write.mode("overwrite").parquet(f"{out_dir}/bases/through={last}")
    return last


def flag_panels_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the flag stream to completion and return the resolved table."""
    out_dir = out_dir or scratch_dir(spark, "panel_flags")
    run_flag_stream(spark, folder, out_dir)
    return read_flags(spark, out_dir)


FLAG_PANELS_SQL = """
WITH n AS (SELECT weights, bias, in_mean, in_std FROM saved_networks WHERE net_id = 601 AND layer = 0 LIMIT 1),
r AS (SELECT sample_id, site_id, resulted_at, bun, CASE WHEN ca < 0 THEN 0.0 ELSE ca END AS ca, cl, co2, cret, glu, k, na,
             CAST(CASE WHEN cont = 'NO' THEN 0 ELSE 1 END AS BIGINT) AS label
      FROM panel_results WHERE resulted_at IS NOT NULL),
c AS (SELECT * FROM r
      WHERE bun IS NOT NULL AND NOT isnan(bun) AND ca IS NOT NULL AND NOT isnan(ca)
        AND cl IS NOT NULL AND NOT isnan(cl) AND co2 IS NOT NULL AND NOT isnan(co2)
        AND cret IS NOT NULL AND NOT isnan(cret) AND glu IS NOT NULL AND NOT isnan(glu)
        AND k IS NOT NULL AND NOT isnan(k) AND na IS NOT NULL AND NOT isnan(na)),
s AS (SELECT c.*, 1.0 / (1.0 + exp(-(n.bias[1]
        + n.weights[1] * (bun - n.in_mean[1]) / n.in_std[1] + n.weights[2] * (ca - n.in_mean[2]) / n.in_std[2]
        + n.weights[3] * (cl - n.in_mean[3]) / n.in_std[3] + n.weights[4] * (co2 - n.in_mean[4]) / n.in_std[4]
        + n.weights[5] * (cret - n.in_mean[5]) / n.in_std[5] + n.weights[6] * (glu - n.in_mean[6]) / n.in_std[6]
        + n.weights[7] * (k - n.in_mean[7]) / n.in_std[7] + n.weights[8] * (na - n.in_mean[8]) / n.in_std[8]))) AS score
      FROM c CROSS JOIN n),
o AS (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY resulted_at DESC, score DESC, label DESC, site_id) AS rn FROM s)
SELECT sample_id, site_id, resulted_at, score, score > 0.5 AS flagged, label FROM o WHERE rn = 1
"""
