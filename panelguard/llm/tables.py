"""Small helpers shared by the corpus jobs: reading, row keys, written steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelguard.session import scratch_dir, ship_code

#: A written table is broadcast only if its counted size is at most this.
BROADCAST_BYTES = 32 << 20
ROW_BYTES = 64
#: Rows reach Python tasks in batches of about this size, unless the session sets its own limit.
BATCH_BYTES = 4 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare(spark: SparkSession) -> None:
    """Make Python tasks find this package and get long texts in small batches."""
    ship_code(spark)
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, str(BATCH_BYTES))


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    prepare(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a step to shared storage and read it back.

    Later steps then start from files that outlive any executor, and Python
    work behind ``df`` runs once however often the result is used.
    """
    prepare(df.sparkSession)
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """A 96-bit key of a row's content, never null; equal rows share it."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.hash(*reversed(columns)).alias("b"))


def small_side(df: DataFrame, listed: Column | None = None) -> DataFrame:
    """Mark a written table for broadcast if its size allows it; else leave a shuffled join.

    Its size is that of its rows and, if given, of the ``listed`` numbers in each.
    """
    rows, numbers = df.agg(F.count("*"), F.sum(F.lit(0) if listed is None else listed)).first()
    return F.broadcast(df) if ROW_BYTES * rows + 8 * (numbers or 0) <= BROADCAST_BYTES else df
