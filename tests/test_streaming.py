"""The flag stream restarts from its checkpoint without losing or repeating rows."""

from pyspark.sql import functions as F

from oracle import assert_same, duck
from panelguard.session import scratch_dir
from panelguard.streaming import flags


def test_restart_keeps_result(spark, sf0001):
    out = scratch_dir(spark, "flags-test")
    first = flags.flag_panels_stream(spark, sf0001, out)
    assert_same(first, duck(sf0001), flags.FLAG_PANELS_SQL)
    flags.run_flag_stream(spark, sf0001, out)
    assert_same(flags.read_flags(spark, out), duck(sf0001), flags.FLAG_PANELS_SQL)
    last = flags.compact(spark, out)
    assert_same(flags.read_flags(spark, out), duck(sf0001), flags.FLAG_PANELS_SQL)

    # A later batch counts on top of the compacted base, and compacting again covers it.
    newer = flags.read_flags(spark, out).limit(1).withColumn("resulted_at", F.expr("resulted_at + INTERVAL 1 YEAR"))
    sample, at = newer.select("sample_id", "resulted_at").first()
    newer.where(F.col("sample_id") == sample).write.parquet(f"{out}/batches/batch_id={last + 1}")
    for _ in range(2):
        assert flags.read_flags(spark, out).where(F.col("sample_id") == sample).first()["resulted_at"] == at
        assert flags.compact(spark, out) == last + 1
