"""What a stored step leaves behind."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimloom.llm import storage


def _shuffles_known(spark) -> int:
    """Shuffles whose files Spark still keeps."""
    return spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses().size()


def test_stored_step_leaves_no_shuffle_files(spark):
    before = spark.conf.get(storage.SHUFFLE_CLEANUP)
    counts = spark.range(1000).repartition(3).groupBy((F.col("id") % 10).alias("k")).count()
    known = _shuffles_known(spark)
    kept = storage.stored(counts, "counts")
    assert _shuffles_known(spark) <= known
    assert sorted(tuple(r) for r in kept.collect()) == [(k, 100) for k in range(10)]
    assert sorted(tuple(r) for r in counts.collect()) == [(k, 100) for k in range(10)]
    assert spark.conf.get(storage.SHUFFLE_CLEANUP) == before
