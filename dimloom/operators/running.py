"""Running maxima over a global order without one task holding every row.

The rows are range-partitioned on the ordering column and checkpointed;
each partition's maximum, carried over the partitions before it (a table
with one row per partition), seeds a running maximum inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.session import checkpoint_root


def running_max_before(df: DataFrame, order: str, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows with a smaller ``order``.

    ``order`` must be distinct across rows (aggregate to one row per
    ordering value first).  NULL when no earlier row has a value.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = "_run_part"
    ranged = (
        df.repartitionByRange(n, F.col(order).asc_nulls_first())
        .withColumn(part, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    # One row per partition: what every earlier partition contributes.
    carried = ranged.groupBy(part).agg(F.max(value).alias("_part_max")).withColumn(
        "_carry", F.max("_part_max").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    )
    within = Window.partitionBy(part).orderBy(F.col(order).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        ranged.withColumn("_local", F.max(value).over(within))
        .join(F.broadcast(carried.select(part, "_carry")), part)
        .withColumn(out, F.greatest(F.col("_local"), F.col("_carry")))
        .drop(part, "_local", "_carry")
    )
