"""Dense surrogate keys without funnelling rows through one task.

A global ``row_number()`` moves every row into a single partition.  Instead
the rows are range-partitioned on the ordering columns and checkpointed, so
partition membership is fixed; each partition's row count gives its offset,
and a per-partition ``row_number`` adds the rest.  The result equals a
global ``row_number`` in that order, independent of the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.session import checkpoint_root


def dense_keys(
    df: DataFrame,
    order_by: list[str],
    key: str,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` = ``start`` + 0-based rank of each row in ``order_by`` order.

    Rows must be distinct on ``order_by`` for the keys to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = "_key_part"
    ranged = (
        df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order_by])
        .withColumn(part, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    # One row per partition: a bounded table, safe to order in one task.
    offsets = ranged.groupBy(part).count().withColumn(
        "_offset",
        F.coalesce(
            F.sum("count").over(
                Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    within = Window.partitionBy(part).orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return (
        ranged.withColumn("_rn", F.row_number().over(within))
        .join(F.broadcast(offsets.select(part, "_offset")), part)
        .withColumn(key, F.lit(start) - 1 + F.col("_offset") + F.col("_rn"))
        .drop(part, "_offset", "_rn")
    )


def next_key(dim: DataFrame | None, key: str) -> int:
    """First free key: one past the greatest stored key, 1 when none."""
    if dim is None:
        return 1
    top = dim.agg(F.max(key)).first()[0]
    return 1 if top is None else int(top) + 1
