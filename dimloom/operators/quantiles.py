"""Exact per-group order statistics without sorting whole hot groups.

A window ``row_number() OVER (PARTITION BY g ORDER BY v)`` sorts every row of
a group in one task; one group holding a third of the data would sort a
third of the data there.  Instead:

1. per group, count the rows and ask a quantile sketch
   (``percentile_approx``) for two values that bracket the wanted rank;
2. count the rows below the lower bracket, in the same aggregation pass;
3. rank exactly only the few rows between the brackets.

The sketch's rank error is at most ``n / accuracy``, so the bracket holds a
small slice of each group.  A group whose bracket misses the rank (the
sketch broke its bound) falls back to ranking all of its rows, so the
answer is exact either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.session import checkpoint_root

ACCURACY = 10_000


def _null_safe_on(left: str, right: str, groups: list[str]):
    cond = F.col(f"{left}.{groups[0]}").eqNullSafe(F.col(f"{right}.{groups[0]}"))
    for g in groups[1:]:
        cond = cond & F.col(f"{left}.{g}").eqNullSafe(F.col(f"{right}.{g}"))
    return cond


def kth_smallest(df: DataFrame, groups: list[str], value: str, q: float, out: str) -> DataFrame:
    """Per group, the ceil(q * n)-th smallest non-NULL ``value`` as ``out``.

    ``groups`` may hold NULLs; a NULL group is its own group.
    """
    checkpoint_root(df.sparkSession)
    rows = df.where(F.col(value).isNotNull()).select(*groups, value)
    slack = 3.0 / ACCURACY
    lo_q, hi_q = max(q - slack, 0.0), min(q + slack, 1.0)
    # One row per group: count, wanted rank and the sketch's bracket.
    sketch = (
        rows.groupBy(*groups)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.percentile_approx(value, [lo_q, hi_q], ACCURACY).alias("_b"),
        )
        .select(
            *groups,
            F.ceil(F.lit(q) * F.col("_n")).cast("long").alias("_k"),
            F.col("_b")[0].alias("_lo"),
            F.col("_b")[1].alias("_hi"),
        )
        .checkpoint(eager=True)
    )
    joined = rows.alias("r").join(sketch.alias("s"), _null_safe_on("r", "s", groups)).select(
        *[F.col(f"r.{g}").alias(g) for g in groups], F.col(f"r.{value}").alias(value), "_k", "_lo", "_hi"
    )
    # Rows below and inside the bracket, per group: is the rank covered?
    stats = (
        joined.groupBy(*groups)
        .agg(
            F.count(F.when(F.col(value) < F.col("_lo"), True)).alias("_below"),
            F.count(F.when(F.col(value).between(F.col("_lo"), F.col("_hi")), True)).alias("_inside"),
            F.first("_k").alias("_k"),
        )
        .withColumn(
            "_covered", (F.col("_k") > F.col("_below")) & (F.col("_k") <= F.col("_below") + F.col("_inside"))
        )
        .checkpoint(eager=True)
    )
    candidates = (
        joined.alias("j")
        .join(stats.select(*groups, "_below", "_covered").alias("t"), _null_safe_on("j", "t", groups))
        .where(~F.col("t._covered") | F.col(f"j.{value}").between(F.col("j._lo"), F.col("j._hi")))
        .select(
            *[F.col(f"j.{g}").alias(g) for g in groups],
            F.col(f"j.{value}").alias(value),
            "j._k",
            F.when(F.col("t._covered"), F.col("t._below")).otherwise(F.lit(0)).alias("_offset"),
        )
    )
    order = Window.partitionBy(*groups).orderBy(value)
    return (
        candidates.withColumn("_rank", F.row_number().over(order) + F.col("_offset"))
        .where(F.col("_rank") == F.col("_k"))
        .select(*groups, F.col(value).alias(out))
    )
