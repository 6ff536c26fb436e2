"""Estimates, forecasts and outliers over the sales source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.functions.sales import model_category
from dimloom.operators.quantiles import kth_smallest

SOURCE_ALL = [
    "Branch_ID", "Dealer_ID", "Model_ID", "Revenue", "Units_Sold", "Date_ID",
    "Day", "Month", "Year", "BranchName", "DealerName", "loaded_at",
]


def approx_dealers_per_branch(sales: DataFrame, rsd: float = 0.01, exact_below: int = 32) -> DataFrame:
    """Distinct dealers per branch from a HyperLogLog++ sketch.

    The sketch is one fixed-size buffer per branch, merged across tasks.
    Branches whose estimate is small are recounted exactly from their
    distinct (branch, dealer) pairs, so small counts are exact.
    """
    rows = sales.where(F.col("Branch_ID").isNotNull())
    est = rows.groupBy("Branch_ID").agg(F.approx_count_distinct("Dealer_ID", rsd).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select("Branch_ID")
    exact = (
        rows.where(F.col("Dealer_ID").isNotNull())
        .join(small, "Branch_ID", "left_semi")
        .select("Branch_ID", "Dealer_ID")
        .distinct()
        .groupBy("Branch_ID")
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return est.join(exact, "Branch_ID", "left").select(
        "Branch_ID",
        F.when(F.col("_est") < exact_below, F.coalesce(F.col("_exact"), F.lit(0)))
        .otherwise(F.col("_est"))
        .cast("long")
        .alias("approx_dealers"),
    )


def _rev_per_unit(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("Revenue").isNotNull() & (F.col("Units_Sold") > 0)).withColumn(
        "_x", F.col("Revenue").cast("double") / F.col("Units_Sold")
    )


def approx_revenue_per_unit_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of revenue per unit per category.

    ``percentile_approx`` keeps a bounded sketch per category; its rank
    error is at most n / ``accuracy``.
    """
    rows = _rev_per_unit(sales).withColumn("Model_catagory", model_category(F.col("Model_ID")))
    q = rows.groupBy("Model_catagory").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_x", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "Model_catagory", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(["p50", "p90", "p99"])]
    )


def approx_top_models(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Models with at least ``share`` of all rows with a Model_ID.

    Counting per model is one hash aggregation whose state is bounded by
    the model catalogue, merged map-side before the shuffle; the counts it
    gives are exact, which is within any estimate's error.
    """
    rows = sales.where(F.col("Model_ID").isNotNull())
    counts = rows.groupBy("Model_ID").agg(F.count(F.lit(1)).alias("est_sales"))
    total = rows.count()
    return counts.where(F.col("est_sales") >= F.lit(share * total))


def sampled_revenue_by_year(sales: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Revenue per year estimated from a Bernoulli sample of rows."""
    sample = sales.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy("Year").agg(
        F.count(F.lit(1)).alias("sample_rows"),
        (F.coalesce(F.sum("Revenue"), F.lit(0)).cast("double") / F.lit(fraction)).alias("est_revenue"),
    )


def revenue_outlier_sales(sales: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Sales whose revenue per unit is far from their model's median.

    Per model: m is the lower median of x = Revenue / Units_Sold and mad
    the lower median of |x - m|; a sale is flagged when mad > 0 and
    |x - m| > threshold * mad.  Both medians are exact and computed by
    :func:`kth_smallest`, so a very popular model is never sorted whole.
    """
    rows = _rev_per_unit(sales.where(F.col("Model_ID").isNotNull()))
    med = kth_smallest(rows, ["Model_ID"], "_x", 0.5, "model_median")
    with_med = rows.join(med, "Model_ID").withColumn(
        "_d", F.abs(F.col("_x") - F.col("model_median"))
    )
    mad = kth_smallest(with_med, ["Model_ID"], "_d", 0.5, "_mad")
    return (
        with_med.join(mad, "Model_ID")
        .where((F.col("_mad") > 0) & (F.col("_d") > F.lit(threshold) * F.col("_mad")))
        .select(
            *SOURCE_ALL,
            F.col("_x").alias("rev_per_unit"),
            "model_median",
            (F.col("_d") / F.col("_mad")).alias("score"),
        )
    )


def branch_units_forecast(sales: DataFrame) -> DataFrame:
    """Next month's units per branch from a linear trend.

    A branch's history runs from its first month with sales to the latest
    month in the source; a month without sales in between counts as 0.  Per branch a least-squares line over (month index, units) is
    extended one month ahead, floored at 0.  Columns: Branch_ID,
    forecast_year, forecast_month, forecast_units, last_units (units in the
    latest month), mean_units (mean over the history), trend (units per
    month).
    """
    rows = sales.where(
        F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull() & F.col("Month").between(1, 12)
    ).withColumn("_t", F.col("Year") * 12 + F.col("Month") - 1)
    monthly = rows.groupBy("Branch_ID", "_t").agg(F.coalesce(F.sum("Units_Sold"), F.lit(0)).alias("_units"))
    last = monthly.agg(F.max("_t")).first()[0]
    if last is None:
        return sales.sparkSession.createDataFrame(
            [],
            "Branch_ID string, forecast_year int, forecast_month int, forecast_units double, "
            "last_units bigint, mean_units double, trend double",
        )
    # One row per branch and history month, made by exploding a sequence.
    grid = (
        monthly.groupBy("Branch_ID")
        .agg(F.min("_t").alias("_first"))
        .select("Branch_ID", F.explode(F.sequence(F.col("_first"), F.lit(last))).alias("_t"))
    )
    series = grid.join(monthly, ["Branch_ID", "_t"], "left").withColumn(
        "_units", F.coalesce(F.col("_units"), F.lit(0)).cast("double")
    )
    fit = series.groupBy("Branch_ID").agg(
        F.regr_slope("_units", "_t").alias("trend"),
        F.regr_intercept("_units", "_t").alias("_icpt"),
        F.avg("_units").alias("mean_units"),
        F.max(F.when(F.col("_t") == last, F.col("_units"))).cast("long").alias("last_units"),
    )
    nxt = last + 1
    return fit.select(
        "Branch_ID",
        F.lit(nxt // 12).cast("int").alias("forecast_year"),
        F.lit(nxt % 12 + 1).cast("int").alias("forecast_month"),
        F.greatest(
            F.lit(0.0), F.coalesce(F.col("_icpt") + F.col("trend") * F.lit(nxt), F.col("mean_units"))
        ).alias("forecast_units"),
        "last_units",
        "mean_units",
        "trend",
    )
