"""Analytical reports over the sales source.

All of them aggregate with Spark's partial (map-side) aggregation before the
shuffle, so a branch or dealer holding a large share of the rows costs one
small partial row per task rather than a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.sales import model_category, units_text
from dimloom.operators.keys import dense_keys


def units_by_year_branch(sales: DataFrame) -> DataFrame:
    """Total units per (Year, BranchName); the name, not the ID, groups."""
    return sales.groupBy("Year", "BranchName").agg(F.sum("Units_Sold").alias("Total_Units"))


def sorted_branch_report(sales: DataFrame) -> DataFrame:
    """The units report by Year ascending, then Total_Units descending.

    BranchName breaks ties so the order is reproducible.
    """
    return units_by_year_branch(sales).orderBy(
        F.col("Year").asc_nulls_first(),
        F.col("Total_Units").desc_nulls_last(),
        F.col("BranchName").asc_nulls_first(),
    )


def units_sold_text(sales: DataFrame) -> DataFrame:
    """Units_Sold of every row as display text."""
    return sales.select("Date_ID", "Branch_ID", units_text(F.col("Units_Sold")).alias("Units_Sold"))


def revenue_by_branch_month(sales: DataFrame) -> DataFrame:
    return sales.groupBy("Branch_ID", "Year", "Month").agg(
        F.sum("Revenue").alias("revenue"),
        F.sum("Units_Sold").alias("units"),
        F.count(F.lit(1)).alias("sales"),
    )


def revenue_by_category_year(sales: DataFrame) -> DataFrame:
    return (
        sales.withColumn("Model_catagory", model_category(F.col("Model_ID")))
        .groupBy("Model_catagory", "Year")
        .agg(
            F.sum("Revenue").alias("revenue"),
            F.sum("Units_Sold").alias("units"),
            F.count(F.lit(1)).alias("sales"),
        )
    )


def top_dealers_by_year(sales: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` dealers by revenue per year; ties by Dealer_ID.

    The window runs over (year, dealer) totals, one row per pair, and
    Spark's group limit keeps only ``top`` rows per year before the sort.
    """
    totals = (
        sales.where(F.col("Year").isNotNull() & F.col("Dealer_ID").isNotNull())
        .groupBy("Year", "Dealer_ID")
        .agg(F.sum("Revenue").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    order = Window.partitionBy("Year").orderBy(F.col("revenue").desc(), F.col("Dealer_ID").asc())
    return (
        totals.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("Year", "rank", "Dealer_ID", "revenue")
    )


def _units(sales: DataFrame, keys: list[str]) -> DataFrame:
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (
        sales.where(present)
        .groupBy(*keys)
        .agg(F.coalesce(F.sum("Units_Sold"), F.lit(0)).cast("long").alias("units"))
    )


def dealer_rank_within_branch(sales: DataFrame) -> DataFrame:
    """Rank of each dealer's units within its branch; ties share a rank.

    Only the distinct totals of a branch are ordered, each with its number of
    dealers, so a branch with very many dealers is not sorted whole.
    """
    units = _units(sales, ["Branch_ID", "Dealer_ID"])
    before = Window.partitionBy("Branch_ID").orderBy(F.desc("units")).rowsBetween(Window.unboundedPreceding, -1)
    totals = units.groupBy("Branch_ID", "units").count()
    ranks = totals.select(
        F.col("Branch_ID").alias("_branch"), F.col("units").alias("_units"),
        (1 + F.coalesce(F.sum("count").over(before), F.lit(0))).cast("int").alias("rank"),
    )
    same = F.col("Branch_ID").eqNullSafe(F.col("_branch")) & (F.col("units") == F.col("_units"))
    return units.join(ranks, same).select("Branch_ID", "Dealer_ID", "units", "rank")


def branch_running_units(sales: DataFrame) -> DataFrame:
    """Units per (branch, day cursor) and the branch's running total."""
    daily = _units(sales, ["Branch_ID", "Date_ID"]).withColumnRenamed("units", "day_units")
    running = Window.partitionBy("Branch_ID").orderBy("Date_ID").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("running_units", F.sum("day_units").over(running))


def branch_yoy_units(sales: DataFrame) -> DataFrame:
    """Units per branch and year with the previous year's units.

    The previous year is found by an equi-join on ``Year - 1`` rather than
    ``lag``, so a gap year gives NULL instead of an older year.
    """
    units = _units(sales, ["Branch_ID", "Year"])
    prev = units.select(
        "Branch_ID", (F.col("Year") + 1).alias("Year"), F.col("units").alias("prev_units")
    )
    return units.join(prev, ["Branch_ID", "Year"], "left").select(
        "Branch_ID",
        "Year",
        "units",
        "prev_units",
        F.when(F.col("prev_units") != 0, F.col("units") / F.col("prev_units") - 1).alias("growth"),
    )


def branch_share_of_year(sales: DataFrame) -> DataFrame:
    """Each branch's share of its year's units."""
    units = _units(sales, ["Branch_ID", "Year"])
    year_total = units.groupBy("Year").agg(F.sum("units").alias("_total"))
    return units.join(year_total, "Year").select(
        "Branch_ID",
        "Year",
        "units",
        F.when(F.col("_total") != 0, F.col("units") / F.col("_total")).alias("share"),
    )


def revenue_rollup_year_month(sales: DataFrame) -> DataFrame:
    """Revenue subtotals by (Year, Month), by Year, and overall."""
    return (
        sales.rollup("Year", "Month")
        .agg(
            F.sum("Revenue").alias("revenue"),
            F.count(F.lit(1)).alias("sales"),
            F.grouping_id().alias("_gid"),
        )
        .select(
            F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "year").otherwise("all").alias("level"),
            "Year",
            "Month",
            "revenue",
            "sales",
        )
    )


MONTH_COLUMNS = [f"units_m{m:02d}" for m in range(1, 13)]


def category_month_pivot(sales: DataFrame) -> DataFrame:
    """Units per (category, year), one column per calendar month.

    The pivot values are listed up front, so Spark needs no extra pass to
    find them.
    """
    rows = sales.where(F.col("Year").isNotNull() & F.col("Month").between(1, 12)).withColumn(
        "Model_catagory", model_category(F.col("Model_ID"))
    )
    pivoted = rows.groupBy("Model_catagory", "Year").pivot("Month", list(range(1, 13))).agg(
        F.coalesce(F.sum("Units_Sold"), F.lit(0)).cast("long")
    )
    return pivoted.select(
        "Model_catagory",
        "Year",
        *[F.coalesce(F.col(str(m)), F.lit(0)).cast("long").alias(MONTH_COLUMNS[m - 1]) for m in range(1, 13)],
    )


def dealers_per_branch(sales: DataFrame) -> DataFrame:
    """Exact distinct dealers and sale count per branch.

    The distinct (branch, dealer) pairs are aggregated first, so the count
    never keeps a per-branch set of dealers in memory.
    """
    rows = sales.where(F.col("Branch_ID").isNotNull())
    sales_count = rows.groupBy("Branch_ID").agg(F.count(F.lit(1)).alias("sales"))
    dealers = (
        rows.where(F.col("Dealer_ID").isNotNull())
        .select("Branch_ID", "Dealer_ID")
        .distinct()
        .groupBy("Branch_ID")
        .agg(F.count(F.lit(1)).alias("dealers"))
    )
    return sales_count.join(dealers, "Branch_ID", "left").select(
        "Branch_ID", F.coalesce(F.col("dealers"), F.lit(0)).cast("long").alias("dealers"), "sales"
    )


def revenue_per_unit_by_model(sales: DataFrame) -> DataFrame:
    rows = sales.where(F.col("Model_ID").isNotNull())
    ok = F.col("Revenue").isNotNull() & (F.col("Units_Sold") > 0)
    per_sale = F.when(ok, F.col("Revenue").cast("double") / F.col("Units_Sold"))
    return rows.groupBy("Model_ID").agg(
        (
            F.sum(F.when(ok, F.col("Revenue"))).cast("double")
            / F.sum(F.when(ok, F.col("Units_Sold")))
        ).alias("avg_rev_per_unit"),
        F.min(per_sale).alias("min_rev_per_unit"),
        F.max(per_sale).alias("max_rev_per_unit"),
        F.count(F.lit(1)).alias("sales"),
    )


def dealer_first_last_sale(sales: DataFrame) -> DataFrame:
    rows = sales.where(F.col("Dealer_ID").isNotNull())
    per_dealer = rows.groupBy("Dealer_ID").agg(
        F.min("Date_ID").alias("first_date_id"),
        F.max("Date_ID").alias("last_date_id"),
        F.count(F.lit(1)).alias("sales"),
    )
    branches = (
        rows.where(F.col("Branch_ID").isNotNull())
        .select("Dealer_ID", "Branch_ID")
        .distinct()
        .groupBy("Dealer_ID")
        .agg(F.count(F.lit(1)).alias("branches"))
    )
    return per_dealer.join(branches, "Dealer_ID", "left").select(
        "Dealer_ID",
        "first_date_id",
        "last_date_id",
        "sales",
        F.coalesce(F.col("branches"), F.lit(0)).cast("long").alias("branches"),
    )


def dense_dealer_keys(sales: DataFrame) -> DataFrame:
    """Dense 1..n keys for distinct dealer IDs in binary order."""
    ids = sales.where(F.col("Dealer_ID").isNotNull()).select("Dealer_ID").distinct()
    return dense_keys(ids, ["Dealer_ID"], "dealer_key", start=1)
