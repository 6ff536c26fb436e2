"""Data-quality checks on the source, the landed files and the stored star.

Each check is one aggregation plan.  Per-column profiles are computed in a
single pass and unpivoted afterwards, so the table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.sales import FACT_COLUMNS, SOURCE_COLUMNS, model_category
from dimloom.operators.dimensions import SALES_DIMENSIONS, Dimension

SOURCE_ALL = SOURCE_COLUMNS + ["loaded_at"]


def _rows(pairs: list[tuple[str, list]], columns: list[str]) -> F.Column:
    """An array of structs, one per label, for turning one row into many."""
    return F.array(
        *[
            F.struct(F.lit(label).alias(columns[0]), *[v.alias(c) for v, c in zip(values, columns[1:])])
            for label, values in pairs
        ]
    )


def source_quality_summary(sales: DataFrame) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values for every column."""
    counts = sales.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(sales.columns)],
    )
    profile = counts.select(
        F.explode(
            _rows(
                [(c, [F.col("rows"), F.col("rows") - F.col(f"_nn_{i}")]) for i, c in enumerate(sales.columns)],
                ["column_name", "rows", "nulls"],
            )
        ).alias("p")
    ).select("p.*")
    # Distinct values: unpivot to (column, text), drop NULLs, and let the
    # partial aggregation remove repeats before the shuffle.
    as_text = sales.select(*[F.col(c).cast("string").alias(c) for c in sales.columns])
    distinct = (
        as_text.unpivot([], sales.columns, "column_name", "value")
        .where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    return profile.join(distinct, "column_name", "left").select(
        "column_name",
        F.col("rows").cast("long"),
        F.col("nulls").cast("long"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
    )


def _dealt(sales: DataFrame) -> DataFrame:
    """Sales dealt out so that equal ones meet, before anything is counted.

    Nearly every sale differs from all others.  Grouping them where they are
    read would hold a whole file range in memory and save nothing.
    """
    return sales.repartition(*SOURCE_COLUMNS)


def duplicate_source_rows(sales: DataFrame) -> DataFrame:
    """Groups of rows equal in every column, with their size."""
    return (
        _dealt(sales).groupBy(*SOURCE_ALL)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def source_dedup(sales: DataFrame) -> DataFrame:
    """One row per sale (all columns but loaded_at), keeping its first load."""
    return _dealt(sales).groupBy(*SOURCE_COLUMNS).agg(F.min("loaded_at").alias("loaded_at"))


def member_name_conflicts(sales: DataFrame) -> DataFrame:
    """IDs arriving with two or more distinct names, one row per name."""
    out = None
    for kind, id_col, name_col in (("branch", "Branch_ID", "BranchName"), ("dealer", "Dealer_ID", "DealerName")):
        per_name = (
            sales.where(F.col(id_col).isNotNull() & F.col(name_col).isNotNull())
            .groupBy(F.col(id_col).alias("member_id"), F.col(name_col).alias("name"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.min("Date_ID").alias("first_date_id"),
                F.max("Date_ID").alias("last_date_id"),
            )
        )
        names = Window.partitionBy("member_id")
        part = (
            per_name.withColumn("_names", F.count(F.lit(1)).over(names))
            .where(F.col("_names") >= 2)
            .select(F.lit(kind).alias("kind"), "member_id", "name", "rows", "first_date_id", "last_date_id")
        )
        out = part if out is None else out.unionByName(part)
    return out


def date_id_day_conflicts(sales: DataFrame) -> DataFrame:
    """Day cursors carried by rows of two or more calendar days."""
    per_day = (
        sales.where(
            F.col("Date_ID").isNotNull() & F.col("Year").isNotNull() & F.col("Month").isNotNull() & F.col("Day").isNotNull()
        )
        .groupBy("Date_ID", "Year", "Month", "Day")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        per_day.withColumn("_days", F.count(F.lit(1)).over(Window.partitionBy("Date_ID")))
        .where(F.col("_days") >= 2)
        .drop("_days")
    )


def model_id_without_hyphen(sales: DataFrame) -> DataFrame:
    return (
        sales.where(F.col("Model_ID").isNotNull() & ~F.col("Model_ID").contains("-"))
        .groupBy("Model_ID")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("Model_ID", model_category(F.col("Model_ID")).alias("Model_catagory"), "rows")
    )


def null_business_keys(sales: DataFrame) -> DataFrame:
    """Rows with a NULL business key per key column, and their revenue."""
    keys = ["Branch_ID", "Dealer_ID", "Model_ID", "Date_ID"]
    totals = sales.agg(
        *[F.count(F.when(F.col(k).isNull(), True)).alias(f"_n_{k}") for k in keys],
        *[F.sum(F.when(F.col(k).isNull(), F.col("Revenue"))).alias(f"_r_{k}") for k in keys],
    )
    return totals.select(
        F.explode(
            _rows(
                [(k, [F.col(f"_n_{k}").cast("long"), F.coalesce(F.col(f"_r_{k}"), F.lit(0)).cast("long")]) for k in keys],
                ["column_name", "rows", "revenue"],
            )
        ).alias("r")
    ).select("r.*")


def sale_date(sales: DataFrame) -> F.Column:
    """The calendar date of Year, Month and Day; NULL when not a valid date."""
    text = F.format_string("%04d-%02d-%02d", F.col("Year"), F.col("Month"), F.col("Day"))
    valid = F.col("Year").between(1, 9999) & F.col("Month").between(1, 12) & F.col("Day").between(1, 31)
    return F.when(valid, F.try_to_date(text, "yyyy-MM-dd"))


def load_day(loaded_at: F.Column) -> F.Column:
    """The calendar date of a load time, as stored."""
    return F.to_date(loaded_at)


def late_loaded_rows(sales: DataFrame, max_lag_days: int = 2) -> DataFrame:
    """Rows appended more than ``max_lag_days`` after their sale day."""
    lag = F.datediff(load_day(F.col("loaded_at")), sale_date(sales))
    return sales.withColumn("lag_days", lag.cast("int")).where(F.col("lag_days") > max_lag_days)


def dim_store_integrity(stores: list[tuple[Dimension, str, DataFrame]]) -> DataFrame:
    """Missing and repeated business keys and repeated surrogate keys."""
    measures = ["rows", "null_ids", "repeated_ids", "repeated_keys", "min_key", "max_key"]

    def one_row(df: DataFrame, **values) -> DataFrame:
        return df.agg(*[values.get(m, F.lit(None)).cast("long").alias(m) for m in measures])

    out = None
    for dim, name, df in stores:
        bk, key = dim.business_key, dim.key
        totals = one_row(
            df,
            rows=F.count(F.lit(1)),
            null_ids=F.count(F.when(F.col(bk).isNull(), True)),
            min_key=F.min(key),
            max_key=F.max(key),
        )
        repeated_ids = one_row(
            df.where(F.col(bk).isNotNull()).groupBy(bk).count().where(F.col("count") > 1),
            repeated_ids=F.count(F.lit(1)),
        )
        repeated_keys = one_row(
            df.groupBy(key).count().where(F.col("count") > 1), repeated_keys=F.count(F.lit(1))
        )
        # Three single-row partial results, folded into one row.
        row = (
            totals.unionByName(repeated_ids)
            .unionByName(repeated_keys)
            .agg(*[F.max(m).alias(m) for m in measures])
            .select(F.lit(name).alias("table_name"), *measures)
        )
        out = row if out is None else out.unionByName(row)
    return out


def fact_orphan_keys(fact: DataFrame, stores: dict[str, DataFrame]) -> DataFrame:
    """Per key column: NULL keys, keys absent from the store, their revenue."""
    flagged = fact
    for dim in SALES_DIMENSIONS:
        known = stores[dim.table].select(dim.key).distinct().withColumn(f"_known_{dim.key}", F.lit(True))
        flagged = flagged.join(known, dim.key, "left")
    aggs = []
    for dim in SALES_DIMENSIONS:
        k = dim.key
        null = F.col(k).isNull()
        unknown = F.col(k).isNotNull() & F.col(f"_known_{k}").isNull()
        aggs += [
            F.count(F.when(null, True)).alias(f"_null_{k}"),
            F.count(F.when(unknown, True)).alias(f"_unknown_{k}"),
            F.sum(F.when(null | unknown, F.col("Revenue"))).alias(f"_rev_{k}"),
        ]
    totals = flagged.agg(*aggs)
    return totals.select(
        F.explode(
            _rows(
                [
                    (
                        d.key,
                        [
                            F.col(f"_null_{d.key}").cast("long"),
                            F.col(f"_unknown_{d.key}").cast("long"),
                            F.coalesce(F.col(f"_rev_{d.key}"), F.lit(0)).cast("long"),
                        ],
                    )
                    for d in SALES_DIMENSIONS
                ],
                ["key_column", "null_rows", "unknown_rows", "revenue"],
            )
        ).alias("r")
    ).select("r.*")


def normal_name(name: F.Column) -> F.Column:
    """A name without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+\z", ""))


def name_variant_groups(sales: DataFrame) -> DataFrame:
    """Dealer names equal after trimming white space and lower-casing."""
    normal = normal_name(F.col("DealerName"))
    per_name = (
        sales.where(F.col("DealerName").isNotNull())
        .groupBy(normal.alias("normal_name"), F.col("DealerName"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        per_name.groupBy("normal_name")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").cast("long").alias("rows"))
        .where(F.col("variants") >= 2)
    )


def marks_by_load_day(sales: DataFrame, start_mark: str | None = None) -> DataFrame:
    """Per load day: the mark before that day's run and the greatest cursor seen.

    One row per calendar day of ``loaded_at``; the running maximum is a
    window over these day rows, a table bounded by the calendar.
    """
    days = sales.groupBy(load_day(F.col("loaded_at")).alias("load_day")).agg(
        F.max("Date_ID").alias("_day_max")
    )
    before = Window.orderBy("load_day").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.orderBy("load_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.lit(start_mark).cast("string")
    return days.select(
        "load_day",
        F.greatest(start, F.max("_day_max").over(before)).alias("lo"),
        F.greatest(start, F.max("_day_max").over(upto)).alias("hi"),
    )


def replay_missed_rows(sales: DataFrame) -> DataFrame:
    """Rows a day-by-day load from an empty warehouse never picks up."""
    marks = marks_by_load_day(sales).select("load_day", "lo")
    return (
        sales.withColumn("load_day", load_day(F.col("loaded_at")))
        .join(marks, "load_day")
        .where(F.col("Date_ID").isNotNull() & (F.col("Date_ID") <= F.col("lo")))
        .select(*SOURCE_ALL)
    )


def inactive_stored_branches(stored: DataFrame, sales: DataFrame, mark: str | None) -> DataFrame:
    """Stored branches with no sale past the mark, and their last sale day."""
    recent = sales.where(F.col("Branch_ID").isNotNull())
    if mark is not None:
        recent = recent.where(F.col("Date_ID") > F.lit(mark))
    else:
        recent = recent.where(F.col("Date_ID").isNotNull())
    active = recent.select("Branch_ID").distinct()
    last = sales.where(F.col("Branch_ID").isNotNull()).groupBy("Branch_ID").agg(
        F.max("Date_ID").alias("last_date_id")
    )
    return (
        stored.where(F.col("Branch_ID").isNotNull())
        .join(active, "Branch_ID", "left_anti")
        .join(last, "Branch_ID", "left")
        .select("dim_branch_key", "Branch_ID", "BranchName", "last_date_id")
    )


def star_revenue_by_branch(fact: DataFrame, dim_branch: DataFrame) -> DataFrame:
    per_key = fact.groupBy("dim_branch_key").agg(
        F.sum("Revenue").alias("revenue"),
        F.sum("Units_Sold").alias("units"),
        F.count(F.lit(1)).alias("sales"),
    )
    names = dim_branch.select("dim_branch_key", "Branch_ID", "BranchName")
    return per_key.join(names, "dim_branch_key", "left").select(
        "dim_branch_key", "Branch_ID", "BranchName", "revenue", "units", "sales"
    )


def star_denormalized(fact: DataFrame, stores: dict[str, DataFrame]) -> DataFrame:
    """Every fact row with the business keys and attributes of its members."""
    out = fact.select(*FACT_COLUMNS)
    extra = []
    for dim in SALES_DIMENSIONS:
        cols = [dim.business_key, *dim.attributes]
        lookup = stores[dim.table].select(dim.key, *cols)
        out = out.join(lookup, dim.key, "left")
        extra += cols
    return out.select(*FACT_COLUMNS, *extra)
