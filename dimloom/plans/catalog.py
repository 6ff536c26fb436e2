"""Every job and report as a function of (spark, folder).

``folder`` holds the input tables as ``<name>.parquet``: the source, the
landed CSV lines, the stored mark, dimensions and fact.  Jobs that write
build a fresh warehouse under the session's checkpoint folder, seeded with
the stored tables, run there, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.sales import silver_columns
from dimloom.operators.dimensions import DIM_BRANCH, SALES_DIMENSIONS, change_log, load_dimension
from dimloom.operators.incremental import extract, read_mark
from dimloom.plans import cleanup, estimates, history, quality, repairs, reports
from dimloom.plans import warehouse as wh_jobs
from dimloom.plans.warehouse import Warehouse
from dimloom.session import new_run_folder
from dimloom.sources import tables
from dimloom.sources.csv_lines import file_retries, header_layouts, parse_landed_lines
from dimloom.sources.store import tag_for


def warehouse_for(spark: SparkSession, folder: str, name: str, seeded: bool = True) -> Warehouse:
    """A fresh warehouse for one run, seeded with the folder's stored tables."""
    seeds = tables.stored_seeds(folder) if seeded else {}
    return Warehouse(spark, new_run_folder(spark, name), seeds)


# Reports over the source -------------------------------------------------


def units_by_year_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Total units per year and branch name over every source row."""
    return reports.units_by_year_branch(tables.source(spark, folder))


def sorted_branch_report(spark: SparkSession, folder: str) -> DataFrame:
    """The units report by year ascending, then total units descending."""
    return reports.sorted_branch_report(tables.source(spark, folder))


def units_sold_text(spark: SparkSession, folder: str) -> DataFrame:
    """Units_Sold of every row as display text, with its Date_ID and Branch_ID."""
    return reports.units_sold_text(tables.source(spark, folder))


def revenue_by_branch_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and sale count per branch and calendar month."""
    return reports.revenue_by_branch_month(tables.source(spark, folder))


def revenue_by_category_year(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and sale count per model category and year."""
    return reports.revenue_by_category_year(tables.source(spark, folder))


def top_dealers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ten dealers with the most revenue in each year."""
    return reports.top_dealers_by_year(tables.source(spark, folder))


def dealer_rank_within_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Each dealer's rank by units within its branch; ties share a rank."""
    return reports.dealer_rank_within_branch(tables.source(spark, folder))


def branch_running_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units per branch and day cursor with the branch's running total."""
    return reports.branch_running_units(tables.source(spark, folder))


def branch_yoy_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units per branch and year next to the previous year's, with growth."""
    return reports.branch_yoy_units(tables.source(spark, folder))


def branch_share_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each branch's share of its year's units."""
    return reports.branch_share_of_year(tables.source(spark, folder))


def revenue_rollup_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue subtotals per year and month, per year and overall."""
    return reports.revenue_rollup_year_month(tables.source(spark, folder))


def category_month_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Units per category and year, one column per calendar month."""
    return reports.category_month_pivot(tables.source(spark, folder))


def dealers_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct dealers and sale count per branch."""
    return reports.dealers_per_branch(tables.source(spark, folder))


def revenue_per_unit_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Average, lowest and highest revenue per unit for each model."""
    return reports.revenue_per_unit_by_model(tables.source(spark, folder))


def dealer_first_last_sale(spark: SparkSession, folder: str) -> DataFrame:
    """First and last day cursor, sales and branch count per dealer."""
    return reports.dealer_first_last_sale(tables.source(spark, folder))


def dense_dealer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 1..n keys for dealer IDs in binary order, computed distributed."""
    return reports.dense_dealer_keys(tables.source(spark, folder))


# Warehouse jobs -----------------------------------------------------------


def incremental_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The source rows past the stored mark up to the greatest Date_ID."""
    mark = read_mark(tables.read_table(spark, folder, tables.MARK))
    return extract(tables.source(spark, folder), mark).rows


def incremental_land(spark: SparkSession, folder: str) -> DataFrame:
    """Land the batch in bronze, then advance the mark; returns lo, hi, rows."""
    wh = warehouse_for(spark, folder, "incremental_land")
    result = wh_jobs.incremental_land(wh, tables.source(spark, folder))
    return wh_jobs.refresh_result_frame(spark, result)


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Land the batch and write silver: category and revenue per unit added."""
    wh = warehouse_for(spark, folder, "silver_sales")
    batch = extract(tables.source(spark, folder), wh.mark())
    return wh_jobs.write_silver(wh, wh_jobs.land(wh, batch))


def _dimension(spark: SparkSession, folder: str, table: str) -> DataFrame:
    dim = next(d for d in SALES_DIMENSIONS if d.table == table)
    wh = warehouse_for(spark, folder, table)
    batch = extract(tables.source(spark, folder), wh.mark())
    load = load_dimension(dim, wh.table(table), batch.rows)
    return wh.tables.write(table, load.merged, tag_for(batch.lo))


def dim_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 load of the branch dimension from the batch; returns the table."""
    return _dimension(spark, folder, "dim_branch")


def dim_dealer(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 load of the dealer dimension from the batch; returns the table."""
    return _dimension(spark, folder, "dim_dealer")


def dim_model(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 load of the model dimension, category derived from the ID."""
    return _dimension(spark, folder, "dim_model")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Add the batch's new day cursors to the date dimension."""
    return _dimension(spark, folder, "dim_date")


def _fact(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    wh = warehouse_for(spark, folder, f"fact_sales_{mode}")
    batch = extract(tables.source(spark, folder), wh.mark())
    wh_jobs.load_star(wh, silver_columns(batch.rows), tag_for(batch.lo), fact_mode=mode)
    return wh_jobs.fact_table(wh)


def fact_sales_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dimensions, then upsert the batch's fact rows on all four keys."""
    return _fact(spark, folder, "merge")


def fact_sales_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dimensions, then replace the fact with the batch's rows."""
    return _fact(spark, folder, "overwrite")


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One batch through bronze, silver, dimensions and fact; mark last."""
    wh = warehouse_for(spark, folder, "incremental_refresh")
    wh_jobs.incremental_refresh(wh, tables.source(spark, folder))
    return wh_jobs.fact_table(wh)


def full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The whole star from every source row, from an empty warehouse."""
    wh = warehouse_for(spark, folder, "full_rebuild", seeded=False)
    return wh_jobs.full_rebuild(wh, tables.source(spark, folder))


# Landed CSV files ---------------------------------------------------------


def source_load(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the landed CSV files, quarantine rejects, append accepted rows."""
    wh = warehouse_for(spark, folder, "source_load", seeded=False)
    accepted, _ = wh_jobs.source_load(wh, tables.csv_lines(spark, folder))
    return accepted


def csv_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed data lines that cannot become source rows, with the reason."""
    return parse_landed_lines(tables.csv_lines(spark, folder)).rejected


def csv_header_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Files and data lines per distinct header, flagging non-standard ones."""
    return header_layouts(tables.csv_lines(spark, folder))


def csv_file_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose whole content repeats an earlier file."""
    return file_retries(tables.csv_lines(spark, folder))


def landing_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Load landed CSV files into the source, then refresh the star."""
    wh = warehouse_for(spark, folder, "landing_to_star")
    wh_jobs.source_load(wh, tables.csv_lines(spark, folder))
    source = wh_jobs.read_source(wh, tables.table_path(folder, tables.SOURCE))
    wh_jobs.incremental_refresh(wh, source)
    return wh_jobs.fact_table(wh)


# Data quality -------------------------------------------------------------


def _stores(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        gold: tables.read_table(spark, folder, stored)
        for stored, gold in tables.STORED_GOLD.items()
        if gold.startswith("dim_")
    }


def source_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and distinct values of every source column."""
    return quality.source_quality_summary(tables.source(spark, folder))


def duplicate_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of source rows equal in every column, with their size."""
    return quality.duplicate_source_rows(tables.source(spark, folder))


def source_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated source as a new table and read it back."""
    out = new_run_folder(spark, "source_dedup") + "/source_car_data"
    quality.source_dedup(tables.source(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def member_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Branch and dealer IDs sent with several names, one row per name."""
    return quality.member_name_conflicts(tables.source(spark, folder))


def date_id_day_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Day cursors that cover more than one calendar day."""
    return quality.date_id_day_conflicts(tables.source(spark, folder))


def model_id_without_hyphen(spark: SparkSession, folder: str) -> DataFrame:
    """Model IDs without a hyphen, whose category is the whole ID."""
    return quality.model_id_without_hyphen(tables.source(spark, folder))


def null_business_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and revenue with a NULL business key, per key column."""
    return quality.null_business_keys(tables.source(spark, folder))


def late_loaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows appended more than two days after their sale day."""
    return quality.late_loaded_rows(tables.source(spark, folder))


def dim_store_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and repeated business and surrogate keys per stored dimension."""
    stored = {gold: stored for stored, gold in tables.STORED_GOLD.items()}
    return quality.dim_store_integrity(
        [(d, stored[d.table], tables.read_table(spark, folder, stored[d.table])) for d in SALES_DIMENSIONS]
    )


def fact_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fact rows with NULL or unknown keys, per key column."""
    return quality.fact_orphan_keys(tables.read_table(spark, folder, tables.FACT), _stores(spark, folder))


def name_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Dealer names equal up to case and surrounding white space."""
    return quality.name_variant_groups(tables.source(spark, folder))


def replay_missed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a day-by-day load from an empty warehouse never picks up."""
    return quality.replay_missed_rows(tables.source(spark, folder))


def inactive_stored_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Stored branches with no sale past the mark, with their last day."""
    mark = read_mark(tables.read_table(spark, folder, tables.MARK))
    return quality.inactive_stored_branches(
        tables.read_table(spark, folder, tables.DIM_BRANCH), tables.source(spark, folder), mark
    )


# The stored star ----------------------------------------------------------


def star_revenue_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units per branch key of the stored star."""
    return quality.star_revenue_by_branch(
        tables.read_table(spark, folder, tables.FACT), tables.read_table(spark, folder, tables.DIM_BRANCH)
    )


def star_denormalized(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored fact row with the attributes of its four members."""
    return quality.star_denormalized(tables.read_table(spark, folder, tables.FACT), _stores(spark, folder))


def dim_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load the branch dimension and return the change log written beside it."""
    wh = warehouse_for(spark, folder, "dim_change_log")
    batch = extract(tables.source(spark, folder), wh.mark())
    load = load_dimension(DIM_BRANCH, wh.table(DIM_BRANCH.table), batch.rows)
    tag = tag_for(batch.lo)
    wh.tables.write(DIM_BRANCH.table, load.merged, tag)
    return wh.tables.write(f"{DIM_BRANCH.table}_changes", change_log(DIM_BRANCH, load), tag)


def fact_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """After a refresh, batch rows and revenue per cursor next to the fact's."""
    wh = warehouse_for(spark, folder, "fact_source_reconciliation")
    lo = wh.mark()
    result = wh_jobs.incremental_refresh(wh, tables.source(spark, folder))
    return wh_jobs.reconcile_batch(wh, tables.source(spark, folder), lo, result.hi)


def refresh_replay_by_load_day(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the source by load day from the stored state; one row per day."""
    wh = warehouse_for(spark, folder, "refresh_replay_by_load_day")
    return wh_jobs.replay_by_load_day(wh, tables.source(spark, folder))


def refresh_rerun_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a refresh right after its fact write, then run it again."""
    wh = warehouse_for(spark, folder, "refresh_rerun_after_stop")
    source = tables.source(spark, folder)
    try:
        wh_jobs.incremental_refresh(wh, source, on_write=wh_jobs.stop_after(wh_jobs.FACT_TABLE))
    except wh_jobs.StoppedRun:
        pass
    wh_jobs.incremental_refresh(wh, source)
    return wh_jobs.fact_table(wh)


# Estimates, forecasts and outliers ----------------------------------------


def approx_dealers_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dealers per branch from a HyperLogLog sketch."""
    return estimates.approx_dealers_per_branch(tables.source(spark, folder))


def approx_revenue_per_unit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched median, 90th and 99th percentile of revenue per unit."""
    return estimates.approx_revenue_per_unit_quantiles(tables.source(spark, folder))


def approx_top_models(spark: SparkSession, folder: str) -> DataFrame:
    """Models with at least one percent of the rows, with their counts."""
    return estimates.approx_top_models(tables.source(spark, folder))


def sampled_revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per year estimated from a one-percent row sample."""
    return estimates.sampled_revenue_by_year(tables.source(spark, folder))


def revenue_outlier_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales far from their model's median revenue per unit (MAD score)."""
    return estimates.revenue_outlier_sales(tables.source(spark, folder))


def branch_units_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's units per branch from a twelve-month linear trend."""
    return estimates.branch_units_forecast(tables.source(spark, folder))


# Repairs and history ---------------------------------------------------------


def reload_late_days(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the days of sales that came after the mark had passed; returns the fact."""
    wh = warehouse_for(spark, folder, "reload_late_days")
    repairs.reload_late_days(wh, tables.source(spark, folder))
    return wh_jobs.fact_table(wh)


def merge_repeated_members(spark: SparkSession, folder: str) -> DataFrame:
    """Merge members stored under several keys; returns the repointed fact."""
    wh = warehouse_for(spark, folder, "merge_repeated_members")
    repairs.merge_repeated_members(wh)
    return wh_jobs.fact_table(wh)


def _landed_star(spark: SparkSession, folder: str, name: str) -> tuple[Warehouse, DataFrame, str | None]:
    """A star refreshed with all landed files, their lines, and the mark before."""
    wh = warehouse_for(spark, folder, name)
    lines, mark = tables.csv_lines(spark, folder), wh.mark()
    wh_jobs.source_load(wh, lines)
    wh_jobs.incremental_refresh(wh, wh_jobs.read_source(wh, tables.table_path(folder, tables.SOURCE)))
    return wh, lines, mark


def withdraw_retried_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed files, then take back those that repeat another; returns the fact."""
    wh, lines, mark = _landed_star(spark, folder, "withdraw_retried_files")
    repairs.withdraw_retried_files(wh, lines, mark)
    return wh_jobs.fact_table(wh)


def refresh_after_source_load_retry(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows that repeated files add when all landed files are loaded."""
    return repairs.retried_facts(*_landed_star(spark, folder, "refresh_after_retry"))


def two_batch_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Two refreshes over parts of the batch next to one refresh over all of it."""
    twice, once = (warehouse_for(spark, folder, f"refresh-{name}") for name in ("twice", "once"))
    return repairs.compare_two_refreshes_with_one(twice, once, tables.source(spark, folder))


def undo_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh in two steps and undo the second; returns each member's sales and the mark."""
    wh, source = warehouse_for(spark, folder, "undo_refresh"), tables.source(spark, folder)
    wh_jobs.incremental_refresh(wh, source.where(F.col("Date_ID") <= repairs.middle_day(source, wh.mark())))
    repairs.undo_refresh(wh, wh_jobs.incremental_refresh(wh, source))
    return repairs.sales_by_member(wh).withColumn("mark", F.lit(wh.mark()))


def warehouse_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star in two refreshes, then remove the files that these leave behind."""
    wh, source = warehouse_for(spark, folder, "cleanup"), tables.source(spark, folder)
    wh_jobs.incremental_refresh(wh, source.where(F.col("Date_ID") <= repairs.middle_day(source, wh.mark())))
    wh_jobs.incremental_refresh(wh, source)
    return cleanup.remove_leftovers(wh)


def type2_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of branch and dealer names, with the sales under each name."""
    wh = warehouse_for(spark, folder, "name_history", seeded=False)
    return wh.tables.write("dim_name_history", history.name_history(tables.source(spark, folder)), "history")
