"""Every query with a plain-SQL statement of its result, checked against it.

The SQL runs on DuckDB over the same Parquet tables.  The odd folder holds
NULLs, repeated rows and repeated keys; sf0.01 is a realistic volume.
"""

from __future__ import annotations

import pytest

from dimloom.plans import catalog, quality_sql, reports_sql, warehouse_sql
from tests.conftest import compare_with_sql, data_folder

CASES = {
    "units_by_year_branch": (catalog.units_by_year_branch, reports_sql.UNITS_BY_YEAR_BRANCH),
    "units_sold_text": (catalog.units_sold_text, reports_sql.UNITS_SOLD_TEXT),
    "revenue_by_branch_month": (catalog.revenue_by_branch_month, reports_sql.REVENUE_BY_BRANCH_MONTH),
    "revenue_by_category_year": (catalog.revenue_by_category_year, reports_sql.REVENUE_BY_CATEGORY_YEAR),
    "top_dealers_by_year": (catalog.top_dealers_by_year, reports_sql.TOP_DEALERS_BY_YEAR),
    "dealer_rank_within_branch": (catalog.dealer_rank_within_branch, reports_sql.DEALER_RANK_WITHIN_BRANCH),
    "branch_running_units": (catalog.branch_running_units, reports_sql.BRANCH_RUNNING_UNITS),
    "branch_yoy_units": (catalog.branch_yoy_units, reports_sql.BRANCH_YOY_UNITS),
    "branch_share_of_year": (catalog.branch_share_of_year, reports_sql.BRANCH_SHARE_OF_YEAR),
    "revenue_rollup_year_month": (catalog.revenue_rollup_year_month, reports_sql.REVENUE_ROLLUP_YEAR_MONTH),
    "category_month_pivot": (catalog.category_month_pivot, reports_sql.CATEGORY_MONTH_PIVOT),
    "dealers_per_branch": (catalog.dealers_per_branch, reports_sql.DEALERS_PER_BRANCH),
    "revenue_per_unit_by_model": (catalog.revenue_per_unit_by_model, reports_sql.REVENUE_PER_UNIT_BY_MODEL),
    "dealer_first_last_sale": (catalog.dealer_first_last_sale, reports_sql.DEALER_FIRST_LAST_SALE),
    "dense_dealer_keys": (catalog.dense_dealer_keys, reports_sql.DENSE_DEALER_KEYS),
    "source_quality_summary": (catalog.source_quality_summary, quality_sql.SOURCE_QUALITY_SUMMARY),
    "duplicate_source_rows": (catalog.duplicate_source_rows, quality_sql.DUPLICATE_SOURCE_ROWS),
    "source_dedup": (catalog.source_dedup, quality_sql.SOURCE_DEDUP),
    "member_name_conflicts": (catalog.member_name_conflicts, quality_sql.MEMBER_NAME_CONFLICTS),
    "date_id_day_conflicts": (catalog.date_id_day_conflicts, quality_sql.DATE_ID_DAY_CONFLICTS),
    "model_id_without_hyphen": (catalog.model_id_without_hyphen, quality_sql.MODEL_ID_WITHOUT_HYPHEN),
    "null_business_keys": (catalog.null_business_keys, quality_sql.NULL_BUSINESS_KEYS),
    "late_loaded_rows": (catalog.late_loaded_rows, quality_sql.LATE_LOADED_ROWS),
    "dim_store_integrity": (catalog.dim_store_integrity, quality_sql.DIM_STORE_INTEGRITY),
    "fact_orphan_keys": (catalog.fact_orphan_keys, quality_sql.FACT_ORPHAN_KEYS),
    "name_variant_groups": (catalog.name_variant_groups, quality_sql.NAME_VARIANT_GROUPS),
    "replay_missed_rows": (catalog.replay_missed_rows, quality_sql.REPLAY_MISSED_ROWS),
    "inactive_stored_branches": (catalog.inactive_stored_branches, quality_sql.INACTIVE_STORED_BRANCHES),
    "star_revenue_by_branch": (catalog.star_revenue_by_branch, quality_sql.STAR_REVENUE_BY_BRANCH),
    "star_denormalized": (catalog.star_denormalized, quality_sql.STAR_DENORMALIZED),
    "refresh_replay_by_load_day": (catalog.refresh_replay_by_load_day, quality_sql.REFRESH_REPLAY_BY_LOAD_DAY),
    "incremental_extract": (catalog.incremental_extract, warehouse_sql.INCREMENTAL_EXTRACT),
    "incremental_land": (catalog.incremental_land, warehouse_sql.INCREMENTAL_LAND),
    "silver_sales": (catalog.silver_sales, warehouse_sql.SILVER_SALES),
    "dim_branch": (catalog.dim_branch, warehouse_sql.DIM_BRANCH),
    "dim_dealer": (catalog.dim_dealer, warehouse_sql.DIM_DEALER),
    "dim_model": (catalog.dim_model, warehouse_sql.DIM_MODEL),
    "dim_date": (catalog.dim_date, warehouse_sql.DIM_DATE),
    "dim_change_log": (catalog.dim_change_log, warehouse_sql.DIM_CHANGE_LOG),
    "fact_sales_merge": (catalog.fact_sales_merge, warehouse_sql.FACT_SALES_MERGE),
    "fact_sales_overwrite": (catalog.fact_sales_overwrite, warehouse_sql.FACT_SALES_OVERWRITE),
    "incremental_refresh": (catalog.incremental_refresh, warehouse_sql.INCREMENTAL_REFRESH),
    "refresh_rerun_after_stop": (catalog.refresh_rerun_after_stop, warehouse_sql.REFRESH_RERUN_AFTER_STOP),
    "full_rebuild": (catalog.full_rebuild, warehouse_sql.FULL_REBUILD),
    "fact_source_reconciliation": (catalog.fact_source_reconciliation, warehouse_sql.FACT_SOURCE_RECONCILIATION),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    fn, sql = CASES[name]
    folder = data_folder(scale)
    compare_with_sql(fn(spark, folder), folder, sql)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_sorted_branch_report_order(spark, scale):
    folder = data_folder(scale)
    compare_with_sql(
        catalog.sorted_branch_report(spark, folder), folder, reports_sql.SORTED_BRANCH_REPORT, ordered=True
    )
