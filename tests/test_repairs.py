"""Repairs of the star, the history of names, and landed files read in ranges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimloom.operators.dimensions import SALES_DIMENSIONS
from dimloom.plans import catalog, history, quality, repairs, warehouse_sql
from dimloom.plans import warehouse as wh_jobs
from dimloom.sources import tables
from dimloom.sources.csv_lines import file_retries
from tests.conftest import assert_same_rows, compare_with_sql, data_folder


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_name_history_matches_sql(spark, scale):
    folder = data_folder(scale)
    compare_with_sql(catalog.type2_name_history(spark, folder), folder, history.NAME_HISTORY_SQL)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_late_days_are_reloaded_once(spark):
    folder = data_folder("odd")
    wh, source = catalog.warehouse_for(spark, folder, "late"), tables.source(spark, folder)
    before = {d.table: wh.table(d.table) for d in SALES_DIMENSIONS}
    repairs.reload_late_days(wh, source)
    compare_with_sql(wh_jobs.fact_table(wh), folder, warehouse_sql.RELOAD_LATE_DAYS)
    first = _rows(wh_jobs.fact_table(wh))
    repairs.reload_late_days(wh, source)
    assert _rows(wh_jobs.fact_table(wh)) == first
    for table, stored in before.items():
        assert stored.exceptAll(wh.table(table).select(stored.columns)).isEmpty()


def test_repeated_members_are_merged_once(spark):
    folder = data_folder("odd")
    wh = catalog.warehouse_for(spark, folder, "merged")
    repairs.merge_repeated_members(wh)
    compare_with_sql(wh_jobs.fact_table(wh), folder, warehouse_sql.MERGE_REPEATED_MEMBERS)
    checked = quality.dim_store_integrity([(d, d.table, wh.table(d.table)) for d in SALES_DIMENSIONS])
    assert [r.repeated_ids for r in checked.collect()] == [0, 0, 0, 0]
    version = wh_jobs.fact_blocks(wh).snapshot().version
    repairs.merge_repeated_members(wh)
    assert wh_jobs.fact_blocks(wh).snapshot().version == version


def test_withdrawn_files_leave_what_loading_without_them_gives(spark):
    folder = data_folder("odd")
    wh, lines, mark = catalog._landed_star(spark, folder, "withdrawn")
    seed = tables.table_path(folder, tables.SOURCE)
    listed = repairs.retried_facts(wh, lines, mark)
    loaded = wh_jobs.fact_table(wh).count()
    assert listed.where("fact_copies < 2").isEmpty()
    repairs.withdraw_retried_files(wh, lines, mark)
    assert wh_jobs.fact_table(wh).count() == loaded - listed.count() < loaded

    clean = catalog.warehouse_for(spark, folder, "never-landed")
    wh_jobs.source_load(clean, lines.join(file_retries(lines).select("file_name"), "file_name", "left_anti"))
    wh_jobs.incremental_refresh(clean, wh_jobs.read_source(clean, seed))
    assert _rows(wh_jobs.fact_table(wh)) == _rows(wh_jobs.fact_table(clean))
    assert wh_jobs.read_source(wh, seed).exceptAll(wh_jobs.read_source(clean, seed)).isEmpty()
    version = wh_jobs.fact_blocks(wh).snapshot().version
    repairs.withdraw_retried_files(wh, lines, mark)
    assert wh_jobs.fact_blocks(wh).snapshot().version == version


def test_two_refreshes_equal_one_and_can_be_undone(spark):
    folder = data_folder("odd")
    twice, once = (catalog.warehouse_for(spark, folder, n) for n in ("steps", "step"))
    source = tables.source(spark, folder)
    found = repairs.compare_two_refreshes_with_one(twice, once, source)
    assert found.where("NOT keys_kept OR NOT same").isEmpty()
    assert {r[0] for r in found.select("added_by").distinct().collect()} == {"stored", "first", "second"}

    wh = catalog.warehouse_for(spark, folder, "undone")
    wh_jobs.incremental_refresh(wh, source.where(F.col("Date_ID") <= repairs.middle_day(source, wh.mark())))
    state = lambda: [_rows(wh.table(d.table)) for d in SALES_DIMENSIONS] + [_rows(wh_jobs.fact_table(wh)), wh.mark()]
    before = state()
    second = wh_jobs.incremental_refresh(wh, source)
    after = state()
    repairs.undo_refresh(wh, wh_jobs.incremental_refresh(wh, source))  # this one found nothing new
    assert state() == after != before
    repairs.undo_refresh(wh, second)
    assert state() == before
    wh_jobs.incremental_refresh(wh, source)
    assert state() == after


def test_lines_of_a_file_read_in_ranges_are_numbered_as_in_one(spark, tmp_path):
    from dimloom.sources.landed_files import landed_lines

    # Made-up lines: some empty, some with a carriage return, one longer than a range.
    lines = [f"line {i}" + "\r" * (i % 2) if i % 7 else "" for i in range(500)]
    lines[100] = "x" * 3000
    (tmp_path / "a.csv").write_bytes("\n".join(lines).encode() + b"\n")
    (tmp_path / "b.csv").write_bytes(b"one\ntwo")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        found = landed_lines(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        rows = [(r.file_name, r.line_no, r.line) for r in found.collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [("a.csv", i, line) for i, line in enumerate(lines, 1)] + [("b.csv", 1, "one"), ("b.csv", 2, "two")]
    assert_same_rows(rows, expected)
