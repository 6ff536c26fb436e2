"""Clean-up between refreshes: nothing that is still needed may go."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimloom.operators.dimensions import SALES_DIMENSIONS
from dimloom.plans import catalog, cleanup, repairs
from dimloom.plans import warehouse as wh_jobs
from dimloom.sources import tables
from tests.conftest import data_folder


def _star(wh):
    """All rows of the star and the mark."""
    star = [wh_jobs.fact_table(wh), *[wh.table(dim.table) for dim in SALES_DIMENSIONS]]
    return [sorted(map(tuple, df.collect()), key=str) for df in star] + [wh.mark()]


def test_only_leftovers_go(spark):
    folder = data_folder("odd")
    source = tables.source(spark, folder)
    cleaned, other = (catalog.warehouse_for(spark, folder, name) for name in ("cleaned", "uncleaned"))
    middle = repairs.middle_day(source, cleaned.mark())
    for wh in (cleaned, other):
        wh_jobs.incremental_refresh(wh, source.where(F.col("Date_ID") <= middle))
    cleanup.remove_leftovers(cleaned)
    assert _star(cleaned) == _star(other)

    # A stopped refresh is run again from the tables before it, which have to survive.
    with pytest.raises(wh_jobs.StoppedRun):
        wh_jobs.incremental_refresh(cleaned, source, on_write=wh_jobs.stop_after(wh_jobs.FACT_TABLE))
    cleanup.remove_leftovers(cleaned)
    last = [wh_jobs.incremental_refresh(wh, source) for wh in (cleaned, other)][0]
    assert _star(cleaned) == _star(other)

    first, second = (cleanup.remove_leftovers(cleaned).collect() for _ in range(2))
    assert _star(cleaned) == _star(other)
    assert all(r.leftovers == 0 and r.files_removed > 0 for r in first)
    assert [(r.table_name, r.rows, r.leftovers, r.files_removed) for r in second] == [(r.table_name, r.rows, 0, 0) for r in first]
    with pytest.raises(ValueError, match="cannot be undone"):
        repairs.undo_refresh(cleaned, last)


def test_files_of_others_stay(spark):
    """Another object on the same folder removes nothing that it did not write."""
    folder = data_folder("odd")
    wh, source = catalog.warehouse_for(spark, folder, "shared"), tables.source(spark, folder)
    wh_jobs.incremental_refresh(wh, source)
    again = wh_jobs.Warehouse(spark, wh.root, wh.seeds)
    found = {r.table_name: r for r in cleanup.remove_leftovers(again).collect()}
    assert all(r.files_removed == 0 for r in found.values()) and found[wh_jobs.FACT_TABLE].leftovers > 0
    assert {r.leftovers for r in cleanup.remove_leftovers(wh).collect()} == {0}
