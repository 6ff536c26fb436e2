"""Repeated sales in the source, and how they are searched."""

from __future__ import annotations

import datetime

import pytest

from dimloom.plans import quality


@pytest.mark.parametrize("search, groups", [(quality.duplicate_source_rows, 1), (quality.source_dedup, 2)])
def test_sales_are_dealt_out_before_they_are_grouped(spark, capsys, search, groups):
    at = datetime.datetime(2024, 1, 2)
    sale = ("BR1", "DLR1", "A-1", 10, 1, "DT00001", 1, 1, 2024, "One", None, at)
    sales = spark.createDataFrame(
        [sale, sale, ("BR2", *sale[1:])],
        "Branch_ID string, Dealer_ID string, Model_ID string, Revenue bigint, Units_Sold bigint, Date_ID string,"
        "Day int, Month int, Year int, BranchName string, DealerName string, loaded_at timestamp_ntz",
    )
    found = search(sales)
    found.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and plan.rindex("HashAggregate") < plan.rindex("Exchange")
    assert found.count() == groups
