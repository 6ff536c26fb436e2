"""Dimension and fact rules on small made-up rows, worked out by hand."""

from __future__ import annotations

import pytest

from dimloom.operators.dimensions import DIM_BRANCH, DIM_DATE, DIM_MODEL, load_dimension, members
from dimloom.operators.facts import merge_facts
from dimloom.operators.incremental import extract
from tests.conftest import assert_same_rows

SALES = (
    "Branch_ID string, Dealer_ID string, Model_ID string, Revenue bigint, Units_Sold bigint, "
    "Date_ID string, Day int, Month int, Year int, BranchName string, DealerName string"
)
DIM = "Branch_ID string, BranchName string, dim_branch_key bigint"
FACT = (
    "Revenue bigint, Units_Sold bigint, RevperUnits double, dim_branch_key bigint, "
    "dim_dealer_key bigint, dim_model_key bigint, dim_date_key bigint"
)


def sale(branch, name, date, model="Ax-M1"):
    return (branch, "D1", model, 10, 1, date, 1, 1, 2021, name, "Dee")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_latest_name_wins_with_ties_to_greatest(spark):
    batch = spark.createDataFrame(
        [
            sale("B1", "old", "DT00001"),
            sale("B1", "new", "DT00002"),
            sale("B2", "Alpha", "DT00003"),
            sale("B2", "Beta", "DT00003"),
            sale("B3", None, "DT00004"),
            sale("B3", "named", "DT00004"),
            sale(None, "nobody", "DT00005"),
        ],
        SALES,
    )
    assert_same_rows(rows(members(DIM_BRANCH, batch)), [("B1", "new"), ("B2", "Beta"), ("B3", "named")])


def test_type1_load_keeps_keys_and_updates_every_copy(spark):
    stored = spark.createDataFrame(
        [("B1", "North", 4), ("B1", "North ", 9), (None, "Unknown", 2), ("B5", "Closed", 7)], DIM
    )
    batch = spark.createDataFrame(
        [sale("B1", "North Gate", "DT00002"), sale("B0", "East", "DT00002"), sale("B6", None, "DT00003"), sale(None, "x", "DT00003")],
        SALES,
    )
    load = load_dimension(DIM_BRANCH, stored, batch)
    assert_same_rows(
        rows(load.merged),
        [
            ("B1", "North Gate", 4),
            ("B1", "North Gate", 9),
            (None, "Unknown", 2),
            ("B5", "Closed", 7),
            ("B0", "East", 10),
            ("B6", None, 11),
        ],
    )
    # A second load of the same batch changes nothing.
    again = load_dimension(DIM_BRANCH, load.merged, batch)
    assert_same_rows(rows(again.merged), rows(load.merged))
    assert again.inserted.count() == 0 and again.updated.count() == 0


def test_attribute_updated_to_null(spark):
    stored = spark.createDataFrame([("B1", "North", 1)], DIM)
    batch = spark.createDataFrame([sale("B1", None, "DT00009")], SALES)
    assert rows(load_dimension(DIM_BRANCH, stored, batch).merged) == [("B1", None, 1)]


def test_first_load_and_derived_category(spark):
    batch = spark.createDataFrame(
        [sale("B1", "n", "DT00001", "Ax-M1"), sale("B1", "n", "DT00001", "Plain9"), sale("B1", "n", "DT00002", "-odd"), sale("B1", "n", "DT00002", None)],
        SALES,
    )
    assert_same_rows(
        rows(load_dimension(DIM_MODEL, None, batch).merged),
        [("-odd", "", 1), ("Ax-M1", "Ax", 2), ("Plain9", "Plain9", 3)],
    )
    assert_same_rows(rows(load_dimension(DIM_DATE, None, batch).merged), [("DT00001", 1), ("DT00002", 2)])


def test_fact_merge_replaces_matched_and_keeps_null_keys(spark):
    stored = spark.createDataFrame(
        [(1, 1, 1.0, 1, 1, 1, 1), (2, 1, 2.0, 1, 1, 1, 1), (3, 1, 3.0, None, 1, 1, 1), (4, 1, 4.0, 2, 2, 2, 2)], FACT
    )
    new = spark.createDataFrame(
        [(10, 2, 5.0, 1, 1, 1, 1), (11, 2, 5.5, 1, 1, 1, 1), (12, 0, None, None, 1, 1, 1)], FACT
    )
    assert_same_rows(
        rows(merge_facts(stored, new)),
        [
            (3, 1, 3.0, None, 1, 1, 1),
            (4, 1, 4.0, 2, 2, 2, 2),
            (10, 2, 5.0, 1, 1, 1, 1),
            (11, 2, 5.5, 1, 1, 1, 1),
            (12, 0, None, None, 1, 1, 1),
        ],
    )


@pytest.mark.parametrize(
    "lo,data,expected_hi,expected_rows",
    [
        (None, [("DT00002",), ("DT00001",), (None,)], "DT00002", 2),
        ("DT00002", [("DT00002",), ("DT00001",)], "DT00002", 0),
        ("DT00001", [("DT00002",), ("DT00001",), ("DT00002",)], "DT00002", 2),
        ("DT00001", [], "DT00001", 0),
    ],
)
def test_extract_bounds(spark, lo, data, expected_hi, expected_rows):
    df = spark.createDataFrame(data, "Date_ID string")
    batch = extract(df, lo)
    assert batch.hi == expected_hi
    assert batch.rows.count() == expected_rows
    assert batch.empty == (expected_rows == 0)


def test_merge_leaves_rows_of_other_days_in_place(spark):
    """Stored rows of days that the batch lacks are not sorted, also where Spark may not broadcast by itself."""
    stored = [(i, 1, 1.0, 50 - i, 1, 1, 1 if i % 5 else None) for i in range(50)] + [(50, 1, 1.0, 1, 1, 1, 2), (51, 1, 1.0, 2, 1, 1, 2)]
    new = [(60, 1, 1.0, 1, 1, 1, 2), (61, 1, 1.0, 1, 1, 1, None)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = merge_facts(spark.createDataFrame(stored, FACT).coalesce(1), spark.createDataFrame(new, FACT).coalesce(1))
        revenues = [r["Revenue"] for r in merged.collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert revenues == [*range(50), 51, 60, 61]
