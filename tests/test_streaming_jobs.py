"""Streaming jobs on small made-up arrivals written to a landing folder."""

from __future__ import annotations

import datetime as dt
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dimloom.plans.warehouse import Warehouse, read_parts, read_source
from dimloom.session import new_run_folder
from dimloom.sources import tables
from dimloom.sources.csv_lines import STANDARD_HEADER
from dimloom.streaming import jobs
from tests.conftest import data_folder


def test_star_upsert_registers_gold_tables_and_resumes(spark):
    schema = tables.source(spark, data_folder("odd")).schema
    root = new_run_folder(spark, "stream-star")
    wh = Warehouse(spark, f"{root}/wh", register_schema="gold_stream_check")
    # Made-up arrivals: the later row renames B1 but carries an older cursor.
    increments = [
        [("B1", "D1", "Ax-M1", 10, 1, "DT00005", 1, 1, 2024, "North", "Dee", dt.datetime(2024, 1, 2))],
        [
            ("B1", "D2", "Ax-M1", 20, 2, "DT00004", 1, 1, 2024, "Old North", "Eve", dt.datetime(2024, 1, 3)),
            (None, "D2", None, 30, 0, None, 1, 1, 2024, None, "Eve", dt.datetime(2024, 1, 3)),
        ],
    ]
    for i, rows in enumerate(increments):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/landing/inc-{i}")
        stream = spark.readStream.schema(schema).parquet(f"{root}/landing/inc-*")
        jobs.star_upsert(stream, wh, f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    fact = spark.table("gold_stream_check.factsales")
    assert fact.count() == 3
    branches = {tuple(r) for r in spark.table("gold_stream_check.dim_branch").collect()}
    assert branches == {("B1", "North", 1)}
    assert sorted(r["dim_branch_key"] for r in fact.collect() if r["dim_branch_key"] is not None) == [1, 1]


def _source_rows(spark):
    """Made-up sales, each arriving with a cursor that may be older than one seen before."""
    schema = tables.source(spark, data_folder("odd")).schema
    rows = [
        (f"B{i % 3}", "D1", "Ax-M1", 10, 1, f"DT{(i * 7) % 50:05d}", 1, 1, 2024, "North", "Dee", dt.datetime(2024, 1, 1 + i // 5, i % 5))
        for i in range(60)
    ]
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("files", [1, 12])
def test_late_row_alerts_do_not_depend_on_files(spark, files):
    root = new_run_folder(spark, "late-rows")
    source = _source_rows(spark)
    source.orderBy("Revenue").repartition(files).write.parquet(f"{root}/landing")
    stream = spark.readStream.schema(source.schema).parquet(f"{root}/landing")
    wh = Warehouse(spark, f"{root}/wh")
    jobs.late_row_alerts(stream, wh, f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    seen, expected = None, []
    for row in sorted(source.collect(), key=lambda r: r["loaded_at"]):
        if seen and row["Date_ID"] <= seen:
            expected.append((row["loaded_at"], row["Date_ID"], seen))
        seen = max(seen or "", row["Date_ID"])
    found = read_parts(wh, "alerts").select("loaded_at", "Date_ID", "mark_before").collect()
    assert sorted(map(tuple, found)) == expected


def test_late_rows_are_found_without_moving_sales(spark):
    """Alerts keep the order of the landed file, also where Spark may not broadcast by itself."""
    root = new_run_folder(spark, "late-rows-order")
    source = _source_rows(spark)
    source.coalesce(1).orderBy(F.desc("loaded_at")).coalesce(1).write.parquet(f"{root}/landing")
    wh = Warehouse(spark, f"{root}/wh")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stream = spark.readStream.schema(source.schema).parquet(f"{root}/landing")
        jobs.late_row_alerts(stream, wh, f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    found = [r["loaded_at"] for r in read_parts(wh, "alerts").collect()]
    assert len(found) > 1 and found == sorted(found, reverse=True)


def test_streamed_files_reach_the_source_table_once(spark):
    root = new_run_folder(spark, "csv-append")
    wh = Warehouse(spark, f"{root}/wh")
    line = "B1,D1,Ax-M1,{},2,DT00001,1,1,2021,North,Lee,Ax"
    schema = "file_name string, landed_at timestamp_ntz, line_no int, line string"
    when = dt.datetime(2024, 1, 2)
    for i in range(2):
        lines = [(f"{i}.csv", when, 1, STANDARD_HEADER), (f"{i}.csv", when, 2, line.format(i)), (f"{i}.csv", when, 3, "bad")]
        spark.createDataFrame(lines, schema).coalesce(1).write.parquet(f"{root}/landing/inc-{i}")
        stream = spark.readStream.schema(schema).parquet(f"{root}/landing/inc-*")
        jobs.csv_to_source(stream, wh, f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    assert sorted(r["Revenue"] for r in read_source(wh).collect()) == [0, 1]

    # An increment that stopped before its commit runs again and replaces its rows.
    commits = Path(root.removeprefix("file://")) / "checkpoint" / "commits"
    for name in ("1", ".1.crc"):
        (commits / name).rename(commits.parent / f"stopped{name}")
    jobs.csv_to_source(stream, wh, f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    assert sorted(r["Revenue"] for r in read_source(wh).collect()) == [0, 1]


def test_lines_of_one_file_are_parsed_by_several_tasks(spark):
    root = new_run_folder(spark, "csv-one-file")
    wh = Warehouse(spark, f"{root}/wh")
    schema = "file_name string, landed_at timestamp_ntz, line_no int, line string"
    texts = [STANDARD_HEADER] + [f"B1,D1,Ax-M1,{i},2,DT00001,1,1,2021,North,Lee,Ax" for i in range(40)]
    lines = [("a.csv", dt.datetime(2024, 1, 2), i + 1, text) for i, text in enumerate(texts)]
    spark.createDataFrame(lines, schema).coalesce(1).write.parquet(f"{root}/landing")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stream = spark.readStream.schema(schema).parquet(f"{root}/landing")
        jobs.csv_to_source(stream, wh, f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parsed = read_parts(wh, "parsed")
    assert sorted(r["Revenue"] for r in parsed.collect()) == list(range(40))
    assert parsed.select(F.input_file_name()).distinct().count() > 1


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_days_close_alike_in_every_process_zone(spark, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        root = new_run_folder(spark, "closing")
        schema = tables.source(spark, data_folder("odd")).schema
        sale = lambda day, seen: ("B1", "D1", "Ax-M1", 10, 1, "DT00001", day, 1, 2024, "North", "Dee", seen)
        rows = [sale(1, dt.datetime(2024, 1, 1)), sale(2, dt.datetime(2024, 1, 5, 23, 30))]
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/landing")
        wh = Warehouse(spark, f"{root}/wh")
        stream = spark.readStream.schema(schema).parquet(f"{root}/landing")
        jobs.branch_daily_revenue(stream, wh, f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
        assert [r["sale_date"] for r in wh.table("closed_days").collect()] == [dt.date(2024, 1, 1)]
    finally:
        monkeypatch.undo()
        time.tzset()
