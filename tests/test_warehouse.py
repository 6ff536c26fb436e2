"""The incremental star load: a hand-checked case, reruns, invariants, plans.

The sales rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimloom.functions.sales import FACT_COLUMNS
from dimloom.operators.dimensions import SALES_DIMENSIONS
from dimloom.operators.keys import dense_keys
from dimloom.plans import catalog
from dimloom.plans import warehouse as wh_jobs
from dimloom.session import new_run_folder
from dimloom.sources import tables
from tests.conftest import assert_same_rows, data_folder

HEADER = "Branch_ID,Dealer_ID,Model_ID,Revenue,Units_Sold,Date_ID,Day,Month,Year,BranchName,DealerName,Product_Name"
BATCH_1 = [
    'B1,D1,Ax-M1,100,2,DT00001,1,1,2021,North,"Lee, Ray Cars",Ax',
    "B2,D2,Bo-M2,90,4,DT00001,3,1,2021,South,Hill Cars,Bo",
    "B1,D2,Ax-M1,70,1,DT00002,4,1,2021,North,Hill Cars,Ax",
]
BATCH_2 = [
    'B1,D1,Ax-M1,300,3,DT00003,5,1,2021,North Gate,"Lee, Ray Cars",Ax',
    "B0,D3,Plain9,50,0,DT00003,5,1,2021,East,Bay Cars,Plain",
    "B2,D2,Bo-M2,999,9,DT00002,4,1,2021,South,Hill Cars,Bo",
]


def landed(spark, name, rows, when):
    lines = [HEADER + "\r"] + [r + "\r" for r in rows]
    data = [(name, when, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "file_name string, landed_at timestamp_ntz, line_no int, line string")


def test_two_landed_batches_by_hand(spark):
    wh = wh_jobs.Warehouse(spark, new_run_folder(spark, "by-hand"))
    for name, rows, day in (("b1.csv", BATCH_1, 2), ("b2.csv", BATCH_2, 6)):
        wh_jobs.source_load(wh, landed(spark, name, rows, dt.datetime(2021, 1, day)))
        wh_jobs.incremental_refresh(wh, wh_jobs.read_source(wh))
    assert wh.mark() == "DT00003"

    def rows(table):
        return [tuple(r) for r in wh.table(table).collect()]

    assert_same_rows(rows("dim_branch"), [("B1", "North Gate", 1), ("B2", "South", 2), ("B0", "East", 3)])
    assert_same_rows(rows("dim_dealer"), [("D1", "Lee, Ray Cars", 1), ("D2", "Hill Cars", 2), ("D3", "Bay Cars", 3)])
    assert_same_rows(rows("dim_model"), [("Ax-M1", "Ax", 1), ("Bo-M2", "Bo", 2), ("Plain9", "Plain9", 3)])
    assert_same_rows(rows("dim_date"), [("DT00001", 1), ("DT00002", 2), ("DT00003", 3)])
    assert_same_rows(
        [tuple(r) for r in wh_jobs.fact_table(wh).collect()],
        [
            (100, 2, 50.0, 1, 1, 1, 1),
            (90, 4, 22.5, 2, 2, 2, 1),
            (70, 1, 70.0, 1, 2, 1, 2),
            (300, 3, 100.0, 1, 1, 1, 3),
            (50, 0, None, 3, 3, 3, 3),
        ],
    )
    # A third run finds nothing new and changes nothing.
    again = wh_jobs.incremental_refresh(wh, wh_jobs.read_source(wh))
    assert not again.changed and wh_jobs.fact_table(wh).count() == 5


def snapshot(wh):
    state = {d.table: sorted(map(tuple, wh.table(d.table).collect()), key=str) for d in SALES_DIMENSIONS}
    state["fact"] = sorted(map(tuple, wh_jobs.fact_table(wh).collect()), key=str)
    state["mark"] = wh.mark()
    return state


@pytest.fixture(scope="module")
def clean_run(spark):
    folder = data_folder("odd")
    wh = catalog.warehouse_for(spark, folder, "clean")
    result = wh_jobs.incremental_refresh(wh, tables.source(spark, folder))
    return result, snapshot(wh)


@pytest.mark.parametrize(
    "step", ["bronze", "silver", "dim_branch", "dim_dealer", "dim_model", "dim_date", "factsales", "mark"]
)
def test_rerun_after_stop_equals_clean_run(spark, clean_run, step):
    folder = data_folder("odd")
    wh = catalog.warehouse_for(spark, folder, f"stopped-{step}")
    source = tables.source(spark, folder)
    with pytest.raises(wh_jobs.StoppedRun):
        wh_jobs.incremental_refresh(wh, source, on_write=wh_jobs.stop_after(step))
    wh_jobs.incremental_refresh(wh, source)
    assert snapshot(wh) == clean_run[1]


def test_refresh_laws(spark, clean_run):
    folder = data_folder("odd")
    result, state = clean_run
    stored_fact = tables.read_table(spark, folder, tables.FACT)
    batch = tables.source(spark, folder).where(
        (F.col("Date_ID") > F.lit(result.lo)) & (F.col("Date_ID") <= F.lit(result.hi))
    )
    fact = spark.createDataFrame(state["fact"], stored_fact.select(*FACT_COLUMNS).schema)
    # Rows of the batch carry the date keys of the batch's cursors; stored
    # rows sharing all four keys with one of them were replaced.
    batch_dates = spark.createDataFrame(state["dim_date"], "Date_ID string, dim_date_key bigint").join(
        batch.select("Date_ID").distinct(), "Date_ID"
    )
    keys = FACT_COLUMNS[3:]
    new_rows = fact.join(batch_dates.select("dim_date_key"), "dim_date_key", "left_semi")
    replaced = stored_fact.join(new_rows.select(*keys).distinct(), keys, "left_semi")

    def sums(df):
        return df.agg(F.sum("Revenue"), F.sum("Units_Sold"), F.count(F.lit(1))).first()

    s, b, f, r = sums(stored_fact), sums(batch), sums(fact), sums(replaced)
    for i in range(3):
        assert (f[i] or 0) == (s[i] or 0) - (r[i] or 0) + (b[i] or 0)
    # Stored surrogate keys never move.
    for d in SALES_DIMENSIONS:
        stored_name = {gold: name for name, gold in tables.STORED_GOLD.items()}[d.table]
        stored = tables.read_table(spark, folder, stored_name)
        after = {row[d.key]: row[d.business_key] for row in spark.createDataFrame(state[d.table], stored.schema).collect()}
        for row in stored.collect():
            assert after[row[d.key]] == row[d.business_key]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dense_keys_do_not_depend_on_partitioning(spark, partitions):
    ids = [f"K{i:05d}" for i in range(0, 3000, 7)] + ["a", "Z", "é"]
    df = spark.createDataFrame([(i,) for i in ids], "id string").repartition(5)
    got = dense_keys(df, ["id"], "k", start=10, partitions=partitions).collect()
    assert sorted((r["id"], r["k"]) for r in got) == [(v, 10 + i) for i, v in enumerate(sorted(ids))]


def test_extract_filter_reaches_the_scan(spark):
    from dimloom.operators.incremental import cursor_range

    df = cursor_range(tables.source(spark, data_folder("odd")), "DT03300", "DT03400")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "Date_ID" in plan.split("PushedFilters")[1][:300]


@pytest.mark.parametrize("name", ["units_by_year_branch", "dealers_per_branch", "category_month_pivot", "star_denormalized"])
def test_reports_have_no_python_in_plan(spark, name):
    df = getattr(catalog, name)(spark, data_folder("odd"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_gold_tables_are_registered(spark):
    folder = data_folder("odd")
    wh = wh_jobs.Warehouse(
        spark, new_run_folder(spark, "registered"), tables.stored_seeds(folder), register_schema="gold_check"
    )
    wh_jobs.incremental_refresh(wh, tables.source(spark, folder))
    assert spark.table("gold_check.factsales").count() == wh_jobs.fact_table(wh).count()
    assert spark.table("gold_check.dim_branch").columns == ["Branch_ID", "BranchName", "dim_branch_key"]


def test_cursor_predicates_cover_every_value():
    from dimloom.sources.jdbc import cursor_predicates

    assert cursor_predicates("Date_ID", ["DT1", "DT5"]) == [
        "(Date_ID <= 'DT1' OR Date_ID IS NULL)",
        "Date_ID > 'DT1' AND Date_ID <= 'DT5'",
        "Date_ID > 'DT5'",
    ]


@pytest.mark.parametrize("partitions", [1, 4])
def test_running_max_before_matches_brute_force(spark, partitions):
    from dimloom.operators.running import running_max_before

    rows = [(i, None if i % 11 == 0 else f"D{(i * 37) % 101:03d}") for i in range(500)]
    df = spark.createDataFrame(rows, "t int, v string").repartition(3)
    got = {r["t"]: r["m"] for r in running_max_before(df, "t", "v", "m", partitions=partitions).collect()}
    best, expected = None, {}
    for t, v in rows:
        expected[t] = best
        if v is not None and (best is None or v > best):
            best = v
    assert got == expected


def _by_business_key(wh):
    """Dimension rows without keys, and fact rows with business keys."""
    dims = {d.table: wh.table(d.table) for d in SALES_DIMENSIONS}
    out = {t: sorted(map(tuple, df.drop(d.key).collect()), key=str) for d, (t, df) in zip(SALES_DIMENSIONS, dims.items())}
    fact = wh_jobs.fact_table(wh)
    for d in SALES_DIMENSIONS:
        fact = fact.join(dims[d.table].select(d.key, d.business_key), d.key, "left").drop(d.key)
    out["fact"] = sorted(map(tuple, fact.select(sorted(fact.columns)).collect()), key=str)
    out["mark"] = wh.mark()
    return out


def test_two_batches_equal_one_by_business_key(spark):
    source = tables.source(spark, data_folder("odd"))
    ids = sorted(r[0] for r in source.select("Date_ID").where(F.col("Date_ID").isNotNull()).distinct().collect())
    cut = ids[len(ids) // 2]
    once = wh_jobs.Warehouse(spark, new_run_folder(spark, "once"))
    wh_jobs.incremental_refresh(once, source)
    twice = wh_jobs.Warehouse(spark, new_run_folder(spark, "twice"))
    first = wh_jobs.incremental_refresh(twice, source.where(F.col("Date_ID") <= cut))
    second = wh_jobs.incremental_refresh(twice, source)
    assert first.hi == cut and second.lo == cut
    assert _by_business_key(twice) == _by_business_key(once)


def test_full_rebuild_forgets_members_that_are_gone(spark):
    source = tables.source(spark, data_folder("odd"))
    used = wh_jobs.Warehouse(spark, new_run_folder(spark, "used"), seeds=tables.stored_seeds(data_folder("odd")))
    wh_jobs.incremental_refresh(used, source)
    part = source.where("Branch_ID <= 'BR0000003'")
    wh_jobs.full_rebuild(used, part)
    fresh = wh_jobs.Warehouse(spark, new_run_folder(spark, "fresh"))
    wh_jobs.full_rebuild(fresh, part)
    assert _by_business_key(used) == _by_business_key(fresh)


def test_replay_in_one_merge_equals_day_by_day(spark):
    # Made-up arrivals over four load days, with late rows, a rename and NULLs.

    def day(d, h=1):
        return dt.datetime(2024, 1, d, h)

    rows = [
        ("B1", "D1", "Ax-M1", 10, 1, "DT00010", 1, 1, 2024, "North", "Dee", day(1)),
        ("B2", "D2", "Bo-M2", 20, 2, "DT00011", 2, 1, 2024, "South", "Eve", day(1, 5)),
        ("B1", "D3", "Ax-M1", 30, 3, "DT00009", 1, 1, 2024, "North", "Fay", day(2)),
        ("B1", "D1", "Cy-M3", 40, 0, "DT00012", 3, 1, 2024, "North Gate", "Dee", day(2)),
        (None, "D4", None, 50, 5, "DT00013", 4, 1, 2024, None, "Gus", day(3)),
        ("B3", "D1", "Ax-M1", 60, 6, None, 4, 1, 2024, "West", "Dee", day(3)),
        ("B3", "D5", "Ax-M1", 70, 7, "DT00012", 3, 1, 2024, "West", "Hal", day(4)),
        ("B3", "D5", "Ax-M1", 80, 8, "DT00014", 5, 1, 2024, "West", "Hal", day(4)),
    ]
    schema = tables.source(spark, data_folder("odd")).schema
    source = spark.createDataFrame(rows, schema)
    merged = wh_jobs.Warehouse(spark, new_run_folder(spark, "replay-once"))
    daily = wh_jobs.Warehouse(spark, new_run_folder(spark, "replay-daily"))
    plan_once = wh_jobs.replay_by_load_day(merged, source)
    plan_daily = wh_jobs.replay_by_load_day(daily, source, day_by_day=True)
    assert sorted(map(tuple, plan_once.collect())) == sorted(map(tuple, plan_daily.collect()))
    assert sorted(map(tuple, plan_once.select("batch_rows", "late_rows").collect())) == [(1, 0), (1, 1), (1, 1), (2, 0)]
    assert _by_business_key(merged) == _by_business_key(daily)


def test_landing_to_star_matches_sql_over_the_enlarged_source(spark, tmp_path):
    from dimloom.functions.sales import SOURCE_COLUMNS
    from dimloom.plans.warehouse_sql import FACT_SALES_MERGE
    from dimloom.sources.csv_lines import parse_landed_lines
    from tests.conftest import duck

    folder = data_folder("odd")
    fact = catalog.landing_to_star(spark, folder)
    accepted = parse_landed_lines(tables.csv_lines(spark, folder)).accepted
    appended = str(tmp_path / "appended")
    accepted.select(*SOURCE_COLUMNS, "loaded_at").write.parquet(appended)
    con = duck(folder)
    con.execute(
        "CREATE OR REPLACE VIEW source_car_data AS "
        f"SELECT * FROM read_parquet('{tables.table_path(folder, tables.SOURCE)}') "
        f"UNION ALL SELECT * FROM read_parquet('{appended}/*.parquet')"
    )
    expected = con.execute(FACT_SALES_MERGE).fetchall()
    assert_same_rows([tuple(r) for r in fact.collect()], expected)


def test_land_twice_lands_nothing_the_second_time(spark):
    folder = data_folder("odd")
    wh = catalog.warehouse_for(spark, folder, "land-twice")
    source = tables.source(spark, folder)
    first = wh_jobs.incremental_land(wh, source)
    assert first.changed and first.rows_landed > 0 and wh.mark() == first.hi
    versions = wh.tables.files.list_dirs(f"{wh.root}/water_table")
    second = wh_jobs.incremental_land(wh, source)
    assert (second.lo, second.hi, second.rows_landed, second.changed) == (first.hi, first.hi, 0, False)
    assert wh.tables.files.list_dirs(f"{wh.root}/water_table") == versions
    from dimloom.sources.store import tag_for

    assert wh.tables.files.list_dirs(f"{wh.root}/bronze") == [tag_for(first.lo)]


def _later_sales(spark, source, date_id):
    """Made-up sales on one later day, one of them without a day."""
    row = source.where("Branch_ID IS NOT NULL AND Date_ID IS NOT NULL").limit(3)
    return row.withColumn("Date_ID", F.lit(date_id)).withColumn("Revenue", F.lit(77).cast("bigint"))


def test_second_refresh_reads_only_the_blocks_of_its_days(spark):
    source = tables.source(spark, data_folder("odd"))
    wh = catalog.warehouse_for(spark, data_folder("odd"), "pruned")
    wh_jobs.incremental_refresh(wh, source)
    before = wh_jobs.fact_blocks(wh).snapshot()
    stored = wh_jobs.fact_table(wh).count()
    wh_jobs.incremental_refresh(wh, source.unionByName(_later_sales(spark, source, "DT99998")))
    after = wh_jobs.fact_blocks(wh).snapshot()
    changed = {b for b in after.blocks if after.blocks[b] != before.blocks.get(b)}
    assert len(changed) == 1 and len(before.blocks) > 3
    read = wh_jobs.read_fact(wh, blocks=changed).inputFiles()
    assert read and all(f"_date_block={b}/" in path for b in changed for path in read)
    assert wh_jobs.fact_table(wh).count() == stored + 3


def test_stop_inside_the_fact_write_loses_nothing(spark, monkeypatch):
    source = tables.source(spark, data_folder("odd"))
    more = source.unionByName(_later_sales(spark, source, "DT99998"))
    wh = catalog.warehouse_for(spark, data_folder("odd"), "stopped-inside")
    wh_jobs.incremental_refresh(wh, source)
    before = snapshot(wh)["fact"]

    def stop(*_):
        raise wh_jobs.StoppedRun("all files are written, but the list of blocks is not")

    with monkeypatch.context() as patched:
        patched.setattr(type(wh.tables.files), "publish_text", stop)
        with pytest.raises(wh_jobs.StoppedRun):
            wh_jobs.incremental_refresh(wh, more)
    assert snapshot(wh)["fact"] == before
    wh_jobs.incremental_refresh(wh, more)
    assert len(snapshot(wh)["fact"]) == len(before) + 3
