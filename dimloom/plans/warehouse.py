"""The incremental star load: bronze, silver, four dimensions, fact, mark.

Order of writes, each repeatable:

1. bronze: the batch as Parquet in a folder named after its lower bound,
   overwritten on a retry;
2. silver: bronze plus the derived columns, overwriting the silver folder;
3. the four dimensions, each a new version of its table;
4. the fact, merged (or rebuilt) as a new version;
5. the mark, last.

Every table version written for a batch carries the batch's tag.  A rerun
after a stop merges from the newest version *without* that tag, i.e. from
the state the stopped run started with, so nothing is loaded twice and no
member gets two keys.  Until the mark moves, readers of the mark see the
old batch bounds and the rerun cuts the same batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.functions.sales import FACT_COLUMNS, SOURCE_COLUMNS, silver_columns
from dimloom.operators.dimensions import (
    DIM_DATE,
    SALES_DIMENSIONS,
    DimensionLoad,
    change_log,
    key_lookup,
    load_dimension,
)
from dimloom.operators.facts import merge_facts, star_join
from dimloom.operators.incremental import Batch, cursor_range, extract, read_mark
from dimloom.plans.quality import load_day, marks_by_load_day
from dimloom.sources.blocks import BlockTable
from dimloom.sources.csv_lines import ParsedLines, parse_landed_lines
from dimloom.sources.store import TableStore, tag_for

MARK_TABLE = "water_table"
FACT_TABLE = "factsales"
MARK_SCHEMA = T.StructType([T.StructField("last_load", T.StringType())])


@dataclass
class Warehouse:
    """Locations of one warehouse: its versioned tables and data layers.

    ``seeds`` map gold table names (``water_table``, ``dim_branch`` ...,
    ``factsales``) to Parquet paths holding their state from earlier loads.
    """

    spark: SparkSession
    root: str
    seeds: dict[str, str] = field(default_factory=dict)
    register_schema: str | None = None

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self.tables = TableStore(self.spark, self.root, self.seeds, self.register_schema)

    def bronze_folder(self, lo: str | None) -> str:
        return f"{self.root}/bronze/{tag_for(lo)}"

    @property
    def silver_folder(self) -> str:
        return f"{self.root}/silver"

    @property
    def staging_folder(self) -> str:
        return f"{self.root}/staging"

    def staged(self, rows: DataFrame, name: str) -> DataFrame:
        """Write rows beside the tables once, as several later steps of a job read them."""
        folder = f"{self.staging_folder}/{name}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(folder)
        self.tables.made.add(folder)
        return self.spark.read.parquet(folder)

    def mark(self) -> str | None:
        return read_mark(self.tables.read(MARK_TABLE))

    def table(self, name: str) -> DataFrame | None:
        return self.tables.read(name)


@dataclass(frozen=True)
class RefreshResult:
    lo: str | None
    hi: str | None
    rows_landed: int
    changed: bool


WriteHook = Callable[[str], None]


def _notify(hook: WriteHook | None, step: str) -> None:
    if hook is not None:
        hook(step)


def land(wh: Warehouse, batch: Batch, on_write: WriteHook | None = None) -> DataFrame:
    """Write the batch unchanged to its bronze folder and read it back."""
    folder = wh.bronze_folder(batch.lo)
    batch.rows.write.mode("overwrite").parquet(folder)
    _notify(on_write, "bronze")
    return wh.spark.read.parquet(folder)


def write_silver(wh: Warehouse, bronze: DataFrame, on_write: WriteHook | None = None) -> DataFrame:
    """Overwrite the silver folder with bronze plus the derived columns."""
    silver_columns(bronze).write.mode("overwrite").parquet(wh.silver_folder)
    _notify(on_write, "silver")
    return wh.spark.read.parquet(wh.silver_folder)


def store_mark(wh: Warehouse, hi: str, tag: str, on_write: WriteHook | None = None) -> None:
    mark = wh.spark.createDataFrame([(hi,)], MARK_SCHEMA)
    wh.tables.write(MARK_TABLE, mark.coalesce(1), tag)
    _notify(on_write, "mark")


def load_dimensions(
    wh: Warehouse,
    silver: DataFrame,
    tag: str,
    on_write: WriteHook | None = None,
    change_logs: bool = True,
    keep_stored: bool = True,
) -> dict[str, tuple[DimensionLoad, DataFrame]]:
    """Load the four dimensions from silver; returns each load and its table."""
    out = {}
    for dim in SALES_DIMENSIONS:
        stored = wh.tables.read(dim.table, excluding_tag=tag) if keep_stored else None
        load = load_dimension(dim, stored, silver)
        written = wh.tables.write(dim.table, load.merged, tag)
        if change_logs and dim.attributes:
            wh.tables.write(f"{dim.table}_changes", change_log(dim, load), tag)
        _notify(on_write, dim.table)
        out[dim.table] = (load, written)
    return out


def load_star(
    wh: Warehouse,
    silver: DataFrame,
    tag: str,
    fact_mode: str = "merge",
    on_write: WriteHook | None = None,
    keep_members: bool = True,
) -> None:
    """Dimensions first, then the fact, merged or rebuilt from the batch.

    Without ``keep_members`` the dimensions hold the batch's members only.
    """
    if fact_mode not in ("merge", "overwrite"):
        raise ValueError(f"fact_mode must be 'merge' or 'overwrite', not {fact_mode!r}")
    loaded = load_dimensions(wh, silver, tag, on_write, keep_stored=keep_members)
    # The batch's fact rows are staged once: the upsert needs both their key
    # set and the rows themselves, and the four lookups should run once.
    new_rows = wh.staged(star_join(silver, [(d, loaded[d.table][1]) for d in SALES_DIMENSIONS]), f"facts-{tag}")
    write_fact(wh, new_rows, tag, fact_mode)
    _notify(on_write, FACT_TABLE)


# The fact table ---------------------------------------------------------------
#
# The fact is kept in blocks of consecutive date keys.  A stored row can only be
# replaced by a new row with the same four keys, so a merge reads and writes the
# blocks of the batch's date keys and no others.  Rows without a date key are
# never replaced: their block only grows.

FACT_PARTITION = "_date_block"
# Date keys in one block, as a power of two.
DATE_BLOCK_BITS = 6
NO_DATE = -1
FACT_SCHEMA = (
    "Revenue bigint, Units_Sold bigint, RevperUnits double, dim_branch_key bigint, "
    "dim_dealer_key bigint, dim_model_key bigint, dim_date_key bigint"
)


def date_block(date_key: Column) -> Column:
    """The block of a date key; rows without one have their own."""
    return F.coalesce(F.shiftright(date_key, DATE_BLOCK_BITS), F.lit(NO_DATE).cast("bigint"))


def fact_blocks(wh: Warehouse) -> BlockTable:
    return BlockTable(wh.tables, FACT_TABLE, FACT_SCHEMA, FACT_PARTITION)


def blocks_of(rows: DataFrame) -> set[int]:
    """The blocks of some rows' date keys: one number for 64 days."""
    return {r[0] for r in rows.select(date_block(F.col("dim_date_key"))).distinct().collect()} - {NO_DATE}


def read_fact(wh: Warehouse, excluding_tag: str | None = None, blocks: set[int] | None = None) -> DataFrame | None:
    """Stored fact rows, of some blocks or all; the seed when none are written."""
    table = fact_blocks(wh)
    snapshot = table.snapshot(excluding_tag)
    if snapshot is not None:
        return table.read(snapshot, blocks)
    seed = wh.seeds.get(FACT_TABLE)
    return None if seed is None else wh.spark.read.parquet(seed).select(*FACT_COLUMNS)


def fact_table(wh: Warehouse) -> DataFrame:
    """The fact table's seven columns."""
    fact = read_fact(wh)
    if fact is None:
        raise ValueError("the fact table has not been written")
    return fact


def store_fact(wh: Warehouse, rows: DataFrame, tag: str, blocks: set[int] | None = None) -> None:
    """Commit fact rows in place of some blocks, or of the whole table.

    Rows without a date key are added to those stored, unless the whole table
    is replaced.
    """
    table = fact_blocks(wh)
    base = None if blocks is None else table.snapshot(tag)
    table.write(rows.select(*FACT_COLUMNS, date_block(F.col("dim_date_key")).alias(FACT_PARTITION)), tag, base, blocks or set())


def write_fact(wh: Warehouse, new_rows: DataFrame, tag: str, mode: str = "merge") -> None:
    """Merge (or, with ``mode='overwrite'``, replace) the fact with new rows.

    A rerun of a stopped batch starts from the fact before that batch.
    """
    if mode == "overwrite":
        store_fact(wh, new_rows, tag)
    elif fact_blocks(wh).snapshot(tag) is None:
        store_fact(wh, merge_facts(read_fact(wh, tag), new_rows), tag)
    else:
        touched = blocks_of(new_rows)
        store_fact(wh, merge_facts(read_fact(wh, tag, touched), new_rows), tag, touched)


def incremental_refresh(
    wh: Warehouse,
    source: DataFrame,
    fact_mode: str = "merge",
    on_write: WriteHook | None = None,
) -> RefreshResult:
    """Take one batch past the stored mark through to the star; mark last.

    An empty batch writes nothing.
    """
    batch = extract(source, wh.mark())
    if batch.empty:
        return RefreshResult(batch.lo, batch.lo, 0, False)
    tag = tag_for(batch.lo)
    bronze = land(wh, batch, on_write)
    silver = write_silver(wh, bronze, on_write)
    load_star(wh, silver, tag, fact_mode, on_write)
    store_mark(wh, batch.hi, tag, on_write)
    return RefreshResult(batch.lo, batch.hi, bronze.count(), True)


def incremental_land(wh: Warehouse, source: DataFrame, on_write: WriteHook | None = None) -> RefreshResult:
    """Copy the batch to bronze, then advance the mark; nothing for an empty batch."""
    batch = extract(source, wh.mark())
    if batch.empty:
        return RefreshResult(batch.lo, batch.lo, 0, False)
    bronze = land(wh, batch, on_write)
    rows = bronze.count()
    store_mark(wh, batch.hi, tag_for(batch.lo), on_write)
    return RefreshResult(batch.lo, batch.hi, rows, True)


def full_rebuild(wh: Warehouse, source: DataFrame) -> DataFrame:
    """Build the whole star from every source row, as one batch.

    Stored tables and the mark are replaced, whatever they hold.  Rows
    with a NULL cursor are included too.  The mark becomes the greatest
    cursor.  Returns the fact.
    """

    tag = "rebuild"
    silver_columns(source).write.mode("overwrite").parquet(wh.silver_folder)
    silver = wh.spark.read.parquet(wh.silver_folder)
    load_star(wh, silver, tag, fact_mode="overwrite", keep_members=False)
    hi = source.agg(F.max("Date_ID")).first()[0]
    if hi is not None:
        store_mark(wh, hi, tag)
    return fact_table(wh)


def refresh_result_frame(spark: SparkSession, result: RefreshResult) -> DataFrame:
    schema = "lo string, hi string, rows_landed bigint"
    return spark.createDataFrame([(result.lo, result.hi, result.rows_landed)], schema)



# Source table appends -------------------------------------------------------

SOURCE_TABLE = "source_car_data"
QUARANTINE = "quarantine"
# Landed files whose rows no longer count: file_name, loaded_at.
WITHDRAWN_FILES = "withdrawn_files"


def _next_folder(wh: Warehouse, parent: str, prefix: str) -> str:
    taken = [d for d in wh.tables.files.list_dirs(f"{wh.root}/{parent}") if d.startswith(prefix)]
    return f"{wh.root}/{parent}/{prefix}{len(taken) + 1:08d}"


def read_source(wh: Warehouse, seed: str | None = None) -> DataFrame:
    """The source table: an optional seed folder plus every committed append.

    Rows of withdrawn files are left out.
    """
    columns = [*SOURCE_COLUMNS, "loaded_at"]
    if wh.table(WITHDRAWN_FILES) is None:
        return read_parts(wh, SOURCE_TABLE, seed).select(columns)
    appended = appended_sales(wh).select(columns)
    return appended if seed is None else wh.spark.read.parquet(seed).select(columns).unionByName(appended)


def appended_sales(wh: Warehouse) -> DataFrame:
    """Appended source rows with the file and line they came from, without withdrawn files."""
    rows = read_parts(wh, SOURCE_TABLE, merge_schemas=True)
    withdrawn = wh.table(WITHDRAWN_FILES)
    return rows if withdrawn is None else rows.join(withdrawn, ["file_name", "loaded_at"], "left_anti")


def read_parts(wh: Warehouse, table: str, seed: str | None = None, merge_schemas: bool = False) -> DataFrame:
    """A table kept as committed part folders, plus an optional seed path."""
    parent = f"{wh.root}/{table}"
    parts = [
        f"{parent}/{d}"
        for d in wh.tables.files.list_dirs(parent)
        if wh.tables.files.exists(f"{parent}/{d}/_SUCCESS")
    ]
    paths = ([seed] if seed else []) + parts
    if not paths:
        raise ValueError(f"{table} has no data yet")
    return wh.spark.read.option("mergeSchema", merge_schemas).parquet(*paths)


def source_load(wh: Warehouse, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse landed CSV lines; quarantine rejects, append accepted rows.

    Appends are not deduplicated: a file landed twice is loaded twice.  An
    appended row keeps its file name and line number, so it can be traced and
    taken back.  Returns the accepted rows and the rejected lines, both read
    back from storage.
    """

    # Parse once into a staged copy; both halves are read from it.
    parsed = ParsedLines(wh.staged(parse_landed_lines(lines).checked, "parsed"))
    quarantine = _next_folder(wh, QUARANTINE, "load-")
    parsed.rejected.write.parquet(quarantine)
    appended = _next_folder(wh, SOURCE_TABLE, "append-")
    parsed.accepted.write.parquet(appended)
    return wh.spark.read.parquet(appended), wh.spark.read.parquet(quarantine)


# Stops, reconciliation and replays ------------------------------------------


class StoppedRun(RuntimeError):
    """Raised by a write hook to stop a run right after one of its writes."""


def stop_after(step: str) -> WriteHook:
    """A write hook that stops the run once ``step`` has been written."""
    def hook(done: str) -> None:
        if done == step:
            raise StoppedRun(f"stopped after writing {step}")

    return hook


def reconcile_batch(wh: Warehouse, source: DataFrame, lo: str | None, hi: str | None) -> DataFrame:
    """Per batch cursor: source rows and revenue next to the fact's.

    Fact rows are matched to a cursor through the loaded date dimension.
    """

    batch = cursor_range(source, lo, hi).where(F.col("Date_ID").isNotNull())
    per_day = batch.groupBy("Date_ID").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.coalesce(F.sum("Revenue"), F.lit(0)).cast("long").alias("source_revenue"),
    )
    dates = key_lookup(DIM_DATE, wh.table(DIM_DATE.table))
    fact = (
        fact_table(wh)
        .groupBy("dim_date_key")
        .agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("Revenue").alias("fact_revenue"))
        .join(dates, "dim_date_key")
    )
    return per_day.join(fact, "Date_ID", "left").select(
        "Date_ID",
        "source_rows",
        "source_revenue",
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("long").alias("fact_rows"),
        F.coalesce(F.col("fact_revenue"), F.lit(0)).cast("long").alias("fact_revenue"),
    )


def replay_plan(source: DataFrame, start_mark: str | None) -> DataFrame:
    """Per load day: the bounds of its run, rows it loads and rows it skips.

    A load day is the calendar date of ``loaded_at``.  Each day's run loads
    its rows with ``lo < Date_ID <= hi``; rows of later days always lie
    above the earlier days' ``hi``, so every row is only ever considered on
    its own load day.
    """

    marks = marks_by_load_day(source, start_mark)
    counted = (
        source.withColumn("load_day", load_day(F.col("loaded_at")))
        .join(marks, "load_day")
        .groupBy("load_day")
        .agg(
            F.first("lo").alias("lo"),
            F.first("hi").alias("hi"),
            F.count(
                F.when(F.col("Date_ID").isNotNull() & (F.col("lo").isNull() | (F.col("Date_ID") > F.col("lo"))), True)
            ).alias("batch_rows"),
            F.count(F.when(F.col("Date_ID") <= F.col("lo"), True)).alias("late_rows"),
        )
    )
    return counted.select("load_day", "lo", "hi", "batch_rows", "late_rows")


def replay_by_load_day(wh: Warehouse, source: DataFrame, day_by_day: bool = False) -> DataFrame:
    """Replay the source in arrival order, one refresh per load day.

    Each day's batch covers cursors above every earlier day's, so the day
    batches are disjoint in their date keys: a later run can only replace
    fact rows of its own batch, and a member's final attributes come from
    its greatest cursor over all loaded rows.  Merging the union of the
    day batches in one refresh therefore leaves the same dimensions (up to
    the values of new keys), fact and mark as running the days one by one,
    at the cost of one job instead of one per day.  ``day_by_day=True``
    runs the days one after another instead.

    Returns one row per load day with its bounds and row counts.
    """

    plan = replay_plan(source, wh.mark())
    days = plan.orderBy("load_day").collect() if day_by_day else None
    if day_by_day:
        for day in days:
            seen = source.where(load_day(F.col("loaded_at")) <= F.lit(day["load_day"]))
            incremental_refresh(wh, seen)
        return plan
    rows = plan.agg(F.max("hi").alias("hi"), F.sum("batch_rows").alias("n")).first()
    if rows["n"]:
        lo = wh.mark()
        with_marks = source.withColumn("load_day", load_day(F.col("loaded_at"))).join(
            plan.select("load_day", F.col("lo").alias("_day_lo")), "load_day"
        )
        loaded = with_marks.where(
            F.col("Date_ID").isNotNull() & (F.col("_day_lo").isNull() | (F.col("Date_ID") > F.col("_day_lo")))
        ).select(*source.columns)
        tag = tag_for(lo)
        bronze = land(wh, Batch(lo, rows["hi"], loaded))
        silver = write_silver(wh, bronze)
        load_star(wh, silver, tag)
        store_mark(wh, rows["hi"], tag)
    return plan
