"""Repairs of a loaded star: late days, repeated members, retried files, a bad refresh.

Each repair can run at any time between refreshes and finds nothing to do when
it runs again.  The fact changes in one commit, and only in the blocks that hold
affected rows.  A refresh that was stopped must be finished first.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.sales import FACT_COLUMNS, silver_columns
from dimloom.operators.dimensions import DIM_DATE, SALES_DIMENSIONS, key_lookup, load_dimension
from dimloom.operators.facts import star_join, with_keys
from dimloom.operators.incremental import extract
from dimloom.plans.quality import load_day
from dimloom.plans.warehouse import (
    MARK_TABLE,
    WITHDRAWN_FILES,
    RefreshResult,
    Warehouse,
    appended_sales,
    blocks_of,
    date_block,
    fact_blocks,
    fact_table,
    incremental_refresh,
    read_fact,
    store_fact,
)
from dimloom.session import checkpoint_root
from dimloom.sources.csv_lines import file_retries
from dimloom.sources.store import tag_for


def _dimensions(wh: Warehouse) -> list:
    return [(dim, wh.table(dim.table)) for dim in SALES_DIMENSIONS]


def late_days(source: DataFrame, mark: str | None) -> DataFrame | None:
    """Day cursors up to the mark of which some sales were loaded after the mark had passed.

    The mark passed on the first load day that brought its cursor or a greater
    one.  None when that has not happened.
    """
    day = load_day(F.col("loaded_at"))
    passed = None if mark is None else source.where(F.col("Date_ID") >= mark).agg(F.min(day)).first()[0]
    if passed is None:
        return None
    return source.where((F.col("Date_ID") <= mark) & (day > F.lit(passed))).select("Date_ID").distinct()


def reload_late_days(wh: Warehouse, source: DataFrame) -> None:
    """Bring sales that the mark had passed into the star, by reloading their days whole.

    Every sale of such a day is taken from the source again in place of the
    fact rows stored for the day.  Members that are not stored yet are added;
    stored ones and the mark stay as they are.
    """
    found = late_days(source, wh.mark())
    if found is None:
        return
    checkpoint_root(wh.spark)
    days = found.checkpoint()
    # A cursor has five digits, so there are 100,000 days at most.
    sales = wh.staged(silver_columns(source.join(F.broadcast(days), "Date_ID", "left_semi")), "late-sales")
    tag = f"late-{uuid.uuid4().hex[:12]}"
    for dim, stored in _dimensions(wh):
        fresh = load_dimension(dim, stored, sales).inserted
        if stored is None or not fresh.isEmpty():
            wh.tables.write(dim.table, fresh if stored is None else stored.select(*dim.columns).unionByName(fresh), tag)
    rows = wh.staged(star_join(sales, _dimensions(wh)), "late-facts")
    keys = wh.table(DIM_DATE.table).join(F.broadcast(days), "Date_ID", "left_semi").select("dim_date_key")
    blocks = blocks_of(keys)
    stored = read_fact(wh, blocks=blocks)
    if stored is not None:
        rows = stored.join(F.broadcast(keys), "dim_date_key", "left_anti").select(*FACT_COLUMNS).unionByName(rows)
    store_fact(wh, rows, tag, blocks)


def merge_repeated_members(wh: Warehouse) -> None:
    """Keep one row of each business key that a dimension stores several times.

    The row with the smallest surrogate key stays, unchanged, and fact rows of
    the others move to it.  Members without a business key all stay.
    """
    tag = f"members-{uuid.uuid4().hex[:12]}"
    moved = []
    for dim, stored in _dimensions(wh):
        kept = key_lookup(dim, stored).withColumnRenamed(dim.key, "_kept")
        gone = stored.join(kept, dim.business_key).where(F.col(dim.key) != F.col("_kept")).select(dim.key, "_kept")
        gone = wh.staged(gone, f"{dim.table}-merged")
        if not gone.isEmpty():
            moved.append((dim, gone))
    if not moved:
        return
    # The fact goes first: it may point at kept rows before the others are gone, but not at missing ones.
    fact = read_fact(wh)
    if fact is not None:
        blocks = set()
        for dim, gone in moved:
            hit = fact.join(gone, dim.key, "left_semi").select(date_block(F.col("dim_date_key")))
            blocks.update(r[0] for r in hit.distinct().collect())
        rows = read_fact(wh, blocks=blocks)
        for dim, gone in moved:
            rows = rows.join(gone, dim.key, "left").withColumn(dim.key, F.coalesce("_kept", dim.key)).drop("_kept")
        store_fact(wh, rows, tag, blocks)
    for dim, gone in moved:
        stored = wh.table(dim.table)
        wh.tables.write(dim.table, stored.join(gone, dim.key, "left_anti").select(*stored.columns), tag)


def retried_sales(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Appended sales of landed files that repeat an earlier one as a whole."""
    return appended_sales(wh).join(file_retries(lines).select("file_name"), "file_name", "left_semi")


def withdraw_retried_files(wh: Warehouse, lines: DataFrame, mark: str | None) -> None:
    """Take back what retried files added to the source table and the star.

    ``lines`` are the landed lines, and ``mark`` is the one stored before they
    were loaded: only later sales had reached the fact.  Each line takes back
    one row, so equal sales of other files stay.  Withdrawn files are recorded,
    and stay out of the source table.
    """
    sales = wh.staged(retried_sales(wh, lines), "retried-sales")
    if sales.isEmpty():
        return
    known = wh.table(WITHDRAWN_FILES)
    # The same for a second try after a stop, which then starts from the fact before the first.
    tag = f"withdrawal-{0 if known is None else known.count()}"
    loaded = sales.where("Date_ID IS NOT NULL") if mark is None else sales.where(F.col("Date_ID") > mark)
    rows = wh.staged(star_join(silver_columns(loaded), _dimensions(wh)), "retried-facts")
    blocks = blocks_of(rows)
    if blocks:
        store_fact(wh, read_fact(wh, tag, blocks).exceptAll(rows), tag, blocks)
    files = sales.select("file_name", "loaded_at").distinct()
    wh.tables.write(WITHDRAWN_FILES, files if known is None else known.unionByName(files), tag)


def retried_facts(wh: Warehouse, lines: DataFrame, mark: str | None) -> DataFrame:
    """The fact row of each sale of a retried file, with the number of fact rows equal to it."""
    sales = silver_columns(retried_sales(wh, lines))
    loaded = sales.where("Date_ID IS NOT NULL") if mark is None else sales.where(F.col("Date_ID") > mark)
    rows = with_keys(loaded, _dimensions(wh))
    copies = read_fact(wh).groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("fact_copies"))
    other = copies.select(*[F.col(c).alias(f"_{c}") for c in FACT_COLUMNS], "fact_copies")
    same = F.lit(True)
    for c in FACT_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(other, same).select(
        "file_name", "line_no", "Branch_ID", "Dealer_ID", "Model_ID", "Date_ID", "Revenue", "Units_Sold", "RevperUnits",
        "fact_copies",
    )


def undo_refresh(wh: Warehouse, refresh: RefreshResult) -> None:
    """Take back the last refresh: dimensions, fact and mark are then as before it.

    Overwritten names come back, and so do replaced fact rows.  A refresh that
    found nothing new changed nothing, and is left alone.  The source stays, so
    the next refresh loads the batch again.  A clean-up removes what an undo
    needs; ValueError then.
    """
    if not refresh.changed:
        return
    marks = wh.tables.versions(MARK_TABLE)
    if marks[0][0] > 1 and all(tag == tag_for(refresh.lo) for _, tag, _ in marks):
        raise ValueError("the tables from before this refresh were cleaned up, so it cannot be undone")
    undone, tag = tag_for(refresh.lo), f"undo-{uuid.uuid4().hex[:12]}"
    # The mark goes first: with it the batch counts as not loaded, so a stop here is mended by a new refresh.
    for table in (MARK_TABLE, *[dim.table for dim in SALES_DIMENSIONS]):
        before = wh.tables.read(table, excluding_tag=undone)
        if before is None:
            before = wh.table(table).limit(0)
        wh.tables.write(table, before, tag)
    snapshot = fact_blocks(wh).snapshot(undone)
    if snapshot is not None:
        fact_blocks(wh).restore(snapshot, tag)
    else:
        before = read_fact(wh, undone)
        store_fact(wh, fact_table(wh).limit(0) if before is None else before, tag)


def sales_by_member(wh: Warehouse) -> DataFrame:
    """Each business key of the four dimensions with its name and the fact rows under any of its keys."""
    parts = []
    for dim, stored in _dimensions(wh):
        sold = read_fact(wh).groupBy(dim.key).agg(F.count(F.lit(1)).alias("n"), F.sum("Revenue").alias("r"))
        name = F.max(dim.attributes[0]) if dim.attributes else F.lit(None).cast("string")
        parts.append(
            stored.where(F.col(dim.business_key).isNotNull()).join(sold, dim.key, "left")
            .groupBy(F.col(dim.business_key).alias("member_id"))
            .agg(
                name.alias("name"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("fact_rows"),
                F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("revenue"),
            )
            .select(F.lit(dim.table.removeprefix("dim_")).alias("dimension"), "member_id", "name", "fact_rows", "revenue")
        )
    return reduce(DataFrame.unionByName, parts)


def middle_day(source: DataFrame, mark: str | None) -> str | None:
    """The day cursor in the middle of those past the mark."""
    days = extract(source, mark).rows.select("Date_ID").distinct()
    # One row per day.
    numbered = days.select("Date_ID", F.row_number().over(Window.orderBy("Date_ID")).alias("n"))
    found = numbered.where(F.col("n") == F.lit((days.count() + 1) // 2)).first()
    return None if found is None else found[0]


def _member_keys(wh: Warehouse) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        stored.where(F.col(dim.business_key).isNotNull()).select(
            F.lit(dim.table.removeprefix("dim_")).alias("dimension"), F.col(dim.business_key).alias("member_id"),
            F.col(dim.key).alias("key"),
        )
        for dim, stored in _dimensions(wh) if stored is not None
    ])


def compare_two_refreshes_with_one(twice: Warehouse, once: Warehouse, source: DataFrame) -> DataFrame:
    """Refresh one warehouse in two steps and another, equal one in a single step, and compare them.

    The first step ends at the middle day of the batch.  One row per business
    key: when it was added, its name and sales after both steps, whether the
    second step kept its surrogate keys, and whether the single step gives the
    same name and sales.
    """
    member = ["dimension", "member_id"]
    stored = _member_keys(twice).select(*member, F.lit("stored").alias("_stored")).distinct()
    incremental_refresh(twice, source.where(F.col("Date_ID") <= middle_day(source, twice.mark())))
    first = _member_keys(twice)
    incremental_refresh(twice, source)
    incremental_refresh(once, source)
    kept = first.join(_member_keys(twice).withColumn("_still", F.lit(True)), [*member, "key"], "left").groupBy(*member).agg(
        F.count("key").alias("_keys"), F.count("_still").alias("_kept")
    )
    other = sales_by_member(once).select(*member, F.struct("name", "fact_rows", "revenue").alias("_single"))
    return (
        sales_by_member(twice).join(stored, member, "left").join(kept, member, "left").join(other, member, "left")
        .select(
            *member,
            F.coalesce("_stored", F.when(F.col("_keys") > 0, "first"), F.lit("second")).alias("added_by"),
            "name", "fact_rows", "revenue",
            F.coalesce(F.col("_keys") == F.col("_kept"), F.lit(True)).alias("keys_kept"),
            F.struct("name", "fact_rows", "revenue").eqNullSafe(F.col("_single")).alias("same"),
        )
    )
