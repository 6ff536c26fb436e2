"""Streaming jobs: CSV ingest, bronze landing, report, star upsert, alerts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimloom.functions.sales import SOURCE_COLUMNS, silver_columns
from dimloom.operators.dimensions import SALES_DIMENSIONS, Dimension
from dimloom.operators.facts import star_join
from dimloom.operators.keys import dense_keys, next_key
from dimloom.operators.running import running_max_before
from dimloom.plans.quality import sale_date
from dimloom.plans.warehouse import MARK_SCHEMA, MARK_TABLE, SOURCE_TABLE, Warehouse
from dimloom.sources.csv_lines import ParsedLines, parse_landed_lines

SOURCE_ALL = SOURCE_COLUMNS + ["loaded_at"]


def _epoch_tag(epoch: int) -> str:
    return f"epoch{epoch:010d}"


def _part(wh: Warehouse, table: str, epoch: int) -> str:
    return f"{wh.root}/{table}/epoch-{epoch:010d}"


def _start(stream: DataFrame, checkpoint: str, fn: Callable[[DataFrame, int], None], trigger: dict | None):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fn)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def csv_to_source(lines: DataFrame, wh: Warehouse, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse landed CSV lines as they arrive; append accepted rows, quarantine the rest.

    Each micro-batch must hold whole files (the header travels with its
    lines), which a file source delivering one landed file per input file
    gives; lines that arrive without their header are quarantined.  Accepted
    rows are appended to the source table, and kept with their file name and
    line number.  An increment that runs again replaces its own rows.

    An increment of few files would keep few cores busy, so its lines are dealt
    out before they are parsed.
    """

    def batch(df: DataFrame, epoch: int) -> None:
        staged = _part(wh, "parsed", epoch)
        parse_landed_lines(df.repartition("file_name", "line_no")).checked.write.mode("overwrite").parquet(staged)
        parsed = ParsedLines(wh.spark.read.parquet(staged))
        parsed.rejected.write.mode("overwrite").parquet(_part(wh, "quarantine", epoch))
        parsed.accepted.write.mode("overwrite").parquet(_part(wh, "accepted", epoch))
        accepted = wh.spark.read.parquet(_part(wh, "accepted", epoch))
        accepted.select(*SOURCE_ALL).write.mode("overwrite").parquet(_part(wh, SOURCE_TABLE, epoch))

    return _start(lines, checkpoint, batch, trigger)


def source_to_bronze(source: DataFrame, wh: Warehouse, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land arriving source rows in bronze; store the greatest cursor after each write."""

    def batch(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(_part(wh, "bronze", epoch))
        tag = _epoch_tag(epoch)
        landed = wh.spark.read.parquet(_part(wh, "bronze", epoch)).agg(F.max("Date_ID")).first()[0]
        previous = wh.tables.read(MARK_TABLE, excluding_tag=tag)
        before = None if previous is None else previous.agg(F.max("last_load")).first()[0]
        marks = [m for m in (before, landed) if m is not None]
        if marks:
            mark = wh.spark.createDataFrame([(max(marks),)], MARK_SCHEMA)
            wh.tables.write(MARK_TABLE, mark.coalesce(1), tag)

    return _start(source, checkpoint, batch, trigger)


def units_by_year_branch(source: DataFrame, wh: Warehouse, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the units report current: a stateful aggregation in the checkpoint.

    Each trigger emits the groups it changed (update mode); the sink
    replaces those groups in the report table.
    """
    keys = ["Year", "BranchName"]
    agg = source.groupBy(*keys).agg(F.sum("Units_Sold").alias("Total_Units"))

    def batch(df: DataFrame, epoch: int) -> None:
        tag = _epoch_tag(epoch)
        previous = wh.tables.read("units_by_year_branch", excluding_tag=tag)
        changed = df.select(*keys, "Total_Units")
        if previous is not None:
            on = F.col("p.Year").eqNullSafe(F.col("c.Year")) & F.col("p.BranchName").eqNullSafe(F.col("c.BranchName"))
            kept = previous.alias("p").join(changed.alias("c"), on, "left_anti")
            changed = kept.unionByName(changed)
        wh.tables.write("units_by_year_branch", changed, tag)

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(batch)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _members_with_cursor(dim: Dimension, batch: DataFrame) -> DataFrame:
    bk = dim.business_key
    present = batch.where(F.col(bk).isNotNull())
    best = F.max(F.struct(F.col(dim.cursor).alias("c"), *[F.col(a) for a in dim.row_attributes]))
    out = present.groupBy(bk).agg(best.alias("_best"))
    for name, fn in dim.derived.items():
        out = out.withColumn(name, fn(F.col(bk)))
    return out


def upsert_member_state(dim: Dimension, state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Member state: business key, attributes, key and the winning (cursor, attributes).

    A member keeps the attributes of its row with the greatest cursor (ties
    to the greatest attributes, NULL lowest) over everything seen so far,
    whatever order rows arrive in; its key, once given, never changes.
    """
    bk = dim.business_key
    found = _members_with_cursor(dim, batch)
    if state is None:
        fresh = found
        merged = None
        start = 1
    else:
        m = state.alias("s").join(found.alias("f"), bk, "left")
        merged = m.select(
            bk,
            F.greatest(F.col("s._best"), F.col("f._best")).alias("_best"),
            *[F.col(f"s.{a}") for a in dim.derived],
            F.col(f"s.{dim.key}").alias(dim.key),
        )
        fresh = found.join(state.select(bk), bk, "left_anti")
        start = next_key(state, dim.key)
    keyed = dense_keys(fresh, [bk], dim.key, start=start)
    out = keyed if merged is None else merged.unionByName(keyed)
    return out.select(
        bk,
        *[F.col(f"_best.{a}").alias(a) if a not in dim.derived else F.col(a) for a in dim.attributes],
        dim.key,
        "_best",
    )


def star_upsert(source: DataFrame, wh: Warehouse, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert the four dimensions from each increment, then append its fact rows."""

    def batch(df: DataFrame, epoch: int) -> None:
        tag = _epoch_tag(epoch)
        silver = silver_columns(df)
        dims = []
        for dim in SALES_DIMENSIONS:
            state_table = f"{dim.table}_members"
            state = upsert_member_state(dim, wh.tables.read(state_table, excluding_tag=tag), silver)
            written = wh.tables.write(state_table, state, tag)
            wh.tables.write(dim.table, written.select(*dim.columns), tag)
            dims.append((dim, written))
        star_join(silver, dims).write.mode("overwrite").parquet(_part(wh, "factsales", epoch))
        wh.tables.register("factsales", f"{wh.root}/factsales", parts=True)

    return _start(source, checkpoint, batch, trigger)


def late_row_alerts(source: DataFrame, wh: Warehouse, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Alert on rows whose cursor is not past the greatest cursor already seen.

    The mark before a row is the greatest cursor among rows with a smaller
    ``loaded_at``: earlier increments (a stored running mark) and, within
    the increment, earlier arrival times.  The mark only rises when a cursor
    arrives for the first time, so a small table tells it for every row: per
    hour of arrival, the mark before that hour and the first arrivals that
    raise it.  Rows look their hour up where they are and are never moved.
    """
    hour = F.date_trunc("hour", "loaded_at")

    def batch(df: DataFrame, epoch: int) -> None:
        tag = _epoch_tag(epoch)
        previous = wh.tables.read("alert_mark", excluding_tag=tag)
        before = None if previous is None else previous.agg(F.max("last_load")).first()[0]
        rows = df.where(F.col("Date_ID").isNotNull())
        first = rows.groupBy(hour.alias("_hour"), "Date_ID").agg(F.min("loaded_at").alias("at"))
        hours = first.groupBy("_hour").agg(
            F.max("Date_ID").alias("_top"), F.collect_list(F.struct("at", F.col("Date_ID").alias("cursor"))).alias("_first")
        )
        hours = running_max_before(hours, "_hour", "_top", "_earlier")
        mark = F.greatest(F.lit(before).cast("string"), F.col("_earlier"))
        marks = hours.select(
            "_hour", mark.alias("_mark"), F.filter("_first", lambda f: mark.isNull() | (f["cursor"] > mark)).alias("_raised")
        )
        raised = F.filter("_raised", lambda f: f["at"] < F.col("loaded_at"))
        alerts = (
            rows.join(F.broadcast(marks), hour == F.col("_hour"))
            .withColumn("mark_before", F.greatest("_mark", F.array_max(F.transform(raised, lambda f: f["cursor"]))))
            .where(F.col("Date_ID") <= F.col("mark_before"))
            .select(*SOURCE_ALL, "mark_before")
        )
        alerts.write.mode("overwrite").parquet(_part(wh, "alerts", epoch))
        top = hours.agg(F.max("_top")).first()[0]
        marks_seen = [m for m in (before, top) if m is not None]
        if marks_seen:
            wh.tables.write("alert_mark", wh.spark.createDataFrame([(max(marks_seen),)], MARK_SCHEMA), tag)

    return _start(source, checkpoint, batch, trigger)


ALLOWANCE_DAYS = 4


def branch_daily_revenue(
    source: DataFrame, wh: Warehouse, checkpoint: str, trigger: dict | None = None, allowance_days: int = ALLOWANCE_DAYS
) -> StreamingQuery:
    """Revenue per branch and sale day, closing each day after an allowance.

    A row is on time when it arrives before its sale day plus
    ``allowance_days`` (at midnight); later rows count as late.  The
    per-day totals are a stateful aggregation kept in the checkpoint.  Each
    trigger replaces the changed days in the report table and, once the
    arrival clock (greatest ``loaded_at`` seen) passes a day's allowance,
    emits that day to the ``closed_days`` table exactly once.
    """
    day = sale_date(source)
    rows = source.where(F.col("Branch_ID").isNotNull()).withColumn("sale_date", day).where(F.col("sale_date").isNotNull())
    close_at = F.date_add(F.col("sale_date"), allowance_days).cast("timestamp_ntz")
    on_time = F.col("loaded_at") < close_at
    agg = rows.groupBy("Branch_ID", "sale_date").agg(
        F.coalesce(F.sum(F.when(on_time, F.col("Revenue"))), F.lit(0)).cast("long").alias("revenue"),
        F.count(F.when(on_time, True)).alias("sales"),
        F.count(F.when(~on_time | F.col("loaded_at").isNull(), True)).alias("late"),
        F.max("loaded_at").alias("_seen"),
    )

    def batch(df: DataFrame, epoch: int) -> None:
        tag = _epoch_tag(epoch)
        keys = ["Branch_ID", "sale_date"]
        previous = wh.tables.read("branch_daily_revenue", excluding_tag=tag)
        changed = df.select(*keys, "revenue", "sales", "late")
        merged = changed
        if previous is not None:
            merged = previous.join(changed.select(*keys), keys, "left_anti").unionByName(changed)
        report = wh.tables.write("branch_daily_revenue", merged, tag)
        clock_prev = wh.tables.read("arrival_clock", excluding_tag=tag)
        seen = [df.agg(F.max("_seen")).first()[0]]
        if clock_prev is not None:
            seen.append(clock_prev.first()[0])
        seen = [s for s in seen if s is not None]
        if not seen:
            return
        clock = max(seen)
        wh.tables.write(
            "arrival_clock", wh.spark.createDataFrame([(clock,)], "clock timestamp_ntz"), tag
        )
        closed_before = wh.tables.read("closed_days", excluding_tag=tag)
        due = report.where(F.date_add(F.col("sale_date"), allowance_days).cast("timestamp_ntz") <= F.lit(str(clock)).cast("timestamp_ntz"))
        if closed_before is not None:
            due = due.join(closed_before.select(*keys), keys, "left_anti").unionByName(closed_before)
        wh.tables.write("closed_days", due, tag)

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(batch)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
