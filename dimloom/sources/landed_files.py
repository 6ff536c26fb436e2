"""Landed CSV files in a folder, turned into one row per text line.

The parser (``sources.csv_lines``) works on a table of landed lines:
``file_name``, ``landed_at``, ``line_no``, ``line``.  This reader builds that
table from files as they sit in a landing folder.  Spark cuts large files into
byte ranges, so several tasks read one file; a line's number is its place in
its range plus the lines of the ranges before it.  The landing time is the
file's modification time.  A trailing ``\\r`` stays on its line, as in the
stored table, for the parser to drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file under ``path``."""
    rows = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_range"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("line"),
        # Rises by one from line to line of a range, as one task reads it in order.
        F.monotonically_increasing_id().alias("_at"),
    )
    ranges = rows.groupBy("_path", "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("_path").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("_path", "_range", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    return rows.join(offsets, ["_path", "_range"]).select(
        F.regexp_extract("_path", r"([^/]+)$", 1).alias("file_name"),
        "landed_at",
        (F.col("_at") + F.col("_offset") + 1).cast("int").alias("line_no"),
        "line",
    )
