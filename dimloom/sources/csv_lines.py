"""Landed CSV files, stored one row per text line, parsed into typed sales.

Input columns: ``file_name``, ``landed_at``, ``line_no`` (1-based) and
``line``.  Line 1 of every file is its header; columns are bound by header
name, so files may order them differently, and names the source table does
not know (such as ``Product_Name``) are dropped.

Fields are comma-separated.  A field wrapped in double quotes may hold
commas, and inside it a backslash escapes a quote or a backslash.  One
trailing carriage return is dropped from each line and empty lines are
skipped.  An empty field is NULL; other text is kept exactly.  Revenue and
Units_Sold become bigint and Day, Month, Year int after trimming spaces; a
number is an optional sign, digits and an optional fraction, truncated
toward zero.

A data line is rejected, with the first failing reason, when
``no_header``: the first line of its file is missing;
``field_count``: its field count differs from the header's;
``bad_number``: a numeric field holds other non-empty text;
``bad_date_id``: a non-empty Date_ID is not ``DT`` and five digits.

Everything runs as built-in expressions inside the JVM.  Headers (one row
per file) are joined to the data lines by file name; adaptive execution
broadcasts them while they are small and splits a file with a huge share of
the lines otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.sales import SOURCE_SCHEMA

# The header of a file in the standard column order.
STANDARD_HEADER = (
    "Branch_ID,Dealer_ID,Model_ID,Revenue,Units_Sold,Date_ID,Day,Month,Year,"
    "BranchName,DealerName,Product_Name"
)

# One field, preceded by its separating comma: a quoted field that ends at a
# field boundary, or any run of non-comma characters.
# Possessive loops keep the matcher's stack flat however long a field is.
_FIELD = r'(?s),("[^"\\]*+(?:\\.[^"\\]*+)*+"(?=,|\z)|[^,]*+)'
_ESCAPE = r'\\(["\\])'
_NUMBER_WHOLE = r"^([+-]?[0-9]+)(?:\.[0-9]+)?\z"
_DATE_ID = r"^DT[0-9]{5}\z"

REJECT_REASONS = ("no_header", "field_count", "bad_number", "bad_date_id")
_NUMERIC = {f.name: f.dataType.simpleString() for f in SOURCE_SCHEMA.fields if f.dataType.simpleString() in ("bigint", "int")}


def drop_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def raw_fields(text: Column) -> Column:
    """Array of the line's fields as written, quotes and escapes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """A raw field's value: quotes and escapes removed, empty as NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.when(inner.contains("\\"), F.regexp_replace(inner, _ESCAPE, "$1")).otherwise(inner)
    value = F.when(quoted, unescaped).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def split_fields(text: Column) -> Column:
    """Array of unquoted field values; empty fields become NULL."""
    return F.transform(raw_fields(text), unquote)


def _cleaned(lines: DataFrame) -> DataFrame:
    return lines.select(
        "file_name",
        "landed_at",
        "line_no",
        "line",
        drop_carriage_return(F.col("line")).alias("text"),
    )


def _number(text: Column, type_name: str) -> tuple[Column, Column]:
    """(value, is_bad) for a numeric field's text.

    One regular expression both checks the syntax and captures the whole
    part, so the value is NULL exactly when the text is not a number (or
    does not fit the type).
    """
    whole = F.regexp_extract(F.trim(text), _NUMBER_WHOLE, 1)
    value = whole.try_cast(type_name)
    return value, text.isNotNull() & value.isNull()


@dataclass(frozen=True)
class ParsedLines:
    checked: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.checked.where(F.col("reason").isNull()).select(
            "file_name",
            "line_no",
            *[f.name for f in SOURCE_SCHEMA.fields],
            F.col("landed_at").alias("loaded_at"),
        )

    @property
    def rejected(self) -> DataFrame:
        return self.checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def parse_landed_lines(lines: DataFrame) -> ParsedLines:
    """Type every landed data line, with the first reason it is rejected.

    ``checked`` holds one row per data line: the typed columns and a NULL
    reason for accepted lines.  ``accepted`` and ``rejected`` are its two
    halves; write ``checked`` once when both are needed.
    """
    cleaned = _cleaned(lines)
    # One row per file: where each source column sits in its header.
    header = split_fields(F.col("text"))
    headers = cleaned.where(F.col("line_no") == 1).select(
        "file_name",
        F.size(header).alias("_header_size"),
        *[F.array_position(header, F.lit(f.name)).cast("int").alias(f"_pos_{f.name}") for f in SOURCE_SCHEMA.fields],
    )
    # Fields are split and unquoted below the join, once per line; above it
    # each column only picks its element, which keeps the typing
    # expressions small enough for whole-stage code generation.
    data = cleaned.where((F.col("line_no") > 1) & (F.col("text") != "")).select(
        "file_name", "line_no", "line", "landed_at", split_fields(F.col("text")).alias("_fields")
    )
    data = data.join(headers, "file_name", "left")

    def field(name: str) -> Column:
        pos = F.col(f"_pos_{name}")
        return F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))

    typed = {}
    bad_number = F.lit(False)
    for f in SOURCE_SCHEMA.fields:
        if f.name in _NUMERIC:
            value, bad = _number(field(f.name), _NUMERIC[f.name])
            typed[f.name] = value
            bad_number = bad_number | bad
        else:
            typed[f.name] = field(f.name)
    bad_date = typed["Date_ID"].isNotNull() & ~typed["Date_ID"].rlike(_DATE_ID)
    reason = (
        F.when(F.col("_header_size").isNull(), "no_header")
        .when(F.size("_fields") != F.col("_header_size"), "field_count")
        .when(bad_number, "bad_number")
        .when(bad_date, "bad_date_id")
    )
    checked = data.select(
        "file_name",
        "line_no",
        "line",
        "landed_at",
        reason.alias("reason"),
        *[typed[f.name].cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMA.fields],
    )
    return ParsedLines(checked)


def header_layouts(lines: DataFrame) -> DataFrame:
    """Files and non-empty data lines per distinct header text."""
    per_file = (
        _cleaned(lines)
        .groupBy("file_name")
        .agg(
            F.max(F.when(F.col("line_no") == 1, F.col("text"))).alias("header"),
            F.count(F.when((F.col("line_no") > 1) & (F.col("text") != ""), True)).alias("data_lines"),
        )
    )
    return (
        per_file.groupBy("header")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("data_lines").cast("long").alias("data_lines"))
        .withColumn("standard", F.coalesce(F.col("header") == F.lit(STANDARD_HEADER), F.lit(False)))
    )


def file_retries(lines: DataFrame) -> DataFrame:
    """Files whose whole content repeats an earlier landed file.

    Each file gets an order-sensitive fingerprint, the line count and two
    independent 64-bit hash sums over (line_no, line), aggregated without
    collecting the file.  Files sharing a fingerprint are candidates; each
    is then checked line by line against the first file in (landed_at,
    file_name) order, so the answer is exact.
    """
    fingerprint = lines.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.xxhash64(F.lit("second"), "line", "line_no").cast("decimal(38,0)")).alias("_h2"),
    )
    order = Window.partitionBy("lines", "_h1", "_h2").orderBy("landed_at", "file_name")
    candidates = (
        fingerprint.withColumn("original", F.first("file_name").over(order))
        .where(F.col("original") != F.col("file_name"))
        .select("file_name", "original", "lines")
    )
    copy_lines = lines.join(candidates.select("file_name", "original"), "file_name").select(
        "file_name", "original", "line_no", "line"
    )
    first_lines = lines.select(
        F.col("file_name").alias("original"), "line_no", F.col("line").alias("_orig_line")
    )
    matched = (
        copy_lines.join(first_lines, ["original", "line_no"])
        .where(F.col("line") == F.col("_orig_line"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("_same"))
    )
    return (
        candidates.join(matched, "file_name")
        .where(F.col("_same") == F.col("lines"))
        .select("file_name", "original", "lines")
    )
