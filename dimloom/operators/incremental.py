"""High-water-mark extraction: the rows past the stored mark.

The cursor is an opaque, fixed-width string compared in binary order.  A
batch holds ``lo < cursor <= hi`` where ``lo`` is the stored mark and ``hi``
the source's greatest cursor when the batch is cut.  Rows at or below the
mark that arrive late are never picked up, and NULL cursors never qualify.
Both bounds become literals in the filter, so it reaches the Parquet scan
and skips row groups by their statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURSOR = "Date_ID"


def read_mark(mark: DataFrame | None, column: str = "last_load") -> str | None:
    """The stored mark; None when there is no state row."""
    if mark is None:
        return None
    return mark.agg(F.max(column)).first()[0]


def max_cursor(df: DataFrame, cursor: str = CURSOR) -> str | None:
    """Greatest non-NULL cursor in binary string order; None when empty."""
    return df.agg(F.max(cursor)).first()[0]


def cursor_range(df: DataFrame, lo: str | None, hi: str | None, cursor: str = CURSOR) -> DataFrame:
    """Rows with ``lo < cursor <= hi``; no lower bound when ``lo`` is None."""
    if hi is None:
        return df.limit(0)
    cond = F.col(cursor) <= F.lit(hi)
    if lo is not None:
        cond = cond & (F.col(cursor) > F.lit(lo))
    return df.where(cond)


@dataclass(frozen=True)
class Batch:
    """One extract: the bounds and the lazily filtered rows."""

    lo: str | None
    hi: str | None
    rows: DataFrame

    @property
    def empty(self) -> bool:
        return self.hi is None or (self.lo is not None and self.hi <= self.lo)


def extract(source: DataFrame, lo: str | None, cursor: str = CURSOR) -> Batch:
    """Cut the batch past ``lo`` up to the source's current greatest cursor.

    The greatest cursor is looked for only above ``lo``: when the source has
    a greater cursor it is the same value, and otherwise the batch is empty
    either way.  With the bound pushed to the scan, Parquet skips every row
    group whose cursors all lie at or below the mark, so a refresh does not
    rescan the loaded history.
    """
    above = source if lo is None else source.where(F.col(cursor) > F.lit(lo))
    hi = max_cursor(above, cursor)
    if hi is None or (lo is not None and hi <= lo):
        return Batch(lo, lo, source.limit(0))
    return Batch(lo, hi, cursor_range(source, lo, hi, cursor))
