"""Fact rows from silver and the dimensions, and the fact upsert.

The star join swaps the four business keys for surrogate keys with left
joins, so a sale whose key is NULL or unknown keeps a NULL key; nothing is
aggregated.  The upsert replaces stored rows whose four keys (all non-NULL)
equal a new row's keys and appends every new row, duplicates included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.functions.sales import FACT_COLUMNS, FACT_KEYS
from dimloom.operators.dimensions import Dimension, key_lookup


def with_keys(rows: DataFrame, dims: list[tuple[Dimension, DataFrame]]) -> DataFrame:
    """Add each member's surrogate key; NULL where the member is NULL or unknown.

    Each lookup is one row per business key.  Adaptive execution broadcasts
    those that turn out small and splits skewed keys of the others.
    """
    for dim, loaded in dims:
        rows = rows.join(key_lookup(dim, loaded), dim.business_key, "left")
    return rows


def star_join(silver: DataFrame, dims: list[tuple[Dimension, DataFrame]]) -> DataFrame:
    """One fact row per silver row, business keys replaced by surrogate keys."""
    rows = silver.select(*[d.business_key for d, _ in dims], "Revenue", "Units_Sold", "RevperUnits")
    return with_keys(rows, dims).select(*FACT_COLUMNS)


def merge_facts(stored: DataFrame | None, new_rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Upsert on all four keys: matched stored rows are replaced.

    ``extra`` names further columns both sides carry and the result keeps.
    """
    columns = [*FACT_COLUMNS, *extra]
    if stored is None:
        return new_rows.select(*columns)
    # Only rows of the same day can match, and a batch mostly brings new days.
    # So days are compared first; rows of other days are neither moved nor sorted.
    day = FACT_KEYS[3]
    new_days, stored_days = (F.broadcast(rows.select(day).distinct()) for rows in (new_rows, stored))
    matched = new_rows.join(stored_days, day, "left_semi").where(
        F.col(FACT_KEYS[0]).isNotNull()
        & F.col(FACT_KEYS[1]).isNotNull()
        & F.col(FACT_KEYS[2]).isNotNull()
        & F.col(FACT_KEYS[3]).isNotNull()
    ).select(*FACT_KEYS).distinct()
    other_days = stored.join(new_days, day, "left_anti").select(*columns)
    same_days = stored.join(new_days, day, "left_semi").join(matched, FACT_KEYS, "left_anti").select(*columns)
    kept = other_days.unionByName(same_days)
    return kept.select(*columns).unionByName(new_rows.select(*columns))
