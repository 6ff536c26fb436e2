"""Type 1 dimension loads with stable surrogate keys.

A dimension is described by a small specification: its business key, its
attributes and its surrogate key column.  One function loads any of them:

* members: one row per non-NULL business key of the batch.  Attributes come
  from the row with the greatest cursor, ties to the greatest attribute
  values, NULL lowest; derived attributes are computed from the key.
* stored rows keep their keys; a stored row whose business key is a member
  takes the member's attributes (Type 1: overwrite, no history);
* members not stored yet get new dense keys above every stored key, in
  business-key order.

NULL business keys never become members; stored rows with NULL keys stay.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.functions.sales import model_category
from dimloom.operators.keys import dense_keys, next_key
from dimloom.session import checkpoint_root


@dataclass(frozen=True)
class Dimension:
    table: str
    business_key: str
    key: str
    attributes: tuple[str, ...] = ()
    derived: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    cursor: str = "Date_ID"

    @property
    def columns(self) -> list[str]:
        return [self.business_key, *self.attributes, self.key]

    @property
    def row_attributes(self) -> list[str]:
        return [a for a in self.attributes if a not in self.derived]


DIM_BRANCH = Dimension("dim_branch", "Branch_ID", "dim_branch_key", ("BranchName",))
DIM_DEALER = Dimension("dim_dealer", "Dealer_ID", "dim_dealer_key", ("DealerName",))
DIM_MODEL = Dimension(
    "dim_model",
    "Model_ID",
    "dim_model_key",
    ("Model_catagory",),
    derived={"Model_catagory": model_category},
)
DIM_DATE = Dimension("dim_date", "Date_ID", "dim_date_key")
SALES_DIMENSIONS = (DIM_BRANCH, DIM_DEALER, DIM_MODEL, DIM_DATE)


def members(dim: Dimension, batch: DataFrame) -> DataFrame:
    """One row per non-NULL business key with its latest attributes."""
    bk = dim.business_key
    present = batch.where(F.col(bk).isNotNull())
    if dim.row_attributes:
        # max over a struct compares the cursor first, then the attributes,
        # with NULL lowest; partial aggregation keeps hot keys cheap.
        latest = F.max(F.struct(F.col(dim.cursor), *[F.col(a) for a in dim.row_attributes]))
        out = present.groupBy(bk).agg(latest.alias("_latest")).select(
            bk, *[F.col(f"_latest.{a}").alias(a) for a in dim.row_attributes]
        )
    else:
        out = present.select(bk).distinct()
    for name, fn in dim.derived.items():
        out = out.withColumn(name, fn(F.col(bk)))
    return out.select(bk, *dim.attributes)


def empty_dimension(dim: Dimension, like: DataFrame) -> DataFrame:
    """A typed, empty stored dimension for a first load."""
    return members(dim, like.limit(0)).withColumn(dim.key, F.lit(None).cast("long")).limit(0)


@dataclass(frozen=True)
class DimensionLoad:
    """Result of one load: the new dimension and what changed."""

    merged: DataFrame
    inserted: DataFrame
    updated: DataFrame


def load_dimension(dim: Dimension, stored: DataFrame | None, batch: DataFrame) -> DimensionLoad:
    """Merge the batch's members into ``stored`` (None on a first load)."""
    bk = dim.business_key
    # Members are few next to the batch; materialise them once so the
    # lookup, the insert and the change log do not rescan the batch.
    checkpoint_root(batch.sparkSession)
    found = members(dim, batch).checkpoint(eager=True)
    if stored is None:
        stored = empty_dimension(dim, batch)
    stored = stored.select(*dim.columns)

    incoming = found.select(
        bk, *[F.col(a).alias(f"_new_{a}") for a in dim.attributes], F.lit(True).alias("_hit")
    )
    joined = stored.join(incoming, bk, "left")
    kept = joined.select(
        bk,
        *[F.when(F.col("_hit"), F.col(f"_new_{a}")).otherwise(F.col(a)).alias(a) for a in dim.attributes],
        dim.key,
    )
    changed = F.lit(False)
    for a in dim.attributes:
        changed = changed | ~F.col(a).eqNullSafe(F.col(f"_new_{a}"))
    updated = joined.where(F.col("_hit") & changed)

    fresh = found.join(stored.where(F.col(bk).isNotNull()).select(bk), bk, "left_anti")
    inserted = dense_keys(fresh, [bk], dim.key, start=next_key(stored, dim.key)).select(*dim.columns)
    return DimensionLoad(kept.unionByName(inserted), inserted, updated)


def change_log(dim: Dimension, load: DimensionLoad) -> DataFrame:
    """Inserted members and renamed stored rows of one load.

    Columns: change, business key, old and new value of the first
    attribute, surrogate key.
    """
    bk = dim.business_key
    attr = dim.attributes[0]
    inserts = load.inserted.select(
        F.lit("insert").alias("change"),
        bk,
        F.lit(None).cast("string").alias("old_name"),
        F.col(attr).alias("new_name"),
        dim.key,
    )
    updates = load.updated.select(
        F.lit("update").alias("change"),
        bk,
        F.col(attr).alias("old_name"),
        F.col(f"_new_{attr}").alias("new_name"),
        dim.key,
    )
    return inserts.unionByName(updates)


def key_lookup(dim: Dimension, loaded: DataFrame) -> DataFrame:
    """Business key -> surrogate key; the smallest key when stored twice."""
    bk = dim.business_key
    return loaded.where(F.col(bk).isNotNull()).groupBy(bk).agg(F.min(dim.key).alias(dim.key))
