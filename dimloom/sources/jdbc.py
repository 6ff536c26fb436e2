"""The source table in a SQL database, through Spark's JDBC data source.

``read_query`` sends a query (for example the batch filter with its bounds,
or ``max(Date_ID)``) to the database, so filtering and the aggregate run
there.  ``predicates`` splits the read into parallel partitions, one per
predicate; string cursors cannot use ``partitionColumn``, so ranges of the
cursor make good predicates.  ``append`` inserts rows without any
deduplication: appending the same rows twice stores them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The result of ``query`` run in the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    predicates: list[str] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A table, read in one partition per predicate when predicates are given."""
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


def cursor_predicates(cursor: str, bounds: list[str]) -> list[str]:
    """Predicates splitting a string cursor at the given sorted bounds.

    Together they cover every row once; NULL cursors go with the first.
    """
    if not bounds:
        return ["1 = 1"]
    preds = [f"({cursor} <= '{bounds[0]}' OR {cursor} IS NULL)"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"{cursor} > '{lo}' AND {cursor} <= '{hi}'")
    preds.append(f"{cursor} > '{bounds[-1]}'")
    return preds


def append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Insert ``df``'s rows into ``table``."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})
