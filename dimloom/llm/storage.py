"""Results of a step kept as tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimloom.session import new_run_folder

#: Whether Spark removes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a fresh shared folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs its running tasks and not the steps before them.  The step's
    shuffle files go as soon as it is written, as nothing reads them again.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """The name, or with underscores before it if the DataFrame has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
