"""Read the warehouse's input tables from a folder of Parquet tables.

Each table lives at ``<folder>/<name>.parquet``.  Reads are lazy and
column-pruned, so filters applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE = "source_car_data"
CSV_LINES = "sales_csv_lines"
MARK = "water_table"
DIM_BRANCH = "dim_branch_store"
DIM_DEALER = "dim_dealer_store"
DIM_MODEL = "dim_model_store"
DIM_DATE = "dim_date_store"
FACT = "factsales_store"

# Stored table in the input folder -> gold table it seeds in a warehouse.
STORED_GOLD = {
    MARK: "water_table",
    DIM_BRANCH: "dim_branch",
    DIM_DEALER: "dim_dealer",
    DIM_MODEL: "dim_model",
    DIM_DATE: "dim_date",
    FACT: "factsales",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def source(spark: SparkSession, folder: str) -> DataFrame:
    """The typed sales source table, one row per appended sale."""
    return read_table(spark, folder, SOURCE)


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV files, one row per text line."""
    return read_table(spark, folder, CSV_LINES)


def stored_seeds(folder: str) -> dict[str, str]:
    """Paths of the stored mark, dimensions and fact, keyed by gold name."""
    return {gold: table_path(folder, stored) for stored, gold in STORED_GOLD.items()}


def query_parquet(spark: SparkSession, path: str, select_list: str = "*", where: str | None = None) -> DataFrame:
    """SQL over a Parquet folder without registering a table."""
    location = path.replace("`", "``")
    sql = f"SELECT {select_list} FROM parquet.`{location}`"
    if where:
        sql += f" WHERE {where}"
    return spark.sql(sql)
