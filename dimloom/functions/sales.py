"""Schema of the sales source and the columns silver derives from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eleven typed columns of a sale, in source-table order.  The column
# spellings are part of the warehouse schema and are kept as they are.
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("Branch_ID", T.StringType()),
        T.StructField("Dealer_ID", T.StringType()),
        T.StructField("Model_ID", T.StringType()),
        T.StructField("Revenue", T.LongType()),
        T.StructField("Units_Sold", T.LongType()),
        T.StructField("Date_ID", T.StringType()),
        T.StructField("Day", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("BranchName", T.StringType()),
        T.StructField("DealerName", T.StringType()),
    ]
)
SOURCE_COLUMNS = [f.name for f in SOURCE_SCHEMA.fields]

# Fact measures and surrogate keys, in stored order.
FACT_MEASURES = ["Revenue", "Units_Sold", "RevperUnits"]
FACT_KEYS = ["dim_branch_key", "dim_dealer_key", "dim_model_key", "dim_date_key"]
FACT_COLUMNS = FACT_MEASURES + FACT_KEYS


def model_category(model_id: Column) -> Column:
    """Text before the first '-', the whole ID when it has none.

    An ID starting with '-' gives an empty category; NULL stays NULL.
    """
    return F.substring_index(model_id, "-", 1)


def revenue_per_unit(revenue: Column, units: Column) -> Column:
    """Revenue / Units_Sold as an unrounded double; NULL for zero units."""
    return F.try_divide(revenue.cast("double"), units.cast("double"))


def units_text(units: Column) -> Column:
    """Units_Sold as display text; silver itself keeps the bigint."""
    return units.cast("string")


def silver_columns(bronze: DataFrame) -> DataFrame:
    """Bronze rows plus Model_catagory and RevperUnits, nothing filtered."""
    return bronze.withColumns(
        {
            "Model_catagory": model_category(F.col("Model_ID")),
            "RevperUnits": revenue_per_unit(F.col("Revenue"), F.col("Units_Sold")),
        }
    )
