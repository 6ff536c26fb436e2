"""Column expressions shared by the jobs: derived sales columns and parsers."""

from dimloom.functions.sales import (
    FACT_COLUMNS,
    FACT_KEYS,
    FACT_MEASURES,
    SOURCE_COLUMNS,
    SOURCE_SCHEMA,
    model_category,
    revenue_per_unit,
    silver_columns,
    units_text,
)

__all__ = [
    "FACT_COLUMNS",
    "FACT_KEYS",
    "FACT_MEASURES",
    "SOURCE_COLUMNS",
    "SOURCE_SCHEMA",
    "model_category",
    "revenue_per_unit",
    "silver_columns",
    "units_text",
]
