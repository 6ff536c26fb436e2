"""dimloom: incremental dimensional loading on Spark.

Landed CSV files become a typed source table; rows past a stored high-water
mark are copied to a bronze Parquet folder, refined into silver, and merged
into a star schema of Type 1 dimensions with stable surrogate keys and an
upserted fact table.  Every step is a DataFrame plan, so Catalyst and
adaptive execution decide how it runs on the cluster.
"""

__version__ = "0.1.0"
