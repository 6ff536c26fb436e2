"""Clean-up of what repeated loads leave behind.

Every load writes new versions of its tables beside the old ones, and stages
rows that several of its steps read.  Once a load is done, only the newest
versions are needed; if it was stopped, its rerun also needs the versions from
before it.  Everything else can go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimloom.operators.dimensions import SALES_DIMENSIONS
from dimloom.plans.warehouse import FACT_TABLE, MARK_TABLE, WITHDRAWN_FILES, Warehouse, fact_blocks, fact_table
from dimloom.sources.store import tag_for


def leftovers(wh: Warehouse) -> dict[str, list[str]]:
    """Files and folders that no reader and no rerun needs, for each gold table.

    A dimension's change logs count with it; the mark, the record of withdrawn
    files and staged rows count with the fact.
    """
    pending = tag_for(wh.mark())
    found = {
        dim.table: [path for name in (dim.table, f"{dim.table}_changes") for path in wh.tables.unused(name, pending)]
        for dim in SALES_DIMENSIONS
    }
    staged = [f"{wh.staging_folder}/{name}" for name in wh.tables.files.list_dirs(wh.staging_folder)]
    others = [path for name in (MARK_TABLE, WITHDRAWN_FILES) for path in wh.tables.unused(name, pending)]
    return found | {FACT_TABLE: fact_blocks(wh).unused(pending) + others + staged}


def remove_leftovers(wh: Warehouse) -> DataFrame:
    """Remove the leftovers of the loads that ran through this ``Warehouse`` object.

    Only folders that the object wrote itself are removed, so run this at the
    end of a job; what earlier jobs left stays, and is counted.  No load may
    run meanwhile, and DataFrames read before have to be read again.  A refresh
    before the clean-up cannot be undone afterwards.

    One row per gold table: ``table_name``, its ``rows`` after the clean-up,
    the number of ``leftovers`` still stored and of ``files_removed``.
    """
    def own(path: str) -> bool:
        return any(path == folder or path.startswith(f"{folder}/") for folder in wh.tables.made)

    files = wh.tables.files
    removed = {table: sum(files.remove(p) for p in paths if own(p)) for table, paths in leftovers(wh).items()}
    left = {table: sum(map(files.count, paths)) for table, paths in leftovers(wh).items()}
    rows = {dim.table: wh.table(dim.table).count() for dim in SALES_DIMENSIONS} | {FACT_TABLE: fact_table(wh).count()}
    return wh.spark.createDataFrame(
        [(table, rows[table], left[table], removed[table]) for table in removed],
        "table_name string, rows bigint, leftovers bigint, files_removed bigint",
    )
