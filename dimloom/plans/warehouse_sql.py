"""The warehouse jobs stated in plain SQL (DuckDB) over the input tables.

New surrogate keys follow the library's rule: one past the greatest stored
key, then one by one in business-key order.  The batch is the rows past
the stored mark up to the source's greatest Date_ID.
"""

_LO = "(SELECT max(last_load) FROM water_table)"
_HI = "(SELECT max(Date_ID) FROM source_car_data)"

BATCH = f"""
  SELECT * FROM source_car_data
  WHERE Date_ID <= {_HI} AND ({_LO} IS NULL OR Date_ID > {_LO})
"""

# (table, business key, attribute or None, key, how members get the attribute)
_DIMS = (
    ("branch", "Branch_ID", "BranchName", "dim_branch_key", "latest"),
    ("dealer", "Dealer_ID", "DealerName", "dim_dealer_key", "latest"),
    ("model", "Model_ID", "Model_catagory", "dim_model_key", "category"),
    ("date", "Date_ID", None, "dim_date_key", "none"),
)


def _members(bk: str, attr: str | None, how: str) -> str:
    if how == "latest":
        return f"""
  SELECT {bk}, {attr} FROM (
    SELECT {bk}, {attr}, row_number() OVER (
      PARTITION BY {bk} ORDER BY Date_ID DESC NULLS LAST, {attr} DESC NULLS LAST) AS rn
    FROM batch WHERE {bk} IS NOT NULL) WHERE rn = 1"""
    if how == "category":
        return f"SELECT DISTINCT {bk}, split_part({bk}, '-', 1) AS {attr} FROM batch WHERE {bk} IS NOT NULL"
    return f"SELECT DISTINCT {bk} FROM batch WHERE {bk} IS NOT NULL"


def _merged(name: str, store: str, bk: str, attr: str | None, key: str) -> str:
    cols = f"{bk}, {attr}" if attr else bk
    kept_attr = f", CASE WHEN m.{bk} IS NOT NULL THEN m.{attr} ELSE d.{attr} END AS {attr}" if attr else ""
    return f"""
  SELECT d.{bk}{kept_attr}, d.{key} FROM {store} d LEFT JOIN m_{name} m ON m.{bk} = d.{bk}
  UNION ALL
  SELECT {cols}, (SELECT coalesce(max({key}), 0) FROM {store}) + row_number() OVER (ORDER BY {bk}) AS {key}
  FROM m_{name} WHERE {bk} NOT IN (SELECT {bk} FROM {store} WHERE {bk} IS NOT NULL)"""


def star_ctes(batch: str, stores: dict[str, str]) -> str:
    """CTEs batch, m_<dim>, dim_<dim>, k_<dim> and new_facts."""
    parts = [f"batch AS ({batch})"]
    for name, bk, attr, key, how in _DIMS:
        parts.append(f"m_{name} AS ({_members(bk, attr, how)})")
        parts.append(f"dim_{name} AS ({_merged(name, stores[name], bk, attr, key)})")
        parts.append(
            f"k_{name} AS (SELECT {bk}, min({key}) AS {key} FROM dim_{name} WHERE {bk} IS NOT NULL GROUP BY {bk})"
        )
    joins = " ".join(f"LEFT JOIN k_{n} ON k_{n}.{bk} = b.{bk}" for n, bk, _, _, _ in _DIMS)
    parts.append(
        "new_facts AS (SELECT b.Revenue, b.Units_Sold, b.Revenue / nullif(b.Units_Sold, 0) AS RevperUnits, "
        + ", ".join(f"k_{n}.{key}" for n, _, _, key, _ in _DIMS)
        + f" FROM batch b {joins})"
    )
    return "WITH " + ",\n".join(parts)


_STORED = {n: f"dim_{n}_store" for n, *_ in _DIMS}
_EMPTY = {n: f"(SELECT * FROM dim_{n}_store WHERE false)" for n, *_ in _DIMS}
_KEYS = ("dim_branch_key", "dim_dealer_key", "dim_model_key", "dim_date_key")

INCREMENTAL_EXTRACT = BATCH

INCREMENTAL_LAND = f"""
SELECT {_LO} AS lo,
  CASE WHEN {_LO} IS NULL OR {_HI} > {_LO} THEN {_HI} ELSE {_LO} END AS hi,
  (SELECT count(*) FROM ({BATCH})) AS rows_landed
"""

SILVER_SALES = f"""
SELECT *, split_part(Model_ID, '-', 1) AS Model_catagory, Revenue / nullif(Units_Sold, 0) AS RevperUnits
FROM ({BATCH})
"""

DIM_BRANCH = star_ctes(BATCH, _STORED) + "\nSELECT * FROM dim_branch"
DIM_DEALER = star_ctes(BATCH, _STORED) + "\nSELECT * FROM dim_dealer"
DIM_MODEL = star_ctes(BATCH, _STORED) + "\nSELECT * FROM dim_model"
DIM_DATE = star_ctes(BATCH, _STORED) + "\nSELECT * FROM dim_date"

_MERGED_FACT = (
    "SELECT * FROM factsales_store f WHERE NOT EXISTS (SELECT 1 FROM new_facts n WHERE "
    + " AND ".join(f"n.{k} = f.{k}" for k in _KEYS)
    + ")\nUNION ALL SELECT * FROM new_facts"
)

FACT_SALES_MERGE = star_ctes(BATCH, _STORED) + "\n" + _MERGED_FACT
INCREMENTAL_REFRESH = FACT_SALES_MERGE
REFRESH_RERUN_AFTER_STOP = FACT_SALES_MERGE
FACT_SALES_OVERWRITE = star_ctes(BATCH, _STORED) + "\nSELECT * FROM new_facts"
FULL_REBUILD = star_ctes("SELECT * FROM source_car_data", _EMPTY) + "\nSELECT * FROM new_facts"

DIM_CHANGE_LOG = star_ctes(BATCH, _STORED) + """
SELECT 'insert' AS change, Branch_ID, CAST(NULL AS VARCHAR) AS old_name, BranchName AS new_name, dim_branch_key
FROM dim_branch WHERE dim_branch_key > (SELECT coalesce(max(dim_branch_key), 0) FROM dim_branch_store)
UNION ALL
SELECT 'update', d.Branch_ID, d.BranchName, m.BranchName, d.dim_branch_key
FROM dim_branch_store d JOIN m_branch m ON m.Branch_ID = d.Branch_ID
WHERE d.BranchName IS DISTINCT FROM m.BranchName
"""

FACT_SOURCE_RECONCILIATION = (
    star_ctes(BATCH, _STORED)
    + ",\nfact AS ("
    + _MERGED_FACT
    + """)
SELECT s.Date_ID, s.source_rows, s.source_revenue,
  count(f.dim_date_key) AS fact_rows, CAST(coalesce(sum(f.Revenue), 0) AS BIGINT) AS fact_revenue
FROM (SELECT Date_ID, count(*) AS source_rows, CAST(coalesce(sum(Revenue), 0) AS BIGINT) AS source_revenue
      FROM batch WHERE Date_ID IS NOT NULL GROUP BY Date_ID) s
JOIN k_date k ON k.Date_ID = s.Date_ID
LEFT JOIN fact f ON f.dim_date_key = k.dim_date_key
GROUP BY s.Date_ID, s.source_rows, s.source_revenue
"""
)

_LATE_DAYS = f"""(
  SELECT DISTINCT Date_ID FROM source_car_data WHERE Date_ID <= {_LO} AND CAST(loaded_at AS DATE) >
    (SELECT min(CAST(loaded_at AS DATE)) FROM source_car_data WHERE Date_ID >= {_LO}))"""

RELOAD_LATE_DAYS = (
    star_ctes(f"SELECT * FROM source_car_data WHERE Date_ID IN {_LATE_DAYS}", _STORED)
    + f"""
SELECT * FROM factsales_store WHERE dim_date_key IS NULL OR dim_date_key NOT IN (
  SELECT dim_date_key FROM dim_date_store WHERE Date_ID IN {_LATE_DAYS})
UNION ALL SELECT * FROM new_facts"""
)

# A member's smallest key stands for all of its keys.
MERGE_REPEATED_MEMBERS = (
    "SELECT f.Revenue, f.Units_Sold, f.RevperUnits, "
    + ", ".join(f"coalesce(m_{n}.kept, f.{key}) AS {key}" for n, _, _, key, _ in _DIMS)
    + " FROM factsales_store f "
    + " ".join(
        f"LEFT JOIN (SELECT {key}, min({key}) OVER (PARTITION BY {bk}) AS kept FROM dim_{n}_store WHERE {bk} IS NOT NULL) "
        f"m_{n} ON m_{n}.{key} = f.{key}"
        for n, bk, _, key, _ in _DIMS
    )
)
