"""The data-quality checks stated in plain SQL (DuckDB) over the input tables."""

_SOURCE_COLUMNS = [
    "Branch_ID", "Dealer_ID", "Model_ID", "Revenue", "Units_Sold", "Date_ID",
    "Day", "Month", "Year", "BranchName", "DealerName", "loaded_at",
]

SOURCE_QUALITY_SUMMARY = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM source_car_data"
    for c in _SOURCE_COLUMNS
)

DUPLICATE_SOURCE_ROWS = f"""
SELECT {", ".join(_SOURCE_COLUMNS)}, count(*) AS copies
FROM source_car_data GROUP BY ALL HAVING count(*) >= 2
"""

SOURCE_DEDUP = f"""
SELECT {", ".join(_SOURCE_COLUMNS[:-1])}, min(loaded_at) AS loaded_at
FROM source_car_data GROUP BY ALL
"""

MEMBER_NAME_CONFLICTS = "\nUNION ALL\n".join(
    f"""
SELECT '{kind}' AS kind, {id_col} AS member_id, {name_col} AS name, count(*) AS rows,
       min(Date_ID) AS first_date_id, max(Date_ID) AS last_date_id
FROM source_car_data
WHERE {id_col} IN (SELECT {id_col} FROM source_car_data WHERE {id_col} IS NOT NULL
                   GROUP BY {id_col} HAVING count(DISTINCT {name_col}) >= 2)
  AND {name_col} IS NOT NULL
GROUP BY {id_col}, {name_col}"""
    for kind, id_col, name_col in (("branch", "Branch_ID", "BranchName"), ("dealer", "Dealer_ID", "DealerName"))
)

DATE_ID_DAY_CONFLICTS = """
WITH d AS (
  SELECT Date_ID, Year, Month, Day, count(*) AS rows FROM source_car_data
  WHERE Date_ID IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL AND Day IS NOT NULL
  GROUP BY ALL
)
SELECT * FROM d WHERE Date_ID IN (SELECT Date_ID FROM d GROUP BY Date_ID HAVING count(*) >= 2)
"""

MODEL_ID_WITHOUT_HYPHEN = """
SELECT Model_ID, Model_ID AS Model_catagory, count(*) AS rows FROM source_car_data
WHERE Model_ID IS NOT NULL AND position('-' IN Model_ID) = 0 GROUP BY Model_ID
"""

NULL_BUSINESS_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{k}' AS column_name, count(*) AS rows, CAST(coalesce(sum(Revenue), 0) AS BIGINT) AS revenue "
    f"FROM source_car_data WHERE {k} IS NULL"
    for k in ("Branch_ID", "Dealer_ID", "Model_ID", "Date_ID")
)

LATE_LOADED_ROWS = """
SELECT * FROM (
  SELECT *, CAST(CAST(loaded_at AS DATE) - CAST(try_strptime(
      CASE WHEN Year BETWEEN 1 AND 9999 AND Month BETWEEN 1 AND 12 AND Day BETWEEN 1 AND 31
           THEN printf('%04d-%02d-%02d', Year, Month, Day) END, '%Y-%m-%d') AS DATE) AS INTEGER) AS lag_days
  FROM source_car_data
) WHERE lag_days > 2
"""

DIM_STORE_INTEGRITY = "\nUNION ALL\n".join(
    f"""
SELECT '{t}' AS table_name, count(*) AS rows, count(*) - count({bk}) AS null_ids,
  (SELECT count(*) FROM (SELECT {bk} FROM {t} WHERE {bk} IS NOT NULL GROUP BY {bk} HAVING count(*) > 1)) AS repeated_ids,
  (SELECT count(*) FROM (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)) AS repeated_keys,
  min({k}) AS min_key, max({k}) AS max_key
FROM {t}"""
    for t, bk, k in (
        ("dim_branch_store", "Branch_ID", "dim_branch_key"),
        ("dim_dealer_store", "Dealer_ID", "dim_dealer_key"),
        ("dim_model_store", "Model_ID", "dim_model_key"),
        ("dim_date_store", "Date_ID", "dim_date_key"),
    )
)

FACT_ORPHAN_KEYS = "\nUNION ALL\n".join(
    f"""
SELECT '{k}' AS key_column,
  count(*) FILTER (WHERE {k} IS NULL) AS null_rows,
  count(*) FILTER (WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT {k} FROM {t} WHERE {k} IS NOT NULL)) AS unknown_rows,
  CAST(coalesce(sum(Revenue) FILTER (WHERE {k} IS NULL OR {k} NOT IN (SELECT {k} FROM {t} WHERE {k} IS NOT NULL)), 0) AS BIGINT) AS revenue
FROM factsales_store"""
    for t, k in (
        ("dim_branch_store", "dim_branch_key"),
        ("dim_dealer_store", "dim_dealer_key"),
        ("dim_model_store", "dim_model_key"),
        ("dim_date_store", "dim_date_key"),
    )
)

NAME_VARIANT_GROUPS = """
SELECT lower(trim(DealerName)) AS normal_name, count(DISTINCT DealerName) AS variants, count(*) AS rows
FROM source_car_data WHERE DealerName IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT DealerName) >= 2
"""

_DAY_MARKS = """
  SELECT load_day,
    max(day_max) OVER (ORDER BY load_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
    max(day_max) OVER (ORDER BY load_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto_max
  FROM (SELECT CAST(loaded_at AS DATE) AS load_day, max(Date_ID) AS day_max FROM source_car_data GROUP BY 1)
"""

REPLAY_MISSED_ROWS = f"""
WITH m AS ({_DAY_MARKS})
SELECT s.* FROM source_car_data s JOIN m ON m.load_day = CAST(s.loaded_at AS DATE)
WHERE s.Date_ID IS NOT NULL AND s.Date_ID <= m.prev_max
"""

REFRESH_REPLAY_BY_LOAD_DAY = f"""
WITH m AS ({_DAY_MARKS}),
start AS (SELECT max(last_load) AS mark FROM water_table),
b AS (
  SELECT load_day,
    CASE WHEN prev_max IS NULL THEN start.mark WHEN start.mark IS NULL THEN prev_max
         ELSE greatest(prev_max, start.mark) END AS lo,
    CASE WHEN upto_max IS NULL THEN start.mark WHEN start.mark IS NULL THEN upto_max
         ELSE greatest(upto_max, start.mark) END AS hi
  FROM m, start
)
SELECT b.load_day, b.lo, b.hi,
  count(*) FILTER (WHERE s.Date_ID IS NOT NULL AND (b.lo IS NULL OR s.Date_ID > b.lo)) AS batch_rows,
  count(*) FILTER (WHERE s.Date_ID <= b.lo) AS late_rows
FROM source_car_data s JOIN b ON b.load_day = CAST(s.loaded_at AS DATE)
GROUP BY b.load_day, b.lo, b.hi
"""

INACTIVE_STORED_BRANCHES = """
SELECT d.dim_branch_key, d.Branch_ID, d.BranchName,
  (SELECT max(s.Date_ID) FROM source_car_data s WHERE s.Branch_ID = d.Branch_ID) AS last_date_id
FROM dim_branch_store d
WHERE d.Branch_ID IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM source_car_data s WHERE s.Branch_ID = d.Branch_ID
    AND s.Date_ID > (SELECT max(last_load) FROM water_table))
"""

STAR_REVENUE_BY_BRANCH = """
SELECT f.dim_branch_key, d.Branch_ID, d.BranchName, f.revenue, f.units, f.sales FROM (
  SELECT dim_branch_key, CAST(sum(Revenue) AS BIGINT) AS revenue, CAST(sum(Units_Sold) AS BIGINT) AS units,
         count(*) AS sales FROM factsales_store GROUP BY dim_branch_key
) f LEFT JOIN dim_branch_store d ON d.dim_branch_key = f.dim_branch_key
"""

STAR_DENORMALIZED = """
SELECT f.*, b.Branch_ID, b.BranchName, d.Dealer_ID, d.DealerName, m.Model_ID, m.Model_catagory, t.Date_ID
FROM factsales_store f
LEFT JOIN dim_branch_store b ON b.dim_branch_key = f.dim_branch_key
LEFT JOIN dim_dealer_store d ON d.dim_dealer_key = f.dim_dealer_key
LEFT JOIN dim_model_store m ON m.dim_model_key = f.dim_model_key
LEFT JOIN dim_date_store t ON t.dim_date_key = f.dim_date_key
"""
