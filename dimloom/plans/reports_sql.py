"""The reports stated in plain SQL over the input tables.

Each constant is a DuckDB query over views named like the tables
(``source_car_data`` ...); the tests compare every report with it.
Sums are cast back to BIGINT because DuckDB widens them.
"""

UNITS_BY_YEAR_BRANCH = """
SELECT Year, BranchName, CAST(sum(Units_Sold) AS BIGINT) AS Total_Units
FROM source_car_data GROUP BY Year, BranchName
"""

SORTED_BRANCH_REPORT = """
SELECT Year, BranchName, CAST(sum(Units_Sold) AS BIGINT) AS Total_Units
FROM source_car_data GROUP BY Year, BranchName
ORDER BY Year ASC NULLS FIRST, Total_Units DESC NULLS LAST, BranchName ASC NULLS FIRST
"""

UNITS_SOLD_TEXT = """
SELECT Date_ID, Branch_ID, CAST(Units_Sold AS VARCHAR) AS Units_Sold FROM source_car_data
"""

REVENUE_BY_BRANCH_MONTH = """
SELECT Branch_ID, Year, Month, CAST(sum(Revenue) AS BIGINT) AS revenue,
       CAST(sum(Units_Sold) AS BIGINT) AS units, count(*) AS sales
FROM source_car_data GROUP BY Branch_ID, Year, Month
"""

REVENUE_BY_CATEGORY_YEAR = """
SELECT split_part(Model_ID, '-', 1) AS Model_catagory, Year,
       CAST(sum(Revenue) AS BIGINT) AS revenue, CAST(sum(Units_Sold) AS BIGINT) AS units,
       count(*) AS sales
FROM source_car_data GROUP BY 1, 2
"""

TOP_DEALERS_BY_YEAR = """
WITH t AS (
  SELECT Year, Dealer_ID, CAST(sum(Revenue) AS BIGINT) AS revenue
  FROM source_car_data WHERE Year IS NOT NULL AND Dealer_ID IS NOT NULL
  GROUP BY Year, Dealer_ID HAVING sum(Revenue) IS NOT NULL
), r AS (
  SELECT Year, CAST(row_number() OVER (PARTITION BY Year ORDER BY revenue DESC, Dealer_ID ASC) AS INTEGER) AS rank,
         Dealer_ID, revenue FROM t
)
SELECT * FROM r WHERE rank <= 10
"""

DEALER_RANK_WITHIN_BRANCH = """
WITH u AS (
  SELECT Branch_ID, Dealer_ID, CAST(coalesce(sum(Units_Sold), 0) AS BIGINT) AS units
  FROM source_car_data WHERE Branch_ID IS NOT NULL AND Dealer_ID IS NOT NULL
  GROUP BY Branch_ID, Dealer_ID
)
SELECT Branch_ID, Dealer_ID, units,
       CAST(rank() OVER (PARTITION BY Branch_ID ORDER BY units DESC) AS INTEGER) AS rank
FROM u
"""

BRANCH_RUNNING_UNITS = """
WITH d AS (
  SELECT Branch_ID, Date_ID, CAST(coalesce(sum(Units_Sold), 0) AS BIGINT) AS day_units
  FROM source_car_data WHERE Branch_ID IS NOT NULL AND Date_ID IS NOT NULL
  GROUP BY Branch_ID, Date_ID
)
SELECT Branch_ID, Date_ID, day_units,
       CAST(sum(day_units) OVER (PARTITION BY Branch_ID ORDER BY Date_ID
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_units
FROM d
"""

_BRANCH_YEAR_UNITS = """
  SELECT Branch_ID, Year, CAST(coalesce(sum(Units_Sold), 0) AS BIGINT) AS units
  FROM source_car_data WHERE Branch_ID IS NOT NULL AND Year IS NOT NULL
  GROUP BY Branch_ID, Year
"""

BRANCH_YOY_UNITS = f"""
WITH u AS ({_BRANCH_YEAR_UNITS})
SELECT u.Branch_ID, u.Year, u.units, p.units AS prev_units,
       CASE WHEN p.units <> 0 THEN u.units / p.units - 1 END AS growth
FROM u LEFT JOIN u AS p ON p.Branch_ID = u.Branch_ID AND p.Year = u.Year - 1
"""

BRANCH_SHARE_OF_YEAR = f"""
WITH u AS ({_BRANCH_YEAR_UNITS}),
t AS (SELECT Year, sum(units) AS total FROM u GROUP BY Year)
SELECT u.Branch_ID, u.Year, u.units,
       CASE WHEN t.total <> 0 THEN u.units / CAST(t.total AS DOUBLE) END AS share
FROM u JOIN t ON t.Year = u.Year
"""

REVENUE_ROLLUP_YEAR_MONTH = """
SELECT CASE grouping(Year, Month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       Year, Month, CAST(sum(Revenue) AS BIGINT) AS revenue, count(*) AS sales
FROM source_car_data GROUP BY ROLLUP (Year, Month)
"""

CATEGORY_MONTH_PIVOT = "SELECT split_part(Model_ID, '-', 1) AS Model_catagory, Year, " + ", ".join(
    f"CAST(coalesce(sum(Units_Sold) FILTER (WHERE Month = {m}), 0) AS BIGINT) AS units_m{m:02d}"
    for m in range(1, 13)
) + " FROM source_car_data WHERE Year IS NOT NULL AND Month BETWEEN 1 AND 12 GROUP BY 1, 2"

DEALERS_PER_BRANCH = """
SELECT Branch_ID, count(DISTINCT Dealer_ID) AS dealers, count(*) AS sales
FROM source_car_data WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID
"""

REVENUE_PER_UNIT_BY_MODEL = """
SELECT Model_ID,
       sum(Revenue) FILTER (WHERE Revenue IS NOT NULL AND Units_Sold > 0)
         / sum(Units_Sold) FILTER (WHERE Revenue IS NOT NULL AND Units_Sold > 0) AS avg_rev_per_unit,
       min(Revenue / Units_Sold) FILTER (WHERE Revenue IS NOT NULL AND Units_Sold > 0) AS min_rev_per_unit,
       max(Revenue / Units_Sold) FILTER (WHERE Revenue IS NOT NULL AND Units_Sold > 0) AS max_rev_per_unit,
       count(*) AS sales
FROM source_car_data WHERE Model_ID IS NOT NULL GROUP BY Model_ID
"""

DEALER_FIRST_LAST_SALE = """
SELECT Dealer_ID, min(Date_ID) AS first_date_id, max(Date_ID) AS last_date_id,
       count(*) AS sales, count(DISTINCT Branch_ID) AS branches
FROM source_car_data WHERE Dealer_ID IS NOT NULL GROUP BY Dealer_ID
"""

DENSE_DEALER_KEYS = """
SELECT Dealer_ID, row_number() OVER (ORDER BY Dealer_ID) AS dealer_key
FROM (SELECT DISTINCT Dealer_ID FROM source_car_data WHERE Dealer_ID IS NOT NULL)
"""
