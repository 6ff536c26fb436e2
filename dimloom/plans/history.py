"""The history of member names: a Type 2 dimension.

Sales are first summed up per member and day, so all later steps work on one
row a day, however many sales a member has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.operators.keys import dense_keys
from dimloom.plans.quality import normal_name

#: Kind of member: its id and name columns in the source.
NAMED_MEMBERS = {"branch": ("Branch_ID", "BranchName"), "dealer": ("Dealer_ID", "DealerName")}


def name_history(source: DataFrame) -> DataFrame:
    """One row per name that a branch or dealer had for a run of days.

    Names that differ in case or surrounding white space count as one.  A day's
    name is the one most of its sales carry, and a version lasts until the day
    of the next.  It shows the commonest spelling, and counts all sales of the
    member while it was valid, whatever their name.  Ties go to the greatest
    name.  Sales without an id or day are left out.
    """
    member, day = ["kind", "member_id"], ["kind", "member_id", "Date_ID"]
    sales = reduce(DataFrame.unionByName, [
        source.where(F.col(key).isNotNull() & F.col("Date_ID").isNotNull()).select(
            F.lit(kind).alias("kind"), F.col(key).alias("member_id"), "Date_ID", F.col(name).alias("name"), "Revenue"
        )
        for kind, (key, name) in NAMED_MEMBERS.items()
    ])
    spelled = sales.groupBy(*day, "name").agg(
        F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum("Revenue"), F.lit(0)).alias("revenue")
    ).withColumn("normal", normal_name(F.col("name")))
    named = spelled.groupBy(*day, "normal").agg(
        F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"),
        F.collect_list(F.struct("name", "sales")).alias("spellings"),
    )
    days = named.groupBy(*day).agg(
        F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"),
        F.max(F.when(F.col("normal").isNotNull(), F.struct("sales", "normal")))["normal"].alias("normal"),
        F.collect_list(F.struct("normal", "spellings")).alias("names"),
    )
    so_far = Window.partitionBy(*member).orderBy("Date_ID").rowsBetween(Window.unboundedPreceding, -1)
    until_now = Window.partitionBy(*member).orderBy("Date_ID").rowsBetween(Window.unboundedPreceding, 0)
    starts = F.col("normal").isNotNull() & ~F.col("normal").eqNullSafe(F.last("normal", ignorenulls=True).over(so_far))
    dated = days.withColumn("starts", starts).withColumn(
        "valid_from", F.last(F.when(F.col("starts"), F.col("Date_ID")), ignorenulls=True).over(until_now)
    ).withColumn("current", F.last("normal", ignorenulls=True).over(until_now)).where("valid_from IS NOT NULL")
    version = [*member, "valid_from"]
    totals = dated.groupBy(*version).agg(F.sum("sales").alias("sales"), F.sum("revenue").cast("long").alias("revenue"))
    commonest = (
        dated.select(*version, "current", F.explode("names").alias("n")).where("n.normal = current")
        .select(*version, F.explode("n.spellings").alias("s"))
        .groupBy(*version, "s.name").agg(F.sum("s.sales").alias("times"))
        .groupBy(*version).agg(F.max(F.struct("times", "name")).alias("top"))
        .select(*version, F.col("top.name").alias("name"))
    )
    following = Window.partitionBy(*member).orderBy("valid_from")
    versions = totals.join(commonest, version).withColumn("valid_to", F.lead("valid_from").over(following))
    return dense_keys(versions, version, "version_key").select(
        "kind", "member_id", "name", "valid_from", "valid_to", "sales", "revenue", F.col("version_key").cast("long")
    )


NAME_HISTORY_SQL = """
WITH s AS (
  SELECT 'branch' AS kind, Branch_ID AS id, BranchName AS name, Date_ID AS d, Revenue FROM source_car_data
  UNION ALL SELECT 'dealer', Dealer_ID, DealerName, Date_ID, Revenue FROM source_car_data
), t AS (SELECT *, lower(trim(name)) AS n FROM s WHERE id IS NOT NULL AND d IS NOT NULL),
day_names AS (
  SELECT kind, id, d, n FROM (SELECT kind, id, d, n, count(*) AS c FROM t WHERE n IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY kind, id, d ORDER BY c DESC, n DESC) = 1
), firsts AS (
  SELECT kind, id, n, d AS valid_from FROM day_names
  QUALIFY n IS DISTINCT FROM lag(n) OVER (PARTITION BY kind, id ORDER BY d)
), v AS (SELECT *, lead(valid_from) OVER (PARTITION BY kind, id ORDER BY valid_from) AS valid_to FROM firsts),
rows_of AS (
  SELECT v.kind, v.id, v.valid_from, v.valid_to, v.n = t.n AS own, t.name, t.Revenue
  FROM v JOIN t ON t.kind = v.kind AND t.id = v.id AND t.d >= v.valid_from AND (v.valid_to IS NULL OR t.d < v.valid_to)
), spelled AS (
  SELECT kind, id, valid_from, name FROM (
    SELECT kind, id, valid_from, name, count(*) AS c FROM rows_of WHERE own GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY kind, id, valid_from ORDER BY c DESC, name DESC) = 1
)
SELECT r.kind, r.id AS member_id, any_value(s.name) AS name, r.valid_from, any_value(r.valid_to) AS valid_to,
  count(*) AS sales, CAST(coalesce(sum(r.Revenue), 0) AS BIGINT) AS revenue,
  row_number() OVER (ORDER BY r.kind, r.id, r.valid_from) AS version_key
FROM rows_of r JOIN spelled s ON s.kind = r.kind AND s.id = r.id AND s.valid_from = r.valid_from
GROUP BY r.kind, r.id, r.valid_from
"""
