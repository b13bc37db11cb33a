"""How many of a merchant's new buyers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.filters import purchases
from cartwheel.sources import tables


def merchant_repeat_purchase_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """New buyers of each merchant by month of first purchase, and how many return in each month after.

    A return is a purchase on a later day than the first.  Months without
    returns have rows with 0, up to the latest month of any purchase.
    """
    bought = purchases(tables.user_log(spark, folder)).dropna(subset=["seller_id", "user_id", "time_stamp"])
    # At most one entry for each day of the season.
    buyers = bought.groupBy("seller_id", "user_id").agg(F.collect_set("time_stamp").alias("days"))
    month = lambda day: F.floor(day / 100).cast("int")
    first = F.array_min("days")
    buyers = buyers.select("seller_id", month(first).alias("cohort_month"), F.transform(F.filter("days", lambda d: d > first), month).alias("months"))
    cohorts = buyers.groupBy("seller_id", "cohort_month").agg(
        F.count(F.lit(1)).alias("new_buyers"),
        F.array(*[F.count_if(F.array_contains("months", m)) for m in range(1, 13)]).alias("returned_in"))
    latest = bought.agg(month(F.max("time_stamp"))).first()[0]
    by_month = cohorts.select("*", F.explode(F.sequence("cohort_month", F.lit(latest).cast("int"))).alias("month"))
    returned = F.element_at("returned_in", F.col("month"))
    return by_month.select("seller_id", "cohort_month", "month", "new_buyers", returned.alias("returned"),
                           (returned / F.col("new_buyers")).alias("return_rate"))


MERCHANT_REPEAT_PURCHASE_COHORTS_SQL = """
WITH b AS (
  SELECT DISTINCT seller_id, user_id, time_stamp FROM user_log
  WHERE action_type = 2 AND seller_id IS NOT NULL AND user_id IS NOT NULL AND time_stamp IS NOT NULL),
f AS (SELECT *, min(time_stamp) OVER (PARTITION BY seller_id, user_id) AS first_day FROM b),
c AS (SELECT seller_id, first_day // 100 AS cohort_month, count(DISTINCT user_id) AS new_buyers FROM f GROUP BY ALL),
r AS (SELECT seller_id, first_day // 100 AS cohort_month, time_stamp // 100 AS month, count(DISTINCT user_id) AS returned
      FROM f WHERE time_stamp > first_day GROUP BY ALL),
m AS (SELECT unnest(generate_series(1, 12)) AS month)
SELECT c.seller_id, CAST(c.cohort_month AS INTEGER) AS cohort_month, CAST(m.month AS INTEGER) AS month, c.new_buyers,
       coalesce(r.returned, 0) AS returned, coalesce(r.returned, 0) / c.new_buyers AS return_rate
FROM c JOIN m ON m.month BETWEEN c.cohort_month AND (SELECT max(time_stamp) // 100 FROM b)
LEFT JOIN r ON r.seller_id = c.seller_id AND r.cohort_month = c.cohort_month AND r.month = m.month
"""
