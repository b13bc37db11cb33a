"""Behaviour features and activity summaries of users, merchants and pairs.

Scale notes: aggregations over the log run as partial (map-side) plus final
aggregation.  Distinct counts "per merchant" are computed in two levels: first
one row per ``(seller_id, user_id)`` with flags, then sums of flags per
merchant, so a merchant with a tenth of all rows is reduced before the shuffle
and no ``Expand`` multiplies the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.codes import day_date
from cartwheel.operators.activity import added_facts, fact, pair_activity
from cartwheel.operators.aggregates import count_by
from cartwheel.operators.filters import engagements
from cartwheel.operators.topk import top_k_per_group
from cartwheel.schemas import SALE_DAY
from cartwheel.sources import tables


def user_merchant_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Activity counts for every user and merchant pair present in the log."""
    return pair_activity(tables.user_log(spark, folder))


PAIR_ACTIVITY_SQL = """
SELECT user_id, seller_id,
       CAST(count(item_id) AS BIGINT) AS total_logs,
       CAST(nullif(count(DISTINCT item_id), 0) AS BIGINT) AS unique_item_ids,
       CAST(nullif(count(DISTINCT cat_id), 0) AS BIGINT) AS categories,
       CAST(nullif(count(DISTINCT time_stamp), 0) AS BIGINT) AS browse_days,
       CAST(CASE WHEN count(action_type) > 0 THEN count(item_id) FILTER (WHERE action_type = 0) END AS BIGINT) AS one_clicks,
       CAST(CASE WHEN count(action_type) > 0 THEN count(item_id) FILTER (WHERE action_type = 1) END AS BIGINT) AS shopping_carts,
       CAST(CASE WHEN count(action_type) > 0 THEN count(item_id) FILTER (WHERE action_type = 2) END AS BIGINT) AS purchase_times,
       CAST(CASE WHEN count(action_type) > 0 THEN count(item_id) FILTER (WHERE action_type = 3) END AS BIGINT) AS favourite_times
FROM user_log WHERE seller_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY user_id, seller_id
"""


def user_features(spark: SparkSession, folder: str, day: int = SALE_DAY) -> DataFrame:
    """Behaviour features of each user over the season; counts are 0, never null."""
    log = tables.user_log(spark, folder).select("user_id", "seller_id", "item_id", "cat_id", "time_stamp", "action_type")
    once, kind, value = F.lit(1), F.col("kind"), F.col("value")
    merchant, item, category, active, other_row, sale_row = range(6)
    row = F.when(F.col("time_stamp") == day, sale_row).otherwise(other_row)
    facts = added_facts(log, ["user_id"], [fact(merchant, "seller_id", once), fact(item, "item_id", once), fact(category, "cat_id", once),
                                           fact(active, "time_stamp", once), fact(row, "action_type", once)])
    distinct = lambda of: F.count_if((kind == of) & value.isNotNull())
    rows = lambda wanted: F.coalesce(F.sum(F.when(wanted, F.col("n"))), F.lit(0))
    return facts.groupBy("user_id").agg(
        rows(kind >= other_row).alias("total_logs"),
        distinct(merchant).alias("merchants"),
        distinct(item).alias("items"),
        distinct(category).alias("categories"),
        distinct(active).alias("active_days"),
        *(rows((kind >= other_row) & (value == code)).alias(name) for code, name in enumerate(["clicks", "carts", "purchases", "favourites"])),
        rows((kind == sale_row) & (value == 2)).alias("sale_day_purchases"))


USER_FEATURES_SQL = """
SELECT user_id,
       CAST(count(*) AS BIGINT) AS total_logs,
       CAST(count(DISTINCT seller_id) AS BIGINT) AS merchants,
       CAST(count(DISTINCT item_id) AS BIGINT) AS items,
       CAST(count(DISTINCT cat_id) AS BIGINT) AS categories,
       CAST(count(DISTINCT time_stamp) AS BIGINT) AS active_days,
       CAST(count(*) FILTER (WHERE action_type = 0) AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE action_type = 1) AS BIGINT) AS carts,
       CAST(count(*) FILTER (WHERE action_type = 2) AS BIGINT) AS purchases,
       CAST(count(*) FILTER (WHERE action_type = 3) AS BIGINT) AS favourites,
       CAST(count(*) FILTER (WHERE action_type = 2 AND time_stamp = 1111) AS BIGINT) AS sale_day_purchases
FROM user_log GROUP BY user_id
"""


def merchant_features(spark: SparkSession, folder: str, day: int = SALE_DAY) -> DataFrame:
    """Behaviour features of each merchant over the season."""
    log = tables.user_log(spark, folder).where(F.col("seller_id").isNotNull())
    act, ts = F.col("action_type"), F.col("time_stamp")
    per_user = log.groupBy("seller_id", "user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(act == 2).alias("buys"),
        F.count_if((act == 2) & (ts == day)).alias("sale_day_buys"))
    by_users = per_user.groupBy("seller_id").agg(
        F.sum("rows").alias("total_logs"),
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("buys") > 0).alias("buyers"),
        F.sum("buys").alias("purchases"),
        F.sum("sale_day_buys").alias("sale_day_purchases"),
        F.count_if(F.col("sale_day_buys") > 0).alias("sale_day_buyers"))
    items = (log.where(F.col("item_id").isNotNull()).select("seller_id", "item_id").distinct()
             .groupBy("seller_id").agg(F.count(F.lit(1)).alias("items")))
    return (by_users.join(items, "seller_id", "left")
            .select("seller_id", "total_logs", "users", "buyers",
                    F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                    "purchases", "sale_day_purchases", "sale_day_buyers"))


MERCHANT_FEATURES_SQL = """
SELECT seller_id,
       CAST(count(*) AS BIGINT) AS total_logs,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT user_id) FILTER (WHERE action_type = 2) AS BIGINT) AS buyers,
       CAST(count(DISTINCT item_id) AS BIGINT) AS items,
       CAST(count(*) FILTER (WHERE action_type = 2) AS BIGINT) AS purchases,
       CAST(count(*) FILTER (WHERE action_type = 2 AND time_stamp = 1111) AS BIGINT) AS sale_day_purchases,
       CAST(count(DISTINCT user_id) FILTER (WHERE action_type = 2 AND time_stamp = 1111) AS BIGINT) AS sale_day_buyers
FROM user_log WHERE seller_id IS NOT NULL GROUP BY seller_id
"""


def merchant_conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant: distinct users who clicked, carted, bought and saved; buyers per clicker."""
    log = tables.user_log(spark, folder).where(F.col("seller_id").isNotNull())
    act = F.col("action_type")
    per_user = log.groupBy("seller_id", "user_id").agg(
        *[F.max(F.when(act == code, 1)).alias(f"a{code}") for code in range(4)])
    funnel = per_user.groupBy("seller_id").agg(
        F.count("a0").alias("clickers"), F.count("a1").alias("carters"),
        F.count("a2").alias("buyers"), F.count("a3").alias("savers"))
    return funnel.withColumn("buy_rate", F.when(F.col("clickers") > 0, F.col("buyers") / F.col("clickers")))


MERCHANT_CONVERSION_FUNNEL_SQL = """
SELECT seller_id, clickers, carters, buyers, savers,
       CASE WHEN clickers > 0 THEN CAST(buyers AS DOUBLE) / clickers END AS buy_rate
FROM (SELECT seller_id,
             CAST(count(DISTINCT user_id) FILTER (WHERE action_type = 0) AS BIGINT) AS clickers,
             CAST(count(DISTINCT user_id) FILTER (WHERE action_type = 1) AS BIGINT) AS carters,
             CAST(count(DISTINCT user_id) FILTER (WHERE action_type = 2) AS BIGINT) AS buyers,
             CAST(count(DISTINCT user_id) FILTER (WHERE action_type = 3) AS BIGINT) AS savers
      FROM user_log WHERE seller_id IS NOT NULL GROUP BY seller_id) t
"""


def daily_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct users per day and action code over the season."""
    log = tables.user_log(spark, folder).where(F.col("time_stamp").isNotNull() & F.col("action_type").isNotNull())
    per_user = count_by(log, "time_stamp", "action_type", "user_id", name="n")
    return per_user.groupBy("time_stamp", "action_type").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("users"))


DAILY_ACTION_COUNTS_SQL = """
SELECT time_stamp, action_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM user_log WHERE time_stamp IS NOT NULL AND action_type IS NOT NULL
GROUP BY time_stamp, action_type
"""


def top_items_by_day(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k most-engaged items of every day of the season."""
    log = engagements(tables.user_log(spark, folder)).where(
        F.col("time_stamp").isNotNull() & F.col("item_id").isNotNull())
    return top_k_per_group(count_by(log, "time_stamp", "item_id"), "time_stamp", "item_id", k=k)


TOP_ITEMS_BY_DAY_SQL = """
SELECT time_stamp, CAST(row_number() OVER (PARTITION BY time_stamp ORDER BY count DESC, item_id) AS INTEGER) AS rank,
       item_id, count
FROM (SELECT time_stamp, item_id, count(*) AS count FROM user_log
      WHERE action_type IN (1, 2, 3) AND time_stamp IS NOT NULL AND item_id IS NOT NULL
      GROUP BY time_stamp, item_id) c
QUALIFY rank <= 100
"""


def active_day_runs(days: DataFrame, key: str = "user_id", day: str = "day", measure: str | None = None) -> DataFrame:
    """Runs of consecutive dates per key: ``key, start, end, days`` (and the sum of ``measure``).

    ``days`` holds distinct (key, date) rows.  Consecutive dates share the
    value ``date - row_number``; each user's window holds at most one row per
    calendar day, so no task holds more than a year per user.
    """
    w = Window.partitionBy(key).orderBy(day)
    grouped = days.withColumn("_grp", F.date_sub(F.col(day), F.row_number().over(w).cast("int")))
    aggs = [F.min(day).alias("start"), F.max(day).alias("end"), F.count(F.lit(1)).alias("days")]
    if measure:
        aggs.append(F.sum(measure).alias(measure))
    return grouped.groupBy(key, "_grp").agg(*aggs).drop("_grp")


def user_active_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """For each user, the runs of consecutive active days: how many, the longest, and active days."""
    log = tables.user_log(spark, folder)
    days = (log.select("user_id", day_date("time_stamp").alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    runs = active_day_runs(days)
    return runs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max("days").cast("int").alias("longest_run"),
        F.sum("days").alias("active_days"))


USER_ACTIVE_STREAKS_SQL = """
WITH days AS (
  SELECT DISTINCT user_id, make_date(2026, CAST(time_stamp // 100 AS INTEGER), CAST(time_stamp % 100 AS INTEGER)) AS day
  FROM user_log WHERE time_stamp IS NOT NULL),
grp AS (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS g FROM days),
runs AS (SELECT user_id, g, count(*) AS n FROM grp GROUP BY user_id, g)
SELECT user_id, CAST(count(*) AS BIGINT) AS runs, CAST(max(n) AS INTEGER) AS longest_run,
       CAST(sum(n) AS BIGINT) AS active_days
FROM runs GROUP BY user_id
"""


def merchant_repeat_label_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant, how many labelled new buyers came back; a pair delivered twice counts once."""
    pairs = tables.train_pairs(spark, folder)
    per_pair = pairs.groupBy("merchant_id", "user_id").agg(F.max("label").alias("label"))
    return (per_pair.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("label") == 1).alias("repeat_buyers"))
        .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("pairs")))


MERCHANT_REPEAT_LABEL_RATE_SQL = """
SELECT merchant_id, pairs, repeat_buyers, CAST(repeat_buyers AS DOUBLE) / pairs AS repeat_rate
FROM (SELECT merchant_id, CAST(count(*) AS BIGINT) AS pairs,
             CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS repeat_buyers
      FROM (SELECT merchant_id, user_id, max(label) AS label FROM train_pairs GROUP BY merchant_id, user_id) p
      GROUP BY merchant_id) t
"""
