"""Approximate reports for logs too large for exact distinct counts or full rankings.

Distinct counts use HyperLogLog sketches, which stay small for small groups:
with ``LOG_SIZE`` 14 the relative standard error is below 1%.  Quantiles use
Spark's ``percentile_approx`` with a rank error of 1/10000, and the top items its
``approx_top_k``.  Only sketches of bounded size are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.activity import pair_activity
from cartwheel.operators.aggregates import share_of_total
from cartwheel.operators.filters import purchases
from cartwheel.operators.profiles import clean_profiles, users_with
from cartwheel.operators.topk import top_k
from cartwheel.plans.sale_day import sale_day_engagements
from cartwheel.schemas import SALE_DAY
from cartwheel.sources import tables

#: Base-2 logarithm of the registers of a distinct-count sketch.
LOG_SIZE = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(column: str) -> Column:
    """Estimated distinct non-null values."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, LOG_SIZE))


def approx_distinct_buyers_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct season buyers per known age band, with shares of the estimated total."""
    log, info = tables.user_log(spark, folder), tables.user_info(spark, folder)
    known = users_with(clean_profiles(info), "age_range")
    # Once per user, so that a busy user's rows do not meet in one task of the join.
    buyers = purchases(log).select("user_id").distinct().join(known, "user_id")
    return share_of_total(buyers.groupBy("age_range").agg(approx_distinct("user_id").alias("num")), "num").orderBy("age_range")


def approx_distinct_users_per_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users active with each merchant over the season (never below 1)."""
    log = tables.user_log(spark, folder).where(F.col("seller_id").isNotNull())
    return log.groupBy("seller_id").agg(F.greatest(approx_distinct("user_id"), F.lit(1)).cast("bigint").alias("users"))


def approx_pair_activity_quantiles(spark: SparkSession, folder: str, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Quantiles of log rows per user and merchant pair, with bounded rank error."""
    totals = pair_activity(tables.user_log(spark, folder)).select("total_logs")
    values = totals.agg(F.percentile_approx("total_logs", list(qs), QUANTILE_ACCURACY).alias("v"))
    return values.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                                F.col("v").alias("total_logs"))).alias("r")) \
        .select(F.col("r.q").alias("q"), F.col("r.total_logs").cast("bigint").alias("total_logs"))


def frequent_keys(rows: DataFrame, key: str, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """``key, count``: about the k most frequent non-null keys, from summaries of at most ``tracked`` keys."""
    found = rows.where(F.col(key).isNotNull()).agg(F.expr(f"approx_top_k({key}, {k}, {tracked})").alias("top"))
    return found.select(F.inline("top")).select(F.col("item").alias(key), "count")


def approx_top_items_sale_day(spark: SparkSession, folder: str, day: int = SALE_DAY, k: int = 100,
                              tracked: int = 10_000) -> DataFrame:
    """The sale day's most-engaged items from a bounded-memory summary.

    Counts are within 3.5 / ``tracked`` of the day's engagement rows with an
    item, so with the default within 0.035% of them.
    """
    rows = sale_day_engagements(tables.user_log(spark, folder), day)
    return top_k(frequent_keys(rows, "item_id", k, tracked), "item_id", k=k)
