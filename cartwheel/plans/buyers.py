"""Buyer reports and profile jobs.

A buyer is a user with at least one purchase row.  The season-wide buyer
shares run as SQL over named views; Catalyst plans them exactly like the
DataFrame reports: buyers are de-duplicated (partial aggregation per task)
before they meet the profiles, so a user counts once however many purchases
or profile rows they have.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.codes import week_start
from cartwheel.operators.aggregates import share_of_total
from cartwheel.operators.filters import on_day, purchases
from cartwheel.operators.profiles import clean_profiles, skip_set, users_with
from cartwheel.plans.outputs import report_dir, store
from cartwheel.plans.sale_day import PROFILES_CTE
from cartwheel.schemas import SALE_DAY
from cartwheel.sources import tables


def sql_over_views(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Run ``query``, in which each keyword names its DataFrame; the session's own views stay as they are."""
    own = {name: f"{name}_{uuid.uuid4().hex}" for name in views}
    for name, df in views.items():
        query = re.sub(rf"\b{name}\b", own[name], query)
        df.createOrReplaceTempView(own[name])
    try:
        return spark.sql(query)
    finally:
        for view in own.values():
            spark.catalog.dropTempView(view)


# The buyer share reports as Spark SQL over the views user_log and user_info.
BUYER_SHARE_QUERY = """
WITH buyers AS (SELECT DISTINCT user_id FROM user_log WHERE action_type = 2),
profiles AS (
  SELECT user_id,
         CASE WHEN min(a) = max(a) THEN min(a) END AS age_range,
         CASE WHEN min(g) = max(g) THEN min(g) END AS gender
  FROM (SELECT user_id,
               CASE WHEN age_range BETWEEN 1 AND 8 THEN age_range END AS a,
               CASE WHEN gender IN (0, 1) THEN gender END AS g
        FROM user_info WHERE user_id IS NOT NULL) t
  GROUP BY user_id)
SELECT p.{code}, count(*) AS num, count(*) / sum(count(*)) OVER () AS ratio
FROM buyers b JOIN profiles p ON b.user_id = p.user_id
WHERE p.{code} IS NOT NULL
GROUP BY p.{code}
ORDER BY p.{code}
"""


def buyer_share(spark: SparkSession, log: DataFrame, user_info: DataFrame, code: str) -> DataFrame:
    """``code, num, ratio``: distinct season buyers per known ``code``, as SQL over views."""
    return sql_over_views(spark, BUYER_SHARE_QUERY.format(code=code), user_log=log, user_info=user_info)


def buyer_share_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """How distinct buyers over the whole season divide between the two known genders."""
    return buyer_share(spark, tables.user_log(spark, folder), tables.user_info(spark, folder), "gender")


def buyer_share_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """How distinct buyers over the whole season divide among the known age bands, by band."""
    return buyer_share(spark, tables.user_log(spark, folder), tables.user_info(spark, folder), "age_range")


def _buyer_share_sql(code: str, day_filter: str = "") -> str:
    return f"""
WITH {PROFILES_CTE.strip()},
buyers AS (SELECT DISTINCT user_id FROM user_log WHERE action_type = 2 {day_filter})
SELECT p.{code}, CAST(count(*) AS BIGINT) AS num,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS ratio
FROM buyers b JOIN profiles p ON b.user_id = p.user_id
WHERE p.{code} IS NOT NULL
GROUP BY p.{code}
ORDER BY p.{code}
"""


BUYER_SHARE_BY_GENDER_SQL = _buyer_share_sql("gender")
BUYER_SHARE_BY_AGE_SQL = _buyer_share_sql("age_range")
BUYER_SHARE_BY_AGE_SALE_DAY_SQL = _buyer_share_sql("age_range", "AND time_stamp = 1111")


def buyer_share_by_age_sale_day(spark: SparkSession, folder: str, day: int = SALE_DAY) -> DataFrame:
    """Distinct buyers by known age band, counted on the sale day only."""
    log, info = tables.user_log(spark, folder), tables.user_info(spark, folder)
    buyers = purchases(on_day(log, day)).select("user_id").distinct()
    known = users_with(clean_profiles(info), "age_range")
    counts = buyers.join(known, "user_id").groupBy("age_range").agg(F.count(F.lit(1)).alias("num"))
    return share_of_total(counts, "num").orderBy("age_range")


def profile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many users seen in the log have a profile, a known gender and a known age band."""
    log, info = tables.user_log(spark, folder), tables.user_info(spark, folder)
    users = log.select("user_id").distinct()
    profiles = clean_profiles(info).withColumn("has_profile", F.lit(True))
    joined = users.join(profiles, "user_id", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("log_users"),
        F.count_if(F.col("has_profile").isNotNull()).alias("with_profile"),
        F.count_if(F.col("gender").isNotNull()).alias("known_gender"),
        F.count_if(F.col("age_range").isNotNull()).alias("known_age"))


PROFILE_COVERAGE_SQL = f"""
WITH {PROFILES_CTE.strip()},
users AS (SELECT DISTINCT user_id FROM user_log)
SELECT CAST(count(*) AS BIGINT) AS log_users,
       CAST(count(p.user_id) AS BIGINT) AS with_profile,
       CAST(count(p.gender) AS BIGINT) AS known_gender,
       CAST(count(p.age_range) AS BIGINT) AS known_age
FROM users u LEFT JOIN profiles p ON u.user_id = p.user_id
"""


def merchant_buyer_age_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For each merchant, how its season buyers of known age divide among the age bands."""
    log, info = tables.user_log(spark, folder), tables.user_info(spark, folder)
    buyers = purchases(log).where(F.col("seller_id").isNotNull()).select("seller_id", "user_id").distinct()
    known = users_with(clean_profiles(info), "age_range")
    counts = (buyers.join(known, "user_id")
              .groupBy("seller_id", "age_range").agg(F.count(F.lit(1)).alias("buyers")))
    # at most eight bands per merchant share a window partition
    return share_of_total(counts, "buyers", within=["seller_id"])


MERCHANT_BUYER_AGE_MIX_SQL = f"""
WITH {PROFILES_CTE.strip()},
buyers AS (SELECT DISTINCT seller_id, user_id FROM user_log WHERE action_type = 2 AND seller_id IS NOT NULL)
SELECT seller_id, age_range, buyers,
       CAST(buyers AS DOUBLE) / CAST(sum(buyers) OVER (PARTITION BY seller_id) AS DOUBLE) AS ratio
FROM (SELECT b.seller_id, p.age_range, CAST(count(*) AS BIGINT) AS buyers
      FROM buyers b JOIN profiles p ON b.user_id = p.user_id
      WHERE p.age_range IS NOT NULL
      GROUP BY b.seller_id, p.age_range) t
"""


def load_user_profiles(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean the profile export into one row per user, unknown codes as nulls, stored as a table."""
    out = report_dir(spark, "user_profiles", out_dir)
    return store(clean_profiles(tables.user_info(spark, folder)), f"{out}/table")


LOAD_USER_PROFILES_SQL = f"""
WITH {PROFILES_CTE.strip()}
SELECT user_id, age_range, gender FROM profiles
"""


def load_skip_list(spark: SparkSession, folder: str) -> DataFrame:
    """The user exclusion list as distinct non-null ids; a missing list is an error."""
    return skip_set(tables.skip_users(spark, folder))


LOAD_SKIP_LIST_SQL = "SELECT DISTINCT user_id FROM skip_users WHERE user_id IS NOT NULL"


def weekly_active_users_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users with any log row per seven-day week of the season and known age band."""
    weeks = tables.user_log(spark, folder).select("user_id", week_start().alias("week_start")).where("week_start IS NOT NULL").distinct()
    known = users_with(clean_profiles(tables.user_info(spark, folder)), "age_range")
    return weeks.join(known, "user_id").groupBy("week_start", "age_range").agg(F.count("*").alias("active_users"))


WEEKLY_ACTIVE_USERS_BY_AGE_SQL = """
WITH known AS (
  SELECT user_id, min(age_range) AS age_range FROM user_info WHERE age_range BETWEEN 1 AND 8
  GROUP BY user_id HAVING min(age_range) = max(age_range)),
days AS (
  SELECT user_id, make_date(2026, CAST(time_stamp // 100 AS INTEGER), CAST(time_stamp % 100 AS INTEGER)) - DATE '2026-05-11' AS day
  FROM user_log WHERE time_stamp IS NOT NULL)
SELECT DATE '2026-05-11' + CAST(floor(day / 7) * 7 AS INTEGER) AS week_start, CAST(age_range AS INTEGER) AS age_range,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
FROM days JOIN known USING (user_id) GROUP BY ALL
"""
