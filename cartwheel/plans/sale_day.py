"""Sale-day reports: rankings, purchase shares, totals and job counters.

The sale day is day code 1111.  "Engagement" means a non-click action (add to
cart, purchase, favourite); repeated log rows each count.

Scale notes.  The log is the only large input.  Every report first reduces it
with a partial aggregation keyed by ``user_id`` (plus the report key), so a
user or merchant holding a third of all rows becomes one row per task before
any shuffle.  Only then are the per-user counts joined with the cleaned
profiles (one row per user, so the join never multiplies rows); Spark's
adaptive execution picks broadcast or sort-merge from the runtime size of the
profile side.  Rankings finish with a bounded top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.operators.aggregates import count_by, share_of_total, share_within
from cartwheel.operators.filters import engagements, on_day, purchases
from cartwheel.operators.profiles import clean_profiles, exclude_users, skip_set, users_with
from cartwheel.operators.topk import top_k, top_k_per_group
from cartwheel.plans.outputs import report_dir, store
from cartwheel.schemas import SALE_DAY, YOUNG_BANDS
from cartwheel.sources import tables
from cartwheel.sources.sinks import write_lines, write_ranked_file
from cartwheel.functions.codes import double_text

# Cleaned profiles in SQL: one row per user, a code kept only when it is the
# single known code among the user's rows.
PROFILES_CTE = """
profiles AS (
  SELECT user_id,
         CASE WHEN min(a) = max(a) THEN min(a) END AS age_range,
         CASE WHEN min(g) = max(g) THEN min(g) END AS gender
  FROM (SELECT user_id,
               CASE WHEN age_range BETWEEN 1 AND 8 THEN age_range END AS a,
               CASE WHEN gender IN (0, 1) THEN gender END AS g
        FROM user_info WHERE user_id IS NOT NULL) t
  GROUP BY user_id)"""


# --------------------------------------------------------------------------
# Building blocks over DataFrames


def sale_day_engagements(log: DataFrame, day: int = SALE_DAY) -> DataFrame:
    return engagements(on_day(log, day))


def engagement_by_user_merchant(log: DataFrame, day: int = SALE_DAY) -> DataFrame:
    """``user_id, seller_id, count`` of the day's engagement rows with a merchant."""
    rows = sale_day_engagements(log, day).where(F.col("seller_id").isNotNull())
    return count_by(rows, "user_id", "seller_id")


def purchases_by_user(log: DataFrame, day: int | None = SALE_DAY, extra: list[str] | None = None) -> DataFrame:
    """``user_id, *extra, n``: purchase rows per user (on ``day`` unless None)."""
    rows = purchases(log if day is None else on_day(log, day))
    return count_by(rows, "user_id", *(extra or []), name="n")


def top_items(log: DataFrame, day: int = SALE_DAY, k: int = 100) -> DataFrame:
    """``rank, item_id, count``: items with the most engagement rows on ``day``."""
    rows = sale_day_engagements(log, day).where(F.col("item_id").isNotNull())
    return top_k(count_by(rows, "item_id"), "item_id", k=k)


def top_merchants_by_age(log: DataFrame, user_info: DataFrame, bands=YOUNG_BANDS,
                         day: int = SALE_DAY, k: int = 100) -> DataFrame:
    """``rank, seller_id, count`` over users known to be in ``bands``."""
    wanted = users_with(clean_profiles(user_info), "age_range", bands).select("user_id")
    per_user = engagement_by_user_merchant(log, day).join(wanted, "user_id", "left_semi")
    counts = per_user.groupBy("seller_id").agg(F.sum("count").alias("count"))
    return top_k(counts, "seller_id", k=k)


def top_merchants_excluding(log: DataFrame, skip_users: DataFrame, day: int = SALE_DAY, k: int = 100) -> DataFrame:
    """``rank, seller_id, count`` over every user not on the exclusion list."""
    per_user = exclude_users(engagement_by_user_merchant(log, day), skip_users)
    counts = per_user.groupBy("seller_id").agg(F.sum("count").alias("count"))
    return top_k(counts, "seller_id", k=k)


def purchase_share(log: DataFrame, user_info: DataFrame, by: list[str], day: int = SALE_DAY) -> DataFrame:
    """``*by, count, ratio``: the day's purchase rows of users whose ``by`` codes are known."""
    known = clean_profiles(user_info)
    for c in by:
        known = known.where(F.col(c).isNotNull())
    per_user = purchases_by_user(log, day).join(known.select("user_id", *by), "user_id")
    counts = per_user.groupBy(*by).agg(F.sum("n").alias("count"))
    # at most 2 x 8 groups: the total is a window over a handful of rows
    return share_of_total(counts)


def ratio_lines(shares: DataFrame, key: str) -> DataFrame:
    """``line_no, line``: ``(key,ratio)`` lines in key order, ratio in shortest form."""
    # a handful of rows (bands or genders): one window task is enough
    return shares.select(
        F.row_number().over(Window.orderBy(key)).cast("int").alias("line_no"),
        F.concat(F.lit("("), F.col(key).cast("string"), F.lit(","), double_text("ratio"), F.lit(")")).alias("line"))


# --------------------------------------------------------------------------
# Jobs over a folder of tables


def top_items_sale_day(spark: SparkSession, folder: str, day: int = SALE_DAY, k: int = 100,
                       out_dir: str | None = None) -> DataFrame:
    """The k items with the most non-click actions on the sale day.

    Writes the ranking as a table and as ``(item_id,count)`` lines in rank
    order in one text file under ``out_dir``.
    """
    out = report_dir(spark, "top_items_sale_day", out_dir)
    result = store(top_items(tables.user_log(spark, folder), day, k), f"{out}/table")
    write_ranked_file(result, f"{out}/lines", "item_id", "count", "rank")
    return result


TOP_ITEMS_SALE_DAY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, item_id) AS INTEGER) AS rank, item_id, count
FROM (SELECT item_id, count(*) AS count FROM user_log
      WHERE time_stamp = 1111 AND action_type IN (1, 2, 3) AND item_id IS NOT NULL
      GROUP BY item_id) c
QUALIFY rank <= 100
"""


def top_merchants_young_buyers(spark: SparkSession, folder: str, bands=YOUNG_BANDS, day: int = SALE_DAY,
                               k: int = 100, out_dir: str | None = None) -> DataFrame:
    """The k merchants with the most sale-day non-click actions by users known to be under 30."""
    out = report_dir(spark, "top_merchants_young_buyers", out_dir)
    ranked = top_merchants_by_age(tables.user_log(spark, folder), tables.user_info(spark, folder), bands, day, k)
    result = store(ranked, f"{out}/table")
    write_ranked_file(result, f"{out}/lines", "seller_id", "count", "rank")
    return result


TOP_MERCHANTS_YOUNG_BUYERS_SQL = f"""
WITH {PROFILES_CTE.strip()}
SELECT CAST(row_number() OVER (ORDER BY count DESC, seller_id) AS INTEGER) AS rank, seller_id, count
FROM (SELECT l.seller_id, count(*) AS count
      FROM user_log l JOIN profiles p ON l.user_id = p.user_id
      WHERE l.time_stamp = 1111 AND l.action_type IN (1, 2, 3) AND l.seller_id IS NOT NULL
        AND p.age_range IN (1, 2, 3)
      GROUP BY l.seller_id) c
QUALIFY rank <= 100
"""


def top_merchants_excluding_listed_users(spark: SparkSession, folder: str, day: int = SALE_DAY, k: int = 100,
                                         out_dir: str | None = None) -> DataFrame:
    """The k merchants with the most sale-day non-click actions by users not on the exclusion list.

    A missing exclusion list is an error (Spark's path-not-found), never an
    empty list.
    """
    out = report_dir(spark, "top_merchants_excluding_listed_users", out_dir)
    ranked = top_merchants_excluding(tables.user_log(spark, folder), tables.skip_users(spark, folder), day, k)
    result = store(ranked, f"{out}/table")
    write_ranked_file(result, f"{out}/lines", "seller_id", "count", "rank")
    return result


TOP_MERCHANTS_EXCLUDING_LISTED_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, seller_id) AS INTEGER) AS rank, seller_id, count
FROM (SELECT seller_id, count(*) AS count FROM user_log
      WHERE time_stamp = 1111 AND action_type IN (1, 2, 3) AND seller_id IS NOT NULL
        AND user_id NOT IN (SELECT user_id FROM skip_users WHERE user_id IS NOT NULL)
      GROUP BY seller_id) c
QUALIFY rank <= 100
"""


def purchase_share_by_gender(spark: SparkSession, folder: str, day: int = SALE_DAY,
                             out_dir: str | None = None) -> DataFrame:
    """How the sale day's purchase rows divide between the two known genders.

    Writes ``(gender,ratio)`` lines.
    """
    out = report_dir(spark, "purchase_share_by_gender", out_dir)
    shares = purchase_share(tables.user_log(spark, folder), tables.user_info(spark, folder), ["gender"], day)
    result = store(shares.orderBy("gender"), f"{out}/table")
    write_lines(ratio_lines(result, "gender"), f"{out}/lines")
    return result


PURCHASE_SHARE_BY_GENDER_SQL = f"""
WITH {PROFILES_CTE.strip()}
SELECT gender, count, CAST(count AS DOUBLE) / CAST(sum(count) OVER () AS DOUBLE) AS ratio
FROM (SELECT p.gender, count(*) AS count
      FROM user_log l JOIN profiles p ON l.user_id = p.user_id
      WHERE l.time_stamp = 1111 AND l.action_type = 2 AND p.gender IS NOT NULL
      GROUP BY p.gender) c
"""


def purchase_share_by_age(spark: SparkSession, folder: str, day: int = SALE_DAY,
                          out_dir: str | None = None) -> DataFrame:
    """How the sale day's purchase rows divide among the known age bands, by band.

    Writes ``(age_range,ratio)`` lines in band order.
    """
    out = report_dir(spark, "purchase_share_by_age", out_dir)
    shares = purchase_share(tables.user_log(spark, folder), tables.user_info(spark, folder), ["age_range"], day)
    result = store(shares.orderBy("age_range"), f"{out}/table")
    write_lines(ratio_lines(result, "age_range"), f"{out}/lines")
    return result.orderBy("age_range")


PURCHASE_SHARE_BY_AGE_SQL = f"""
WITH {PROFILES_CTE.strip()}
SELECT age_range, count, CAST(count AS DOUBLE) / CAST(sum(count) OVER () AS DOUBLE) AS ratio
FROM (SELECT p.age_range, count(*) AS count
      FROM user_log l JOIN profiles p ON l.user_id = p.user_id
      WHERE l.time_stamp = 1111 AND l.action_type = 2 AND p.age_range IS NOT NULL
      GROUP BY p.age_range) c
ORDER BY age_range
"""


def age_share_report_lines(spark: SparkSession, folder: str, day: int = SALE_DAY,
                           out_dir: str | None = None) -> DataFrame:
    """The sale-day purchase share by age band as ``(age_range,ratio)`` text lines.

    The ratio is the shortest decimal that reads back to the same double,
    JVM style (``5.504076584129301E-5``).  Writes the lines as one text file.
    """
    out = report_dir(spark, "age_share_report_lines", out_dir)
    shares = purchase_share(tables.user_log(spark, folder), tables.user_info(spark, folder), ["age_range"], day)
    lines = store(ratio_lines(shares, "age_range"), f"{out}/table")
    write_lines(lines, f"{out}/lines")
    return lines.orderBy("line_no")


def purchase_share_by_gender_and_age(spark: SparkSession, folder: str, day: int = SALE_DAY) -> DataFrame:
    """How the sale day's purchase rows divide across known gender and age band together."""
    return purchase_share(tables.user_log(spark, folder), tables.user_info(spark, folder),
                          ["gender", "age_range"], day)


PURCHASE_SHARE_BY_GENDER_AND_AGE_SQL = f"""
WITH {PROFILES_CTE.strip()}
SELECT gender, age_range, count, CAST(count AS DOUBLE) / CAST(sum(count) OVER () AS DOUBLE) AS ratio
FROM (SELECT p.gender, p.age_range, count(*) AS count
      FROM user_log l JOIN profiles p ON l.user_id = p.user_id
      WHERE l.time_stamp = 1111 AND l.action_type = 2 AND p.gender IS NOT NULL AND p.age_range IS NOT NULL
      GROUP BY p.gender, p.age_range) c
"""


def purchase_share_by_gender_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The gender split of purchase rows for every day of the season."""
    log, info = tables.user_log(spark, folder), tables.user_info(spark, folder)
    known = users_with(clean_profiles(info), "gender")
    per_user_day = purchases_by_user(log.where(F.col("time_stamp").isNotNull()), None, ["time_stamp"])
    counts = (per_user_day.join(known, "user_id")
              .groupBy("time_stamp", "gender").agg(F.sum("n").alias("count")))
    # at most two rows per day share a window partition
    return share_of_total(counts, within=["time_stamp"])


PURCHASE_SHARE_BY_GENDER_DAILY_SQL = f"""
WITH {PROFILES_CTE.strip()}
SELECT time_stamp, gender, count,
       CAST(count AS DOUBLE) / CAST(sum(count) OVER (PARTITION BY time_stamp) AS DOUBLE) AS ratio
FROM (SELECT l.time_stamp, p.gender, count(*) AS count
      FROM user_log l JOIN profiles p ON l.user_id = p.user_id
      WHERE l.action_type = 2 AND l.time_stamp IS NOT NULL AND p.gender IS NOT NULL
      GROUP BY l.time_stamp, p.gender) c
"""


def category_share_by_gender(spark: SparkSession, folder: str, day: int = SALE_DAY) -> DataFrame:
    """Within each known gender, how sale-day purchase rows divide among categories."""
    log, info = tables.user_log(spark, folder), tables.user_info(spark, folder)
    known = users_with(clean_profiles(info), "gender")
    rows = purchases(on_day(log, day)).where(F.col("cat_id").isNotNull())
    per_user = count_by(rows, "user_id", "cat_id", name="n")
    counts = (per_user.join(known, "user_id")
              .groupBy("gender", "cat_id").agg(F.sum("n").alias("count")))
    # a gender may hold every category: divide by grouped totals (two rows), not a window
    return share_within(counts, ["gender"])


CATEGORY_SHARE_BY_GENDER_SQL = f"""
WITH {PROFILES_CTE.strip()}
SELECT gender, cat_id, count,
       CAST(count AS DOUBLE) / CAST(sum(count) OVER (PARTITION BY gender) AS DOUBLE) AS ratio
FROM (SELECT p.gender, l.cat_id, count(*) AS count
      FROM user_log l JOIN profiles p ON l.user_id = p.user_id
      WHERE l.time_stamp = 1111 AND l.action_type = 2 AND l.cat_id IS NOT NULL AND p.gender IS NOT NULL
      GROUP BY p.gender, l.cat_id) c
"""


def accepted_row_counts(spark: SparkSession, folder: str, day: int = SALE_DAY) -> DataFrame:
    """How many log rows each sale-day report accepted, as job counters.

    One scan of the day's rows, reduced per user, then joined with the
    profiles and the exclusion list; a report with nothing accepted shows 0.
    """
    log = tables.user_log(spark, folder)
    profiles = clean_profiles(tables.user_info(spark, folder))
    listed = skip_set(tables.skip_users(spark, folder)).withColumn("listed", F.lit(True))
    eng = F.col("action_type").isin(1, 2, 3)
    per_user = (on_day(log, day).groupBy("user_id").agg(
        F.count_if(eng & F.col("item_id").isNotNull()).alias("eng_items"),
        F.count_if(eng & F.col("seller_id").isNotNull()).alias("eng_sellers"),
        F.count_if(F.col("action_type") == 2).alias("purchases")))
    joined = per_user.join(profiles, "user_id", "left").join(listed, "user_id", "left")
    young = F.col("age_range").isin(*YOUNG_BANDS)
    totals = joined.agg(
        F.sum("eng_items").alias("top_items"),
        F.sum(F.when(young, F.col("eng_sellers"))).alias("young_merchants"),
        F.sum(F.when(F.col("listed").isNull(), F.col("eng_sellers"))).alias("unlisted_merchants"),
        F.sum(F.when(F.col("gender").isNotNull(), F.col("purchases"))).alias("purchases_known_gender"),
        F.sum(F.when(F.col("age_range").isNotNull(), F.col("purchases"))).alias("purchases_known_age"))
    names = ["top_items", "young_merchants", "unlisted_merchants", "purchases_known_gender", "purchases_known_age"]
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("report"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("accepted"))
        for n in names])).alias("r"))
    return stacked.select("r.report", "r.accepted")


ACCEPTED_ROW_COUNTS_SQL = f"""
WITH {PROFILES_CTE.strip()},
day AS (SELECT * FROM user_log WHERE time_stamp = 1111)
SELECT 'top_items' AS report, CAST(count(*) AS BIGINT) AS accepted FROM day
  WHERE action_type IN (1, 2, 3) AND item_id IS NOT NULL
UNION ALL
SELECT 'young_merchants', CAST(count(*) AS BIGINT) FROM day d JOIN profiles p ON d.user_id = p.user_id
  WHERE action_type IN (1, 2, 3) AND seller_id IS NOT NULL AND p.age_range IN (1, 2, 3)
UNION ALL
SELECT 'unlisted_merchants', CAST(count(*) AS BIGINT) FROM day
  WHERE action_type IN (1, 2, 3) AND seller_id IS NOT NULL
    AND user_id NOT IN (SELECT user_id FROM skip_users WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'purchases_known_gender', CAST(count(*) AS BIGINT) FROM day d JOIN profiles p ON d.user_id = p.user_id
  WHERE action_type = 2 AND p.gender IS NOT NULL
UNION ALL
SELECT 'purchases_known_age', CAST(count(*) AS BIGINT) FROM day d JOIN profiles p ON d.user_id = p.user_id
  WHERE action_type = 2 AND p.age_range IS NOT NULL
"""


def sale_day_totals(spark: SparkSession, folder: str, day: int = SALE_DAY) -> DataFrame:
    """Grand totals of the sale day: engagement rows, purchase rows, buyers, active users."""
    log = tables.user_log(spark, folder)
    per_user = on_day(log, day).groupBy("user_id").agg(
        F.count_if(F.col("action_type").isin(1, 2, 3)).alias("eng"),
        F.count_if(F.col("action_type") == 2).alias("buys"))
    return per_user.agg(
        F.coalesce(F.sum("eng"), F.lit(0)).cast("bigint").alias("engagement_rows"),
        F.coalesce(F.sum("buys"), F.lit(0)).cast("bigint").alias("purchase_rows"),
        F.count_if(F.col("buys") > 0).alias("buyers"),
        F.count(F.lit(1)).alias("active_users"))


SALE_DAY_TOTALS_SQL = """
SELECT CAST(count(*) FILTER (WHERE action_type IN (1, 2, 3)) AS BIGINT) AS engagement_rows,
       CAST(count(*) FILTER (WHERE action_type = 2) AS BIGINT) AS purchase_rows,
       CAST(count(DISTINCT user_id) FILTER (WHERE action_type = 2) AS BIGINT) AS buyers,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
FROM user_log WHERE time_stamp = 1111
"""


def top_brands_sale_day(spark: SparkSession, folder: str, day: int = SALE_DAY, k: int = 100) -> DataFrame:
    """The k brands with the most non-click actions on the sale day."""
    rows = sale_day_engagements(tables.user_log(spark, folder), day).where(F.col("brand_id").isNotNull())
    return top_k(count_by(rows, "brand_id"), "brand_id", k=k)


TOP_BRANDS_SALE_DAY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, brand_id) AS INTEGER) AS rank, brand_id, count
FROM (SELECT brand_id, count(*) AS count FROM user_log
      WHERE time_stamp = 1111 AND action_type IN (1, 2, 3) AND brand_id IS NOT NULL
      GROUP BY brand_id) c
QUALIFY rank <= 100
"""


def top_categories_sale_day(spark: SparkSession, folder: str, day: int = SALE_DAY, k: int = 100) -> DataFrame:
    """The k categories with the most purchase rows on the sale day."""
    rows = purchases(on_day(tables.user_log(spark, folder), day)).where(F.col("cat_id").isNotNull())
    return top_k(count_by(rows, "cat_id", name="purchases"), "cat_id", value="purchases", k=k)


TOP_CATEGORIES_SALE_DAY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY purchases DESC, cat_id) AS INTEGER) AS rank, cat_id, purchases
FROM (SELECT cat_id, count(*) AS purchases FROM user_log
      WHERE time_stamp = 1111 AND action_type = 2 AND cat_id IS NOT NULL
      GROUP BY cat_id) c
QUALIFY rank <= 100
"""


def top_items_per_merchant(spark: SparkSession, folder: str, day: int = SALE_DAY, k: int = 10) -> DataFrame:
    """Each merchant's k most-engaged items on the sale day."""
    rows = (sale_day_engagements(tables.user_log(spark, folder), day)
            .where(F.col("seller_id").isNotNull() & F.col("item_id").isNotNull()))
    return top_k_per_group(count_by(rows, "seller_id", "item_id"), "seller_id", "item_id", k=k)


TOP_ITEMS_PER_MERCHANT_SQL = """
SELECT seller_id, CAST(row_number() OVER (PARTITION BY seller_id ORDER BY count DESC, item_id) AS INTEGER) AS rank,
       item_id, count
FROM (SELECT seller_id, item_id, count(*) AS count FROM user_log
      WHERE time_stamp = 1111 AND action_type IN (1, 2, 3) AND seller_id IS NOT NULL AND item_id IS NOT NULL
      GROUP BY seller_id, item_id) c
QUALIFY rank <= 10
"""


def _top_merchants_per_code(spark: SparkSession, folder: str, code: str, day: int, k: int) -> DataFrame:
    log, info = tables.user_log(spark, folder), tables.user_info(spark, folder)
    known = users_with(clean_profiles(info), code)
    counts = (engagement_by_user_merchant(log, day).join(known, "user_id")
              .groupBy(code, "seller_id").agg(F.sum("count").alias("count")))
    return top_k_per_group(counts, code, "seller_id", k=k)


def top_merchants_by_age_band(spark: SparkSession, folder: str, day: int = SALE_DAY, k: int = 100) -> DataFrame:
    """The k most-engaged merchants on the sale day within each known age band."""
    return _top_merchants_per_code(spark, folder, "age_range", day, k)


def top_merchants_by_gender(spark: SparkSession, folder: str, day: int = SALE_DAY, k: int = 100) -> DataFrame:
    """The k most-engaged merchants on the sale day for each known gender."""
    return _top_merchants_per_code(spark, folder, "gender", day, k)


def _top_merchants_per_code_sql(code: str) -> str:
    return f"""
WITH {PROFILES_CTE.strip()}
SELECT {code}, CAST(row_number() OVER (PARTITION BY {code} ORDER BY count DESC, seller_id) AS INTEGER) AS rank,
       seller_id, count
FROM (SELECT p.{code}, l.seller_id, count(*) AS count
      FROM user_log l JOIN profiles p ON l.user_id = p.user_id
      WHERE l.time_stamp = 1111 AND l.action_type IN (1, 2, 3) AND l.seller_id IS NOT NULL
        AND p.{code} IS NOT NULL
      GROUP BY p.{code}, l.seller_id) c
QUALIFY rank <= 100
"""


TOP_MERCHANTS_BY_AGE_BAND_SQL = _top_merchants_per_code_sql("age_range")
TOP_MERCHANTS_BY_GENDER_SQL = _top_merchants_per_code_sql("gender")


def sale_day_new_buyers(spark: SparkSession, folder: str, day: int = SALE_DAY) -> DataFrame:
    """User and merchant pairs whose first purchase happened on the sale day.

    A pair qualifies with at least one purchase on ``day`` and none on an
    earlier (non-null) day; later purchases do not matter.
    """
    log = tables.user_log(spark, folder)
    rows = purchases(log).where(F.col("seller_id").isNotNull())
    per_pair = rows.groupBy("user_id", "seller_id").agg(
        F.count_if(F.col("time_stamp") == day).alias("sale_day_purchases"),
        F.count_if(F.col("time_stamp") < day).alias("_earlier"))
    return (per_pair.where((F.col("sale_day_purchases") > 0) & (F.col("_earlier") == 0))
            .select("user_id", "seller_id", "sale_day_purchases"))


SALE_DAY_NEW_BUYERS_SQL = """
SELECT user_id, seller_id, sale_day_purchases FROM (
  SELECT user_id, seller_id,
         CAST(count(*) FILTER (WHERE time_stamp = 1111) AS BIGINT) AS sale_day_purchases,
         count(*) FILTER (WHERE time_stamp < 1111) AS earlier
  FROM user_log WHERE action_type = 2 AND seller_id IS NOT NULL
  GROUP BY user_id, seller_id) t
WHERE sale_day_purchases > 0 AND earlier = 0
"""


def sale_day_uplift_by_merchant(spark: SparkSession, folder: str, day: int = SALE_DAY,
                                before_from: int = 1012, before_to: int = 1110, before_days: int = 30) -> DataFrame:
    """How far each merchant's sale-day engagement exceeds its mean day in the 30 days before."""
    log = tables.user_log(spark, folder)
    ts = F.col("time_stamp")
    rows = engagements(log).where(F.col("seller_id").isNotNull() & ((ts == day) | ts.between(before_from, before_to)))
    per_seller = rows.groupBy("seller_id").agg(
        F.count_if(ts == day).alias("sale_day"),
        (F.count_if(ts.between(before_from, before_to)) / F.lit(float(before_days))).alias("before_mean"))
    return per_seller.withColumn(
        "uplift", F.when(F.col("before_mean") != 0, F.col("sale_day") / F.col("before_mean")))


SALE_DAY_UPLIFT_BY_MERCHANT_SQL = """
SELECT seller_id, sale_day, before_mean,
       CASE WHEN before_mean <> 0 THEN sale_day / before_mean END AS uplift
FROM (SELECT seller_id,
             CAST(count(*) FILTER (WHERE time_stamp = 1111) AS BIGINT) AS sale_day,
             CAST(count(*) FILTER (WHERE time_stamp BETWEEN 1012 AND 1110) AS DOUBLE) / 30.0 AS before_mean
      FROM user_log
      WHERE action_type IN (1, 2, 3) AND seller_id IS NOT NULL
        AND (time_stamp = 1111 OR time_stamp BETWEEN 1012 AND 1110)
      GROUP BY seller_id) t
"""
