"""Data-quality reports over the activity log: nulls, distinct values, copies, late rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.codes import day_date, utc_date
from cartwheel.operators.topk import first_rows
from cartwheel.schemas import USER_LOG
from cartwheel.sources import tables

LOG_COLUMNS = [f.name for f in USER_LOG.fields]


def log_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per log column: rows where it is null and its number of distinct non-null values.

    Each column is read and counted by value on its own, so no row is copied for the other columns' counts.
    """
    log = tables.user_log(spark, folder)

    def figures(column: str) -> DataFrame:
        values = log.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
        return values.agg(F.lit(column).alias("column"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("null_rows"),
                          F.count("value").alias("distinct_values"))

    return reduce(DataFrame.union, map(figures, LOG_COLUMNS))


LOG_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM user_log"
    for c in LOG_COLUMNS)


def repeated_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows recorded more than once (all eight columns equal, nulls equal), with their copies."""
    log = tables.user_log(spark, folder)
    return (log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


REPEATED_LOG_ROWS_SQL = f"""
SELECT {', '.join(LOG_COLUMNS)}, CAST(count(*) AS BIGINT) AS copies
FROM user_log GROUP BY ALL HAVING count(*) >= 2
"""


def late_arrivals_by_day(spark: SparkSession, folder: str, late_after_days: int = 2) -> DataFrame:
    """Per day code: rows, rows that arrived two or more days late, and the largest delay in days.

    The delay is the UTC calendar date of ``received_at`` minus the day the
    code names in the season's year.
    """
    log = tables.user_log(spark, folder).where(F.col("time_stamp").isNotNull())
    delay = F.datediff(utc_date("received_at"), day_date("time_stamp"))
    return (log.withColumn("_delay", delay).groupBy("time_stamp").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") >= late_after_days).alias("late_rows"),
        F.max("_delay").cast("int").alias("max_delay_days")))


LATE_ARRIVALS_BY_DAY_SQL = """
WITH d AS (
  SELECT time_stamp,
         CAST(CAST(timezone('UTC', received_at) AS DATE)
              - make_date(2026, CAST(time_stamp // 100 AS INTEGER), CAST(time_stamp % 100 AS INTEGER)) AS INTEGER) AS delay
  FROM user_log WHERE time_stamp IS NOT NULL)
SELECT time_stamp, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE delay >= 2) AS BIGINT) AS late_rows,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY time_stamp
"""


def first_log_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first n log rows by arrival time, then by every column, nulls first."""
    log = tables.user_log(spark, folder)
    order = [F.col(c).asc_nulls_first() for c in ["received_at"] + LOG_COLUMNS[:-1]]
    return first_rows(log, n, order).select("pos", *LOG_COLUMNS)


FIRST_LOG_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY received_at NULLS FIRST, {', '.join(c + ' NULLS FIRST' for c in LOG_COLUMNS[:-1])}) AS INTEGER) AS pos,
       {', '.join(LOG_COLUMNS)}
FROM user_log
QUALIFY pos <= 10
"""


def item_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Items logged under more than one category or brand, with how many of each and their rows.

    An item is meant to keep one category and one brand; conflicts make
    category and brand reports disagree with item reports.
    """
    log = tables.user_log(spark, folder).where(F.col("item_id").isNotNull())
    per_item = log.groupBy("item_id").agg(
        F.count_distinct("cat_id").alias("categories"),
        F.count_distinct("brand_id").alias("brands"),
        F.count(F.lit(1)).alias("rows"))
    return per_item.where((F.col("categories") > 1) | (F.col("brands") > 1))


ITEM_ATTRIBUTE_CONFLICTS_SQL = """
SELECT item_id, CAST(count(DISTINCT cat_id) AS BIGINT) AS categories,
       CAST(count(DISTINCT brand_id) AS BIGINT) AS brands, CAST(count(*) AS BIGINT) AS rows
FROM user_log WHERE item_id IS NOT NULL
GROUP BY item_id
HAVING count(DISTINCT cat_id) > 1 OR count(DISTINCT brand_id) > 1
"""
