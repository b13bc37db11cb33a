"""The activity log, stored by activity day while deliveries arrive.

Rows arrive by date of receipt and mostly concern the days just before.  The store is
divided by activity day, so a report on one day reads that day's folder alone, whenever its
rows arrived.  Every arrival date is a batch; ``sources.deliveries`` keeps the record of
those that are stored.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import scratch
from cartwheel.functions.codes import utc_date
from cartwheel.schemas import USER_LOG
from cartwheel.sources import deliveries, tables

STORED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in USER_LOG) + ", delivery string"


def arrival_dates(log: DataFrame) -> list[date]:
    """The UTC dates on which rows of the log arrived, oldest first."""
    return sorted(r[0] for r in log.select(utc_date("received_at")).where(F.col("received_at").isNotNull()).distinct().collect())


def arrived_between(log: DataFrame, first: date, last: date) -> DataFrame:
    """The rows that arrived from ``first`` to ``last``, by a range that reaches the scan."""
    midnight = lambda day: F.timestamp_seconds(F.lit((day - date(1970, 1, 1)).days * 86400))
    return log.where((F.col("received_at") >= midnight(first)) & (F.col("received_at") < midnight(last) + F.expr("INTERVAL 1 DAY")))


def pending_dates(spark: SparkSession, log: DataFrame, store_dir: str) -> list[date]:
    """The arrival dates that are not stored yet, oldest first."""
    done = deliveries.batches(spark, store_dir)
    return [day for day in arrival_dates(log) if day.isoformat() not in done]


def deliver(spark: SparkSession, log: DataFrame, store_dir: str, days: list[date] | None = None, together: int = 64) -> list[date]:
    """Add the arrival dates of ``log`` (or those of ``days``) that the store lacks; returns them.

    Each date is a batch with its own line in the record, and rows carry the name of theirs.  When
    many are waiting, one job writes up to ``together`` of them, which saves files; as rows are only
    added, the store holds the same as after one job for each.
    """
    waiting = [d for d in pending_dates(spark, log, store_dir) if days is None or d in days]
    for at in range(0, len(waiting), together):
        some, run = waiting[at : at + together], uuid.uuid4().hex
        arrived = utc_date("received_at")
        rows = arrived_between(log, some[0], some[-1]).where(arrived.isin(some)).withColumn("delivery", F.concat(arrived.cast("string"), F.lit(f"-{run}")))
        # Large days are written by several tasks, small ones share a task.
        rows.hint("rebalance", "time_stamp").write.mode("append").partitionBy("time_stamp").parquet(f"{store_dir}/rows")
        deliveries.record(spark, store_dir, [(d.isoformat(), f"{d.isoformat()}-{run}") for d in some])
    return waiting


def _counted(spark: SparkSession, rows: DataFrame, store_dir: str) -> DataFrame:
    names = [c.delivery for c in deliveries.commits(spark, store_dir)]
    return rows.where(F.col("delivery").isin(names)).select(USER_LOG.fieldNames())


def stored_log(spark: SparkSession, store_dir: str) -> DataFrame:
    """All rows of the store, with the columns of the log; filters on ``time_stamp`` rule out whole folders."""
    return _counted(spark, scratch.read_if_written(spark, f"{store_dir}/rows", STORED, declared=True), store_dir)


def log_of_day(spark: SparkSession, store_dir: str, day: int | None) -> DataFrame:
    """The rows of one activity day (None: those without a day); no other day's folder is even listed."""
    name = "__HIVE_DEFAULT_PARTITION__" if day is None else day
    found = scratch.read_if_written(spark, f"{store_dir}/rows/time_stamp={name}", STORED, declared=True, base=f"{store_dir}/rows")
    return _counted(spark, found, store_dir)


def log_store_by_day(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Deliver the log to a store by activity day, one batch for each arrival date, and return the store's rows.

    The newest dates follow one by one after a restart, as in daily use.
    """
    store_dir = store_dir or scratch.fresh_dir(spark, "log_store")
    log = tables.user_log(spark, folder)
    deliver(spark, log, store_dir, arrival_dates(log)[:-3])
    deliver(spark, log, store_dir, together=1)
    return stored_log(spark, store_dir)


LOG_STORE_BY_DAY_SQL = "SELECT * FROM user_log"
