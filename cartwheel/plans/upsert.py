"""Keep the per-pair activity table current by merging each day's arrivals.

The stored table holds additive facts: how many rows of a ``(user_id, seller_id)`` pair
had a given item, category, day and action together.  An arrival date adds the facts of the
pairs it touches and leaves all others alone.  Facts of several dates add up, so distinct
counts stay exact although a value may arrive on many dates.  ``sources.deliveries`` keeps the record of
merged dates and gathers small deliveries into larger ones; a date that is merged already is
skipped, and a stop at any point loses and repeats nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import scratch
from cartwheel.functions.codes import utc_date
from cartwheel.operators.activity import PAIR, pair_activity
from cartwheel.plans.log_store import arrival_dates, arrived_between
from cartwheel.sources import deliveries, tables

FACT = [*PAIR, "item_id", "cat_id", "time_stamp", "action_type"]
FACTS = "user_id long, seller_id long, item_id long, cat_id long, time_stamp int, action_type int, n long"


def added(facts: DataFrame) -> DataFrame:
    """The facts with their counts added up."""
    return facts.groupBy(*FACT).agg(F.sum("n").alias("n"))


def pair_facts(rows: DataFrame) -> DataFrame:
    """``batch`` (the arrival date) and one fact for each row; equal ones are added up when deliveries are merged."""
    return rows.select(*FACT, F.lit(1).cast("long").alias("n"), utc_date("received_at").cast("string").alias("batch"))


def merge_arrivals(spark: SparkSession, log: DataFrame, store_dir: str, days: list[date] | None = None, together: int = 64) -> list[date]:
    """Merge the arrival dates of ``log`` (or those of ``days``) that the store lacks, oldest first; returns them.

    Each date has its own files and its own line in the record.  When many are waiting, one job
    writes up to ``together`` of them.
    """
    log = log.dropna(subset=PAIR)
    done = deliveries.batches(spark, store_dir)
    waiting = [d for d in arrival_dates(log) if d.isoformat() not in done and (days is None or d in days)]
    for at in range(0, len(waiting), together):
        some = waiting[at : at + together]
        rows = arrived_between(log, some[0], some[-1]).where(utc_date("received_at").isin(some))
        deliveries.add_all(pair_facts(rows), store_dir, [d.isoformat() for d in some])
        deliveries.compact(spark, store_dir, FACTS, added)
    return waiting


def current_activity(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored table as the pair activity report (``user_merchant_activity`` columns)."""
    return pair_activity(deliveries.stored(spark, store_dir, FACTS), count="n")


def pair_activity_upsert(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Merge the whole log into the stored pair table by arrival date and return the table.

    The newest dates follow one by one after a restart, as in daily use.
    """
    store = store_dir or scratch.fresh_dir(spark, "pair_activity_store")
    log = tables.user_log(spark, folder)
    merge_arrivals(spark, log, store, arrival_dates(log)[:-3])
    merge_arrivals(spark, log, store, together=1)
    return current_activity(spark, store)
