"""Structured Streaming jobs over activity-log files as they arrive.

Every job reads a landing folder of files (Parquet rows of ``user_log`` or of
raw ``log_lines``) with a declared schema, keeps its progress and state in a
checkpoint folder, and writes through ``foreachBatch`` into an idempotent
versioned table, so a stop and restart from the checkpoint neither loses nor
repeats rows.  ``run`` drains what has arrived (``availableNow``); ``start``
keeps the query running on a processing-time trigger.

State sizes: running counts per key (items, days and codes, genders,
merchants and weeks, users and days); the buyer de-duplication keeps one
entry per buyer.  All state is partitioned by key across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartwheel.functions.codes import day_date, week_start
from cartwheel.operators.profiles import clean_profiles, users_with
from cartwheel.operators.topk import top_k
from cartwheel.plans.activity import active_day_runs
from cartwheel.plans.ingest import ACCEPTED_COLUMNS, REJECT_COLUMNS
from cartwheel.schemas import LOG_LINES, SALE_DAY, USER_LOG
from cartwheel.sources.log_lines import accepted_rows, parse_log_lines, rejected_lines
from cartwheel.sources import deliveries
from cartwheel.streaming.state_table import appended, latest, versioned_writer

#: Keys and columns of the tables that hold running counts.
ITEM_COUNTS = ["item_id"], "item_id long, count long"
DAY_COUNTS = ["time_stamp", "action_type"], "time_stamp int, action_type int, on_time_rows long, late_rows long, deadline timestamp, arrived timestamp"
BUYER_COUNTS = ["gender"], "gender int, num long"
PURCHASE_COUNTS = ["gender"], "gender int, count long"
ACTIVE_DAYS = ["user_id", "day"], "user_id long, day date, rows long"
WEEK_COUNTS = ["seller_id", "window_start"], "seller_id long, window_start date, engagements long"
FINAL_COUNTS = "time_stamp int, action_type int, on_time_rows long"


def _file_stream(spark: SparkSession, schema: StructType, landing: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def log_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Arriving ``user_log`` rows, oldest files first; a batch takes all waiting files unless limited."""
    return _file_stream(spark, USER_LOG, landing, files_per_trigger)


def line_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Arriving raw log lines (``source_file, line_no, line``), oldest files first."""
    return _file_stream(spark, LOG_LINES, landing, files_per_trigger)


def _launch(df: DataFrame, writer, checkpoint: str, mode: str, trigger: dict) -> StreamingQuery:
    return (df.writeStream.outputMode(mode).foreachBatch(writer)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def run(query: StreamingQuery) -> None:
    """Wait for a drain-and-stop query; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


DRAIN = {"availableNow": True}


# -- running sale-day top items ---------------------------------------------

def start_top_items(spark, landing, checkpoint, out, day=SALE_DAY, trigger=DRAIN, files_per_trigger=None) -> StreamingQuery:
    rows = log_stream(spark, landing, files_per_trigger)
    counts = (rows.where((F.col("time_stamp") == day) & F.col("action_type").isin(1, 2, 3)
                         & F.col("item_id").isNotNull())
              .groupBy("item_id").agg(F.count(F.lit(1)).alias("count")))
    return _launch(counts, versioned_writer(f"{out}/counts", *ITEM_COUNTS), checkpoint, "update", trigger)


def top_items_state(spark, out, k=100) -> DataFrame:
    """The current ranking from the running counts."""
    counts = latest(spark, f"{out}/counts", *ITEM_COUNTS)
    return top_k(counts, "item_id", k=k)


# -- daily action counts with a late cut-off --------------------------------

def start_daily_counts(spark, landing, checkpoint, out, grace_days=2, trigger=DRAIN, files_per_trigger=None) -> StreamingQuery:
    """Per day and code, rows on time and rows dropped as late; each on-time count is emitted once, when it is final.

    A row is late when it arrives on or after midnight (UTC) at the start of
    the third day after its day, i.e. more than ``grace_days`` after its day
    ended.  Files arrive in order of receipt, so the latest receipt so far is a
    clock: once it reaches a day's deadline, no more rows of that day can be on
    time, and its counts go to the table that ``final_daily_counts`` reads.
    Late rows are left out of them and reported in ``late_rows``.  State is one
    row per day and code.
    """
    rows = log_stream(spark, landing, files_per_trigger).where(F.col("time_stamp").isNotNull() & F.col("action_type").isNotNull())
    deadline = F.timestamp_seconds(F.unix_date(F.date_add(day_date("time_stamp"), grace_days + 1)) * 86400)
    flagged = rows.withColumn("deadline", deadline).withColumn(
        "late", F.col("deadline").isNull() | (F.col("received_at") >= F.col("deadline")))
    counts = (flagged.groupBy("time_stamp", "action_type")
              .agg(F.count_if(~F.col("late")).alias("on_time_rows"), F.count_if(F.col("late")).alias("late_rows"),
                   F.max("deadline").alias("deadline"), F.max("received_at").alias("arrived")))
    count = versioned_writer(f"{out}/counts", *DAY_COUNTS)

    def write(batch: DataFrame, batch_id: int) -> None:
        count(batch, batch_id)
        running = latest(batch.sparkSession, f"{out}/counts", *DAY_COUNTS)
        clock = running.agg(F.unix_micros(F.max("arrived"))).first()[0]
        closed = running.where(F.col("deadline").isNull() | (F.unix_micros("deadline") <= F.lit(clock)))
        emitted = final_daily_counts(batch.sparkSession, out).select(*DAY_COUNTS[0])
        new = closed.select("time_stamp", "action_type", "on_time_rows").join(emitted, DAY_COUNTS[0], "left_anti")
        deliveries.add(new, f"{out}/final", str(batch_id))
        deliveries.compact(batch.sparkSession, f"{out}/final", FINAL_COUNTS, lambda rows: rows)

    return _launch(counts, write, checkpoint, "update", trigger)


def final_daily_counts(spark, out) -> DataFrame:
    """The on-time counts of all closed days, each emitted once."""
    return deliveries.stored(spark, f"{out}/final", FINAL_COUNTS)


def daily_counts_state(spark, out) -> DataFrame:
    """On-time and late rows per day and code; for days that are still open, as counted so far."""
    running = latest(spark, f"{out}/counts", *DAY_COUNTS)
    final = final_daily_counts(spark, out).withColumnRenamed("on_time_rows", "final")
    return running.join(final, DAY_COUNTS[0], "left").select(*DAY_COUNTS[0], F.coalesce("final", "on_time_rows").alias("on_time_rows"), "late_rows")


# -- buyer share by gender -------------------------------------------------

def start_buyer_share(spark, landing, checkpoint, out, user_info: DataFrame, trigger=DRAIN, files_per_trigger=None) -> StreamingQuery:
    """Distinct buyers per known gender; the set of seen buyers lives in the checkpoint."""
    known = users_with(clean_profiles(user_info), "gender")
    buyers = (log_stream(spark, landing, files_per_trigger).where(F.col("action_type") == 2).select("user_id")
              .dropDuplicates(["user_id"]))
    counts = buyers.join(known, "user_id").groupBy("gender").agg(F.count(F.lit(1)).alias("num"))
    return _launch(counts, versioned_writer(f"{out}/counts", *BUYER_COUNTS), checkpoint, "update", trigger)


def buyer_share_state(spark, out) -> DataFrame:
    counts = latest(spark, f"{out}/counts", *BUYER_COUNTS)
    return counts.withColumn("ratio", F.col("num") / F.sum("num").over(_whole()))


# -- sale-day purchase share by gender -------------------------------------

def start_purchase_share(spark, landing, checkpoint, out, user_info: DataFrame, day=SALE_DAY,
                         trigger=DRAIN, files_per_trigger=None) -> StreamingQuery:
    known = users_with(clean_profiles(user_info), "gender")
    rows = log_stream(spark, landing, files_per_trigger).where((F.col("time_stamp") == day) & (F.col("action_type") == 2))
    counts = rows.select("user_id").join(known, "user_id").groupBy("gender").agg(F.count(F.lit(1)).alias("count"))
    return _launch(counts, versioned_writer(f"{out}/counts", *PURCHASE_COUNTS), checkpoint, "update", trigger)


def purchase_share_state(spark, out) -> DataFrame:
    counts = latest(spark, f"{out}/counts", *PURCHASE_COUNTS)
    return counts.withColumn("ratio", F.col("count") / F.sum("count").over(_whole()))


def _whole():
    # two genders at most: a whole-table window over the counts is bounded
    return Window.partitionBy()


# -- sessions of consecutive active days -----------------------------------

def start_day_sessions(spark, landing, checkpoint, out, trigger=DRAIN, files_per_trigger=None) -> StreamingQuery:
    """Running row counts per user and active day; sessions are read from them."""
    rows = log_stream(spark, landing, files_per_trigger).withColumn("day", day_date("time_stamp")).where(F.col("day").isNotNull())
    counts = rows.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("rows"))
    return _launch(counts, versioned_writer(f"{out}/days", *ACTIVE_DAYS), checkpoint, "update", trigger)


def day_sessions_state(spark, out) -> DataFrame:
    """Sessions as the log stands: a run of days closes only where no active day follows it.

    Late rows are never dropped, so a later row for the day after a run's
    end extends (or joins) that run the next time the state is read.
    """
    days = latest(spark, f"{out}/days", *ACTIVE_DAYS)
    runs = active_day_runs(days, measure="rows")
    return runs.select("user_id", _mmdd("start").alias("start_day"), _mmdd("end").alias("end_day"), "rows")


def _mmdd(c: str):
    return (F.month(c) * 100 + F.dayofmonth(c)).cast("int")


# -- weekly merchant engagements --------------------------------------------

def start_weekly_engagements(spark, landing, checkpoint, out, trigger=DRAIN, files_per_trigger=None) -> StreamingQuery:
    rows = log_stream(spark, landing, files_per_trigger).where(
        F.col("action_type").isin(1, 2, 3) & F.col("seller_id").isNotNull() & F.col("time_stamp").isNotNull())
    counts = (rows.withColumn("window_start", week_start()).where(F.col("window_start").isNotNull())
              .groupBy("seller_id", "window_start").agg(F.count(F.lit(1)).alias("engagements")))
    return _launch(counts, versioned_writer(f"{out}/counts", *WEEK_COUNTS), checkpoint, "update", trigger)


def weekly_engagements_state(spark, out) -> DataFrame:
    return latest(spark, f"{out}/counts", *WEEK_COUNTS)


# -- continuous ingest of raw lines -----------------------------------------

def start_line_ingest(spark, landing, checkpoint, out, trigger=DRAIN, files_per_trigger=None) -> StreamingQuery:
    """Parse arriving lines; append accepted rows to a table and rejects to a quarantine."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_log_lines(batch).persist()
        accepted_rows(parsed).write.mode("overwrite").parquet(f"{out}/accepted/batch_id={batch_id}")
        rejected_lines(parsed).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        parsed.unpersist()
    return (line_stream(spark, landing, files_per_trigger).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def ingested_rows(spark, out) -> DataFrame:
    return appended(spark, f"{out}/accepted", ", ".join(
        ["source_file string", "line_no long", "user_id long", "item_id long", "cat_id long", "seller_id long",
         "brand_id long", "time_stamp int", "action_type int"])).select(*ACCEPTED_COLUMNS)


def quarantined_lines(spark, out) -> DataFrame:
    return appended(spark, f"{out}/quarantine",
                    "source_file string, line_no long, line string, reason string").select(*REJECT_COLUMNS)
