"""Per-pair activity: the shared aggregate behind the pair features.

Exact distinct counts keep every value of a group until the task ends.  So the
rows are first dealt out by group, into tasks of a bounded number of rows however
large the log or its files are.  Each row then becomes one small fact for each
column counted; equal facts are added up, and the facts of a group are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.schemas import ACTIVITY_FEATURES

PAIR = ["user_id", "seller_id"]
#: Log rows that one task counts values of, on average.
TASK_ROWS = 250_000


def fact(kind: int | Column, value: str, n: Column) -> Column:
    """One value of a log row: what ``kind`` it is, and how many rows it counts for."""
    return F.struct((F.lit(kind) if isinstance(kind, int) else kind).alias("kind"), F.col(value).cast("long").alias("value"), n.cast("long").alias("n"))


def added_facts(log: DataFrame, keys: list[str], facts: list[Column], log_rows: int | None = None, task_rows: int = TASK_ROWS) -> DataFrame:
    """``keys, kind, value, n``: the facts of all rows, equal ones added up; null values stay, so that every group exists.

    ``log_rows`` is the number of rows, or more, if the caller knows it.  All rows of a
    group are in one part, so grouping the result by ``keys`` needs no further shuffle.
    """
    parts = max(1, -(-(log.count() if log_rows is None else log_rows) // task_rows))
    return log.repartition(parts, *keys).select(*keys, F.inline(F.array(*facts))).groupBy(*keys, "kind", "value").agg(F.sum("n").alias("n"))


def pair_activity(log: DataFrame, count: str | None = None, log_rows: int | None = None) -> DataFrame:
    """``user_id, seller_id`` and the eight activity counts of each pair in the log.

    * ``total_logs``: rows with a non-null item_id;
    * ``unique_item_ids``, ``categories``, ``browse_days``: distinct non-null
      item_id, cat_id, time_stamp, null when there are none;
    * ``one_clicks`` ... ``favourite_times``: rows of action 0 to 3 with a
      non-null item_id, all four null when no row of the pair has an action.

    ``count`` names a column that says how many log rows a row stands for (default: one).
    """
    once = F.col(count) if count else F.lit(1)
    with_item = F.when(F.col("item_id").isNotNull(), once).otherwise(0)
    rows = log.dropna(subset=PAIR).select(*PAIR, "item_id", "cat_id", "time_stamp", "action_type", *([count] if count else []))
    item, cat, day, action = range(4)
    facts = added_facts(rows, PAIR, [fact(item, "item_id", with_item), fact(cat, "cat_id", once), fact(day, "time_stamp", once),
                                     fact(action, "action_type", with_item)], log_rows)
    known = lambda kind: (F.col("kind") == kind) & F.col("value").isNotNull()
    distinct = lambda kind: F.nullif(F.count_if(known(kind)), F.lit(0))
    total = lambda wanted: F.coalesce(F.sum(F.when(wanted, F.col("n"))), F.lit(0))
    return facts.groupBy(*PAIR).agg(
        total(known(item)).alias("total_logs"), distinct(item).alias("unique_item_ids"), distinct(cat).alias("categories"), distinct(day).alias("browse_days"),
        *(F.when(F.count_if(known(action)) > 0, total(known(action) & (F.col("value") == code))).alias(name)
          for code, name in enumerate(["one_clicks", "shopping_carts", "purchase_times", "favourite_times"])))


def attach_activity(pairs: DataFrame, activity: DataFrame) -> DataFrame:
    """Left join pairs (``user_id, merchant_id``) with their activity; no log rows gives nulls."""
    act = activity.withColumnRenamed("seller_id", "merchant_id")
    return pairs.join(act.select("user_id", "merchant_id", *ACTIVITY_FEATURES), ["user_id", "merchant_id"], "left")
