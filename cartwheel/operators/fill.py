"""Forward fill across a whole table in a stated order, without one-task windows.

A plain ``last(c, ignorenulls) OVER (ORDER BY key)`` has no partition and
runs in a single task.  Instead the table is cut into contiguous ranges of the
order key (a range shuffle) and stored, each range is filled on its own, and a small
per-range summary (one row per range) carries the last non-null value of every
earlier range into the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import scratch


def forward_fill(df: DataFrame, columns: list[str], order_by: str, buckets: int | None = None) -> DataFrame:
    """Replace each null in ``columns`` with the nearest earlier non-null value of that column.

    ``order_by`` must be unique.  Leading nulls stay null.  ``buckets`` is the
    number of contiguous ranges (default: the session's shuffle partitions);
    the result does not depend on it.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored with its range: a second run of the range shuffle could draw other boundaries.
    path = scratch.fresh_dir(spark, "forward_fill")
    df.repartitionByRange(n, F.col(order_by)).withColumn("_bucket", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    in_range = Window.partitionBy("_bucket").orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
    filled = ranged.withColumns({f"_in_{c}": F.last(c, ignorenulls=True).over(in_range) for c in columns})
    # one row per range: its last non-null value of each column
    summary = ranged.groupBy("_bucket").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order_by))).alias(f"_last_{c}") for c in columns])
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("_bucket", *[F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_carry_{c}")
                                        for c in columns])
    # the carry table has one row per range (at most ``n``), so broadcasting it is bounded
    joined = filled.join(F.broadcast(carry), "_bucket", "left")
    out = joined.withColumns({c: F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")) for c in columns})
    return out.select(*df.columns)
