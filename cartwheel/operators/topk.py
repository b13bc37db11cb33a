"""Top-k rankings with deterministic tie-breaking.

Ties on the count are broken by ascending key, so a ranking never depends on
input order or partitioning.  The global form compiles to
``TakeOrderedAndProject`` (each task keeps k rows, one task merges them); the
per-group form uses ``row_number`` with a ``<= k`` filter, which Spark turns
into a partial per-group limit before the shuffle, so a hot group sends at
most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import scratch


def top_k(counts: DataFrame, key: str, value: str = "count", k: int = 100) -> DataFrame:
    """``rank, key, value``: the k highest values, rank from 1."""
    order = [F.col(value).desc(), F.col(key).asc()]
    top = counts.where(F.col(key).isNotNull()).orderBy(*order).limit(k)
    # the ranking window sees at most k rows
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, value)


def top_k_per_group(counts: DataFrame, group: str | list[str], key: str,
                    value: str = "count", k: int = 100) -> DataFrame:
    """``*group, rank, key, value``: the k highest values within each group."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(F.col(value).desc(), F.col(key).asc())
    ranked = counts.where(F.col(key).isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(*groups, F.col("rank").cast("int").alias("rank"), key, value)


def number_rows(df: DataFrame, *order: str | Column, name: str = "position") -> DataFrame:
    """``df`` with ``name``, numbered from 1 without gaps in a total order.

    The sorted ranges are stored, numbered on their own and moved on by the sizes
    of the earlier ones, so no task sees all rows.
    """
    path = scratch.fresh_dir(df.sparkSession, "numbered")
    df.orderBy(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each range
    moved = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    inside = ranged.withColumn("_nth", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    return inside.join(F.broadcast(moved), "_range").select((F.col("_before") + F.col("_nth")).alias(name), *df.columns)


def first_rows(df: DataFrame, n: int, order_by: list) -> DataFrame:
    """The first n rows in a stated order, numbered ``pos`` from 1."""
    top = df.orderBy(*order_by).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order_by)).cast("int").alias("pos"), *df.columns)
