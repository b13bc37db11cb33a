"""Counting steps: grouped counts and shares of a total."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per key (partial aggregation happens before the shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def share_of_total(counts: DataFrame, column: str = "count", name: str = "ratio",
                   within: list[str] | None = None) -> DataFrame:
    """Each group's ``column`` over the total of the kept groups.

    Meant for already-aggregated rows whose number per ``within`` partition is
    bounded (genders, age bands, days); the total is a window over them.
    """
    w = Window.partitionBy(*(within or []))
    return counts.withColumn(name, F.col(column) / F.sum(column).over(w))


def share_within(counts: DataFrame, group: list[str], column: str = "count", name: str = "ratio") -> DataFrame:
    """Each row's ``column`` over its group's total, via a grouped total and a join.

    Used when a group may hold many rows (all categories of a gender): the
    totals are one row per group, so no task has to hold a whole group.
    """
    totals = counts.groupBy(*group).agg(F.sum(column).alias("_total"))
    return (counts.join(totals, group, "inner")
            .withColumn(name, F.col(column) / F.col("_total")).drop("_total"))
