"""Sinks: report text lines, ranked single files, CSV and tables.

Every writer replaces earlier output at its path, so rerunning a job gives
the same files rather than adding to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.codes import format_tuple


def write_tuples(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write ``(key,value)`` lines, one part file per partition."""
    df.select(format_tuple(df, key, value).alias("value")).write.mode("overwrite").text(path)


def write_ranked_file(df: DataFrame, path: str, key: str, value: str, order_by: str | Column) -> None:
    """Write ``(key,value)`` lines sorted by ``order_by`` into one file.

    For bounded results only (a top-k report): all rows go to one task.
    """
    (df.select(F.col(order_by) if isinstance(order_by, str) else order_by,
               format_tuple(df, key, value).alias("value"))
       .repartition(1)
       .sortWithinPartitions(order_by if isinstance(order_by, str) else order_by)
       .select("value")
       .write.mode("overwrite").text(path))


def write_lines(df: DataFrame, path: str, line: str = "line", order_by: str = "line_no") -> None:
    """Write a bounded, numbered set of text lines as one file in line order."""
    (df.repartition(1).sortWithinPartitions(order_by)
       .select(F.col(line).alias("value"))
       .write.mode("overwrite").text(path))


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header and no index column; nulls are written as empty fields."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store a DataFrame as a Parquet table, replacing earlier contents."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
