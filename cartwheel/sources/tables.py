"""Load the activity-log tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` path (file or folder) under a folder that
the caller names.  The declared schema is applied on read, so nothing is
inferred and column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    A missing table raises Spark's path-not-found error: a missing input is
    never read as an empty one.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def user_log(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "user_log")


def user_info(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "user_info")


def train_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "train_pairs")


def test_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "test_pairs")


def skip_users(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "skip_users")


def item_prices(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "item_prices")


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "log_lines")
