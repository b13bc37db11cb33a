"""An idempotent keyed output table for streaming updates.

Each micro-batch's updated rows are stored as one delivery under the batch's number, so a
batch that is replayed after a failure or restart adds nothing (exactly-once on top of the
checkpoint's offsets and state; a table belongs to one checkpoint).  The current state is the
latest version of each key.  As batches gather, they are merged down to that, so reading the
state takes time by the number of keys, not of batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import scratch
from cartwheel.sources import deliveries


def newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The version of each key from its latest batch."""
    values = F.struct(*(c for c in rows.columns if c not in keys))
    return rows.groupBy(*keys).agg(F.max_by(values, F.col("batch_id")).alias("_v")).select(*keys, "_v.*")


def versioned_writer(path: str, keys: list[str], schema: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch once and merges those that have gathered."""
    def write(batch: DataFrame, batch_id: int) -> None:
        deliveries.add(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), path, str(batch_id))
        deliveries.compact(batch.sparkSession, path, f"{schema}, batch_id long", lambda rows: newest(rows, keys))
    return write


def latest(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The newest version of every key in a versioned table."""
    return newest(deliveries.stored(spark, path, f"{schema}, batch_id long"), keys).drop("batch_id")


def appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of an append-only versioned table (each batch written once)."""
    return scratch.read_if_written(spark, path, schema).drop("batch_id")
