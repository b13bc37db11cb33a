"""Tables that grow by numbered batches, each stored exactly once.

A batch is written to a folder of its own, ``rows/delivery=<name>``, and counts only once
a line in ``commits`` names it.  So a batch that is delivered again is skipped, and what a
stopped job left half written is never read.  ``compact`` merges deliveries into larger
ones; the line that names the new one also retires the old ones, so readers see either
all of the old or the new.  A row is merged again only when enough deliveries of its size
have gathered, not with every batch.

One job writes to a table at a time.  Retired and half-written folders stay until the
store's own retention removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartwheel import scratch

COMMITS = "batch string, delivery string, level int, retired array<string>"
#: Deliveries of one level that are merged into one of the next.
GATHERED = 8


def commits(spark: SparkSession, path: str) -> list[Row]:
    return scratch.read_if_written(spark, f"{path}/commits", COMMITS).collect()


def batches(spark: SparkSession, path: str) -> set[str]:
    """The batches stored so far."""
    return {c.batch for c in commits(spark, path) if c.batch is not None}


def record(spark: SparkSession, path: str, named: Iterable[tuple[str | None, str]], level: int = 0, retired: Iterable[str] = ()) -> None:
    """Make deliveries count, all at once: one file holds their lines."""
    lines = F.array(*(F.struct(F.lit(b).cast("string").alias("batch"), F.lit(d).alias("delivery")) for b, d in named))
    old = F.array(*map(F.lit, retired)).cast("array<string>")
    spark.range(1).coalesce(1).select(F.inline(lines)).select("batch", "delivery", F.lit(level).alias("level"), old.alias("retired")).write.mode("append").parquet(f"{path}/commits")


def add(rows: DataFrame, path: str, batch: str) -> bool:
    """Store the rows of one batch; False, and nothing changes, if it is stored already."""
    spark = rows.sparkSession
    if batch in batches(spark, path):
        return False
    delivery = uuid.uuid4().hex
    rows.write.parquet(f"{path}/rows/delivery={delivery}")
    record(spark, path, [(batch, delivery)])
    return True


def add_all(rows: DataFrame, path: str, names: list[str], batch_col: str = "batch") -> None:
    """Store several batches, none of them empty or stored yet, by one job; each gets its own folder and line."""
    run = uuid.uuid4().hex
    named = rows.withColumn("delivery", F.concat(F.col(batch_col), F.lit(f"-{run}"))).drop(batch_col)
    named.hint("rebalance", "delivery").write.mode("append").partitionBy("delivery").parquet(f"{path}/rows")
    record(rows.sparkSession, path, [(n, f"{n}-{run}") for n in names])


def _live(spark: SparkSession, path: str) -> dict[str, int]:
    found = commits(spark, path)
    retired = {d for c in found for d in c.retired}
    return {c.delivery: c.level for c in found if c.delivery not in retired}


def _read(spark: SparkSession, path: str, names: Iterable[str], schema: str) -> DataFrame:
    folders = [f"{path}/rows/delivery={n}" for n in names]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all deliveries that count."""
    return _read(spark, path, _live(spark, path), schema)


def compact(spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame], gathered: int = GATHERED) -> None:
    """Where ``gathered`` deliveries of a level have come together, store ``merge`` of their rows as one of the next level."""
    level = 0
    while live := _live(spark, path):
        old = [name for name, of in live.items() if of == level]
        if len(old) >= gathered:
            delivery = uuid.uuid4().hex
            merge(_read(spark, path, old, schema)).write.parquet(f"{path}/rows/delivery={delivery}")
            record(spark, path, [(None, delivery)], level + 1, old)
        elif level >= max(live.values()):
            return
        level += 1
