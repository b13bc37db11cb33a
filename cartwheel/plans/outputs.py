"""Where jobs put their outputs, and storing a result so it is computed once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel import scratch
from cartwheel.sources.sinks import write_table


def report_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """``out_dir`` if given, else a new folder for report ``name`` under the shared folder."""
    return out_dir.rstrip("/") if out_dir else scratch.fresh_dir(spark, "reports", name)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the stored table.

    Later writers (text lines, CSV) and the caller read the stored rows, so
    the plan runs once and its lineage is cut.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
