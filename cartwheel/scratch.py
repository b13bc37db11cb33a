"""Shared working folders for outputs, checkpoints and saved models.

On a cluster the session names a shared folder in ``spark.checkpoint.dir``;
every job that writes intermediate or report output puts it under that
folder, never on a machine-local path.  Only a session that names no such
folder (a local session in tests) gets a fresh temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if the session has none."""
    sc = _context(spark)
    current = sc.getCheckpointDir() if sc is not None else None
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc is not None and not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if sc is None or not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="cartwheel-")
    if sc is not None:
        sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def read_if_written(spark: SparkSession, path: str, schema: str, declared: bool = False, base: str | None = None) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing was ever written there; other errors raise.

    ``declared`` reads it with ``schema`` instead of the files' own; ``base`` is the folder
    from which on folder names are columns.
    """
    reader = spark.read.schema(schema) if declared else spark.read
    try:
        return (reader.option("basePath", base) if base else reader).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder, named by ``parts``."""
    return "/".join([shared_dir(spark), "cartwheel", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the shared folder."""
    return work_dir(spark, *parts, uuid.uuid4().hex)
