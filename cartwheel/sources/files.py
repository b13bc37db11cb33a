"""Readers for delivered CSV and text files.

The log exports are comma-separated with a header; the exclusion list is one
id per line with no header.  Codes are read as strings and cast once
(``functions.codes.cast_codes``) because exports may write ``3.0`` for 3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.codes import cast_codes
from cartwheel.operators.topk import number_rows


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header line; every column a string unless a schema is given."""
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_numbered(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """``read_csv`` with ``position``, the number of each data line from 1; files follow each other in name order."""
    return in_file_order(read_csv(spark, path, schema))


def in_file_order(rows: DataFrame) -> DataFrame:
    """Rows just read from files with ``position``, numbered from 1 through all files in name order."""
    placed = rows.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                         F.monotonically_increasing_id().alias("_line"))
    return number_rows(placed, "_file", "_block", "_line").select("position", *rows.columns)


def read_export(spark: SparkSession, path: str, table: T.StructType, codes: list[str], without: str | None = None,
                numbered: bool = False) -> DataFrame:
    """A table's CSV export, typed like the table; ``codes`` may be written as ``3.0``.

    ``without`` names a column that the export lacks.
    """
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name in codes else f.dataType) for f in table if f.name != without])
    return cast_codes((read_csv_numbered if numbered else read_csv)(spark, path, schema), codes)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and types inferred from the values (one extra scan)."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in column ``value``."""
    return spark.read.text(path)


def read_tuples(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """``position`` and the two whole numbers of each ``(key,value)`` line, in line order through all files."""
    parts = F.split(F.btrim("value", F.lit("()")), ",")
    return in_file_order(read_lines(spark, path)).select(
        "position", parts[0].cast("bigint").alias(key), parts[1].cast("bigint").alias(value))


def read_key_list(spark: SparkSession, path: str, column: str = "user_id") -> DataFrame:
    """A headerless list of ids, one per line, as a set of distinct non-null ids.

    Blank lines are ignored and ``3.0`` reads as 3; any other line that is not a
    whole number raises, and so does a missing file.
    """
    lines = spark.read.text(path)
    number = F.expr("try_cast(trim(value) AS DECIMAL(38, 10))")
    ids = F.when(number == F.floor(number), number.cast("bigint")).when(
        F.trim(F.regexp_replace("value", r"\s", "")) != "", F.raise_error(F.concat(F.lit("not an id: "), "value")).cast("bigint"))
    return lines.select(ids.alias(column)).where(F.col(column).isNotNull()).distinct()


def drop_header_lines(lines: DataFrame, header: str, column: str = "value") -> DataFrame:
    """Remove every line equal to ``header`` (a header repeated inside a file, not only the first)."""
    return lines.where(F.col(column) != header)
