"""Text expressions for raw delivered lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate records in raw lines: space, tab, line feed,
# carriage return and form feed (nothing else, non-ASCII included).
WHITESPACE_RUN = "[ \\t\\n\\r\\f]+"


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_records(line: Column) -> Column:
    """Non-empty whitespace-separated tokens of a line, in order, as an array."""
    return F.filter(F.split(line, WHITESPACE_RUN, -1), lambda t: t != "")


def extract_fields(line: Column, sep: str = ",") -> Column:
    """All fields of a delimited line, empty ones kept (no quoting rules)."""
    return F.split(line, sep, -1)
