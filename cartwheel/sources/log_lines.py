"""Parse delivered activity-log CSV lines into typed rows, with reasons for rejects.

The rule for one line:

* remove one trailing carriage return;
* a line that is empty after trimming spaces is ``blank``; a line equal, after
  trimming, to the header text is ``header`` (wherever it stands in a file);
* the line must split on commas into exactly seven fields (``field_count``);
* each field is trimmed of spaces and an empty field is null; fields named as
  required, by default ``user_id``, must be present; ids are decimal integers within 64 bits; ``time_stamp`` is
  an integer (``0511`` is 511); ``action_type`` is a number with a whole
  value (``2.0`` is 2); anything else is ``bad_value``.

Parsing uses native expressions only, and its result depends only on the line,
never on how files are split among tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.text import extract_fields, strip_one_cr
from cartwheel.schemas import LOG_FIELDS, LOG_HEADER

# anchored with \z: Java's $ would also match before a trailing line terminator
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ID_FIELDS = ["user_id", "item_id", "cat_id", "seller_id", "brand_id"]
TYPED_FIELDS = [("user_id", "bigint"), ("item_id", "bigint"), ("cat_id", "bigint"), ("seller_id", "bigint"),
                ("brand_id", "bigint"), ("time_stamp", "int"), ("action_type", "int")]


def _integer(v: Column, to: str) -> Column:
    return F.when(v.rlike(INTEGER_TEXT), v.try_cast(to))


def _whole_number(v: Column) -> Column:
    d = v.try_cast("double")
    ok = v.rlike(NUMBER_TEXT) & (d == F.floor(d)) & (F.abs(d) <= F.lit(2147483647.0))
    return F.when(ok, d.cast("int"))


def parse_log_lines(lines: DataFrame, required: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """``lines`` (source_file, line_no, line) plus ``reason`` and the seven typed fields.

    ``reason`` is null for an accepted line; typed fields are null for a
    rejected one.
    """
    text = strip_one_cr(F.col("line"))
    parts = extract_fields(text)
    staged = lines.select("source_file", "line_no", "line", text.alias("_text"), parts.alias("_parts"))
    raw = {name: F.trim(F.get(F.col("_parts"), i)) for i, name in enumerate(LOG_FIELDS)}
    fields = {name: F.when(v != "", v) for name, v in raw.items()}
    typed = {name: _integer(fields[name], "bigint") for name in ID_FIELDS}
    typed["time_stamp"] = _integer(fields["time_stamp"], "int")
    typed["action_type"] = _whole_number(fields["action_type"])
    values_ok = F.lit(True)
    for name in required:
        values_ok = values_ok & fields[name].isNotNull()
    for name, _ in TYPED_FIELDS:
        values_ok = values_ok & (fields[name].isNull() | typed[name].isNotNull())
    trimmed = F.trim(F.col("_text"))
    reason = (F.when(trimmed == "", F.lit("blank"))
              .when(trimmed == LOG_HEADER, F.lit("header"))
              .when(F.size("_parts") != len(LOG_FIELDS), F.lit("field_count"))
              .when(~values_ok, F.lit("bad_value")))
    # Filters on the outcome stay above ``inline``; moved below it, they would parse each line again.
    outcome = F.struct(reason.alias("reason"), *[typed[name].cast(t).alias(name) for name, t in TYPED_FIELDS])
    parsed = staged.select("source_file", "line_no", "line", F.inline(F.array(outcome)))
    accepted = F.col("reason").isNull()
    return parsed.select("source_file", "line_no", "line", "reason",
                         *[F.when(accepted, F.col(name)).alias(name) for name, _ in TYPED_FIELDS])


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """``source_file, line_no`` and the seven typed fields of accepted lines."""
    return parsed.where(F.col("reason").isNull()).select(
        "source_file", "line_no", *[n for n, _ in TYPED_FIELDS])


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """``source_file, line_no, line, reason`` of lines that were not accepted."""
    return parsed.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")
