"""Column expressions over the log's codes.

All are native Spark expressions (whole-stage code generation), except
``double_text``, a vectorised helper applied to a handful of report rows.
"""

from __future__ import annotations

import math
import sys
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.schemas import AGE_BANDS, GENDERS, SEASON_START, SEASON_YEAR
from pyspark import cloudpickle

# Python workers need not have this package installed: its functions travel with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def known_age(c: str | Column = "age_range") -> Column:
    """The age code when it names a band (1 to 8), else null."""
    c = col_of(c)
    return F.when(c.isin(*AGE_BANDS), c)


def known_gender(c: str | Column = "gender") -> Column:
    """The gender code when it is known (0 or 1), else null."""
    c = col_of(c)
    return F.when(c.isin(*GENDERS), c)


def cast_codes(df: DataFrame, columns: list[str], to: str = "int") -> DataFrame:
    """Cast text codes to whole numbers; ``'3.0'`` reads as 3, junk as null.

    Uses ``try_cast`` so a bad value never fails the job under ANSI mode; a
    value with a fraction (``'2.5'``) is not a code and becomes null.
    """
    out = {}
    for c in columns:
        as_double = F.expr(f"try_cast(trim(`{c}`) AS DOUBLE)")
        whole = as_double.isNotNull() & ~F.isnan(as_double) & (as_double == F.floor(as_double))
        out[c] = F.when(whole, F.expr(f"try_cast(try_cast(trim(`{c}`) AS DOUBLE) AS {to})"))
    return df.withColumns(out)


def day_date(ts: str | Column = "time_stamp", year: int = SEASON_YEAR) -> Column:
    """A ``mmdd`` day code as a date of ``year``; null when it names no date."""
    ts = col_of(ts)
    text = F.concat(F.lit(str(year)), F.lpad(ts.cast("string"), 4, "0"))
    return F.when(ts.between(101, 1231), F.try_to_date(text, "yyyyMMdd"))


def week_start(day: str = "time_stamp", first: int = SEASON_START, year: int = SEASON_YEAR):
    """Start date of the fixed seven-day window holding a day code."""
    origin = F.lit(date(year, first // 100, first % 100))
    return F.date_add(origin, (F.floor(F.datediff(day_date(day, year), origin) / 7) * 7).cast("int"))


def utc_date(ts: str | Column = "received_at") -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = col_of(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def format_tuple(df: DataFrame, key: str, value: str) -> Column:
    """Render two columns of ``df`` as ``(key,value)`` with no spaces; doubles in shortest round-trip form."""
    text = lambda c: double_text(c) if isinstance(df.schema[c].dataType, T.DoubleType) else F.col(c).cast("string")
    return F.concat(F.lit("("), text(key), F.lit(","), text(value), F.lit(")"))


def java_double_text(x: float | None) -> str | None:
    """Shortest decimal that reads back to ``x``, written the way the JVM writes doubles.

    Plain notation from 0.001 up to (not including) 10 million, otherwise a
    mantissa with ``E`` and an exponent: ``5.504076584129301E-5``, ``1.0E7``.
    """
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None if x is None else "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    digits, exp = _shortest_digits(abs(x))
    # value = 0.d1d2d3... * 10**exp
    if 1e-3 <= abs(x) < 1e7:
        if exp <= 0:
            text = "0." + "0" * (-exp) + digits
        elif exp >= len(digits):
            text = digits + "0" * (exp - len(digits)) + ".0"
        else:
            text = digits[:exp] + "." + digits[exp:]
        return sign + text
    mantissa = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{mantissa}E{exp - 1}"


def _shortest_digits(x: float) -> tuple[str, int]:
    """Significant digits of ``repr(x)`` and the exponent with the point before them."""
    r = repr(x)
    mant, _, e = r.partition("e")
    exp = int(e) if e else 0
    whole, _, frac = mant.partition(".")
    digits = (whole + frac).lstrip("0")
    lead_zeros = len(whole + frac) - len((whole + frac).lstrip("0"))
    point = len(whole) + exp - lead_zeros
    digits = digits.rstrip("0") or "0"
    return digits, point


@F.pandas_udf(T.StringType())
def double_text(values: pd.Series) -> pd.Series:
    """Vectorised ``java_double_text`` for report rendering."""
    return values.map(lambda v: None if pd.isna(v) else java_double_text(float(v)))
