"""User profiles: one row per user with known codes, and the joins that use them.

The profile export may hold a user twice, with nulls or conflicting codes.  A
user's age band is the single band code (1 to 8) among their rows; gender is
the single known code (0 or 1).  No such code, or two different ones, means
unknown (null).  Cleaning first makes every later join one-to-one, so repeated
profile rows never multiply log rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.codes import known_age, known_gender


def clean_profiles(user_info: DataFrame) -> DataFrame:
    """``user_id, age_range, gender``: one row per distinct non-null user_id."""
    a = known_age("age_range")
    g = known_gender("gender")
    return (user_info.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.when(F.min(a) == F.max(a), F.min(a)).alias("age_range"),
                 F.when(F.min(g) == F.max(g), F.min(g)).alias("gender")))


def users_with(profiles: DataFrame, column: str, codes=None) -> DataFrame:
    """``user_id, <column>`` for users whose code is known (and in ``codes``)."""
    cond = F.col(column).isNotNull()
    if codes is not None:
        cond = cond & F.col(column).isin(*codes)
    return profiles.where(cond).select("user_id", column)


def attach_profiles(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join: every pair keeps its row, profile codes null when unknown."""
    return pairs.join(profiles.select("user_id", "age_range", "gender"), "user_id", "left")


def skip_set(skip_users: DataFrame) -> DataFrame:
    """The exclusion list as distinct non-null ids."""
    return skip_users.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def exclude_users(df: DataFrame, skip_users: DataFrame) -> DataFrame:
    """Rows whose user is not listed; null list entries exclude nobody."""
    return df.join(skip_set(skip_users), "user_id", "left_anti")
