"""Row filters over the activity log and profiles.

A null fails every test (SQL three-valued logic), so rows with a null day or
action code never pass a day or action filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.schemas import ENGAGEMENT_CODES, PURCHASE


def on_day(log: DataFrame, day: int) -> DataFrame:
    """Rows of one day code."""
    return log.where(F.col("time_stamp") == day)


def engagements(log: DataFrame) -> DataFrame:
    """Non-click actions: add to cart, purchase, favourite."""
    return log.where(F.col("action_type").isin(*ENGAGEMENT_CODES))


def purchases(log: DataFrame) -> DataFrame:
    """Purchase rows."""
    return log.where(F.col("action_type") == PURCHASE)
