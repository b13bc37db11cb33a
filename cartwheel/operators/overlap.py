"""How many members two groups share, for all pairs of groups with a member in common.

A member of n groups links n * (n - 1) / 2 pairs of them.  So that one busy member does
not end up in one task, its groups are dealt to parts, and each pair of parts is a task's
work of bounded size.  Pairs are counted where they arise, before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups of one member in a part, on average at most.
PART = 500


def shared_members(members: DataFrame, member: str, group: str, part: int = PART) -> DataFrame:
    """``a``, ``b`` (a < b) and ``shared``, for all groups that share a member.

    ``members`` holds each pair of member and group once, without nulls.
    """
    parts = F.ceil(F.count(F.lit(1)) / part).alias("parts")
    dealt = members.select(F.col(member).alias("m"), F.col(group).alias("g")).join(members.groupBy(F.col(member).alias("m")).agg(parts), "m")
    own = F.pmod(F.xxhash64("g"), "parts")
    dealt = dealt.select("m", "g", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    cells = dealt.groupBy("m", low.alias("low"), high.alias("high")).agg(
        F.collect_list(F.when(F.col("own") == low, F.col("g"))).alias("first"), F.collect_list(F.when(F.col("own") == high, F.col("g"))).alias("second"))
    pairs = (cells.select((F.col("low") == F.col("high")).alias("same"), F.explode("first").alias("x"), "second")
             .select("same", "x", F.explode("second").alias("y")).where("NOT same OR x < y"))
    return pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count(F.lit(1)).alias("shared"))
