"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

The rows of each group form a tree in a stated order: ``fanout`` neighbours have a
parent, whose digest covers theirs.  The groups' own digests form one more tree,
whose top is the digest of the dataset.  Conditional aggregates spread the children
of each parent over ``fanout`` columns.  All of them concatenated give the parent's
digest, and all but a child's own column are that child's siblings.

Whoever knows the root can check a row with its siblings alone, see ``folded``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import store

SIBLINGS = "array<struct<before:string,after:string>>"
#: Bits of ``monotonically_increasing_id`` that number the rows within a partition.
ROW_BITS = 33


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the concatenated parts."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: str | Column) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts))


def folded(leaf: str | Column, siblings: str | Column) -> Column:
    """The root that follows from a row's digest and its siblings; equal to the root of an unchanged dataset."""
    return F.aggregate(siblings, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, s: digest(s["before"], node, s["after"]))


def _placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """The rows with ``tree``, a number for each group that rises with it, the group's ``size`` and the row's ``place`` from 0.

    No window spans a group: rows are numbered within sorted ranges, and each
    group's count in the ranges before is added.
    """
    keys = [group, *order]
    # Stored, since a second run of the range shuffle could draw other boundaries.
    ranged = store(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()), "ranges")
    ranged = ranged.withColumn("part", F.shiftright("at", ROW_BITS))
    runs = ranged.groupBy("part", F.col(group).alias("of")).agg(F.min("at").alias("first"), F.count("*").alias("held"))
    whole = Window.partitionBy("of")
    runs = runs.select(F.col("part").alias("run"), "of", F.min("first").over(whole).alias("tree"), F.sum("held").over(whole).alias("size"),
                       (F.coalesce(F.sum("held").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("first")).alias("shift"))
    return (ranged.join(runs, (F.col("part") == F.col("run")) & F.col(group).eqNullSafe(F.col("of")))
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "run", "of", "shift"))


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The nodes of all trees level by level, each with its children in ``slot0``, ``slot1`` and so on."""
    levels = [leaves.select("tree", "place", "size", "node")]
    most = leaves.agg(F.max("size")).first()[0] or 0
    slots = [f"slot{i}" for i in range(fanout)]
    while most > 1:
        parents = (levels[-1].where("size > 1").groupBy("tree", F.expr(f"place div {fanout}").alias("place"), F.ceil(F.col("size") / fanout).alias("size"))
                   .agg(*(F.max(F.when(F.col("place") % fanout == i, F.col("node"))).alias(s) for i, s in enumerate(slots))))
        filled = parents.na.fill("", slots)
        levels.append(store(filled.withColumn("node", digest(*slots)), "nodes"))
        most = -(-most // fanout)
    return levels


def _with_siblings(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame | None, fanout: int) -> DataFrame:
    """``leaves`` with ``siblings`` up to the root, and ``subroot``.

    ``tops`` holds the siblings above each tree, by ``tree`` and the ``level`` that it ends at;
    None if nothing is above.
    """
    slots = [f"slot{i}" for i in range(fanout)]
    above = None
    for level in range(len(levels) - 1, -1, -1):
        nodes = levels[level] if level else leaves
        top = nodes.where("size = 1").withColumn("subroot", F.col("node"))
        if tops is None:
            top = top.withColumn("siblings", F.array().cast(SIBLINGS))
        else:
            top = top.join(tops.where(F.col("level") == level).select("tree", "siblings"), "tree")
        if above is not None:
            own = F.col("place") % fanout
            parents = above.select("tree", F.col("place").alias("parent"), "subroot", F.col("siblings").alias("higher"), *(F.col(s).alias(f"_{s}") for s in slots))
            # Every column but the child's own: those before it and those after it.
            side = lambda wanted: F.concat(*(F.when(wanted(i), F.col(f"_{s}")).otherwise("") for i, s in enumerate(slots)))
            pair = F.struct(side(lambda i: own > i).alias("before"), side(lambda i: own < i).alias("after"))
            below = (nodes.where("size > 1").withColumn("parent", F.expr(f"place div {fanout}")).join(parents, ["tree", "parent"])
                     .withColumn("siblings", F.concat(F.array(pair), "higher")).drop("parent", "higher", *(f"_{s}" for s in slots)))
            top = below.unionByName(top)
        above = top
    return above


def merkle_manifest(rows: DataFrame, leaf: str, group: str, order: str, fanout: int = 3) -> DataFrame:
    """All rows with ``subroot``, ``root`` and ``siblings``, the digests that lead from their leaf to the root.

    ``leaf`` names the column with each row's digest.  Rows of a group stand in
    ascending ``order``, nulls first, and equal ones in order of digest; groups stand
    in ascending order, null first, strings by their UTF-8 bytes.  The last node of a
    level may have fewer than ``fanout`` children, and a group of one row is its own
    tree.  ``siblings`` lists, level by level up to the root, the concatenated digests
    ``before`` and ``after`` the own one.  Other columns are kept, whatever their names.
    An empty table gives an empty manifest.
    """
    kept = F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("kept")
    leaves = rows.select(kept, F.col(f"`{group}`").alias("group"), F.col(f"`{order}`").alias("order"), F.col(f"`{leaf}`").alias("node"))
    # The number of the row spreads equal rows over ranges; their order among each other changes no digest.
    leaves = _placed(store(leaves, "leaves").withColumn("row", F.monotonically_increasing_id()), "group", ["order", "node", "row"]).drop("group", "order", "row")
    levels = _levels(leaves, fanout)

    subroots = levels[0].where("size = 1").select("tree", "node", F.lit(0).alias("level"))
    for n, nodes in enumerate(levels[1:], 1):
        subroots = subroots.union(nodes.where("size = 1").select("tree", "node", F.lit(n)))
    groups = _placed(subroots.withColumnRenamed("tree", "below").withColumn("all", F.lit(0)), "all", ["below"]).drop("all")
    over = _levels(groups, fanout)
    root = over[-1].select("node").first()
    tops = _with_siblings(groups, over, None, fanout).select(F.col("below").alias("tree"), "level", "siblings")
    found = _with_siblings(leaves, levels, tops, fanout)
    return found.select("kept.*", "subroot", F.lit(root[0] if root else None).cast("string").alias("root"), "siblings")


def proof_text(siblings: str | Column) -> Column:
    """All sibling digests from the leaf's level up to the root, from left to right, as one string."""
    return F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), "")
