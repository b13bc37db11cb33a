"""Approximate nearest neighbours by cosine, with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then placed in a leaf.
A query descends to the most promising leaf first and keeps the branches not
taken in a priority queue, so that further leaves follow in order of promise.
How many leaves to visit is calibrated: sampled queries are compared with the
exact answer, and visits widen until the wanted recall is reached.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import store

#: Vectors that the tree is fitted on, and queries that calibrate it, at most.
SAMPLE, CALIBRATION = 20_000, 200
BRANCHES, LEAF_ROWS = 8, 100
#: Numbers in the vectors of a shelf, about, and queries compared with a leaf at once.
SHELF, AT_ONCE = 1 << 20, 256


@dataclass
class Tree:
    """Centres of each inner node's children; a child is another node, or a leaf if negative."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0

    def grow(self, rows: np.ndarray, seed: np.random.Generator) -> int:
        """Add a node over ``rows`` and return its number, or that of a leaf."""
        centres = rows[:0]
        if len(rows) > LEAF_ROWS:
            centres = np.unique(rows[seed.choice(len(rows), BRANCHES, replace=False)], axis=0)
            for _ in range(8):
                nearest = (rows @ centres.T).argmax(1)
                centres = np.array([rows[nearest == i].sum(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
                centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-30)
            nearest = (rows @ centres.T).argmax(1)
        if len(centres) < 2 or np.bincount(nearest).max() == len(rows):
            self.leaves += 1
            return -self.leaves
        node = len(self.centres)
        self.centres.append(centres)
        self.children.append([])
        for i in range(len(centres)):
            self.children[node].append(self.grow(rows[nearest == i], seed))
        return node

    def visit(self, row: np.ndarray, leaves: int) -> list[int]:
        """The ``leaves`` most promising leaves for a vector, best first."""
        if not self.centres:
            return [-1]
        queue, out = [(-1.0, 0)], []
        while queue and len(out) < leaves:
            _, node = heapq.heappop(queue)
            while node >= 0:
                near = self.centres[node] @ row
                order = np.argsort(-near)
                for i in order[1:]:
                    heapq.heappush(queue, (-float(near[i]), self.children[node][i]))
                node = self.children[node][order[0]]
            out.append(node)
        return out


def _unit(batch: pd.Series) -> np.ndarray:
    rows = np.array(batch.tolist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_tree(sample: np.ndarray, neighbours: int, recall: float) -> tuple[Tree, int]:
    """A tree over unit vectors, and the number of leaves to visit for the wanted recall."""
    tree = Tree()
    if len(sample):
        tree.grow(sample, np.random.default_rng(0))
    if tree.leaves < 2:
        return tree, 1
    leaf = np.array([tree.visit(row, 1)[0] for row in sample])
    ranks = []
    for i in range(min(CALIBRATION, len(sample))):
        near = sample @ sample[i]
        near[i] = -np.inf
        place = {x: n for n, x in enumerate(tree.visit(sample[i], tree.leaves))}
        ranks += [place[x] for x in leaf[np.argsort(-near)[:neighbours]]]
    return tree, int(np.quantile(ranks, recall, method="higher")) + 1


def nearest_neighbours(vectors: DataFrame, is_query, neighbours: int = 5, recall: float = 0.98, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``neighbours`` nearest other rows of each row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), the id of the neighbour and ``score``,
    the cosine of the original vectors in double precision; equal scores rank by id.

    Rows take no part if their id or vector is null, if the vector is all zeros or
    has another length than most, or if a component is null or not finite.  Equal vectors
    are compared once: a query needs at most ``neighbours + 1`` ids of each, so
    a vector that many rows share costs no more than any other.
    """
    norm = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("asks"))
            .where("id IS NOT NULL AND v IS NOT NULL AND NOT exists(v, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))").where(norm > 0))
    usual = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    key = rows.schema["id"].dataType.simpleString()
    rows = store(rows.where(F.size("v") == (usual["size"] if usual else 0)).withColumn("same", F.xxhash64("v")), "vectors")
    ranked = rows.selectExpr("*", "row_number() OVER (PARTITION BY same, v ORDER BY id) AS nth").where(F.col("nth") <= neighbours + 1)
    distinct = store(ranked.groupBy("same", "v").agg(F.array_sort(F.collect_list("id")).alias("ids")), "distinct")

    count = distinct.count()
    share = min(1.0, SAMPLE / max(1, count))
    drawn = distinct.where(F.pmod("same", F.lit(1_000_000)) < int(share * 1_000_000)).select("v").limit(SAMPLE * 2).toPandas()
    tree, leaves = fit_tree(_unit(drawn["v"]) if len(drawn) else np.empty((0, 0)), neighbours, recall)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=[tree.visit(row, 1)[0] for row in _unit(batch["v"])])

    placed = store(distinct.select("v", "ids").mapInPandas(place, f"v array<double>, ids array<{key}>, leaf int"), "leaves")
    # Neighbouring leaves share a shelf and large ones take several.  A query goes once to each shelf that it visits, not once a leaf.
    # The driver gets one row for each leaf of the tree, whatever the number of vectors.
    sizes = sorted(placed.groupBy("leaf").count().collect())
    ends, room = np.cumsum([n for _, n in sizes]), max(1, SHELF // (usual["size"] if usual else 1))
    shelves = {leaf: (int(end - n) // room, int(end - 1) // room + 1) for (leaf, n), end in zip(sizes, ends)}
    spans = rows.sparkSession.createDataFrame([(leaf, *span) for leaf, span in shelves.items()], "leaf int, low int, high int")
    held = placed.join(F.broadcast(spans), "leaf").selectExpr("int(low + pmod(xxhash64(ids), high - low)) AS shelf", "leaf", "v", "ids")

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), AT_ONCE):
                part, sent = batch.iloc[at : at + AT_ONCE], []
                for n, row in enumerate(_unit(part["v"])):
                    visits = {}
                    for leaf in tree.visit(row, leaves):
                        for shelf in range(*shelves.get(leaf, (0, 0))):
                            visits.setdefault(shelf, []).append(leaf)
                    sent += [(n, shelf, found) for shelf, found in visits.items()]
                yield part.iloc[[n for n, _, _ in sent]].assign(shelf=[s for _, s, _ in sent], leaves=[found for _, _, found in sent])

    asked = (rows.where("asks").groupBy("same", "v").agg(F.min("id").alias("first")).select("v", "first")
             .mapInPandas(send, f"v array<double>, first {key}, shelf int, leaves array<int>"))

    def compare(asking: pd.DataFrame, here: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(here):
            return pd.DataFrame([], columns=["first", "id", "score"])
        there, query = (np.array(x["v"].tolist()) for x in (here, asking))
        units, asked_units = _unit(here["v"]), _unit(asking["v"])
        who = np.repeat(np.arange(len(asking)), asking["leaves"].map(len))
        visitors = pd.Series(who).groupby(np.concatenate(asking["leaves"].tolist())).indices
        # The query's own vector may be among them, so one more is kept.  Scores may tie, and a product of matrices can round equal ones differently.
        best, found, close = np.full((len(asking), neighbours + 1), -np.inf), [np.empty((3, 0))], 1e-12
        for leaf, rows_here in here.groupby("leaf").indices.items():
            asks = who[visitors.get(leaf, [])]
            for at in range(0, len(asks), AT_ONCE):
                some = asks[at : at + AT_ONCE]
                scores = asked_units[some] @ units[rows_here].T
                best[some] = np.partition(np.hstack([best[some], scores]), -neighbours - 1, axis=1)[:, -neighbours - 1 :]
                i, j = np.nonzero(scores >= best[some, :1] - close)
                found.append(np.array([some[i], rows_here[j], scores[i, j]]))
        i, j, scores = np.hstack(found)
        i, j = (x[scores >= best[i.astype(int), 0] - close].astype(int) for x in (i, j))
        exact = (query[i] * there[j]).sum(1) / (np.linalg.norm(query[i], axis=1) * np.linalg.norm(there[j], axis=1))
        return pd.DataFrame({"first": asking["first"].to_numpy()[i], "id": here["ids"].to_numpy()[j], "score": exact}).explode("id")

    near = (asked.groupBy("shelf").cogroup(held.groupBy("shelf")).applyInPandas(compare, f"first {key}, id {key}, score double")
            .selectExpr("*", "row_number() OVER (PARTITION BY first ORDER BY score DESC, id) AS nth").where(F.col("nth") <= neighbours + 1))
    # Every query with this vector has these neighbours, but for itself.
    asking = rows.where("asks").select("id", "same", "v")
    firsts = asking.groupBy("same", "v").agg(F.min("id").alias("first"))
    by_query = asking.join(firsts, ["same", "v"]).select(F.col("id").alias("query_id"), "first").join(near.drop("nth"), "first").where("id <> query_id")
    return (by_query.selectExpr("query_id", "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS rank", "id", "score")
            .where(F.col("rank") <= neighbours).withColumnRenamed("id", id_col))
