"""Buyer segments: settled, close to the best of many runs, and equal for equal buyers."""

from __future__ import annotations

import numpy as np

from cartwheel.plans import segments
from cartwheel.plans.activity import user_features
from tests.conftest import sf_dir


def settled_cost(x: np.ndarray, k: int, seed: int) -> float:
    """The sum of squared distances of plain k-means from a random start."""
    draw = np.random.default_rng(seed)
    centres = x[draw.choice(len(x), k, replace=False)]
    for _ in range(300):
        near = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
        moved = np.array([x[near == j].mean(0) if (near == j).any() else centres[j] for j in range(k)])
        if np.allclose(moved, centres):
            break
        centres = moved
    return ((x - centres[near]) ** 2).sum()


def test_segments_are_near_the_best(spark):
    path = sf_dir("sf0.01")
    buyers = user_features(spark, path).where("purchases > 0").toPandas().set_index("user_id")
    found = segments.buyer_segments(spark, path).toPandas().set_index("user_id")["segment"]
    assert sorted(found.index) == sorted(buyers.index) and found.index.is_unique
    x = np.log1p(buyers[segments.COUNTS].to_numpy(float))
    x = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)
    of = found.loc[buyers.index].to_numpy()
    centres = np.array([x[of == s].mean(0) for s in range(1, 6)])
    distance = ((x[:, None] - centres) ** 2).sum(2)
    assert (distance.argmin(1) + 1 == of).mean() >= 0.99
    assert distance[np.arange(len(x)), of - 1].sum() <= 1.1 * min(settled_cost(x, 5, seed) for seed in range(20))
    sizes = found.value_counts()
    assert [sizes[s] for s in range(1, 6)] == sorted(sizes, reverse=True)
    assert (buyers.assign(s=found).groupby(segments.COUNTS)["s"].nunique() == 1).all()


def test_few_different_buyers(spark):
    schema = "user_id long, " + ", ".join(f"{c} long" for c in segments.COUNTS)
    rows = [(i, *[i % 3] * 10) for i in range(8)]
    got = dict(segments.segmented(spark.createDataFrame(rows, schema)).collect())
    assert len(got) == 8 and all(got[i] == got[i % 3] for i in range(8)) and sorted(set(got.values())) == [1, 2, 3] and got[2] == 3
    assert segments.segmented(spark.createDataFrame(rows[:1], schema)).collect() == [(0, 1)]
    assert segments.segmented(spark.createDataFrame([], schema)).count() == 0
