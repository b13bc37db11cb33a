"""Approximate reports checked against exact answers within their stated bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.plans import approx as ap
from cartwheel.plans import activity as ac
from cartwheel.plans import buyers as by
from cartwheel.plans import sale_day as sd
from tests.conftest import duck, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, folder):
    path = sf_dir(folder)
    exact = {r["age_range"]: r["num"] for r in by.buyer_share_by_age(spark, path).collect()}
    est = {r["age_range"]: r["num"] for r in ap.approx_distinct_buyers_by_age(spark, path).collect()}
    assert exact.keys() == est.keys()
    for k in exact:
        assert abs(est[k] - exact[k]) <= 0.05 * exact[k]
    users = {r[0]: r[1] for r in duck(path).execute(
        "SELECT seller_id, count(DISTINCT user_id) FROM user_log WHERE seller_id IS NOT NULL GROUP BY 1").fetchall()}
    got = {r["seller_id"]: r["users"] for r in ap.approx_distinct_users_per_merchant(spark, path).collect()}
    assert got.keys() == users.keys()
    for k in users:
        assert got[k] >= 1 and abs(got[k] - users[k]) <= 0.05 * users[k]


def test_quantiles_within_rank_error(spark):
    path = sf_dir("sf0.01")
    totals = sorted(r[0] for r in ac.user_merchant_activity(spark, path).select("total_logs").collect())
    n = len(totals)
    for r in ap.approx_pair_activity_quantiles(spark, path).collect():
        v, q = r["total_logs"], r["q"]
        lo = np.searchsorted(totals, v, side="left")
        hi = np.searchsorted(totals, v, side="right")
        assert v in totals
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_error_bound_on_skewed_keys(spark):
    rng = np.random.default_rng(3)
    keys = np.concatenate([np.full(30000, 7), rng.zipf(1.3, 60000) % 5000]).astype("int64")
    rng.shuffle(keys)
    df = spark.createDataFrame([(int(k),) for k in keys], "item_id long").repartition(6)
    est = {r["item_id"]: r["count"] for r in ap.frequent_keys(df, "item_id", k=50, tracked=100).collect()}
    values, counts = np.unique(keys, return_counts=True)
    exact = dict(zip(values.tolist(), counts.tolist()))
    bound = len(keys) * 3.5 / 100
    for k, c in est.items():
        assert abs(c - exact[k]) <= bound
    for k, c in exact.items():
        if c > bound:
            assert k in est


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_items_meets_its_guarantee(spark, folder):
    path = sf_dir(folder)
    con = duck(path)
    exact = dict(con.execute("SELECT item_id, count(*) FROM user_log WHERE time_stamp = 1111 "
                             "AND action_type IN (1, 2, 3) AND item_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(exact.values())
    got = {r["item_id"]: r["count"] for r in ap.approx_top_items_sale_day(spark, path).collect()}
    assert len(got) <= 100
    for k, c in got.items():
        assert abs(c - exact[k]) <= 0.001 * n
    c100 = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    for k, c in exact.items():
        if c > c100 + 0.002 * n:
            assert k in got
