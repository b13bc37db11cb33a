"""Returning buyers: cohorts, expected returns by merchant and the gain of targeting."""

from __future__ import annotations

import pytest

from cartwheel.plans import loyalty, model
from tests.conftest import assert_same, duck, rows_of, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cohorts_match_sql(spark, folder):
    path = sf_dir(folder)
    assert_same(loyalty.merchant_repeat_purchase_cohorts(spark, path), duck(path), loyalty.MERCHANT_REPEAT_PURCHASE_COHORTS_SQL)


def test_returning_customers(spark):
    scores = spark.createDataFrame([(1, 7, 0.2), (1, 7, 0.4), (2, 7, 0.5), (1, 8, 0.9), (3, 9, 0.9)],
                                   "user_id long, merchant_id long, probability double")
    assert rows_of(model.returning_customers(scores).select("rank", "merchant_id", "customers", "mean_probability", "stddev_probability")) == [
        (1, 8, 1, 0.9, 0.0), (2, 9, 1, 0.9, 0.0), (3, 7, 2, 0.4, 0.1)]


def test_targeting_gain_cuts_even_groups(spark):
    scored = spark.range(23).selectExpr("id AS row_id", "CAST(id < 4 OR id = 22 AS INT) AS label", "1 - id / 23 AS p1")
    got = model.targeting_gain(scored).orderBy("tenth").collect()
    assert [r["pairs"] for r in got] == [3, 3, 3] + [2] * 7
    assert [r["repeat_buyers"] for r in got] == [3, 1, 0, 0, 0, 0, 0, 0, 0, 1]
    assert got[1]["reached"] == 0.8 and got[-1]["reached"] == 1
    assert [r["pairs"] for r in model.targeting_gain(scored.limit(3)).orderBy("tenth").collect()] == [1, 1, 1]
    assert model.targeting_gain(scored.where("label = 0")).first()["reached"] is None
