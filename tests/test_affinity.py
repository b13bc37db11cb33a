"""Merchants with common buyers, against SQL and for buyers of very many merchants."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from cartwheel.operators.overlap import shared_members
from cartwheel.plans import affinity
from tests.conftest import assert_same, duck, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_merchants_match_sql(spark, folder):
    path = sf_dir(folder)
    assert_same(affinity.similar_merchants_by_shared_buyers(spark, path), duck(path), affinity.SIMILAR_MERCHANTS_BY_SHARED_BUYERS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggestions_match_sql(spark, folder):
    path = sf_dir(folder)
    assert_same(affinity.merchant_suggestions_for_buyers(spark, path), duck(path), affinity.MERCHANT_SUGGESTIONS_FOR_BUYERS_SQL)


def test_busy_members_are_split(spark):
    sets = {1: range(60), 2: range(50, 75), 3: [7], 4: [7, 74], 5: range(0, 75, 5)}
    want = Counter(pair for groups in sets.values() for pair in combinations(groups, 2))
    df = spark.createDataFrame([(m, g) for m, groups in sets.items() for g in groups], "m long, g long")
    for part in (7, 1000):
        assert {(r.a, r.b): r.shared for r in shared_members(df, "m", "g", part).collect()} == want
    assert shared_members(df.where("false"), "m", "g").count() == 0
