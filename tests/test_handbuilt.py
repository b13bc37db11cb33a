"""Hand-sized tables with duplicates, ties, a leading-zero day, unknown codes,
a user with no profile, a pair with no activity, an all-null category and
leading nulls; every expected value is worked out by hand."""

from __future__ import annotations

import pytest

from cartwheel.functions.codes import cast_codes
from cartwheel.operators.profiles import clean_profiles
from cartwheel.plans import features as fe
from cartwheel.plans import sale_day as sd

LOG = [  # user, item, cat, seller, brand, day text, action
    (1, 10, 5, 100, 7, "1111", "2"), (1, 10, 5, 100, 7, "1111", "2"), (1, 11, 6, 100, None, "1111", "0"),
    (1, 10, 5, 100, 7, "0511", "1"), (2, 11, 6, 100, None, "1111", "3"), (2, 20, 5, 200, 8, "1111", "2"),
    (3, 20, 5, 200, 8, "1111", "2"), (4, 21, None, 200, 8, "1111", "1"), (5, 11, 6, 100, None, "1110", "2.0"),
    (6, 30, 9, 300, 9, "1111", "2"),
]
INFO = [(1, 3, 0), (2, 2, 1), (3, 6, 2), (4, 0, None), (5, 8, 1), (5, 8, 1)]
PAIRS = [(1, 4, 200, 0), (2, 1, 100, 1), (3, 2, 300, 0), (4, 3, 200, 0), (5, 6, 300, 1)]


@pytest.fixture
def tables(spark):
    raw = spark.createDataFrame(LOG, "user_id long, item_id long, cat_id long, seller_id long, brand_id long, "
                                     "time_stamp string, action_type string")
    log = cast_codes(raw, ["time_stamp", "action_type"])
    info = spark.createDataFrame(INFO, "user_id long, age_range int, gender int")
    pairs = spark.createDataFrame(PAIRS, "row_id long, user_id long, merchant_id long, label int")
    skip = spark.createDataFrame([(3,), (5,), (None,), (3,)], "user_id long")
    return log, info, pairs, skip


def pairs_of(df, key, value="count"):
    return [(r[key], r[value]) for r in df.orderBy("rank").collect()]


def test_rankings(tables):
    log, info, _, skip = tables
    assert pairs_of(sd.top_items(log), "item_id") == [(10, 2), (20, 2), (11, 1), (21, 1), (30, 1)]
    assert pairs_of(sd.top_merchants_by_age(log, info), "seller_id") == [(100, 3), (200, 1)]
    assert pairs_of(sd.top_merchants_excluding(log, skip), "seller_id") == [(100, 3), (200, 2), (300, 1)]


def test_purchase_shares(tables):
    log, info, _, _ = tables
    by_gender = {r["gender"]: (r["count"], r["ratio"]) for r in sd.purchase_share(log, info, ["gender"]).collect()}
    assert by_gender == {0: (2, 2 / 3), 1: (1, 1 / 3)}
    by_age = {r["age_range"]: r["count"] for r in sd.purchase_share(log, info, ["age_range"]).collect()}
    assert by_age == {2: 1, 3: 2, 6: 1}


def test_profiles_clean_to_one_row_per_user(tables):
    _, info, _, _ = tables
    got = sorted(tuple(r) for r in clean_profiles(info).collect())
    assert got == [(1, 3, 0), (2, 2, 1), (3, 6, None), (4, None, None), (5, 8, 1)]


def test_pair_features_filled(tables):
    log, info, pairs, _ = tables
    got = [tuple(r)[4:] for r in fe.pair_features(pairs, info, log).orderBy("row_id").collect()]
    assert got == [
        (None, None, 1, 1, None, 1, 0, 1, 0, 0),
        (3, 0, 4, 2, 2, 2, 1, 1, 2, 0),
        (2, 1, 4, 2, 2, 2, 1, 1, 2, 0),
        (6, 1, 1, 1, 1, 1, 0, 0, 1, 0),
        (6, 1, 1, 1, 1, 1, 0, 0, 1, 0),
    ]
