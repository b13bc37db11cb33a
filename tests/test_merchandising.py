"""Revenue, saves before the sale, item rankings, feature drift and items bought together."""

from __future__ import annotations

import glob
from itertools import combinations

import pytest

from cartwheel.plans import features, merchandising as me
from tests.conftest import assert_same, duck, rows_of, sf_dir

CASES = [
    (me.season_item_ranking_files, me.SEASON_ITEM_RANKING_SQL),
    (me.merchant_revenue_ranking, me.MERCHANT_REVENUE_RANKING_SQL),
    (me.presale_saves_bought_on_sale_day, me.PRESALE_SAVES_BOUGHT_ON_SALE_DAY_SQL),
    (features.pair_feature_drift, features.PAIR_FEATURE_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, sf_dir(folder)), duck(sf_dir(folder)), sql)


def test_ranking_spreads_over_files_and_a_rerun_replaces_them(spark, tmp_out):
    path = sf_dir("sf0.01")
    first = rows_of(me.season_item_ranking_files(spark, path, lines_per_file=300, out_dir=tmp_out))
    assert len(glob.glob(f"{tmp_out}/lines/part-*")) == -(-len(first) // 300)
    assert rows_of(me.season_item_ranking_files(spark, path, out_dir=tmp_out)) == first
    assert len(glob.glob(f"{tmp_out}/lines/part-*")) == 2


def companions(baskets: list[set[int]], least: int) -> list[tuple]:
    held = {}
    for basket in baskets:
        for size in range(1, len(basket) + 1):
            for items in combinations(sorted(basket), size):
                held[items] = held.get(items, 0) + 1
    out = []
    for items, n in held.items():
        for c in items if len(items) > 1 and n >= least else ():
            rest = tuple(i for i in items if i != c)
            out.append((",".join(map(str, rest)), c, n, round(n / held[rest], 9), round(n / held[rest] * len(baskets) / held[(c,)], 9)))
    return sorted(out, key=repr)


def test_items_bought_together_equal_counted_sets(spark):
    baskets = [{1, 2, 3}, {1, 2, 3, 4}, {2, 3}, {10, 2}, {10, 2, 1}, {5}, {6, 7}, {1}]
    df = spark.createDataFrame([(sorted(b),) for b in baskets], "items array<long>")
    assert rows_of(me.frequent_companions(df)) == companions(baskets, 2)
    assert rows_of(me.frequent_companions(df, one_in=3)) == companions(baskets, 3)
    assert me.frequent_companions(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_items_bought_together_on_the_log(spark, folder):
    path = sf_dir(folder)
    rows = duck(path).execute("SELECT list(DISTINCT item_id) FROM user_log WHERE action_type = 2 AND item_id IS NOT NULL AND time_stamp IS NOT NULL GROUP BY user_id, time_stamp").fetchall()
    assert rows_of(me.items_bought_together(spark, path)) == companions([set(r[0]) for r in rows], 2)
