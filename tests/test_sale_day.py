"""Sale-day reports against their SQL statements, on clean and dirty tables."""

from __future__ import annotations

import os

import pytest

from cartwheel.plans import sale_day as sd
from tests.conftest import assert_same, duck, rows_of, sf_dir

CASES = [
    ("top_items_sale_day", sd.top_items_sale_day, sd.TOP_ITEMS_SALE_DAY_SQL),
    ("top_merchants_young_buyers", sd.top_merchants_young_buyers, sd.TOP_MERCHANTS_YOUNG_BUYERS_SQL),
    ("top_merchants_excluding_listed_users", sd.top_merchants_excluding_listed_users,
     sd.TOP_MERCHANTS_EXCLUDING_LISTED_USERS_SQL),
    ("purchase_share_by_gender", sd.purchase_share_by_gender, sd.PURCHASE_SHARE_BY_GENDER_SQL),
    ("purchase_share_by_age", sd.purchase_share_by_age, sd.PURCHASE_SHARE_BY_AGE_SQL),
    ("purchase_share_by_gender_and_age", sd.purchase_share_by_gender_and_age, sd.PURCHASE_SHARE_BY_GENDER_AND_AGE_SQL),
    ("purchase_share_by_gender_daily", sd.purchase_share_by_gender_daily, sd.PURCHASE_SHARE_BY_GENDER_DAILY_SQL),
    ("category_share_by_gender", sd.category_share_by_gender, sd.CATEGORY_SHARE_BY_GENDER_SQL),
    ("accepted_row_counts", sd.accepted_row_counts, sd.ACCEPTED_ROW_COUNTS_SQL),
    ("sale_day_totals", sd.sale_day_totals, sd.SALE_DAY_TOTALS_SQL),
    ("top_brands_sale_day", sd.top_brands_sale_day, sd.TOP_BRANDS_SALE_DAY_SQL),
    ("top_categories_sale_day", sd.top_categories_sale_day, sd.TOP_CATEGORIES_SALE_DAY_SQL),
    ("top_items_per_merchant", sd.top_items_per_merchant, sd.TOP_ITEMS_PER_MERCHANT_SQL),
    ("top_merchants_by_age_band", sd.top_merchants_by_age_band, sd.TOP_MERCHANTS_BY_AGE_BAND_SQL),
    ("top_merchants_by_gender", sd.top_merchants_by_gender, sd.TOP_MERCHANTS_BY_GENDER_SQL),
    ("sale_day_new_buyers", sd.sale_day_new_buyers, sd.SALE_DAY_NEW_BUYERS_SQL),
    ("sale_day_uplift_by_merchant", sd.sale_day_uplift_by_merchant, sd.SALE_DAY_UPLIFT_BY_MERCHANT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql, tmp_out):
    path = sf_dir(folder)
    kwargs = {"out_dir": tmp_out} if "out_dir" in job.__code__.co_varnames else {}
    assert_same(job(spark, path, **kwargs), duck(path), sql)


def test_ranking_lines_written_in_rank_order(spark, tmp_out):
    path = sf_dir("sf0.01")
    result = sd.top_items_sale_day(spark, path, out_dir=tmp_out)
    parts = [f for f in os.listdir(f"{tmp_out}/lines") if f.startswith("part-")]
    assert len(parts) == 1
    lines = open(f"{tmp_out}/lines/{parts[0]}").read().splitlines()
    want = [f"({i},{c})" for _, i, c in sorted(rows_of(result))]
    assert lines == want
    counts = [int(x.split(",")[1][:-1]) for x in lines]
    assert counts == sorted(counts, reverse=True)


def test_age_share_lines_parse_back_exactly(spark, tmp_out):
    path = sf_dir("sf0.01")
    lines = sd.age_share_report_lines(spark, path, out_dir=f"{tmp_out}/a")
    shares = {a: r for a, _, r in sd.purchase_share_by_age(spark, path, out_dir=f"{tmp_out}/b").collect()}
    got = [l for _, l in sorted(lines.collect())]
    assert len(got) == len(shares)
    for text in got:
        assert " " not in text and text.startswith("(") and text.endswith(")")
        band, ratio = text[1:-1].split(",")
        assert float(ratio) == shares[int(band)]
    assert abs(sum(shares.values()) - 1.0) < 1e-12


def test_missing_skip_list_is_an_error(spark, tmp_path):
    import shutil
    folder = tmp_path / "tables"
    folder.mkdir()
    shutil.copy(os.path.join(sf_dir("sf0.001"), "user_log.parquet"), folder / "user_log.parquet")
    with pytest.raises(Exception):
        sd.top_merchants_excluding_listed_users(spark, str(folder), out_dir=str(tmp_path / "out")).collect()
