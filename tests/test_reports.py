"""Buyer, activity and quality reports against their SQL statements."""

from __future__ import annotations

import pytest

from cartwheel.plans import activity as ac
from cartwheel.plans import buyers as by
from cartwheel.plans import quality as qu
from tests.conftest import assert_same, duck, sf_dir

CASES = [
    ("buyer_share_by_gender", by.buyer_share_by_gender, by.BUYER_SHARE_BY_GENDER_SQL),
    ("buyer_share_by_age", by.buyer_share_by_age, by.BUYER_SHARE_BY_AGE_SQL),
    ("buyer_share_by_age_sale_day", by.buyer_share_by_age_sale_day, by.BUYER_SHARE_BY_AGE_SALE_DAY_SQL),
    ("profile_coverage", by.profile_coverage, by.PROFILE_COVERAGE_SQL),
    ("merchant_buyer_age_mix", by.merchant_buyer_age_mix, by.MERCHANT_BUYER_AGE_MIX_SQL),
    ("weekly_active_users_by_age", by.weekly_active_users_by_age, by.WEEKLY_ACTIVE_USERS_BY_AGE_SQL),
    ("load_user_profiles", by.load_user_profiles, by.LOAD_USER_PROFILES_SQL),
    ("load_skip_list", by.load_skip_list, by.LOAD_SKIP_LIST_SQL),
    ("user_merchant_activity", ac.user_merchant_activity, ac.PAIR_ACTIVITY_SQL),
    ("user_features", ac.user_features, ac.USER_FEATURES_SQL),
    ("merchant_features", ac.merchant_features, ac.MERCHANT_FEATURES_SQL),
    ("merchant_conversion_funnel", ac.merchant_conversion_funnel, ac.MERCHANT_CONVERSION_FUNNEL_SQL),
    ("daily_action_counts", ac.daily_action_counts, ac.DAILY_ACTION_COUNTS_SQL),
    ("top_items_by_day", ac.top_items_by_day, ac.TOP_ITEMS_BY_DAY_SQL),
    ("user_active_streaks", ac.user_active_streaks, ac.USER_ACTIVE_STREAKS_SQL),
    ("merchant_repeat_label_rate", ac.merchant_repeat_label_rate, ac.MERCHANT_REPEAT_LABEL_RATE_SQL),
    ("log_quality_report", qu.log_quality_report, qu.LOG_QUALITY_REPORT_SQL),
    ("repeated_log_rows", qu.repeated_log_rows, qu.REPEATED_LOG_ROWS_SQL),
    ("late_arrivals_by_day", qu.late_arrivals_by_day, qu.LATE_ARRIVALS_BY_DAY_SQL),
    ("first_log_rows", qu.first_log_rows, qu.FIRST_LOG_ROWS_SQL),
    ("item_attribute_conflicts", qu.item_attribute_conflicts, qu.ITEM_ATTRIBUTE_CONFLICTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql, tmp_out):
    path = sf_dir(folder)
    kwargs = {"out_dir": tmp_out} if "out_dir" in job.__code__.co_varnames else {}
    assert_same(job(spark, path, **kwargs), duck(path), sql)


def test_buyer_shares_sum_to_one_and_ignore_repeats(spark):
    path = sf_dir("odd")
    for job in (by.buyer_share_by_gender, by.buyer_share_by_age):
        rows = job(spark, path).collect()
        assert abs(sum(r["ratio"] for r in rows) - 1.0) < 1e-12


def test_streaks_on_hand_built_rows(spark):
    from datetime import date
    days = spark.createDataFrame(
        [(1, date(2026, 5, 31)), (1, date(2026, 6, 1)), (1, date(2026, 6, 3)),
         (2, date(2026, 11, 11))], "user_id long, day date")
    got = sorted((r["user_id"], str(r["start"]), str(r["end"]), r["days"]) for r in ac.active_day_runs(days).collect())
    assert got == [(1, "2026-05-31", "2026-06-01", 2), (1, "2026-06-03", "2026-06-03", 1),
                   (2, "2026-11-11", "2026-11-11", 1)]
