"""Laws: results do not depend on partitioning; repeated log rows do not change buyer counts."""

from __future__ import annotations

from cartwheel.operators.activity import pair_activity
from cartwheel.plans import sale_day as sd
from cartwheel.plans.buyers import buyer_share
from cartwheel.sources import tables
from tests.conftest import rows_of, sf_dir


def test_results_survive_repartitioning(spark):
    folder = sf_dir("odd")
    log, info = tables.user_log(spark, folder), tables.user_info(spark, folder)
    shuffled = log.repartition(7, "item_id")
    assert rows_of(sd.top_items(log)) == rows_of(sd.top_items(shuffled))
    assert rows_of(sd.purchase_share(log, info, ["age_range"])) == rows_of(sd.purchase_share(shuffled, info, ["age_range"]))
    assert rows_of(pair_activity(log)) == rows_of(pair_activity(shuffled))


def test_repeated_rows_leave_buyer_shares_unchanged(spark):
    folder = sf_dir("odd")
    log, info = tables.user_log(spark, folder), tables.user_info(spark, folder)
    doubled_log, doubled_info = log.unionAll(log), info.unionAll(info)
    for code in ("gender", "age_range"):
        assert rows_of(buyer_share(spark, log, info, code)) == rows_of(buyer_share(spark, doubled_log, doubled_info, code))
        shares = buyer_share(spark, log, info, code).collect()
        assert abs(sum(r["ratio"] for r in shares) - 1.0) < 1e-12
