"""Physical-plan checks: pushdown, bounded top-k, partial group limits, no Python in hot paths."""

from __future__ import annotations

from cartwheel.operators.activity import pair_activity
from cartwheel.plans import sale_day as sd
from cartwheel.sources import tables
from tests.conftest import sf_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_items_is_bounded_and_pushed_down(spark):
    log = tables.user_log(spark, sf_dir("sf0.01"))
    plan = plan_of(sd.top_items(log))
    assert "TakeOrderedAndProject" in plan
    assert "EqualTo(time_stamp,1111)" in plan
    assert "ReadSchema: struct<item_id:bigint,time_stamp:int,action_type:int>" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_per_group_top_k_limits_before_the_shuffle(spark):
    plan = plan_of(sd.top_items_per_merchant(spark, sf_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_aggregations_are_partial_before_shuffles(spark):
    log = tables.user_log(spark, sf_dir("sf0.01"))
    for df in (pair_activity(log), sd.purchase_share(log, tables.user_info(spark, sf_dir("sf0.01")), ["gender"])):
        plan = plan_of(df)
        assert "partial_" in plan
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
