"""Counting the activity of users and pairs in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwheel.operators import activity
from cartwheel.plans.activity import user_features
from tests.conftest import rows_of

LOG = "user_id long, item_id long, cat_id long, seller_id long, brand_id long, time_stamp int, action_type int, received_at timestamp"


def test_no_task_counts_more_rows_in_a_larger_log(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(activity.added_facts, "__defaults__", (None, 500))
    for rows in (2_000, 8_000):
        log = spark.range(rows).selectExpr("id % 997 AS user_id", "id AS item_id", "id % 7 AS cat_id", "id % 5 AS seller_id", "1L AS brand_id",
                                           "1111 AS time_stamp", "int(id % 4) AS action_type", "timestamp_seconds(id) AS received_at")
        log.coalesce(1).write.parquet(str(tmp_path / str(rows) / "user_log.parquet"))
        stored = spark.read.parquet(str(tmp_path / str(rows) / "user_log.parquet"))
        for counted in (activity.pair_activity(stored), user_features(spark, str(tmp_path / str(rows)))):
            parts = counted.select("total_logs", F.spark_partition_id().alias("part")).groupBy("part").agg(F.sum("total_logs").alias("rows")).collect()
            assert sum(p.rows for p in parts) == rows and max(p.rows for p in parts) < 1_000


def test_a_counted_row_stands_for_several(spark):
    rows = [(1, 5, None, 9, None, 1111, 2, None), (1, None, None, 9, None, None, 0, None), (2, None, None, 9, None, None, None, None)]
    log = spark.createDataFrame(rows, LOG)
    thrice = activity.pair_activity(log.withColumn("n", F.lit(3)), count="n")
    assert rows_of(thrice) == rows_of(activity.pair_activity(log.union(log).union(log))) == [
        (1, 9, 3, 1, None, 1, 0, 0, 3, 0), (2, 9, 0, None, None, None, None, None, None, None)]
