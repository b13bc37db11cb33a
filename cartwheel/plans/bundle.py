"""Run every sale-day report for one day and write each to its own folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans import buyers, sale_day
from cartwheel.plans.outputs import report_dir, store
from cartwheel.schemas import SALE_DAY


def sale_day_report_bundle(spark: SparkSession, folder: str, day: int = SALE_DAY,
                           out_dir: str | None = None) -> DataFrame:
    """Write the seven sale-day reports under ``out_dir/<report>``; return rows written per report.

    The buyer reports keep their all-days rule.  Every writer overwrites, so a
    rerun replaces earlier output.
    """
    out = report_dir(spark, "sale_day_report_bundle", out_dir)
    written = {
        "top_items_sale_day": sale_day.top_items_sale_day(spark, folder, day=day, out_dir=f"{out}/top_items_sale_day"),
        "top_merchants_young_buyers": sale_day.top_merchants_young_buyers(
            spark, folder, day=day, out_dir=f"{out}/top_merchants_young_buyers"),
        "top_merchants_excluding_listed_users": sale_day.top_merchants_excluding_listed_users(
            spark, folder, day=day, out_dir=f"{out}/top_merchants_excluding_listed_users"),
        "purchase_share_by_gender": sale_day.purchase_share_by_gender(
            spark, folder, day=day, out_dir=f"{out}/purchase_share_by_gender"),
        "purchase_share_by_age": sale_day.purchase_share_by_age(
            spark, folder, day=day, out_dir=f"{out}/purchase_share_by_age"),
        "buyer_share_by_gender": store(buyers.buyer_share_by_gender(spark, folder),
                                       f"{out}/buyer_share_by_gender/table"),
        "buyer_share_by_age": store(buyers.buyer_share_by_age(spark, folder), f"{out}/buyer_share_by_age/table"),
    }
    rows = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(rows, "report string, rows long")
