"""The sale-day and buyer reports straight from delivered CSV and text exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import scratch
from cartwheel.operators.filters import engagements
from cartwheel.plans import buyers, sale_day
from cartwheel.plans.outputs import report_dir, store
from cartwheel.schemas import SALE_DAY, USER_INFO, USER_LOG
from cartwheel.sources.files import read_export, read_key_list
from cartwheel.sources.sinks import write_ranked_file


def sale_day_reports_from_exports(spark: SparkSession, log_csv: str, profiles_csv: str, skip_list: str, day: int = SALE_DAY,
                                  out_dir: str | None = None) -> DataFrame:
    """All seven reports as ``report, id, rank, count, ratio``; each is also written as text lines to ``out_dir/<report>``.

    ``skip_list`` holds one user id per line.  If it is missing, or a line is neither
    blank nor an id, the job fails rather than report on users to be left out.
    """
    out = report_dir(spark, "sale_day_reports_from_exports", out_dir)
    # Stored first: every line is checked, also when no report would come to read it.
    skipped = store(read_key_list(spark, skip_list), scratch.fresh_dir(spark, "skip_list"))
    profiles = read_export(spark, profiles_csv, USER_INFO, ["age_range", "gender"])
    # No report counts clicks, most of the log; what is left is parsed once.
    log = engagements(read_export(spark, log_csv, USER_LOG, ["time_stamp", "action_type"], without="received_at"))
    log = store(log.select("user_id", "item_id", "seller_id", "time_stamp", "action_type"), scratch.fresh_dir(spark, "engagements"))

    rankings = {
        "top_items_sale_day": ("item_id", sale_day.top_items(log, day)),
        "top_merchants_young_buyers": ("seller_id", sale_day.top_merchants_by_age(log, profiles, day=day)),
        "top_merchants_excluding_listed_users": ("seller_id", sale_day.top_merchants_excluding(log, skipped, day)),
    }
    shares = {
        "purchase_share_by_gender": ("gender", sale_day.purchase_share(log, profiles, ["gender"], day)),
        "purchase_share_by_age": ("age_range", sale_day.purchase_share(log, profiles, ["age_range"], day)),
        "buyer_share_by_gender": ("gender", buyers.buyer_share(spark, log, profiles, "gender").withColumnRenamed("num", "count")),
        "buyer_share_by_age": ("age_range", buyers.buyer_share(spark, log, profiles, "age_range").withColumnRenamed("num", "count")),
    }
    rows = [ranked.select(F.lit(name).alias("report"), F.col(key).cast("bigint").alias("id"), "rank", "count", F.lit(None).cast("double").alias("ratio"))
            for name, (key, ranked) in rankings.items()]
    rows += [share.select(F.lit(name).alias("report"), F.col(key).cast("bigint").alias("id"), F.lit(None).cast("int").alias("rank"), "count", "ratio")
             for name, (key, share) in shares.items()]
    result = store(reduce(DataFrame.union, rows), scratch.fresh_dir(spark, "sale_day_reports"))
    for name in rankings:
        write_ranked_file(result.where(F.col("report") == name), f"{out}/{name}", "id", "count", "rank")
    for name in shares:
        write_ranked_file(result.where(F.col("report") == name), f"{out}/{name}", "id", "ratio", "id")
    return result
