"""What merchants earn, what shoppers saved for the sale, and how popular every item is."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel import scratch
from cartwheel.operators.aggregates import count_by
from cartwheel.operators.filters import engagements, purchases
from cartwheel.operators.topk import number_rows
from cartwheel.plans.outputs import report_dir, store
from cartwheel.schemas import CART, FAVOURITE, PURCHASE, SALE_DAY
from cartwheel.sources import tables
from cartwheel.sources.files import read_tuples
from cartwheel.sources.sinks import write_tuples


def season_item_ranking_files(spark: SparkSession, folder: str, lines_per_file: int = 1_000_000, out_dir: str | None = None) -> DataFrame:
    """Every item by its non-click actions over the season, as a ranking in at least two text files.

    Read in name order, the files under ``<out_dir>/lines`` hold ``(item_id,count)`` lines by
    falling count.  Returns those lines with their ``position``.
    """
    out = report_dir(spark, "season_item_ranking_files", out_dir)
    items = engagements(tables.user_log(spark, folder)).where(F.col("item_id").isNotNull())
    counts = store(count_by(items, "item_id"), f"{out}/table")
    order = [F.desc("count"), F.asc("item_id")]
    files = max(2, -(-counts.count() // lines_per_file))
    write_tuples(counts.repartitionByRange(files, *order).sortWithinPartitions(*order), f"{out}/lines", "item_id", "count")
    return read_tuples(spark, f"{out}/lines", "item_id", "count")


SEASON_ITEM_RANKING_SQL = """
SELECT row_number() OVER (ORDER BY count DESC, item_id) AS position, item_id, count
FROM (SELECT item_id, count(*) AS count FROM user_log WHERE action_type IN (1, 2, 3) AND item_id IS NOT NULL GROUP BY item_id) c
"""


def daily_prices(days: DataFrame, prices: DataFrame) -> DataFrame:
    """``item_id, time_stamp, price``: the price in force on each of ``days``, null before an item's first one.

    Of several changes on one day the last recorded one counts; changes without a price are ignored.
    """
    last = F.max(F.struct("change_id", "price_cents"))["price_cents"].alias("price")
    changes = prices.where("price_cents IS NOT NULL AND valid_from IS NOT NULL").groupBy("item_id", F.col("valid_from").alias("time_stamp")).agg(last)
    # One row a day and item at most, so the window of even the busiest item is short.
    line = days.join(changes, ["item_id", "time_stamp"], "full").join(days.withColumn("asked", F.lit(True)), ["item_id", "time_stamp"], "left")
    so_far = Window.partitionBy("item_id").orderBy("time_stamp").rowsBetween(Window.unboundedPreceding, 0)
    return line.withColumn("price", F.last("price", ignorenulls=True).over(so_far)).where("asked").drop("asked")


def merchant_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """All merchants by season revenue, each unit at the price in force on the day of its sale."""
    sold = purchases(tables.user_log(spark, folder)).where(F.col("seller_id").isNotNull())
    sold = store(count_by(sold, "seller_id", "item_id", "time_stamp", name="n"), scratch.fresh_dir(spark, "units_sold"))
    priced = daily_prices(sold.select("item_id", "time_stamp").dropna().distinct(), tables.item_prices(spark, folder))
    merchants = sold.join(priced, ["item_id", "time_stamp"], "left").groupBy("seller_id").agg(
        F.sum("n").alias("units"), F.sum(F.when(F.col("price").isNull(), F.col("n")).otherwise(0)).alias("unpriced"),
        F.coalesce(F.sum(F.col("n") * F.col("price")), F.lit(0)).alias("revenue_cents"))
    ranked = store(number_rows(merchants, F.desc("revenue_cents"), F.asc("seller_id"), name="rank"), scratch.fresh_dir(spark, "revenue"))
    total = ranked.agg(F.sum("revenue_cents")).first()[0] or None
    return ranked.select(F.col("rank").cast("int").alias("rank"), "seller_id", "units", "unpriced", "revenue_cents",
                         (F.col("revenue_cents") / F.lit(total).cast("double")).alias("ratio"))


MERCHANT_REVENUE_RANKING_SQL = """
WITH u AS (SELECT row_number() OVER () AS unit, seller_id, item_id, time_stamp FROM user_log WHERE action_type = 2 AND seller_id IS NOT NULL),
p AS (SELECT u.unit, p.price_cents FROM u JOIN item_prices p ON p.item_id = u.item_id AND p.valid_from <= u.time_stamp AND p.price_cents IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY u.unit ORDER BY p.valid_from DESC, p.change_id DESC) = 1),
m AS (SELECT seller_id, count(*) AS units, count(*) FILTER (price_cents IS NULL) AS unpriced, CAST(coalesce(sum(price_cents), 0) AS BIGINT) AS revenue_cents
      FROM u LEFT JOIN p ON p.unit = u.unit GROUP BY seller_id)
SELECT CAST(row_number() OVER (ORDER BY revenue_cents DESC, seller_id) AS INTEGER) AS rank, seller_id, units, unpriced, revenue_cents,
       revenue_cents / nullif(CAST(sum(revenue_cents) OVER () AS DOUBLE), 0) AS ratio
FROM m
"""


def presale_saves_bought_on_sale_day(spark: SparkSession, folder: str, day: int = SALE_DAY) -> DataFrame:
    """For each merchant, how many items that shoppers saved before the sale day, and still lacked, they bought on it.

    ``saved_share`` says what part of the merchant's sale-day buyers and items had been saved before.
    """
    log = tables.user_log(spark, folder).where((F.col("time_stamp") <= day) & F.col("seller_id").isNotNull() & F.col("item_id").isNotNull())
    before, action = F.col("time_stamp") < day, F.col("action_type")
    wishes = log.where(action.isin(CART, FAVOURITE, PURCHASE)).groupBy("seller_id", "user_id", "item_id").agg(
        F.max(F.when(before & (action != PURCHASE), F.col("time_stamp"))).alias("saved_on"),
        F.max(F.when(before & (action == PURCHASE), F.col("time_stamp"))).alias("bought_on"),
        F.coalesce(F.max(~before & (action == PURCHASE)), F.lit(False)).alias("sold"))
    saved = F.col("saved_on").isNotNull() & (F.col("bought_on").isNull() | (F.col("bought_on") < F.col("saved_on")))
    merchants = wishes.groupBy("seller_id").agg(F.count_if(saved).alias("saved"), F.count_if(saved & F.col("sold")).alias("bought"), F.count_if("sold").alias("sold"))
    return merchants.where("saved > 0").select("seller_id", "saved", "bought", (F.col("bought") / F.col("saved")).alias("buy_rate"),
                                               (F.col("bought") / F.nullif("sold", F.lit(0))).alias("saved_share"))


PRESALE_SAVES_BOUGHT_ON_SALE_DAY_SQL = """
WITH l AS (SELECT * FROM user_log WHERE seller_id IS NOT NULL AND item_id IS NOT NULL AND time_stamp IS NOT NULL),
s AS (SELECT seller_id, user_id, item_id, max(time_stamp) AS last FROM l WHERE action_type IN (1, 3) AND time_stamp < 1111 GROUP BY ALL),
open AS (SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.seller_id = s.seller_id AND l.user_id = s.user_id AND l.item_id = s.item_id
                                             AND l.action_type = 2 AND l.time_stamp >= s.last AND l.time_stamp < 1111)),
sold AS (SELECT DISTINCT seller_id, user_id, item_id FROM l WHERE action_type = 2 AND time_stamp = 1111),
n AS (SELECT seller_id, count(*) AS sold FROM sold GROUP BY seller_id),
m AS (SELECT o.seller_id, count(*) AS saved, count(d.item_id) AS bought
      FROM open o LEFT JOIN sold d ON d.seller_id = o.seller_id AND d.user_id = o.user_id AND d.item_id = o.item_id GROUP BY o.seller_id)
SELECT m.seller_id, saved, bought, bought / saved AS buy_rate, bought / n.sold AS saved_share FROM m LEFT JOIN n ON n.seller_id = m.seller_id
"""


def frequent_companions(baskets: DataFrame, least: int = 2, one_in: int = 100_000) -> DataFrame:
    """Items often held together: each ``companion`` with the other ``items`` of its set, as numbers joined by commas.

    ``baskets`` has an array ``items`` without repeats in each row.  A set counts if ``least``
    baskets and one in ``one_in`` of all hold it whole.
    """
    baskets = store(baskets.select("items"), scratch.fresh_dir(baskets.sparkSession, "baskets"))
    n = baskets.count()
    # Half a basket below the bound, so that rounding cannot lift the bound by one.
    needed = max(least, -(-n // one_in))
    sets = FPGrowth(itemsCol="items", minSupport=min(1.0, (needed - 0.5) / max(n, 1))).fit(baskets).freqItemsets
    sets = store(sets.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets")), scratch.fresh_dir(baskets.sparkSession, "item_sets"))
    rules = sets.where(F.size("items") > 1).select("items", "baskets", F.explode("items").alias("companion"))
    rules = rules.withColumn("items", F.array_remove("items", F.col("companion")))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("companion"), F.col("baskets").alias("with_companion"))
    # Every part of a frequent set is frequent too, so both joins find a row.
    return (rules.join(sets.select("items", F.col("baskets").alias("with_items")), "items").join(single, "companion")
            .withColumn("confidence", F.col("baskets") / F.col("with_items"))
            .select(F.array_join(F.col("items").cast("array<string>"), ",").alias("items"), "companion", "baskets", "confidence",
                    (F.col("confidence") * n / F.col("with_companion")).alias("lift")))


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Items that shoppers bought on the same day, to offer the missing one to whoever buys the others."""
    bought = purchases(tables.user_log(spark, folder)).where(F.col("item_id").isNotNull() & F.col("time_stamp").isNotNull())
    return frequent_companions(bought.groupBy("user_id", "time_stamp").agg(F.collect_set("item_id").alias("items")))
