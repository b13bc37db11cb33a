"""Merchants with common buyers, and what to suggest to buyers because of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel import scratch
from cartwheel.operators.filters import purchases
from cartwheel.operators.overlap import shared_members
from cartwheel.plans.outputs import store
from cartwheel.sources import tables


def merchant_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """``user_id`` and ``seller_id`` of every buyer of every merchant, once each."""
    return purchases(tables.user_log(spark, folder)).select("user_id", "seller_id").dropna().distinct()


def merchant_similarity(buyers: DataFrame) -> DataFrame:
    """``seller_id, similar_seller_id, shared, similarity`` in both directions, for all merchants that share a buyer.

    ``similarity`` is the number of common buyers over the number of buyers of either.
    """
    size = buyers.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (shared_members(buyers, "user_id", "seller_id")
             .join(size.select(F.col("seller_id").alias("a"), F.col("n").alias("n_a")), "a")
             .join(size.select(F.col("seller_id").alias("b"), F.col("n").alias("n_b")), "b")
             .withColumn("similarity", F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))))
    ways = F.array(F.struct(F.col("a").alias("seller_id"), F.col("b").alias("similar_seller_id")),
                   F.struct(F.col("b").alias("seller_id"), F.col("a").alias("similar_seller_id")))
    return pairs.select(F.explode(ways).alias("way"), "shared", "similarity").select("way.*", "shared", "similarity")


def similar_merchants_by_shared_buyers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each merchant, the k merchants whose buyers overlap most with its own."""
    similar = merchant_similarity(merchant_buyers(spark, folder))
    order = Window.partitionBy("seller_id").orderBy(F.desc("similarity"), "similar_seller_id")
    ranked = similar.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("seller_id", F.col("rank").cast("int").alias("rank"), "similar_seller_id", "shared", "similarity")


SIMILAR_MERCHANTS_SQL = """
WITH b AS (SELECT DISTINCT user_id, seller_id FROM user_log WHERE action_type = 2 AND seller_id IS NOT NULL AND user_id IS NOT NULL),
n AS (SELECT seller_id, count(*) AS n FROM b GROUP BY 1),
s AS (SELECT x.seller_id, y.seller_id AS similar_seller_id, count(*) AS shared
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.seller_id <> y.seller_id GROUP BY 1, 2),
r AS (SELECT s.*, shared / (p.n + q.n - shared) AS similarity FROM s JOIN n p ON p.seller_id = s.seller_id JOIN n q ON q.seller_id = similar_seller_id)
"""

SIMILAR_MERCHANTS_BY_SHARED_BUYERS_SQL = SIMILAR_MERCHANTS_SQL + """
SELECT seller_id, CAST(rank AS INTEGER) AS rank, similar_seller_id, shared, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY similarity DESC, similar_seller_id) AS rank FROM r) t
WHERE rank <= 10
"""


def merchant_suggestions_for_buyers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each buyer, the k merchants closest to one they bought from, and which one that is.

    Of a merchant's similar ones, a buyer of n merchants has bought from n - 1 at most.  So only
    its first k + n - 1 can be among the buyer's k suggestions, and only these are joined.
    """
    buyers = store(merchant_buyers(spark, folder), scratch.fresh_dir(spark, "merchant_buyers"))
    order = Window.partitionBy("because_seller_id").orderBy(F.desc("similarity"), "seller_id")
    similar = (merchant_similarity(buyers).select(F.col("seller_id").alias("because_seller_id"), F.col("similar_seller_id").alias("seller_id"), "similarity")
               .withColumn("place", F.row_number().over(order)))
    bought = buyers.groupBy("user_id").agg(F.count(F.lit(1)).alias("merchants"))
    # The number of merchants of the busiest buyer of a merchant says how far its list can matter.
    mine = buyers.join(bought, "user_id").withColumnRenamed("seller_id", "because_seller_id")
    longest = mine.groupBy("because_seller_id").agg(F.max("merchants").alias("longest"))
    similar = similar.join(longest, "because_seller_id").where(F.col("place") < k + F.col("longest")).drop("longest")
    offered = mine.join(similar, "because_seller_id").where(F.col("place") < k + F.col("merchants"))
    # The highest similarity counts; of merchants that tie in it, the one with the lowest id.
    best = F.max(F.struct("similarity", (-F.col("because_seller_id")).alias("because"))).alias("best")
    candidates = offered.groupBy("user_id", "seller_id").agg(best).join(buyers, ["user_id", "seller_id"], "left_anti")
    candidates = candidates.select("user_id", "seller_id", F.col("best.similarity").alias("similarity"), (-F.col("best.because")).alias("because_seller_id"))
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("similarity"), "seller_id")))
    return ranked.where(F.col("rank") <= k).select("user_id", F.col("rank").cast("int").alias("rank"), "seller_id", "similarity", "because_seller_id")


MERCHANT_SUGGESTIONS_FOR_BUYERS_SQL = SIMILAR_MERCHANTS_SQL + """
, c AS (SELECT b.user_id, r.similar_seller_id AS seller_id, max(similarity) AS similarity,
               min(struct_pack(s := -similarity, id := b.seller_id)).id AS because_seller_id
        FROM b JOIN r ON r.seller_id = b.seller_id
        WHERE NOT EXISTS (SELECT 1 FROM b o WHERE o.user_id = b.user_id AND o.seller_id = r.similar_seller_id) GROUP BY 1, 2)
SELECT user_id, CAST(rank AS INTEGER) AS rank, seller_id, similarity, because_seller_id
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, seller_id) AS rank FROM c) t
WHERE rank <= 10
"""
