"""Groups of buyers with similar shopping behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import scratch
from cartwheel.plans.activity import user_features
from cartwheel.plans.outputs import store

COUNTS = ["total_logs", "merchants", "items", "categories", "active_days", "clicks", "carts", "purchases", "favourites", "sale_day_purchases"]


def scaled_counts(rows: DataFrame, counts: list[str], weight: str) -> DataFrame:
    """``rows`` with ``features``: ln(1 + count) of each count, shifted and scaled to mean 0 and standard deviation 1.

    ``weight`` says how many buyers a row stands for.  A count that never varies becomes 0.
    """
    logs = {c: F.log1p(F.col(c).cast("double")) for c in counts}
    mean = {c: F.sum(x * F.col(weight)) / F.sum(weight) for c, x in logs.items()}
    centre = rows.agg(*(m.alias(c) for c, m in mean.items())).first()
    if centre[0] is None:
        return rows.withColumn("features", array_to_vector(F.array(*logs.values())))
    # Deviations from the mean, in a second pass: sums of squares would lose digits.
    spread = rows.agg(*(F.sqrt(F.sum((x - centre[c]) ** 2 * F.col(weight)) / F.sum(weight)).alias(c) for c, x in logs.items())).first()
    values = [(x - centre[c]) / spread[c] if spread[c] > 1e-12 else F.lit(0.0) for c, x in logs.items()]
    return rows.withColumn("features", array_to_vector(F.array(*values)))


def segmented(buyers: DataFrame, k: int = 5, starts: int = 8, seed: int = 1) -> DataFrame:
    """``user_id`` and ``segment`` of every buyer, from 1 by falling number of buyers.

    Buyers with equal counts are one weighted point.  k-means runs from several starts until its
    centres settle, and the run with the lowest sum of squared distances counts.  There are fewer
    than ``k`` segments only if there are fewer different buyers.
    """
    points = store(buyers.groupBy(*COUNTS).agg(F.count(F.lit(1)).alias("buyers")), scratch.fresh_dir(buyers.sparkSession, "segments"))
    points = scaled_counts(points, COUNTS, "buyers").persist()
    different = points.limit(k + 1).count()
    if different <= k:
        found = points.withColumn("cluster", F.hash("features"))
    else:
        runs = (KMeans(k=k, seed=seed + i, weightCol="buyers", maxIter=200, tol=1e-4, predictionCol="cluster").fit(points) for i in range(starts))
        best = min(runs, key=lambda model: model.summary.trainingCost)
        found = best.transform(points)
    found = store(found.drop("features"), scratch.fresh_dir(buyers.sparkSession, "segments"))
    points.unpersist()
    # k rows at most
    sizes = found.groupBy("cluster").agg(F.sum("buyers").alias("n")).orderBy(F.desc("n"), "cluster").collect()
    number = F.lit(None).cast("int")
    for n, row in enumerate(sizes, 1):
        number = F.when(F.col("cluster") == row["cluster"], n).otherwise(number)
    return buyers.join(found.withColumn("segment", number), COUNTS).select("user_id", "segment")


def buyer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Divide the season's buyers into five groups by their ten behaviour counts."""
    # Stored, as the counts are read once to form the segments and once to assign them.
    return segmented(store(user_features(spark, folder).where("purchases > 0"), scratch.fresh_dir(spark, "buyers")))
