"""Model features for user and merchant pairs.

A pair's ten features are its user's known age band and gender plus the
eight activity counts of the pair in the log.  The activity is the shared
per-pair aggregate (``operators.activity.pair_activity``) of the wanted pairs' log rows;
pairs without log rows get nulls.  The labelled table is then forward-filled
in ``row_id`` order, across users, as the model input expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.operators.activity import attach_activity, pair_activity
from cartwheel.operators.fill import forward_fill
from cartwheel.operators.profiles import attach_profiles, clean_profiles
from cartwheel.plans.outputs import report_dir, store
from cartwheel.plans.sale_day import PROFILES_CTE
from cartwheel.plans.activity import PAIR_ACTIVITY_SQL
from cartwheel.schemas import FEATURES, TRAIN_PAIRS, USER_INFO, USER_LOG
from cartwheel.sources import tables
from cartwheel.sources.files import read_csv_inferred, read_export
from cartwheel.sources.sinks import write_csv

PAIR_COLUMNS = ["row_id", "user_id", "merchant_id"]
FEATURE_TYPES = {"age_range": "int", "gender": "int", **{c: "bigint" for c in FEATURES[2:]}}


def pair_features(pairs: DataFrame, user_info: DataFrame, log: DataFrame, order_by: str | None = "row_id") -> DataFrame:
    """Pair columns plus the ten features; forward-filled by ``order_by`` unless it is None."""
    keep = [c for c in pairs.columns if c in PAIR_COLUMNS + ["label"]]
    wanted = pairs.select("user_id", F.col("merchant_id").alias("seller_id")).distinct()
    activity = pair_activity(log.join(wanted, ["user_id", "seller_id"], "left_semi"), log_rows=log.count())
    joined = attach_activity(attach_profiles(pairs.select(*keep), clean_profiles(user_info)), activity)
    if order_by is not None:
        joined = forward_fill(joined, FEATURES, order_by)
    return joined.select(*keep, *[F.col(c).cast(t).alias(c) for c, t in FEATURE_TYPES.items()])


def pair_features_unfilled(spark: SparkSession, folder: str) -> DataFrame:
    """The ten features of each labelled pair, nulls left as they are."""
    return pair_features(tables.train_pairs(spark, folder), tables.user_info(spark, folder),
                         tables.user_log(spark, folder), order_by=None)


def labelled_features(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled pairs' features, forward-filled in row_id order (not stored)."""
    return pair_features(tables.train_pairs(spark, folder), tables.user_info(spark, folder),
                         tables.user_log(spark, folder))


def pair_feature_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The model input: labelled pairs with ten forward-filled features.

    Stored as a table and written as CSV with a header and no index column
    under ``out_dir``.
    """
    out = report_dir(spark, "pair_feature_table", out_dir)
    result = store(labelled_features(spark, folder), f"{out}/table")
    write_csv(result.orderBy("row_id"), f"{out}/csv")
    return result


def test_pair_features(spark: SparkSession, folder: str) -> DataFrame:
    """The same features for the unlabelled pairs to be scored, filled within those pairs."""
    return pair_features(tables.test_pairs(spark, folder), tables.user_info(spark, folder),
                         tables.user_log(spark, folder))


def feature_drift(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """For each feature, how often it is missing in either table and how far its values differ.

    ``distance`` is the greatest difference between the shares of the two tables'
    known values that are at most some value; null if a table has no known value.
    """
    sides = [df.select(F.lit(i).alias("side"), *[F.col(c).cast("bigint").alias(c) for c in FEATURES]) for i, df in enumerate((labelled, unlabelled))]
    tall = sides[0].union(sides[1]).unpivot("side", FEATURES, "feature", "value")
    counts = tall.groupBy("feature", "value").agg(F.count_if(F.col("side") == 0).alias("a"), F.count_if(F.col("side") == 1).alias("b"))
    # One row for each different value of a count: few even where the counts add up to a huge log.
    so_far, known = Window.partitionBy("feature").orderBy("value"), F.col("value").isNotNull()
    sums = counts.withColumns({f"{c}_{w}": F.sum(F.when(known, F.col(c))).over(o) for c in "ab" for w, o in (("so_far", so_far), ("known", Window.partitionBy("feature")))})
    gap = F.abs(F.col("a_so_far") / F.nullif("a_known", F.lit(0)) - F.col("b_so_far") / F.nullif("b_known", F.lit(0)))
    missing = lambda c: (F.sum(F.when(~known, F.col(c)).otherwise(0)) / F.nullif(F.sum(c), F.lit(0)))
    found = sums.groupBy("feature").agg(missing("a").alias("train_missing"), missing("b").alias("test_missing"), F.max(F.when(known, gap)).alias("distance"))
    # All features have a row, also if both tables are empty.
    return labelled.sparkSession.createDataFrame([(c,) for c in FEATURES], "feature string").join(found, "feature", "left")


def pair_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the pairs to be scored resemble those that the model learns from, feature by feature."""
    unlabelled = pair_features(tables.test_pairs(spark, folder), tables.user_info(spark, folder), tables.user_log(spark, folder), order_by=None)
    return feature_drift(pair_features_unfilled(spark, folder), unlabelled)


FEATURE_TABLE_COLUMNS = PAIR_COLUMNS + ["label"] + FEATURES


def read_feature_csv(spark: SparkSession, path: str, columns: list[str] = FEATURE_TABLE_COLUMNS) -> DataFrame:
    """Read a stored feature CSV with inferred types; whole numbers come back as integers."""
    raw = read_csv_inferred(spark, path)
    types = {"row_id": "bigint", "user_id": "bigint", "merchant_id": "bigint", "label": "int", **FEATURE_TYPES}
    return raw.select(*[F.col(c).cast(types[c]).alias(c) for c in columns if c in raw.columns])


def pair_feature_csv_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature table as CSV, then read it back with types inferred, values unchanged."""
    out = report_dir(spark, "pair_feature_csv_roundtrip", out_dir)
    pair_feature_table(spark, folder, out)
    return read_feature_csv(spark, f"{out}/csv")


def pair_features_from_exports(spark: SparkSession, pairs_csv: str, profiles_csv: str, log_csv: str,
                               out_dir: str | None = None) -> DataFrame:
    """The feature table from CSV exports, where a pair's line in the file is its place in the order.

    The exports have headers; the pairs lack ``row_id``, and codes may be written
    as ``3.0``.  ``position`` numbers the pairs.  Also writes the table as CSV.
    """
    out = report_dir(spark, "pair_features_from_exports", out_dir)

    pairs = read_export(spark, pairs_csv, TRAIN_PAIRS, ["label"], without="row_id", numbered=True)
    profiles = read_export(spark, profiles_csv, USER_INFO, ["age_range", "gender"])
    log = read_export(spark, log_csv, USER_LOG, ["time_stamp", "action_type"], without="received_at")
    filled = pair_features(pairs.withColumnRenamed("position", "row_id"), profiles, log)
    result = store(filled.withColumnRenamed("row_id", "position"), f"{out}/table")
    write_csv(result.orderBy("position"), f"{out}/csv")
    return result


def _features_sql(pairs: str, label: str, fill: bool) -> str:
    def feature(c: str) -> str:
        if not fill:
            return f"j.{c}"
        return f"last_value(j.{c} IGNORE NULLS) OVER (ORDER BY j.row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    casts = ", ".join(f"CAST({feature(c)} AS {'INTEGER' if t == 'int' else 'BIGINT'}) AS {c}"
                      for c, t in FEATURE_TYPES.items())
    return f"""
WITH {PROFILES_CTE.strip()},
act AS ({PAIR_ACTIVITY_SQL.strip()}),
j AS (SELECT t.*, p.age_range, p.gender, a.total_logs, a.unique_item_ids, a.categories, a.browse_days,
             a.one_clicks, a.shopping_carts, a.purchase_times, a.favourite_times
      FROM {pairs} t LEFT JOIN profiles p ON t.user_id = p.user_id
      LEFT JOIN act a ON a.user_id = t.user_id AND a.seller_id = t.merchant_id)
SELECT j.row_id, j.user_id, j.merchant_id{label}, {casts}
FROM j
"""


PAIR_FEATURES_UNFILLED_SQL = _features_sql("train_pairs", ", j.label", fill=False)
PAIR_FEATURE_TABLE_SQL = _features_sql("train_pairs", ", j.label", fill=True)
TEST_PAIR_FEATURES_SQL = _features_sql("test_pairs", "", fill=True)

_DRIFT_COLUMNS = ", ".join(f"CAST({c} AS BIGINT) AS {c}" for c in FEATURES)
PAIR_FEATURE_DRIFT_SQL = f"""
WITH f AS (SELECT 'a' AS side, {_DRIFT_COLUMNS} FROM ({PAIR_FEATURES_UNFILLED_SQL.strip()}) x
           UNION ALL SELECT 'b', {_DRIFT_COLUMNS} FROM ({_features_sql("test_pairs", "", fill=False).strip()}) y),
t AS (FROM f UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(FEATURES)}))),
v AS (SELECT DISTINCT feature, value FROM t WHERE value IS NOT NULL),
d AS (SELECT v.feature, avg(CASE WHEN side = 'a' THEN CAST(t.value <= v.value AS INTEGER) END) AS a, avg(CASE WHEN side = 'b' THEN CAST(t.value <= v.value AS INTEGER) END) AS b
      FROM v JOIN t ON t.feature = v.feature AND t.value IS NOT NULL GROUP BY v.feature, v.value),
m AS (SELECT feature, avg(CASE WHEN side = 'a' THEN CAST(value IS NULL AS INTEGER) END) AS train_missing,
             avg(CASE WHEN side = 'b' THEN CAST(value IS NULL AS INTEGER) END) AS test_missing FROM t GROUP BY feature)
SELECT m.feature, train_missing, test_missing, max(abs(a - b)) AS distance FROM m LEFT JOIN d ON d.feature = m.feature GROUP BY ALL
"""
