"""The repeat-buyer model: split, forest, metrics, importances and scoring.

The model input is the forward-filled pair feature table; a null left after
the fill (a leading null) becomes -1, outside every feature's range, so no
row is lost.  The input is stored once as a table under the shared folder
before training, so the forest's many passes read a short lineage and
survive a lost executor.

The split is a hash of ``(seed, row_id)``: a row's side depends on nothing
else, so reruns and any partitioning give the same sides.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel import scratch
from cartwheel.operators.topk import number_rows
from cartwheel.plans.features import labelled_features, pair_features
from cartwheel.plans.outputs import report_dir, store
from cartwheel.schemas import FEATURES
from cartwheel.sources import tables
from cartwheel.sources.sinks import write_csv

MISSING = -1
HASH_BUCKETS = 10_000


def model_input(features: DataFrame) -> DataFrame:
    """Feature rows with leftover nulls replaced by -1."""
    return features.na.fill(MISSING, subset=FEATURES)


def hash_fraction(seed: int, key: str = "row_id") -> Column:
    """A number in [0, 1) that depends only on the seed and the key."""
    return F.pmod(F.xxhash64(F.lit(seed).cast("long"), F.col(key)), F.lit(HASH_BUCKETS)) / F.lit(float(HASH_BUCKETS))


def train_test_split(df: DataFrame, train: float = 0.7, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Unstratified split by a hash of ``(seed, row_id)``, about ``train`` to the training side."""
    frac = hash_fraction(seed)
    return df.where(frac < train), df.where(frac >= train)


def assemble_features(columns: list[str] = FEATURES) -> VectorAssembler:
    """Packs the feature columns, unscaled, into one vector column ``features``."""
    return VectorAssembler(inputCols=columns, outputCol="features")


def fit_forest(train: DataFrame, num_trees: int = 200, seed: int = 42) -> PipelineModel:
    """A random forest of ``num_trees`` trees predicting ``label``, otherwise with defaults."""
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=num_trees, seed=seed)
    return Pipeline(stages=[assemble_features(), forest]).fit(train.withColumn("label", F.col("label").cast("double")))


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``probability`` (of label 1, a plain number) and ``prediction``."""
    scored = model.transform(df)
    return scored.withColumn("p1", vector_to_array("probability")[1])


def area_under_roc(scored: DataFrame) -> float:
    """Exact area under the ROC curve of the probability of label 1 (no binning)."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(scored.withColumn("label", F.col("label").cast("double"))))


def metrics(scored: DataFrame) -> dict[str, float]:
    """Accuracy, AUC and the majority-class rate on scored rows."""
    row = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                     F.avg((F.col("label") == 1).cast("double")).alias("positive")).first()
    positive = row["positive"] or 0.0
    has_both = 0.0 < positive < 1.0
    return {"test_rows": int(row["n"]),
            "accuracy": float(row["accuracy"]) if row["accuracy"] is not None else None,
            "auc": area_under_roc(scored) if has_both else None,
            "majority_rate": max(positive, 1.0 - positive) if row["n"] else None}


def stored_model_input(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The filled, -1-completed labelled features, stored under ``out`` for training."""
    return store(model_input(labelled_features(spark, folder)), f"{out}/model_input")


def repeat_buyer_forest_evaluation(spark: SparkSession, folder: str, seed: int = 42, num_trees: int = 200,
                                   out_dir: str | None = None) -> DataFrame:
    """Fit the forest on ~70% of the feature rows and report accuracy, AUC and the majority rate.

    The fitted model is saved under ``<out>/model`` for scoring.
    """
    out = report_dir(spark, "repeat_buyer_forest", out_dir)
    state = input_state(spark, folder)
    data = stored_model_input(spark, folder, out)
    train, test = train_test_split(data, seed=seed)
    model = fit_forest(train, num_trees, seed)
    save_forest(spark, model, f"{out}/model", folder, seed, num_trees, state)
    m = metrics(predict(model, test))
    row = (train.count(), m["test_rows"], num_trees, m["accuracy"], m["auc"], m["majority_rate"])
    return spark.createDataFrame(
        [row], "train_rows long, test_rows long, num_trees int, accuracy double, auc double, majority_rate double")


FORESTS_SCHEMA = "folder string, seed int, num_trees int, path string, input string, saved_at timestamp"


def input_state(spark: SparkSession, folder: str) -> str:
    """A digest of the names, sizes and times of the files that a forest is fitted on; no file is opened."""
    files = spark.read.format("binaryFile").load([tables.table_path(folder, name) for name in ("train_pairs", "user_info", "user_log")])
    return str(files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0])


def save_forest(spark: SparkSession, model: PipelineModel, path: str, folder: str, seed: int, num_trees: int, state: str) -> None:
    """Save a fitted forest and note where, so that scoring and importances use the same one.

    ``state`` is the ``input_state`` from before the fit.
    """
    model.save(path)
    (spark.createDataFrame([(folder, seed, num_trees, path, state)], "folder string, seed int, num_trees int, path string, input string")
     .withColumn("saved_at", F.current_timestamp()).write.mode("append").parquet(scratch.work_dir(spark, "forests")))


def forest_for(spark: SparkSession, folder: str, seed: int = 42, num_trees: int = 200,
               model_dir: str | None = None) -> PipelineModel:
    """The forest at ``model_dir``, by default the one last saved for the folder's present files; if there is none, it is fitted and saved."""
    if model_dir:
        return PipelineModel.load(model_dir)
    state = input_state(spark, folder)
    saved = (scratch.read_if_written(spark, scratch.work_dir(spark, "forests"), FORESTS_SCHEMA, declared=True)
             .where((F.col("folder") == folder) & (F.col("seed") == seed) & (F.col("num_trees") == num_trees) & (F.col("input") == state))
             .agg(F.max_by("path", "saved_at")).first()[0])
    if saved:
        return PipelineModel.load(saved)
    out = scratch.fresh_dir(spark, "models")
    train, _ = train_test_split(stored_model_input(spark, folder, out), seed=seed)
    model = fit_forest(train, num_trees, seed)
    save_forest(spark, model, f"{out}/model", folder, seed, num_trees, state)
    return model


def feature_importances(spark: SparkSession, model: PipelineModel, columns: list[str] = FEATURES) -> DataFrame:
    """``feature, importance``: the forest's impurity-based importances, normalised over the features."""
    weights = model.stages[-1].featureImportances.toArray().tolist()
    return spark.createDataFrame([(f, float(w)) for f, w in zip(columns, weights)], "feature string, importance double")


def repeat_buyer_feature_importances(spark: SparkSession, folder: str, seed: int = 42, num_trees: int = 200,
                                     model_dir: str | None = None) -> DataFrame:
    """Impurity-based importance of each of the ten features in the fitted forest."""
    return feature_importances(spark, forest_for(spark, folder, seed, num_trees, model_dir))


def score_test_pairs(spark: SparkSession, folder: str, seed: int = 42, num_trees: int = 200,
                     model_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Probability that each unlabelled pair's user buys from the merchant again.

    Writes ``row_id, user_id, merchant_id, probability`` as CSV under ``out_dir``.
    """
    out = report_dir(spark, "score_test_pairs", out_dir)
    model = forest_for(spark, folder, seed, num_trees, model_dir)
    feats = pair_features(tables.test_pairs(spark, folder), tables.user_info(spark, folder),
                          tables.user_log(spark, folder))
    scored = predict(model, model_input(feats)).select(
        "row_id", "user_id", "merchant_id", F.col("p1").alias("probability"))
    result = store(scored, f"{out}/table")
    write_csv(result.orderBy("row_id"), f"{out}/csv")
    return result


def calibrate(scored: DataFrame, scores: DataFrame) -> DataFrame:
    """``scores`` with ``calibrated``, the rate at which pairs of such a ``probability`` really return.

    It never falls as the probability rises, and is fitted to ``label`` and ``p1`` of
    ``scored``, rows that the forest has not learned from.  Without such rows it is the
    probability itself.  Only the steps of the fitted curve reach the driver.
    """
    points = scored.groupBy(F.col("p1").alias("probability")).agg(F.avg(F.col("label").cast("double")).alias("rate"), F.count(F.lit(1)).cast("double").alias("n"))
    points = store(points, scratch.fresh_dir(scored.sparkSession, "calibration"))
    if points.isEmpty():
        return scores.withColumn("calibrated", F.col("probability"))
    curve = IsotonicRegression(featuresCol="probability", labelCol="rate", weightCol="n", predictionCol="calibrated").fit(points)
    return curve.transform(scores)


def calibrated_repeat_probabilities(spark: SparkSession, folder: str, seed: int = 42, model_dir: str | None = None) -> DataFrame:
    """The scores of the unlabelled pairs as probabilities that match how often such customers return."""
    model = forest_for(spark, folder, seed, model_dir=model_dir)
    _, test = train_test_split(model_input(labelled_features(spark, folder)), seed=seed)
    return calibrate(predict(model, test), score_test_pairs(spark, folder, seed, model_dir=model_dir))


def returning_customers(scores: DataFrame) -> DataFrame:
    """Merchants ranked by the returning customers that scored pairs let expect.

    A pair that was scored more than once counts once, with its mean probability.
    """
    customers = scores.groupBy("merchant_id", "user_id").agg(F.avg("probability").alias("p"))
    merchants = customers.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("p").alias("mean_probability"),
        F.stddev_pop("p").alias("stddev_probability"), F.sum("p").alias("expected_returning"))
    ranked = number_rows(merchants, F.desc("expected_returning"), F.asc("merchant_id"), name="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def repeat_probability_by_merchant(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Mean and spread of the repeat probability of each merchant's unlabelled pairs."""
    return returning_customers(score_test_pairs(spark, folder, model_dir=model_dir))


def targeting_gain(scored: DataFrame, groups: int = 10) -> DataFrame:
    """What share of the repeat buyers is reached by addressing only the best-scored pairs.

    ``scored`` has ``row_id``, ``label`` and ``p1``.  Its rows, best first, are cut
    into ``groups`` whose sizes differ by one at most, larger ones first.
    """
    ranked = number_rows(scored.select("row_id", "label", "p1"), F.desc("p1"), F.asc("row_id"))
    size, larger = divmod(ranked.count(), groups)
    nth = F.col("position") - 1
    head = larger * (size + 1)
    tenth = F.when(nth < head, F.floor(nth / (size + 1))).otherwise(larger + F.floor((nth - head) / max(size, 1))) + 1
    cut = ranked.groupBy(tenth.cast("int").alias("tenth")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("label") == 1).alias("repeat_buyers"), F.avg("p1").alias("mean_probability"))
    # one row for each group
    so_far, whole = Window.orderBy("tenth"), Window.partitionBy()
    return cut.select("*", (F.col("repeat_buyers") / F.col("pairs")).alias("repeat_rate"),
                      (F.sum("repeat_buyers").over(so_far) / F.nullif(F.sum("repeat_buyers").over(whole), F.lit(0))).alias("reached"))


def repeat_buyer_targeting_gain(spark: SparkSession, folder: str, seed: int = 42, model_dir: str | None = None) -> DataFrame:
    """The gain of the evaluated forest on its test rows, by tenths of falling probability."""
    model = forest_for(spark, folder, seed, model_dir=model_dir)
    _, test = train_test_split(model_input(labelled_features(spark, folder)), seed=seed)
    return targeting_gain(predict(model, test))


def holdout_split(spark: SparkSession, folder: str, seed: int = 42, train: float = 0.7) -> DataFrame:
    """Each feature row's side, ``train`` or ``test``, from a hash of ``(seed, row_id)``."""
    rows = labelled_features(spark, folder).select("row_id")
    return rows.select("row_id", F.when(hash_fraction(seed) < train, "train").otherwise("test").alias("side"))


def forest_cross_validation(spark: SparkSession, folder: str, folds: int = 5, seed: int = 42,
                            num_trees: int = 200, out_dir: str | None = None) -> DataFrame:
    """Five-fold cross-validation of the forest: one row of metrics per held-out fold."""
    out = report_dir(spark, "forest_cross_validation", out_dir)
    data = stored_model_input(spark, folder, out).withColumn(
        "fold", (F.floor(hash_fraction(seed) * folds) + 1).cast("int"))
    rows = []
    for k in range(1, folds + 1):
        model = fit_forest(data.where(F.col("fold") != k), num_trees, seed)
        m = metrics(predict(model, data.where(F.col("fold") == k)))
        rows.append((k, m["test_rows"], m["accuracy"], m["auc"], m["majority_rate"]))
    return spark.createDataFrame(
        rows, "fold int, test_rows long, accuracy double, auc double, majority_rate double")


def candidate_models(seed: int = 42) -> dict[str, object]:
    """Classifiers compared on the pair features, all predicting ``label``."""
    return {
        "logistic_regression": LogisticRegression(labelCol="label", featuresCol="features", maxIter=100),
        "linear_svm": LinearSVC(labelCol="label", featuresCol="features", maxIter=100),
        "decision_tree": DecisionTreeClassifier(labelCol="label", featuresCol="features", seed=seed),
        "random_forest": RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=200, seed=seed),
        "gradient_boosted_trees": GBTClassifier(labelCol="label", featuresCol="features", maxIter=50, seed=seed),
    }


def repeat_buyer_model_comparison(spark: SparkSession, folder: str, seed: int = 42,
                                  out_dir: str | None = None) -> DataFrame:
    """Compare several classifiers on the same hash split: accuracy, AUC and majority rate of each.

    AUC uses each model's raw score (probability or margin) for label 1.
    """
    out = report_dir(spark, "repeat_buyer_model_comparison", out_dir)
    data = stored_model_input(spark, folder, out).withColumn("label", F.col("label").cast("double"))
    train, test = train_test_split(data, seed=seed)
    n_train = train.count()
    rows = []
    for name, estimator in candidate_models(seed).items():
        model = Pipeline(stages=[assemble_features(), estimator]).fit(train)
        scored = model.transform(test)
        acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        pos = scored.agg(F.avg("label"), F.count(F.lit(1))).first()
        auc = None
        if pos[0] is not None and 0.0 < pos[0] < 1.0:
            auc = float(BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                                      numBins=0).evaluate(scored))
        majority = max(pos[0], 1 - pos[0]) if pos[0] is not None else None
        rows.append((name, n_train, int(pos[1]), float(acc) if acc is not None else None, auc, majority))
    return spark.createDataFrame(
        rows, "model string, train_rows long, test_rows long, accuracy double, auc double, majority_rate double")
