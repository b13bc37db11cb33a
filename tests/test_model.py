"""The repeat-buyer model: split properties, metrics ranges, importances, scores."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import model as mo
from tests.conftest import sf_dir


def test_split_is_disjoint_complete_and_stable(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "row_id")
    train, test = mo.train_test_split(df, seed=42)
    n_train, n_test = train.count(), test.count()
    assert n_train + n_test == 20000
    assert train.join(test, "row_id").count() == 0
    assert 0.27 <= n_test / 20000 <= 0.33
    again = mo.train_test_split(df.repartition(13), seed=42)[1]
    assert sorted(r[0] for r in again.collect()) == sorted(r[0] for r in test.collect())


def test_holdout_split_on_features(spark):
    sides = mo.holdout_split(spark, sf_dir("sf0.1"))
    rows = sides.collect()
    assert len({r["row_id"] for r in rows}) == len(rows) >= 1000
    share = sum(r["side"] == "test" for r in rows) / len(rows)
    assert 0.27 <= share <= 0.33


def test_forest_evaluation_and_scoring(spark, tmp_out):
    path = sf_dir("sf0.01")
    ev = mo.repeat_buyer_forest_evaluation(spark, path, out_dir=tmp_out).first()
    n = spark.read.parquet(f"{path}/train_pairs.parquet").count()
    assert ev["train_rows"] + ev["test_rows"] == n
    assert ev["num_trees"] == 200
    for m in ("accuracy", "auc", "majority_rate"):
        assert 0.0 <= ev[m] <= 1.0
    assert ev["accuracy"] >= ev["majority_rate"] - 0.1

    imps = mo.repeat_buyer_feature_importances(spark, path, model_dir=f"{tmp_out}/model").collect()
    assert len(imps) == 10 and abs(sum(r["importance"] for r in imps) - 1.0) < 1e-9
    assert all(0.0 <= r["importance"] <= 1.0 for r in imps)

    scores = mo.score_test_pairs(spark, path, model_dir=f"{tmp_out}/model", out_dir=f"{tmp_out}/scores")
    rows = scores.collect()
    pairs = spark.read.parquet(f"{path}/test_pairs.parquet").count()
    assert len(rows) == pairs == len({r["row_id"] for r in rows})
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)


def test_cross_validation_folds_cover_input(spark, tmp_out):
    path = sf_dir("sf0.01")
    folds = mo.forest_cross_validation(spark, path, out_dir=tmp_out).collect()
    n = spark.read.parquet(f"{path}/train_pairs.parquet").count()
    assert sorted(r["fold"] for r in folds) == [1, 2, 3, 4, 5]
    assert sum(r["test_rows"] for r in folds) == n
    for r in folds:
        for m in ("accuracy", "majority_rate"):
            assert 0.0 <= r[m] <= 1.0


def best_steps(points: list[tuple[float, int]]) -> dict[float, float]:
    """The rising function closest to the labels: at each place, the greatest over starts of the least mean up to an end."""
    places = sorted({p for p, _ in points})
    mean = lambda low, high: (lambda v: sum(v) / len(v))([label for p, label in points if low <= p <= high])
    return {x: max(min(mean(low, high) for high in places if high >= x) for low in places if low <= x) for x in places}


def test_calibration_is_the_closest_rising_function(spark):
    points = [(p / 20, int((p * 7 + i) % 20 < p)) for p in range(2, 19) for i in range(1 + p % 3)]
    places = [0.0, *sorted({p for p, _ in points}), 0.333, 1.0]
    scores = spark.createDataFrame([(i, p) for i, p in enumerate(places)], "row_id long, probability double")
    got = {r.probability: r.calibrated for r in mo.calibrate(spark.createDataFrame(points, "p1 double, label int"), scores).collect()}
    want = best_steps(points)
    assert all(abs(got[p] - want[p]) < 1e-9 for p in want)
    assert got[0.0] == got[min(want)] and got[1.0] == got[max(want)] and got[0.3] <= got[0.333] <= got[0.35]
    none = mo.calibrate(spark.createDataFrame([], "p1 double, label int"), scores)
    assert all(r.calibrated == r.probability for r in none.collect())


def test_changed_input_gets_a_new_forest(spark, tmp_path):
    folder = str(tmp_path / "tables")
    shutil.copytree(sf_dir("sf0.001"), folder, copy_function=shutil.copyfile)  # writable, even if the tables are not
    importances = lambda: mo.feature_importances(spark, mo.forest_for(spark, folder, num_trees=3)).collect()
    first = importances()
    saved = lambda: spark.read.parquet(mo.scratch.work_dir(spark, "forests")).where(F.col("folder") == folder).count()
    assert importances() == first and saved() == 1
    shutil.copy(f"{sf_dir('sf0.01')}/train_pairs.parquet", f"{folder}/train_pairs.parquet")
    assert importances() != first and saved() == 2


def test_model_comparison_uses_one_split(spark, tmp_out):
    rows = mo.repeat_buyer_model_comparison(spark, sf_dir("sf0.001"), out_dir=tmp_out).collect()
    assert {r.model for r in rows} == set(mo.candidate_models()) and len({(r.train_rows, r.test_rows, r.majority_rate) for r in rows}) == 1
