"""Pair features, the forward fill and the CSV round trip."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cartwheel.operators.fill import forward_fill
from cartwheel.plans import features as fe
from tests.conftest import assert_same, duck, rows_of, sf_dir

CASES = [
    ("pair_features_unfilled", fe.pair_features_unfilled, fe.PAIR_FEATURES_UNFILLED_SQL),
    ("pair_feature_table", fe.pair_feature_table, fe.PAIR_FEATURE_TABLE_SQL),
    ("test_pair_features", fe.test_pair_features, fe.TEST_PAIR_FEATURES_SQL),
    ("pair_feature_csv_roundtrip", fe.pair_feature_csv_roundtrip, fe.PAIR_FEATURE_TABLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql, tmp_out):
    path = sf_dir(folder)
    kwargs = {"out_dir": tmp_out} if "out_dir" in job.__code__.co_varnames else {}
    assert_same(job(spark, path, **kwargs), duck(path), sql)


@pytest.mark.parametrize("buckets", [1, 2, 3, 7, 16])
def test_forward_fill_equals_pandas_ffill(spark, buckets):
    rng = np.random.default_rng(7)
    n = 300
    ids = rng.permutation(np.arange(0, 3 * n, 3))[:n]
    a = rng.integers(0, 5, n).astype(float)
    b = rng.integers(0, 50, n).astype(float)
    a[rng.random(n) < 0.5] = np.nan
    b[rng.random(n) < 0.8] = np.nan
    a[ids == ids.min()] = np.nan  # a leading null stays null
    pdf = pd.DataFrame({"row_id": ids, "a": a, "b": b})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "row_id long, a double, b double")
    got = forward_fill(df, ["a", "b"], "row_id", buckets=buckets).toPandas().sort_values("row_id")
    want = pdf.sort_values("row_id").ffill()
    want["row_id"] = want["row_id"].astype("int64")
    pd.testing.assert_frame_equal(got.reset_index(drop=True), want.reset_index(drop=True), check_dtype=False)


def test_fill_crosses_users_in_row_order(spark):
    rows = [(1, 10, None), (2, 11, 3), (3, 12, None), (4, 10, None), (5, 13, 6)]
    df = spark.createDataFrame(rows, "row_id long, user_id long, f long")
    got = [r["f"] for r in forward_fill(df, ["f"], "row_id", buckets=2).orderBy("row_id").collect()]
    assert got == [None, 3, 3, 3, 6]


@pytest.mark.parametrize("buckets", [3, 16])
def test_large_fill_with_extra_columns_equals_a_plain_window(spark, tmp_path, buckets):
    rows = spark.range(200_000).selectExpr("id AS row_id", "repeat(string(id), 3) AS note",
                                           "CASE WHEN hash(id) % 3 = 0 THEN id END AS a", "CASE WHEN hash(id, 1) % 5000 = 0 THEN id END AS b")
    forward_fill(rows, ["a", "b"], "row_id", buckets).write.parquet(str(tmp_path / "filled"))
    want = rows.selectExpr("row_id", "note", *[f"last_value({c}) IGNORE NULLS OVER (ORDER BY row_id) AS {c}" for c in "ab"])
    assert spark.read.parquet(str(tmp_path / "filled")).exceptAll(want).isEmpty()
