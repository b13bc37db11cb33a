"""Merging arrival dates into the stored pair table."""

from __future__ import annotations

import glob
import os

import pytest

from cartwheel.operators.activity import pair_activity
from cartwheel.plans import upsert
from cartwheel.plans.log_store import arrival_dates, arrived_between
from cartwheel.sources import deliveries, tables
from tests.conftest import rows_of, sf_dir


def test_merged_table_equals_one_pass_aggregate(spark, tmp_path, monkeypatch):
    log = tables.user_log(spark, sf_dir("odd"))
    store = str(tmp_path / "store")
    days = arrival_dates(log)
    # a daily merge for the first days, then a stop
    for day in days[:3]:
        assert upsert.merge_arrivals(spark, log, store, [day]) == [day]
    assert deliveries.batches(spark, store) == {d.isoformat() for d in days[:3]}
    # an interrupted merge: its facts are written, its record is not
    with monkeypatch.context() as m:
        m.setattr(deliveries, "record", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upsert.merge_arrivals(spark, log, store, days[3:5])
    assert rows_of(upsert.current_activity(spark, store)) == rows_of(pair_activity(arrived_between(log, days[0], days[2])))
    # restart: the rest as a backlog
    upsert.merge_arrivals(spark, log, store)
    want = rows_of(pair_activity(log))
    assert rows_of(upsert.current_activity(spark, store)) == want
    # rerunning merged dates changes nothing
    before = len(deliveries.commits(spark, store))
    assert upsert.merge_arrivals(spark, log, store, days[:5]) == []
    assert len(deliveries.commits(spark, store)) == before
    assert rows_of(upsert.current_activity(spark, store)) == want


def test_a_merge_writes_the_touched_pairs_alone(spark, tmp_path):
    log, store = tables.user_log(spark, sf_dir("odd")), str(tmp_path / "store")
    days = arrival_dates(log)
    upsert.merge_arrivals(spark, log, store, days[:20])
    before = set(glob.glob(f"{store}/rows/*"))
    upsert.merge_arrivals(spark, log, store, [days[20]])
    new = set(glob.glob(f"{store}/rows/*")) - before
    touched = arrived_between(log, days[20], days[20]).dropna(subset=upsert.PAIR).select(*upsert.PAIR).distinct()
    assert len(new) == 1 and rows_of(spark.read.parquet(*new).select(*upsert.PAIR).distinct()) == rows_of(touched)


def test_gathered_deliveries_are_merged(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "k long, n long"
    total = lambda rows: rows.groupBy("k").agg({"n": "sum"}).toDF("k", "n")
    for i in range(10):
        assert deliveries.add(spark.createDataFrame([(1, 1), (i, 1)], schema), path, str(i))
        assert not deliveries.add(spark.createDataFrame([(1, 1)], schema), path, str(i))
        deliveries.compact(spark, path, schema, total, gathered=3)
    assert rows_of(total(deliveries.stored(spark, path, schema))) == sorted([(1, 11), *((i, 1) for i in (0, *range(2, 10)))], key=repr)
    # Nine of ten are one delivery of the second level by now; the folders of the others are no longer read.
    assert len(spark.read.schema(schema).parquet(f"{path}/rows").inputFiles()) > 2 * len(deliveries.stored(spark, path, schema).inputFiles())
    assert deliveries.stored(spark, os.path.join(path, "none"), schema).count() == 0


def test_report_bundle_writes_each_report_and_replaces_on_rerun(spark, tmp_path):
    import os
    from cartwheel.plans import bundle
    folder = sf_dir("sf0.01")
    out = str(tmp_path / "bundle")
    first = dict(bundle.sale_day_report_bundle(spark, folder, out_dir=out).collect())
    second = dict(bundle.sale_day_report_bundle(spark, folder, out_dir=out).collect())
    assert first == second and len(first) == 7
    assert first["top_items_sale_day"] == 100
    assert sorted(os.listdir(out)) == sorted(first)
    stored = spark.read.parquet(f"{out}/top_items_sale_day/table").count()
    assert stored == first["top_items_sale_day"]
