"""The log store by activity day: nothing lost or repeated, and one day read alone."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import log_store
from cartwheel.sources import deliveries, tables
from tests.conftest import assert_same, duck, rows_of, sf_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_store_equals_the_log(spark, folder):
    path = sf_dir(folder)
    assert_same(log_store.log_store_by_day(spark, path), duck(path), log_store.LOG_STORE_BY_DAY_SQL)


def test_stops_and_repeats_change_nothing(spark, tmp_path, monkeypatch):
    log, store = tables.user_log(spark, sf_dir("odd")), str(tmp_path / "store")
    days = log_store.arrival_dates(log)
    assert log_store.deliver(spark, log, store, days[:4]) == days[:4]
    # A stop after the files are written but before they are recorded.
    with monkeypatch.context() as m:
        m.setattr(deliveries, "record", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            log_store.deliver(spark, log, store, days[4:6])
    assert log_store.stored_log(spark, store).count() == log_store.arrived_between(log, days[0], days[3]).count()
    assert log_store.deliver(spark, log, store) == days[4:]
    assert log_store.deliver(spark, log, store) == []
    assert rows_of(log_store.stored_log(spark, store)) == rows_of(log)


def test_one_day_reads_one_folder(spark, tmp_path):
    log, store = tables.user_log(spark, sf_dir("odd")), str(tmp_path / "store")
    log_store.deliver(spark, log, store)
    plan = log_store.stored_log(spark, store).where("time_stamp = 1111")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "(time_stamp" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    # Made unreadable for the test: all files of other days.
    for file in glob.glob(f"{store}/rows/time_stamp=*/*.parquet"):
        if "time_stamp=1111" not in file:
            os.truncate(file, 5)
    assert rows_of(log_store.log_of_day(spark, store, 1111)) == rows_of(log.where("time_stamp = 1111"))
    assert log_store.log_of_day(spark, store, 101).count() == 0


def test_rows_without_a_day(spark, tmp_path):
    log, store = tables.user_log(spark, sf_dir("odd")), str(tmp_path / "store")
    log_store.deliver(spark, log, store)
    assert rows_of(log_store.log_of_day(spark, store, None)) == rows_of(log.where(F.col("time_stamp").isNull()))
