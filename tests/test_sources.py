"""Readers and sinks: round trips and malformed delivered files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartwheel.functions.codes import cast_codes
from cartwheel.schemas import LOG_HEADER
from cartwheel.sources import files, sinks


def write_text(path, text):
    with open(path, "w") as fh:
        fh.write(text)


def test_csv_with_repeated_header_short_line_and_float_code(spark, tmp_path):
    path = str(tmp_path / "log.csv")
    # made-up export rows: a repeated header, a short line, a blank line and a code written 2.0
    write_text(path, LOG_HEADER + "\n1,10,5,100,7,1111,2.0\n" + LOG_HEADER + "\n1,10\n\n2,11,6,100,,0511,1\n")
    df = files.read_csv(spark, path)
    assert df.columns == LOG_HEADER.split(",")
    typed = cast_codes(df, ["time_stamp", "action_type"])
    rows = sorted(((r["user_id"], r["time_stamp"], r["action_type"]) for r in typed.collect()), key=repr)
    # the repeated header is data to the CSV reader and casts to null codes
    assert rows == sorted([("1", 1111, 2), ("1", None, None), ("2", 511, 1), ("user_id", None, None)], key=repr)
    lines = files.drop_header_lines(files.read_lines(spark, path), LOG_HEADER)
    assert lines.where(F.col("value") == LOG_HEADER).count() == 0 and lines.count() == 4


def test_key_list_ignores_blanks_and_repeats(spark, tmp_path):
    path = str(tmp_path / "skip.txt")
    write_text(path, "3\n\n5.0\n3.0\n 9007199254740993 \n  \n")
    assert sorted(r[0] for r in files.read_key_list(spark, path).collect()) == [3, 5, 9007199254740993]
    for line in ("junk", "2.5"):
        write_text(str(tmp_path / f"{line}.txt"), f"3\n{line}\n")
        with pytest.raises(Exception, match="not an id"):
            files.read_key_list(spark, str(tmp_path / f"{line}.txt")).collect()
    with pytest.raises(Exception):
        files.read_key_list(spark, str(tmp_path / "missing.txt")).collect()


def test_empty_csv_reads_no_rows(spark, tmp_path):
    path = str(tmp_path / "empty.csv")
    write_text(path, "")
    assert files.read_csv(spark, path).count() == 0


def test_tuples_and_ranked_file_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, 5, 2), (2, 3, 1), (3, 1, 3)], "rank int, key long, value long")
    sinks.write_ranked_file(df, str(tmp_path / "ranked"), "key", "value", "rank")
    parts = [p for p in os.listdir(tmp_path / "ranked") if p.startswith("part-")]
    assert len(parts) == 1
    assert open(tmp_path / "ranked" / parts[0]).read().splitlines() == ["(5,2)", "(3,1)", "(1,3)"]
    sinks.write_tuples(df, str(tmp_path / "tuples"), "key", "value")
    back = sorted(r[0] for r in spark.read.text(str(tmp_path / "tuples")).collect())
    assert back == ["(1,3)", "(3,1)", "(5,2)"]


def test_csv_round_trip_keeps_whole_numbers_and_nulls(spark, tmp_path):
    df = spark.createDataFrame([(1, 3, None), (2, None, 7)], "row_id long, age_range int, total_logs long")
    sinks.write_csv(df, str(tmp_path / "csv"))
    back = files.read_csv_inferred(spark, str(tmp_path / "csv"))
    assert sorted(tuple(r) for r in back.collect()) == [(1, 3, None), (2, None, 7)]
