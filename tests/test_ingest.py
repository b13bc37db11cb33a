"""Raw log-line parsing: SQL agreement, hand-built odd lines, and the ingest round trip."""

from __future__ import annotations

import pytest

from cartwheel.plans import ingest as ing
from cartwheel.sources.log_lines import parse_log_lines
from tests.conftest import assert_same, duck, rows_of, sf_dir

CASES = [
    ("log_line_rejects", ing.log_line_rejects, ing.LOG_LINE_REJECTS_SQL),
    ("log_file_summary", ing.log_file_summary, ing.LOG_FILE_SUMMARY_SQL),
    ("raw_line_tokens", ing.raw_line_tokens, ing.RAW_LINE_TOKENS_SQL),
    ("top_items_from_raw_lines", ing.top_items_from_raw_lines, ing.TOP_ITEMS_FROM_RAW_LINES_SQL),
    ("ingest_log_lines", ing.ingest_log_lines, ing.INGEST_LOG_LINES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql, tmp_out):
    path = sf_dir(folder)
    kwargs = {"out_dir": tmp_out} if "out_dir" in job.__code__.co_varnames else {}
    assert_same(job(spark, path, **kwargs), duck(path), sql)


def test_hand_built_lines(spark):
    header = "user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type"
    # made-up lines covering each rule of the parser
    lines = [
        ("f", 1, header + "\r"),
        ("f", 2, "1,10,5,100,7,0511,2.0\r"),
        ("f", 3, " 1 , 10 ,5,100,,1111, 3 "),
        ("f", 4, ""),
        ("f", 5, "   \r"),
        ("f", 6, "1,10,5,100,7,1111"),
        ("f", 7, "1,10,5,100,7,1111,2,9"),
        ("f", 8, ",10,5,100,7,1111,2"),
        ("f", 9, "1,10,5,100,7,1111,2.5"),
        ("f", 10, "1,99999999999999999999,5,100,7,1111,2"),
        ("f", 11, "  " + header + "  "),
        ("f", 12, "1,x,5,100,7,1111,2"),
        ("f", 13, "1,10,5,100,7,1111,2\r\r"),
        ("f", 14, "über,10,5,100,7,1111,2"),
    ]
    df = spark.createDataFrame(lines, "source_file string, line_no long, line string")
    got = {r["line_no"]: r for r in parse_log_lines(df).collect()}
    reasons = {n: got[n]["reason"] for n in got}
    assert reasons == {1: "header", 2: None, 3: None, 4: "blank", 5: "blank", 6: "field_count",
                       7: "field_count", 8: "bad_value", 9: "bad_value", 10: "bad_value", 11: "header",
                       12: "bad_value", 13: "bad_value", 14: "bad_value"}
    assert (got[2]["time_stamp"], got[2]["action_type"]) == (511, 2)
    assert (got[3]["user_id"], got[3]["item_id"], got[3]["brand_id"], got[3]["action_type"]) == (1, 10, None, 3)


def test_each_line_is_split_once_and_lines_without_a_user_can_count(spark):
    # made-up lines, one of them without a user
    df = spark.createDataFrame([("f", 1, ",10,5,100,7,1111,2"), ("f", 2, "1,10,5,100,7,1111,2")],
                               "source_file string, line_no long, line string")
    assert [r["line_no"] for r in ing.accepted_rows(parse_log_lines(df)).collect()] == [2]
    assert ing.accepted_rows(parse_log_lines(df, required=())).count() == 2
    stored = ing.rejected_lines(parse_log_lines(spark.read.parquet(f"{sf_dir('odd')}/log_lines.parquet")))
    plan = stored._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_ingest_covers_every_line_once(spark, tmp_out):
    path = sf_dir("odd")
    accepted = ing.ingest_log_lines(spark, path, out_dir=tmp_out)
    quarantine = ing.read_quarantine(spark, tmp_out)
    keys = [(r[0], r[1]) for r in rows_of(accepted.select("source_file", "line_no"))]
    keys += [(r[0], r[1]) for r in rows_of(quarantine.select("source_file", "line_no"))]
    total = spark.read.parquet(f"{path}/log_lines.parquet").select("source_file", "line_no").distinct().count()
    assert len(keys) == len(set(keys)) == total
    # independent of how the lines are split among tasks
    again = ing.ingest_lines(spark.read.parquet(f"{path}/log_lines.parquet").repartition(7), f"{tmp_out}/again")
    assert again.accepted == accepted.count()
