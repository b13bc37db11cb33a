"""The reports from delivered exports: their text lines, and lists that must not be ignored."""

import glob

import pytest

from cartwheel.plans.exports import sale_day_reports_from_exports

# Exports made up for the test: user 1 is 20 years old and female, user 2 is on the skip list.
LOG = """user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type
1,10,1,5,1,1111,2
1,10,1,5,1,1111,0
2,11,1,6,,1111,2
2,11,1,6,,1111,3
3,,1,5,1,1111.0,2
"""
PROFILES = "user_id,age_range,gender\n1,2.0,0.0\n2,,1\n3,3,1\n"


@pytest.fixture
def exports(tmp_path):
    def write(skip: str) -> list[str]:
        for name, text in (("log", LOG), ("profiles", PROFILES), ("skip", skip)):
            (tmp_path / name).write_text(text)
        return [str(tmp_path / name) for name in ("log", "profiles", "skip")]
    return write


def test_lines_of_each_report(spark, exports, tmp_path):
    rows = sale_day_reports_from_exports(spark, *exports("2.0\n\n"), out_dir=str(tmp_path / "out")).collect()
    lines = {name: "".join(open(f).read() for f in sorted(glob.glob(f"{tmp_path}/out/{name}/part-*"))).split() for name in {r.report for r in rows}}
    third, rest = "0.3333333333333333", "0.6666666666666666"
    assert lines == {
        "top_items_sale_day": ["(11,2)", "(10,1)"], "top_merchants_young_buyers": ["(5,2)"], "top_merchants_excluding_listed_users": ["(5,2)"],
        "purchase_share_by_gender": [f"(0,{third})", f"(1,{rest})"], "buyer_share_by_gender": [f"(0,{third})", f"(1,{rest})"],
        "purchase_share_by_age": ["(2,0.5)", "(3,0.5)"], "buyer_share_by_age": ["(2,0.5)", "(3,0.5)"]}


@pytest.mark.parametrize("skip", ["2\nnobody\n", "2.5\n"])
def test_a_line_that_is_no_id_fails(spark, exports, skip):
    with pytest.raises(Exception, match="not an id"):
        sale_day_reports_from_exports(spark, *exports(skip))


def test_a_missing_list_fails(spark, exports):
    log, profiles, skip = exports("")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        sale_day_reports_from_exports(spark, log, profiles, f"{skip}-missing")
