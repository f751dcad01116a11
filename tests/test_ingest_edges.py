"""Edge lines through ingest, features and decoding (all lines made up for the tests)."""

from __future__ import annotations

import pytest
from conftest import data_dir

from cardlens.functions.features import LEGACY_SEX_LETTER_CODES
from cardlens.operators import decode, ingest
from cardlens.operators.features import account_features
from cardlens.plans.accounts import dimensions_of

EDGE_LINES = [
    "CUSTID,LIMIT_BAL,SEX",
    "1,20000,2,2,1,24,2,2,-1,-1,-2,-2,600,600,600,600,600,600,300,300,300,300,300,300,1",
    "2,50000,M,1,2,25,1,1,1,1,1,1,7,7,7,7,7,7,1,1,1,1,1,1,0",
    "3,50000,F,1,1,35,0,0,0,0,0,0,99,99,99,99,99,99,75,75,75,75,75,75,1",
    "4,80000,1,3,3,44,-2,-2,-2,-2,-2,-2,0,0,0,0,0,0,10,10,10,10,10,10,1",
    "aaaaa,junk",
    "5,5e+05,2,4,2,65,3,-3,2,-2,1,-1,-199,-199,-199,-199,-199,-199,0,0,0,0,0,0,0",
    "6,10000,1,5,1,30,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0",
    "7,10000,2,2,0,30,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,1",
    "8,30000,2,2,1,29,1,1,1,0,0,0,99,99,99,99,99,99,12,12,12,12,12,12,0,extra",
]

GOOD_TAIL = ",1,2,1,30,0,0,0,0,0,0,1,1,1,1,1,1,1,1,1,1,1,1,0"
BAD_LINES = [
    "",
    "   ",
    "9,1000,1,2,1,30,0,0,0,0,0,0,1,1,1,1,1,1,1,1,1,1,1,1",  # 24 fields
    "10,,1,2,1,30,0,0,0,0,0,0,1,1,1,1,1,1,1,1,1,1,1,1,0",  # empty field
    '11,"1000"' + GOOD_TAIL,  # quoted number
    "12,1000,f,2,1,30,0,0,0,0,0,0,1,1,1,1,1,1,1,1,1,1,1,1,0",  # lower-case sex
    "custid,limit_bal,sex,education,marriage,age,p1,p2,p3,p4,p5,p6,b1,b2,b3,b4,b5,b6,a1,a2,a3,a4,a5,a6,d",
    "13,1000,1,1.5,1,30,0,0,0,0,0,0,1,1,1,1,1,1,1,1,1,1,1,1,0",  # fractional code
    "14,1000,1,2,1,30,0,0,0,0,0,0,NaN,1,1,1,1,1,1,1,1,1,1,1,0",
    "15,1000,1,2,1,30,0,0,0,0,0,0,1,1,1,1,1,1,1,1,1,1,1,1,0\r",  # trailing carriage return
    "１6,1000,1,2,1,30,0,0,0,0,0,0,1,1,1,1,1,1,1,1,1,1,1,1,0",  # full-width digit
    " 17,1000,1,2,1,30,0,0,0,0,0,0,1,1,1,1,1,1,1,1,1,1,1,1,0",  # leading space
    "18,1000,1,2,1,30,0,0,0,0,0,0,1,1,1,1,1,1,1,1,1,1,1,1,2",  # label not 0/1
    "19,Infinity,1,2,1,30,0,0,0,0,0,0,1,1,1,1,1,1,1,1,1,1,1,1,0",
    "20,1e400,1,2,1,30,0,0,0,0,0,0,1,1,1,1,1,1,1,1,1,1,1,1,0",  # overflows to infinity
    "21,1000,1,99999999999,1,30,0,0,0,0,0,0,1,1,1,1,1,1,1,1,1,1,1,1,0",  # code out of int range
]


def lines_df(spark, values):
    rows = [(i + 1, "exports/test.csv", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, value string")


@pytest.fixture(scope="module")
def dims(spark):
    return dimensions_of(spark, data_dir("sf0.001")).persist()


def test_edge_lines_give_expected_features(spark):
    feats = {r.cust_id: r for r in account_features(ingest.ingest_accounts(lines_df(spark, EDGE_LINES))).collect()}
    assert sorted(feats) == [1, 2, 3, 4, 5, 6, 7, 8]
    expected = {
        1: (2, 20.0, 1 / 3, 600.0, 300.0, 50.0),
        2: (1, 30.0, 1.0, 7.0, 1.0, 25.0),
        3: (2, 40.0, 0.0, 99.0, 75.0, 75.0),
        4: (1, 40.0, 2.0, 0.0, 10.0, 100.0),
        5: (2, 70.0, 0.0, 199.0, 0.0, 0.0),
        6: (1, 30.0, 0.0, 0.0, 0.0, 0.0),
        7: (2, 30.0, 0.0, 0.0, 0.0, 0.0),
        8: (2, 30.0, 0.5, 99.0, 12.0, 0.0),
    }
    for cust, (sex, age, dur, bill, paid, pct) in expected.items():
        r = feats[cust]
        assert (r.sex, r.age, r.avg_bill_amt, r.avg_pay_amt, r.per_paid) == (sex, age, bill, paid, pct)
        assert r.avg_pay_dur == pytest.approx(dur)


def test_unknown_codes_drop_at_decoding(spark, dims):
    feats = account_features(ingest.ingest_accounts(lines_df(spark, EDGE_LINES)))
    enriched = decode.enrich(feats, dims).collect()
    assert sorted(r.cust_id for r in enriched) == [1, 2, 3, 4, 5, 8]
    legacy = decode.enrich(
        account_features(ingest.ingest_accounts(lines_df(spark, EDGE_LINES)), LEGACY_SEX_LETTER_CODES), dims
    ).collect()
    assert sorted(r.cust_id for r in legacy) == [1, 2, 4, 5, 8]


def test_bad_lines_are_quarantined_not_ingested(spark):
    df = lines_df(spark, EDGE_LINES + BAD_LINES)
    good = {r.line_id for r in ingest.ingest_accounts(df).collect()}
    bad = {r.line_id: r.reason for r in ingest.bad_line_quarantine(df).collect()}
    n_edge = len(EDGE_LINES)
    assert set(bad) == set(range(n_edge + 1, n_edge + len(BAD_LINES) + 1))
    assert not good & set(bad)
    assert all(reason for reason in bad.values())
    # kept lines = good + bad, headers and junk are in neither
    kept = {r.line_id for r in ingest.drop_junk_lines(df).collect()}
    assert kept == good | set(bad)


def test_extra_fields_and_exponents_parse(spark):
    line = "30,2e+04,M,1,2,25.0,0,0,0,0,0,0,1,1,1,1,1,1,1,1,1,1,1,1,1" + ",x" * 300
    rows = ingest.ingest_accounts(lines_df(spark, [line])).collect()
    assert len(rows) == 1 and rows[0].limit_bal == 20000.0 and rows[0].sex == "M" and rows[0].defaulted == 1


def test_strict_mode_fails_naming_a_bad_line(spark):
    df = lines_df(spark, EDGE_LINES + BAD_LINES)
    with pytest.raises(ingest.BadLineError, match=r"bad account line \d+"):
        ingest.ingest_accounts(df, on_error="fail")


def test_strict_mode_ignores_headers_and_junk(spark):
    df = lines_df(spark, EDGE_LINES)
    assert ingest.ingest_accounts(df, on_error="fail").count() == 8


def test_file_summary_adds_up(spark):
    df = lines_df(spark, EDGE_LINES + BAD_LINES)
    r = ingest.file_load_summary(df).collect()[0]
    assert r.lines == len(EDGE_LINES) + len(BAD_LINES)
    assert r.header_lines + r.junk_lines + r.good_lines + r.bad_lines == r.lines
    assert (r.header_lines, r.junk_lines, r.good_lines) == (1, 1, 8)


def test_raw_export_text_files_ingest_like_the_lines_table(spark, scratch):
    from cardlens.sources.lines import read_export_files

    path = f"{scratch}/exports"
    spark.createDataFrame([(v,) for v in EDGE_LINES + BAD_LINES], "value string").coalesce(1).write.text(path)
    lines = read_export_files(spark, path)
    assert lines.count() == len(EDGE_LINES) + len(BAD_LINES)
    assert lines.select("line_id").distinct().count() == lines.count()
    got = sorted(r.cust_id for r in ingest.ingest_accounts(lines).collect())
    assert got == [1, 2, 3, 4, 5, 6, 7, 8]


def test_a_record_that_lacks_a_field_keeps_the_other(spark):
    from cardlens.operators.decode import dimension_table
    from cardlens.sources.codes import json_dimensions

    records = [
        ("sex", "{'sexId': '3.0'}"),
        ("sex", "{'sexName': 'Unknown'}"),
        ("sex", "{'sexId': '1.0', 'sexName': 'Male'}"),
        ("sex", "{'eduId': '1.0', 'eduName': 'Graduate'}"),
    ]
    dims = json_dimensions(spark.createDataFrame(records, "dimension string, record string"))
    assert [(r.code, r.name) for r in dims.collect()] == [(3, None), (None, "Unknown"), (1, "Male"), (None, None)]
    # Only a record with both decodes anything.
    assert [tuple(r) for r in dimension_table(dims, "sex").collect()] == [(1, "Male")]


def test_stray_blanks_and_quotes_are_repaired(spark):
    from cardlens.operators.ingest import repair_bad_lines

    good = ["7", "100", "M", "1", "1", "30"] + ["0"] * 18 + ["1"]

    def line(**changes):
        return ",".join(changes.get(f"f{i}", field) for i, field in enumerate(good))

    values = {
        1: line(f0=' "7"', f2='"F"\t', f24="1\r"),
        2: line(f1='"1e2"') + ',more,"',
        3: line(),  # good already
        4: line(f2='""M""'),
        5: line(f2=' "m" '),
        6: line(f2='" M"'),
        7: ",".join(good[:24]) + " ",
        8: line(f1='"'),
    }
    rows = [(i, "f", i, v) for i, v in values.items()]
    found = repair_bad_lines(spark.createDataFrame(rows, "line_id long, file_name string, line_no int, value string")).collect()
    assert {(r.line_id, r.cust_id, r.limit_bal, r.sex, r.defaulted) for r in found} == {(1, 7, 100.0, "F", 1), (2, 7, 100.0, "M", 1)}
