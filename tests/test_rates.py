"""Default-rate arithmetic, including the published report tables expanded back into rows."""

from __future__ import annotations

import pytest

from cardlens.operators.reports import default_rate, default_rate_reports

# Published report rows: (group, total, defaults, per_default).
BY_SEX = [("Female", 591, 218, 37.0), ("Male", 409, 185, 45.0)]
BY_MARRIAGE_EDUCATION = [
    (("Married", "Graduate"), 268, 69, 26.0),
    (("Married", "High School"), 55, 24, 44.0),
    (("Married", "Others"), 4, 2, 50.0),
    (("Married", "University"), 243, 65, 27.0),
    (("Others", "Graduate"), 4, 4, 100.0),
    (("Others", "High School"), 8, 6, 75.0),
    (("Others", "University"), 7, 3, 43.0),
    (("Single", "Graduate"), 123, 71, 58.0),
    (("Single", "High School"), 87, 52, 60.0),
    (("Single", "Others"), 3, 2, 67.0),
    (("Single", "University"), 198, 105, 53.0),
]
BY_DELAY = [(0.0, 356, 141, 40.0), (1.0, 552, 218, 39.0), (2.0, 85, 41, 48.0), (3.0, 4, 2, 50.0), (4.0, 3, 1, 33.0)]


def expand(spark, rows, columns, schema):
    data = []
    for group, total, defaults, _ in rows:
        key = group if isinstance(group, tuple) else (group,)
        data += [(*key, 1 if i < defaults else 0) for i in range(total)]
    return spark.createDataFrame(data, schema + ", defaulted int")


@pytest.mark.parametrize(
    "rows, columns, schema",
    [
        (BY_SEX, ["sex_name"], "sex_name string"),
        (BY_MARRIAGE_EDUCATION, ["marriage_name", "edu_name"], "marriage_name string, edu_name string"),
        (BY_DELAY, ["avg_pay_dur"], "avg_pay_dur double"),
    ],
)
def test_published_tables_round_trip(spark, rows, columns, schema):
    out = default_rate(expand(spark, rows, columns, schema), columns).collect()
    got = [(tuple(r[c] for c in columns), r.total, r.defaults, r.per_default) for r in out]
    want = [((g if isinstance(g, tuple) else (g,)), t, d, p) for g, t, d, p in rows]
    assert got == want  # also checks the ascending order by group columns


def test_rate_multiplies_before_dividing(spark):
    df = spark.createDataFrame([("x", 1 if i < 23 else 0) for i in range(40)], "g string, defaulted int")
    assert default_rate(df, ["g"]).collect()[0].per_default == 58.0


def test_combined_reports_label_and_total(spark):
    df = spark.createDataFrame(
        [("Male", "Single", "Graduate", 0.5, 1), ("Female", "Married", "Graduate", 0.5, 0), ("Female", "Single", "Others", 1.0, 1)],
        "sex_name string, marriage_name string, edu_name string, avg_pay_dur double, defaulted int",
    )
    out = default_rate_reports(df).collect()
    by_report = {}
    for r in out:
        by_report.setdefault(r.report, []).append(r)
    assert set(by_report) == {"sex", "marriage_education", "pay_duration"}
    for rows in by_report.values():
        assert sum(r.total for r in rows) == 3 and sum(r.defaults for r in rows) == 2
    assert all(r.marriage_name is None and r.avg_pay_dur is None for r in by_report["sex"])


def test_sql_report_over_published_view_matches(spark):
    from cardlens.operators.sql import default_rate_sql, publish

    df = expand(spark, BY_MARRIAGE_EDUCATION, ["marriage_name", "edu_name"], "marriage_name string, edu_name string")
    view = publish(df, "rates_test_accounts")
    by = ["marriage_name", "edu_name"]
    assert default_rate_sql(spark, view, by).collect() == default_rate(df, by).collect()
