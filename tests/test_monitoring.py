"""Jobs that watch the model and its data, against brute-force versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from conftest import data_dir
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from cardlens.operators.drift import distribution_drift
from cardlens.operators.independence import chi_squared_tail, independence_tests
from cardlens.operators.ordered import WHOLE_KEY, running_max, with_range_chunks
from cardlens.operators.outcomes import outcome_snapshots
from cardlens.operators.reconcile import reconcile
from cardlens.plans import monitoring
from cardlens.plans import outcomes as plans
from cardlens.schema import ACCOUNT_FEED_SCHEMA, CODE_RECORDS_SCHEMA, DEFAULT_OUTCOMES_SCHEMA

BASE = dt.datetime(2026, 3, 1)


def made_up_feed(draw, n, customers=4):
    """Snapshots of few customers, half of them of customer 0; some are loaded late, invalid or resent."""
    rows = []
    for record in range(n):
        extracted = BASE + dt.timedelta(hours=draw.randrange(500))
        loaded = extracted + dt.timedelta(hours=draw.choice([0, 1, 200]))
        customer = draw.choice([0, draw.randrange(customers), None if record % 50 == 0 else 1])
        row = (record, 20260301, extracted, loaded, customer, 1.0, draw.choice(["M", "2", "f"]), 1, 2, 40.0, *([0.0] * 18), 0)
        rows += [row] * draw.choice([1, 1, 1, 3])
    return rows


def snapshot_at(feed, customer, time):
    known = [r for r in feed if r[4] == customer and customer is not None and r[6] != "f" and r[3] <= time]
    best = max(known, key=lambda r: (r[2], r[3], r[0]), default=None)
    return (best[0], best[2]) if best else (None, None)


def test_outcomes_meet_the_snapshot_of_their_time(spark):
    draw = random.Random(4)
    feed = made_up_feed(draw, 400)
    outcomes = [
        (i, draw.choice([0, 0, 1, 2, 3, 9]), draw.choice([0, 1, None]), BASE + dt.timedelta(hours=draw.randrange(800))) for i in range(300)
    ]
    feed_df = spark.createDataFrame(feed, ACCOUNT_FEED_SCHEMA).repartition(5)
    found = outcome_snapshots(spark.createDataFrame(outcomes, DEFAULT_OUTCOMES_SCHEMA), feed_df)
    expected = {(i, c, at, d, *snapshot_at(feed, c, at)) for i, c, d, at in outcomes if d is not None}
    assert {tuple(r[c] for c in ("outcome_id", "cust_id", "recorded_at", "defaulted", "record_id", "extracted_at")) for r in found.collect()} == expected
    # Rows loaded after an outcome never change its snapshot.
    cut = BASE + dt.timedelta(hours=400)
    early = [o for o in outcomes if o[3] < cut]
    before = outcome_snapshots(spark.createDataFrame(early, DEFAULT_OUTCOMES_SCHEMA), feed_df.where(F.col("loaded_at") < cut))
    after = outcome_snapshots(spark.createDataFrame(early, DEFAULT_OUTCOMES_SCHEMA), feed_df)
    assert sorted(before.collect(), key=str) == sorted(after.collect(), key=str)


def test_outcome_snapshots_reads_the_feed_once(spark):
    found = plans.outcome_snapshots(spark, data_dir("sf0.001"))
    assert "FileScan" not in found._jdf.queryExecution().executedPlan().toString()


def test_enriched_snapshots_holds_each_valid_record_once(spark, scratch):
    feed = made_up_feed(random.Random(9), 300)
    # Made up: an education code without a record, and rows that lack an account field.
    feed = [(*r[:7], 7 if r[0] % 9 == 0 else r[7], None if r[0] % 11 == 0 else r[8], *r[9:]) for r in feed]
    codes = [("sex", "{'sexId': '1', 'sexName': 'A'}"), ("sex", "{'sexId': '2', 'sexName': 'B'}")]
    codes += [("education", "{'eduId': '1', 'eduName': 'C'}"), ("marriage", "{'marriageId': '2', 'marriageName': 'D'}")]
    spark.createDataFrame(feed, ACCOUNT_FEED_SCHEMA).repartition(4).write.parquet(f"{scratch}/account_feed.parquet")
    spark.createDataFrame(codes, CODE_RECORDS_SCHEMA).write.parquet(f"{scratch}/code_records.parquet")
    found = monitoring.enriched_snapshots(spark, scratch)
    want = {(r[0], r[2], r[4]) for r in feed if r[4] is not None and r[6] != "f" and r[7] == 1 and r[8] == 2}
    assert sorted((r.record_id, r.extracted_at, r.cust_id) for r in found.collect()) == sorted(want)
    # Copies are told apart by their features; the history behind these is not shuffled.
    assert "first(pay_1" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_running_max_summarizes_only_keys_that_are_cut(spark):
    draw = random.Random(10)
    rows = [(draw.choice([0, 0, draw.randrange(1, 60), None]), at, draw.choice([None, draw.randrange(99)])) for at in range(600)]
    chunks = with_range_chunks(spark.createDataFrame(rows, "key long, at long, value long"), "key", "at", partitions=4)
    kinds = {r.key: {r._chunk} for r in chunks.where("key > 0").collect()}
    assert sum(kind == {WHOLE_KEY} for kind in kinds.values()) >= len(kinds) - 4
    assert chunks.where("key = 0").select("_chunk").distinct().count() > 1
    for r in running_max(chunks.where("key is not null"), "key", "_chunk", ["at"], "value", "top").collect():
        assert r.top == max((v for k, at, v in rows if k == r.key and at <= r.at and v is not None), default=None)


def test_drift_is_the_largest_distance_of_the_distributions(spark):
    draw = random.Random(5)
    rows = [(m, draw.gauss(m, 1), float(draw.randrange(2 + m))) for m in range(3) for _ in range(200)]
    base = [(draw.gauss(0, 2), 0.0) for _ in range(150)] + [(rows[0][1], 1.0)]
    found = distribution_drift(
        spark.createDataFrame(rows, "month int, a double, b double"), spark.createDataFrame(base, "a double, b double"), ["a", "b"], "month"
    ).collect()

    def share(values, x):
        return sum(v <= x for v in values) / len(values)

    for r in found:
        ours = [row["ab".index(r.feature) + 1] for row in rows if row[0] == r.month]
        theirs = [row["ab".index(r.feature)] for row in base]
        assert r.drift == pytest.approx(max(abs(share(ours, x) - share(theirs, x)) for x in ours + theirs))
        assert r.n_rows == 200
    assert len(found) == 6


def test_drift_without_a_baseline_is_unknown(spark):
    rows = spark.createDataFrame([(1, 2.0), (1, 3.0)], "month int, a double")
    assert [tuple(r) for r in distribution_drift(rows, rows.limit(0), ["a"], "month").collect()] == [(1, "a", 2, None)]
    assert distribution_drift(rows.limit(0), rows, ["a"], "month").collect() == []


def test_independence_tests_agree_with_spark(spark):
    draw = random.Random(6)
    rows = [(float(g := draw.randrange(6)), float(draw.randrange(2)), 1.0, int(draw.random() < 0.2 + g / 20)) for _ in range(500)]
    df = spark.createDataFrame(rows + [(9.0, 0.0, 1.0, 1)], "a double, b double, c double, defaulted int")
    found = {r.factor: r for r in independence_tests(df, {name: F.col(name) for name in "abc"}).collect()}
    vectors = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    for r, name in zip(ChiSquareTest.test(vectors, "features", "defaulted", flatten=True).orderBy("featureIndex").collect(), "ab"):
        assert found[name].statistic == pytest.approx(r.statistic)
        assert found[name].degrees_of_freedom == r.degreesOfFreedom
        assert found[name].p_value == pytest.approx(r.pValue, abs=1e-6)
    assert (found["c"].statistic, found["c"].degrees_of_freedom, found["c"].p_value) == (0, 0, 1)
    same = independence_tests(df.withColumn("defaulted", F.lit(0)), {"a": F.col("a")}).first()
    assert (same.statistic, same.degrees_of_freedom, same.p_value) == (0, 0, 1)


def test_chi_squared_tail_of_known_values():
    # Upper 5 % and 1 % points from statistical tables.
    for degrees, five, one in [(1, 3.841459, 6.634897), (2, 5.991465, 9.210340), (7, 14.067140, 18.475307), (10, 18.307038, 23.209251)]:
        assert chi_squared_tail(five, degrees) == pytest.approx(0.05, abs=1e-6)
        assert chi_squared_tail(one, degrees) == pytest.approx(0.01, abs=1e-6)
    assert 0 <= chi_squared_tail(5000.0, 900) < 1e-200 and chi_squared_tail(0.0, 5) == 1


def test_every_line_and_account_is_reconciled(spark):
    fields = "limit_bal double, sex string, education int, marriage int, age double"
    lines = [(i, 1, 100.0, "M", 1, 1, 30.0) for i in range(200)] + [(200, 2, 5.0, "F", 1, 1, 30.0), (201, 3, 5.0, "F", 1, 1, 30.0)]
    accounts = [(1, 10, 100.0, "1.0", 1, 1, 30.0), (2, 20, 6.0, "1", 1, 1, 30.0), (4, 40, 1.0, "M", 1, 1, 1.0)]
    found = reconcile(
        spark.createDataFrame(lines, f"line_id long, cust_id long, {fields}"), spark.createDataFrame(accounts, f"cust_id long, record_id long, {fields}")
    )
    rows = {(r.line_id, r.cust_id): (r.record_id, r.status, r.differing_fields) for r in found.collect()}
    assert len(rows) == 203
    assert all(rows[i, 1] == (10, "equal", []) for i in range(200))
    assert rows[200, 2] == (20, "different", ["limit_bal", "sex"])
    assert rows[201, 3] == (None, "no_account", None) and rows[None, 4] == (40, "no_line", None)


def test_backtest_covers_every_scored_outcome(spark):
    rows = monitoring.backtest_default_model(spark, data_dir("sf0.001")).collect()
    assert all(r.correct <= r.outcomes and 0 <= r.mean_p_default <= 1 for r in rows)
    assert {r.split for r in rows} == {"train", "test"}
