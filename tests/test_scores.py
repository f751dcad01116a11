"""Ranking, calibration, retraining and payment predictions, against brute-force versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from cardlens.operators.calibrate import calibrated
from cardlens.operators.monthly import check_by_month, monthly_models
from cardlens.operators.ranking import ranking_quality
from cardlens.plans import models, monitoring

SCORED = "defaulted int, risk double"


def brute_quality(rows):
    bad, good = [r for d, r in rows if d == 1], [r for d, r in rows if d == 0]
    if not bad or not good:
        return None, None
    auc = sum((b > g) + (b == g) / 2 for b in bad for g in good) / len(bad) / len(good)
    ks = max(sum(b >= t for b in bad) / len(bad) - sum(g >= t for g in good) / len(good) for t in bad + good)
    return auc, ks


def test_ranking_quality_equals_all_pairs(spark):
    draw = random.Random(7)
    cases = {
        "ties": [(draw.randrange(2), float(draw.randrange(6))) for _ in range(150)],
        "distinct": [(int(draw.random() < 0.2 + i / 400), i / 7) for i in range(200)],
        "reversed": [(int(i < 20), float(i)) for i in range(60)],
        "one_class": [(0, 0.5)] * 9,
        "no_rows": [],
    }
    found = {r["model"]: r for r in ranking_quality({m: spark.createDataFrame(rows, SCORED) for m, rows in cases.items()}).collect()}
    assert set(found) == set(cases)
    for name, rows in cases.items():
        row, (auc, ks) = found[name], brute_quality(rows)
        assert (row["defaulters"], row["non_defaulters"]) == (sum(d for d, _ in rows), sum(1 - d for d, _ in rows))
        assert row["auc"] == (auc if auc is None else pytest.approx(auc, abs=1e-12))
        assert row["ks"] == (ks if ks is None else pytest.approx(ks, abs=1e-12))


def pooled(rows):
    """The non-decreasing curve with the least squared error: the largest of the smallest means of runs around a point."""
    xs = sorted({x for x, _ in rows})
    at = {x: [d for y, d in rows if y == x] for x in xs}

    def mean(i, j):
        run = [d for x in xs[i : j + 1] for d in at[x]]
        return sum(run) / len(run)

    return {x: max(min(mean(i, j) for j in range(k, len(xs))) for i in range(k + 1)) for k, x in enumerate(xs)}


def test_calibration_is_the_least_squares_curve(spark):
    draw = random.Random(8)
    rows = [(x, int(draw.random() < (x + 6) / 12)) for x in (float(draw.randrange(-5, 6)) for _ in range(90))]
    curve = pooled(rows)
    xs = sorted(curve)
    observed = spark.createDataFrame(rows, "log_odds double, defaulted int")
    asked = [*xs, xs[0] - 3, xs[-1] + 3, *[a + (b - a) / 4 for a, b in zip(xs, xs[1:])]]
    expected = [curve[x] for x in xs] + [curve[xs[0]], curve[xs[-1]]] + [curve[a] + (curve[b] - curve[a]) / 4 for a, b in zip(xs, xs[1:])]
    scores = spark.createDataFrame([(i, x) for i, x in enumerate(asked)], "cust_id long, log_odds double")
    found = {r["cust_id"]: r["p_calibrated"] for r in calibrated(scores, observed).collect()}
    assert [found[i] for i in range(len(asked))] == pytest.approx(expected)
    nothing = calibrated(scores, observed.limit(0)).collect()
    assert len(nothing) == len(asked) and all(r["p_calibrated"] is None for r in nothing)


def test_calibrated_accounts_keep_the_order_of_their_scores(spark):
    rows = models.calibrate_default_scores(spark, data_dir("sf0.001")).collect()
    accounts = models.score_current_accounts(spark, data_dir("sf0.001")).collect()
    assert sorted(r["cust_id"] for r in rows) == sorted(r["cust_id"] for r in accounts)
    chances = [r["p_calibrated"] for r in sorted(rows, key=lambda r: r["log_odds"])]
    assert chances == sorted(chances) and 0 <= chances[0] and chances[-1] <= 1
    flagged = {r["cust_id"] for r in accounts if r["prediction"] == 1}
    assert flagged == {r["cust_id"] for r in rows if r["log_odds"] > 0}


def test_later_outcomes_never_change_a_months_model(spark):
    draw = random.Random(9)
    months = [dt.date(2026, m, 1) for m in (1, 2, 4, 5)]
    # No defaults at first: the formulas must also hold for a class without rows.
    rows = [(m, int(m.month > 2 and draw.random() < 0.4), float(draw.randrange(9)), draw.random()) for m in months for _ in range(30)]
    df = spark.createDataFrame(rows, "month date, defaulted int, a double, b double")
    by_month = {r["month"]: r for r in monthly_models(df, ["a", "b"]).collect()}
    assert [by_month[m]["train_rows"] for m in months] == [0, 30, 60, 90]
    assert by_month[months[1]]["class_1"]["log_prior"] == pytest.approx(-3.4657359)  # ln(1 / 32)
    early = {r["month"]: r for r in monthly_models(df.where(F.col("month") < months[3]), ["a", "b"]).collect()}
    for m in months[:3]:
        for c in ("class_0", "class_1"):
            assert list(early[m][c]) == pytest.approx(list(by_month[m][c]))
    first, *others = check_by_month(df, monthly_models(df, ["a", "b"]), ["a", "b"]).orderBy("month").collect()
    assert (first["predicted_defaults"], first["correct"], first["accuracy"]) == (None, None, None)
    assert all(r["outcomes"] == 30 and r["accuracy"] == r["correct"] / 30 for r in others)


def test_saved_monthly_models_give_the_same_report(spark, scratch):
    report = monitoring.retrain_default_model(spark, data_dir("sf0.001")).collect()
    saved = monitoring.retrain_default_model(spark, data_dir("sf0.001"), f"{scratch}/models").collect()
    assert report == saved
    assert spark.read.parquet(f"{scratch}/models").count() == len(report)


def test_payment_predictions_beat_the_share_of_payers(spark):
    rows = models.predict_next_payments(spark, data_dir("sf0.01")).collect()
    train, test = ([r for r in rows if r["split"] == side] for side in ("train", "test"))
    share = sum(r["paid_month_6"] for r in train) / len(train)
    assert sum((r["p_month_6"] - r["paid_month_6"]) ** 2 for r in test) < sum((share - r["paid_month_6"]) ** 2 for r in test)
    assert all(0 <= r[c] <= 1 for r in rows for c in ("p_month_6", "p_month_7"))
    again = models.predict_next_payments(spark, data_dir("sf0.01")).collect()
    assert sorted(rows) == sorted(again)
