"""Classifier and clustering invariants on the sf0.01 accounts."""

from __future__ import annotations

import math

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from cardlens.operators import classify as clf
from cardlens.operators import segment as seg
from cardlens.plans import models, segments
from cardlens.plans.accounts import enriched_accounts


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def test_split_is_by_customer_and_repeatable(spark, tables):
    a = models.train_test_split(spark, tables)
    per_customer = a.groupBy("cust_id").agg(F.count_distinct("split").alias("sides"))
    assert per_customer.where("sides > 1").count() == 0
    assert sorted(a.collect()) == sorted(models.train_test_split(spark, tables).collect())


def test_decision_tree_invariants(spark, tables):
    first = models.decision_tree(spark, tables).collect()
    again = models.decision_tree(spark, tables).collect()
    assert sorted(first) == sorted(again)
    assert len({r.p_default for r in first}) <= 16
    for r in first:
        if r.p_default > 0.5:
            assert r.prediction == 1
        elif r.p_default < 0.5:
            assert r.prediction == 0


def test_forest_probabilities_are_shares(spark, tables):
    rows = models.random_forest(spark, tables).collect()
    assert all(0.0 <= r.p_default <= 1.0 for r in rows)
    assert all(r.prediction == (1 if r.p_default > 0.5 else 0) for r in rows if r.p_default != 0.5)


def test_comparison_beats_majority_and_matches_confusion(spark, tables):
    train, test = models.split_input(spark, tables)
    majority = train.groupBy("label").count().orderBy(F.desc("count")).first().label
    base = test.where(F.col("label") == majority).count() / test.count()
    acc = {r.model: r.accuracy for r in models.classifier_comparison(spark, tables).collect()}
    assert acc["decision_tree"] > base and acc["random_forest"] > base
    cm = models.confusion_matrix(spark, tables).collect()
    for name in clf.MODEL_NAMES:
        rows = [r for r in cm if r.model == name]
        n = sum(r.rows for r in rows)
        correct = sum(r.rows for r in rows if r.label == r.prediction)
        assert n == test.count()
        assert correct / n == pytest.approx(acc[name])


def test_saved_scorer_reloads_to_same_scores(spark, tables, scratch):
    fresh = models.score_current_accounts(spark, tables).collect()
    reloaded = models.score_current_accounts(spark, tables, model_dir=f"{scratch}/models").collect()
    assert sorted(fresh) == sorted(reloaded)
    assert all((r.p_default > 0.5) == (r.prediction == 1) for r in fresh)


def test_standardize_edge_columns(spark):
    df = spark.createDataFrame([(1, 1, -1.0, 5.0), (2, 2, 0.0, 5.0), (3, 3, 1.0, 5.0)], "line_id long, cust_id long, a double, b double")
    out = {r.line_id: (r.z_a, r.z_b) for r in seg.standardize(df, ["a", "b"]).collect()}
    assert out == {1: (-1.0, 0.0), 2: (0.0, 0.0), 3: (1.0, 0.0)}


def test_kmeans_assigns_each_row_to_nearest_center(spark, tables):
    rows = seg.standardize(enriched_accounts(spark, tables))
    model = seg.fit_segments(rows, k=4)
    centers = [list(c) for c in model.clusterCenters()]
    assigned = seg.assign_segments(model, rows).collect()
    for r in assigned:
        z = [r.z_sex, r.z_education, r.z_marriage, r.z_age]
        d = [math.dist(z, c) for c in centers]
        assert d[r.cluster] <= min(d) + 1e-9
    sizes = {r.cluster: r.n_rows for r in segments.cluster_sizes(spark, tables).collect()}
    assert sum(sizes.values()) == len(assigned)
    fit = segments.kmeans_fit(spark, tables).collect()
    assert len({(r.c_sex, r.c_education, r.c_marriage, r.c_age) for r in fit}) == 4
    assert {r.cluster: r.size for r in fit} == sizes


def test_kmeans_cost_falls_within_bounds(spark, tables):
    costs = {r.k: r.cost for r in segments.kmeans_cost_by_k(spark, tables).collect()}
    assert sorted(costs) == list(range(2, 9))
    z = segments.standardize(spark, tables)
    total = z.agg(*[F.sum(F.col(c) * F.col(c)) for c in seg.Z_COLUMNS]).first()
    assert all(0 <= c <= sum(total) + 1e-6 for c in costs.values())


def test_feature_importances_sum_to_one_per_model(spark, tables):
    rows = models.tree_feature_importances(spark, tables).collect()
    for name in ("decision_tree", "random_forest"):
        values = [r.importance for r in rows if r.model == name]
        assert len(values) == 8 and all(v >= 0 for v in values)
        assert sum(values) == pytest.approx(1.0)


def test_segmentation_is_a_converged_clustering(spark, tables):
    seg_rows = segments.customer_segmentation(spark, tables)
    means = {
        r.cluster: [r[f"m{i}"] for i in range(4)]
        for r in seg_rows.groupBy("cluster").agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(seg.Z_COLUMNS)]).collect()
    }
    for r in seg_rows.collect():
        z = [r[c] for c in seg.Z_COLUMNS]
        d = {k: math.dist(z, m) for k, m in means.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-6
    centers = {r.cluster: [r.c_sex, r.c_education, r.c_marriage, r.c_age] for r in segments.kmeans_fit(spark, tables).collect()}
    assert all(math.dist(centers[k], means[k]) <= 1e-4 for k in centers)


def test_profiles_standardize_to_the_centers(spark, tables):
    centers = {r.cluster: [r.c_sex, r.c_education, r.c_marriage, r.c_age] for r in segments.kmeans_fit(spark, tables).collect()}
    enriched = enriched_accounts(spark, tables)
    stats = enriched.agg(
        *[F.avg(c).alias(f"m_{c}") for c in ("sex", "education", "marriage", "age")],
        *[F.stddev_samp(c).alias(f"s_{c}") for c in ("sex", "education", "marriage", "age")],
    ).first()
    for p in segments.segment_profiles(spark, tables).collect():
        z = [(p[f"mean_{c}"] - stats[f"m_{c}"]) / stats[f"s_{c}"] for c in ("sex", "education", "marriage", "age")]
        assert math.dist(z, centers[p.cluster]) <= 1e-4


def test_top_risk_accounts_rank_the_scores(spark, tables):
    top = models.top_default_risk_accounts(spark, tables).collect()
    scores = sorted(
        ((-r.p_default, r.cust_id) for r in models.score_current_accounts(spark, tables).collect())
    )[:100]
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert [(-r.p_default, r.cust_id) for r in top] == scores


def test_naive_bayes_accuracy_agrees_across_reports(spark, tables):
    acc = {r.model: r.accuracy for r in models.classifier_comparison(spark, tables).collect()}
    assert acc["naive_bayes"] == models.classification_accuracy(spark, tables).first().accuracy


def test_cost_for_four_matches_the_fitted_centers(spark, tables):
    costs = {r.k: r.cost for r in segments.kmeans_cost_by_k(spark, tables).collect()}
    centers = {r.cluster: [r.c_sex, r.c_education, r.c_marriage, r.c_age] for r in segments.kmeans_fit(spark, tables).collect()}
    rows = segments.standardize(spark, tables).collect()
    cost = sum(min(math.dist([r[c] for c in seg.Z_COLUMNS], m) ** 2 for m in centers.values()) for r in rows)
    assert costs[4] == pytest.approx(cost, rel=1e-9)


def test_saved_comparison_models_reload_to_the_same_predictions(spark, tables, scratch):
    reported = {r.model: r.accuracy for r in models.classifier_comparison(spark, tables, model_dir=f"{scratch}/models").collect()}
    train, test = models.split_input(spark, tables)
    fitted = clf.fit_models(train)
    for name in clf.MODEL_NAMES:
        reloaded = clf.score_test_rows(clf.load_model(f"{scratch}/models", name), test)
        assert sorted(reloaded.collect()) == sorted(clf.score_test_rows(fitted[name], test).collect())
        assert clf.accuracy(reloaded).first().accuracy == reported[name]


def test_selected_model_has_the_best_cross_validated_accuracy(spark, scratch):
    small = data_dir("sf0.001")
    rows = models.select_default_model(spark, small, model_dir=scratch).collect()
    assert [r.candidate for r in rows] == list(clf.candidates())
    best = max(rows, key=lambda r: r.cv_accuracy)  # the first of equals
    assert [r.candidate for r in rows if r.selected] == [best.candidate]
    assert all((r.test_accuracy is None) == (not r.selected) for r in rows)
    train, test = models.split_input(spark, small)
    model = clf.fit_models(train, [best.candidate], specs=clf.candidates())[best.candidate]
    fresh = clf.score_test_rows(model, test)
    assert clf.accuracy(fresh).first().accuracy == best.test_accuracy
    assert sorted(clf.score_test_rows(clf.load_model(scratch, best.candidate), test).collect()) == sorted(fresh.collect())


def test_cross_validation_leaves_each_customer_out_once(spark):
    # Made up: the label follows from one feature, so each left-out row is predicted right.
    rows = [(i, i % 40, i % 40 % 2, *[1.0] * 7, float(i % 40 % 2 * 100)) for i in range(400)]
    train = spark.createDataFrame(rows, "line_id long, cust_id long, label int, " + ", ".join(f"{c} double" for c in clf.FEATURE_INPUTS))
    specs = {name: clf.candidates()[name] for name in ("decision_tree_4", "naive_bayes")}
    assert clf.cross_validate(train, specs) == {"decision_tree_4": 1.0, "naive_bayes": 1.0}


def test_errors_by_group_add_up(spark):
    # Made up: two groups of test rows with known mistakes.
    scored = spark.createDataFrame(
        [(1, 0, 0), (2, 0, 1), (3, 1, 0), (4, 1, 1), (5, 1, 0), (6, 1, 1)], "line_id long, defaulted int, prediction int"
    )
    groups = spark.createDataFrame([(i, "a" if i < 5 else "b") for i in range(1, 9)], "line_id long, team string")
    found = {(r.model, r.group_name): tuple(r)[3:] for r in clf.errors_by_group({"x": scored, "y": scored}, groups).collect()}
    assert found == {(m, g): v for m in "xy" for g, v in {"a": (4, 2, 2, 0.5, 0.5), "b": (2, 2, 1, None, 0.5)}.items()}


def test_group_errors_agree_with_the_confusion_matrix(spark):
    small = data_dir("sf0.001")
    rows = models.classifier_error_by_group(spark, small).collect()
    matrix = models.confusion_matrix(spark, small).collect()
    for name in clf.MODEL_NAMES:
        wanted = [sum(r.rows for r in matrix if r.model == name and (c is None or r[c] == 1)) for c in (None, "label", "prediction")]
        for attribute in ("sex", "education", "marriage", "age"):
            groups = [r for r in rows if (r.model, r.attribute) == (name, attribute)]
            assert [sum(r[c] for r in groups) for c in ("n_rows", "defaults", "predicted_defaults")] == wanted
