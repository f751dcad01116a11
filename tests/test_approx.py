"""Approximate queries stay within their stated error against exact counts."""

from __future__ import annotations

import math

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from cardlens.operators.feed import batch_customer_sketches, merged_customer_estimate
from cardlens.plans import feed


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_distinct_customer_estimates_within_bounds(spark, tables):
    folder = data_dir(tables)
    approx = {r.batch_id: r.customers_approx for r in feed.approx_distinct_customers_per_batch(spark, folder).collect()}
    exact = {
        r.batch_id: r.n
        for r in feed.feed_of(spark, folder).groupBy("batch_id").agg(F.count_distinct("cust_id").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    within_5 = 0
    for batch, n in exact.items():
        est = approx[batch]
        if n < 20:
            assert abs(est - n) <= 1
        else:
            assert abs(est - n) <= 0.10 * n
        within_5 += abs(est - n) <= 0.05 * max(n, 1)
    assert within_5 >= 0.95 * len(exact)


def test_sketches_merge_to_union_estimate(spark):
    folder = data_dir("sf0.1")
    rows = feed.feed_of(spark, folder)
    sketches = batch_customer_sketches(rows)
    est = merged_customer_estimate(sketches).first().customers_approx
    exact = rows.agg(F.count_distinct("cust_id")).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_quartiles_within_rank_error(spark):
    folder = data_dir("sf0.1")
    approx = feed.approx_feature_quantiles(spark, folder).collect()
    values = feed.enrich_current_accounts(spark, folder)
    n = values.count()
    for r in approx:
        column = sorted(x[0] for x in values.select(r.feature).collect())

        def exact(p):
            return column[max(0, math.ceil(p * n) - 1)]

        assert exact(max(r.q - 0.01, 0)) <= r.value <= exact(min(r.q + 0.01, 1))
