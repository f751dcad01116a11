"""Skew-safe feed operators against brute-force versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardlens.operators.feed import current_accounts, late_arrivals, resent_records, snapshot_history
from cardlens.operators.joins import many_to_one_join
from cardlens.operators.outcomes import latest_outcomes
from cardlens.schema import ACCOUNT_FEED_SCHEMA

BASE = dt.datetime(2026, 3, 1)


def feed_rows(n_customers=6, hot_snapshots=300, seed=7):
    """A made-up feed: one hot customer, late loads, resends, invalid rows and ties."""
    rng = random.Random(seed)
    rows, rid = [], 0
    for cust in range(n_customers):
        count = hot_snapshots if cust == 0 else rng.randint(1, 4)
        for _ in range(count):
            rid += 1
            ext = BASE + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 5))
            load = ext + dt.timedelta(hours=rng.choice([0.1, 0.5, 30, 100, -1]))
            sex = rng.choice(["M", "F", "1", "2", "f", None])
            row = [rid, 20260301, ext, load, cust, 1000.0, sex, 1, 2, 40.0] + [0.0] * 18 + [rng.choice([0, 1, None])]
            rows.append(tuple(row))
            if rng.random() < 0.1:
                rows.append(tuple(row))  # resent copy
    # two snapshots of one customer at the same extraction instant
    rows.append((rid + 1, 20260301, BASE, BASE, 1, 1.0, "M", 1, 2, 40.0, *([0.0] * 18), 0))
    rows.append((rid + 2, 20260301, BASE, BASE, 1, 2.0, "M", 1, 2, 40.0, *([0.0] * 18), 0))
    return rows


def test_current_accounts_match_window_version(spark):
    feed = spark.createDataFrame(feed_rows(), ACCOUNT_FEED_SCHEMA)
    fast = current_accounts(feed)
    valid = feed.where(F.col("sex").isin("M", "F", "1", "2") & F.col("defaulted").isNotNull()).distinct()
    w = Window.partitionBy("cust_id").orderBy(F.desc("extracted_at"), F.desc("loaded_at"), F.desc("record_id"))
    slow = valid.withColumn("rn", F.row_number().over(w)).where("rn = 1").select(*fast.columns)
    assert sorted(fast.collect()) == sorted(slow.collect())


def test_snapshot_history_chunking_matches_plain_window(spark):
    feed = spark.createDataFrame(feed_rows(), ACCOUNT_FEED_SCHEMA)
    ranged = snapshot_history(feed)
    hourly = snapshot_history(feed, chunk_unit="hour")
    by_minute = snapshot_history(feed, chunk_unit="minute")
    valid = feed.where(F.col("sex").isin("M", "F", "1", "2") & F.col("defaulted").isNotNull()).dropDuplicates(["record_id"])
    w = Window.partitionBy("cust_id").orderBy("extracted_at", "loaded_at", "record_id")
    plain = valid.select(
        "record_id", "cust_id", F.col("extracted_at").alias("valid_from"), F.lead("extracted_at").over(w).alias("valid_to")
    ).withColumn("is_current", F.col("valid_to").isNull())
    want = sorted(plain.collect())
    assert sorted(ranged.collect()) == want
    assert sorted(hourly.collect()) == want
    assert sorted(by_minute.collect()) == want


def test_late_arrivals_match_pairwise_check(spark):
    feed = spark.createDataFrame(feed_rows(), ACCOUNT_FEED_SCHEMA)
    got = {r.record_id: r.arrived_after_newer for r in late_arrivals(feed).collect()}
    by_hour = {r.record_id: r.arrived_after_newer for r in late_arrivals(feed, chunk_unit="hour").collect()}
    assert got == by_hour
    recs = {r.record_id: r for r in feed.dropDuplicates(["record_id"]).collect()}
    want = {}
    for r in recs.values():
        if (r.loaded_at - r.extracted_at) > dt.timedelta(hours=24):
            want[r.record_id] = any(
                o.cust_id == r.cust_id and o.extracted_at > r.extracted_at and o.loaded_at < r.loaded_at
                for o in recs.values()
            )
    assert got == want


def test_hot_key_join_equals_plain_join(spark):
    many = spark.createDataFrame(
        [(i, 0 if i % 3 else i % 50) for i in range(3000)], "outcome_id long, cust_id long"
    )
    one = spark.createDataFrame([(c, f"name{c}") for c in range(40)], "cust_id long, name string")
    split = many_to_one_join(many, one, "cust_id", hot_share=0.1)
    plain = many.join(one, "cust_id")
    assert sorted(split.select(*plain.columns).collect()) == sorted(plain.collect())


def test_history_merge_equals_full_rebuild(spark):
    from cardlens.operators.feed import merge_snapshot_history, snapshot_history_table

    rows = feed_rows(seed=11)
    feed = spark.createDataFrame(rows, ACCOUNT_FEED_SCHEMA)
    # Split the made-up feed by load time: the later loads include late, older snapshots.
    cut = BASE + dt.timedelta(days=3)
    first = feed.where(F.col("loaded_at") < F.lit(cut))
    history = snapshot_history_table(first)
    merged = merge_snapshot_history(history, feed)  # the whole feed again: resends must change nothing
    want = snapshot_history_table(feed)
    assert sorted(merged.collect()) == sorted(want.collect())


def test_many_to_one_left_and_anti_joins(spark):
    many = spark.createDataFrame([(i, 0 if i % 3 else i % 70) for i in range(3000)], "outcome_id long, cust_id long")
    one = spark.createDataFrame([(c, f"name{c}") for c in range(40)], "cust_id long, name string")
    for how in ("left", "left_anti", "left_semi"):
        split = many_to_one_join(many, one, "cust_id", hot_share=0.1, how=how)
        plain = many.join(one, "cust_id", how)
        assert sorted(split.select(*plain.columns).collect()) == sorted(plain.collect())


def test_current_accounts_upsert_equals_rebuild(spark):
    from cardlens.operators.feed import merge_current_accounts

    feed = spark.createDataFrame(feed_rows(seed=5), ACCOUNT_FEED_SCHEMA)
    cut = BASE + dt.timedelta(days=2)
    before = current_accounts(feed.where(F.col("loaded_at") < F.lit(cut)))
    arrived = feed.where(F.col("loaded_at") >= F.lit(cut))
    merged = merge_current_accounts(before, arrived)
    assert sorted(merged.collect()) == sorted(current_accounts(feed).collect())


@pytest.mark.parametrize("partitions", [8, 64])
def test_a_long_history_loaded_in_order_has_no_overtaken_snapshot(spark, partitions):
    """One customer, a snapshot a minute, each loaded 25 hours after extraction."""
    feed = spark.range(300_000).select(
        F.col("id").alias("record_id"),
        F.lit(1).cast("bigint").alias("cust_id"),
        F.lit(20260101).alias("batch_id"),
        F.timestamp_seconds(F.col("id") * 60).alias("extracted_at"),
        F.timestamp_seconds(F.col("id") * 60 + 90_000).alias("loaded_at"),
    )
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        late = late_arrivals(feed)
        assert late.count() == 300_000
        assert late.where("arrived_after_newer").isEmpty()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_latest_outcome_keeps_a_far_future_instant(spark):
    rows = spark.sql("SELECT 1L AS cust_id, 1 AS defaulted, timestamp'9999-12-31 23:59:59.999999' AS recorded_at")
    micros = latest_outcomes(rows).select(F.unix_micros("recorded_at")).first()[0]
    assert micros == rows.select(F.unix_micros("recorded_at")).first()[0]


def test_resent_records_tell_differing_copies(spark):
    feed = spark.createDataFrame([(1, 5, None), (1, None, 5), (2, 5, 5), (2, 5, 5), (3, 1, 1)], "record_id long, a int, b int")
    assert {tuple(r) for r in resent_records(feed).collect()} == {(1, 2, False), (2, 2, True)}


def test_rows_without_a_customer_are_spread_over_chunks(spark):
    from cardlens.operators.ordered import with_range_chunks

    rows = [(None, BASE + dt.timedelta(hours=i)) for i in range(200)]
    chunks = with_range_chunks(spark.createDataFrame(rows, "cust_id long, at timestamp"), "cust_id", "at", partitions=8)
    assert 0 < max(r["count"] for r in chunks.groupBy("_chunk").count().collect()) < 60
