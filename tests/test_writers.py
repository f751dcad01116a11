"""Jobs that write tables produce readable tables equal to the returned results."""

from __future__ import annotations

from conftest import data_dir

from cardlens.plans import accounts, feed


def test_write_accounts_and_quarantine(spark, scratch):
    tables = data_dir("sf0.001")
    accounts.write_accounts(spark, tables, f"{scratch}/accounts", f"{scratch}/quarantine")
    got = spark.read.parquet(f"{scratch}/accounts")
    assert sorted(got.collect()) == sorted(accounts.ingest_account_lines(spark, tables).select(*got.columns).collect())
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert bad.count() == accounts.bad_line_quarantine(spark, tables).count()
    assert bad.where("reason is null").count() == 0


def test_write_current_and_history_versions(spark, scratch):
    tables = data_dir("sf0.001")
    feed.write_current_accounts(spark, tables, f"{scratch}/current", f"{scratch}/feed_quarantine")
    assert spark.read.parquet(f"{scratch}/current").count() == feed.current_accounts(spark, tables).count()
    feed.write_snapshot_history(spark, tables, f"{scratch}/history/v1")
    feed.write_snapshot_history(spark, tables, f"{scratch}/history/v2", history_in=f"{scratch}/history/v1")
    v1 = spark.read.parquet(f"{scratch}/history/v1").collect()
    v2 = spark.read.parquet(f"{scratch}/history/v2").collect()
    assert sorted(v1) == sorted(v2)  # merging the same feed again changes nothing
    current = {r.cust_id: r.record_id for r in feed.current_accounts(spark, tables).collect()}
    assert {r.cust_id: r.record_id for r in v2 if r.is_current} == current


def test_current_accounts_upsert_into_previous_version(spark, scratch):
    tables = data_dir("sf0.001")
    feed.write_current_accounts(spark, tables, f"{scratch}/cur/v1", f"{scratch}/q1")
    feed.write_current_accounts(spark, tables, f"{scratch}/cur/v2", f"{scratch}/q2", current_in=f"{scratch}/cur/v1")
    want = feed.current_accounts(spark, tables)
    got = spark.read.parquet(f"{scratch}/cur/v2")
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_report_enriched_and_score_writers(spark, scratch):
    from cardlens.plans import models

    tables = data_dir("sf0.001")
    for _ in range(2):  # the second run replaces the first run's reports
        feed.write_current_default_rates(spark, tables, f"{scratch}/rates")
    rates = spark.read.parquet(f"{scratch}/rates")
    assert sorted(rates.collect()) == sorted(feed.current_default_rates(spark, tables).collect())
    accounts.write_enriched_accounts(spark, tables, f"{scratch}/enriched")
    assert spark.read.parquet(f"{scratch}/enriched").count() == accounts.enriched_accounts(spark, tables).count()
    models.write_scores(spark, tables, f"{scratch}/models", f"{scratch}/scores")
    scores = spark.read.parquet(f"{scratch}/scores")
    assert scores.count() == scores.select("cust_id").distinct().count()
    assert sorted(scores.collect()) == sorted(models.score_current_accounts(spark, tables).select(*scores.columns).collect())


def test_repaired_lines_are_added_once(spark, scratch):
    tables = data_dir("odd")
    accounts.write_accounts(spark, tables, f"{scratch}/accounts", f"{scratch}/bad")
    before = spark.read.parquet(f"{scratch}/accounts").count()
    repaired = accounts.repair_bad_lines(spark, tables).count()
    for _ in range(2):
        accounts.add_repaired_lines(spark, tables, f"{scratch}/accounts")
        table = spark.read.parquet(f"{scratch}/accounts")
        assert table.count() == table.select("line_id").distinct().count() == before + repaired
    assert repaired > 0


def test_prepared_accounts_can_be_read_by_name_in_sql(spark):
    from cardlens.operators.reports import default_rate
    from cardlens.operators.sql import default_rate_sql

    prepared = accounts.prepare_enriched_accounts(spark, data_dir("sf0.001"))
    assert sorted(spark.sql("SELECT * FROM enriched_accounts").collect()) == sorted(prepared.collect())
    by = ["marriage_name", "edu_name"]
    assert default_rate_sql(spark, "enriched_accounts", by).collect() == default_rate(prepared, by, ordered=True).collect()
