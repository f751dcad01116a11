"""Jobs over the typed account feed: current accounts, audits and feed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlens.operators import feed as fd
from cardlens.operators import reports as rep
from cardlens.operators.decode import enrich
from cardlens.operators.features import account_features
from cardlens.operators.recovery import recover_records
from cardlens.plans.accounts import dimensions_of
from cardlens.sources.tables import read_table

QUANTILE_FEATURES = ["limit_bal", "avg_bill_amt", "avg_pay_amt"]
SUMMARY_FEATURES = ["limit_bal", "age", "avg_pay_dur", "avg_bill_amt", "avg_pay_amt", "per_paid"]


def feed_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "account_feed")


def current_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current, valid snapshot per customer."""
    return fd.current_accounts(feed_of(spark, tables_dir))


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid feed records with the rule they fail."""
    return fd.feed_quarantine(feed_of(spark, tables_dir))


def recover_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid feed records made valid by the demographics of the same customer's other records."""
    return recover_records(feed_of(spark, tables_dir))


def enrich_current_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features and decoded names of each current account; unknown codes dropped."""
    feats = account_features(current_accounts(spark, tables_dir), keep=())
    return enrich(feats, dimensions_of(spark, tables_dir))


def current_default_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three default-rate reports over current feed accounts."""
    return rep.default_rate_reports(enrich_current_accounts(spark, tables_dir))


def payment_delay_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How payment delays roll from one month to the next over current accounts."""
    return fd.payment_delay_transitions(current_accounts(spark, tables_dir))


def write_current_default_rates(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the current reports table, replacing the previous run's."""
    current_default_rates(spark, tables_dir).write.mode("overwrite").parquet(path)


def write_current_accounts(
    spark: SparkSession,
    tables_dir: str,
    current_path: str,
    quarantine_path: str,
    current_in: str | None = None,
    quarantine_in: str | None = None,
) -> None:
    """Write the current accounts table and the feed quarantine.

    With ``current_in`` (the previous version, a different path) the feed
    rows are upserted into it instead of rebuilding from the whole feed.  The
    rows of ``quarantine_in`` stay too, unless the feed has their record again.  The
    table is hash-partitioned on cust_id and sorted within files at write
    time, so later joins and lookups on the key read clustered files.
    """
    feed = feed_of(spark, tables_dir)
    if current_in is None:
        current = fd.current_accounts(feed)
    else:
        current = fd.merge_current_accounts(spark.read.parquet(current_in), feed)
    current.repartition("cust_id").sortWithinPartitions("cust_id").write.mode("overwrite").parquet(current_path)
    quarantine = feed_quarantine(spark, tables_dir)
    if quarantine_in is not None:
        earlier = spark.read.parquet(quarantine_in)
        seen = feed.select("record_id").distinct()
        quarantine = earlier.join(seen, "record_id", "left_anti").unionByName(quarantine)
    quarantine.write.mode("overwrite").parquet(quarantine_path)


def write_snapshot_history(
    spark: SparkSession, tables_dir: str, history_out: str, history_in: str | None = None
) -> None:
    """Write the snapshot history: built from the feed, or merged into ``history_in``.

    ``history_out`` must differ from ``history_in`` (a table cannot be
    overwritten while it is read); keep them as successive versions.
    """
    feed = feed_of(spark, tables_dir)
    if history_in is None:
        table = fd.snapshot_history_table(feed)
    else:
        table = fd.merge_snapshot_history(spark.read.parquet(history_in), feed)
    table.write.mode("overwrite").parquet(history_out)


def sex_token_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per written form of sex and the code it maps to."""
    return fd.sex_token_audit(feed_of(spark, tables_dir))


def feed_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed batch: rows, records, resends, invalid and late records, customers."""
    return fd.feed_batch_summary(feed_of(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records loaded more than a day late, and whether a newer one beat them."""
    return fd.late_arrivals(feed_of(spark, tables_dir))


def resent_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once and whether the copies agree."""
    return fd.resent_records(feed_of(spark, tables_dir))


def most_frequent_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 customers by feed rows."""
    return fd.most_frequent_customers(feed_of(spark, tables_dir))


def snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every customer's valid snapshots."""
    return fd.snapshot_history(feed_of(spark, tables_dir))


def approx_distinct_customers_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per batch from HLL sketches."""
    return fd.approx_distinct_customers(feed_of(spark, tables_dir))


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of credit limit, average bill and average payment."""
    return rep.approx_quantiles(enrich_current_accounts(spark, tables_dir), QUANTILE_FEATURES)


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mean, stddev, min and max of the numeric features of current accounts."""
    return rep.feature_summary(enrich_current_accounts(spark, tables_dir), SUMMARY_FEATURES)
