"""Jobs that relate observed default outcomes to current accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlens.operators import outcomes as oc
from cardlens.plans.feed import current_accounts, enrich_current_accounts, feed_of
from cardlens.sources.tables import read_table


def outcomes_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "default_outcomes")


def latest_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's latest known default outcome."""
    return oc.latest_outcomes(outcomes_of(spark, tables_dir))


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known outcome records joined to the model features of current accounts."""
    return oc.attach_labels(enrich_current_accounts(spark, tables_dir), outcomes_of(spark, tables_dir))


def outcome_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known outcomes with the account snapshot that was current when they were recorded."""
    return oc.outcome_snapshots(outcomes_of(spark, tables_dir), feed_of(spark, tables_dir))


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many current accounts have known, only pending, or no outcomes."""
    return oc.label_coverage(current_accounts(spark, tables_dir), outcomes_of(spark, tables_dir))


def outcome_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose known outcomes disagree."""
    return oc.outcome_corrections(outcomes_of(spark, tables_dir))
