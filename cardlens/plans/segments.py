"""Jobs that segment enriched accounts by their demographics with k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlens.operators import segment as seg
from cardlens.operators.materialize import materialize
from cardlens.operators.reports import default_rate
from cardlens.plans.accounts import enriched_accounts
from cardlens.schema import DEMOGRAPHIC_COLUMNS


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-scores of sex, education, marriage and bucketed age per enriched row."""
    return seg.standardize(enriched_accounts(spark, tables_dir))


def _standardized_with_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Carry the raw demographics, limit and label next to the z-scores so that
    # profiles and rates need no join back to the enriched rows.
    keep = ("line_id", "cust_id", *DEMOGRAPHIC_COLUMNS, "limit_bal", "defaulted")
    enriched = materialize(enriched_accounts(spark, tables_dir).select(*keep))  # parsed once
    return seg.standardize(enriched, keep=keep)


def _fitted(spark: SparkSession, tables_dir: str, k: int = 4):
    rows = _standardized_with_context(spark, tables_dir)
    model = seg.fit_segments(rows, k=k)
    return model, seg.assign_segments(model, rows)


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four k-means centers of the z-scores and their sizes."""
    model, assigned = _fitted(spark, tables_dir)
    return seg.cluster_centers(model, seg.cluster_sizes(assigned))


def cluster_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each enriched row's nearest center."""
    _, assigned = _fitted(spark, tables_dir)
    return assigned.select("line_id", "cust_id", "cluster")


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows per cluster."""
    _, assigned = _fitted(spark, tables_dir)
    return seg.cluster_sizes(assigned)


def customer_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-scores and cluster of every enriched row."""
    _, assigned = _fitted(spark, tables_dir)
    return assigned.select("line_id", "cust_id", *seg.Z_COLUMNS, "cluster")


def segment_default_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per cluster."""
    _, assigned = _fitted(spark, tables_dir)
    return default_rate(assigned, ["cluster"])


def segment_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean demographics and credit limit of each cluster in original units."""
    _, assigned = _fitted(spark, tables_dir)
    return seg.segment_profiles(assigned)


def kmeans_cost_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster squared distance of k-means fits for k = 2..8."""
    costs = seg.fit_costs(_standardized_with_context(spark, tables_dir))
    return spark.createDataFrame(costs, "k int, cost double").orderBy("k")
