"""Default-rate reports and summary statistics over enriched export accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.features import round_to_step
from cardlens.operators import ingest
from cardlens.operators import reports as rep
from cardlens.operators.classify import split_side
from cardlens.operators.decode import decode_all
from cardlens.operators.features import account_features
from cardlens.plans.accounts import (
    ENRICHED_COLUMNS,
    dimensions_of,
    enriched_accounts,
    legacy_enriched_accounts,
    lines_of,
)
from cardlens.schema import DEMOGRAPHIC_COLUMNS


def default_rate_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per sex name."""
    return rep.default_rate(enriched_accounts(spark, tables_dir), ["sex_name"])


def default_rate_by_marriage_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per (marriage name, education name)."""
    return rep.default_rate(enriched_accounts(spark, tables_dir), ["marriage_name", "edu_name"])


def default_rate_by_pay_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per exact average payment delay (multiples of one sixth)."""
    return rep.default_rate(enriched_accounts(spark, tables_dir), ["avg_pay_dur"])


def default_rate_by_delay_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per average payment delay rounded to whole months (halves up)."""
    enriched = enriched_accounts(spark, tables_dir).withColumn(
        "delay_months", round_to_step(F.col("avg_pay_dur"), 1)
    )
    return rep.default_rate(enriched, ["delay_months"])


def default_rate_by_age_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per ten-year age bucket."""
    return rep.default_rate(enriched_accounts(spark, tables_dir), ["age"])


def default_rate_by_percent_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per percent-paid step (0, 25, 50, 75, 100)."""
    return rep.default_rate(enriched_accounts(spark, tables_dir), ["per_paid"])


def default_rate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The by-sex, by-marriage-and-education and by-delay reports in one result."""
    return rep.default_rate_reports(enriched_accounts(spark, tables_dir))


def default_rate_by_limit_band(spark: SparkSession, tables_dir: str, band: float = 50_000.0) -> DataFrame:
    """Default rate per credit-limit band (lower edge of each ``band``-wide band).

    The credit limit is parsed with every account but feeds no other report
    or model; this shows whether default risk moves with it.
    """
    enriched = enriched_accounts(spark, tables_dir).withColumn(
        "limit_band", (F.floor(F.col("limit_bal") / F.lit(band)) * F.lit(band)).cast("double")
    )
    return rep.default_rate(enriched, ["limit_band"])


def default_rate_by_sex_legacy_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per sex when 'F' is coded 0, as older exports did."""
    return rep.default_rate(legacy_enriched_accounts(spark, tables_dir), ["sex_name"])


def column_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means of sex, education, marriage and bucketed age over enriched accounts."""
    return rep.column_means(enriched_accounts(spark, tables_dir), DEMOGRAPHIC_COLUMNS)


def column_stddevs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviations of the four demographics over enriched accounts."""
    return rep.column_stddevs(enriched_accounts(spark, tables_dir), DEMOGRAPHIC_COLUMNS)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` enriched accounts by (cust_id, line_id), ranked from 1."""
    enriched = enriched_accounts(spark, tables_dir)
    return rep.top_ranked(enriched, n, [F.col("cust_id"), F.col("line_id")], ENRICHED_COLUMNS)


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each preparation stage and on each side of the split, in one scan.

    Every line is classified; good lines get features and left lookups of the
    three (broadcast) code tables, so one aggregation counts all stages.
    """
    classified = ingest.classify_lines(lines_of(spark, tables_dir))
    feats = account_features(classified, keep=("kind",))
    feats = decode_all(feats, dimensions_of(spark, tables_dir), how="left")
    kind = F.col("kind")
    enriched = (kind == "good") & F.col("sex_name").isNotNull() & F.col("edu_name").isNotNull() & F.col(
        "marriage_name"
    ).isNotNull()
    side = split_side("cust_id")
    counts = {
        "lines": F.count(F.lit(1)),
        "kept": F.count_if(~kind.isin("header", "junk")),
        "good": F.count_if(kind == "good"),
        "enriched": F.count_if(enriched),
        "train": F.count_if(enriched & (side == "train")),
        "test": F.count_if(enriched & (side == "test")),
    }
    return rep.row_counts(counts, feats)
