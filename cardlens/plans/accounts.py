"""Jobs over the account export lines: ingest, quarantine, features, decoding.

Each job takes a SparkSession and the folder holding the tables
(``<name>.parquet``) and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.features import LEGACY_SEX_LETTER_CODES, SEX_LETTER_CODES
from cardlens.operators import decode as dec
from cardlens.operators import ingest
from cardlens.operators.features import account_features as features_of
from cardlens.operators.features import project_demographics as demographics_of
from cardlens.operators.sql import publish
from cardlens.schema import ACCOUNT_FIELDS, FEATURE_TABLE_COLUMNS, NAME_COLUMNS
from cardlens.sources.codes import json_dimensions as parse_dimensions
from cardlens.sources.tables import read_table

ENRICHED_VIEW = "enriched_accounts"


def lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "account_lines")


def dimensions_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_dimensions(read_table(spark, tables_dir, "code_records"))


def scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw export line unchanged: headers, junk and blanks included."""
    return lines_of(spark, tables_dir).select("line_id", "file_name", "line_no", "value")


def drop_junk_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines without header ('CUSTID...') and 'aaaaa' junk lines."""
    return ingest.drop_junk_lines(lines_of(spark, tables_dir)).select("line_id", "value")


def ingest_account_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed 25-field accounts table: one row per good export line."""
    return ingest.ingest_accounts(lines_of(spark, tables_dir))


def strict_ingest_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict ingest: raises on the first bad kept line, else the accounts table."""
    return ingest.strict_ingest_accounts(lines_of(spark, tables_dir))


def bad_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept export lines that fail parsing or validation, with a reason."""
    return ingest.bad_line_quarantine(lines_of(spark, tables_dir))


def repair_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts from quarantined lines that only stray white space or quotes damage."""
    return ingest.repair_bad_lines(lines_of(spark, tables_dir))


def add_repaired_lines(spark: SparkSession, tables_dir: str, accounts_path: str) -> None:
    """Append the recovered lines to the accounts table that :func:`write_accounts` wrote.

    Lines that the table already holds are left out, so a repeated run adds none.
    """
    loaded = spark.read.parquet(accounts_path).select("line_id")
    repair_bad_lines(spark, tables_dir).join(loaded, "line_id", "left_anti").write.mode("append").parquet(accounts_path)


def file_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines, header, junk, good and bad lines."""
    return ingest.file_load_summary(lines_of(spark, tables_dir))


def duplicate_customer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids found on more than one good export line."""
    return ingest.duplicate_customer_lines(lines_of(spark, tables_dir))


def json_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sex, education and marriage decode tables as (dimension, code, name)."""
    return dimensions_of(spark, tables_dir).orderBy("dimension", "code")


def features_from_lines(
    spark: SparkSession, tables_dir: str, letter_codes=SEX_LETTER_CODES
) -> DataFrame:
    return features_of(ingest.good_lines(lines_of(spark, tables_dir)), letter_codes)


def account_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per good export line: averaged history, coded sex and bucketed age."""
    return features_from_lines(spark, tables_dir)


def _decode_one(spark: SparkSession, tables_dir: str, dimension: str) -> DataFrame:
    code_col, name_col = dec.DIMENSIONS[dimension]
    feats = features_from_lines(spark, tables_dir)
    return dec.decode(feats, dimensions_of(spark, tables_dir), dimension).select(
        "line_id", code_col, name_col
    )


def decode_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows with a known sex code and its name."""
    return _decode_one(spark, tables_dir, "sex")


def decode_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows with a known education code and its name."""
    return _decode_one(spark, tables_dir, "education")


def decode_marriage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows with a known marriage code and its name."""
    return _decode_one(spark, tables_dir, "marriage")


def enriched_accounts(
    spark: SparkSession, tables_dir: str, letter_codes=SEX_LETTER_CODES
) -> DataFrame:
    """Features of good export lines with decoded names; unknown codes dropped."""
    feats = features_from_lines(spark, tables_dir, letter_codes)
    return dec.enrich(feats, dimensions_of(spark, tables_dir))


def prepare_enriched_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched accounts table, also published as a temp view for SQL reports."""
    enriched = enriched_accounts(spark, tables_dir)
    publish(enriched, ENRICHED_VIEW)
    return enriched


def write_enriched_accounts(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the enriched accounts table as Parquet."""
    enriched_accounts(spark, tables_dir).write.mode("overwrite").parquet(path)


def legacy_enriched_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched accounts with the original coding 'F' -> 0, which drops 'F' rows."""
    return enriched_accounts(spark, tables_dir, LEGACY_SEX_LETTER_CODES)


def unmatched_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dimension, the codes without a decode record and their feature rows."""
    return dec.unmatched_codes(features_from_lines(spark, tables_dir), dimensions_of(spark, tables_dir))


def project_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and the four demographics of enriched accounts (segmentation input)."""
    return demographics_of(enriched_accounts(spark, tables_dir))


def write_accounts(spark: SparkSession, tables_dir: str, accounts_path: str, quarantine_path: str) -> None:
    """Write the typed accounts table and the bad-line quarantine as Parquet.

    Both come from one classification of the lines, persisted in between so
    the lines are parsed once.
    """
    classified = ingest.classify_lines(ingest.drop_junk_lines(lines_of(spark, tables_dir)), with_reason=True).persist()
    try:
        classified.where(F.col("kind") == "good").select("line_id", *ACCOUNT_FIELDS).write.mode(
            "overwrite"
        ).parquet(accounts_path)
        classified.where(F.col("kind") == "bad").select(
            "line_id", "file_name", "line_no", "value", "reason"
        ).write.mode("overwrite").parquet(quarantine_path)
    finally:
        classified.unpersist()


ENRICHED_COLUMNS = ["line_id", *FEATURE_TABLE_COLUMNS, *NAME_COLUMNS]
