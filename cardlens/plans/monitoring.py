"""Jobs that watch the default model and the data it lives on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.features import round_to_step
from cardlens.operators import classify as clf
from cardlens.operators.decode import enrich
from cardlens.operators.drift import distribution_drift
from cardlens.operators.features import account_features
from cardlens.operators.feed import distinct_records, is_valid
from cardlens.operators.independence import independence_tests
from cardlens.operators.joins import many_to_one_join
from cardlens.operators.materialize import materialize
from cardlens.operators.monthly import check_by_month, monthly_models
from cardlens.operators.reconcile import reconcile
from cardlens.plans.accounts import dimensions_of, enriched_accounts, ingest_account_lines
from cardlens.plans.feed import current_accounts, enrich_current_accounts, feed_of
from cardlens.plans.models import fit_account_scorer, score_accounts
from cardlens.plans.outcomes import outcome_snapshots
from cardlens.schema import FEATURE_COLUMNS


def month_of(time: str) -> Column:
    """First day of a timestamp's UTC calendar month, whatever the session time zone."""
    day = F.floor(F.unix_micros(F.col(time)) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def enriched_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features and names of every valid feed record, resent ones once; unknown codes dropped.

    Resent copies go once the features are computed, so that only these are
    shuffled, not the six months of history that they come from.
    """
    records = feed_of(spark, tables_dir).where(is_valid())
    features = distinct_records(account_features(records, keep=("record_id", "extracted_at")))
    return enrich(features, dimensions_of(spark, tables_dir))


def monitor_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and model feature, how far the feed's accounts are from the rows the models learn from."""
    train = clf.train_test_split(enriched_accounts(spark, tables_dir)).where(F.col("split") == "train")
    months = enriched_snapshots(spark, tables_dir).withColumn("month", month_of("extracted_at"))
    return distribution_drift(months, train, FEATURE_COLUMNS, "month")


def default_independence_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether default depends on sex, education, marriage, age, delay or the paid share, over current accounts."""
    factors = {
        "sex": F.col("sex_name"),
        "education": F.col("edu_name"),
        "marriage": F.col("marriage_name"),
        "age": F.col("age"),
        "delay_months": round_to_step(F.col("avg_pay_dur"), 1),
        "per_paid": F.col("per_paid"),
    }
    return independence_tests(enrich_current_accounts(spark, tables_dir), factors)


def reconcile_exports_with_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where export files and feed disagree on an account, or one of them lacks the customer."""
    lines = materialize(ingest_account_lines(spark, tables_dir))
    return reconcile(lines, materialize(current_accounts(spark, tables_dir)))


def backtest_default_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Per month and split side, how the default model did on outcomes, scoring accounts as known at the time.

    Each snapshot is scored once, however many outcomes it was current for.
    Customers the model may have learned from stay apart as split 'train'.
    """
    model = fit_account_scorer(spark, tables_dir, model_dir)
    snapshots = enriched_snapshots(spark, tables_dir)
    scored = score_accounts(model, snapshots, keep="record_id")
    outcomes = materialize(outcome_snapshots(spark, tables_dir).where(F.col("record_id").isNotNull()))
    matched = many_to_one_join(outcomes, materialize(scored), "record_id")
    totals = matched.groupBy(month_of("recorded_at").alias("month"), clf.split_side().alias("split")).agg(
        F.count(F.lit(1)).alias("outcomes"),
        F.sum("defaulted").cast("long").alias("defaults"),
        F.sum("prediction").cast("long").alias("predicted_defaults"),
        F.count_if(F.col("prediction") == F.col("defaulted")).alias("correct"),
        F.avg("p_default").alias("mean"),
    )
    accuracy = F.col("correct") / F.col("outcomes")
    return totals.select(
        "month", "split", "outcomes", "defaults", "predicted_defaults", "correct", accuracy.alias("accuracy"), F.round("mean", 6).alias("mean_p_default")
    ).orderBy("month", "split")


def retrain_default_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Per month, how a model retrained on the outcomes known at its start did on the month's own outcomes.

    With ``model_path``, a new folder, the table of all months' models is saved there.
    """
    outcomes = outcome_snapshots(spark, tables_dir).where(F.col("record_id").isNotNull())
    labels = materialize(outcomes.select("record_id", "defaulted", month_of("recorded_at").alias("month")))
    features = enriched_snapshots(spark, tables_dir).select("record_id", *FEATURE_COLUMNS)
    rows = materialize(many_to_one_join(labels, materialize(features), "record_id"))
    models = monthly_models(rows)
    if model_path:
        models.write.parquet(model_path)
        models = spark.read.parquet(model_path)
    return check_by_month(rows, models).orderBy("month")
