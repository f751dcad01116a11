"""Default outcomes: a large table kept apart from the account features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators.feed import SNAPSHOT_ORDER, is_valid
from cardlens.operators.joins import many_to_one_join
from cardlens.operators.materialize import materialize
from cardlens.operators.ordered import running_max, with_range_chunks

MODEL_FEATURES = [
    "sex",
    "education",
    "marriage",
    "age",
    "avg_pay_dur",
    "avg_bill_amt",
    "avg_pay_amt",
    "per_paid",
]


def known_outcomes(outcomes: DataFrame) -> DataFrame:
    """Outcome records with a known (non-null) ``defaulted``."""
    return outcomes.where(F.col("defaulted").isNotNull())


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per customer: the latest known outcome, its time and the number of known records.

    The latest instant and its value are packed into one long
    (microseconds x 2 + defaulted) so that a plain ``max`` finds both in a
    fixed-width hash aggregation; at an instant with conflicting records the
    larger value, 1, wins.
    """
    packed = F.unix_micros("recorded_at") * F.lit(2) + F.col("defaulted").cast("bigint")
    agg = known_outcomes(outcomes).groupBy("cust_id").agg(
        F.max(packed).alias("_latest"), F.count(F.lit(1)).alias("records")
    )
    return agg.select(
        "cust_id",
        F.pmod(F.col("_latest"), F.lit(2)).cast("int").alias("defaulted"),
        F.timestamp_micros(F.shiftright("_latest", 1)).alias("recorded_at"),
        "records",
    )


def attach_labels(accounts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every known outcome record joined to its customer's featured account.

    ``accounts`` has one row per customer; outcome records can pile up on a
    few customers, whose rows are joined against a broadcast of just their
    accounts (see :func:`many_to_one_join`).
    """
    labels = known_outcomes(outcomes).select("outcome_id", "cust_id", "recorded_at", "defaulted")
    features = accounts.select("cust_id", *MODEL_FEATURES)
    return many_to_one_join(labels, features, "cust_id").select(
        "outcome_id", "cust_id", "recorded_at", "defaulted", *MODEL_FEATURES
    )


def outcome_snapshots(outcomes: DataFrame, feed: DataFrame) -> DataFrame:
    """Every known outcome with the account snapshot that was current when it was recorded.

    Current then means: among the customer's valid feed rows loaded by that
    time, the latest by extraction.  Rows loaded later never count, so the
    pairs hold no knowledge from after the outcome.  Outcomes and snapshots form
    one timeline per customer, along which the latest snapshot so far is kept.
    The timeline is cut into balanced chunks, as one customer can hold a large part.
    """
    snapshot = F.struct(*SNAPSHOT_ORDER)
    loads = feed.where(is_valid()).select("cust_id", F.col("loaded_at").alias("at"), snapshot.alias("snapshot"))
    records = known_outcomes(outcomes).select("cust_id", F.col("recorded_at").alias("at"), "outcome_id", "defaulted")
    # Stored, as the chunks' borders and the running latest snapshot read it several times.
    timeline = materialize(loads.unionByName(records, allowMissingColumns=True))
    timeline = with_range_chunks(timeline, "cust_id", "at")
    return (
        running_max(timeline, "cust_id", "_chunk", ["at"], "snapshot", "current")
        .where(F.col("defaulted").isNotNull())
        .select("outcome_id", "cust_id", F.col("at").alias("recorded_at"), "defaulted", "current.record_id", "current.extracted_at")
    )


def label_coverage(accounts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row: accounts with a known outcome, with only pending ones, with none,
    and customers with outcomes but no account.

    Outcomes are first reduced to one row per customer (map-side combined), so
    the full outer join is between two tables unique on the key.
    """
    per_customer = outcomes.groupBy("cust_id").agg(F.count("defaulted").alias("_known"))
    keys = accounts.select("cust_id").withColumn("_account", F.lit(True))
    joined = keys.join(per_customer, "cust_id", "full_outer")
    has_account = F.coalesce(F.col("_account"), F.lit(False))
    has_record = F.col("_known").isNotNull()
    return joined.agg(
        F.count_if(has_account).alias("accounts"),
        F.count_if(has_account & has_record & (F.col("_known") > 0)).alias("with_outcome"),
        F.count_if(has_account & has_record & (F.col("_known") == 0)).alias("pending_only"),
        F.count_if(has_account & ~has_record).alias("without_record"),
        F.count_if(~has_account & has_record).alias("orphan_customers"),
    )


def outcome_corrections(outcomes: DataFrame) -> DataFrame:
    """Customers whose known outcomes include both 0 and 1."""
    d = F.col("defaulted")
    return (
        known_outcomes(outcomes)
        .groupBy("cust_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(d == 0).alias("zeros"),
            F.count_if(d == 1).alias("ones"),
            F.min("recorded_at").alias("first_recorded_at"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
        .where((F.col("zeros") > 0) & (F.col("ones") > 0))
    )
