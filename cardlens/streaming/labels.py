"""Keep customers' labels up to date as default outcomes stream in.

The state store holds each customer's latest outcome.  Each micro-batch looks
up the accounts of the customers whose label it may have changed and
writes their labelled rows to its own epoch folder, so a replayed batch rewrites
them.  Labels only move forward in time, so the latest row per customer is
right whatever the order in which outcomes arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlens.operators.outcomes import MODEL_FEATURES, latest_outcomes
from cardlens.schema import DEFAULT_OUTCOMES_SCHEMA
from cardlens.streaming.feed import _epoch_path, _epochs, _init_folder

LABELS_SCHEMA = (
    "cust_id bigint, defaulted int, recorded_at timestamp, sex int, education int, marriage int, age double, "
    "avg_pay_dur double, avg_bill_amt double, avg_pay_amt double, per_paid double, epoch int"
)


def read_outcome_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder of outcome files as a stream."""
    reader = spark.readStream.schema(DEFAULT_OUTCOMES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def start_attach_labels(
    outcome_stream: DataFrame, accounts: DataFrame, labels_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Label ``accounts`` (one featured row per customer, read anew for each micro-batch) with arriving outcomes.

    At one instant a default wins over none.  Pending outcomes and customers
    without an account give no row.
    """
    _init_folder(outcome_stream.sparkSession, labels_dir, LABELS_SCHEMA)
    features = accounts.select("cust_id", *MODEL_FEATURES)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        labelled = batch.drop("records").join(features, "cust_id").select("cust_id", "defaulted", "recorded_at", *MODEL_FEATURES)
        labelled.write.mode("overwrite").parquet(_epoch_path(labels_dir, epoch_id))

    writer = (
        latest_outcomes(outcome_stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_attached_labels(spark: SparkSession, labels_dir: str) -> DataFrame:
    """The labelled accounts: the latest row per customer over all epochs."""
    rows = _epochs(spark, labels_dir, LABELS_SCHEMA)
    newest = F.max(F.struct("epoch", "defaulted", "recorded_at", *MODEL_FEATURES)).alias("newest")
    return rows.groupBy("cust_id").agg(newest).select("cust_id", "newest.*").drop("epoch")
