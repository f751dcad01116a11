"""Alerts on customers who newly become predicted defaulters, as the feed streams in.

What a snapshot means depends on the customer's account before it, so rows are
judged in the order of their arrival.  Within a micro-batch that order is cut
into balanced chunks per customer; a customer with very many snapshots does not
land in one task.  Between micro-batches the current accounts are kept as
a table with one folder per epoch.  A replayed micro-batch reads the epochs
before its own and overwrites its own output, so each alert is raised once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlens.operators import classify as clf
from cardlens.operators.decode import decode_all
from cardlens.operators.features import account_features
from cardlens.operators.feed import SNAPSHOT_ORDER, is_valid
from cardlens.operators.materialize import materialize
from cardlens.operators.ordered import running_max, with_range_chunks
from cardlens.schema import FEATURE_COLUMNS, NAME_COLUMNS
from cardlens.streaming.feed import _epoch_path, _epochs, _init_folder

ALERTS_SCHEMA = "record_id bigint, cust_id bigint, loaded_at timestamp, p_default double, previous_record_id bigint, epoch int"
STATE_SCHEMA = "cust_id bigint, extracted_at timestamp, loaded_at timestamp, record_id bigint, prediction int, epoch int"
#: Every so many epochs the state holds all customers; in between, only those that changed.
FULL_STATE_EVERY = 20
BEFORE_ALL = -(2**63)


def predicted_snapshots(feed: DataFrame, dims: DataFrame, model: PipelineModel) -> DataFrame:
    """Valid feed rows with ``prediction`` and ``p_default``, both null where a code is unknown."""
    featured = decode_all(account_features(feed.where(is_valid()), keep=("record_id", "extracted_at", "loaded_at")), dims, how="left")
    known = F.lit(True)
    for name in NAME_COLUMNS:
        known = known & F.col(name).isNotNull()
    inputs = [F.when(known, F.col(c).cast("double")).otherwise(0.0).alias(f"f_{c}") for c in FEATURE_COLUMNS]
    keys = ["cust_id", *SNAPSHOT_ORDER]
    scored = clf.score(model, featured.select(*keys, known.alias("known"), *inputs), keep=(*keys, "known"))
    return scored.select(*keys, *[F.when(F.col("known"), F.col(c)).alias(c) for c in ("prediction", "p_default")])


def state_before(spark: SparkSession, state_dir: str, epoch_id: int) -> DataFrame:
    """The current account per customer as it was before epoch ``epoch_id``."""
    since = max(0, epoch_id - 1) // FULL_STATE_EVERY * FULL_STATE_EVERY
    epochs = _epochs(spark, state_dir, STATE_SCHEMA).where(F.col("epoch").between(since, epoch_id - 1))
    return latest_state(epochs)


def latest_state(rows: DataFrame) -> DataFrame:
    best = F.max(F.struct(*SNAPSHOT_ORDER, "prediction")).alias("best")
    return rows.groupBy("cust_id").agg(best).select("cust_id", "best.*")


def new_alerts(arrived: DataFrame, state: DataFrame) -> DataFrame:
    """Alerts of the ``arrived`` predicted snapshots, given the current accounts before them.

    A row that is later than all of its customer's rows before it becomes the current
    account.  It raises an alert if it is a predicted defaulter and the account
    that it replaces was not.
    """
    order = F.struct(*SNAPSHOT_ORDER, "prediction")
    rows = arrived.select("*", F.unix_micros("loaded_at").alias("arrival")).unionByName(
        state.withColumn("arrival", F.lit(BEFORE_ALL)), allowMissingColumns=True
    )
    rows = with_range_chunks(rows.withColumn("snapshot", order), "cust_id", "arrival")
    judged = running_max(rows, "cust_id", "_chunk", ["arrival", "record_id"], "snapshot", "before", inclusive=False)
    later = F.col("before").isNull() | (F.struct(*SNAPSHOT_ORDER) > F.struct(*[f"before.{c}" for c in SNAPSHOT_ORDER]))
    newly = (F.col("prediction") == 1) & ~F.coalesce(F.col("before.prediction") == 1, F.lit(False))
    return judged.where((F.col("arrival") > BEFORE_ALL) & later & newly).select(
        "record_id", "cust_id", "loaded_at", "p_default", F.col("before.record_id").alias("previous_record_id")
    )


def start_risk_alerts(
    feed_stream: DataFrame,
    dims: DataFrame,
    model: PipelineModel,
    alerts_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Raise alerts from the feed, whose files must arrive in the order of ``loaded_at``.

    Rows within a micro-batch may come in any order.  Resent and older
    snapshots raise none.
    """
    spark = feed_stream.sparkSession
    _init_folder(spark, alerts_dir, ALERTS_SCHEMA)
    _init_folder(spark, state_dir, STATE_SCHEMA)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        arrived = materialize(predicted_snapshots(batch, dims, model))
        state = state_before(spark, state_dir, epoch_id)
        # Stored, as the alerts and the new state together read it several times.
        touched = materialize(state.join(arrived.select("cust_id").distinct(), "cust_id", "left_semi"))
        new_alerts(arrived, touched).write.mode("overwrite").parquet(_epoch_path(alerts_dir, epoch_id))
        kept = state if epoch_id % FULL_STATE_EVERY == 0 else touched
        newest = latest_state(kept.unionByName(arrived.select(*kept.columns)))
        newest.write.mode("overwrite").parquet(_epoch_path(state_dir, epoch_id))

    writer = feed_stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_risk_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """All alerts raised so far."""
    return _epochs(spark, alerts_dir, ALERTS_SCHEMA).drop("epoch")
