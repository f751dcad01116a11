"""The typed account feed: validation, current snapshots, history and audits.

The feed delivers one row per customer snapshot; a resent message repeats the
whole row, and rows can arrive days after they were extracted.  A row is valid
when the customer id and all account fields are present, ``defaulted`` is 0
or 1, and ``sex`` is 'M', 'F' or a whole ASCII number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.features import is_valid_sex_token, sex_code
from cardlens.operators.joins import many_to_one_join
from cardlens.operators.ordered import min_over_later, next_in_group, time_chunk, with_range_chunks
from cardlens.operators.reports import top_ranked
from cardlens.schema import ACCOUNT_FIELDS, PAY_DELAY_COLUMNS

# Snapshot order: later extraction wins, then later load, then larger record id.
SNAPSHOT_ORDER = ["extracted_at", "loaded_at", "record_id"]
CURRENT_COLUMNS = ["cust_id", "record_id", "extracted_at", "loaded_at"] + [
    c for c in ACCOUNT_FIELDS if c != "cust_id"
]
LATE_AFTER_MICROS = 24 * 3_600 * 1_000_000


def invalid_reason(prefix: str = "") -> Column:
    """First failed validity rule of a feed row, or null for a valid row."""
    def col(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    checks = [F.when(col(name).isNull(), F.lit(f"{name} is null")) for name in ACCOUNT_FIELDS]
    checks.append(F.when(~col("defaulted").isin(0, 1), F.lit("defaulted is not 0 or 1")))
    checks.append(F.when(~is_valid_sex_token(col("sex")), F.lit("sex is not M, F or a whole number")))
    return F.coalesce(*checks)


def is_valid(prefix: str = "") -> Column:
    return invalid_reason(prefix).isNull()


def is_late(extracted_at: str = "extracted_at", loaded_at: str = "loaded_at") -> Column:
    """Loaded more than 24 hours after extraction."""
    return (F.unix_micros(F.col(loaded_at)) - F.unix_micros(F.col(extracted_at))) > F.lit(LATE_AFTER_MICROS)


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """One row per invalid record id with the first failed rule.

    Resends are identical copies, so the de-duplication keeps any one of them.
    """
    return (
        feed.withColumn("reason", invalid_reason())
        .where(F.col("reason").isNotNull())
        .select("record_id", "batch_id", "cust_id", "loaded_at", "reason")
        .dropDuplicates(["record_id"])
    )


def latest_per_customer(valid: DataFrame, columns: list[str] = CURRENT_COLUMNS) -> DataFrame:
    """The latest snapshot per customer by (extracted_at, loaded_at, record_id).

    ``max`` over a struct whose leading fields are the order keys: an
    aggregation that combines map-side, so a customer with millions of
    snapshots sends one partial row per task instead of all its rows to one
    task as a window would.  Resends collapse because they are equal.
    """
    rest = [c for c in columns if c not in SNAPSHOT_ORDER and c != "cust_id"]
    best = F.max(F.struct(*SNAPSHOT_ORDER, *rest)).alias("_best")
    return valid.groupBy("cust_id").agg(best).select(
        "cust_id", *[F.col(f"_best.{c}").alias(c) for c in columns if c != "cust_id"]
    ).select(*columns)


def current_accounts(feed: DataFrame) -> DataFrame:
    """One current, valid snapshot per customer; late older snapshots never win."""
    return latest_per_customer(feed.where(is_valid()))


def merge_current_accounts(current: DataFrame, feed: DataFrame) -> DataFrame:
    """The current-accounts table after an upsert of newly arrived feed rows.

    The previous version already holds one valid row per customer, so the
    new version is the latest snapshot per customer over the previous rows
    and the arrived valid rows: resends and older late snapshots lose to the
    stored row.  The reduction combines map-side like :func:`current_accounts`.
    """
    arrived = feed.where(is_valid()).select(*CURRENT_COLUMNS)
    return latest_per_customer(current.select(*CURRENT_COLUMNS).unionByName(arrived))


def sex_token_audit(feed: DataFrame) -> DataFrame:
    """Rows per exact sex token (null included) and the code it maps to, if any."""
    return (
        feed.groupBy("sex")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("sex", "rows", sex_code(F.col("sex")).alias("code"))
        .orderBy("sex")
    )


def feed_batch_summary(feed: DataFrame) -> DataFrame:
    """Per batch: rows, distinct records, resends, invalid and late records, customers.

    Three stacked hash aggregations (record, customer, batch) instead of
    several COUNT DISTINCTs, which Spark would evaluate by expanding every row
    once per distinct column.  Each level combines map-side before its
    shuffle, so neither a record resent very many times nor a customer with
    a large share of a batch lands whole on one task.
    """
    flagged = feed.select(
        "batch_id",
        "cust_id",
        "record_id",
        (~is_valid()).cast("int").alias("_invalid"),
        is_late().cast("int").alias("_late"),
    )
    per_record = flagged.groupBy("batch_id", "cust_id", "record_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("_invalid").alias("invalid"),
        F.max("_late").alias("late"),
    )
    per_customer = per_record.groupBy("batch_id", "cust_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.sum("invalid").alias("invalid_records"),
        F.sum("late").alias("late_records"),
    )
    return (
        per_customer.groupBy("batch_id")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("records").cast("bigint").alias("records"),
            F.sum("invalid_records").cast("bigint").alias("invalid_records"),
            F.sum("late_records").cast("bigint").alias("late_records"),
            F.count("cust_id").alias("customers"),
        )
        .select(
            "batch_id",
            "rows",
            "records",
            (F.col("rows") - F.col("records")).alias("resent_rows"),
            "invalid_records",
            "late_records",
            "customers",
        )
        .orderBy("batch_id")
    )


def resent_records(feed: DataFrame) -> DataFrame:
    """Record ids on more than one row, and whether all their copies are identical.

    Copies are compared by two independent 64-bit hashes of all columns and of
    which of them are null, so only the id and the hashes are shuffled.
    """
    content = [F.col(c) for c in feed.columns] + [F.col(c).isNull() for c in feed.columns]
    hashes = feed.select("record_id", F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *reversed(content)).alias("b"))
    return (
        hashes.groupBy("record_id")
        .agg(F.count(F.lit(1)).alias("copies"), *[f(c).alias(f"{n}_{c}") for n, f in (("min", F.min), ("max", F.max)) for c in "ab"])
        .where(F.col("copies") > 1)
        .select("record_id", "copies", ((F.col("min_a") == F.col("max_a")) & (F.col("min_b") == F.col("max_b"))).alias("identical"))
    )


def most_frequent_customers(feed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customer ids with the most feed rows (ties: smaller id first)."""
    counts = feed.where(F.col("cust_id").isNotNull()).groupBy("cust_id").agg(F.count(F.lit(1)).alias("rows"))
    return top_ranked(counts, n, [F.col("rows").desc(), F.col("cust_id").asc()], ["cust_id", "rows"])


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per record id (resent copies are identical)."""
    return feed.dropDuplicates(["record_id"])


def late_arrivals(feed: DataFrame, chunk_unit: str | None = None) -> DataFrame:
    """Records loaded more than a day after extraction, and whether a newer
    snapshot of the same customer had already arrived before them.

    "Already arrived" means another record of the customer with a later
    extraction time and an earlier load time: the minimum load time over the
    customer's later extractions, computed per (customer, chunk) with the
    boundaries stitched across chunks; chunks are balanced ranges of
    (customer, extraction time), so a huge customer is spread out.
    """
    # Resent copies are removed first by an aggregation that combines
    # map-side, so a record resent very many times never sits whole in one
    # window partition.
    records = _chunked(
        distinct_records(feed).select(
            "record_id",
            "cust_id",
            "batch_id",
            "extracted_at",
            "loaded_at",
            F.unix_micros("extracted_at").alias("_ext_us"),
        ),
        chunk_unit,
    )
    with_later = min_over_later(records, "cust_id", "_chunk", "_ext_us", "loaded_at", "_later_min_load")
    delay_hours = (F.unix_micros("loaded_at") - F.col("_ext_us")) / F.lit(3_600_000_000.0)
    newer_first = F.coalesce(
        F.col("cust_id").isNotNull() & (F.col("_later_min_load") < F.col("loaded_at")), F.lit(False)
    )
    return with_later.where(is_late()).select(
        "record_id",
        "cust_id",
        "batch_id",
        "extracted_at",
        "loaded_at",
        delay_hours.alias("delay_hours"),
        newer_first.alias("arrived_after_newer"),
    )


def snapshot_history(feed: DataFrame, chunk_unit: str | None = None) -> DataFrame:
    """Validity intervals of each customer's valid snapshots.

    ``valid_from`` is the snapshot's extraction time and ``valid_to`` the next
    snapshot's (null for the current one).  The next snapshot is found per
    (customer, chunk) and stitched across chunks; chunks are balanced ranges
    of (customer, extraction time), so a customer with a huge history does
    not land on one task.
    """
    return snapshot_history_table(feed, chunk_unit).drop("loaded_at")


HISTORY_COLUMNS = ["record_id", "cust_id", "valid_from", "valid_to", "is_current", "loaded_at"]


def snapshot_history_table(feed: DataFrame, chunk_unit: str | None = None) -> DataFrame:
    """The stored form of :func:`snapshot_history`: its columns plus ``loaded_at``,
    which later merges need to order snapshots extracted at the same instant."""
    # Resent copies are removed by an aggregation that combines map-side, so
    # even a record resent very many times never lands whole on one task.
    valid = distinct_records(feed.where(is_valid())).select("record_id", "cust_id", "extracted_at", "loaded_at")
    return _intervals(valid, chunk_unit)


def _chunked(rows: DataFrame, chunk_unit: str | None) -> DataFrame:
    """Rows with a ``_chunk`` id for the per-customer ordered windows.

    By default balanced range chunks on (cust_id, extracted_at); with a
    ``chunk_unit`` ('minute', 'hour', 'day'), fixed time buckets instead.
    """
    if chunk_unit is None:
        return with_range_chunks(rows, "cust_id", "extracted_at")
    return rows.withColumn("_chunk", time_chunk(F.col("extracted_at"), chunk_unit))


def _intervals(snapshots: DataFrame, chunk_unit: str | None) -> DataFrame:
    """Intervals of snapshots, one per record."""
    chunked = _chunked(snapshots, chunk_unit)
    linked = next_in_group(chunked, "cust_id", "_chunk", SNAPSHOT_ORDER, "extracted_at", "valid_to")
    return linked.select(
        "record_id",
        "cust_id",
        F.col("extracted_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "loaded_at",
    )


def merge_snapshot_history(history: DataFrame, feed: DataFrame, chunk_unit: str | None = None) -> DataFrame:
    """The history table after merging newly arrived feed rows into it.

    Only the tail of each affected customer's history is rebuilt: from its
    earliest new extraction time ``t0`` on, plus the snapshot just before it,
    whose interval the new one closes.  Rows that ended before ``t0`` keep
    their interval, because no new snapshot falls inside it.  Records already
    in the history (resends) change nothing.
    """
    known = history.select("record_id")
    arrived = (
        distinct_records(feed.where(is_valid()))
        .select("record_id", "cust_id", "extracted_at", "loaded_at")
        .join(known, "record_id", "left_anti")
    )
    starts = arrived.groupBy("cust_id").agg(F.min("extracted_at").alias("_t0"))
    marked = many_to_one_join(history, starts, "cust_id", how="left")
    settled = F.col("_t0").isNull() | (F.col("valid_to").isNotNull() & (F.col("valid_to") < F.col("_t0")))
    kept = marked.where(settled).select(*HISTORY_COLUMNS)
    reopened = marked.where(~settled).select(
        "record_id", "cust_id", F.col("valid_from").alias("extracted_at"), "loaded_at"
    )
    rebuilt = _intervals(reopened.unionByName(arrived), chunk_unit)
    return kept.unionByName(rebuilt.select(*HISTORY_COLUMNS))


def approx_distinct_customers(feed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per batch: estimated distinct customers from a mergeable HLL sketch.

    ``lg_config_k`` = 14 keeps about 0.8% relative standard error in a sketch
    of at most 16 KiB per batch; small counts are exact.
    """
    return batch_customer_sketches(feed, lg_config_k).select(
        "batch_id", F.hll_sketch_estimate("sketch").cast("bigint").alias("customers_approx")
    ).orderBy("batch_id")


def batch_customer_sketches(feed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per batch: a serialized HLL sketch of its non-null customer ids."""
    return feed.groupBy("batch_id").agg(F.hll_sketch_agg("cust_id", lg_config_k).alias("sketch"))


def merged_customer_estimate(sketches: DataFrame) -> DataFrame:
    """Estimated distinct customers over the union of the given batch sketches."""
    return sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("customers_approx")
    )


def payment_delay_transitions(accounts: DataFrame) -> DataFrame:
    """How payment delays move from one month to the next: ``from_delay, to_delay, steps, share``.

    Each account gives one step per pair of neighbouring months; ``share`` is a
    step's part of all steps with the same ``from_delay``.
    """
    pairs = F.array(
        *[F.struct(F.col(a).alias("from_delay"), F.col(b).alias("to_delay")) for a, b in zip(PAY_DELAY_COLUMNS, PAY_DELAY_COLUMNS[1:])]
    )
    counts = accounts.select(F.inline(pairs)).groupBy("from_delay", "to_delay").agg(F.count(F.lit(1)).alias("steps"))
    of_same_start = F.sum("steps").over(Window.partitionBy("from_delay"))
    return counts.select("from_delay", "to_delay", "steps", (F.col("steps") / of_same_start).alias("share"))
