"""Per-key ordered computations that stay balanced when one key is huge.

A window partitioned only by customer sends every row of a customer to one
task.  When one customer holds a large share of the table (a house account),
that task holds it all.  These helpers partition by (key, time chunk) instead:
the per-row work runs inside each chunk, and the chunk boundaries are stitched
with a second window over one summary row per (key, chunk), whose size is
bounded by the number of chunks in the time range, not by the data.

Chunks must follow the same order as the rows: every row of an earlier chunk
sorts before every row of a later one, and rows that tie on the leading order
column share a chunk.  Fixed borders between ranges of (key, leading column)
satisfy that and stay balanced whatever the skew (:func:`with_range_chunks`); a truncation
of the leading timestamp does too (:func:`time_chunk`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

#: The chunk of a key that range chunks do not cut.
WHOLE_KEY = -1


def time_chunk(ts: Column, unit: str = "hour") -> Column:
    """Chunk id of a timestamp: its UTC truncation to ``unit`` in microseconds."""
    width = {"minute": 60, "hour": 3_600, "day": 86_400}[unit] * 1_000_000
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(width))


def with_range_chunks(df: DataFrame, key: str, by: str, out: str = "_chunk", partitions: int | None = None) -> DataFrame:
    """Add ``out``: a balanced chunk id that follows the order of ``by`` (a time or number) within each ``key``.

    The borders are computed once, from a range partitioning of the two columns,
    and enter the plan as a small table (at most one row per partition).  So a
    row's chunk depends on its own values only, however often and in whatever
    branch Spark computes it, and rows with equal (key, ``by``) share a chunk.
    A key without a border is one chunk, ``WHOLE_KEY``.  Rows without a key have
    no common order; their chunks only spread them out.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.unix_micros(F.col(by)) if isinstance(df.schema[by].dataType, TimestampType) else F.col(by)
    order = df.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), place.alias("_place"))
    firsts = (
        order.repartitionByRange(n, "_key", "_place")
        .groupBy(F.spark_partition_id())
        .agg(F.min(F.struct("_key", "_place")).alias("first"))
        .select("first.*")
        .where(F.col("_place").isNotNull())
    )
    borders: dict = {}
    for row in firsts.collect():
        borders.setdefault(row["_key"], []).append(row["_place"])
    key_type, place_type = (order.schema[name].dataType.simpleString() for name in ("_key", "_place"))
    schema = f"_key {key_type}, _borders array<{place_type}>"
    table = spark.createDataFrame(list(borders.items()), schema)
    passed = F.size(F.filter("_borders", lambda border: border <= place))
    spread = F.pmod(F.xxhash64(place), F.lit(n)).cast("int")
    return (
        df.join(F.broadcast(table), F.col(key) == F.col("_key"), "left")
        .withColumn(out, F.when(F.col(key).isNull(), spread).when(F.col("_borders").isNull(), WHOLE_KEY).otherwise(passed))
        .drop("_key", "_borders")
    )


def next_in_group(
    df: DataFrame,
    key: str,
    chunk: str,
    order: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out`` = ``value`` of the next row of the same ``key`` in ``order``.

    Null for each key's last row.  ``chunk`` must be ordered with ``order``
    (see the module notes).
    """
    within = Window.partitionBy(key, chunk).orderBy(*order)
    rows = df.withColumn("_next", F.lead(value).over(within))
    firsts = (
        df.groupBy(key, chunk)
        .agg(F.min(F.struct(*order, F.col(value).alias("_value"))).alias("_first"))
        .select(key, chunk, F.col("_first._value").alias("_first_value"))
    )
    by_chunk = Window.partitionBy(key).orderBy(chunk)
    stitched = firsts.select(key, chunk, F.lead("_first_value").over(by_chunk).alias("_next_chunk_value"))
    return (
        rows.join(stitched, [key, chunk], "left")
        .withColumn(out, F.coalesce(F.col("_next"), F.col("_next_chunk_value")))
        .drop("_next", "_next_chunk_value")
    )


def min_over_later(
    df: DataFrame,
    key: str,
    chunk: str,
    order_micros: str,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out`` = min of ``value`` over rows of the same ``key`` with a strictly
    larger ``order_micros`` (a long); null when there is none.
    """
    # Descending order with a frame that grows from the start: Spark keeps a
    # running minimum, one step per row.  (A frame shrinking towards
    # "unbounded following" would be recomputed for every row.)
    within = (
        Window.partitionBy(key, chunk)
        .orderBy(F.col(order_micros).desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    rows = df.withColumn("_later_here", F.min(value).over(within))
    per_chunk = df.groupBy(key, chunk).agg(F.min(value).alias("_chunk_min"))
    later_chunks = Window.partitionBy(key).orderBy(F.col(chunk).desc()).rowsBetween(Window.unboundedPreceding, -1)
    stitched = per_chunk.select(key, chunk, F.min("_chunk_min").over(later_chunks).alias("_later_chunks"))
    return (
        rows.join(stitched, [key, chunk], "left")
        .withColumn(out, F.least(F.col("_later_here"), F.col("_later_chunks")))
        .drop("_later_here", "_later_chunks")
    )


def running_max(
    df: DataFrame, key: str, chunk: str, order: Sequence[str], value: str, out: str, inclusive: bool = True
) -> DataFrame:
    """Add ``out`` = max of ``value`` over the rows of the same ``key`` so far in ``order``.

    With ``inclusive`` the row itself and all that tie with it count; otherwise
    only the rows before it do, and ``order`` must tell all rows apart.
    Only keys that are cut into chunks have a maximum to carry from one to the next.
    """
    within = Window.partitionBy(key, chunk).orderBy(*order)
    within = (
        within.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        if inclusive
        else within.rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = df.withColumn("_max_here", F.max(value).over(within))
    cut = df.where(F.col(key).isNotNull() & (F.col(chunk) != WHOLE_KEY))
    per_chunk = cut.groupBy(key, chunk).agg(F.max(value).alias("_chunk_max"))
    earlier_chunks = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    stitched = per_chunk.select(key, chunk, F.max("_chunk_max").over(earlier_chunks).alias("_max_before"))
    return (
        rows.join(stitched, [key, chunk], "left")
        .withColumn(out, F.greatest("_max_here", "_max_before"))
        .drop("_max_here", "_max_before")
    )


def nearest_known(df: DataFrame, key: str, chunk: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Replace each column of ``values`` by its nearest non-null value on another row of the same ``key``.

    That is the value of the last earlier row in ``order`` that has one, else of the
    first later row.  ``order`` must tell all rows apart.  Where a row itself has the
    first value of its key, it gets that value.
    """
    before = Window.unboundedPreceding, -1
    within = Window.partitionBy(key, chunk).orderBy(*order).rowsBetween(*before)
    rows = df.withColumns({f"_here_{c}": F.last(c, ignorenulls=True).over(within) for c in values})

    # Without an earlier value, the first one of the whole key is the nearest later one.
    ends = [
        find(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("_value"))))["_value"].alias(f"_{end}_{c}")
        for c in values
        for end, find in (("first", F.min), ("last", F.max))
    ]
    chunks = Window.partitionBy(key).orderBy(chunk)
    earlier, everywhere = chunks.rowsBetween(*before), chunks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def in_other_chunks(name: str) -> Column:
        last, first = F.last(f"_last_{name}", ignorenulls=True), F.first(f"_first_{name}", ignorenulls=True)
        return F.coalesce(last.over(earlier), first.over(everywhere)).alias(f"_other_{name}")

    stitched = df.groupBy(key, chunk).agg(*ends).select(key, chunk, *[in_other_chunks(c) for c in values])
    return (
        rows.join(stitched, [key, chunk])
        .withColumns({c: F.coalesce(f"_here_{c}", f"_other_{c}") for c in values})
        .drop(*[f"_{part}_{c}" for part in ("here", "other") for c in values])
    )


def sums_before(df: DataFrame, key: str, chunk: str, by: str, values: Sequence[str]) -> DataFrame:
    """Add ``<value>_before`` = sum of each of ``values`` over the rows of the same ``key`` with a smaller ``by``.

    ``by`` must tell the rows of a key apart.
    """
    before = Window.unboundedPreceding, -1
    within = Window.partitionBy(key, chunk).orderBy(by).rowsBetween(*before)
    earlier_chunks = Window.partitionBy(key).orderBy(chunk).rowsBetween(*before)
    totals = df.groupBy(key, chunk).agg(*[F.sum(c).alias(f"_sum_{c}") for c in values])
    stitched = totals.select(key, chunk, *[F.sum(f"_sum_{c}").over(earlier_chunks).alias(f"_earlier_{c}") for c in values])

    def so_far(name: str) -> Column:
        return F.coalesce(F.sum(name).over(within), F.lit(0)) + F.coalesce(f"_earlier_{name}", F.lit(0))

    return (
        df.join(stitched, [key, chunk])
        .withColumns({f"{c}_before": so_far(c) for c in values})
        .drop(*[f"_earlier_{c}" for c in values])
    )
