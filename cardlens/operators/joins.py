"""Join helpers that keep broadcasts bounded and hot keys off single tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables above this many rows are joined with a shuffle instead.
MAX_BROADCAST_ROWS = 100_000


def bounded_local(small: DataFrame, max_rows: int) -> DataFrame | None:
    """A local copy of ``small`` if it has at most ``max_rows`` rows, else None.

    Reads at most ``max_rows + 1`` rows, so a large table costs no more than
    that to reject.
    """
    rows = small.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return small.sparkSession.createDataFrame(rows, small.schema)


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` ready for a broadcast join, after checking it has at most ``max_rows``.

    Within the bound, the checked rows become a local relation that is
    broadcast as is, so the table is not computed a second time for the
    join.  A table beyond the bound is returned unmarked and the optimizer
    (with AQE) picks a shuffle join.
    """
    local = bounded_local(small, max_rows)
    return small if local is None else F.broadcast(local)


def hot_keys(df: DataFrame, key: str, hot_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``hot_share`` of the rows.

    At most ``1 / hot_share`` keys can qualify, which bounds the result for a
    broadcast.  Counting is a map-side-combined hash aggregation, and the total
    is the sum of its counts.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("_total"))
    return (
        counts.where(F.col(key).isNotNull())
        .join(F.broadcast(total), F.col("_rows") >= F.col("_total") * hot_share)
        .select(key)
    )


def many_to_one_join(
    many: DataFrame,
    one: DataFrame,
    key: str,
    hot_share: float = 0.01,
    how: str = "inner",
) -> DataFrame:
    """Join a table with skewed keys to a table unique on ``key``.

    Rows of keys that hold a large share of ``many`` are joined by
    broadcasting the matching rows of ``one`` (at most ``1 / hot_share`` rows,
    since ``one`` is unique on the key), so the hot rows never shuffle.  The
    remaining rows use an ordinary shuffle join on the key.  ``how`` is any
    join that keeps ``many`` on the left: inner, left, left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    hot = F.broadcast(hot_keys(many, key, hot_share))
    hot_many = many.join(hot, key, "left_semi")
    cold_many = many.join(hot, key, "left_anti")
    hot_one = F.broadcast(one.join(hot, key, "left_semi"))
    return hot_many.join(hot_one, key, how).unionByName(cold_many.join(one, key, how))
