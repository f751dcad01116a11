"""How far two sets of rows differ in the distribution of their features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.operators.materialize import materialize
from cardlens.operators.ordered import with_range_chunks


def value_counts(df: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows per ``by`` column, feature and value: ``feature, value, *by, rows``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features]))
    return (
        df.select(*by, pairs.alias("pair"))
        .groupBy("pair.feature", "pair.value", *by)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def distribution_drift(rows: DataFrame, baseline: DataFrame, features: Sequence[str], period: str) -> DataFrame:
    """Per ``period`` and feature, the largest distance of the two cumulative distributions.

    Columns: ``period``, ``feature``, ``n_rows`` and ``drift``, the greatest difference
    over all values x between the share of the period's rows with a feature of at
    most x and the same share of ``baseline`` (null if that is empty).

    Both sides are first reduced to counts per value.  A period's share only
    changes at its own values, and the baseline's share never falls, so the distance
    is greatest at one of the period's values or just before one.  Cumulative counts
    are taken within balanced ranges of values and then shifted by the totals of
    the ranges before, so a feature with as many values as rows is spread out.
    """
    counts = value_counts(rows, features, [period])
    known = value_counts(baseline, features).withColumnRenamed("rows", "base")
    merged = materialize(
        counts.unionByName(known, allowMissingColumns=True)
        .groupBy("feature", "value")
        .agg(
            F.coalesce(F.sum("base"), F.lit(0)).alias("base"),
            F.collect_list(F.when(F.col(period).isNotNull(), F.struct(period, "rows"))).alias("periods"),  # one entry per period
        )
    )
    chunked = with_range_chunks(merged, "feature", "value")
    along = Window.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_range = along.partitionBy("feature", "_chunk")
    values = chunked.withColumn("base_so_far", F.sum("base").over(by_range)).select(
        "feature", "value", "_chunk", "base", "base_so_far", F.inline("periods")
    )
    values = values.withColumn("rows_so_far", F.sum("rows").over(along.partitionBy("feature", "_chunk", period)))

    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)

    def ranges(df: DataFrame, count: str, total: str, *by: str) -> DataFrame:
        """Per range of values: the count of the ranges before it, and of all ranges."""
        keys = ["feature", *by]
        return df.groupBy(*keys, "_chunk").agg(F.sum(count).alias("_sum")).select(
            *keys,
            "_chunk",
            F.coalesce(F.sum("_sum").over(before.partitionBy(*keys)), F.lit(0)).alias(f"{count}_before"),
            F.sum("_sum").over(Window.partitionBy(*keys)).alias(total),
        )

    placed = values.join(ranges(chunked, "base", "base_rows"), ["feature", "_chunk"]).join(
        ranges(values, "rows", "n_rows", period), ["feature", period, "_chunk"]
    )

    base_rows = F.when(F.col("base_rows") > 0, F.col("base_rows"))

    def gap(row_count: F.Column, base_count: F.Column) -> F.Column:
        return F.abs((F.col("rows_before") + row_count) / F.col("n_rows") - (F.col("base_before") + base_count) / base_rows)

    at = gap(F.col("rows_so_far"), F.col("base_so_far"))
    just_before = gap(F.col("rows_so_far") - F.col("rows"), F.col("base_so_far") - F.col("base"))
    return placed.groupBy(period, "feature").agg(
        F.max("n_rows").alias("n_rows"),
        F.max(F.greatest(at, just_before)).alias("drift"),
    )
