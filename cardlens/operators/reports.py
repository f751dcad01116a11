"""Default-rate reports, summary statistics and ranked previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rate_columns() -> list[Column]:
    total = F.count(F.lit(1)).alias("total")
    defaults = F.sum("defaulted").cast("bigint").alias("defaults")
    return [total, defaults]


def per_default(defaults: Column, total: Column) -> Column:
    """defaults x 100 / total, rounded to a whole number with halves away from zero.

    The multiplication comes first: 23 x 100 / 40 is exactly 57.5 and rounds
    to 58, while 23 / 40 x 100 would round to 57.
    """
    return F.round(defaults * F.lit(100) / total, 0).cast("double")


def default_rate(df: DataFrame, by: Sequence[str | Column], ordered: bool = True) -> DataFrame:
    """Per group of ``by``: ``total`` rows, ``defaults`` and ``per_default``.

    A hash aggregation with map-side partial counts, so a hot group costs one
    row per task before the shuffle.  ``ordered`` sorts ascending by the group
    columns (names sort as text).
    """
    out = df.groupBy(*by).agg(*_rate_columns())
    out = out.withColumn("per_default", per_default(F.col("defaults"), F.col("total")))
    if ordered:
        out = out.orderBy(*[c for c in out.columns[: len(by)]])
    return out


# Report name -> the group columns it uses, in the order of the combined layout.
REPORT_GROUPS: Mapping[str, Sequence[str]] = {
    "sex": ("sex_name",),
    "marriage_education": ("marriage_name", "edu_name"),
    "pay_duration": ("avg_pay_dur",),
}
REPORT_KEY_COLUMNS = ["sex_name", "marriage_name", "edu_name", "avg_pay_dur"]


def default_rate_reports(enriched: DataFrame) -> DataFrame:
    """The three default-rate reports in one result, told apart by ``report``.

    Computed in one scan and one shuffle with ``GROUPING SETS``; the columns a
    report does not group by are null.
    """
    sets = [[F.col(c) for c in cols] for cols in REPORT_GROUPS.values()]
    grouped = enriched.groupingSets(sets, *[F.col(c) for c in REPORT_KEY_COLUMNS])
    out = grouped.agg(*_rate_columns(), F.grouping_id().alias("_gid"))
    # grouping_id sets bit (n - 1 - i) when key column i is not in the set.
    label = None
    for name, cols in REPORT_GROUPS.items():
        gid = sum(1 << (len(REPORT_KEY_COLUMNS) - 1 - i) for i, c in enumerate(REPORT_KEY_COLUMNS) if c not in cols)
        cond = F.col("_gid") == F.lit(gid)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return out.select(
        label.alias("report"),
        *REPORT_KEY_COLUMNS,
        "total",
        "defaults",
        per_default(F.col("defaults"), F.col("total")).alias("per_default"),
    ).orderBy("report", *REPORT_KEY_COLUMNS)


def column_means(df: DataFrame, columns: Sequence[str], prefix: str = "mean_") -> DataFrame:
    """One row with the arithmetic mean of each column."""
    return df.agg(*[F.avg(F.col(c).cast("double")).alias(f"{prefix}{c}") for c in columns])


def column_stddevs(df: DataFrame, columns: Sequence[str], prefix: str = "sd_") -> DataFrame:
    """One row with the sample (n - 1) standard deviation of each column."""
    return df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(f"{prefix}{c}") for c in columns])


def feature_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: n, mean, sample stddev, min and max, from one aggregation pass."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"{c}__n").alias("n"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stddev").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = (0.25, 0.5, 0.75),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per column and probability q: an approximate q-quantile.

    ``percentile_approx`` keeps a small mergeable summary per partition; the
    rank error is at most ``1 / accuracy`` of the rows.
    """
    probs = [float(p) for p in probabilities]
    wide = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in columns]
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.lit(q).alias("q"), F.get(F.col(c), i).alias("value"))
            for c in columns
            for i, q in enumerate(probs)
        ]
    )
    return wide.select(F.inline(rows))


def top_ranked(df: DataFrame, n: int, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` from 1.

    The limit runs as a per-partition top-n merged on one task, so only ``n``
    rows per partition move; the rank is numbered on those ``n`` rows only.
    """
    top = df.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *columns)


def row_counts(counts: Mapping[str, Column], df: DataFrame) -> DataFrame:
    """``(stage, n_rows)`` rows from named count expressions over one scan of ``df``."""
    wide = df.agg(*[expr.cast("bigint").alias(name) for name, expr in counts.items()])
    rows = F.array(*[F.struct(F.lit(name).alias("stage"), F.col(name).alias("n_rows")) for name in counts])
    return wide.select(F.inline(rows))
