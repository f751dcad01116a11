"""A naive Bayes model per month, learned from all that was known when the month began."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.operators.joins import bounded_broadcast
from cardlens.schema import FEATURE_COLUMNS

CLASSES = (0, 1)


def monthly_models(rows: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Per ``month`` of ``rows``: ``train_rows`` and, for each class, its log prior and log feature weights.

    Multinomial naive Bayes with smoothing 1 needs only the rows and feature sums of
    each class.  So every row is read once, and a month's model comes from the sums
    of the months before it, with no fit of its own.
    """
    in_class = {c: F.col("defaulted") == c for c in CLASSES}
    sums = {f"n_{c}": F.count_if(in_class[c]) for c in CLASSES}
    sums |= {f"{f}_{c}": F.sum(F.when(in_class[c], F.col(f).cast("double"))) for c in CLASSES for f in features}
    per_month = rows.groupBy("month").agg(*[total.alias(name) for name, total in sums.items()])
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)  # over one row per month
    known = per_month.select("month", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in sums])
    train_rows = F.col("n_0") + F.col("n_1")

    def parameters(c: int) -> Column:
        total = reduce(add, [F.col(f"{f}_{c}") for f in features]) + len(features)
        prior = F.log((F.col(f"n_{c}") + 1) / (train_rows + 2))
        return F.struct(prior.alias("log_prior"), *[F.log((F.col(f"{f}_{c}") + 1) / total).alias(f"theta_{f}") for f in features])

    return known.select("month", train_rows.alias("train_rows"), *[parameters(c).alias(f"class_{c}") for c in CLASSES])


def check_by_month(rows: DataFrame, models: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """How each month's model of ``models`` does on the ``rows`` (``month``, ``defaulted``, features) of its month.

    A month with nothing to learn from has no predictions.
    """

    def score(c: int) -> Column:
        return reduce(add, [F.col(f) * F.col(f"class_{c}.theta_{f}") for f in features], F.col(f"class_{c}.log_prior"))

    prediction = F.when(F.col("train_rows") > 0, (score(1) > score(0)).cast("int"))
    scored = rows.join(bounded_broadcast(models), "month").select("month", "train_rows", "defaulted", prediction.alias("prediction"))
    return (
        scored.groupBy("month", "train_rows")
        .agg(
            F.count(F.lit(1)).alias("outcomes"),
            F.sum("defaulted").cast("long").alias("defaults"),
            F.sum("prediction").cast("long").alias("predicted_defaults"),
            F.sum((F.col("prediction") == F.col("defaulted")).cast("long")).alias("correct"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("outcomes"))
    )
