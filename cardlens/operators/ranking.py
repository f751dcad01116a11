"""How well risk scores rank defaulters above other customers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators.materialize import materialize
from cardlens.operators.ordered import sums_before, with_range_chunks


def ranking_quality(risks_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Per model: ``defaulters``, ``non_defaulters``, ``auc`` and ``ks`` from rows of ``defaulted`` and ``risk``.

    ``auc`` is the share of pairs of a defaulter and a non-defaulter in which the
    defaulter has the higher risk, equal risks counting half.  ``ks`` is the largest
    lead of the share of defaulters at or above a threshold over that of the others.
    Both are exact, and null where one of the groups is empty.

    Rows are first counted per risk.  Running counts are taken in balanced ranges
    of risks, so a model with a different risk for every row is spread out.
    """
    rows = reduce(DataFrame.unionByName, [df.select(F.lit(m).alias("model"), "defaulted", "risk") for m, df in risks_by_model.items()])
    counts = materialize(
        rows.groupBy("model", "risk").agg(
            F.count_if(F.col("defaulted") == 1).alias("bad"), F.count_if(F.col("defaulted") == 0).alias("good")
        )
    )
    models = counts.sparkSession.createDataFrame([(m,) for m in risks_by_model], "model string")
    totals = counts.groupBy("model").agg(F.sum("bad").alias("defaulters"), F.sum("good").alias("non_defaulters"))
    placed = sums_before(with_range_chunks(counts, "model", "risk"), "model", "_chunk", "risk", ["bad", "good"])
    # One row per model on the broadcast side.
    shares = placed.join(F.broadcast(totals), "model").where("defaulters > 0 AND non_defaulters > 0").select(
        "model",
        (F.col("bad") / F.col("defaulters") * (F.col("good_before") + F.col("good") / 2) / F.col("non_defaulters")).alias("won"),
        (F.col("good_before") / F.col("non_defaulters") - F.col("bad_before") / F.col("defaulters")).alias("lead"),
    )
    quality = shares.groupBy("model").agg(F.sum("won").alias("auc"), F.max("lead").alias("ks"))
    n_rows = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("defaulters", "non_defaulters")]
    auc = F.when(F.col("auc") > 1, 1.0).otherwise(F.col("auc"))  # a sum of shares may exceed 1 by rounding
    return models.join(totals, "model", "left").join(quality, "model", "left").select("model", *n_rows, auc.alias("auc"), "ks")
