"""Turn scores into probabilities that match how often such accounts default."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calibrated(scores: DataFrame, observed: DataFrame) -> DataFrame:
    """``scores`` with ``p_calibrated``, learned from ``observed`` rows of ``log_odds`` and ``defaulted``.

    The curve is the non-decreasing function of ``log_odds`` with the least squared
    error over all observed rows.  It runs straight between neighbouring observed
    scores and stays level beyond them.  Rows with one score become one weighted point
    before the fit.  Without observed rows, the probability is null.
    """
    if observed.isEmpty():
        return scores.withColumn("p_calibrated", F.lit(None).cast("double"))
    points = observed.groupBy("log_odds").agg(F.avg("defaulted").alias("share"), F.count(F.lit(1)).cast("double").alias("n_rows"))
    curve = IsotonicRegression(featuresCol="log_odds", labelCol="share", weightCol="n_rows", predictionCol="p_calibrated")
    return curve.fit(points).transform(scores)
