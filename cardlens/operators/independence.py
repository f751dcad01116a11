"""Chi-squared tests of whether an outcome depends on a factor."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chi_squared_tail(statistic: float, degrees: int) -> float:
    """Probability that a chi-squared variable with ``degrees`` degrees of freedom is at least ``statistic``.

    For whole degrees it is a finite sum of terms, each of which follows from
    the one before; the terms are taken as logarithms, so that none overflows.
    """
    if degrees == 0 or statistic <= 0:
        return 1.0
    half = statistic / 2
    first = 0.5 if degrees % 2 else 0.0
    total = math.erfc(math.sqrt(half)) if degrees % 2 else 0.0
    return min(1.0, total + sum(math.exp(k * math.log(half) - half - math.lgamma(k + 1)) for k in (first + i for i in range(degrees // 2))))


def independence_tests(rows: DataFrame, factors: Mapping[str, Column], label: str = "defaulted") -> DataFrame:
    """Pearson's test per factor: ``factor, statistic, degrees_of_freedom, p_value``.

    ``factors`` gives each factor's name and grouping value; ``label`` is 0 or 1.
    All factors are counted in one pass, and only one row per group and label is
    left for the test.  Each group is combined with each label value present, also
    where no row has both.  With one group or one label value, nothing can
    depend on anything: the statistic is 0 and ``p_value`` 1.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("factor"), c.cast("string").alias("level")) for n, c in factors.items()]))
    groups = rows.select(pairs.alias("pair"), label).groupBy("pair.factor", "pair.level").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col(label).cast("long")).alias("ones")
    )
    totals = groups.groupBy("factor").agg(F.sum("rows").alias("all_rows"), F.sum("ones").alias("all_ones"), F.count(F.lit(1)).alias("levels"))

    def distance(found: Column, all_found: Column) -> Column:
        expected = F.col("rows") * all_found / F.col("all_rows")
        return F.when(all_found > 0, (found - expected) * (found - expected) / F.when(expected > 0, expected)).otherwise(0.0)

    ones, zeros = F.col("all_ones"), F.col("all_rows") - F.col("all_ones")
    both = (ones > 0) & (zeros > 0)
    tail = F.udf(lambda statistic, degrees: chi_squared_tail(statistic, degrees), "double")  # runs on one row per factor
    return (
        groups.join(totals, "factor")
        .groupBy("factor", F.when(both, F.col("levels") - 1).otherwise(0).cast("int").alias("degrees_of_freedom"))
        .agg(F.sum(distance(F.col("ones"), ones) + distance(F.col("rows") - F.col("ones"), zeros)).alias("sum"))
        .withColumn("statistic", F.when(F.col("degrees_of_freedom") > 0, F.col("sum")).otherwise(0.0))
        .select("factor", "statistic", "degrees_of_freedom", F.round(tail("statistic", "degrees_of_freedom"), 6).alias("p_value"))
    )
