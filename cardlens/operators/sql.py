"""SQL access to prepared tables: publish a DataFrame as a view and query it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def publish(df: DataFrame, name: str) -> str:
    """Register ``df`` as the session temp view ``name`` and return the name."""
    df.createOrReplaceTempView(name)
    return name


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def default_rate_sql(spark: SparkSession, view: str, by: Sequence[str]) -> DataFrame:
    """The default-rate report of ``view`` grouped by ``by``, written in Spark SQL.

    Same result as :func:`cardlens.operators.reports.default_rate`: the
    multiplication by 100 comes before the division, and ``round`` sends
    halves away from zero.
    """
    keys = ", ".join(_ident(c) for c in by)
    return spark.sql(
        f"""
        SELECT {keys},
               count(*) AS total,
               CAST(sum(defaulted) AS BIGINT) AS defaults,
               CAST(round(sum(defaulted) * 100 / count(*)) AS DOUBLE) AS per_default
        FROM {_ident(view)}
        GROUP BY {keys}
        ORDER BY {keys}
        """
    )
