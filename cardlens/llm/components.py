"""Connected components of a table of links, without moving them to the driver."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators.materialize import materialize


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a table in the session's checkpoint folder, or persisted where none is set.

    A checkpoint keeps the planner's estimate of the size, and each join
    multiplies two of them.  In a loop, that makes numbers of megabytes.  A
    table has the size of its files.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.getCheckpointDir()
    if not shared:
        return materialize(df)
    path = f"{shared}/labels-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for the nodes of ``links`` (``a``, ``b``).

    In each round a node takes the smallest label among its neighbours, then the
    label of its label, so that labels also travel along long chains quickly.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")))
    while True:
        offered = (
            edges.join(labels, F.col("a") == F.col("node"))
            .groupBy(F.col("b").alias("node"))
            .agg(F.min("component").alias("offered"))
        )
        nearer = materialize(
            labels.join(offered, "node").select("node", F.least("component", "offered").alias("component"), F.col("component").alias("before"))
        )
        further = nearer.select(F.col("node").alias("component"), F.col("component").alias("next"))
        jumped = stored(nearer.join(further, "component").select("node", F.col("next").alias("component"), "before"))
        labels = jumped.select("node", "component")
        if jumped.where(F.col("component") != F.col("before")).isEmpty():
            return labels
