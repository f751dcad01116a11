"""Customer segmentation: z-scores of the demographics and k-means clusters."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.schema import DEMOGRAPHIC_COLUMNS

Z_COLUMNS = [f"z_{c}" for c in DEMOGRAPHIC_COLUMNS]


def standardize(
    df: DataFrame,
    columns: Sequence[str] = DEMOGRAPHIC_COLUMNS,
    keep: Sequence[str] = ("line_id", "cust_id"),
) -> DataFrame:
    """``keep`` columns plus ``z_<c> = (c - mean) / sample stddev`` for each column.

    Means and deviations come from one distributed aggregation that returns a
    single row of 2 x len(columns) numbers; a column with zero or undefined
    deviation standardizes to 0.0 instead of NaN.
    """
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in columns],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}") for c in columns],
    ).first()
    zs = []
    for c in columns:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or sd is None or sd == 0.0:
            z = F.lit(0.0)
        else:
            z = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)
        zs.append(z.alias(f"z_{c}"))
    return df.select(*keep, *zs)


def kmeans_estimator(k: int = 4, seed: int = 1, max_iter: int = 20, tol: float = 1e-4) -> KMeans:
    return KMeans(
        k=k,
        seed=seed,
        maxIter=max_iter,
        tol=tol,
        initMode="k-means||",
        distanceMeasure="euclidean",
        featuresCol="features",
        predictionCol="cluster",
        weightCol="weight",
    )


def weighted_vectors(standardized: DataFrame, inputs: Sequence[str] = Z_COLUMNS) -> DataFrame:
    """The distinct input vectors in a fixed order, each with its number of rows as ``weight``.

    Demographics are coded, so there are few of them however many rows there are.
    """
    counted = standardized.groupBy(*inputs).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return assemble(counted.orderBy(*inputs), inputs)


def assemble(df: DataFrame, inputs: Sequence[str] = Z_COLUMNS) -> DataFrame:
    return VectorAssembler(inputCols=list(inputs), outputCol="features").transform(df)


def fit_segments(
    standardized: DataFrame,
    k: int = 4,
    seed: int = 1,
    inputs: Sequence[str] = Z_COLUMNS,
) -> KMeansModel:
    """Fit k-means on the distinct z-score vectors, weighted by their rows."""
    laid_out = weighted_vectors(standardized, inputs).persist()
    try:
        return kmeans_estimator(k, seed).fit(laid_out)
    finally:
        laid_out.unpersist()


def fit_costs(
    standardized: DataFrame,
    ks: Sequence[int] = range(2, 9),
    seed: int = 1,
    inputs: Sequence[str] = Z_COLUMNS,
    parallelism: int = 4,
) -> list[tuple[int, float]]:
    """Within-cluster squared distance of a k-means fit for each k.

    All fits read one persisted input; up to ``parallelism`` of them run as
    concurrent Spark jobs, each seeded, so the costs do not depend on it.
    """
    laid_out = weighted_vectors(standardized, inputs).persist()

    def cost(k: int) -> tuple[int, float]:
        return int(k), float(kmeans_estimator(k, seed).fit(laid_out).summary.trainingCost)

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            return list(pool.map(cost, ks))
    finally:
        laid_out.unpersist()


def assign_segments(model: KMeansModel, standardized: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Each row's nearest center as ``cluster`` (ties go to the lower number)."""
    keep = list(keep) if keep is not None else [c for c in standardized.columns]
    return model.transform(assemble(standardized)).select(*keep, F.col("cluster").cast("int").alias("cluster"))


def cluster_centers(model: KMeansModel, sizes: DataFrame, inputs: Sequence[str] = DEMOGRAPHIC_COLUMNS) -> DataFrame:
    """One row per cluster: its center coordinates ``c_<col>`` and ``size``."""
    spark = sizes.sparkSession
    centers = [
        (i, *[float(x) for x in center]) for i, center in enumerate(model.clusterCenters())
    ]
    table = spark.createDataFrame(
        centers, "cluster int, " + ", ".join(f"c_{c} double" for c in inputs)
    )
    return (
        F.broadcast(table)
        .join(sizes, "cluster", "left")
        .select(
            "cluster",
            *[f"c_{c}" for c in inputs],
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("size"),
        )
        .orderBy("cluster")
    )


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    """Rows per cluster."""
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_rows")).orderBy("cluster")


def segment_profiles(assigned: DataFrame) -> DataFrame:
    """Per cluster: rows and mean demographics and credit limit in original units."""
    return (
        assigned.groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in DEMOGRAPHIC_COLUMNS],
            F.avg("limit_bal").alias("mean_limit_bal"),
        )
        .orderBy("cluster")
    )
