"""Classifiers of next-month default: decision tree, random forest, naive Bayes.

All three are Spark ML pipelines (assembler + estimator) fitted on the same
hash-based training split.  Training input is laid out deterministically
(hash-partitioned on the row key, sorted within partitions) and persisted
while fitting, so a seeded fit repeats exactly on the same data whatever the
upstream file layout.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.hashing import md5_prefix_number
from cardlens.schema import FEATURE_COLUMNS

FEATURE_INPUTS = [f"f_{c}" for c in FEATURE_COLUMNS]
MODEL_NAMES = ("decision_tree", "random_forest", "naive_bayes")


def classifier_input(enriched: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Key, label and the unscaled feature columns ``f_<name>`` as doubles."""
    return enriched.select(
        "line_id",
        "cust_id",
        F.col("defaulted").alias("label"),
        *[F.col(c).cast("double").alias(f"f_{c}") for c in features],
    )


def split_side(cust_id: str = "cust_id", train_percent: int = 70, salt: str = "split"):
    """'train' when md5('<cust_id>:<salt>') mod 100 < ``train_percent``, else 'test'."""
    h = md5_prefix_number(F.col(cust_id), salt)
    return F.when(h % F.lit(100) < F.lit(train_percent), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, train_percent: int = 70, salt: str = "split") -> DataFrame:
    """``df`` with a ``split`` column; all rows of a customer fall on one side."""
    return df.withColumn("split", split_side("cust_id", train_percent, salt))


def training_layout(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deterministic layout for fitting: hash on (cust_id, line_id), sorted within.

    Hashing on the full row key (not just the customer) spreads a customer
    with very many rows over all partitions.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, "cust_id", "line_id").sortWithinPartitions("cust_id", "line_id")


COLUMNS = dict(featuresCol="features", labelCol="label_d", predictionCol="prediction")


def estimators(seed: int = 1, tree_depth: int = 4, forest_depth: int = 5) -> dict[str, object]:
    """The three classifiers with every parameter set explicitly."""
    return {
        "decision_tree": DecisionTreeClassifier(
            maxDepth=tree_depth, impurity="gini", maxBins=32, seed=seed, **COLUMNS
        ),
        "random_forest": RandomForestClassifier(
            numTrees=20,
            maxDepth=forest_depth,
            impurity="gini",
            maxBins=32,
            bootstrap=True,
            featureSubsetStrategy="sqrt",
            subsamplingRate=1.0,
            seed=seed,
            **COLUMNS,
        ),
        "naive_bayes": NaiveBayes(smoothing=1.0, modelType="multinomial", **COLUMNS),
    }


def candidates(seed: int = 1) -> dict[str, object]:
    """Classifiers to choose from; of equally good ones the first wins."""
    shallow, deep = estimators(seed), estimators(seed, tree_depth=8, forest_depth=10)
    return {
        "decision_tree_4": shallow["decision_tree"],
        "decision_tree_8": deep["decision_tree"],
        "random_forest_5": shallow["random_forest"],
        "random_forest_10": deep["random_forest"],
        "naive_bayes": shallow["naive_bayes"],
    }


def _pipeline(estimator, features: Sequence[str]) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    return Pipeline(stages=[assembler, estimator])


def _with_double_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label_d", F.col("label").cast("double"))


def fit_models(
    train: DataFrame,
    names: Sequence[str] = MODEL_NAMES,
    seed: int = 1,
    partitions: int | None = None,
    features: Sequence[str] = FEATURE_INPUTS,
    parallelism: int = 3,
    specs: Mapping[str, object] | None = None,
) -> dict[str, PipelineModel]:
    """Fit the named classifiers (of ``specs``, else the three default ones) on the same (persisted) training rows.

    The fits are independent, so up to ``parallelism`` of them run as
    concurrent Spark jobs (as ``CrossValidator(parallelism=...)`` does);
    each is seeded, so the models do not depend on the concurrency.
    """
    laid_out = _with_double_label(training_layout(train, partitions)).persist()
    try:
        specs = specs or estimators(seed)
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(names)))) as pool:
            fitted = {name: pool.submit(_pipeline(specs[name], features).fit, laid_out) for name in names}
            return {name: future.result() for name, future in fitted.items()}
    finally:
        laid_out.unpersist()


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("line_id", "cust_id")) -> DataFrame:
    """``keep`` columns plus ``prediction`` (int) and ``p_default`` (class-1 probability)."""
    scored = model.transform(rows)
    return scored.select(
        *keep,
        F.col("prediction").cast("int").alias("prediction"),
        F.get(vector_to_array(F.col("probability")), 1).alias("p_default"),
    )


def log_odds(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``log_odds``, the naive Bayes score of class 1 less that of class 0.

    Its probabilities are 0 or 1 for most rows; the scores still tell these apart.
    """
    scores = vector_to_array(F.col("rawPrediction"))
    return model.transform(rows).select(*keep, (F.get(scores, 1) - F.get(scores, 0)).alias("log_odds"))


def score_test_rows(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Test rows with ``defaulted`` (the label), ``prediction`` and ``p_default``."""
    return score(model, test, keep=("line_id", "cust_id", F.col("label").alias("defaulted")))


def accuracy(scored: DataFrame) -> DataFrame:
    """One row: ``test_rows``, ``correct`` and ``accuracy`` (null with no rows)."""
    correct = F.count_if(F.col("prediction") == F.col("defaulted"))
    n = F.count(F.lit(1))
    return scored.agg(n.alias("test_rows"), correct.alias("correct")).select(
        "test_rows",
        "correct",
        F.when(F.col("test_rows") > 0, F.col("correct") / F.col("test_rows")).alias("accuracy"),
    )


def cross_validate(train: DataFrame, specs: Mapping[str, object], folds: int = 5) -> dict[str, float]:
    """Share of the training rows that each classifier of ``specs`` predicts right while they are left out.

    A customer's rows all fall into one fold, by a hash of the id.
    """
    fold = md5_prefix_number(F.col("cust_id"), "fold") % F.lit(folds)
    rows = train.withColumn("fold", fold)
    correct, n = dict.fromkeys(specs, 0), 0
    for left_out in range(folds):
        models = fit_models(rows.where(F.col("fold") != left_out), list(specs), specs=specs)
        held = rows.where(F.col("fold") == left_out)
        scored = [accuracy(score_test_rows(model, held)).withColumn("name", F.lit(name)) for name, model in models.items()]
        for row in reduce(DataFrame.unionByName, scored).collect():
            correct[row["name"]] += row["correct"]
        n += row["test_rows"]
    return {name: right / n for name, right in correct.items()}


def naive_bayes_parameters(
    spark: SparkSession, model: PipelineModel, train: DataFrame, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """The fitted naive Bayes model as rows: per class its row count, log prior and log thetas.

    ``pi`` and ``theta`` live on the driver once fitted (two classes by eight
    features); the class sizes are counted on the cluster.
    """
    nb = model.stages[-1]
    pi = nb.pi.toArray().tolist()
    theta = nb.theta.toArray().tolist()
    params = spark.createDataFrame(
        [(c, float(pi[c]), *[float(t) for t in theta[c]]) for c in range(len(pi))],
        "label int, log_prior double, " + ", ".join(f"theta_{f} double" for f in features),
    )
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        F.broadcast(params)
        .join(counts, "label", "left")
        .select(
            "label",
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            "log_prior",
            *[f"theta_{f}" for f in features],
        )
        .orderBy("label")
    )


def confusion_matrix(scored_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Per model, test rows counted by true (``label``) and predicted class."""
    parts = [
        df.select(F.lit(name).alias("model"), F.col("defaulted").alias("label"), "prediction")
        for name, df in scored_by_model.items()
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return (
        union.groupBy("model", "label", "prediction")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("model", "label", "prediction")
    )


def errors_by_group(scored_by_model: Mapping[str, DataFrame], groups: DataFrame) -> DataFrame:
    """Per model and group of test rows, how often safe rows are flagged and defaulters missed.

    ``groups`` has one row per ``line_id`` and a text column per attribute, whose
    values are the groups.  A rate is null where a group has no rows of that kind.
    """
    attributes = [c for c in groups.columns if c != "line_id"]
    scored = [df.select(F.lit(name).alias("model"), "line_id", "defaulted", "prediction") for name, df in scored_by_model.items()]
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("group_name")) for c in attributes]))
    rows = reduce(DataFrame.unionByName, scored).join(groups, "line_id").select("model", "defaulted", "prediction", pairs.alias("group"))
    flagged, safe = F.col("prediction") == 1, F.col("defaulted") == 0
    return rows.groupBy("model", "group.attribute", "group.group_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("defaulted").cast("long").alias("defaults"),
        F.sum("prediction").cast("long").alias("predicted_defaults"),
        F.avg(F.when(safe, flagged.cast("double"))).alias("false_alarm_rate"),
        F.avg(F.when(~safe, (~flagged).cast("double"))).alias("miss_rate"),
    )


def compare_accuracies(scored_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """One row per model: ``accuracy`` on the test rows and ``test_rows``."""
    parts = [
        accuracy(df).select(F.lit(name).alias("model"), "accuracy", "test_rows")
        for name, df in scored_by_model.items()
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union


def feature_importances(
    spark: SparkSession, models: Mapping[str, PipelineModel], features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Per tree-based model and feature: its impurity-based importance (summing to 1).

    Importances are a property of the fitted model, held on the driver; the
    result has one row per model and feature.
    """
    rows = []
    for name, model in models.items():
        stage = model.stages[-1]
        if hasattr(stage, "featureImportances"):
            values = stage.featureImportances.toArray().tolist()
            rows += [(name, f, float(v)) for f, v in zip(features, values)]
    return spark.createDataFrame(rows, "model string, feature string, importance double").orderBy(
        "model", F.desc("importance"), "feature"
    )


def save_models(models: Mapping[str, PipelineModel], model_dir: str) -> None:
    for name, model in models.items():
        model.write().overwrite().save(f"{model_dir.rstrip('/')}/{name}")


def load_model(model_dir: str, name: str) -> PipelineModel:
    return PipelineModel.load(f"{model_dir.rstrip('/')}/{name}")
