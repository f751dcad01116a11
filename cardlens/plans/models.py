"""Jobs that train, compare and apply the default classifiers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators import classify as clf
from cardlens.operators.calibrate import calibrated
from cardlens.operators.materialize import materialize
from cardlens.operators.payments import payment_predictions
from cardlens.operators.ranking import ranking_quality
from cardlens.operators.reports import top_ranked
from cardlens.plans.accounts import enriched_accounts
from cardlens.plans.feed import current_accounts, enrich_current_accounts
from cardlens.schema import FEATURE_COLUMNS


def classifier_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and the eight unscaled features of each enriched account row."""
    return clf.classifier_input(enriched_accounts(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'train' or 'test' per enriched row, by a hash of the customer id."""
    return clf.train_test_split(enriched_accounts(spark, tables_dir)).select("line_id", "cust_id", "split")


def split_input(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of the classifier input.

    The labelled, split input is materialized once, so fitting and scoring
    several models never re-parse the export lines.
    """
    rows = materialize(clf.train_test_split(clf.classifier_input(enriched_accounts(spark, tables_dir))))
    train = rows.where(F.col("split") == "train").drop("split")
    test = rows.where(F.col("split") == "test").drop("split")
    return train, test


def _fit_and_score(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    train, test = split_input(spark, tables_dir)
    model = clf.fit_models(train, [name])[name]
    return clf.score_test_rows(model, test)


def decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows scored by a depth-4 decision tree fitted on the training rows."""
    return _fit_and_score(spark, tables_dir, "decision_tree")


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows scored by a 20-tree random forest fitted on the training rows."""
    return _fit_and_score(spark, tables_dir, "random_forest")


def naive_bayes_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows scored by multinomial naive Bayes (smoothing 1)."""
    return _fit_and_score(spark, tables_dir, "naive_bayes")


def naive_bayes_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: training rows, log prior and the eight log feature weights."""
    train, _ = split_input(spark, tables_dir)
    model = clf.fit_models(train, ["naive_bayes"])["naive_bayes"]
    return clf.naive_bayes_parameters(spark, model, train)


def classification_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the naive Bayes predictions on the test rows."""
    return clf.accuracy(naive_bayes_scores(spark, tables_dir))


def _scored_test_rows(spark: SparkSession, tables_dir: str, model_dir: str | None = None):
    train, test = split_input(spark, tables_dir)
    models = clf.fit_models(train)
    if model_dir:
        clf.save_models(models, model_dir)
    return {name: clf.score_test_rows(model, test) for name, model in models.items()}


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, test rows counted by true and predicted class."""
    return clf.confusion_matrix(_scored_test_rows(spark, tables_dir))


def classifier_error_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wrong predictions of the three models per sex, education, marriage and age group, to audit unequal treatment."""
    groups = enriched_accounts(spark, tables_dir).select(
        "line_id",
        F.col("sex_name").alias("sex"),
        F.col("edu_name").alias("education"),
        F.col("marriage_name").alias("marriage"),
        F.col("age").cast("long").cast("string").alias("age"),
    )
    return clf.errors_by_group(_scored_test_rows(spark, tables_dir), groups)


def classifier_ranking_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the three models rank the defaulters among the test rows above the others."""
    train, test = split_input(spark, tables_dir)
    labelled = ("line_id", F.col("label").alias("defaulted"))
    risks = {}
    for name, model in clf.fit_models(train).items():
        if name == "naive_bayes":
            risks[name] = clf.log_odds(model, test, labelled).withColumnRenamed("log_odds", "risk")
        else:
            risks[name] = clf.score(model, test, labelled).withColumnRenamed("p_default", "risk")
    return ranking_quality(risks)


def classifier_comparison(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Test accuracy of the tree, forest and naive Bayes fitted on one split.

    With ``model_dir`` the three fitted pipelines are saved there for later scoring.
    """
    return clf.compare_accuracies(_scored_test_rows(spark, tables_dir, model_dir))


def select_default_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Candidates with their cross-validated accuracy; the best is refitted on all training rows and tested once.

    With ``model_dir`` the refitted model is saved there under its candidate's
    name, and the test accuracy comes from the reloaded model.
    """
    train, test = split_input(spark, tables_dir)
    specs = clf.candidates()
    found = clf.cross_validate(train, specs)
    best = max(specs, key=found.get)
    model = clf.fit_models(train, [best], specs=specs)[best]
    if model_dir:
        clf.save_models({best: model}, model_dir)
        model = clf.load_model(model_dir, best)
    tested = clf.accuracy(clf.score_test_rows(model, test)).first()["accuracy"]
    rows = [(name, found[name], name == best, tested if name == best else None) for name in specs]
    return spark.createDataFrame(rows, "candidate string, cv_accuracy double, selected boolean, test_accuracy double")


def tree_feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity-based feature importances of the decision tree and random forest."""
    train, _ = split_input(spark, tables_dir)
    fitted = clf.fit_models(train, ["decision_tree", "random_forest"])
    return clf.feature_importances(spark, fitted)


def fit_account_scorer(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> PipelineModel:
    """Naive Bayes fitted on the training rows of the export accounts.

    With ``model_dir`` the model is saved and then reloaded from there, so the
    scores come from the persisted model.
    """
    train, _ = split_input(spark, tables_dir)
    model = clf.fit_models(train, ["naive_bayes"])["naive_bayes"]
    if model_dir:
        clf.save_models({"naive_bayes": model}, model_dir)
        model = clf.load_model(model_dir, "naive_bayes")
    return model


def model_inputs(accounts: DataFrame, keep: str = "cust_id") -> DataFrame:
    """The models' input columns of (enriched) accounts, under their ``keep`` column."""
    return accounts.select(keep, *[F.col(c).cast("double").alias(f"f_{c}") for c in FEATURE_COLUMNS])


def score_accounts(model: PipelineModel, accounts: DataFrame, keep: str = "cust_id") -> DataFrame:
    """Default probability and predicted class of every (enriched) account, under its ``keep`` column."""
    return clf.score(model, model_inputs(accounts, keep), keep=(keep,)).select(keep, "p_default", "prediction")


def score_current_accounts(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every current feed account scored by the export-trained naive Bayes model."""
    model = fit_account_scorer(spark, tables_dir, model_dir)
    return score_accounts(model, enrich_current_accounts(spark, tables_dir))


def calibrate_default_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default probability of every current account that matches how often test rows with such a score defaulted."""
    train, test = split_input(spark, tables_dir)
    model = clf.fit_models(train, ["naive_bayes"])["naive_bayes"]
    observed = materialize(clf.log_odds(model, test, (F.col("label").alias("defaulted"),)))
    accounts = clf.log_odds(model, model_inputs(enrich_current_accounts(spark, tables_dir)), ("cust_id",))
    return calibrated(accounts, observed)


def predict_next_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each current customer is to pay anything next month."""
    return payment_predictions(materialize(current_accounts(spark, tables_dir)))


def top_default_risk_accounts(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` current accounts most likely to default (ties: smaller id first)."""
    scored = score_current_accounts(spark, tables_dir)
    return top_ranked(scored, n, [F.col("p_default").desc(), F.col("cust_id").asc()], ["cust_id", "p_default"])


def write_scores(spark: SparkSession, tables_dir: str, model_dir: str, scores_path: str) -> None:
    """Fit and save the scorer, then write the scores table keyed by cust_id."""
    score_current_accounts(spark, tables_dir, model_dir).write.mode("overwrite").parquet(scores_path)
