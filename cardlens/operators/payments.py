"""Predict whether a customer pays anything next month."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.classify import COLUMNS, fit_models, score, split_side

HISTORY_MONTHS = 5


def history(first: int) -> list[Column]:
    """Model inputs from the delays, bills and payments of five months from month ``first`` on.

    Amounts enter by their logarithm, as a few are a thousand times the usual one.
    """
    inputs = []
    for place, month in enumerate(range(first, first + HISTORY_MONTHS)):
        bill, paid = F.col(f"bill_amt{month}"), F.col(f"pay_amt{month}")
        inputs += [
            F.col(f"pay_{month}").alias(f"delay_{place}"),
            (F.signum(bill) * F.log1p(F.abs(bill))).alias(f"bill_{place}"),
            F.log1p(F.greatest(paid, F.lit(0.0))).alias(f"paid_{place}"),
            (paid > 0).cast("double").alias(f"any_paid_{place}"),
        ]
    return inputs


def payment_predictions(accounts: DataFrame) -> DataFrame:
    """Per account, the chance of a payment in month six (known) and in month seven (to come).

    One model learns month six from months one to five, from customers on the
    training side only.  For month seven it reads months two to six instead.
    """
    label = (F.col("pay_amt6") > 0).cast("int")
    known = accounts.select("cust_id", F.col("record_id").alias("line_id"), split_side().alias("split"), label.alias("label"), *history(1))
    inputs = known.columns[4:]
    model = fit_models(
        known.where(F.col("split") == "train"),
        ["payment"],
        features=inputs,
        specs={"payment": LogisticRegression(regParam=0.001, **COLUMNS)},
    )["payment"]
    sixth = score(model, known, keep=("cust_id", "split", "label")).withColumnRenamed("p_default", "p_month_6")
    seventh = score(model, accounts.select("cust_id", *history(2)), keep=("cust_id",)).withColumnRenamed("p_default", "p_month_7")
    return sixth.join(seventh, "cust_id").select("cust_id", "split", F.col("label").alias("paid_month_6"), "p_month_6", "p_month_7")
