"""Reduce six months of account history to the model and report features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.features import (
    SEX_LETTER_CODES,
    abs_mean,
    percent_paid,
    round_to_step,
    sex_code,
)
from cardlens.schema import (
    BILL_COLUMNS,
    DEMOGRAPHIC_COLUMNS,
    FEATURE_TABLE_COLUMNS,
    PAID_COLUMNS,
    PAY_DELAY_COLUMNS,
)


def account_features(
    accounts: DataFrame,
    letter_codes: Mapping[str, int] = SEX_LETTER_CODES,
    keep: Sequence[str] = ("line_id",),
) -> DataFrame:
    """One feature row per account row.

    ``sex`` becomes an integer code, ``age`` is bucketed to the nearest ten
    (halves up), the three six-month histories become absolute means, and
    ``per_paid`` is the paid share of the bill on a 25% grid capped at 100.
    ``keep`` lists key columns carried through in front.
    """
    avg_bill = abs_mean(BILL_COLUMNS)
    avg_paid = abs_mean(PAID_COLUMNS)
    exprs = {
        "cust_id": F.col("cust_id"),
        "limit_bal": F.col("limit_bal"),
        "sex": sex_code(F.col("sex"), letter_codes),
        "education": F.col("education"),
        "marriage": F.col("marriage"),
        "age": round_to_step(F.col("age"), 10),
        "avg_pay_dur": abs_mean(PAY_DELAY_COLUMNS),
        "avg_bill_amt": avg_bill,
        "avg_pay_amt": avg_paid,
        "per_paid": percent_paid(avg_paid, avg_bill),
        "defaulted": F.col("defaulted"),
    }
    return accounts.select(*keep, *[exprs[name].alias(name) for name in FEATURE_TABLE_COLUMNS])


def project_demographics(enriched: DataFrame) -> DataFrame:
    """The key and the four demographic columns: the input of segmentation."""
    return enriched.select("line_id", "cust_id", *DEMOGRAPHIC_COLUMNS)
