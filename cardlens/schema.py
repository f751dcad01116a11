"""Column lists and declared schemas of the credit-card account tables."""

from __future__ import annotations

from pyspark.sql import types as T

PAY_DELAY_COLUMNS = [f"pay_{i}" for i in range(1, 7)]
BILL_COLUMNS = [f"bill_amt{i}" for i in range(1, 7)]
PAID_COLUMNS = [f"pay_amt{i}" for i in range(1, 7)]

# The 25 fields of an account record, in export-file order.
ACCOUNT_FIELDS = (
    ["cust_id", "limit_bal", "sex", "education", "marriage", "age"]
    + PAY_DELAY_COLUMNS
    + BILL_COLUMNS
    + PAID_COLUMNS
    + ["defaulted"]
)

INT_FIELDS = {"education", "marriage", "defaulted"}

# Model features, in the order the classifiers see them.
FEATURE_COLUMNS = [
    "sex",
    "education",
    "marriage",
    "age",
    "avg_pay_dur",
    "avg_bill_amt",
    "avg_pay_amt",
    "per_paid",
]

DEMOGRAPHIC_COLUMNS = ["sex", "education", "marriage", "age"]

FEATURE_TABLE_COLUMNS = [
    "cust_id",
    "limit_bal",
    "sex",
    "education",
    "marriage",
    "age",
    "avg_pay_dur",
    "avg_bill_amt",
    "avg_pay_amt",
    "per_paid",
    "defaulted",
]

NAME_COLUMNS = ["sex_name", "edu_name", "marriage_name"]

# Decoded dimension -> (code column in the account tables, name column it adds).
DIMENSIONS = {
    "sex": ("sex", "sex_name"),
    "education": ("education", "edu_name"),
    "marriage": ("marriage", "marriage_name"),
}


def _field_type(name: str) -> T.DataType:
    if name == "cust_id":
        return T.LongType()
    if name == "sex":
        return T.StringType()
    if name in INT_FIELDS:
        return T.IntegerType()
    return T.DoubleType()


ACCOUNT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

ACCOUNT_FEED_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("extracted_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
    + [T.StructField(name, _field_type(name)) for name in ACCOUNT_FIELDS]
)

DEFAULT_OUTCOMES_SCHEMA = T.StructType(
    [
        T.StructField("outcome_id", T.LongType()),
        T.StructField("cust_id", T.LongType()),
        T.StructField("defaulted", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

CODE_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("dimension", T.StringType()),
        T.StructField("record", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "account_lines": ACCOUNT_LINES_SCHEMA,
    "account_feed": ACCOUNT_FEED_SCHEMA,
    "default_outcomes": DEFAULT_OUTCOMES_SCHEMA,
    "code_records": CODE_RECORDS_SCHEMA,
}
