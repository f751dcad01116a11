"""Recover rejected feed records that lack nothing but the customer's demographics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.features import is_valid_sex_token
from cardlens.operators.feed import CURRENT_COLUMNS, SNAPSHOT_ORDER, distinct_records, is_valid
from cardlens.operators.joins import many_to_one_join
from cardlens.operators.materialize import materialize
from cardlens.operators.ordered import nearest_known, with_range_chunks
from cardlens.schema import DEMOGRAPHIC_COLUMNS


def delivered(name: str) -> Column:
    """A demographic field of a record, or null where it needs filling."""
    return F.when(is_valid_sex_token(F.col(name)), F.col(name)) if name == "sex" else F.col(name)


def recover_records(feed: DataFrame) -> DataFrame:
    """Invalid records that are valid once their demographics are filled in, with the ``filled`` field names.

    A missing (or, for sex, unreadable) field takes the delivered value of the same
    customer's nearest earlier record that has one, else of the nearest later
    one.  Records that lack another field, or a customer id, stay rejected.  Only the
    histories of customers with such a record are put in order, in balanced
    chunks, as one customer can hold a large part of them.
    """
    records = materialize(distinct_records(feed))
    fillable = F.array_compact(F.array(*[F.when(delivered(c).isNull(), F.lit(c)) for c in DEMOGRAPHIC_COLUMNS]))
    broken = records.where(F.col("cust_id").isNotNull() & ~is_valid()).withColumn("filled", fillable).where(F.size("filled") > 0)
    histories = many_to_one_join(
        records.select("cust_id", *SNAPSHOT_ORDER, *[delivered(c).alias(c) for c in DEMOGRAPHIC_COLUMNS]),
        broken.select("cust_id").distinct(),
        "cust_id",
        how="left_semi",
    )
    known = nearest_known(with_range_chunks(histories, "cust_id", "extracted_at"), "cust_id", "_chunk", SNAPSHOT_ORDER, DEMOGRAPHIC_COLUMNS)
    values = known.select("record_id", *[F.col(c).alias(f"known_{c}") for c in DEMOGRAPHIC_COLUMNS])
    filled = broken.join(values, "record_id").withColumns({c: F.coalesce(delivered(c), f"known_{c}") for c in DEMOGRAPHIC_COLUMNS})
    return filled.where(is_valid()).select("record_id", *[c for c in CURRENT_COLUMNS if c != "record_id"], "filled")
