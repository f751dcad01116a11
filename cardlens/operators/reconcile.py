"""Compare accounts of the export files with those of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.features import sex_code
from cardlens.operators.joins import many_to_one_join

#: Fields that hold still between an export and a snapshot; the monthly history moves on.
COMPARED_FIELDS = ["limit_bal", "sex", "education", "marriage", "age"]


def reconcile(lines: DataFrame, current: DataFrame) -> DataFrame:
    """Every good export line and every current account, matched by customer.

    Columns: ``line_id, cust_id, record_id, status, differing_fields``.  ``status`` is
    'equal', 'different', 'no_account' (a line without an account) or 'no_line'
    (an account on no line).  Sex is compared by its code, so 'M' equals '1.0'.

    This is a full outer join that keeps a customer on very many lines off single
    tasks: lines look up their account by :func:`many_to_one_join`, and accounts
    on no line follow from the distinct customers of the lines.
    """
    def comparable(name: str) -> F.Column:
        return sex_code(F.col(name)) if name == "sex" else F.col(name)

    ours = lines.select("line_id", "cust_id", *[comparable(c).alias(f"line_{c}") for c in COMPARED_FIELDS])
    theirs = current.select("cust_id", "record_id", *[comparable(c).alias(f"account_{c}") for c in COMPARED_FIELDS])
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"line_{c}").eqNullSafe(F.col(f"account_{c}")), F.lit(c)) for c in COMPARED_FIELDS])
    )
    matched = F.col("record_id").isNotNull()
    status = F.when(~matched, "no_account").when(F.size("differing_fields") == 0, "equal").otherwise("different")
    on_lines = (
        many_to_one_join(ours, theirs, "cust_id", how="left")
        .withColumn("differing_fields", F.when(matched, differing))
        .select("line_id", "cust_id", "record_id", status.alias("status"), "differing_fields")
    )
    on_no_line = current.join(lines.select("cust_id").distinct(), "cust_id", "left_anti").select(
        "cust_id", "record_id", F.lit("no_line").alias("status")
    )
    return on_lines.unionByName(on_no_line, allowMissingColumns=True)
