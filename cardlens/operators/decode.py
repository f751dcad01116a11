"""Decode demographic codes into names; unknown codes drop out of the inner join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators.joins import bounded_broadcast, bounded_local
from cardlens.schema import DIMENSIONS

# Decode tables are code lists (a handful of rows each); anything bigger than
# this is not a code table and is joined with a shuffle instead.
MAX_CODE_ROWS = 10_000


def dimension_table(dims: DataFrame, dimension: str) -> DataFrame:
    """``(code column, name column)`` rows of one dimension, ready to join.

    Unique on the code, so decoding never multiplies account rows: should
    two records give one code different names, the first name in text order
    is used.
    """
    return _one_dimension(_unique_codes(dims), dimension)


def _unique_codes(dims: DataFrame) -> DataFrame:
    """One named row per dimension and code; records without a code or a name decode nothing."""
    named = dims.where(F.col("code").isNotNull() & F.col("name").isNotNull())
    return named.groupBy("dimension", "code").agg(F.min("name").alias("name"))


def _one_dimension(unique: DataFrame, dimension: str) -> DataFrame:
    code_col, name_col = DIMENSIONS[dimension]
    return unique.where(F.col("dimension") == F.lit(dimension)).select(
        F.col("code").alias(code_col), F.col("name").alias(name_col)
    )


def _code_tables(dims: DataFrame) -> dict[str, DataFrame]:
    """The three per-dimension code tables, broadcast when bounded.

    One bounded read of the unique code rows serves all three lookups.
    """
    unique = _unique_codes(dims)
    local = bounded_local(unique, MAX_CODE_ROWS)
    if local is None:
        return {d: _one_dimension(unique, d) for d in DIMENSIONS}
    return {d: F.broadcast(_one_dimension(local, d)) for d in DIMENSIONS}


def decode(df: DataFrame, dims: DataFrame, dimension: str, how: str = "inner") -> DataFrame:
    """Add the name of ``dimension``'s code; with ``how='inner'`` unknown codes drop.

    The code table is broadcast after a size check, so the account rows are
    never shuffled for the lookup.
    """
    code_col, _ = DIMENSIONS[dimension]
    return df.join(bounded_broadcast(dimension_table(dims, dimension), MAX_CODE_ROWS), code_col, how)


def decode_all(df: DataFrame, dims: DataFrame, how: str = "inner") -> DataFrame:
    """Look up all three dimensions, with one size check for the three broadcasts."""
    out = df
    for dimension, table in _code_tables(dims).items():
        out = out.join(table, DIMENSIONS[dimension][0], how)
    return out


def enrich(features: DataFrame, dims: DataFrame) -> DataFrame:
    """Features plus ``sex_name``, ``edu_name`` and ``marriage_name``.

    Rows whose sex, education or marriage code has no record are dropped.
    """
    out = decode_all(features, dims)
    return out.select(*features.columns, *[DIMENSIONS[d][1] for d in ("sex", "education", "marriage")])


def unmatched_codes(features: DataFrame, dims: DataFrame) -> DataFrame:
    """Per dimension and code without a record: the number of feature rows carrying it.

    One scan: each row is looked up in the three (broadcast) code tables with
    left joins, its three (dimension, code, matched) triples are unpacked, and
    the unmatched ones are counted.
    """
    looked_up = decode_all(features, dims, how="left")
    triples = F.array(
        *[
            F.struct(
                F.lit(dimension).alias("dimension"),
                F.col(code_col).alias("code"),
                F.col(name_col).isNotNull().alias("matched"),
            )
            for dimension, (code_col, name_col) in DIMENSIONS.items()
        ]
    )
    return (
        looked_up.select(F.inline(triples))
        .where(~F.col("matched"))
        .groupBy("dimension", "code")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("dimension", "code")
    )
