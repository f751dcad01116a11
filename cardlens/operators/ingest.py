"""Parse raw export lines into typed accounts, setting bad lines aside.

Every line is classified as ``header`` (starts with ``CUSTID``), ``junk``
(starts with ``aaaaa``), or a kept line that is either good or bad.  A kept line is good when it has at least 25 comma-separated
fields, each of the first 25 is an ASCII decimal number (the sex field may also
be exactly ``M`` or ``F``), the id, codes and label are whole, and the label is
0 or 1.  Everything runs as JVM expressions; no line passes through Python.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.numbers import (
    DECIMAL_BODY,
    decimal_to_double,
    is_decimal,
    whole_to_int,
    whole_to_long,
)
from cardlens.schema import ACCOUNT_FIELDS, INT_FIELDS

JUNK_PREFIXES = ("CUSTID", "aaaaa")
HEADER_PREFIX = "CUSTID"
JUNK_PREFIX = "aaaaa"
N_FIELDS = len(ACCOUNT_FIELDS)


class BadLineError(RuntimeError):
    """Raised by strict ingestion when a kept line is not a valid account."""


def drop_junk_lines(lines: DataFrame, prefixes: Sequence[str] = JUNK_PREFIXES) -> DataFrame:
    """Keep lines that start with none of ``prefixes`` (case-sensitive, untrimmed)."""
    value = F.col("value")
    keep = F.lit(True)
    for prefix in prefixes:
        keep = keep & ~value.startswith(prefix)
    return lines.where(keep)


def line_kind(value: Column) -> Column:
    return (
        F.when(value.startswith(HEADER_PREFIX), F.lit("header"))
        .when(value.startswith(JUNK_PREFIX), F.lit("junk"))
        .otherwise(F.lit("kept"))
    )


def _format_pattern() -> str:
    """One pattern for the layout of a good line's first 25 fields.

    Each field is a decimal number (the sex field may also be ``M`` or
    ``F``); after the 25th field comes a comma (the rest is ignored) or the
    end of the line.
    """
    fields = [f"(?:M|F|{DECIMAL_BODY})" if name == "sex" else DECIMAL_BODY for name in ACCOUNT_FIELDS]
    return "^" + ",".join(fields) + r"(?:,|\z)"


LINE_FORMAT_PATTERN = _format_pattern()
SEX_AT = ACCOUNT_FIELDS.index("sex")
WHOLE_INT_AT = [ACCOUNT_FIELDS.index(name) for name in ACCOUNT_FIELDS if name in INT_FIELDS]
DEFAULTED_AT = ACCOUNT_FIELDS.index("defaulted")


def _text(i: int) -> Column:
    return F.get(F.col("_parts"), i)


def _number(i: int) -> Column:
    return F.get(F.col("_nums"), i)


def _not_finite(x: Column) -> Column:
    return F.coalesce(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(False))


def _sex_ok() -> Column:
    return _text(SEX_AT).isin("M", "F") | whole_to_int(_number(SEX_AT)).isNotNull()


def _is_good() -> Column:
    """Whether a kept line is a valid account.

    The layout is checked by one pattern over the whole line; the 25 numbers
    (cast together by one ``transform``) must then be finite, the id, codes
    and label whole, and the label 0 or 1.
    """
    ok = F.col("_layout_ok") & ~F.exists(F.col("_nums"), _not_finite)
    ok = ok & _sex_ok() & whole_to_long(_text(0), _number(0)).isNotNull()
    for i in WHOLE_INT_AT:
        ok = ok & whole_to_int(_number(i)).isNotNull()
    ok = ok & _number(DEFAULTED_AT).isin(0.0, 1.0)
    return F.coalesce(ok, F.lit(False))


def _reason() -> Column:
    """The first failed rule of a bad line, naming the field."""
    names = F.array(*[F.lit(n) for n in ACCOUNT_FIELDS])
    first25 = F.slice(F.col("_parts"), 1, N_FIELDS)
    # numbers here are parsed strictly, field by field, for lines whose
    # overall layout failed as well.
    strict = F.transform(first25, lambda x: decimal_to_double(x))
    not_number = F.array_position(
        F.transform(
            first25,
            lambda x, i: ~(is_decimal(x) | ((i == F.lit(SEX_AT)) & x.isin("M", "F"))),
        ),
        True,
    )
    infinite = F.array_position(F.transform(strict, _not_finite), True)
    bad_int = None
    for i in WHOLE_INT_AT:
        cond = whole_to_int(F.get(strict, i)).isNull()
        msg = F.lit(f"{ACCOUNT_FIELDS[i]} is not a whole number in range")
        bad_int = F.when(cond, msg) if bad_int is None else bad_int.when(cond, msg)
    sex_text = F.get(first25, SEX_AT)
    return (
        F.when(F.size("_parts") < F.lit(N_FIELDS), F.lit(f"fewer than {N_FIELDS} fields"))
        .when(not_number > 0, F.concat(F.element_at(names, not_number.cast("int")), F.lit(" is not a decimal number")))
        .when(infinite > 0, F.concat(F.element_at(names, infinite.cast("int")), F.lit(" is not finite")))
        .when(
            ~sex_text.isin("M", "F") & whole_to_int(F.get(strict, SEX_AT)).isNull(),
            F.lit("sex code is not a whole number in range"),
        )
        .when(
            whole_to_long(F.get(first25, 0), F.get(strict, 0)).isNull(),
            F.lit("cust_id is not a whole number in range"),
        )
        .otherwise(
            F.coalesce(
                bad_int,
                F.when(~F.get(strict, DEFAULTED_AT).isin(0.0, 1.0), F.lit("defaulted is not 0 or 1")),
                F.lit("invalid line"),
            )
        )
    )


def _typed_fields() -> list[Column]:
    out = []
    good = F.col("kind") == F.lit("good")
    for i, name in enumerate(ACCOUNT_FIELDS):
        if name == "cust_id":
            col = whole_to_long(_text(i), _number(i))
        elif name == "sex":
            col = _text(i)
        elif name in INT_FIELDS:
            col = whole_to_int(_number(i))
        else:
            col = _number(i)
        out.append(F.when(good, col).alias(name))
    return out


def spread_for_parsing(lines: DataFrame) -> DataFrame:
    """Spread the lines over the cluster's cores when the scan yields fewer splits.

    Parsing is CPU-bound.  A large input already arrives in many splits and
    is left as it is; a small file stored as one Parquet row group would
    otherwise be parsed by a single task.
    """
    spark = lines.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        # Hash on the line key: deterministic on retry without the local sort
        # that a round-robin repartition needs.
        return lines.repartition(cores, "line_id")
    return lines


def classify_lines(lines: DataFrame, with_reason: bool = False, spread: bool = True) -> DataFrame:
    """Every line with its kind ('header', 'junk', 'good', 'bad') and typed fields.

    Columns: line_id, file_name, line_no, value, kind, the 25 typed account
    fields (null unless the line is good) and, with ``with_reason``, the first
    failed rule of each bad line.  The line is split once (into at most 26
    pieces, so a line with hundreds of extra fields costs no more) and its 25
    fields are cast by one ``transform``, which keeps the generated code small.
    ``spread=False`` parses the lines where they are read, as suits one small file.
    """
    value = F.col("value")
    ids = ["line_id", "file_name", "line_no", "value"]
    split = (spread_for_parsing(lines) if spread else lines).select(
        *ids,
        line_kind(value).alias("_base"),
        F.coalesce(value.rlike(LINE_FORMAT_PATTERN), F.lit(False)).alias("_layout_ok"),
        F.split(value, ",", N_FIELDS + 1).alias("_parts"),
    )
    numbers = split.withColumn(
        "_nums",
        F.when(
            F.col("_layout_ok"),
            F.transform(F.slice(F.col("_parts"), 1, N_FIELDS), lambda x: x.try_cast("double")),
        ),
    )
    kept = F.col("_base") == F.lit("kept")
    kind = F.when(~kept, F.col("_base")).when(_is_good(), F.lit("good")).otherwise(F.lit("bad"))
    judged = numbers.select(*ids, kind.alias("kind"), "_parts", "_nums")
    # Observed metrics report the load quality of every action for free, and
    # the CollectMetrics node keeps later filters on ``kind`` from being pushed
    # below it, which would inline the parsing into the filter.
    observed = judged.observe(
        f"line_kinds_{uuid.uuid4().hex[:12]}",
        *[F.count_if(F.col("kind") == F.lit(k)).alias(k) for k in ("header", "junk", "good", "bad")],
    )
    extra = [F.when(F.col("kind") == F.lit("bad"), _reason()).alias("reason")] if with_reason else []
    return observed.select(*ids, "kind", *extra, *_typed_fields())


def good_lines(lines: DataFrame, keep_file_name: bool = False) -> DataFrame:
    """Typed accounts, one row per good line, keyed by line_id."""
    kept = drop_junk_lines(lines)
    classified = classify_lines(kept).where(F.col("kind") == F.lit("good"))
    extra = ["file_name"] if keep_file_name else []
    return classified.select("line_id", *extra, *ACCOUNT_FIELDS)


def ingest_accounts(lines: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Parse export lines into the typed 25-field accounts table.

    ``on_error='quarantine'`` (the default) leaves bad lines out; use
    :func:`bad_line_quarantine` to get them with a reason.  ``on_error='fail'``
    is strict mode: a bad kept line raises :class:`BadLineError` naming it,
    before any row is produced.
    """
    if on_error == "fail":
        return strict_ingest_accounts(lines)
    if on_error not in ("quarantine", "drop"):
        raise ValueError(f"on_error must be 'quarantine', 'drop' or 'fail', not {on_error!r}")
    return good_lines(lines)


def bad_line_quarantine(lines: DataFrame) -> DataFrame:
    """Kept lines that are not valid accounts, unchanged, with the first failed rule."""
    kept = drop_junk_lines(lines)
    return (
        classify_lines(kept, with_reason=True)
        .where(F.col("kind") == F.lit("bad"))
        .select("line_id", "file_name", "line_no", "value", "reason")
    )


def repair_bad_lines(lines: DataFrame) -> DataFrame:
    """Typed accounts from the bad lines that only stray white space or quotes damage.

    From both ends of each of the first 25 fields go spaces, tabs and carriage
    returns, then one pair of enclosing double quotes.  A line that then is good
    is recovered, with its ``line_id``; all others stay in the quarantine.
    """
    trimmed = F.transform(F.slice(F.split("value", ",", N_FIELDS + 1), 1, N_FIELDS), lambda x: F.btrim(x, F.lit(" \t\r")))
    quoted = lambda x: (F.length(x) > 1) & x.startswith('"') & x.endswith('"')
    unquoted = F.transform(trimmed, lambda x: F.when(quoted(x), x.substr(F.lit(2), F.length(x) - 2)).otherwise(x))
    repaired = bad_line_quarantine(lines).withColumn("value", F.concat_ws(",", unquoted))
    return good_lines(repaired)


def strict_ingest_accounts(lines: DataFrame) -> DataFrame:
    """Strict mode: fail on the first bad kept line, otherwise the accounts table.

    The check runs eagerly as a distributed scan that stops at the first bad
    line, so no caller can observe partial output: either the error is raised
    here or every returned row comes from a fully valid input.
    """
    first_bad = bad_line_quarantine(lines).select("line_id", "reason").limit(1).collect()
    if first_bad:
        row = first_bad[0]
        raise BadLineError(f"bad account line {row['line_id']}: {row['reason']}")
    return good_lines(lines)


def file_load_summary(lines: DataFrame) -> DataFrame:
    """Per export file: all lines and how many are header, junk, good and bad."""
    kind = F.col("kind")
    return (
        classify_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(kind == F.lit("header")).alias("header_lines"),
            F.count_if(kind == F.lit("junk")).alias("junk_lines"),
            F.count_if(kind == F.lit("good")).alias("good_lines"),
            F.count_if(kind == F.lit("bad")).alias("bad_lines"),
        )
        .orderBy("file_name")
    )


def duplicate_customer_lines(lines: DataFrame) -> DataFrame:
    """Customer ids on more than one good line, with their line and file counts.

    Counted in two hash aggregations (per customer and file, then per
    customer) so that a customer on a huge number of lines is pre-aggregated
    map-side instead of landing whole in one task.
    """
    per_file = good_lines(lines, keep_file_name=True).groupBy("cust_id", "file_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_file.groupBy("cust_id")
        .agg(F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("files"))
        .where(F.col("lines") > 1)
    )
