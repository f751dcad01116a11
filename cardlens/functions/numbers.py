"""Strict parsing of decimal text into numbers, as JVM-side Column expressions.

Spark's own string-to-double cast is lenient: it trims blanks and accepts
``NaN`` and ``Infinity``.  Export files must be rejected on such fields, so
every numeric cast here is gated by an explicit ASCII pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal number: optional sign, digits with an optional fraction,
# optional exponent.  ``\z`` (not ``$``) anchors at the very end, because Java's
# ``$`` would also match before a trailing carriage return.
DECIMAL_BODY = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DECIMAL_PATTERN = rf"^{DECIMAL_BODY}\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def is_decimal(text: Column) -> Column:
    """True when ``text`` is an ASCII decimal number; false for null."""
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_to_double(text: Column) -> Column:
    """The value of decimal text, or null when the text is not a decimal number."""
    return F.when(is_decimal(text), text.try_cast("double"))


def is_finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def is_whole(value: Column) -> Column:
    """True for a finite double without a fractional part."""
    return is_finite(value) & ((value % F.lit(1.0)) == F.lit(0.0))


def whole_to_long(text: Column, value: Column) -> Column:
    """Narrow whole decimal text to a long.

    Plain integer text is cast directly so that ids above 2^53 keep every
    digit; other forms (``1.0``, ``2e+04``) go through their double value.
    Returns null on overflow.
    """
    return F.when(
        F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False)), text.try_cast("bigint")
    ).otherwise(F.when(is_whole(value), value.try_cast("bigint")))


def whole_to_int(value: Column) -> Column:
    """Narrow a whole double to an int; null when fractional or out of range."""
    return F.when(is_whole(value), value.try_cast("int"))
