"""Column builders that turn six months of account history into features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlens.functions.numbers import decimal_to_double, whole_to_int

# Letter codes of the sex field.  Some upstream systems coded 'F' as 0.
SEX_LETTER_CODES = {"M": 1, "F": 2}
LEGACY_SEX_LETTER_CODES = {"M": 1, "F": 0}


def sex_code(token: Column, letter_codes: Mapping[str, int] = SEX_LETTER_CODES) -> Column:
    """Integer sex code: a letter from ``letter_codes``, else a whole ASCII number.

    Any other token (``f``, ``Female``, `` F``, ``1.5``) gives null.
    """
    expr = None
    for letter, code in letter_codes.items():
        cond = token == F.lit(letter)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    numeric = whole_to_int(decimal_to_double(token))
    return numeric if expr is None else expr.otherwise(numeric)


def is_valid_sex_token(token: Column) -> Column:
    """'M', 'F' or an ASCII decimal number with a whole value."""
    return F.coalesce(sex_code(token).isNotNull(), F.lit(False))


def round_to_step(value: Column, step: float) -> Column:
    """Nearest multiple of ``step`` with halves going up: floor(x / step + 0.5) * step."""
    return (F.floor(value / F.lit(float(step)) + F.lit(0.5)) * F.lit(float(step))).cast("double")


def abs_mean(columns: Sequence[str]) -> Column:
    """|(c1 + c2 + ... + cn) / n|, summed left to right so signs cancel first."""
    total = reduce(lambda acc, c: acc + F.col(c), columns[1:], F.col(columns[0]))
    return F.abs(total / F.lit(float(len(columns))))


def percent_paid(paid: Column, billed: Column, step: float = 25.0, cap: float = 100.0) -> Column:
    """Share of the bill paid, in percent, on a ``step`` grid and capped at ``cap``.

    The denominator is ``billed + 1`` so that an empty bill cannot divide by
    zero.  The cap uses ``when`` rather than ``least`` so that a null stays null.
    """
    pct = round_to_step(paid / (billed + F.lit(1.0)) * F.lit(100.0), step)
    return F.when(pct > F.lit(cap), F.lit(cap)).otherwise(pct)
