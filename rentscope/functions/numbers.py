"""Rounding rules of the market reports.

Whole numbers round half to even. One-decimal values round the exact binary value of
the double half to even, which ``format_number`` does and ``bround(x, 1)`` does not
(``bround`` rounds the shortest decimal spelling, so 0.35 would become 0.4).
An average that is exactly zero is reported as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _zero_to_null(col: Column) -> Column:
    return F.when(col != 0, col)


def whole_or_null(col: Column) -> Column:
    """Half-to-even whole number as bigint; null when the value is null or exactly 0."""
    return F.bround(_zero_to_null(col), 0).cast("bigint")


def whole(col: Column) -> Column:
    """Half-to-even whole number as bigint, zero kept."""
    return F.bround(col, 0).cast("bigint")


def one_decimal_or_null(col: Column) -> Column:
    """Nearest 0.1 (ties to even on the exact value); null when null or exactly 0."""
    return F.call_function("format_number", _zero_to_null(col), F.lit("0.0")).cast("double")


def percent(part: Column, total: Column) -> Column:
    """100 * part / total as a half-to-even whole number."""
    return whole(F.lit(100.0) * part / total)
