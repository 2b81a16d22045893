"""Exact decimal arithmetic on columns.

Spark rounds decimals with ``round`` (half away from zero) and ``bround`` (half to even). Division of
two decimals is carried out at a scale chosen from the operand types, so these helpers keep operand
precision narrow enough that the quotient carries well over ten guard digits before the final
rounding; that makes the rounded result equal to rounding the exact rational value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType


def hundred() -> Column:
    """The literal 100 as a three-digit decimal, so products keep a narrow type."""
    return F.lit(100).cast(DecimalType(3, 0))


def half_up(col: Column, places: int, dtype: DataType) -> Column:
    """Round half away from zero to ``places`` and cast to ``dtype``."""
    return F.round(col, places).cast(dtype)


def half_even(col: Column, places: int, dtype: DataType) -> Column:
    """Round half to even to ``places`` and cast to ``dtype``."""
    return F.bround(col, places).cast(dtype)


def percent_change(new: Column, old: Column) -> Column:
    """100 * (new - old) / old as an exact decimal; null when old is null or zero."""
    return F.try_divide((new - old) * hundred(), old)


def ratio_half_up(num: Column, den: Column, places: int, dtype: DataType) -> Column:
    """num / den rounded half away from zero to ``places``; null when den is null or zero.

    The quotient is formed at the decimal scale Spark derives from the operand types and only then
    rounded, so callers should pass operands cast to the narrowest decimal that holds them.
    """
    return F.round(F.try_divide(num, den), places).cast(dtype)


def percent_of(num: Column, den: Column, places: int, dtype: DataType) -> Column:
    """100 * num / den rounded half away from zero to ``places``; null when den is null or zero.

    Rounding the plain ratio at ``places + 2`` and shifting by two digits is the same number as
    rounding the percentage at ``places``, and keeps the division's scale large.
    """
    return (F.round(F.try_divide(num, den), places + 2) * hundred()).cast(dtype)
