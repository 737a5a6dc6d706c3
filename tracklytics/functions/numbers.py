"""Numeric expressions that return null instead of raising an error on invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def finite_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, ignoring surrounding spaces; null if invalid.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal forms.
    """
    value = text.try_cast("double")
    return F.when((F.abs(value) < float("inf")) & text.rlike(_DECIMAL_PATTERN), value)


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide using integer arithmetic, avoiding the precision loss of a double."""
    divisor_lit = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor_lit), divisor_lit)


def sum_or_zero(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Apply `sum_or_zero` to each named column, preserving the column names."""
    return [sum_or_zero(name).alias(name) for name in names]
