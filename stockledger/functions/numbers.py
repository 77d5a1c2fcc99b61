"""Numeric expressions for quantities, monetary amounts and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def non_negative(value: Column | str) -> Column:
    """Replace negative or null values with 0."""
    return F.greatest(value, F.lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value between ``low`` and ``high``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def to_decimal(quantity: Column | str) -> Column:
    """Cast an integer to decimal so that multiplying two such values cannot overflow."""
    return (F.col(quantity) if isinstance(quantity, str) else quantity).cast(
        "decimal(19,0)"
    )


def truncating_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding up. The dividend must be non-negative."""
    return truncating_divide(dividend + (divisor - 1), divisor)


def value_at_cost(quantity: Column | str, unit_cost: str = "unit_cost") -> Column:
    """Return the exact product of a quantity and its unit cost rounded half up to cents. A null cost counts as 0."""
    return (
        to_decimal(quantity) * null_to_zero(F.col(unit_cost).cast("decimal(30,2)"))
    ).cast(MONEY)


def fraction_where(condition: Column) -> Column:
    """Return an aggregate of the fraction of rows that meet the condition, ignoring rows where it is null."""
    return F.avg(condition.cast("int"))
