"""Cycle-count rules: count schedules and expected shelf quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockledger.functions.dates import days_between, month_start, week_start
from stockledger.functions.numbers import non_negative
from stockledger.period import Period

# Count frequency for each ABC class.
COUNT_TYPES = {"A": "daily", "B": "weekly", "C": "monthly"}

# Fraction of book stock assumed to be lost each day.
DAILY_SHRINKAGE_RATE = 0.003


def count_type(abc_class: Column) -> Column:
    """Map an ABC class to its count frequency, or null if it does not exactly match a known class."""
    return F.coalesce(
        *(
            F.when(abc_class == name, frequency)
            for name, frequency in COUNT_TYPES.items()
        )
    )


def _latest_due_date(frequency: Column, day: Column) -> Column:
    return (
        F.when(frequency == "daily", day)
        .when(frequency == "weekly", week_start(day))
        .when(frequency == "monthly", month_start(day))
    )


def is_count_due(frequency: Column, day: Column) -> Column:
    """Return whether a count is due on the given day: daily always, weekly on Mondays, monthly on the 1st."""
    return _latest_due_date(frequency, day).eqNullSafe(day)


def days_since_count(frequency: Column, day: Column, period: Period) -> Column:
    """Return the days since the previous due date in the period, falling back to the day before the period starts."""
    last_count_date = F.greatest(
        _latest_due_date(frequency, F.date_sub(day, 1)), F.lit(period.eve)
    )
    return days_between(last_count_date, day)


def expected_shelf_qty(
    book_qty: Column, days: Column, daily_rate: float = DAILY_SHRINKAGE_RATE
) -> Column:
    """Return the whole units of book stock remaining after ``days`` of linear shrinkage."""
    return non_negative((book_qty - book_qty * daily_rate * days).cast("bigint"))
