"""Date and time arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LEAD_DAYS = 3650


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the calendar days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.datediff(end, start).cast("bigint")


def month_start(day: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(day, F.weekday(day))


def promise_date(order_date: Column | str, lead_days: Column) -> Column:
    """Add a lead time in calendar days to the order date; null if the lead time is outside 0 to ``MAX_LEAD_DAYS``."""
    return F.when(
        lead_days.between(0, MAX_LEAD_DAYS),
        F.date_add(order_date, lead_days.cast("int")),
    )


def time_slot(timestamp: Column, seconds: int) -> Column:
    """Return the index of the ``seconds``-long time bucket containing a ``TIMESTAMP_NTZ`` value."""
    elapsed = timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return F.call_function("div", elapsed.cast("bigint"), F.lit(seconds))
