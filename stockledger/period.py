"""The date range that a ledger covers."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """A date range with inclusive start and end dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"reversed period: {self.start} is after {self.end}")

    @property
    def n_days(self) -> int:
        """The number of days in the period."""
        return (self.end - self.start).days + 1

    @property
    def eve(self) -> date:
        """The day before the period starts."""
        return self.start - timedelta(days=1)

    def contains(self, column: str) -> Column:
        """Return whether the date column falls within the period, or null for a null date."""
        return F.col(column).between(self.start, self.end)

    def last(self, n_days: int) -> Period:
        """Return the last ``n_days`` days, or the whole period if it is shorter."""
        return Period(max(self.start, self.end - timedelta(days=n_days - 1)), self.end)

    def preceding(self, n_days: int) -> Period:
        """Return the ``n_days`` days immediately before the period."""
        return Period(self.start - timedelta(days=n_days), self.eve)

    def following(self, n_days: int) -> Period:
        """Return the ``n_days`` days immediately after the period."""
        return Period(self.end + timedelta(days=1), self.end + timedelta(days=n_days))

    def months(self) -> list[Period]:
        """Split the period at month boundaries, in chronological order."""
        months = []
        start = self.start
        while start <= self.end:
            month_end = start.replace(day=monthrange(start.year, start.month)[1])
            months.append(Period(start, min(month_end, self.end)))
            start = month_end + timedelta(days=1)
        return months


DEFAULT_PERIOD = Period(date(2026, 1, 1), date(2026, 12, 31))
