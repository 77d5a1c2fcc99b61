"""Incremental month-end close of the stock ledger from stored balances."""

from __future__ import annotations

import logging
from itertools import dropwhile, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.frames import union_by_name
from stockledger.functions.dates import month_start
from stockledger.functions.numbers import null_to_zero
from stockledger.operators.ledger import Ledger
from stockledger.operators.movements import demand_events, receipt_events
from stockledger.operators.series import closing_value, total_by_day
from stockledger.operators.stock import with_stock
from stockledger.period import Period
from stockledger.schemas import POSITION_KEYS
from stockledger.sources import files
from stockledger.sources.parquet import read_table, write_table
from stockledger.sources.scratch import materialize

_log = logging.getLogger(__name__)

_SPAN_FILE = "_span"
_CLOSE_SCHEMA = (
    "sku_id bigint, warehouse_id bigint, month_start date, "
    "closing_qty bigint, fulfilled_to_date bigint, lost_to_date bigint"
)


class MonthlyCloseStore:
    """Stores a ledger's closing balances, one folder per month. Once seen, a position appears in every later month.

    Each close records its date range, so one computed for a partial month or from another start date is recomputed.
    """

    def __init__(self, ledger: Ledger, folder: str) -> None:
        self.ledger = ledger
        self.folder = folder
        self.spark = ledger.sales_orders.sparkSession
        self.months = ledger.period.months()

    def _path(self, month: Period) -> str:
        return f"{self.folder}/{month.start:%Y-%m}"

    def _span(self, month: Period) -> str:
        return f"{self.ledger.period.start} to {month.end}"

    def _read(self, *months: Period) -> DataFrame:
        return read_table(self.spark, _CLOSE_SCHEMA, *map(self._path, months))

    def _movements(self, period: Period) -> DataFrame:
        return total_by_day(
            [
                receipt_events(self.ledger.purchase_orders, period),
                demand_events(self.ledger.sales_orders, period),
            ]
        )

    def _brought_forward(self, month: Period) -> DataFrame:
        month_index = self.months.index(month)
        if month_index == 0:
            return self.ledger.opening().withColumns(
                {"fulfilled_to_date": F.lit(0), "lost_to_date": F.lit(0)}
            )
        previous = self.months[month_index - 1]
        if not self.is_closed(previous):
            raise ValueError(
                f"{previous.start:%Y-%m} must be closed before {month.start:%Y-%m}"
            )
        return self._read(previous).withColumnRenamed("closing_qty", "opening_qty")

    def _close(self, month: Period, movements: DataFrame) -> None:
        daily_stock = with_stock(
            union_by_name(
                [
                    self._brought_forward(month).withColumn("day", F.lit(month.eve)),
                    movements,
                ]
            )
        )
        closing_balances = daily_stock.groupBy(*POSITION_KEYS).agg(
            month_start(F.lit(month.start)).alias("month_start"),
            closing_value("theoretical_stock").alias("closing_qty"),
            F.sum(null_to_zero("fulfilled_to_date") + F.col("fulfilled_qty")).alias(
                "fulfilled_to_date"
            ),
            F.sum(null_to_zero("lost_to_date") + F.col("lost_qty")).alias(
                "lost_to_date"
            ),
        )
        write_table(closing_balances, self._path(month))
        files.write_text(
            self.spark, f"{self._path(month)}/{_SPAN_FILE}", self._span(month)
        )
        _log.info("closed the month ending %s", month.end)

    def is_closed(self, month: Period) -> bool:
        """Return whether the month's close is fully written and spans exactly the ledger start to the month end."""
        stored_span = files.read_text(self.spark, f"{self._path(month)}/{_SPAN_FILE}")
        return stored_span == self._span(month) and files.is_complete(
            self.spark, self._path(month)
        )

    def close(self, month: Period) -> None:
        """Close or recompute one month from the previous close and its own events. Other months are unchanged."""
        self._close(month, self._movements(month))

    def catch_up(self) -> None:
        """Close every month from the first unclosed one onward. Events are read once and partitioned by month."""
        pending = list(dropwhile(self.is_closed, self.months))
        if not pending:
            return
        movements = self._movements(Period(pending[0].start, pending[-1].end))
        movements_by_month = materialize(
            movements.withColumn("month", month_start("day")), partition_by=["month"]
        )
        for month in pending:
            self._close(
                month,
                movements_by_month.filter(F.col("month") == month.start.replace(day=1)),
            )

    def read(self) -> DataFrame:
        """Read the stored closing balances, stopping before the first unclosed month."""
        return self._read(*takewhile(self.is_closed, self.months))
