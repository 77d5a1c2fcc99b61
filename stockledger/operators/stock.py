"""Daily book stock. Receipts are applied before the day's orders, and unmet demand is lost, not backordered."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from stockledger.functions.dates import month_start
from stockledger.functions.numbers import non_negative
from stockledger.operators.ledger import Ledger
from stockledger.operators.movements import purchase_activity, sales_activity
from stockledger.operators.running import preceding_frame, cumulative_frame
from stockledger.operators.series import (
    position_day_window,
    closing_value,
    build_period_spans,
    deal_positions,
    explode_days,
    add_first_day_markers,
    position_days,
    position_totals,
)
from stockledger.period import Period
from stockledger.schemas import POSITION_KEYS


def movement_totals(
    ledger: Ledger,
    *extra_events: DataFrame,
    readings: Sequence[str] = (),
    with_transit: bool = False,
    deal: Callable[[DataFrame], DataFrame] = deal_positions,
) -> DataFrame:
    """Compute ``position_totals`` of opening stock, receipts, demand and extra events, marking active positions."""

    def repartition_and_mark(rows: DataFrame) -> DataFrame:
        partitioned = deal(rows)
        return add_first_day_markers(
            partitioned,
            ledger.period,
            [name for name in partitioned.columns if name not in rows.columns],
        )

    purchases = purchase_activity(ledger.purchase_orders, ledger.period, with_transit)
    sales = sales_activity(ledger.sales_orders, ledger.period)
    return position_totals(
        extra_events,
        readings,
        repartition_and_mark,
        [ledger.opening(), purchases, sales],
    )


def with_stock(days: DataFrame, window: WindowSpec | None = None) -> DataFrame:
    """Add end-of-day ``theoretical_stock`` and the day's ``fulfilled_qty`` and ``lost_qty``.

    ``days`` must have ``opening_qty``, ``received_qty`` and ``requested_qty``. Each window partition starts at zero
    stock. No iteration is needed: cumulative lost demand is the largest deficit of the unfloored running balance
    so far, and stock is that balance plus the cumulative loss.
    """
    window = window or position_day_window()
    net_change = F.col("opening_qty") + F.col("received_qty") - F.col("requested_qty")
    balance = F.col("_unfloored") + non_negative(
        -F.min("_unfloored").over(preceding_frame(window))
    )
    lost_qty = non_negative(-F.col("_balance"))
    return (
        days.fillna(0, ["opening_qty", "received_qty", "requested_qty"])
        .withColumn("_unfloored", F.sum(net_change).over(cumulative_frame(window)))
        .withColumn("_balance", balance)
        .withColumns(
            {
                "theoretical_stock": non_negative("_balance"),
                "fulfilled_qty": F.col("requested_qty") - lost_qty,
                "lost_qty": lost_qty,
            }
        )
        .drop("_unfloored", "_balance")
    )


def stock_days(
    ledger: Ledger, *extra_events: DataFrame, readings: Sequence[str] = ()
) -> DataFrame:
    """Build the sparse daily stock ledger of active positions, which most reports are based on."""
    return with_stock(
        build_period_spans(
            movement_totals(ledger, *extra_events, readings=readings), ledger.period
        )
    )


def explode_stock_days(days: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Explode ``stock_days`` into one book stock row per position and day, with any extra columns."""
    return explode_days(days).select(
        *POSITION_KEYS, "snapshot_date", "theoretical_stock", *extra_columns
    )


def daily_stock(ledger: Ledger) -> DataFrame:
    """Return end-of-day book stock for every active position and day of the period."""
    return explode_stock_days(stock_days(ledger))


def monthly_roll_forward(
    positions: DataFrame, movements: DataFrame, period: Period
) -> DataFrame:
    """Compute the roll-forward (opening + received - fulfilled = closing) and lost demand per position and month.

    ``movements`` are events with the measures ``opening_qty``, ``received_qty`` and ``requested_qty``.
    """
    month_starts = F.explode(F.lit([month.start for month in period.months()])).alias(
        "day"
    )
    days = with_stock(
        position_days(
            positions,
            [movements, positions.select(*POSITION_KEYS, month_starts)],
            period,
        )
    )
    received = F.sum("received_qty")
    fulfilled = F.sum("fulfilled_qty")
    closing = closing_value("theoretical_stock")
    return days.groupBy(*POSITION_KEYS, month_start("day").alias("month_start")).agg(
        (closing - received + fulfilled).alias("opening_qty"),
        received.alias("received_qty"),
        fulfilled.alias("fulfilled_qty"),
        F.sum("lost_qty").alias("lost_qty"),
        closing.alias("closing_qty"),
    )
