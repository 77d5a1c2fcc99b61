"""In-transit stock (ordered from suppliers but not yet received), computed as a running sum of signed events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions.numbers import non_negative, null_to_zero
from stockledger.operators.ledger import Ledger, placed_orders, referenced_positions
from stockledger.operators.movements import transit_measures
from stockledger.operators.series import (
    build_period_spans,
    explode_days,
    value_on_event_day,
    position_days,
    total_by_day,
    total_to_date,
)
from stockledger.operators.stock import movement_totals, with_stock
from stockledger.period import Period
from stockledger.schemas import POSITION_KEYS


def transit_events(purchase_orders: DataFrame) -> DataFrame:
    """Emit a ``transit_delta`` for each placed order and fully reverse it on receipt, even for a short delivery."""

    def build_event(date_column: str, delta: Column) -> Column:
        return F.struct(F.col(date_column).alias("day"), delta.alias("transit_delta"))

    ordered_qty = F.col("ordered_qty")
    events = F.inline(
        F.array(
            build_event("order_date", ordered_qty),
            build_event("received_date", -ordered_qty),
        )
    )
    return (
        placed_orders(purchase_orders)
        .select(*POSITION_KEYS, events)
        .filter(F.col("day").isNotNull())
    )


def daily_transit_delta(purchase_orders: DataFrame) -> DataFrame:
    """Return the net change in units in transit for each position and ``day`` with an event."""
    return total_by_day([transit_events(purchase_orders)])


def period_transit_events(purchase_orders: DataFrame, period: Period) -> DataFrame:
    """Return the period's transit events, moving earlier ones to its first day as ``transit_carried_in``."""
    measures = transit_measures(F.col("day"), F.col("transit_delta"), period)
    return transit_events(purchase_orders).withColumns(measures).dropna(subset="day")


def in_transit_qty(carry_in: bool = True) -> Column:
    """Return units in transit as a running total of daily ``period_transit_events``, flooring only the output at 0."""
    delta = null_to_zero("transit_delta")
    return non_negative(
        total_to_date(delta + null_to_zero("transit_carried_in") if carry_in else delta)
    )


def in_transit(
    purchase_orders: DataFrame, sales_orders: DataFrame, period: Period
) -> DataFrame:
    """Return daily units in transit per active position, with and without carry-in from before the period."""
    events = [period_transit_events(purchase_orders, period)]
    days = position_days(
        referenced_positions(purchase_orders, sales_orders), events, period
    ).withColumns(
        {
            "in_transit_qty": in_transit_qty(),
            "in_transit_no_carry": in_transit_qty(carry_in=False),
        }
    )
    return explode_days(days).select(
        *POSITION_KEYS,
        "snapshot_date",
        null_to_zero(value_on_event_day("transit_delta")).alias("transit_delta"),
        "in_transit_qty",
        "in_transit_no_carry",
    )


def stock_and_transit_days(ledger: Ledger) -> DataFrame:
    """Return ``stock_days`` with an added ``in_transit_qty`` column."""
    days = build_period_spans(movement_totals(ledger, with_transit=True), ledger.period)
    return with_stock(days).withColumn("in_transit_qty", in_transit_qty())
