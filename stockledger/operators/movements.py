"""Receipts and demand per position and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.frames import explode_variants
from stockledger.operators.ledger import (
    ORDER_COLUMNS,
    demand_orders,
    is_demand_order,
    is_receipt,
    referenced_positions,
    receipts,
)
from stockledger.operators.running import id_block
from stockledger.operators.series import gap_fill, marker_event, total_by_day
from stockledger.period import Period
from stockledger.schemas import POSITION_KEYS
from stockledger.tasks import repartition_by_size

# Number of salt buckets for pre-aggregating a skewed position's orders. Each bucket emits at most one row per day.
_BUCKETS_PER_POSITION = 256


def receipt_events(purchase_orders: DataFrame, period: Period) -> DataFrame:
    """Return one event per receipt, with the measures ``n_receipts`` and ``received_qty``."""
    return receipts(purchase_orders, period).select(
        *POSITION_KEYS,
        F.col("received_date").alias("day"),
        F.lit(1).alias("n_receipts"),
        "received_qty",
    )


def demand_events(sales_orders: DataFrame, period: Period) -> DataFrame:
    """Return one event per demand order, with the measures ``n_orders`` and ``requested_qty``."""
    return demand_orders(sales_orders, period).select(
        *POSITION_KEYS,
        F.col("order_date").alias("day"),
        F.lit(1).alias("n_orders"),
        "requested_qty",
    )


def _daily_subtotals(
    df: DataFrame, id_column: str, variants: list[dict[str, Column]]
) -> DataFrame:
    """Compute daily subtotals per position and salt bucket. Deduplication and aggregation share one shuffle."""
    keys = [*POSITION_KEYS, "_part"]
    salt = F.pmod(F.hash(id_block(id_column)), F.lit(_BUCKETS_PER_POSITION))
    events = explode_variants(
        repartition_by_size(df.withColumn("_part", salt), keys).distinct(),
        keys,
        variants,
    )
    return total_by_day(
        [events.filter(F.col("day").isNotNull())], labels=["_part"]
    ).drop("_part")


def sales_activity(sales_orders: DataFrame, period: Period) -> DataFrame:
    """Extract the ledger's sales order inputs in a single scan: active positions and demand subtotals.

    Orders outside the period do not affect stock. They are recorded on its first day as ``n_other_orders`` and
    ``other_qty``.
    """
    quantity = F.col("requested_qty")
    is_out_of_period = (quantity > 0) & ~period.contains("order_date")
    other_measures = {
        "n_other_orders": F.when(is_out_of_period, 1),
        "other_qty": F.when(is_out_of_period, quantity),
    }
    demand = marker_event(
        is_demand_order(period),
        "order_date",
        period,
        n_orders=F.lit(1),
        requested_qty=quantity,
    )
    return _daily_subtotals(
        sales_orders.select(*ORDER_COLUMNS), "order_id", [demand | other_measures]
    )


def transit_measures(day: Column, delta: Column, period: Period) -> dict[str, Column]:
    """Build the event columns for a change in the in-transit quantity.

    Changes before the period are recorded on its first day as ``transit_carried_in``.
    """
    return {
        "day": F.when(day <= period.end, F.greatest(day, F.lit(period.start))),
        "transit_delta": F.when(day >= period.start, delta),
        "transit_carried_in": F.when(day < period.start, delta),
    }


def purchase_activity(
    purchase_orders: DataFrame, period: Period, with_transit: bool = False
) -> DataFrame:
    """Extract active positions, receipts and, optionally, in-transit changes for the ledger in a single scan."""
    columns = ["po_id", *POSITION_KEYS, "received_date", "received_qty"]
    variants = [
        marker_event(
            is_receipt(period),
            "received_date",
            period,
            received_qty=F.col("received_qty"),
        )
    ]
    if with_transit:
        columns = [*columns, "order_date", "ordered_qty"]
        ordered_qty = F.col("ordered_qty")
        for date_column, delta in (
            ("order_date", ordered_qty),
            ("received_date", -ordered_qty),
        ):
            variants.append(
                transit_measures(
                    F.when(ordered_qty > 0, F.col(date_column)), delta, period
                )
            )
    return _daily_subtotals(purchase_orders.select(*columns), "po_id", variants)


def daily_receipts(purchase_orders: DataFrame, period: Period) -> DataFrame:
    """Aggregate receipt count and quantity by position and ``day``, omitting days without receipts."""
    return total_by_day([receipt_events(purchase_orders, period)])


def daily_demand(sales_orders: DataFrame, period: Period) -> DataFrame:
    """Aggregate order count and quantity by position and ``day``, omitting days without demand."""
    return total_by_day([demand_events(sales_orders, period)])


def daily_movements(
    purchase_orders: DataFrame, sales_orders: DataFrame, period: Period
) -> DataFrame:
    """Return daily receipts and demand for every active position, filling gaps with 0."""
    events = [
        receipt_events(purchase_orders, period),
        demand_events(sales_orders, period),
    ]
    return gap_fill(
        referenced_positions(purchase_orders, sales_orders),
        events,
        period,
        "movement_date",
    )
