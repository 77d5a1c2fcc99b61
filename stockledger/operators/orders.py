"""Sales orders from booking to delivery: routing, outcomes and shipments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.frames import latest_per_key
from stockledger.operators.allocation import allocate_orders
from stockledger.operators.ledger import Ledger
from stockledger.operators.lookups import join_lookup
from stockledger.operators.numbering import number_events
from stockledger.schemas import EXPORTED_COLUMNS

# Each carrier report is a full snapshot of the shipment, so only the latest one is needed.
REPORT_VERSION_COLUMNS = ["recorded_at", "event_id"]
REPORT_COLUMNS = ["carrier_id", "ship_date", "actual_delivery_date", "distance_km"]

RESOLVED_COLUMNS = list(EXPORTED_COLUMNS["sales_orders"])
SHIPMENT_COLUMNS = [
    name for name in EXPORTED_COLUMNS["shipments"] if name != "shipment_id"
]


def route_orders(
    sales_orders: DataFrame, stores: DataFrame, strict: bool = False
) -> DataFrame:
    """Compare each order's booked warehouse with its store's current one. Missing routes stay null (no fallback)."""
    orders = sales_orders.select(
        "order_id", "store_id", F.col("warehouse_id").alias("booked_warehouse_id")
    )
    routes = stores.select(
        "store_id",
        F.col("warehouse_id").alias("routed_warehouse_id"),
        F.lit(True).alias("listed"),
    )
    routed_warehouse = F.col("routed_warehouse_id")
    status = (
        F.when(F.col("listed").isNull(), "unknown_store")
        .when(routed_warehouse.isNull(), "no_warehouse")
        .when(routed_warehouse == F.col("booked_warehouse_id"), "same")
        .otherwise("moved")
    )
    return join_lookup(orders.distinct(), routes, "store_id", strict).select(
        *orders.columns, routed_warehouse, status.alias("route_status")
    )


def latest_reports(delivery_events: DataFrame, *columns: str) -> DataFrame:
    """Return ``order_id`` and the given columns from each order's latest report, preserving nulls."""
    reports = delivery_events.select("order_id", *REPORT_VERSION_COLUMNS, *columns)
    return latest_per_key(reports, ["order_id"], REPORT_VERSION_COLUMNS).drop(
        *REPORT_VERSION_COLUMNS
    )


def join_latest_reports(
    orders: DataFrame, delivery_events: DataFrame, *columns: str
) -> DataFrame:
    """Deduplicate orders and inner join the given columns from each order's latest report."""
    return orders.distinct().join(latest_reports(delivery_events, *columns), "order_id")


def tracked_orders(
    ledger: Ledger, delivery_events: DataFrame, *columns: str
) -> DataFrame:
    """Return allocated orders with store, promised date and the given columns from their latest report, if any.

    Orders with no fulfilled quantity have no shipment, so their report columns are set to null.
    """
    allocated = allocate_orders(ledger, "store_id", "promised_delivery_date").drop(
        "available_qty"
    )
    tracked = allocated.join(
        latest_reports(delivery_events, *columns), "order_id", "left"
    )
    return tracked.withColumns(
        {name: F.when(is_served(), F.col(name)) for name in columns}
    )


def is_served() -> Column:
    """Return a predicate for orders with a positive fulfilled quantity. Partially fulfilled orders also ship."""
    return F.col("fulfilled_qty") > 0


def shippable_orders(allocated: DataFrame) -> DataFrame:
    """Filter to fully or partially fulfilled orders."""
    return allocated.filter(is_served())


def resolve_orders(ledger: Ledger, tracked: DataFrame) -> DataFrame:
    """Return every distinct order with its outcome. Orders outside ``tracked_orders`` get a ``fulfilled_qty`` of 0."""
    excluded = ledger.orders_left_out("store_id", "promised_delivery_date").withColumn(
        "fulfilled_qty", F.lit(0)
    )
    return tracked.select(*RESOLVED_COLUMNS).unionByName(
        excluded, allowMissingColumns=True
    )


def build_shipments(tracked: DataFrame) -> DataFrame:
    """Build one shipment per shippable order in ``tracked_orders``, numbered by order date and order id."""
    shipments = shippable_orders(tracked).select(*SHIPMENT_COLUMNS, "order_date")
    return number_events(
        shipments, ["order_date"], [F.col("order_date")], "order_id", "shipment_id"
    ).drop("order_date")
