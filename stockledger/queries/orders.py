"""Queries for sales order allocation, fulfillment and store service levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators import allocation, lots, orders, service, whole_orders
from stockledger.period import DEFAULT_PERIOD, Period
from stockledger.plans import derive, restatement
from stockledger.plans.clustered import CLUSTERED_SCHEMA, ClusteredOrders
from stockledger.queries._inputs import output_folder, read, read_ledger
from stockledger.sources.catalog import Schema
from stockledger.sources.parquet import Tables


def route_orders(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Look up the current warehouse for each order's store, to identify orders booked to another warehouse."""
    return orders.route_orders(*read(spark, data_dir, "sales_orders", "stores"), strict)


def allocate_orders(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Allocate stock to orders first come, first served, treating unmet demand as lost sales."""
    return allocation.allocate_orders(read_ledger(spark, data_dir, period))


def backorder_allocation(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each order's wait time if unmet demand were backordered against later receipts."""
    return allocation.backorder_allocation(read_ledger(spark, data_dir, period))


def fair_share_allocation(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Simulate allocating stock pro rata by order size on days with a shortage."""
    return allocation.fair_share_allocation(read_ledger(spark, data_dir, period))


def whole_order_allocation(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Determine which orders would be fulfilled if partial shipments were not allowed."""
    return whole_orders.whole_order_allocation(read_ledger(spark, data_dir, period))


def shippable_orders(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the orders that can ship because they were fully or partially allocated."""
    return orders.shippable_orders(allocate_orders(spark, data_dir, period))


def resolve_orders(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Write every sales order with its allocated quantity and delivery date."""
    return derive.write_resolved_orders(
        read_ledger(spark, data_dir, period),
        *read(spark, data_dir, "delivery_events"),
        output_folder(spark, out_dir),
    )


def _store_clustered_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> ClusteredOrders:
    clustered_orders = ClusteredOrders(Schema(spark, CLUSTERED_SCHEMA, out_dir))
    clustered_orders.refresh(Tables(spark, data_dir))
    return clustered_orders


def allocate_clustered_orders(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Allocate stock for any period without a shuffle, using pre-sorted orders written once per extract."""
    return _store_clustered_orders(spark, data_dir, out_dir).allocate_orders(period)


def resolve_clustered_orders(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Return every sales order with its outcome, using orders and delivery events bucketed once per extract."""
    return _store_clustered_orders(spark, data_dir, out_dir).resolve_orders(period)


def restate_late_orders(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Restate a stored allocation for late-arriving orders, and return them with the orders they displaced."""
    return restatement.restate_late_orders(
        read_ledger(spark, data_dir, period), output_folder(spark, out_dir)
    )


def fifo_lot_trace(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Trace receipts to orders and stores on a FIFO basis, for recalls and supplier claims."""
    return lots.fifo_lot_trace(read_ledger(spark, data_dir, period))


def fill_rate(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the fill rate and lost demand per warehouse and month."""
    return service.fill_rate(allocate_orders(spark, data_dir, period))


def store_service_level(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each store's on-time, in-full and on-time-in-full (OTIF) rates."""
    return service.store_service_level(
        read_ledger(spark, data_dir, period), *read(spark, data_dir, "delivery_events")
    )


def order_outcomes(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the perfect-order rate per store region and month, attributing failures to stock or delivery."""
    inputs = read(spark, data_dir, "delivery_events", "stores")
    return service.order_outcomes(read_ledger(spark, data_dir, period), *inputs)


def stockout_episodes(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each position's stockout intervals with their duration and lost demand."""
    return service.stockout_episodes(read_ledger(spark, data_dir, period))


def lost_sales_attribution(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Attribute each order's shortfall to overdue purchase orders, to identify suppliers that cause stockouts."""
    return service.lost_sales_attribution(read_ledger(spark, data_dir, period))


def top_lost_skus(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the top ten SKUs by stockout cost per warehouse and month."""
    return service.top_lost_skus(
        read_ledger(spark, data_dir, period), *read(spark, data_dir, "products")
    )
