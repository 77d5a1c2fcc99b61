"""Queries for shipments, carriers and freight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.models import carrier_transit
from stockledger.operators import allocation, deliveries, loads, sketches
from stockledger.period import DEFAULT_PERIOD, Period
from stockledger.plans import derive
from stockledger.queries._inputs import output_folder, read, read_ledger


def build_shipments(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Write one shipment per order with allocated stock, with a sequential ID and its latest delivery event."""
    inputs = read(spark, data_dir, "delivery_events", "carriers")
    return derive.write_shipments(
        read_ledger(spark, data_dir, period), *inputs, output_folder(spark, out_dir)
    )


def truck_loads(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Assign each order with allocated stock to a one-tonne outbound truck load."""
    allocations = allocation.allocate_orders(
        read_ledger(spark, data_dir, period), "store_id"
    )
    return loads.truck_loads(allocations, *read(spark, data_dir, "products"))


def scaled_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deliveries that were late after adjusting for route distance."""
    return deliveries.scaled_delay(
        *read(spark, data_dir, "sales_orders", "delivery_events")
    )


def carrier_on_time(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each carrier's actual on-time rate and delivery time with its declared values."""
    inputs = read(spark, data_dir, "delivery_events", "carriers")
    return deliveries.carrier_on_time(read_ledger(spark, data_dir, period), *inputs)


def carrier_adjusted_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate comparable carrier transit times, controlling for the mix of stores each carrier serves."""
    return carrier_transit.carrier_adjusted_transit(
        *read(spark, data_dir, "sales_orders", "delivery_events")
    )


def delay_by_distance(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate delivery delays by route distance in 200 km bands."""
    return deliveries.delay_by_distance(
        read_ledger(spark, data_dir, period), *read(spark, data_dir, "delivery_events")
    )


def approx_delivery_quantiles(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate median and tail quantiles of delivery time and route distance per carrier, by month and year."""
    return sketches.delivery_quantiles(
        *read(spark, data_dir, "sales_orders", "delivery_events"), period
    )


def delivery_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Reconcile delivery events with the stock ledger and return mismatched orders for follow-up."""
    events = read(spark, data_dir, "delivery_events")
    return deliveries.delivery_reconciliation(
        read_ledger(spark, data_dir, period), *events
    )


def freight_cube(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate freight volume by warehouse, carrier and month, with all subtotals."""
    inputs = read(spark, data_dir, "delivery_events", "products")
    return deliveries.freight_cube(read_ledger(spark, data_dir, period), *inputs)
