"""Carrier performance, freight volume, and reconciliation of carrier reports against the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.frames import latest_per_key, union_by_name
from stockledger.functions import freight
from stockledger.functions.dates import days_between, month_start
from stockledger.functions.numbers import null_to_zero, fraction_where
from stockledger.operators.allocation import allocate_orders
from stockledger.operators.ledger import Ledger
from stockledger.operators.lookups import attach_product
from stockledger.operators.orders import (
    REPORT_VERSION_COLUMNS,
    latest_reports,
    join_latest_reports,
    shippable_orders,
)

# Typical delay range on a standard route, in days.
MIN_USUAL_DELAY_DAYS = 1
MAX_USUAL_DELAY_DAYS = 5


def delay_days() -> Column:
    """Return the days from promised to actual delivery, negative if early."""
    return days_between("promised_delivery_date", "actual_delivery_date")


def transit_days() -> Column:
    """Return the days from shipping to delivery; null if either date is missing or they are reversed."""
    days = days_between("ship_date", "actual_delivery_date")
    return F.when(days >= 0, days)


def _delivered_orders(
    ledger: Ledger, delivery_events: DataFrame, *columns: str
) -> DataFrame:
    reports = latest_reports(delivery_events, "actual_delivery_date", *columns)
    shippable = shippable_orders(allocate_orders(ledger, "promised_delivery_date"))
    return shippable.join(
        reports.filter(F.col("actual_delivery_date").isNotNull()), "order_id"
    )


def carrier_on_time(
    ledger: Ledger, delivery_events: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Return the on-time rate, mean transit time and declared reliability of every carrier in ``carriers``."""
    actual = (
        _delivered_orders(ledger, delivery_events, "carrier_id", "ship_date")
        .groupBy("carrier_id")
        .agg(
            F.count("*").alias("n_delivered"),
            fraction_where(delay_days() <= 0).alias("on_time_rate"),
            F.avg(transit_days()).alias("mean_transit_days"),
        )
    )
    declared = carriers.select("carrier_id", "on_time_reliability")
    return declared.join(actual, "carrier_id", "left").fillna(0, ["n_delivered"])


def delay_by_distance(
    ledger: Ledger, delivery_events: DataFrame, band_km: int = 200
) -> DataFrame:
    """Compute the share and mean delay of late deliveries per distance band."""
    is_late = delay_days() > 0
    return (
        _delivered_orders(ledger, delivery_events, "distance_km")
        .filter(
            F.col("promised_delivery_date").isNotNull() & (F.col("distance_km") >= 0)
        )
        .groupBy(
            (F.floor(F.col("distance_km") / band_km) * band_km).alias("band_start_km")
        )
        .agg(
            F.count("*").alias("n_delivered"),
            F.count_if(is_late).alias("n_late"),
            fraction_where(is_late).alias("late_share"),
            F.avg(F.when(is_late, delay_days())).alias("mean_late_days"),
        )
    )


def scaled_delay(sales_orders: DataFrame, delivery_events: DataFrame) -> DataFrame:
    """Compare each reported order's delay with the typical range for its route distance."""
    orders = sales_orders.select("order_id", "promised_delivery_date")
    distance = F.col("distance_km")
    max_delay = freight.scaled_delay(MAX_USUAL_DELAY_DAYS, distance)
    return (
        join_latest_reports(
            orders, delivery_events, "actual_delivery_date", "distance_km"
        )
        .filter(distance > 0)
        .select(
            "order_id",
            distance,
            freight.scaled_delay(MIN_USUAL_DELAY_DAYS, distance).alias(
                "min_delay_days"
            ),
            max_delay.alias("max_delay_days"),
            delay_days().alias("delay_days"),
            (delay_days() > max_delay).alias("is_unexplained"),
        )
    )


def delivery_reconciliation(ledger: Ledger, delivery_events: DataFrame) -> DataFrame:
    """Return orders where the ledger and carrier reports disagree, with the first matching ``issue``."""
    reports = latest_per_key(
        delivery_events.drop("distance_km").distinct(),
        ["order_id"],
        REPORT_VERSION_COLUMNS,
        F.count("*").alias("n_events"),
    )
    allocated = allocate_orders(ledger).select(
        "order_id", "order_date", "fulfilled_qty"
    )
    orders = union_by_name(
        [allocated, ledger.orders_left_out().select("order_id", "order_date")]
    )
    fulfilled_qty = F.col("fulfilled_qty")
    has_report = F.col("event_id").isNotNull()
    ship_date = F.col("ship_date")
    delivery_date = F.col("actual_delivery_date")
    shipment_issue = (
        F.when(~has_report, "no_report")
        .when(
            (ship_date < F.col("order_date")) | (delivery_date < ship_date),
            "reversed_dates",
        )
        .when(delivery_date.isNull(), "not_delivered")
    )
    issue = (
        F.when(F.col("order_date").isNull(), "unknown_order")
        .when((fulfilled_qty == 0) & has_report, "not_served")
        .when(fulfilled_qty > 0, shipment_issue)
    )
    return (
        orders.join(reports, "order_id", "full")
        .select(
            "order_id",
            issue.alias("issue"),
            null_to_zero("n_events").alias("n_events"),
            "event_id",
            "carrier_id",
        )
        .filter(F.col("issue").isNotNull())
    )


def freight_cube(
    ledger: Ledger, delivery_events: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube of shipments, distinct stores and tonne-kilometres by warehouse, carrier and month.

    Shipments are pre-aggregated per store, so the cube expands those totals rather than individual shipments.
    """
    reports = latest_reports(delivery_events, "carrier_id", "ship_date", "distance_km")
    shipments = shippable_orders(allocate_orders(ledger, "store_id")).join(
        reports, "order_id", "left"
    )
    tonne_km = freight.tonne_km(
        F.col("fulfilled_qty"), F.col("weight_kg"), F.col("distance_km")
    )
    dimensions = ["warehouse_id", "carrier_id", "ship_month"]
    store_totals = (
        attach_product(shipments, products, "weight_kg")
        .withColumn("ship_month", month_start("ship_date"))
        .groupBy(*dimensions, "store_id")
        .agg(
            F.count("*").alias("n_shipments"),
            F.sum("fulfilled_qty").alias("shipped_qty"),
            F.sum(null_to_zero(tonne_km)).alias("tonne_km"),
            F.count_if(tonne_km.isNull()).alias("n_unmeasured"),
        )
    )
    measures = ["shipped_qty", "tonne_km", "n_unmeasured"]
    return (
        store_totals.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("grouping_mask"),
            F.count_distinct("store_id").alias("n_stores"),
            *(F.sum(name).alias(name) for name in ["n_shipments", *measures]),
        )
        .select("grouping_mask", *dimensions, "n_shipments", "n_stores", *measures)
    )
