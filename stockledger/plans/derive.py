"""Jobs that each build and write one of the four fact tables, along with a table of its data quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.operators import counts, orders, snapshots
from stockledger.operators.ledger import Ledger
from stockledger.operators.lookups import require_known_ids, find_unknown_ids
from stockledger.operators.policy import SAFETY_STOCK_DAYS
from stockledger.operators.validation import bad_quantities
from stockledger.sources.parquet import write_table, write_tables
from stockledger.sources.scratch import with_shuffle_reuse


def write_snapshots(
    ledger: Ledger,
    products: DataFrame,
    count_observations: DataFrame,
    folder: str,
    strict: bool = False,
    safety_stock_days: int = SAFETY_STOCK_DAYS,
) -> DataFrame:
    """Store ``inventory_snapshots`` and the ``unlisted_skus`` among them; in strict mode those are an error."""
    if strict:
        require_known_ids(ledger.mentions(), products, "sku_id")
    daily_stock = snapshots.snapshot_days(
        ledger, products, count_observations, safety_stock_days
    )
    inventory = write_table(
        snapshots.inventory_snapshots(daily_stock), f"{folder}/inventory_snapshots"
    )
    unknown_skus = find_unknown_ids(
        inventory.filter(F.col("curve").isNull()), products, "sku_id"
    )
    write_table(unknown_skus, f"{folder}/unlisted_skus")
    return inventory


def write_resolved_orders(
    ledger: Ledger, delivery_events: DataFrame, folder: str
) -> DataFrame:
    """Write ``resolved_orders`` and list orders with a null or negative quantity in ``bad_orders``."""
    tracked = orders.tracked_orders(ledger, delivery_events, "actual_delivery_date")
    outputs = {
        "resolved_orders": orders.resolve_orders(ledger, tracked),
        "bad_orders": bad_quantities(ledger.sales_orders, "requested_qty"),
    }
    return write_tables(outputs, folder)["resolved_orders"]


def write_physical_counts(
    ledger: Ledger, products: DataFrame, count_observations: DataFrame, folder: str
) -> DataFrame:
    """Write ``physical_counts`` and list rejected observations in ``rejected_counts``."""
    outputs = {
        "physical_counts": counts.record_counts(ledger, products, count_observations),
        "rejected_counts": counts.rejected_counts(
            count_observations, ledger.mentions(), ledger.period
        ),
    }
    return write_tables(outputs, folder)["physical_counts"]


def write_shipments(
    ledger: Ledger, delivery_events: DataFrame, carriers: DataFrame, folder: str
) -> DataFrame:
    """Write ``shipments`` and list the unknown carriers they reference in ``unlisted_carriers``."""
    tracked = with_shuffle_reuse(
        orders.tracked_orders(ledger, delivery_events, *orders.REPORT_COLUMNS)
    )
    shipments = write_table(orders.build_shipments(tracked), f"{folder}/shipments")
    shipments_with_carrier = shipments.filter(F.col("carrier_id").isNotNull())
    write_table(
        find_unknown_ids(shipments_with_carrier, carriers, "carrier_id"),
        f"{folder}/unlisted_carriers",
    )
    return shipments
