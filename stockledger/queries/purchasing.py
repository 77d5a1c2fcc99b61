"""Queries for suppliers and purchase orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators import changes, lookups, purchasing
from stockledger.period import DEFAULT_PERIOD, Period
from stockledger.queries._inputs import output_folder, read
from stockledger.sources.parquet import Tables, write_table
from stockledger.streaming.arrivals import replay_as_stream
from stockledger.streaming.purchasing import PurchaseOrderMerge


def attach_supplier(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Join each product with its primary supplier's declared reliability and lead time."""
    return lookups.attach_supplier(
        *read(spark, data_dir, "products", "suppliers"), strict
    )


def promise_date(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Compare each purchase order's promised date with the standard terms of its SKU's primary supplier."""
    return purchasing.promise_date(
        *read(spark, data_dir, "purchase_orders", "products", "suppliers"), strict
    )


def replenishment_calendar(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    n_orders: int = purchasing.ORDERS_PER_PERIOD,
) -> DataFrame:
    """Generate evenly spaced order dates for each SKU so that the last delivery falls within the period."""
    return purchasing.replenishment_calendar(
        *read(spark, data_dir, "products", "suppliers"), period, n_orders
    )


def classify_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each receipt was on time and in full, and report any delay or shortfall."""
    return purchasing.classify_receipts(*read(spark, data_dir, "purchase_orders")).drop(
        "received_date"
    )


def supplier_otif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supplier's actual on-time-in-full (OTIF) rate with its declared reliability."""
    return purchasing.supplier_otif(
        *read(spark, data_dir, "purchase_orders", "suppliers")
    )


def supplier_otif_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supplier's OTIF rate over the last 90 days with the prior 90 days to detect a decline."""
    return purchasing.supplier_otif_trend(*read(spark, data_dir, "purchase_orders"))


def supplier_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supplier's actual and promised lead times."""
    return purchasing.supplier_lead_time(
        *read(spark, data_dir, "purchase_orders", "suppliers")
    )


def open_po_aging(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report each supplier's open purchase order balance at each month end and how overdue it was."""
    return purchasing.open_po_aging(*read(spark, data_dir, "purchase_orders"), period)


def merge_po_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the purchase orders, merge their CDC feed in micro-batches, and return the merged table."""
    output_path = output_folder(spark, out_dir)
    job = PurchaseOrderMerge(
        spark, output_path, *read(spark, data_dir, "purchase_orders")
    )
    return job.run(replay_as_stream(Tables(spark, data_dir), "po_changes", output_path))


def po_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each purchase order's version history, for auditing promised date changes and receipt corrections."""
    history = changes.po_version_history(
        *read(spark, data_dir, "purchase_orders", "po_changes")
    )
    return write_table(history, f"{output_folder(spark, out_dir)}/po_history")
