"""Queries for inventory valuation, aging and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators import inventory, lots, policy
from stockledger.period import DEFAULT_PERIOD, Period
from stockledger.queries._inputs import read, read_ledger


def inventory_valuation(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the month-end value of on-hand and in-transit inventory by warehouse and category."""
    return inventory.inventory_valuation(
        read_ledger(spark, data_dir, period), *read(spark, data_dir, "products")
    )


def inventory_turnover(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute inventory turnover per position and identify non-moving stock."""
    return inventory.inventory_turnover(read_ledger(spark, data_dir, period))


def stock_aging(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the age of each position's closing stock."""
    return lots.stock_aging(read_ledger(spark, data_dir, period))


def days_of_cover(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute days of cover per position and day, based on trailing four-week demand."""
    return inventory.days_of_cover(read_ledger(spark, data_dir, period))


def warehouse_utilization(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each warehouse's daily utilization and running count of days over capacity."""
    return inventory.warehouse_utilization(
        read_ledger(spark, data_dir, period), *read(spark, data_dir, "warehouses")
    )


def reorder_alerts(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return an alert each time a position fell to its reorder point, with the days until the next purchase order."""
    return policy.reorder_alerts(read_ledger(spark, data_dir, period))
