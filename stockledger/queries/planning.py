"""Queries for planning stock levels, transfers and replenishment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.models import joint_replenishment, order_cycles
from stockledger.models import store_reassignment as reassignment
from stockledger.operators import backtests, inventory, policy
from stockledger.period import DEFAULT_PERIOD, Period
from stockledger.queries._inputs import read, read_ledger


def service_safety_stock(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the safety stock and reorder point for a 95% service level from demand and lead time variability."""
    return policy.service_safety_stock(
        *read(spark, data_dir, "purchase_orders", "sales_orders"), period
    )


def projected_stock(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Project which positions will have a shortage in the four weeks after the period, and when."""
    return inventory.projected_stock(read_ledger(spark, data_dir, period))


def transfer_proposals(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Propose transfers that cover one warehouse's closing shortage of a SKU with another's surplus."""
    return inventory.transfer_proposals(read_ledger(spark, data_dir, period))


def reorder_policy_backtest(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Backtest a reorder-point policy against actual demand and return the resulting service and stock levels."""
    inputs = read(
        spark, data_dir, "opening_stock", "sales_orders", "products", "suppliers"
    )
    return backtests.reorder_policy_backtest(*inputs, period)


def base_stock_search(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find the minimum base-stock level at which each position would have reached a 95% fill rate."""
    return backtests.base_stock_search(
        *read(spark, data_dir, "sales_orders", "products", "suppliers"), period
    )


def store_reassignment(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    min_saving: float = 0.0,
) -> DataFrame:
    """Assign each store to a warehouse to reduce freight distance, subject to warehouse capacity."""
    table_names = [
        "stores",
        "warehouses",
        "store_lanes",
        "products",
        "sales_orders",
        "delivery_events",
    ]
    return reassignment.store_reassignment(
        *read(spark, data_dir, *table_names), period, min_saving=min_saving
    )


def joint_replenishment_plan(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Replan the period's purchases for actual demand, with shared order dates and subject to warehouse capacity."""
    master_tables = read(
        spark, data_dir, "products", "suppliers", "supplier_costs", "warehouses"
    )
    return order_cycles.joint_replenishment_plan(
        read_ledger(spark, data_dir, period), *master_tables
    )


def next_quarter_purchases(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Plan next quarter's purchases, with shared order dates per supplier and subject to warehouse capacity."""
    master_tables = read(
        spark, data_dir, "products", "suppliers", "supplier_costs", "warehouses"
    )
    return joint_replenishment.next_quarter_purchases(
        read_ledger(spark, data_dir, period), *master_tables
    )
