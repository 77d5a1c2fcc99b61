"""Filtering and deduplication of the raw rows that affect stock.

Raw tables contain duplicates, invalid quantities and dates outside the period. This module is the single source
of truth for which rows are valid. Columns are pruned before deduplication, so each task drops its local
duplicates and only narrow rows are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.frames import union_by_name
from stockledger.functions.numbers import non_negative
from stockledger.period import Period
from stockledger.schemas import POSITION_KEYS
from stockledger.sources.parquet import Tables

ORDER_COLUMNS = ["order_id", *POSITION_KEYS, "order_date", "requested_qty"]


def is_demand_order(period: Period) -> Column:
    """Return a predicate for sales orders that count as demand: dated in the period, with a positive quantity."""
    return period.contains("order_date") & (F.col("requested_qty") > 0)


def is_receipt(period: Period) -> Column:
    """Return a predicate for purchase orders that add to stock: received in the period, with a positive quantity."""
    return period.contains("received_date") & (F.col("received_qty") > 0)


def demand_rows(sales_orders: DataFrame, period: Period, *extra_cols: str) -> DataFrame:
    """Select ``ORDER_COLUMNS`` and ``extra_cols`` from sales orders that count as demand, keeping duplicates."""
    # Joins infer the not-null filter; applying it here keeps the shuffle identical so all consumers can reuse it.
    return sales_orders.filter(is_demand_order(period) & _has_position()).select(
        *ORDER_COLUMNS, *extra_cols
    )


def demand_orders(
    sales_orders: DataFrame, period: Period, *extra_cols: str
) -> DataFrame:
    """Return deduplicated sales orders that count as demand, with ``ORDER_COLUMNS`` and ``extra_cols``."""
    return demand_rows(sales_orders, period, *extra_cols).distinct()


def receipts(purchase_orders: DataFrame, period: Period, *extra_cols: str) -> DataFrame:
    """Return deduplicated purchase orders that add to stock."""
    columns = ["po_id", *POSITION_KEYS, "received_date", "received_qty", *extra_cols]
    return (
        purchase_orders.filter(is_receipt(period) & _has_position())
        .select(*columns)
        .distinct()
    )


def placed_orders(purchase_orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated purchase orders with a positive ordered quantity, regardless of date."""
    columns = [
        "po_id",
        *POSITION_KEYS,
        "order_date",
        "received_date",
        "ordered_qty",
        *extra_cols,
    ]
    return purchase_orders.filter(F.col("ordered_qty") > 0).select(*columns).distinct()


def referenced_positions(
    purchase_orders: DataFrame, sales_orders: DataFrame
) -> DataFrame:
    """Return the position keys of every purchase and sales row, without filtering or deduplication."""
    return union_by_name(
        [purchase_orders.select(*POSITION_KEYS), sales_orders.select(*POSITION_KEYS)]
    )


def active_keys(purchase_orders: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Return the distinct active positions: those referenced by any purchase or sales row."""
    return referenced_positions(purchase_orders, sales_orders).distinct()


def _has_position() -> Column:
    return F.col("sku_id").isNotNull() & F.col("warehouse_id").isNotNull()


@dataclass(frozen=True)
class Ledger:
    """The three raw tables that determine stock, and the reporting period."""

    opening_stock: DataFrame
    purchase_orders: DataFrame
    sales_orders: DataFrame
    period: Period

    @classmethod
    def of(cls, tables: Tables, period: Period) -> Ledger:
        """Create a ledger from a directory of input tables."""
        return cls(
            *tables.read("opening_stock", "purchase_orders", "sales_orders"), period
        )

    def opening(self) -> DataFrame:
        """Return each listed position's ``opening_qty`` (0 if null or negative), with the period start as ``day``."""
        return self.opening_stock.select(
            *POSITION_KEYS,
            F.lit(self.period.start).alias("day"),
            non_negative("opening_qty").alias("opening_qty"),
        )

    def orders(self, *extra_cols: str) -> DataFrame:
        """Return deduplicated sales orders that count as demand."""
        return demand_orders(self.sales_orders, self.period, *extra_cols)

    def orders_left_out(self, *extra_cols: str) -> DataFrame:
        """Return deduplicated sales orders excluded from demand: outside the period or without a positive quantity."""
        excluded = self.sales_orders.filter(
            ~is_demand_order(self.period) | F.col("requested_qty").isNull()
        )
        return excluded.select(*ORDER_COLUMNS, *extra_cols).distinct()

    def receipts(self, *extra_cols: str) -> DataFrame:
        """Return deduplicated purchase orders that add to stock."""
        return receipts(self.purchase_orders, self.period, *extra_cols)

    def lots(self, *extra_cols: str) -> DataFrame:
        """Return receipts and opening stock (null ``po_id``) as lots with ``lot_date`` and ``lot_qty``."""
        received = self.receipts(*extra_cols).withColumnsRenamed(
            {"received_date": "lot_date", "received_qty": "lot_qty"}
        )
        opening = self.opening().withColumnsRenamed(
            {"day": "lot_date", "opening_qty": "lot_qty"}
        )
        return union_by_name([received, opening.filter(F.col("lot_qty") > 0)])

    def mentions(self) -> DataFrame:
        """Return the position keys of every purchase and sales row."""
        return referenced_positions(self.purchase_orders, self.sales_orders)
