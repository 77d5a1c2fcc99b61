"""Queries for daily stock movements, book stock, in-transit inventory and stock policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger import frames
from stockledger.operators import ledger, movements, policy, series, stock, transit
from stockledger.operators.numbering import sort_snapshots as in_snapshot_order
from stockledger.period import DEFAULT_PERIOD, Period
from stockledger.plans import derive
from stockledger.plans.event_export import with_file_order
from stockledger.plans.month_close import MonthlyCloseStore
from stockledger.queries._inputs import output_folder, read, read_ledger
from stockledger.sources.parquet import Tables, write_table
from stockledger.streaming.arrivals import replay_as_stream
from stockledger.streaming.snapshots import SnapshotRestatement


def active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct positions tracked by the ledger: those on any purchase or sales order."""
    return ledger.active_keys(*read(spark, data_dir, "purchase_orders", "sales_orders"))


def daily_spine(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build a date spine for joining daily series, with one row per active position and day of the period."""
    return series.daily_spine(active_keys(spark, data_dir), period)


def clip_to_period(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the distinct sales orders dated within the period."""
    return frames.clip_to_period(
        *read(spark, data_dir, "sales_orders"), "order_date", period
    ).distinct()


def daily_receipts(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate receipt counts and units per position and day, omitting days without receipts."""
    return movements.daily_receipts(*read(spark, data_dir, "purchase_orders"), period)


def daily_demand(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate order counts and units per position and day, omitting days without orders."""
    return movements.daily_demand(*read(spark, data_dir, "sales_orders"), period)


def gap_fill(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return daily demand per active position with missing days zero-filled, as forecasting tools expect."""
    stock_ledger = read_ledger(spark, data_dir, period)
    return series.gap_fill(
        stock_ledger.mentions(),
        [movements.demand_events(stock_ledger.sales_orders, period)],
        period,
    )


def daily_movements(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return receipts and demand for every active position and day."""
    return movements.daily_movements(
        *read(spark, data_dir, "purchase_orders", "sales_orders"), period
    )


def daily_stock(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute closing book stock for every active position and day."""
    return stock.daily_stock(read_ledger(spark, data_dir, period))


def sort_snapshots(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Write daily stock sorted by SKU, warehouse and date, and return each row with its ordinal in the files."""
    stock_days_df = stock.stock_days(read_ledger(spark, data_dir, period))
    sorted_df = stock.explode_stock_days(in_snapshot_order(stock_days_df, "day"))
    return with_file_order(
        write_table(sorted_df, f"{output_folder(spark, out_dir)}/daily_stock")
    )


def transit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed in-transit quantity deltas for each purchase order's placement and receipt."""
    return transit.transit_events(*read(spark, data_dir, "purchase_orders"))


def daily_transit_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net change in in-transit units per position and day, omitting days without a change."""
    return transit.daily_transit_delta(*read(spark, data_dir, "purchase_orders"))


def in_transit(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the units in transit from suppliers for every active position and day."""
    return transit.in_transit(
        *read(spark, data_dir, "purchase_orders", "sales_orders"), period
    )


def mean_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sales order size per position."""
    return policy.mean_order_size(*read(spark, data_dir, "sales_orders"))


def attach_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each active position with its mean order size, using a default for positions with no sales."""
    return policy.attach_demand(
        active_keys(spark, data_dir), mean_order_size(spark, data_dir)
    )


def stock_policy(
    spark: SparkSession,
    data_dir: str,
    safety_stock_days: int = policy.SAFETY_STOCK_DAYS,
) -> DataFrame:
    """Compute each active position's safety stock and reorder point using the order-size heuristic."""
    return policy.stock_policy(
        *read(spark, data_dir, "purchase_orders", "sales_orders"), safety_stock_days
    )


def inventory_snapshots(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
    strict: bool = False,
    safety_stock_days: int = policy.SAFETY_STOCK_DAYS,
) -> DataFrame:
    """Write daily inventory snapshots combining stock, policy, in-transit units, ABC class and physical counts."""
    inputs = read(spark, data_dir, "products", "count_observations")
    output_path = output_folder(spark, out_dir)
    return derive.write_snapshots(
        read_ledger(spark, data_dir, period),
        *inputs,
        output_path,
        strict,
        safety_stock_days,
    )


def incremental_month_close(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Close each open month incrementally from the previous month's close, and return all stored closes."""
    closes = MonthlyCloseStore(
        read_ledger(spark, data_dir, period),
        f"{output_folder(spark, out_dir)}/month_closes",
    )
    closes.catch_up()
    return closes.read()


def restate_snapshots(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Restate the stored inventory snapshots for purchase order changes, and report every day that changed."""
    tables = Tables(spark, data_dir)
    output_path = output_folder(spark, out_dir)
    job = SnapshotRestatement(
        output_path,
        ledger.Ledger.of(tables, period),
        *tables.read("products", "count_observations"),
    )
    return job.run(replay_as_stream(tables, "po_changes", output_path))
