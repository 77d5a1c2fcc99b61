"""Streaming jobs that replay the stored tables until all available rows are processed.

Rerunning with the same ``out_dir`` resumes the job and ingests the rows added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.period import DEFAULT_PERIOD, Period
from stockledger.queries._inputs import output_folder, read
from stockledger.queries.counts import expected_count
from stockledger.sources.parquet import Tables
from stockledger.streaming.arrivals import replay_as_stream
from stockledger.streaming.deliveries import DeliveryBreaches, DeliveryStatus
from stockledger.streaming.job import StreamJob
from stockledger.streaming.orders import OrderIntake, OrderSessions, RollingDemand
from stockledger.streaming.purchasing import OpenPurchaseBalance
from stockledger.streaming.stock import CountAlerts, StockBalance


def _run_backfill(job: StreamJob, data_dir: str, *table_names: str) -> DataFrame:
    return job.run(
        *(
            replay_as_stream(Tables(job.spark, data_dir), name, job.folder)
            for name in table_names
        )
    )


def stream_order_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming sales orders and accept or quarantine each exactly once."""
    job = OrderIntake(
        spark,
        output_folder(spark, out_dir),
        *read(spark, data_dir, "products", "stores"),
    )
    return _run_backfill(job, data_dir, "sales_orders")


def stream_rolling_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate each position's demand over four-week sliding windows with a one-week slide."""
    return _run_backfill(
        RollingDemand(spark, output_folder(spark, out_dir)), data_dir, "sales_orders"
    )


def stream_order_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group each store's orders into sessions so that they can be picked and shipped together."""
    return _run_backfill(
        OrderSessions(spark, output_folder(spark, out_dir)), data_dir, "sales_orders"
    )


def stream_stock_balance(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain each position's stock balance from incoming receipts and orders, including backdated ones."""
    job = StockBalance(
        spark,
        output_folder(spark, out_dir),
        *read(spark, data_dir, "opening_stock"),
        period,
    )
    return _run_backfill(job, data_dir, "purchase_orders", "sales_orders")


def stream_count_alerts(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Emit an alert for each incoming physical count that deviates from the expected quantity beyond tolerance."""
    job = CountAlerts(
        spark, output_folder(spark, out_dir), expected_count(spark, data_dir, period)
    )
    return _run_backfill(job, data_dir, "count_observations")


def stream_delivery_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each order's delivery status from delivery events, which may arrive out of order."""
    return _run_backfill(
        DeliveryStatus(spark, output_folder(spark, out_dir)),
        data_dir,
        "delivery_events",
    )


def stream_delivery_breaches(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Flag orders with no delivery confirmation within two days of the promised date."""
    job = DeliveryBreaches(spark, output_folder(spark, out_dir), period)
    return _run_backfill(job, data_dir, "sales_orders", "delivery_events")


def stream_open_po_balance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each position's on-order quantity as purchase orders are created, updated and cancelled."""
    job = OpenPurchaseBalance(
        spark, output_folder(spark, out_dir), *read(spark, data_dir, "purchase_orders")
    )
    return _run_backfill(job, data_dir, "po_changes")
