"""Forecasting and machine learning queries. Evaluated models use the end of the period as a holdout set."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockledger.models import late_delivery, lead_time, stockout_risk
from stockledger.models import demand_forecast as weekly_demand
from stockledger.models import store_segments as segments
from stockledger.operators import demand
from stockledger.period import DEFAULT_PERIOD, Period
from stockledger.queries._inputs import output_folder, read, read_ledger


def _cutoff_date(period: Period) -> date:
    """Return the train/test cutoff: the start of the last 25% of the period's months."""
    months = period.months()
    return months[len(months) * 3 // 4].start


def intermittent_demand_forecast(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Forecast daily demand per position with Croston's method, which suits slow-moving SKUs."""
    return demand.intermittent_demand_forecast(
        *read(spark, data_dir, "sales_orders"), period
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast each position's demand for the period's last four full weeks, alongside actual demand."""
    training_period = weekly_demand.get_training_period(period)
    [sales_orders] = read(spark, data_dir, "sales_orders")
    return weekly_demand.demand_forecast(
        sales_orders, training_period, output_folder(spark, out_dir)
    )


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a late-delivery model and predict each holdout order's probability of missing its promised date."""
    inputs = read(spark, data_dir, "sales_orders", "delivery_events", "carriers")
    return late_delivery.late_delivery_model(
        *inputs, _cutoff_date(period), output_folder(spark, out_dir)
    )


def lead_time_model(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a model on supplier delivery performance and predict the lead time of each holdout purchase order."""
    inputs = read(spark, data_dir, "purchase_orders", "suppliers")
    return lead_time.lead_time_model(
        *inputs, _cutoff_date(period), output_folder(spark, out_dir)
    )


def stockout_risk_model(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a stockout model and predict each position's risk for each holdout week."""
    ledger = read_ledger(spark, data_dir, period)
    return stockout_risk.stockout_risk_model(
        ledger, _cutoff_date(period), output_folder(spark, out_dir)
    )


def store_segments(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Cluster stores into four segments by the category mix of their orders."""
    inputs = read(spark, data_dir, "sales_orders", "products")
    return segments.store_segments(*inputs, period, output_folder(spark, out_dir))
