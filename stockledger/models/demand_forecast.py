"""Weekly demand forecast per position, optimized for absolute error.

Weekly demand is modelled as order rate times mean order size. The order rate is exponentially smoothed per SKU,
where seasonality, launches and discontinuations show up sooner than in a single warehouse, then allocated to
positions by their share of orders. The median minimizes absolute error and lies a fraction of an order below the
mean. That gap and the decay factor are tuned by backtesting on the last training weeks.
"""

from __future__ import annotations

import math
from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.numbers import null_to_zero
from stockledger.models.quality import prediction_errors
from stockledger.operators.ledger import demand_orders
from stockledger.period import Period
from stockledger.schemas import POSITION_KEYS
from stockledger.sources.parquet import write_table
from stockledger.sources.scratch import materialize

HORIZON_WEEKS = 4

# Hyperparameter grid: the weekly decay factor, and the gap between mean and median demand, measured in orders.
_DECAYS = (0.5, 0.65, 0.75, 0.85, 0.92)
_MEDIAN_GAPS = (0.2, 0.35, 0.5, 0.65)

# A SKU is treated as discontinued once more than this many orders would have been expected since its last one.
_DISCONTINUED_AFTER_ORDERS = 5


def _weekly_demand(
    sales_orders: DataFrame, training_period: Period, n_weeks: int
) -> DataFrame:
    """Aggregate orders and units per position and ``week`` (0 = first forecast week, -1 = last training week)."""
    horizon = training_period.following(7 * n_weeks)
    week = F.floor(F.datediff("order_date", F.lit(horizon.start)) / 7).cast("int")
    return (
        demand_orders(sales_orders, Period(training_period.start, horizon.end))
        .groupBy(*POSITION_KEYS, week.alias("week"))
        .agg(F.count("*").alias("n_orders"), F.sum("requested_qty").alias("qty"))
    )


def _smoothed_order_rates(history: DataFrame, decays: tuple[float, ...]) -> DataFrame:
    """Compute the smoothed weekly order rate since launch per SKU and ``decay``, capping promotional spikes."""
    sku_window = Window.partitionBy("sku_id", "decay")
    decay = F.col("decay")
    n_orders = F.col("n_orders")
    weight = (
        decay ** (-1 - F.col("week"))
        * (1 - decay)
        / (1 - decay ** -F.min("week").over(sku_window))
    )
    uncapped_rate = F.sum(F.col("weight") * n_orders).over(sku_window)
    smoothed_rate = F.sum(F.col("weight") * F.col("usual_orders"))
    inactive_weeks = -1 - F.max("week")
    active_weeks = F.max("week") - F.min("week") + 1
    is_discontinued = (
        inactive_weeks * (F.sum(n_orders) - 1) / active_weeks
        > _DISCONTINUED_AFTER_ORDERS
    )
    return (
        history.groupBy("sku_id", "week")
        .agg(F.sum(n_orders).alias("n_orders"))
        .withColumn("decay", F.explode(F.lit(list(decays))))
        .withColumn("weight", weight)
        .withColumn(
            "usual_orders",
            F.least(n_orders, uncapped_rate + 2 * F.sqrt(uncapped_rate) + 1),
        )
        .groupBy("sku_id", "decay")
        .agg(
            F.when(is_discontinued, 0)
            .otherwise(F.round(smoothed_rate, 6))
            .alias("sku_rate"),
            F.sum(n_orders).alias("sku_orders"),
        )
    )


def _build_forecast_inputs(
    weekly_demand: DataFrame, decays: tuple[float, ...], n_weeks: int
) -> DataFrame:
    """Build the forecast inputs and ``actual_qty`` per decay and forecast week for each position with history."""
    week = F.col("week")

    def sum_if(col_name: str, condition: Column) -> Column:
        return null_to_zero(F.sum(F.when(condition, F.col(col_name))))

    positions = weekly_demand.groupBy(*POSITION_KEYS).agg(
        sum_if("n_orders", week < 0).alias("n_orders"),
        sum_if("qty", week < 0).alias("qty"),
        sum_if("qty", week == -1).alias("last_week_qty"),
        F.array(*(sum_if("qty", week == offset) for offset in range(n_weeks))).alias(
            "actuals"
        ),
    )
    return (
        positions.filter(F.col("n_orders") > 0)
        .join(_smoothed_order_rates(weekly_demand.filter(week < 0), decays), "sku_id")
        .select("*", F.posexplode("actuals").alias("week", "actual_qty"))
    )


def _median_demand(median_gap: float) -> Column:
    """Estimate median weekly demand. Below an order rate of ln 2 most weeks have no orders, so the median is 0."""
    rate = F.col("sku_rate") * F.col("n_orders") / F.col("sku_orders")
    return F.when(
        rate > math.log(2), (rate - median_gap) * F.col("qty") / F.col("n_orders")
    ).otherwise(0.0)


def _tune_hyperparameters(
    weekly_demand: DataFrame, n_weeks: int
) -> tuple[float, float]:
    """Return the decay and median gap with the lowest backtest error over the last ``n_weeks`` training weeks."""
    backtest = weekly_demand.filter(F.col("week") < 0).withColumn(
        "week", F.col("week") + n_weeks
    )
    errors = [
        F.sum(F.abs(_median_demand(gap) - F.col("actual_qty")).cast("decimal(28,3)"))
        for gap in _MEDIAN_GAPS
    ]
    errors_by_decay = dict(
        _build_forecast_inputs(backtest, _DECAYS, n_weeks)
        .groupBy("decay")
        .agg(F.array(*errors))
        .collect()
    )

    def get_error(params: tuple[float, float]) -> float:
        decay, gap = params
        return errors_by_decay[decay][_MEDIAN_GAPS.index(gap)] if errors_by_decay else 0

    return min(product(_DECAYS, _MEDIAN_GAPS), key=get_error)


def get_training_period(period: Period, n_weeks: int = HORIZON_WEEKS) -> Period:
    """Return the training period, holding out the last ``n_weeks`` full Monday-to-Sunday weeks."""
    last_day = period.end - timedelta(days=period.end.isoweekday() % 7, weeks=n_weeks)
    if last_day < period.start:
        raise ValueError(f"the period is too short to hold out {n_weeks} whole weeks")
    return Period(period.start, last_day)


def demand_forecast(
    sales_orders: DataFrame,
    training_period: Period,
    folder: str,
    n_weeks: int = HORIZON_WEEKS,
) -> DataFrame:
    """Forecast the weeks after ``training_period``; write ``forecasts`` and their ``quality`` against two baselines."""
    weekly_demand = materialize(_weekly_demand(sales_orders, training_period, n_weeks))
    decay, median_gap = _tune_hyperparameters(weekly_demand, n_weeks)
    forecasts = _build_forecast_inputs(weekly_demand, (decay,), n_weeks).select(
        *POSITION_KEYS,
        F.date_add(F.lit(training_period.end), 1 + 7 * F.col("week")).alias(
            "week_start"
        ),
        "actual_qty",
        _median_demand(median_gap).alias("forecast_qty"),
        (F.col("qty") * 7 / training_period.n_days).alias("mean_week_qty"),
        "last_week_qty",
    )
    saved_forecasts = write_table(forecasts, f"{folder}/forecasts")
    baseline_cols = ["mean_week_qty", "last_week_qty"]
    write_table(
        prediction_errors(
            saved_forecasts, "actual_qty", ["forecast_qty", *baseline_cols]
        ),
        f"{folder}/quality",
    )
    return saved_forecasts.drop(*baseline_cols)
