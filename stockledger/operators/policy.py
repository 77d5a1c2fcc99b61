"""Safety stock and reorder points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.frames import union_by_name
from stockledger.functions.dates import days_between
from stockledger.functions.numbers import null_to_zero
from stockledger.operators.ledger import ORDER_COLUMNS, Ledger, active_keys
from stockledger.operators.movements import daily_demand
from stockledger.operators.purchasing import lead_times
from stockledger.operators.running import cumulative_frame
from stockledger.operators.series import position_day_window, position_window
from stockledger.operators.transit import stock_and_transit_days
from stockledger.period import Period
from stockledger.schemas import POSITION_KEYS

# The simple policy assumes an average order covers 30 days of demand, with a floor on the daily rate.
DEFAULT_ORDER_QTY = 5
DAYS_PER_ORDER = 30
MIN_DAILY_DEMAND = 0.5
SAFETY_STOCK_DAYS = 5
REORDER_FACTOR = 1.5

# Z-score (standard normal quantile) for a 95% service level.
SERVICE_Z = 1.645


def mean_order_size(sales_orders: DataFrame) -> DataFrame:
    """Compute ``mean_order_qty`` per position over distinct orders with a positive quantity, regardless of date."""
    orders = (
        sales_orders.filter(F.col("requested_qty") > 0)
        .select(*ORDER_COLUMNS)
        .distinct()
    )
    return orders.groupBy(*POSITION_KEYS).agg(
        F.avg("requested_qty").alias("mean_order_qty")
    )


def attach_demand(
    positions: DataFrame,
    mean_order_sizes: DataFrame,
    default: float = DEFAULT_ORDER_QTY,
) -> DataFrame:
    """Add ``mean_order_qty`` to each position, using ``default`` for positions with no sales."""
    return positions.join(mean_order_sizes, POSITION_KEYS, "left").fillna(
        float(default), ["mean_order_qty"]
    )


def policy_columns(
    mean_order_qty: Column, safety_stock_days: int = SAFETY_STOCK_DAYS
) -> dict[str, Column]:
    """Return ``avg_daily_demand`` rounded to two decimals, and ``safety_stock`` and ``reorder_point`` in whole units."""
    daily_rate = F.greatest(mean_order_qty / DAYS_PER_ORDER, F.lit(MIN_DAILY_DEMAND))
    safety_stock = (daily_rate * safety_stock_days).cast("bigint")
    return {
        "avg_daily_demand": F.floor(daily_rate * 100 + 0.5) / 100,
        "safety_stock": safety_stock,
        "reorder_point": (safety_stock * REORDER_FACTOR).cast("bigint"),
    }


def stock_policy(
    purchase_orders: DataFrame,
    sales_orders: DataFrame,
    safety_stock_days: int = SAFETY_STOCK_DAYS,
) -> DataFrame:
    """Compute the simple policy for every active position from mean order size, ignoring order frequency."""
    demand = attach_demand(
        active_keys(purchase_orders, sales_orders), mean_order_size(sales_orders)
    )
    return demand.withColumns(
        policy_columns(F.col("mean_order_qty"), safety_stock_days)
    )


def with_policy(
    daily: DataFrame, safety_stock_days: int = SAFETY_STOCK_DAYS
) -> DataFrame:
    """Add the simple policy columns to the daily stock ledger, which already contains all required inputs."""
    units = F.sum(F.col("requested_qty") + null_to_zero("other_qty")).over(
        position_window()
    )
    n_orders = F.sum(null_to_zero("n_orders") + null_to_zero("n_other_orders")).over(
        position_window()
    )
    with_mean = daily.withColumn(
        "mean_order_qty",
        F.coalesce(F.try_divide(units, n_orders), F.lit(DEFAULT_ORDER_QTY)),
    )
    return with_mean.withColumns(
        policy_columns(F.col("mean_order_qty"), safety_stock_days)
    )


def reorder_alerts(ledger: Ledger) -> DataFrame:
    """Return the days on which stock plus in-transit quantity fell to or below the reorder point.

    Each alert includes the first purchase order placed on or after that day.
    """
    is_low = F.col("inventory_position") <= F.col("reorder_point")
    alerts = (
        with_policy(stock_and_transit_days(ledger))
        .withColumn(
            "inventory_position", F.col("theoretical_stock") + F.col("in_transit_qty")
        )
        .withColumn(
            "is_alert", is_low & ~F.lag(is_low, 1, False).over(position_day_window())
        )
        .filter("is_alert")
        .select(
            *POSITION_KEYS, "day", "is_alert", "inventory_position", "reorder_point"
        )
    )
    purchase_days = (
        ledger.purchase_orders.filter(
            (F.col("ordered_qty") > 0) & (F.col("order_date") >= ledger.period.start)
        )
        .groupBy(*POSITION_KEYS, F.col("order_date").alias("day"))
        .agg(F.min("po_id").alias("po_id"))
        .select(
            *POSITION_KEYS,
            "day",
            F.lit(False).alias("is_alert"),
            F.struct("day", "po_id").alias("purchase"),
        )
    )
    backfill_window = cumulative_frame(
        position_window().orderBy(F.desc("day"), "is_alert")
    )
    return (
        union_by_name([alerts, purchase_days])
        .withColumn(
            "purchase", F.last("purchase", ignorenulls=True).over(backfill_window)
        )
        .filter("is_alert")
        .select(
            *POSITION_KEYS,
            F.col("day").alias("alert_date"),
            "inventory_position",
            "reorder_point",
            F.col("purchase.po_id").alias("next_po_id"),
            days_between("day", "purchase.day").alias("response_days"),
        )
    )


def service_safety_stock(
    purchase_orders: DataFrame,
    sales_orders: DataFrame,
    period: Period,
    z: float = SERVICE_Z,
) -> DataFrame:
    """Compute safety stock and reorder point for a service level from demand and lead time variability.

    Covers positions with demand and at least two observed lead times. Days without demand count as zeros and
    are included in the variance analytically, without generating rows for them.
    """
    quantity = F.col("requested_qty").cast("double")
    n_active = F.count("*")
    mean_active = F.avg(quantity)
    sum_squared_deviations = n_active * (
        F.var_pop(quantity) + mean_active**2 * (1 - n_active / period.n_days)
    )
    demand_stats = (
        daily_demand(sales_orders, period)
        .groupBy(*POSITION_KEYS)
        .agg(
            (F.sum("requested_qty") / period.n_days).alias("mean_demand"),
            F.sqrt(
                F.try_divide(sum_squared_deviations, F.lit(period.n_days - 1))
            ).alias("sd_demand"),
        )
    )
    lead_time_stats = (
        lead_times(purchase_orders, *POSITION_KEYS)
        .groupBy(*POSITION_KEYS)
        .agg(
            F.avg("lead_days").alias("mean_lead_days"),
            F.stddev_samp("lead_days").alias("sd_lead_days"),
        )
        .filter(F.col("sd_lead_days").isNotNull())
    )
    mean_demand = F.col("mean_demand")
    mean_lead = F.col("mean_lead_days")
    safety_stock = z * F.sqrt(
        mean_lead * F.col("sd_demand") ** 2 + (mean_demand * F.col("sd_lead_days")) ** 2
    )
    return demand_stats.join(lead_time_stats, POSITION_KEYS).withColumns(
        {
            "safety_stock": safety_stock,
            "reorder_point": mean_demand * mean_lead + safety_stock,
        }
    )
