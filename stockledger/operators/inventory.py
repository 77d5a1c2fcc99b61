"""Inventory valuation, turnover, days of cover and rebalancing between warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.frames import explode_variants
from stockledger.functions.numbers import MONEY, null_to_zero, value_at_cost
from stockledger.operators.ledger import Ledger, placed_orders
from stockledger.operators.lookups import attach_product
from stockledger.operators.movements import demand_events
from stockledger.operators.queues import match_queues
from stockledger.operators.running import accumulate, cumulative_frame, total_before
from stockledger.operators.series import (
    position_day_window,
    closing_value,
    daily_spine,
    explode_days,
    explode_month_ends,
    span_days,
    total_by_day,
    total_to_date,
)
from stockledger.operators.stock import stock_days, with_stock
from stockledger.operators.transit import stock_and_transit_days
from stockledger.period import Period
from stockledger.schemas import POSITION_KEYS
from stockledger.sources.scratch import materialize

# Lookback window for estimating the current demand rate.
RECENT_DAYS = 28

# Stock is flagged as dead after this many days with no units issued.
DEAD_STOCK_DAYS = 90


def inventory_valuation(ledger: Ledger, products: DataFrame) -> DataFrame:
    """Compute the month-end value of on-hand and in-transit stock per warehouse and category, with subtotals."""
    month_ends = explode_month_ends(stock_and_transit_days(ledger), "month_end")
    dimensions = ["month_end", "warehouse_id", "category"]
    row_level = (
        F.when(F.grouping("warehouse_id") == 1, "total")
        .when(F.grouping("category") == 1, "warehouse")
        .otherwise("category")
    )
    stock = F.col("theoretical_stock")
    measures = {
        "stock_qty": F.sum(stock),
        "stock_value": F.sum(value_at_cost(stock)).cast(MONEY),
        "transit_value": F.sum(value_at_cost("in_transit_qty")).cast(MONEY),
        "unpriced_qty": F.sum(F.when(F.col("unit_cost").isNull(), stock).otherwise(0)),
    }
    return (
        attach_product(month_ends, products, "category", "unit_cost")
        .groupingSets([dimensions, dimensions[:2], dimensions[:1]], *dimensions)
        .agg(
            row_level.alias("row_level"),
            *(expr.alias(name) for name, expr in measures.items()),
        )
        .select("month_end", "row_level", "warehouse_id", "category", *measures)
    )


def inventory_turnover(
    ledger: Ledger, dead_stock_days: int = DEAD_STOCK_DAYS
) -> DataFrame:
    """Compute each position's inventory turns over the period and flag dead stock."""
    has_recent_issue = F.coalesce(
        ledger.period.last(dead_stock_days).contains("last_issue_date"), F.lit(False)
    )
    mean_stock = F.sum(F.col("theoretical_stock") * span_days()) / ledger.period.n_days
    return (
        stock_days(ledger)
        .groupBy(*POSITION_KEYS)
        .agg(
            mean_stock.alias("mean_stock"),
            closing_value("theoretical_stock").alias("closing_qty"),
            F.sum("fulfilled_qty").alias("fulfilled_qty"),
            F.try_divide(F.sum("fulfilled_qty"), mean_stock).alias("turns"),
            F.max(F.when(F.col("fulfilled_qty") > 0, F.col("day"))).alias(
                "last_issue_date"
            ),
        )
        .withColumn("is_dead", (F.col("closing_qty") > 0) & ~has_recent_issue)
    )


def _with_recent_demand(days: DataFrame, period: Period, recent_days: int) -> DataFrame:
    """Return date spans with constant stock, in-transit quantity and ``recent_qty`` (rolling ``recent_days`` demand).

    Demand is added on entering the window and subtracted on leaving it, so days without events need not be sorted.
    """
    balance_cols = ("theoretical_stock", "in_transit_qty")
    demand = F.col("requested_qty")
    entry_event = {
        "day": F.col("day"),
        "change_qty": demand,
        **{name: F.col(name) for name in balance_cols},
    }
    expiry_event = {
        "day": F.when(demand != 0, F.date_add("day", recent_days)),
        "change_qty": -demand,
    }
    deltas = explode_variants(days, POSITION_KEYS, [entry_event, expiry_event]).filter(
        F.col("day") <= period.end
    )
    spans = deltas.select(
        *POSITION_KEYS,
        "day",
        F.coalesce(
            F.date_sub(F.lead("day").over(position_day_window()), 1), F.lit(period.end)
        ).alias("last_day"),
        total_to_date("change_qty").alias("recent_qty"),
        *(
            F.last(name, ignorenulls=True)
            .over(cumulative_frame(position_day_window()))
            .alias(name)
            for name in balance_cols
        ),
    )
    # When two deltas fall on the same day, keep the second: only its running total includes both.
    return spans.filter(F.col("last_day") >= F.col("day"))


def days_of_cover(ledger: Ledger, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Compute how many days stock would last at the recent demand rate, per position and day."""
    days = _with_recent_demand(
        stock_and_transit_days(ledger), ledger.period, recent_days
    )
    n_days = F.least(
        F.datediff("snapshot_date", F.lit(ledger.period.eve)), F.lit(recent_days)
    )
    stock = F.col("theoretical_stock")
    return explode_days(days).select(
        *POSITION_KEYS,
        "snapshot_date",
        stock,
        "recent_qty",
        F.try_divide(stock * n_days, "recent_qty").alias("cover_days"),
        F.try_divide((stock + F.col("in_transit_qty")) * n_days, "recent_qty").alias(
            "cover_with_transit_days"
        ),
    )


def warehouse_utilization(ledger: Ledger, warehouses: DataFrame) -> DataFrame:
    """Compute daily utilization and consecutive days over capacity for every warehouse in ``warehouses``.

    Only position-level deltas are summed, so days without events are filled in at warehouse grain only.
    """
    period = ledger.period
    stock = F.col("theoretical_stock")
    measures = {"stock_qty": stock, "n_stocked_skus": (stock > 0).cast("bigint")}
    deltas = (
        stock_days(ledger)
        .withColumns(
            {
                name: expr - F.lag(expr, 1, 0).over(position_day_window())
                for name, expr in measures.items()
            }
        )
        .groupBy("warehouse_id", F.col("day").alias("snapshot_date"))
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    running_window = cumulative_frame(
        Window.partitionBy("warehouse_id").orderBy("snapshot_date")
    )
    capacity = F.col("capacity_units")
    last_within_capacity = F.max(
        F.when(F.col("stock_qty") <= capacity, F.col("snapshot_date"))
    ).over(running_window)
    days_over = F.datediff(
        "snapshot_date", F.coalesce(last_within_capacity, F.lit(period.eve))
    ).cast("bigint")
    return (
        daily_spine(warehouses.select("warehouse_id", "capacity_units"), period)
        .join(deltas, ["warehouse_id", "snapshot_date"], "left")
        .withColumns(
            {name: null_to_zero(F.sum(name).over(running_window)) for name in measures}
        )
        .withColumns(
            {
                "utilization": F.when(capacity > 0, F.col("stock_qty") / capacity),
                "days_over_capacity": F.when(capacity > 0, days_over),
            }
        )
        .drop("capacity_units")
    )


def expected_arrivals(ledger: Ledger, n_days: int) -> DataFrame:
    """Return receipt events for purchase orders open at period end and promised within the next ``n_days``."""
    end = ledger.period.end
    is_open = (F.col("order_date") <= end) & (
        F.col("received_date").isNull() | (F.col("received_date") > end)
    )
    return (
        placed_orders(ledger.purchase_orders, "promised_date")
        .filter(is_open & ledger.period.following(n_days).contains("promised_date"))
        .select(
            *POSITION_KEYS,
            F.col("promised_date").alias("day"),
            F.col("ordered_qty").alias("received_qty"),
        )
    )


def projected_stock(ledger: Ledger, n_days: int = RECENT_DAYS) -> DataFrame:
    """Project stock ``n_days`` past the period, assuming open purchases arrive as promised and recent demand repeats."""
    horizon = ledger.period.following(n_days)
    opening = (
        stock_days(ledger)
        .groupBy(*POSITION_KEYS)
        .agg(
            F.lit(horizon.start).alias("day"),
            closing_value("theoretical_stock").alias("opening_qty"),
        )
    )
    recent_demand = demand_events(ledger.sales_orders, horizon.preceding(n_days))
    projected_demand = recent_demand.withColumn("day", F.date_add("day", n_days))
    return (
        with_stock(
            total_by_day([opening, expected_arrivals(ledger, n_days), projected_demand])
        )
        .groupBy(*POSITION_KEYS)
        .agg(
            F.sum("opening_qty").alias("closing_qty"),
            F.sum("received_qty").alias("arriving_qty"),
            closing_value("theoretical_stock").alias("projected_qty"),
            F.sum("lost_qty").alias("shortfall_qty"),
            F.min(F.when(F.col("lost_qty") > 0, F.col("day"))).alias(
                "first_short_date"
            ),
        )
    )


def transfer_proposals(ledger: Ledger, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Propose transfers that match each SKU's closing surpluses to warehouse deficits, largest first on both sides.

    A position's target stock is its recent demand. Surpluses use on-hand stock only; deficits net out in-transit stock.
    """
    target = null_to_zero(
        F.sum(
            F.when(
                ledger.period.last(recent_days).contains("day"), F.col("requested_qty")
            )
        )
    )
    surplus = closing_value("theoretical_stock") - target
    deficit = -surplus - closing_value("in_transit_qty")
    imbalances = materialize(
        stock_and_transit_days(ledger)
        .groupBy(*POSITION_KEYS)
        .agg((surplus > 0).alias("is_donor"), F.greatest(surplus, deficit).alias("qty"))
        .filter(F.col("qty") > 0)
    )
    queued = materialize(
        accumulate(
            imbalances,
            ["sku_id", "is_donor"],
            order=[F.desc("qty"), "warehouse_id"],
            cuts=[-F.col("qty")],
            ahead=total_before(F.col("qty")),
        )
    )
    return match_queues(
        queued.filter(~F.col("is_donor")), queued.filter("is_donor"), ["sku_id"]
    ).select(
        "sku_id",
        F.col("giver.warehouse_id").alias("from_warehouse_id"),
        F.col("taker.warehouse_id").alias("to_warehouse_id"),
        F.col("matched_qty").alias("transfer_qty"),
    )
