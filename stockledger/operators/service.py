"""Store service-level metrics: fill rates, stockouts and lost sales attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.frames import join_aggregate, union_by_name
from stockledger.functions.dates import days_between, month_start
from stockledger.functions.numbers import null_to_zero, value_at_cost
from stockledger.operators.allocation import POSITION_DAY, allocate_orders
from stockledger.operators.deliveries import delay_days
from stockledger.operators.ledger import ORDER_COLUMNS, Ledger, demand_orders
from stockledger.operators.lookups import attach_product
from stockledger.operators.orders import is_served, tracked_orders
from stockledger.operators.purchasing import otif_rates, overdue_days
from stockledger.operators.running import accumulate, id_split_keys, total_before
from stockledger.operators.series import total_to_date
from stockledger.operators.stock import stock_days
from stockledger.schemas import POSITION_KEYS
from stockledger.sources.scratch import materialize

OUTCOMES = ["unserved", "short", "unconfirmed", "late", "perfect"]


def _lost_qty() -> Column:
    return F.col("requested_qty") - F.col("fulfilled_qty")


def _short_orders(ledger: Ledger) -> DataFrame:
    return allocate_orders(ledger).filter(_lost_qty() > 0)


def fill_rate(allocations: DataFrame) -> DataFrame:
    """Compute the unit fill rate and lost demand per warehouse and month."""
    requested = F.sum("requested_qty")
    fulfilled = F.sum("fulfilled_qty")
    return allocations.groupBy(
        "warehouse_id", month_start("order_date").alias("month_start")
    ).agg(
        F.count("*").alias("n_orders"),
        requested.alias("requested_qty"),
        fulfilled.alias("fulfilled_qty"),
        (requested - fulfilled).alias("lost_qty"),
        (fulfilled / requested).alias("fill_rate"),
        F.count_if(_lost_qty() > 0).alias("n_stockout_orders"),
    )


def store_service_level(ledger: Ledger, delivery_events: DataFrame) -> DataFrame:
    """Compute on-time, in-full and OTIF rates per store. An unserved order fails all three."""
    on_time = F.coalesce(delay_days() <= 0, F.lit(False))
    return (
        tracked_orders(ledger, delivery_events, "actual_delivery_date")
        .groupBy("store_id")
        .agg(F.count("*").alias("n_orders"), *otif_rates(on_time, _lost_qty() == 0))
    )


def order_outcomes(
    ledger: Ledger, delivery_events: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute the perfect-order rate per store region and month, counting each failure under its first cause."""
    outcome = (
        F.when(~is_served(), "unserved")
        .when(_lost_qty() > 0, "short")
        .when(delay_days().isNull(), "unconfirmed")
        .when(delay_days() > 0, "late")
        .otherwise("perfect")
    )
    counts = {
        "n_orders": F.count("*"),
        **{f"n_{name}": F.count_if(F.col("outcome") == name) for name in OUTCOMES},
    }
    per_store = (
        tracked_orders(ledger, delivery_events, "actual_delivery_date")
        .withColumn("outcome", outcome)
        .groupBy("store_id", month_start("order_date").alias("month_start"))
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return (
        per_store.join(
            stores.select("store_id", F.col("region").alias("store_region")),
            "store_id",
            "left",
        )
        .groupBy("store_region", "month_start")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .withColumn("perfect_rate", F.col("n_perfect") / F.col("n_orders"))
    )


def _filled_before_stockout(ledger: Ledger, stockout_days: DataFrame) -> DataFrame:
    """Return the orders that were filled in full on a day with lost demand, with their ``episode``."""
    partial_fill_days = stockout_days.filter(
        (F.col("fulfilled_qty") > 0) & (F.col("lost_qty") > 0) & (F.col("n_orders") > 1)
    )
    days = partial_fill_days.select(
        *POSITION_KEYS, F.col("day").alias("order_date"), "episode", "fulfilled_qty"
    )
    sales = ledger.sales_orders.select(*ORDER_COLUMNS)
    sequenced_orders = accumulate(
        demand_orders(
            sales.join(days, POSITION_DAY), ledger.period, "episode", "fulfilled_qty"
        ),
        POSITION_DAY,
        order=["order_id"],
        cuts=id_split_keys("order_id"),
        census=sales,
        requested_before=total_before(F.col("requested_qty")),
    )
    return sequenced_orders.filter(
        F.col("requested_before") + F.col("requested_qty") <= F.col("fulfilled_qty")
    )


def stockout_episodes(ledger: Ledger) -> DataFrame:
    """Return each position's runs of consecutive days with zero closing stock, and the demand lost in each.

    On a day with lost demand, every order is short except those filled before the stock ran out. Orders therefore
    only need sorting on days when the stock runs out partway through.
    """
    is_in_stock = F.col("theoretical_stock") > 0
    stockout_days = materialize(
        stock_days(ledger)
        .withColumn("episode", total_to_date(is_in_stock.cast("int")))
        .filter(~is_in_stock)
        .select(
            *POSITION_KEYS,
            "episode",
            "day",
            "last_day",
            "n_orders",
            "fulfilled_qty",
            "lost_qty",
        )
    )
    gross_short_counts = stockout_days.withColumn(
        "n_short_orders", F.when(F.col("lost_qty") > 0, F.col("n_orders"))
    )
    filled_orders = _filled_before_stockout(ledger, stockout_days).select(
        *POSITION_KEYS, "episode"
    )
    start_date = F.min("day")
    end_date = F.max("last_day")
    return (
        union_by_name(
            [gross_short_counts, filled_orders.withColumn("n_short_orders", F.lit(-1))]
        )
        .groupBy(*POSITION_KEYS, "episode")
        .agg(
            start_date.alias("start_date"),
            end_date.alias("end_date"),
            (days_between(start_date, end_date) + 1).alias("n_days"),
            F.sum("lost_qty").alias("lost_qty"),
            null_to_zero(F.sum("n_short_orders")).alias("n_short_orders"),
            (end_date == ledger.period.end).alias("is_open"),
        )
        .drop("episode")
    )


def lost_sales_attribution(ledger: Ledger) -> DataFrame:
    """Join each short order to the purchase orders overdue for its position on the order date.

    Overdue purchase orders are aggregated per day before the join to avoid fan-out.
    """
    overdue = overdue_days(ledger.purchase_orders, ledger.period).withColumnRenamed(
        "day", "order_date"
    )
    return (
        join_aggregate(_short_orders(ledger), overdue, POSITION_DAY, "left")
        .select(
            "order_id",
            _lost_qty().alias("lost_qty"),
            "n_overdue",
            "overdue_qty",
            "po_id",
            "supplier_id",
        )
        .fillna(0, ["n_overdue", "overdue_qty"])
    )


def top_lost_skus(ledger: Ledger, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top SKUs by lost sales value per warehouse and month, with their share of the total loss."""
    group_keys = ["warehouse_id", "month_start"]
    monthly = (
        stock_days(ledger)
        .filter(F.col("lost_qty") > 0)
        .groupBy(*POSITION_KEYS, month_start("day").alias("month_start"))
        .agg(F.sum("lost_qty").alias("lost_qty"))
    )
    losses = materialize(
        attach_product(monthly, products, "unit_cost")
        .withColumn("lost_value", value_at_cost("lost_qty"))
        .filter(F.col("lost_value") > 0)
    )
    totals = losses.groupBy(*group_keys).agg(
        F.sum("lost_value").cast("double").alias("total_value")
    )
    # Spark applies the rank limit in every task before the shuffle, so no task processes a whole warehouse.
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("lost_value"), "sku_id")
    )
    ranked = losses.select(
        *group_keys, rank.alias("loss_rank"), "sku_id", "lost_qty", "lost_value"
    )
    return (
        ranked.filter(F.col("loss_rank") <= top_n)
        .join(totals, group_keys)
        .select(
            *ranked.columns,
            (F.col("lost_value") / F.col("total_value")).alias("value_share"),
        )
    )
