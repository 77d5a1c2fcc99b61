"""Demand analysis: rates, ABC classification, demand patterns and forecasting for slow movers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions.numbers import to_decimal, value_at_cost, truncating_divide
from stockledger.operators.ledger import demand_orders
from stockledger.operators.movements import daily_demand
from stockledger.operators.numbering import assign_ids
from stockledger.operators.series import position_day_window, position_window
from stockledger.period import Period
from stockledger.schemas import POSITION_KEYS

# The percentages of SKUs in classes A, B and C.
ABC_SHARES = (20, 30, 50)

# Standard cut-offs between demand classes (Syntetos, Boylan and Croston, 2005), scaled by 100.
INTERVAL_CUTOFF_PCT = 132
VARIATION_CUTOFF_PCT = 49


def demand_profile(sales_orders: DataFrame, period: Period) -> DataFrame:
    """Return the order count and requested units per position, and their rates over the whole period."""
    return (
        demand_orders(sales_orders, period)
        .groupBy(*POSITION_KEYS)
        .agg(
            F.count("*").alias("n_orders"),
            F.sum("requested_qty").alias("requested_qty"),
        )
        .withColumns(
            {
                "orders_per_30_days": F.col("n_orders") * 30 / period.n_days,
                "units_per_day": F.col("requested_qty") / period.n_days,
            }
        )
    )


def abc_classify(
    products: DataFrame,
    sales_orders: DataFrame,
    period: Period,
    shares: tuple[int, int, int] = ABC_SHARES,
) -> DataFrame:
    """Rank all products by demand value and return their new and current ABC classes."""
    if sum(shares) != 100 or min(shares) < 0:
        raise ValueError(
            f"class shares must be percentages that add up to 100, not {shares}"
        )
    demand = (
        demand_orders(sales_orders, period)
        .groupBy("sku_id")
        .agg(F.sum("requested_qty").alias("requested_qty"))
    )
    demand_values = (
        products.join(demand, "sku_id", "left")
        .fillna(0, ["requested_qty"])
        .select(
            "sku_id",
            "requested_qty",
            value_at_cost("requested_qty").alias("demand_value"),
            "abc_curve",
        )
    )
    n_products = products.count()
    scaled_rank = F.col("value_rank") * 100
    abc_class = (
        F.when(scaled_rank <= shares[0] * n_products, "A")
        .when(scaled_rank <= (shares[0] + shares[1]) * n_products, "B")
        .otherwise("C")
    )
    return assign_ids(
        demand_values, [F.desc("demand_value"), "sku_id"], "value_rank"
    ).select(
        "sku_id",
        "requested_qty",
        "demand_value",
        "value_rank",
        abc_class.alias("new_curve"),
        F.col("abc_curve").alias("current_curve"),
    )


def demand_patterns(sales_orders: DataFrame, period: Period) -> DataFrame:
    """Classify each position's weekly demand as smooth, erratic, intermittent or lumpy.

    Weeks start from the period's first day, and trailing days are merged into the last week. Cut-offs are compared
    using integer arithmetic, so a position exactly on a boundary is classified deterministically.
    """
    n_weeks = max(period.n_days // 7, 1)
    week = F.least(
        truncating_divide(F.datediff("order_date", F.lit(period.start)), 7),
        F.lit(n_weeks - 1),
    )
    weekly = (
        demand_orders(sales_orders, period)
        .groupBy(*POSITION_KEYS, week)
        .agg(F.sum("requested_qty").alias("qty"))
    )
    moments = weekly.groupBy(*POSITION_KEYS).agg(
        F.count("*").alias("active_weeks"),
        (to_decimal(F.sum("qty")) * to_decimal(F.sum("qty"))).alias("squared_sum"),
        F.sum(to_decimal("qty") * to_decimal("qty")).alias("sum_of_squares"),
    )
    active_weeks = F.col("active_weeks")
    squared_sum = F.col("squared_sum")
    scaled_variance = active_weeks * F.col("sum_of_squares") - squared_sum
    is_frequent = 100 * n_weeks < INTERVAL_CUTOFF_PCT * active_weeks
    has_low_variation = 100 * scaled_variance < VARIATION_CUTOFF_PCT * squared_sum
    demand_class = (
        F.when(is_frequent & has_low_variation, "smooth")
        .when(is_frequent, "erratic")
        .when(has_low_variation, "intermittent")
        .otherwise("lumpy")
    )
    return moments.select(
        *POSITION_KEYS,
        active_weeks,
        (n_weeks / active_weeks).alias("mean_interval"),
        (scaled_variance.cast("double") / squared_sum.cast("double")).alias(
            "cv_squared"
        ),
        demand_class.alias("demand_class"),
    )


def intermittent_demand_forecast(
    sales_orders: DataFrame, period: Period, alpha: float = 0.1
) -> DataFrame:
    """Forecast daily demand with Croston's method: smoothed demand size divided by smoothed inter-demand interval.

    Exponential smoothing is computed as a weighted sum, since each weight depends only on the index in the series.
    """
    series = daily_demand(sales_orders, period).withColumns(
        {
            "interval": F.datediff(
                "day",
                F.coalesce(F.lag("day").over(position_day_window()), F.lit(period.eve)),
            ),
            "place": F.row_number().over(position_day_window()),
            "length": F.count("*").over(position_window()),
        }
    )
    weight = F.when(F.col("place") == 1, 1.0).otherwise(alpha) * F.pow(
        1 - alpha, F.col("length") - F.col("place")
    )

    def smooth(col_name: str) -> Column:
        return F.sum(weight * F.col(col_name))

    return series.groupBy(*POSITION_KEYS).agg(
        F.count("*").alias("n_demand_days"),
        smooth("requested_qty").alias("smoothed_size"),
        smooth("interval").alias("smoothed_interval"),
        (smooth("requested_qty") / smooth("interval")).alias("daily_forecast"),
    )
