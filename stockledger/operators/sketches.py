"""Approximate aggregations using bounded-size sketches, built per task and merged by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.frames import clip_to_period
from stockledger.functions.dates import days_between, month_start
from stockledger.operators.ledger import is_demand_order
from stockledger.operators.orders import join_latest_reports
from stockledger.period import Period

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# 2**13 HyperLogLog registers take at most 8 KB, for a standard error of about 1.1 percent.
HLL_LG_CONFIG_K = 13

# Enough counters to keep the frequent-items sketch error below 0.2 percent of the row count.
HEAVY_HITTER_COUNTERS = 1_500


def delivery_quantiles(
    sales_orders: DataFrame, delivery_events: DataFrame, period: Period
) -> DataFrame:
    """Estimate median and tail quantiles of order-to-delivery days and distance per carrier, by month and year."""
    orders = clip_to_period(sales_orders, "order_date", period).select(
        "order_id", "order_date"
    )
    time_spans = F.array(
        F.substring(F.col("order_date").cast("string"), 1, 7),
        F.year("order_date").cast("string"),
    )
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        join_latest_reports(
            orders, delivery_events, "carrier_id", "actual_delivery_date", "distance_km"
        )
        .filter(F.col("carrier_id").isNotNull())
        .withColumns(
            {
                "cycle_days": days_between("order_date", "actual_delivery_date").cast(
                    "double"
                ),
                "spans": time_spans,
            }
        )
        .unpivot(
            ["carrier_id", "spans"],
            ["cycle_days", "distance_km"],
            "measure_name",
            "value",
        )
        .filter(F.col("value") >= 0)
        .withColumn("time_span", F.explode("spans"))
        .groupBy("carrier_id", "measure_name", "time_span")
        .agg(
            F.count("*").alias("n_values"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def store_sketches(sales_orders: DataFrame, period: Period) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the ordering stores per SKU and month. Duplicates do not affect it."""
    return (
        sales_orders.filter(is_demand_order(period) & F.col("store_id").isNotNull())
        .groupBy("sku_id", month_start("order_date").alias("month_start"))
        .agg(F.hll_sketch_agg("store_id", HLL_LG_CONFIG_K).alias("sketch"))
    )


def store_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stores per SKU by month, quarter and year by merging the ``store_sketches``."""
    year = F.year("month_start")
    time_spans = F.array(
        F.format_string("%d-%02d", year, F.month("month_start")),
        F.format_string("%d-Q%d", year, F.quarter("month_start")),
        year.cast("string"),
    )
    return (
        sketches.withColumn("time_span", F.explode(time_spans))
        .groupBy("sku_id", "time_span")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_stores"))
    )


def heavy_positions(sales_orders: DataFrame) -> DataFrame:
    """Find heavy-hitter SKUs: all with over 1 percent of a warehouse's order rows, and none with under 0.5 percent.

    The threshold is the midpoint of the two bounds, so the margin on either side exceeds the sketch's error.
    """
    top_skus = F.call_function(
        "approx_top_k", F.col("sku_id"), F.lit(200), F.lit(HEAVY_HITTER_COUNTERS)
    )
    return (
        sales_orders.groupBy("warehouse_id")
        .agg(F.count("*").alias("n_warehouse_rows"), top_skus.alias("leaders"))
        .select(
            "warehouse_id",
            "n_warehouse_rows",
            F.inline("leaders").alias("sku_id", "approx_rows"),
        )
        .filter(F.col("approx_rows") >= 0.0075 * F.col("n_warehouse_rows"))
        .select("sku_id", "warehouse_id", "n_warehouse_rows", "approx_rows")
    )
