"""Queries for store demand and ordering patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators import baskets, demand, sketches
from stockledger.period import DEFAULT_PERIOD, Period
from stockledger.queries._inputs import output_folder, read
from stockledger.sources.parquet import write_table


def demand_profile(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each position's order frequency and units ordered per calendar day."""
    return demand.demand_profile(*read(spark, data_dir, "sales_orders"), period)


def abc_classify(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each SKU's ABC class from its demand value, alongside its current class."""
    return demand.abc_classify(
        *read(spark, data_dir, "products", "sales_orders"), period
    )


def demand_patterns(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Classify each position's demand as smooth, erratic, intermittent or lumpy, for choosing a forecast method."""
    return demand.demand_patterns(*read(spark, data_dir, "sales_orders"), period)


def co_ordered_skus(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find SKU pairs that stores order on the same day, as candidates for slotting near each other."""
    return baskets.co_ordered_skus(*read(spark, data_dir, "sales_orders"), period)


def sku_affinity_groups(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Derive picking zones from the connected components of frequently co-ordered SKUs."""
    return baskets.sku_affinity_groups(*read(spark, data_dir, "sales_orders"), period)


def approx_store_reach(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct ordering stores per SKU by month, quarter and year."""
    monthly_sketches = sketches.store_sketches(
        *read(spark, data_dir, "sales_orders"), period
    )
    return sketches.store_reach(
        write_table(monthly_sketches, f"{output_folder(spark, out_dir)}/store_sketches")
    )


def approx_heavy_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter SKUs (at least 1% of a warehouse's order rows) using bounded memory."""
    return sketches.heavy_positions(*read(spark, data_dir, "sales_orders"))
