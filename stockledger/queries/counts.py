"""Queries that compare physical counts with the cycle-count schedule and book stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions import counting
from stockledger.models import shrinkage
from stockledger.operators import counts, lookups, sampling
from stockledger.operators.stock import explode_stock_days, stock_days
from stockledger.period import DEFAULT_PERIOD, Period
from stockledger.plans import derive
from stockledger.queries._inputs import output_folder, read, read_ledger
from stockledger.queries.stock import active_keys


def count_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's cycle-count frequency based on its ABC class."""
    [products] = read(spark, data_dir, "products")
    return products.select(
        "sku_id",
        "abc_curve",
        counting.count_type(F.col("abc_curve")).alias("count_type"),
    )


def attach_curve(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    strict: bool = False,
) -> DataFrame:
    """Join daily stock with each SKU's ABC class."""
    stock_days_df = stock_days(read_ledger(spark, data_dir, period))
    return explode_stock_days(
        lookups.attach_curve(stock_days_df, *read(spark, data_dir, "products"), strict),
        "curve",
    )


def attach_counts(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Join daily stock with that day's physical count, where one exists."""
    return counts.attach_counts(
        read_ledger(spark, data_dir, period),
        *read(spark, data_dir, "count_observations"),
    )


def count_schedule(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build the cycle-count schedule: class A daily, B on Mondays and C on the first of the month."""
    return counts.count_schedule(
        active_keys(spark, data_dir), *read(spark, data_dir, "products"), period
    )


def days_since_count(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the days of shrinkage accrued since the last scheduled count, per position and day."""
    return count_schedule(spark, data_dir, period).drop("count_type", "is_due")


def expected_count(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    daily_shrinkage_rate: float = counting.DAILY_SHRINKAGE_RATE,
) -> DataFrame:
    """Compute the expected quantity for each scheduled count, adjusted for normal shrinkage."""
    [products] = read(spark, data_dir, "products")
    return counts.expected_count(
        read_ledger(spark, data_dir, period), products, daily_shrinkage_rate
    )


def last_known_physical(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each position's latest physical count as of each day, with the count's age."""
    positions = read_ledger(spark, data_dir, period).mentions()
    return counts.last_known_physical(
        positions, *read(spark, data_dir, "count_observations"), period
    )


def count_adjusted_stock(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute daily stock as if every physical count were posted as an inventory adjustment."""
    observations = read(spark, data_dir, "count_observations")
    return counts.count_adjusted_stock(
        read_ledger(spark, data_dir, period), *observations
    )


def record_counts(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the physical counts table with sequential IDs and the book stock on each count date."""
    inputs = read(spark, data_dir, "products", "count_observations")
    return derive.write_physical_counts(
        read_ledger(spark, data_dir, period), *inputs, output_folder(spark, out_dir)
    )


def count_variance(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the book-to-physical variance and implied daily shrinkage per count type."""
    inputs = read(spark, data_dir, "products", "count_observations")
    return counts.count_variance(read_ledger(spark, data_dir, period), *inputs)


def count_compliance(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report how many scheduled counts were completed per warehouse and month."""
    inputs = read(spark, data_dir, "products", "count_observations")
    return counts.count_compliance(
        read_ledger(spark, data_dir, period).mentions(), *inputs, period
    )


def count_anomalies(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return counts that are outliers for their position and need a recount."""
    return counts.count_anomalies(
        read_ledger(spark, data_dir, period),
        *read(spark, data_dir, "count_observations"),
    )


def count_audit_sample(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Draw a deterministic 2% audit sample of counts, stratified by warehouse and class, with sampling weights."""
    return sampling.count_audit_sample(
        *read(spark, data_dir, "count_observations", "products"), period
    )


def shrinkage_rate_fit(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the daily shrinkage rate per warehouse and category from physical counts."""
    inputs = read(spark, data_dir, "products", "count_observations")
    return shrinkage.shrinkage_rate_fit(read_ledger(spark, data_dir, period), *inputs)
