"""Physical inventory counts: scheduling, expected quantities and reconciliation against book stock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.frames import broadcast_if_small
from stockledger.functions.counting import (
    DAILY_SHRINKAGE_RATE,
    count_type,
    days_since_count,
    expected_shelf_qty,
    is_count_due,
)
from stockledger.functions.dates import days_between, month_start
from stockledger.operators.ledger import Ledger
from stockledger.operators.lookups import attach_curve
from stockledger.operators.numbering import number_ranked
from stockledger.operators.running import (
    preceding_frame,
    id_split_keys,
    cumulative_frame,
)
from stockledger.operators.series import (
    position_day_window,
    build_period_spans,
    daily_spine,
    explode_days,
    value_on_event_day,
    position_days,
    position_window,
)
from stockledger.operators.stock import (
    explode_stock_days,
    movement_totals,
    stock_days,
    with_stock,
)
from stockledger.period import Period
from stockledger.schemas import POSITION_KEYS
from stockledger.sources.scratch import materialize_with_count
from stockledger.tasks import repartition_by_size

COUNT_SNAPSHOT_MEASURES = ("counted_qty",)


def is_valid_count(period: Period) -> Column:
    """Return a predicate for valid counts: dated in the period, with a non-negative quantity."""
    return period.contains("count_date") & (F.col("counted_qty") >= 0)


def count_events(count_observations: DataFrame, period: Period) -> DataFrame:
    """Return valid counts as events. Duplicates remain, so ``counted_qty`` must be aggregated as a snapshot measure."""
    return count_observations.filter(is_valid_count(period)).select(
        *POSITION_KEYS, F.col("count_date").alias("day"), "counted_qty"
    )


def attach_count_type(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``count_type`` based on the SKU's ABC class."""
    return (
        attach_curve(rows, products)
        .withColumn("count_type", count_type(F.col("curve")))
        .drop("curve")
    )


def count_schedule(
    positions: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Return whether a count is due and the days since the previous one, per position and day."""
    type_col = F.col("count_type")
    day = F.col("snapshot_date")
    return daily_spine(attach_count_type(positions, products), period).select(
        *POSITION_KEYS,
        day,
        type_col,
        is_count_due(type_col, day).alias("is_due"),
        days_since_count(type_col, day, period).alias("days_since_count"),
    )


def expected_count(
    ledger: Ledger, products: DataFrame, daily_rate: float = DAILY_SHRINKAGE_RATE
) -> DataFrame:
    """Return the expected quantity at each scheduled count, assuming constant shrinkage since the previous one."""
    type_col = F.col("count_type")
    day = F.col("count_date")
    stock = F.col("theoretical_stock")
    elapsed_days = days_since_count(type_col, day, ledger.period)
    scheduled = attach_count_type(stock_days(ledger), products).filter(
        type_col.isNotNull()
    )
    return (
        explode_days(scheduled, "count_date")
        .filter(is_count_due(type_col, day))
        .select(
            *POSITION_KEYS,
            day,
            stock,
            elapsed_days.alias("days_since_count"),
            expected_shelf_qty(stock, elapsed_days, daily_rate).alias("expected_qty"),
        )
    )


def last_known_physical(
    positions: DataFrame, count_observations: DataFrame, period: Period
) -> DataFrame:
    """Forward-fill each position's latest count to every day and add its age; null before the first count."""
    days = position_days(
        positions,
        [count_events(count_observations, period)],
        period,
        COUNT_SNAPSHOT_MEASURES,
    )
    last_count_date = F.when(F.col("counted_qty").isNotNull(), F.col("day"))
    return explode_days(days).select(
        *POSITION_KEYS,
        "snapshot_date",
        last_count_date.alias("last_count_date"),
        F.col("counted_qty").alias("last_counted_qty"),
        days_between(last_count_date, "snapshot_date").alias("age_days"),
    )


def count_columns() -> list[Column]:
    """Return the ``physical_stock`` and ``is_counted`` expressions, for use after ``explode_days``."""
    physical_stock = value_on_event_day("counted_qty")
    return [
        physical_stock.alias("physical_stock"),
        physical_stock.isNotNull().alias("is_counted"),
    ]


def attach_counts(ledger: Ledger, count_observations: DataFrame) -> DataFrame:
    """Return daily stock with ``physical_stock`` and ``is_counted``. Counts are added as events to avoid a join."""
    days = stock_days(
        ledger,
        count_events(count_observations, ledger.period),
        readings=COUNT_SNAPSHOT_MEASURES,
    )
    return explode_stock_days(days, *count_columns())


def count_adjusted_stock(ledger: Ledger, count_observations: DataFrame) -> DataFrame:
    """Return daily stock with the balance reset at every count, and the adjustment each count posts.

    The days after a count, up to the next one, form a segment whose opening balance is the counted quantity.
    """
    totals = movement_totals(
        ledger,
        count_events(count_observations, ledger.period),
        readings=COUNT_SNAPSHOT_MEASURES,
    )
    segments = build_period_spans(totals, ledger.period).withColumns(
        {
            "stretch": F.count("counted_qty").over(
                preceding_frame(position_day_window())
            ),
            "opening_qty": F.coalesce(
                F.lag("counted_qty").over(position_day_window()), "opening_qty"
            ),
        }
    )
    stock = with_stock(
        segments, Window.partitionBy(*POSITION_KEYS, "stretch").orderBy("day")
    )
    return explode_days(stock).select(
        *POSITION_KEYS,
        "snapshot_date",
        F.coalesce("counted_qty", "theoretical_stock").alias("adjusted_stock"),
        value_on_event_day(F.col("counted_qty") - F.col("theoretical_stock")).alias(
            "adjustment_qty"
        ),
    )


def counted_days(ledger: Ledger, count_observations: DataFrame) -> DataFrame:
    """Return the ``day``, ``counted_qty`` and book stock for each valid count of an active position."""
    days = stock_days(
        ledger,
        count_events(count_observations, ledger.period),
        readings=COUNT_SNAPSHOT_MEASURES,
    )
    return days.filter(F.col("counted_qty").isNotNull()).select(
        *POSITION_KEYS, "day", "counted_qty", "theoretical_stock"
    )


def sorted_ledger_days(
    ledger: Ledger,
    products: DataFrame,
    count_observations: DataFrame,
    history: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return ``stock_days`` with transit events, ``counted_qty`` and the SKU's ``curve``, sorted by position and day.

    Positions are range-partitioned rather than hash-partitioned, so the global sort needs no extra shuffle.
    """

    def range_partition(rows: DataFrame) -> DataFrame:
        return repartition_by_size(
            attach_curve(rows, products), POSITION_KEYS, in_order=True
        )

    events = [count_events(count_observations, ledger.period), *history]
    totals = movement_totals(
        ledger,
        *events,
        readings=COUNT_SNAPSHOT_MEASURES,
        with_transit=True,
        deal=range_partition,
    )
    days = with_stock(build_period_spans(totals, ledger.period))
    return days.sortWithinPartitions(*POSITION_KEYS, "day")


def with_count_no(days: DataFrame) -> DataFrame:
    """Add ``count_no``, the running number of counts per position. Storing it with the ledger days avoids a re-sort."""
    return days.withColumn(
        "count_no", F.count("counted_qty").over(cumulative_frame(position_day_window()))
    )


def physical_counts(days: DataFrame, census: DataFrame | None = None) -> DataFrame:
    """Build the numbered counts table from ledger days with ``curve``. ``census`` optionally lists the counted days."""
    ranked = days if "count_no" in days.columns else with_count_no(days)
    counts = ranked.filter(F.col("counted_qty").isNotNull()).select(
        F.col("day").alias("count_date"),
        *POSITION_KEYS,
        "counted_qty",
        F.col("theoretical_stock").alias("theoretical_qty_at_count"),
        count_type(F.col("curve")).alias("count_type"),
        F.col("count_no").alias("_rank"),
    )
    return number_ranked(
        counts, POSITION_KEYS, id_split_keys("sku_id"), "count_id", census
    )


def record_counts(
    ledger: Ledger, products: DataFrame, count_observations: DataFrame
) -> DataFrame:
    """Return every valid count of an active position, scheduled or not, with book stock and a gap-free id.

    The number of counts per position does not depend on stock, so the ledger is computed once and numbered in place.
    """
    counts = count_events(count_observations, ledger.period)
    count_keys = (
        counts.select(*POSITION_KEYS, "day")
        .distinct()
        .join(ledger.mentions().distinct(), POSITION_KEYS)
    )
    totals = attach_curve(
        movement_totals(ledger, counts, readings=COUNT_SNAPSHOT_MEASURES), products
    )
    return physical_counts(
        with_stock(build_period_spans(totals, ledger.period)), count_keys
    )


def rejected_counts(
    count_observations: DataFrame, positions: DataFrame, period: Period
) -> DataFrame:
    """Return the distinct observations excluded by ``record_counts``, with the first matching ``reject_reason``.

    Inactive counted positions are materialized first and broadcast if small, so the join shuffles no observations.
    """
    counted = count_observations.select(*POSITION_KEYS).distinct()
    inactive, n_inactive = materialize_with_count(
        counted.join(positions.distinct(), POSITION_KEYS, "left_anti")
    )
    inactive_flags = broadcast_if_small(
        inactive.withColumn("_inactive", F.lit(True)), n_inactive
    )
    reason = (
        F.when(F.col("counted_qty").isNull(), "null_quantity")
        .when(F.col("counted_qty") < 0, "negative_quantity")
        .when(~period.contains("count_date"), "outside_period")
        .when(
            F.col("_inactive") | F.isnull("sku_id") | F.isnull("warehouse_id"),
            "inactive_position",
        )
    )
    return (
        count_observations.join(inactive_flags, POSITION_KEYS, "left")
        .select(*count_observations.columns, reason.alias("reject_reason"))
        .filter(F.col("reject_reason").isNotNull())
        .distinct()
    )


def count_losses(ledger: Ledger, count_observations: DataFrame) -> DataFrame:
    """Return each count's ``missing_qty`` and ``exposure`` (book stock times days since the previous count)."""
    prev_count_date = F.coalesce(
        F.lag("day").over(position_day_window()), F.lit(ledger.period.eve)
    )
    stock = F.col("theoretical_stock")
    return counted_days(ledger, count_observations).select(
        *POSITION_KEYS,
        (stock - F.col("counted_qty")).alias("missing_qty"),
        (stock.cast("double") * days_between(prev_count_date, "day")).alias("exposure"),
    )


def count_variance(
    ledger: Ledger, products: DataFrame, count_observations: DataFrame
) -> DataFrame:
    """Compute inventory accuracy and the implied daily shrinkage rate per count type.

    Counts are pre-aggregated within the ledger's partitions, so only one row per position is joined to products.
    """
    missing_qty = F.col("missing_qty")
    aggregates = {
        "n_counts": F.count("*"),
        "n_exact": F.count_if(missing_qty == 0),
        "net_variance": F.sum(-missing_qty),
        "abs_variance": F.sum(F.abs(missing_qty)),
    }
    position_totals = (
        count_losses(ledger, count_observations)
        .groupBy(*POSITION_KEYS)
        .agg(
            *(expr.alias(name) for name, expr in aggregates.items()),
            F.sum("exposure").alias("exposure"),
        )
    )
    return (
        attach_count_type(position_totals, products)
        .groupBy("count_type")
        .agg(
            *(F.sum(name).alias(name) for name in aggregates),
            F.try_divide(-F.sum("net_variance"), F.sum("exposure")).alias(
                "daily_shrinkage"
            ),
        )
    )


def count_compliance(
    positions: DataFrame,
    products: DataFrame,
    count_observations: DataFrame,
    period: Period,
) -> DataFrame:
    """Summarize due, completed, missed and unscheduled counts per warehouse, month and count type."""
    days = position_days(
        positions,
        [count_events(count_observations, period)],
        period,
        COUNT_SNAPSHOT_MEASURES,
    )
    is_due = is_count_due(F.col("count_type"), F.col("snapshot_date"))
    is_counted = value_on_event_day("counted_qty").isNotNull()
    return (
        explode_days(attach_count_type(days, products))
        .groupBy(
            "warehouse_id",
            month_start("snapshot_date").alias("month_start"),
            "count_type",
        )
        .agg(
            F.count_if(is_due).alias("n_due"),
            F.count_if(is_due & is_counted).alias("n_done"),
            F.count_if(is_due & ~is_counted).alias("n_missed"),
            F.count_if(~is_due & is_counted).alias("n_extra"),
        )
        .withColumn("compliance_rate", F.try_divide("n_done", "n_due"))
    )


def count_anomalies(
    ledger: Ledger,
    count_observations: DataFrame,
    min_counts: int = 8,
    max_deviations: float = 5,
) -> DataFrame:
    """Return counts whose variance is an outlier for their position, by median absolute deviation (MAD).

    The medians are exact; a position has at most one count per day, so each window partition is small.
    """
    abs_deviation = F.abs(F.col("variance_qty") - F.col("median_variance"))
    return (
        counted_days(ledger, count_observations)
        .withColumn("variance_qty", F.col("counted_qty") - F.col("theoretical_stock"))
        .withColumns(
            {
                "n_counts": F.count("*").over(position_window()),
                "median_variance": F.median("variance_qty").over(position_window()),
            }
        )
        .filter(F.col("n_counts") >= min_counts)
        .withColumn("mad", F.median(abs_deviation).over(position_window()))
        .filter(abs_deviation > max_deviations * F.greatest("mad", F.lit(1)))
        .select(
            *POSITION_KEYS,
            F.col("day").alias("count_date"),
            "counted_qty",
            "variance_qty",
            "median_variance",
            "mad",
        )
    )
