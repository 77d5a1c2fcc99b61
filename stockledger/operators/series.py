"""Daily time series per position, kept sparse for as long as possible.

An *event* DataFrame has position keys, a ``day`` and measures. ``position_days`` aggregates events to at most
one row per position and day, each spanning the days through its ``last_day``. This bounds a position's row
count by the period length, so windows over it are safe from skew. Days without events are filled in last, by
``explode_days``, and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockledger.frames import union_by_name, explode_variants
from stockledger.functions.numbers import null_to_zero
from stockledger.operators.running import cumulative_frame
from stockledger.period import Period
from stockledger.schemas import POSITION_KEYS
from stockledger.session import shuffle_partitions
from stockledger.tasks import repartition_by_size


def position_window() -> WindowSpec:
    """Return a window partitioned by position."""
    return Window.partitionBy(*POSITION_KEYS)


def position_day_window() -> WindowSpec:
    """Return a window partitioned by position and ordered by ``day``."""
    return position_window().orderBy("day")


def total_to_date(measure: Column | str) -> Column:
    """Return the position's running total through the row's day, or 0 if there are no values."""
    return null_to_zero(F.sum(measure).over(cumulative_frame(position_day_window())))


def closing_value(measure: str) -> Column:
    """Aggregate the measure to its value on the latest day."""
    return F.max_by(measure, "day")


def span_days() -> Column:
    """Return the number of days that a ``position_days`` row spans."""
    return F.datediff("last_day", "day") + 1


def total_by_day(
    events: Sequence[DataFrame],
    readings: Sequence[str] = (),
    labels: Sequence[str] = (),
) -> DataFrame:
    """Sum each measure per position and day. A measure is null on days with no events for it.

    ``readings`` lists non-additive measures, whose rows for a day are duplicates and are not summed. ``labels`` lists
    columns that are constant within a position and are passed through.
    """
    rows = union_by_name(events)
    keys = [*POSITION_KEYS, "day", *labels]
    measures = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(
        *(
            (F.max(name) if name in readings else F.sum(name)).alias(name)
            for name in measures
        )
    )


def deal_positions(rows: DataFrame) -> DataFrame:
    """Repartition by position into partitions of bounded size."""
    return repartition_by_size(rows, POSITION_KEYS)


def position_totals(
    events: Sequence[DataFrame],
    readings: Sequence[str] = (),
    partitioner: Callable[[DataFrame], DataFrame] = deal_positions,
    subtotals: Sequence[DataFrame] = (),
) -> DataFrame:
    """Compute ``total_by_day``, co-locating each position's rows with ``partitioner``, which may also add labels.

    A position has one reading per day, so map-side aggregation of readings would only waste memory. They are merged
    with the other events' totals after repartitioning, as are ``subtotals``, which have few rows per day.
    """
    additive = [rows for rows in events if set(rows.columns).isdisjoint(readings)]
    passthrough = [
        *subtotals,
        *(rows for rows in events if not set(rows.columns).isdisjoint(readings)),
    ]
    rows = union_by_name(
        [total_by_day(additive), *passthrough] if additive else passthrough
    )
    partitioned = partitioner(rows)
    labels = [name for name in partitioned.columns if name not in rows.columns]
    return total_by_day([partitioned], readings, labels) if passthrough else partitioned


def first_day_marker(period: Period) -> dict[str, Column]:
    """Build an event on the period's first day that marks a position for inclusion in the series."""
    return {"day": F.lit(period.start), "_wanted": F.lit(1)}


def marker_event(
    condition: Column, date_column: str, period: Period, **measures: Column
) -> dict[str, Column]:
    """Build a marker event with measures on ``date_column`` if ``condition`` holds, else a ``first_day_marker``."""
    marker = first_day_marker(period)
    day = F.when(condition, F.col(date_column)).otherwise(marker["day"])
    return (
        marker
        | {"day": day}
        | {name: F.when(condition, value) for name, value in measures.items()}
    )


def add_first_day_markers(
    events: DataFrame, period: Period, labels: Sequence[str] = ()
) -> DataFrame:
    """Add a ``first_day_marker`` for each ``marker_event``. The extra rows are cheap after the last shuffle."""
    keys = [*POSITION_KEYS, *labels]
    original = {name: F.col(name) for name in events.columns if name not in keys}
    marker = {
        name: F.when(F.col("_wanted") > 0, value)
        for name, value in first_day_marker(period).items()
    }
    return explode_variants(events, keys, [original, marker]).filter(
        F.col("day").isNotNull()
    )


def build_period_spans(totals: DataFrame, period: Period) -> DataFrame:
    """Keep the daily totals of positions with a ``first_day_marker``, extending each row until the next one starts."""
    last_day = F.coalesce(
        F.date_sub(F.lead("day").over(position_day_window()), 1), F.lit(period.end)
    )
    spans = totals.withColumns(
        {"_wanted": total_to_date("_wanted") > 0, "last_day": last_day}
    )
    return spans.filter("_wanted").drop("_wanted")


def position_days(
    positions: DataFrame,
    events: Sequence[DataFrame],
    period: Period,
    readings: Sequence[str] = (),
) -> DataFrame:
    """Build spans covering the period for each position: one row for the first day and one per day with events.

    ``positions`` may contain duplicates. Events must lie within the period; those of other positions are dropped.
    """
    markers = positions.select(*POSITION_KEYS).withColumns(first_day_marker(period))
    return build_period_spans(position_totals([markers, *events], readings), period)


def explode_days(spans: DataFrame, date_column: str = "snapshot_date") -> DataFrame:
    """Explode each span into one row per date from ``day`` through ``last_day``."""
    offsets = spans.withColumn(
        date_column, F.explode(F.sequence(F.lit(0), F.datediff("last_day", "day")))
    )
    return offsets.withColumn(date_column, F.date_add("day", F.col(date_column)))


def explode_month_ends(spans: DataFrame, date_column: str) -> DataFrame:
    """Explode each span into one row per month end from ``day`` through ``last_day``, dropping spans with none."""
    exclusive_end = F.date_add("last_day", 1)
    n_month_ends = (
        (F.year(exclusive_end) - F.year("day")) * 12
        + F.month(exclusive_end)
        - F.month("day")
    )
    offsets = spans.filter(n_month_ends > 0).withColumn(
        date_column, F.explode(F.sequence(F.lit(0), n_month_ends - 1))
    )
    return offsets.withColumn(
        date_column, F.last_day(F.add_months("day", F.col(date_column)))
    )


def value_on_event_day(
    measure: Column | str, date_column: str = "snapshot_date"
) -> Column:
    """Return the measure on its event day and null on gap-filled days. Use after ``explode_days``."""
    return F.when(
        F.col(date_column) == F.col("day"),
        F.col(measure) if isinstance(measure, str) else measure,
    )


def daily_spine(
    keys: DataFrame, period: Period, date_column: str = "snapshot_date"
) -> DataFrame:
    """Repeat each row for every day of the period, repartitioning first because of the large fan-out."""
    partitioned = keys.repartition(shuffle_partitions(keys.sparkSession), *keys.columns)
    spans = partitioned.withColumns(
        {"day": F.lit(period.start), "last_day": F.lit(period.end)}
    )
    return explode_days(spans, date_column).select(*keys.columns, date_column)


def gap_fill(
    positions: DataFrame,
    events: Sequence[DataFrame],
    period: Period,
    date_column: str = "snapshot_date",
) -> DataFrame:
    """Return event totals for every position and day of the period, with 0 on days without events."""
    days = position_days(positions, events, period)
    measures = [
        column
        for column in days.columns
        if column not in (*POSITION_KEYS, "day", "last_day")
    ]
    return explode_days(days, date_column).select(
        *POSITION_KEYS,
        date_column,
        *(
            null_to_zero(value_on_event_day(measure, date_column)).alias(measure)
            for measure in measures
        ),
    )
