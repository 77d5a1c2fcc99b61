"""Skew-tolerant running aggregates over groups of any size.

A window sorts each group in one task, which becomes a bottleneck when a single position holds a large share
of the table. ``accumulate`` therefore counts rows per group first and splits skewed groups into segments. It
aggregates each segment, accumulates those aggregates to get each segment's starting offset, and prepends the
offset as a seed row. The segments are then independent and share one window with the non-skewed groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from stockledger.frames import create_small_table, union_by_name
from stockledger.functions.numbers import null_to_zero, truncating_divide
from stockledger.sources.scratch import materialize
from stockledger.tasks import repartition_by_size

SEGMENT_ROWS_SETTING = "spark.stockledger.segmentRows"
DEFAULT_SEGMENT_ROWS = 65_536

# Maximum number of skewed groups to broadcast. Above this, they are materialized and shuffle-joined.
MAX_LISTED_GROUPS = 100_000


def segment_rows() -> int:
    """Return the row count above which a group is split into segments."""
    return int(
        SparkSession.active().conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS))
    )


def id_block(column: str) -> Column:
    """Bucket ids into blocks of ``segment_rows`` consecutive values, bounding the distinct ids per block."""
    return truncating_divide(F.col(column), segment_rows())


def id_split_keys(column: str) -> list[Column]:
    """Return coarse and fine split keys for ids. For any 64-bit ids, each level has at most 2**24 buckets."""
    return [F.shiftright(id_block(column), 24), id_block(column)]


class RunningAggregate(NamedTuple):
    """A value to accumulate, its per-segment aggregate, and the window steps that aggregate the preceding rows."""

    value: Column
    combine: Callable[[Column], Column]
    steps: Sequence[Callable[[Column, WindowSpec], Column]]


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_sum(value: Column, window: WindowSpec) -> Column:
    return null_to_zero(F.sum(value).over(preceding_frame(window)))


def _latest(value: Column, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(preceding_frame(window))


def _subtract_running_min(total: Column, window: WindowSpec) -> Column:
    return total - F.min(total).over(cumulative_frame(window))


def total_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the sum of the preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, [_preceding_sum])


def latest_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the last preceding non-null value. Values must ascend in row order."""
    return RunningAggregate(value, F.max, [_latest])


def balance_before(delta: Column) -> RunningAggregate:
    """Build an aggregate for the running balance of the preceding deltas, floored at 0 at every step.

    This equals the running sum minus its running minimum (Lindley, 1952). Within any segment,
    additions must come before withdrawals, so that the segment is equivalent to its net change.
    """
    return RunningAggregate(delta, F.sum, [_preceding_sum, _subtract_running_min])


def find_skewed_groups(
    df: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame | None:
    """Return a lookup table of keys and aggregates for groups larger than a segment, or None if there are none."""
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"), *aggregates)
    skewed_groups = group_sizes.filter(F.col("_size") > segment_rows()).drop("_size")
    rows = skewed_groups.orderBy(*keys).take(MAX_LISTED_GROUPS + 1)
    if len(rows) > MAX_LISTED_GROUPS:
        return materialize(skewed_groups)
    return (
        F.broadcast(
            create_small_table(df.sparkSession, rows, skewed_groups.schema.toDDL())
        )
        if rows
        else None
    )


def _accumulate_segments(
    df: DataFrame,
    keys: list[str],
    cuts: list[str],
    order: Sequence[Column | str],
    values: dict[str, RunningAggregate],
    drop_copies: bool = False,
) -> DataFrame:
    def apply_window_steps(frame: DataFrame, *sort_keys: Column | str) -> DataFrame:
        window = Window.partitionBy(*keys, *cuts).orderBy(*sort_keys)
        for steps in zip_longest(*(agg.steps for agg in values.values())):
            frame = frame.withColumns(
                {
                    name: step(F.col(name), window)
                    for name, step in zip(values, steps)
                    if step
                }
            )
        return frame

    if not cuts:
        return apply_window_steps(
            repartition_by_size(df, keys).distinct() if drop_copies else df, *order
        )
    skewed_rows = df.filter("_crowded")
    segment_aggregates = (
        (
            repartition_by_size(skewed_rows, [*keys, *cuts]).distinct()
            if drop_copies
            else skewed_rows
        )
        .groupBy(*keys, *cuts, "_crowded")
        .agg(*(agg.combine(F.col(name)).alias(name) for name, agg in values.items()))
    )
    offsets = _accumulate_segments(
        segment_aggregates, keys, cuts[:-1], cuts[-1:], values
    )
    seeded = union_by_name(
        [df.withColumn("_own", F.lit(True)), offsets.withColumn("_own", F.lit(False))]
    )
    # Force a repartition: input partitioned by key already satisfies the window, so skewed groups would not be split.
    segments = (
        repartition_by_size(seeded, [*keys, *cuts]).distinct()
        if drop_copies
        else seeded.repartition(*keys, *cuts)
    )
    return apply_window_steps(segments, "_own", *order).filter("_own").drop("_own")


def accumulate(
    df: DataFrame,
    keys: list[str],
    order: Sequence[Column | str],
    cuts: Sequence[Column],
    census: DataFrame | None = None,
    drop_copies: bool = False,
    **values: RunningAggregate,
) -> DataFrame:
    """Add one column per keyword argument, holding its running aggregate over the group's preceding rows.

    ``order`` must be a total order within a group. ``cuts`` are the split keys for skewed groups, from
    coarse to fine, and must ascend with ``order``: for example the date, then ``id_split_keys``. Skew is
    detected from row counts in ``census``, which defaults to ``df``. A table that is cheaper to scan also
    works, since it only affects partitioning and never the result. With ``drop_copies``, identical rows
    are deduplicated, which costs an extra shuffle only for the rows of skewed groups.
    """
    skewed_groups = find_skewed_groups(
        df if census is None else census, keys, F.lit(True).alias("_crowded")
    )
    with_values = df.withColumns({name: agg.value for name, agg in values.items()})
    if skewed_groups is None:
        return _accumulate_segments(with_values, keys, [], order, values, drop_copies)
    split_columns = {
        f"_cut_{level}": F.when(F.col("_crowded"), split_key)
        for level, split_key in enumerate(cuts)
    }
    segmented = with_values.join(skewed_groups, keys, "left").withColumns(split_columns)
    return _accumulate_segments(
        segmented, keys, list(split_columns), order, values, drop_copies
    ).select(*with_values.columns)


def accumulate_table(
    df: DataFrame,
    n_rows: int,
    order: Sequence[Column | str],
    cuts: Sequence[Column],
    **values: RunningAggregate,
) -> DataFrame:
    """Like ``accumulate``, but treat the whole table as one group, split if ``n_rows`` exceeds the segment size."""
    split_columns = {
        f"_cut_{level}": split_key
        for level, split_key in enumerate(cuts)
        if n_rows > segment_rows()
    }
    with_values = df.withColumns({name: agg.value for name, agg in values.items()})
    segmented = with_values.withColumns(
        {"_group": F.lit(0), "_crowded": F.lit(True), **split_columns}
    )
    return _accumulate_segments(
        segmented, ["_group"], list(split_columns), order, values
    ).select(*with_values.columns)
