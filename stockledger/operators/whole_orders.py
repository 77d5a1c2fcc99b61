"""All-or-nothing stock allocation for orders that must ship complete.

Stock under this policy equals stock under partial fills plus a *reserve*: the units left unused by rejected orders.
Orders filled in full under partial fills are also filled here and do not affect the reserve, so only *short* orders
matter. A day's first short order may have some stock available, which is added to the reserve if it is rejected.
Later short orders that day have none available and can only draw on the reserve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.frames import join_aggregate, union_by_name
from stockledger.operators.allocation import (
    POSITION_DAY,
    allocate_orders,
    accumulate_in_serving_order,
)
from stockledger.operators.ledger import ORDER_COLUMNS, Ledger
from stockledger.operators.running import (
    accumulate,
    find_skewed_groups,
    id_split_keys,
    total_before,
)
from stockledger.schemas import POSITION_KEYS
from stockledger.sources.scratch import materialize


def _consume_reserve(requested: np.ndarray, changes: np.ndarray, reserve: int) -> int:
    """Fill orders from the reserve in vectorized chunks, update ``changes`` in place and return the remaining reserve."""
    pending = np.flatnonzero(requested <= reserve)
    while len(pending):
        cumulative_qty = np.cumsum(requested[pending])
        n_filled = np.searchsorted(cumulative_qty, reserve, "right")
        filled = pending[:n_filled]
        pending = pending[n_filled:]
        changes[filled], reserve = -requested[filled], reserve - int(
            cumulative_qty[n_filled - 1]
        )
        pending = pending[requested[pending] <= reserve]
    return reserve


def _reserve_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero reserve changes of short orders in serving order, looping at most once per position and day."""
    current_position, reserve = None, 0
    for batch in filter(len, batches):
        positions = np.column_stack([batch[name] for name in POSITION_KEYS])
        available = batch["available_qty"].to_numpy()
        requested = batch["requested_qty"].to_numpy()
        starts = np.flatnonzero(
            np.append(True, (positions[1:] != positions[:-1]).any(axis=1))
            | (available > 0)
        )
        changes = np.zeros(len(batch), np.int64)
        for start, stop, position in zip(
            starts.tolist(),
            [*starts[1:].tolist(), len(batch)],
            positions[starts].tolist(),
        ):
            if position != current_position:
                current_position, reserve = position, 0
            on_hand = int(available[start])
            order_qty = int(requested[start])
            changes[start] = change = (
                on_hand - order_qty if on_hand + reserve >= order_qty else on_hand
            )
            reserve = _consume_reserve(
                requested[start + 1 : stop], changes[start + 1 : stop], reserve + change
            )
        yield batch.select([*POSITION_DAY, "order_id"]).append_column(
            "change", pa.array(changes)
        ).filter(changes != 0)


def _reserve_demand_qty() -> Column:
    """Return the quantity an order requests solely from the reserve, or 0 if it has any stock available."""
    return F.when(F.col("available_qty") == 0, F.col("requested_qty")).otherwise(0)


def _daily_reserve_upper_bounds(short_orders: DataFrame) -> DataFrame:
    """Compute an upper bound (``ceiling``) per position and day on the reserve before orders draw on it.

    A rejected order adds at most its available stock and leaves the reserve below its requested quantity. If the
    reserve ends a day with at least N units, it filled all of that day's orders of up to N units. A bulk order thus
    raises the bound only until later demand consumes its units. Order sizes are bucketed to bound each daily summary.
    """
    size_bucket = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.length(F.bin("requested_qty"))
    )
    bucket_window = Window.partitionBy(*POSITION_DAY).orderBy("below")
    daily_summaries = (
        short_orders.groupBy(*POSITION_DAY, size_bucket.alias("below"))
        .agg(
            F.sum(_reserve_demand_qty()).alias("asked"),
            F.sum("available_qty").alias("found"),
            F.max(F.col("requested_qty") - _reserve_demand_qty()).alias("finder"),
        )
        .withColumn("asked", F.sum("asked").over(bucket_window))
        .groupBy(*POSITION_DAY)
        .agg(
            F.sum("found").alias("found"),
            F.max("finder").alias("finder"),
            F.collect_list(F.struct("below", "asked")).alias("classes"),
        )
        .groupBy(*POSITION_KEYS)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("order_date", "found", "finder", "classes"))
            ).alias("days")
        )
    )

    def append_bound(bounds: Column, day: Column) -> Column:
        opening_bound = F.coalesce(
            F.try_element_at(bounds, F.lit(-1))["left"], F.lit(0)
        )
        upper_bound = F.least(
            opening_bound + day["found"], F.greatest(opening_bound, day["finder"])
        )
        bucket_bounds = F.transform(
            day["classes"],
            lambda bucket: F.greatest(upper_bound - bucket["asked"], bucket["below"]),
        )
        closing_bound = F.least(upper_bound, F.array_min(bucket_bounds))
        return F.array_append(
            bounds,
            F.struct(
                day["order_date"],
                upper_bound.alias("ceiling"),
                closing_bound.alias("left"),
            ),
        )

    initial_bounds = F.array().cast(
        "array<struct<order_date: date, ceiling: bigint, left: bigint>>"
    )
    return daily_summaries.select(
        *POSITION_KEYS, F.inline(F.aggregate("days", initial_bounds, append_bound))
    ).drop("left")


def filter_reserve_candidates(short_orders: DataFrame) -> DataFrame:
    """Filter out the short orders of skewed positions that cannot affect the reserve.

    Once a day's orders of one size total more than the reserve's upper bound, the rest of that size are rejected. The
    remaining row count depends on the number of days and the reserve size, not on the position's order count.
    """
    skewed_positions = find_skewed_groups(short_orders, POSITION_KEYS)
    if skewed_positions is None:
        return short_orders
    sequenced_orders = accumulate(
        short_orders.join(skewed_positions, POSITION_KEYS, "left_semi"),
        [*POSITION_DAY, "requested_qty"],
        order=["order_id"],
        cuts=id_split_keys("order_id"),
        same_size_ahead=total_before(_reserve_demand_qty()),
    )
    with_bounds = join_aggregate(
        sequenced_orders,
        _daily_reserve_upper_bounds(
            short_orders.join(skewed_positions, POSITION_KEYS, "left_semi")
        ),
        POSITION_DAY,
    )
    candidates = with_bounds.filter(
        F.col("same_size_ahead") + _reserve_demand_qty() <= F.col("ceiling")
    )
    return short_orders.join(skewed_positions, POSITION_KEYS, "left_anti").unionByName(
        candidates.select(*short_orders.columns)
    )


def whole_order_allocation(ledger: Ledger) -> DataFrame:
    """Fill each order in full or reject it, leaving the stock available for later, smaller orders."""
    partial_fills = materialize(allocate_orders(ledger).drop("fulfilled_qty"))
    changes = (
        filter_reserve_candidates(
            partial_fills.filter(F.col("available_qty") < F.col("requested_qty"))
        )
        .repartition(*POSITION_KEYS)
        .sortWithinPartitions(*POSITION_DAY, "order_id")
        .mapInArrow(
            _reserve_changes,
            "sku_id bigint, warehouse_id bigint, order_date date, order_id bigint, change bigint",
        )
    )
    orders = accumulate_in_serving_order(
        union_by_name([partial_fills, materialize(changes)]),
        partial_fills,
        "change",
        reserve=total_before(F.col("change")),
    ).filter(F.col("change").isNull())
    available = F.col("available_qty") + F.col("reserve")
    fulfilled = F.when(
        available >= F.col("requested_qty"), F.col("requested_qty")
    ).otherwise(0)
    return orders.select(
        *ORDER_COLUMNS,
        available.alias("available_qty"),
        fulfilled.alias("fulfilled_qty"),
    )
