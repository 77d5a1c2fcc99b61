"""Pack each warehouse's daily orders into vehicle loads using next-fit bin packing.

Next-fit is sequential: a load is closed when the next order does not fit, so every decision depends on the
previous one. To parallelize it, a large day is split into segments and each segment is summarized by its end
state for every possible start state. A short sequential pass over the summaries resolves each segment's actual
start state, after which the segments are packed independently.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions.freight import unit_grams
from stockledger.operators.lookups import attach_product
from stockledger.operators.numbering import assign_ids
from stockledger.operators.orders import shippable_orders
from stockledger.operators.running import id_block

LOAD_LIMIT_G = 1_000_000

_DAY_KEYS = ["warehouse_id", "order_date"]
_SEGMENT_KEYS = [*_DAY_KEYS, "segment"]
_SEGMENT_SCHEMA = "warehouse_id bigint, order_date date, segment bigint"
_SEGMENT_SUMMARY_SCHEMA = f"{_SEGMENT_SCHEMA}, joining_g array<bigint>, n_loads array<bigint>, open_g array<bigint>"
_START_STATE_SCHEMA = (
    f"{_SEGMENT_SCHEMA}, loads_before bigint, open_g bigint, later_g bigint"
)
_LOAD_SCHEMA = "order_id bigint, warehouse_id bigint, order_date date, weight_g bigint, load_no bigint, load_weight_g bigint"


def _compute_load_boundaries(
    orders: pa.Table, limit_g: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weight prefix sums (from 0) and the exclusive end index of a load starting at each order."""
    prefix_sums = np.concatenate([[0], np.cumsum(orders["weight_g"].to_numpy())])
    ends = np.searchsorted(prefix_sums, prefix_sums[:-1] + limit_g, side="right") - 1
    return prefix_sums, np.maximum(ends, np.arange(1, len(prefix_sums)))


def _summarize_segment(limit_g: int, orders: pa.Table) -> pa.Table:
    """Compute the new load count and last load weight for each prefix of orders that could join an open load."""
    prefix_sums, ends = _compute_load_boundaries(orders.sort_by("sequence"), limit_g)
    joining = prefix_sums[: np.searchsorted(prefix_sums, limit_g, side="right")]
    starts = np.arange(min(len(joining), len(ends)))
    n_loads = np.ones(len(starts), dtype=np.int64)
    while (has_next := ends[starts] < len(ends)).any():
        starts = np.where(has_next, ends[starts], starts)
        n_loads += has_next
    summary = orders.select(_SEGMENT_KEYS).slice(0, 1)
    for name, values in {
        "joining_g": joining,
        "n_loads": n_loads,
        "open_g": prefix_sums[-1] - prefix_sums[starts],
    }.items():
        summary = summary.append_column(name, pa.array([values]))
    return summary


def _compute_start_states(limit_g: int, summaries: pa.Table) -> pa.Table:
    """Compute the start state of each segment of a day.

    The state holds the number of loads started so far, the weight of the open load, and the weight that later
    segments add to this segment's last load.
    """
    summaries = summaries.sort_by("segment")
    loads_before, start_open_g, later_g = np.zeros(
        (3, summaries.num_rows), dtype=np.int64
    )
    n_loads = 0
    open_g = limit_g + 1
    open_load_segment = 0
    for index in range(summaries.num_rows):
        joining, new_loads, end_open_g = (
            summaries[name][index].values.to_numpy()
            for name in summaries.column_names[3:]
        )
        loads_before[index], start_open_g[index] = n_loads, open_g
        prefix_len = max(
            np.searchsorted(joining, limit_g - open_g, side="right") - 1, 0
        )
        later_g[open_load_segment:index] += joining[prefix_len]
        if prefix_len < len(new_loads):
            n_loads = n_loads + new_loads[prefix_len]
            open_g = end_open_g[prefix_len]
            open_load_segment = index
        else:
            open_g += joining[prefix_len]
    start_states = {
        "loads_before": loads_before,
        "open_g": start_open_g,
        "later_g": later_g,
    }
    return pa.table(
        {**{name: summaries[name] for name in _SEGMENT_KEYS}, **start_states}
    )


def _pack_segment(limit_g: int, orders: pa.Table, start: pa.Table) -> pa.Table:
    """Pack one segment. If ``start`` is empty, the segment covers a whole day and begins with a new load."""
    state = (
        start.to_pylist()[0]
        if start.num_rows
        else {"loads_before": 0, "open_g": limit_g + 1, "later_g": 0}
    )
    orders = orders.sort_by("sequence")
    prefix_sums, ends = _compute_load_boundaries(orders, limit_g)
    bounds = [
        0,
        max(
            int(np.searchsorted(prefix_sums, limit_g - state["open_g"], side="right"))
            - 1,
            0,
        ),
    ]
    while bounds[-1] < len(ends):
        bounds.append(ends[bounds[-1]])
    weights = np.diff(prefix_sums[bounds])
    weights[0] += state["open_g"]
    weights[-1] += state["later_g"]
    load_indices = np.repeat(np.arange(len(weights)), np.diff(bounds))
    return (
        orders.select(["order_id", *_DAY_KEYS, "weight_g"])
        .append_column("load_no", pa.array(load_indices + state["loads_before"]))
        .append_column("load_weight_g", pa.array(weights[load_indices]))
    )


def pack_loads(orders: DataFrame, limit_g: int = LOAD_LIMIT_G) -> DataFrame:
    """Pack orders into loads by ``weight_g``, in store order.

    Orders are never split, so a single-order load may exceed ``limit_g``.
    """
    sequenced = (
        assign_ids(
            orders, [*_DAY_KEYS, F.asc_nulls_last("store_id"), "order_id"], "sequence"
        )
        .withColumn("segment", id_block("sequence"))
        .select(*_SEGMENT_KEYS, "sequence", "order_id", "weight_g")
    )
    split_days = (
        sequenced.groupBy(*_DAY_KEYS)
        .agg((F.min("segment") < F.max("segment")).alias("is_cut"))
        .filter("is_cut")
    )
    start_states = (
        sequenced.join(split_days, _DAY_KEYS, "left_semi")
        .groupBy(*_SEGMENT_KEYS)
        .applyInArrow(
            lambda segment: _summarize_segment(limit_g, segment),
            _SEGMENT_SUMMARY_SCHEMA,
        )
        .groupBy(*_DAY_KEYS)
        .applyInArrow(
            lambda summaries: _compute_start_states(limit_g, summaries),
            _START_STATE_SCHEMA,
        )
    )
    segments = sequenced.groupBy(*_SEGMENT_KEYS).cogroup(
        start_states.groupBy(*_SEGMENT_KEYS)
    )
    return segments.applyInArrow(
        lambda segment, start: _pack_segment(limit_g, segment, start), _LOAD_SCHEMA
    )


def truck_loads(
    allocated: DataFrame, products: DataFrame, limit_g: int = LOAD_LIMIT_G
) -> DataFrame:
    """Return the load number and load weight for each shippable order. Unknown weights count as 0."""
    weight = F.col("fulfilled_qty") * unit_grams(F.col("weight_kg"))
    shippable = attach_product(shippable_orders(allocated), products, "weight_kg")
    return pack_loads(
        shippable.select("order_id", *_DAY_KEYS, "store_id", weight.alias("weight_g")),
        limit_g,
    )
