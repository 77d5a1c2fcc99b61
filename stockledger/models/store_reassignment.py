"""Reassign stores to closer warehouses, subject to warehouse capacity.

A store's load on its warehouse is ``cover_days`` of its demand. A local search improves the current assignment with two
kinds of pass:

- Group pass: stores are hash-partitioned into groups of bounded size, with a new seed each time. Each group is
  optimized within the capacity its stores already use plus a share of the free capacity. This does most of the work.
- Best-candidate pass: only the store with the largest saving for each source warehouse, target warehouse and load is
  considered, using all the free capacity. If any improving move, swap or rotation exists, one also exists among these
  candidates, and their number depends on the number of distinct loads rather than the number of stores.

Every pass produces a feasible assignment and never increases the cost. The search ends when a best-candidate pass finds
no improvement.

With more stores, it takes more passes to find the last small savings. When there are several groups, each group pass is
therefore followed by computing the optimality gap, an upper bound on the remaining saving. The search also ends once
that gap is negligible, and the best-candidate pass, which runs in a single task, is used only when group passes stall.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stockledger.frames import union_by_name
from stockledger.functions.numbers import (
    non_negative,
    to_decimal,
    null_to_zero,
    ceil_divide,
    truncating_divide,
)
from stockledger.models.placement import compute_shadow_prices, optimize_assignment
from stockledger.operators.ledger import demand_orders
from stockledger.operators.lookups import attach_product
from stockledger.period import Period
from stockledger.session import shuffle_partitions
from stockledger.sources.scratch import materialize, materialize_with_count

COVER_DAYS = 30
STORES_PER_GROUP = 1000
# Stop searching once the possible saving is below this fraction of the freight cost.
MAX_GAP = 0.0005

# A group pass counts as progress if it reduces the gap to less than this fraction of its previous value.
_PROGRESS_THRESHOLD = 0.9


def _aggregate_lane_traffic(
    sales_orders: DataFrame,
    delivery_events: DataFrame,
    products: DataFrame,
    period: Period,
) -> DataFrame:
    """Aggregate units, tonnes and the minimum reported ``km`` for each store and warehouse pair with orders."""
    orders = demand_orders(sales_orders, period, "store_id").filter(
        F.col("store_id").isNotNull()
    )
    distances = (
        delivery_events.filter(F.col("distance_km") > 0)
        .groupBy("order_id")
        .agg(F.min("distance_km").alias("km"))
    )
    return (
        attach_product(
            orders.join(distances, "order_id", "left"), products, "weight_kg"
        )
        .groupBy("store_id", "warehouse_id")
        .agg(
            F.sum("requested_qty").alias("units"),
            (F.sum(F.col("requested_qty") * non_negative("weight_kg")) / 1000).alias(
                "tonnes"
            ),
            F.min("km").alias("km"),
        )
    )


def _resolve_lane_distances(
    warehouses: DataFrame, store_lanes: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Return lane ``km`` for known warehouses from ``store_lanes``, falling back to the reported distance."""
    distances = union_by_name(
        [store_lanes.filter(F.col("distance_km") > 0), traffic.dropna(subset="km")]
    )
    lanes = distances.groupBy("store_id", "warehouse_id").agg(
        F.coalesce(F.min("distance_km"), F.min("km")).alias("km")
    )
    return lanes.join(warehouses, "warehouse_id", "left_semi")


def _sum_warehouse_loads(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("warehouse_id").agg(F.sum("load_units").alias("used"))


def _build_candidate_assignments(
    assignments: DataFrame, lanes: DataFrame, limits: DataFrame, min_saving: float
) -> DataFrame:
    """Pair each movable store with every reachable warehouse, adding the ``cost`` and free capacity (``room``)."""
    free_capacity = limits.join(
        _sum_warehouse_loads(assignments), "warehouse_id", "left"
    ).withColumn("room", F.col("limit") - null_to_zero("used"))
    targets = lanes.join(free_capacity, "warehouse_id").withColumnRenamed(
        "warehouse_id", "target_id"
    )
    move_penalty = F.when(
        F.col("target_id") == F.col("current_warehouse_id"), 1.0
    ).otherwise(1 / (1 - min_saving))
    # Cast tonnes to float so that rounding differences from summation order do not affect the assignment.
    cost = F.col("tonnes").cast("float") * F.col("km") * move_penalty
    movable = assignments.dropna(subset="current_km").join(targets, "store_id")
    return movable.select(
        "store_id",
        "warehouse_id",
        "load_units",
        "target_id",
        "room",
        cost.alias("cost"),
    )


def _champions(options: DataFrame) -> DataFrame:
    """Return all options of the stores with the lowest cost delta per source warehouse, target warehouse and load."""
    is_current = F.col("target_id") == F.col("warehouse_id")
    current_costs = options.filter(is_current).select(
        "store_id", F.col("cost").alias("present_cost")
    )
    best_store = F.min(F.struct(F.col("cost") - F.col("present_cost"), "store_id"))[
        "store_id"
    ].alias("store_id")
    grouped_moves = (
        options.filter(~is_current)
        .join(current_costs, "store_id")
        .groupBy("warehouse_id", "target_id", "load_units")
    )
    return options.join(grouped_moves.agg(best_store), "store_id", "left_semi")


def _as_arrays(options: pa.Table) -> tuple[np.ndarray, ...]:
    """Convert a group's options to arrays of store ids, warehouse ids, costs, loads, assignments and free capacity."""
    columns = {name: options[name].to_numpy() for name in options.column_names}
    store_ids, store_rows, store_idx = np.unique(
        columns["store_id"], return_index=True, return_inverse=True
    )
    target_ids, target_rows, target_idx = np.unique(
        columns["target_id"], return_index=True, return_inverse=True
    )
    costs = np.full((len(store_ids), len(target_ids)), np.inf)
    costs[store_idx, target_idx] = columns["cost"]
    assignment = np.searchsorted(target_ids, columns["warehouse_id"][store_rows])
    return (
        store_ids,
        target_ids,
        costs,
        columns["load_units"][store_rows],
        assignment,
        columns["room"][target_rows],
    )


def _optimize_group(options: pa.Table) -> pa.Table:
    store_ids, target_ids, costs, loads, initial, free_capacity = _as_arrays(options)
    optimized = optimize_assignment(costs, loads, initial, free_capacity)
    return pa.table({"store_id": store_ids, "target_id": target_ids[optimized]}).filter(
        optimized != initial
    )


def _compute_group_prices(options: pa.Table) -> pa.Table:
    _, target_ids, *solver_args = _as_arrays(options)
    return pa.table(
        {"target_id": target_ids, "price": compute_shadow_prices(*solver_args)[0]}
    )


def _split_into_groups(options: DataFrame, n_groups: int, deal: int) -> GroupedData:
    """Hash-partition the options by store, seeded by ``deal``, and split the free capacity evenly across groups."""
    group = F.pmod(F.xxhash64("store_id", F.lit(deal)), F.lit(n_groups))
    bucketed = options.withColumns(
        {"room": truncating_divide(F.col("room"), n_groups), "group": group}
    )
    return bucketed.repartition(
        min(2 * n_groups, shuffle_partitions(options.sparkSession)), "group"
    ).groupBy("group")


def _compute_optimality_gap(options: DataFrame, n_groups: int, deal: int) -> float:
    """Return an upper bound on the fraction of the current cost that any feasible assignment could save.

    This is a Lagrangian bound. For any capacity prices, the saving is at most the gain from moving every store to its
    cheapest warehouse, capacity charges included, plus the value of the free capacity. Each warehouse is priced at the
    median of its shadow prices across groups.
    """
    group_prices = _split_into_groups(options, n_groups, deal).applyInArrow(
        _compute_group_prices, "target_id long, price double"
    )
    prices = materialize(
        group_prices.groupBy("target_id").agg(F.median("price").alias("price"))
    )
    priced = options.join(prices, "target_id")
    is_current = F.col("target_id") == F.col("warehouse_id")
    adjusted_cost = F.col("cost") + F.col("load_units") * F.col("price")
    store_gaps = priced.groupBy("store_id").agg(
        (F.max(F.when(is_current, adjusted_cost)) - F.min(adjusted_cost)).alias("gap"),
        F.max(F.when(is_current, F.col("cost"))).alias("cost"),
    )
    capacity_gaps = priced.groupBy("target_id").agg(
        F.max(F.col("room") * F.col("price")).alias("gap")
    )
    # Cast to float so that the result does not depend on summation order.
    relative_gap = F.try_divide(F.sum("gap"), F.sum("cost")).cast("float")
    return (
        union_by_name([store_gaps, capacity_gaps]).agg(relative_gap).first()[0] or 0.0
    )


def _run_reassignment_pass(
    assignments: DataFrame, options: DataFrame, n_groups: int = 1, deal: int = 0
) -> DataFrame | None:
    """Run one pass over the options and return the updated assignments, or None if no store moved."""
    by_group = _split_into_groups(options, n_groups, deal)
    moves, n_moves = materialize_with_count(
        by_group.applyInArrow(_optimize_group, "store_id long, target_id long")
    )
    updated = assignments.join(moves, "store_id", "left").withColumn(
        "warehouse_id", F.coalesce("target_id", "warehouse_id")
    )
    return materialize(updated.drop("target_id")) if n_moves else None


def store_reassignment(
    stores: DataFrame,
    warehouses: DataFrame,
    store_lanes: DataFrame,
    products: DataFrame,
    sales_orders: DataFrame,
    delivery_events: DataFrame,
    period: Period,
    cover_days: int = COVER_DAYS,
    min_saving: float = 0.0,
    stores_per_group: int = STORES_PER_GROUP,
    max_gap: float = MAX_GAP,
) -> DataFrame:
    """Return each store's current and proposed warehouse, with its load, yearly tonnes and both lane distances.

    Distances come from ``store_lanes``, falling back to carrier reports. A store is never moved to or from a lane of
    unknown distance. A warehouse that is over capacity, or whose capacity is unknown, is capped at its current load.
    ``min_saving`` is the switching penalty: a new lane must be shorter by this fraction to break even with the
    current one. When the stores span several groups, the search stops once the relative optimality gap is below
    ``max_gap``; at 0 it continues until no improving move, swap or rotation remains.
    """
    if not 0 <= min_saving < 1:
        raise ValueError("min_saving must be at least 0 and below 1")
    traffic = materialize(
        _aggregate_lane_traffic(sales_orders, delivery_events, products, period)
    )
    store_demand = traffic.groupBy("store_id").agg(
        ceil_divide(to_decimal(F.sum("units")) * cover_days, period.n_days).alias(
            "load_units"
        ),
        F.sum("tonnes").alias("tonnes"),
    )
    lanes = materialize(_resolve_lane_distances(warehouses, store_lanes, traffic))
    lane_keys = ["store_id", "warehouse_id"]
    assignments, n_stores = materialize_with_count(
        stores.select(*lane_keys, F.col("warehouse_id").alias("current_warehouse_id"))
        .join(store_demand, "store_id", "left")
        .join(lanes.withColumnRenamed("km", "current_km"), lane_keys, "left")
        .fillna({"load_units": 0, "tonnes": 0.0})
    )
    limit = F.greatest("capacity_units", "used", F.lit(0)).alias("limit")
    limits = materialize(
        warehouses.join(
            _sum_warehouse_loads(assignments), "warehouse_id", "left"
        ).select("warehouse_id", limit)
    )
    n_groups = max(1, math.ceil(n_stores / stores_per_group))
    gap = math.inf
    options = _build_candidate_assignments(assignments, lanes, limits, min_saving)
    for iteration in count():
        assignments = (
            _run_reassignment_pass(assignments, options, n_groups, iteration)
            or assignments
        )
        options = materialize(
            _build_candidate_assignments(assignments, lanes, limits, min_saving)
        )
        if n_groups > 1:
            previous_gap = gap
            gap = _compute_optimality_gap(options, n_groups, iteration + 1)
            if gap < max_gap:
                break
            if gap < _PROGRESS_THRESHOLD * previous_gap:
                continue
        if (
            improved := _run_reassignment_pass(assignments, _champions(options))
        ) is None:
            break
        assignments = improved
        options = _build_candidate_assignments(improved, lanes, limits, min_saving)
    return assignments.join(lanes, lane_keys, "left").select(
        "store_id",
        "current_warehouse_id",
        F.col("warehouse_id").alias("new_warehouse_id"),
        "load_units",
        "tonnes",
        "current_km",
        F.col("km").alias("new_km"),
    )
