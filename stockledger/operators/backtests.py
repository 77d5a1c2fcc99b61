"""Backtest replenishment policies against historical demand.

Each purchase depends on the policy's earlier purchases, which window functions cannot express. Spark aggregates
demand per position and day; each task then runs a daily simulation in NumPy, vectorized over a batch of positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions.numbers import non_negative, to_decimal, ceil_divide
from stockledger.operators.lookups import attach_lead_days
from stockledger.operators.movements import daily_demand
from stockledger.operators.policy import SAFETY_STOCK_DAYS
from stockledger.period import Period
from stockledger.schemas import POSITION_KEYS

# Days of demand between the reorder point and the order-up-to level.
CYCLE_DAYS = 30

_BACKTEST_SCHEMA = (
    "sku_id bigint, warehouse_id bigint, reorder_point bigint, order_up_to bigint, "
    "n_purchases bigint, lost_qty bigint, closing_qty bigint, mean_stock double"
)
_BASE_STOCK_SCHEMA = (
    "sku_id bigint, warehouse_id bigint, lead_days bigint, requested_qty bigint, "
    "base_stock bigint, fulfilled_qty bigint"
)


def _demand_histories(
    sales_orders: DataFrame, products: DataFrame, suppliers: DataFrame, period: Period
) -> DataFrame:
    """Return one row per position with demand; its ``history`` array has at most one entry per day."""
    entry = F.struct(
        F.datediff("day", F.lit(period.start)).alias("day_no"), "requested_qty"
    )
    histories = (
        daily_demand(sales_orders, period)
        .groupBy(*POSITION_KEYS)
        .agg(
            F.sum("requested_qty").alias("requested_qty"),
            F.collect_list(entry).alias("history"),
        )
    )
    return attach_lead_days(histories, products, suppliers)


def _demand_matrix(batch: pa.RecordBatch, n_days: int) -> np.ndarray:
    """Build a dense demand matrix with one row per day and one column per position in the batch."""
    history = batch["history"]
    day_no, quantity = (field.to_numpy() for field in history.flatten().flatten())
    demand = np.zeros((n_days, batch.num_rows), dtype=np.int64)
    demand[day_no, history.value_parent_indices().to_numpy()] = quantity
    return demand


def _with_results(
    batch: pa.RecordBatch, passthrough_cols: list[str], **results: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {**{name: batch[name] for name in passthrough_cols}, **results}
    )


def _replay_reorder_rule(
    n_days: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lead_days, reorder_point, order_up_to = (
            batch[name].to_numpy()
            for name in ("lead_days", "reorder_point", "order_up_to")
        )
        position_idx = np.arange(batch.num_rows)
        arrivals = np.zeros((n_days + 1, batch.num_rows), dtype=np.int64)
        stock = batch["opening_qty"].to_numpy().copy()
        on_order, n_purchases, lost_qty, stock_days = np.zeros(
            (4, batch.num_rows), dtype=np.int64
        )
        for day, demand in enumerate(_demand_matrix(batch, n_days)):
            stock += arrivals[day]
            on_order -= arrivals[day]
            fulfilled_qty = np.minimum(stock, demand)
            stock -= fulfilled_qty
            purchase_qty = np.where(
                stock + on_order < reorder_point, order_up_to - stock - on_order, 0
            )
            arrivals[np.minimum(day + lead_days, n_days), position_idx] = purchase_qty
            on_order += purchase_qty
            n_purchases += purchase_qty > 0
            lost_qty += demand - fulfilled_qty
            stock_days += stock
        yield _with_results(
            batch,
            [*POSITION_KEYS, "reorder_point", "order_up_to"],
            n_purchases=n_purchases,
            lost_qty=lost_qty,
            closing_qty=stock,
            mean_stock=stock_days / n_days,
        )


def reorder_policy_backtest(
    opening_stock: DataFrame,
    sales_orders: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    period: Period,
    safety_days: int = SAFETY_STOCK_DAYS,
    cycle_days: int = CYCLE_DAYS,
) -> DataFrame:
    """Simulate each position's purchases, lost sales and stock under an (s, S) reorder policy.

    When on-hand plus on-order stock ends a day below ``reorder_point``, the policy replenishes it to ``order_up_to``.
    """
    cover_days = {"reorder_point": safety_days, "order_up_to": safety_days + cycle_days}
    levels = {
        name: ceil_divide(
            to_decimal("requested_qty") * (F.col("lead_days") + days), period.n_days
        )
        for name, days in cover_days.items()
    }
    return (
        _demand_histories(sales_orders, products, suppliers, period)
        .join(opening_stock, POSITION_KEYS, "left")
        .withColumns({"opening_qty": non_negative("opening_qty"), **levels})
        .mapInArrow(partial(_replay_reorder_rule, period.n_days), _BACKTEST_SCHEMA)
    )


def _served_at_level(
    base_stock: np.ndarray, demand: np.ndarray, lead_days: np.ndarray
) -> np.ndarray:
    """Return the total units fulfilled over the period when each unit is replenished ``lead_days`` later.

    The cumulative fulfilled quantity cannot exceed ``base_stock`` plus its own value ``lead_days`` earlier.
    """
    position_idx = np.arange(len(base_stock))
    cum_fulfilled = np.zeros((len(demand) + 1, len(base_stock)), dtype=np.int64)
    for day, requested_qty in enumerate(demand, start=1):
        cum_fulfilled[day] = np.minimum(
            cum_fulfilled[day - 1] + requested_qty,
            base_stock + cum_fulfilled[np.maximum(day - lead_days, 0), position_idx],
        )
    return cum_fulfilled[-1]


def _search_base_stock(
    n_days: int, target_pct: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        demand = _demand_matrix(batch, n_days)
        lead_days = batch["lead_days"].to_numpy()
        target_qty = -(-target_pct * batch["requested_qty"].to_numpy() // 100)
        low, high = np.zeros_like(target_qty), target_qty
        while (low < high).any():
            mid = (low + high) // 2
            meets_target = _served_at_level(mid, demand, lead_days) >= target_qty
            low = np.where(meets_target, low, mid + 1)
            high = np.where(meets_target, mid, high)
        yield _with_results(
            batch,
            [*POSITION_KEYS, "lead_days", "requested_qty"],
            base_stock=high,
            fulfilled_qty=_served_at_level(high, demand, lead_days),
        )


def base_stock_search(
    sales_orders: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    period: Period,
    target_pct: int = 95,
) -> DataFrame:
    """Find the minimum base-stock level that would have met the target fill rate under one-for-one replenishment.

    The fill rate never decreases as the level rises, so the level is found by binary search.
    """
    if not 0 <= target_pct <= 100:
        raise ValueError(f"the target must be a percentage, not {target_pct}")
    histories = _demand_histories(sales_orders, products, suppliers, period)
    return histories.mapInArrow(
        partial(_search_base_stock, period.n_days, target_pct), _BASE_STOCK_SCHEMA
    )
