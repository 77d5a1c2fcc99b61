"""Allocate stock to sales orders under lost-sales, backorder or fair-share policies, all allowing partial fills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.frames import join_aggregate, union_by_name
from stockledger.functions.dates import days_between
from stockledger.functions.numbers import non_negative, to_decimal, truncating_divide
from stockledger.operators.ledger import ORDER_COLUMNS, Ledger, demand_rows
from stockledger.operators.running import (
    RunningAggregate,
    accumulate,
    balance_before,
    id_split_keys,
    latest_before,
    total_before,
)
from stockledger.operators.stock import stock_days
from stockledger.schemas import POSITION_KEYS
from stockledger.sources.scratch import materialize

POSITION_DAY = [*POSITION_KEYS, "order_date"]


def accumulate_in_serving_order(
    df: DataFrame,
    sizing_df: DataFrame,
    *tiebreakers: str,
    drop_copies: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Compute running aggregates per position by date and order id. Null order ids sort first within a day."""
    sort_cols = ["order_date", "order_id", *tiebreakers]
    return accumulate(
        df,
        POSITION_KEYS,
        sort_cols,
        [F.col("order_date"), *id_split_keys("order_id")],
        sizing_df,
        drop_copies,
        **aggregates,
    )


def _orders_and_supply(orders: DataFrame, ledger: Ledger) -> DataFrame:
    """Union the orders with each position's daily ``supplied_qty``. Supply rows have a null order id."""
    supply = ledger.lots().groupBy(
        *POSITION_KEYS, F.col("lot_date").alias("order_date")
    )
    return union_by_name([orders, supply.agg(F.sum("lot_qty").alias("supplied_qty"))])


def allocate_with_issued_qty(ledger: Ledger, *extra: str) -> DataFrame:
    """Allocate as in ``allocate_orders`` and add ``issued_before``: units issued to the position's earlier orders."""
    movements = accumulate_in_serving_order(
        _orders_and_supply(
            demand_rows(ledger.sales_orders, ledger.period, *extra), ledger
        ),
        ledger.sales_orders,
        drop_copies=True,
        available_qty=balance_before(
            F.coalesce("supplied_qty", -F.col("requested_qty"))
        ),
        supplied_before=total_before(F.col("supplied_qty")),
    )
    return movements.filter(F.col("order_id").isNotNull()).select(
        *ORDER_COLUMNS,
        *extra,
        "available_qty",
        F.least("requested_qty", "available_qty").alias("fulfilled_qty"),
        (F.col("supplied_before") - F.col("available_qty")).alias("issued_before"),
    )


def allocate_orders(ledger: Ledger, *extra: str) -> DataFrame:
    """Allocate stock first come, first served, treating unmet demand as lost sales.

    Returns each order with its ``extra`` columns, the ``available_qty`` just before it and its
    ``fulfilled_qty``. Within a day, receipts are processed first, then orders by ascending id.
    """
    return allocate_with_issued_qty(ledger, *extra).drop("issued_before")


def backorder_allocation(ledger: Ledger) -> DataFrame:
    """Backorder unmet demand against later receipts, and report how much of each order was filled and when.

    Orders are filled in strict FIFO order with no lost sales, so the n-th unit requested is the n-th unit supplied.
    An order is complete when the receipt containing its last unit arrives.
    """
    running_totals = materialize(
        accumulate_in_serving_order(
            _orders_and_supply(ledger.orders(), ledger),
            ledger.sales_orders,
            requested_before=total_before(F.col("requested_qty")),
            supplied_before=total_before(F.col("supplied_qty")),
        )
    )
    is_order = F.col("order_id").isNotNull()
    last_unit = F.col("requested_before") + F.col("requested_qty")
    supply = F.struct(
        (F.col("supplied_before") + F.col("supplied_qty")).alias("reach"), "order_date"
    )
    orders = accumulate(
        running_totals.withColumn(
            "unit", F.when(is_order, last_unit).otherwise(F.col("supplied_before") + 1)
        ),
        POSITION_KEYS,
        order=["unit", "order_id"],
        cuts=id_split_keys("unit"),
        last_supply=latest_before(F.when(~is_order, supply)),
    ).filter(is_order)

    def compute_filled_qty(supply_col: str) -> Column:
        return F.least(
            "requested_qty", non_negative(F.col(supply_col) - F.col("requested_before"))
        )

    completed_date = F.when(
        F.col("last_supply.reach") >= last_unit,
        F.greatest("order_date", "last_supply.order_date"),
    )
    return orders.select(
        "order_id",
        "requested_qty",
        compute_filled_qty("supplied_before").alias("immediate_qty"),
        compute_filled_qty("last_supply.reach").alias("filled_qty"),
        completed_date.alias("completed_date"),
        days_between("order_date", completed_date).alias("wait_days"),
    )


def _largest_remainder_shares(orders: DataFrame) -> DataFrame:
    """Allocate ``day_stock`` pro rata. Leftover units go to the largest remainders, with ties broken by lowest id."""
    numerator = to_decimal("day_stock") * to_decimal("requested_qty")
    shares = orders.withColumns(
        {
            "share_qty": truncating_divide(numerator, F.col("day_demand")),
            "priority": -(numerator % F.col("day_demand")).cast("bigint"),
        }
    )
    unallocated = shares.groupBy(*POSITION_DAY).agg(
        (F.max("day_stock") - F.sum("share_qty")).alias("spare_qty")
    )
    ranked = accumulate(
        shares,
        POSITION_DAY,
        order=["priority", "order_id"],
        cuts=[F.col("priority"), *id_split_keys("order_id")],
        n_ahead=total_before(F.lit(1)),
    )
    extra_unit = (F.col("n_ahead") < F.col("spare_qty")).cast("int")
    return join_aggregate(ranked, unallocated, POSITION_DAY).withColumn(
        "fulfilled_qty", F.col("share_qty") + extra_unit
    )


def fair_share_allocation(ledger: Ledger) -> DataFrame:
    """Allocate stock in proportion to order size on days when demand exceeds it.

    Daily totals match first come, first served, so the daily ledger identifies the shortage days.
    Only orders on shortage days with nonzero stock need to be ranked.
    """
    shortage_days = (
        stock_days(ledger)
        .filter(F.col("lost_qty") > 0)
        .select(
            *POSITION_KEYS,
            F.col("day").alias("order_date"),
            F.col("fulfilled_qty").alias("day_stock"),
            F.col("requested_qty").alias("day_demand"),
        )
    )
    orders = materialize(ledger.orders().join(shortage_days, POSITION_DAY, "left"))
    all_or_nothing = orders.filter(
        F.col("day_stock").isNull() | (F.col("day_stock") == 0)
    )
    return union_by_name(
        [
            all_or_nothing.withColumn(
                "fulfilled_qty", F.coalesce("day_stock", "requested_qty")
            ),
            _largest_remainder_shares(orders.filter(F.col("day_stock") > 0)),
        ]
    ).select(
        *ORDER_COLUMNS,
        "fulfilled_qty",
        F.col("day_stock").isNotNull().alias("is_rationed"),
    )
