"""Worked example covering six days in one warehouse, small enough to verify by hand. Day 1 is a Thursday."""

import pytest

from stockledger.operators import allocation, counts, orders, stock, transit
from stockledger.operators.ledger import Ledger
from stockledger.period import Period
from tests.support import day, make_timestamp, collect_sorted_rows, table

PERIOD = Period(day(1), day(6))


@pytest.fixture(scope="module")
def ledger(spark):
    purchases = [
        (1, 1, 1, 1, day(1), day(3), day(4), 20, 15),
        (2, 1, 1, 1, day(3), day(8), day(8), 50, 50),
        (3, 1, 2, 1, day(2), day(5), day(5), 400, 400),
        (4, 1, 3, 1, day(-1), day(4), day(3), 30, 30),
        (5, 1, 3, 1, day(4), day(9), None, 40, None),
    ]
    sales = [
        (1, 1, 1, 4),
        (2, 1, 2, 5),
        (3, 1, 2, 3),
        (4, 1, 3, 7),
        (5, 1, 4, 9),
        (6, 1, 7, 2),
        (7, 3, 2, 39),
    ]
    return Ledger(
        table(spark, "opening_stock", [(1, 1, 10), (2, 1, 500), (3, 1, 200)]),
        table(spark, "purchase_orders", purchases),
        table(
            spark,
            "sales_orders",
            [
                (order_id, sku, 1, 1, day(day_no), qty)
                for order_id, sku, day_no, qty in sales
            ],
        ),
        PERIOD,
    )


@pytest.fixture(scope="module")
def products(spark):
    return table(
        spark,
        "products",
        [{"sku_id": sku, "abc_curve": curve} for sku, curve in enumerate("BCA", 1)],
    )


def collect_series_by_sku(df, value_column, date_column="snapshot_date"):
    series_by_sku = {}
    for sku_id, _, value in collect_sorted_rows(
        df, "sku_id", date_column, value_column
    ):
        series_by_sku.setdefault(sku_id, []).append(value)
    return series_by_sku


def test_orders_are_allocated_fifo_and_unmet_demand_is_not_backordered(ledger):
    allocations = collect_sorted_rows(
        allocation.allocate_orders(ledger), "order_id", "available_qty", "fulfilled_qty"
    )
    assert allocations == [
        (1, 10, 4),
        (2, 6, 5),
        (3, 1, 1),
        (4, 0, 0),
        (5, 15, 9),
        (7, 200, 39),
    ]


def test_backorders_are_filled_from_next_receipt(ledger):
    allocations = collect_sorted_rows(
        allocation.backorder_allocation(ledger),
        "order_id",
        "immediate_qty",
        "filled_qty",
        "wait_days",
    )
    assert allocations == [
        (1, 4, 4, 0),
        (2, 5, 5, 0),
        (3, 1, 3, 2),
        (4, 0, 7, 1),
        (5, 6, 6, None),
        (7, 39, 39, 0),
    ]


def test_stock_is_forward_filled_on_days_without_movements(ledger):
    assert collect_series_by_sku(stock.daily_stock(ledger), "theoretical_stock") == {
        1: [6, 0, 0, 6, 6, 6],
        2: [500, 500, 500, 500, 900, 900],
        3: [200, 161, 191, 191, 191, 191],
    }


def test_in_transit_with_and_without_prior_period_orders(ledger):
    transit_df = transit.in_transit(ledger.purchase_orders, ledger.sales_orders, PERIOD)
    expected_in_period = {1: [20, 20, 70, 50, 50, 50], 2: [0, 400, 400, 400, 0, 0]}
    assert collect_series_by_sku(transit_df, "in_transit_qty") == {
        **expected_in_period,
        3: [30, 30, 0, 40, 40, 40],
    }
    assert collect_series_by_sku(transit_df, "in_transit_no_carry") == {
        **expected_in_period,
        3: [0, 0, 0, 10, 10, 10],
    }


def test_cycle_counts_are_scheduled_by_abc_class(ledger, products):
    schedule_df = counts.count_schedule(ledger.mentions().distinct(), products, PERIOD)
    assert collect_series_by_sku(schedule_df, "days_since_count") == {
        1: [1, 2, 3, 4, 5, 1],
        2: [1, 1, 2, 3, 4, 5],
        3: [1] * 6,
    }
    expected_qty_by_sku = collect_series_by_sku(
        counts.expected_count(ledger, products), "expected_qty", "count_date"
    )
    assert expected_qty_by_sku == {1: [5], 2: [498], 3: [199, 160, 190, 190, 190, 190]}


def test_shipments_include_only_allocated_orders_and_use_latest_event(spark, ledger):
    events = [
        (1, 1, 5, day(1), day(3), 80.0, make_timestamp(3)),
        (2, 1, 6, day(1), None, 90.0, make_timestamp(3)),
        (4, 3, 5, day(2), day(9), 70.0, make_timestamp(4)),
        (3, 3, 5, day(2), day(4), 70.0, make_timestamp(5)),
        (5, 4, 5, day(3), day(5), 60.0, make_timestamp(5)),
    ]
    tracked_df = orders.tracked_orders(
        ledger, table(spark, "delivery_events", events), *orders.REPORT_COLUMNS
    )
    resolved = collect_sorted_rows(
        orders.resolve_orders(ledger, tracked_df),
        "order_id",
        "fulfilled_qty",
        "actual_delivery_date",
    )
    fulfilled = enumerate([4, 5, 1, 0, 9, 0, 39], 1)
    assert resolved == [
        (order_id, quantity, day(4) if order_id == 3 else None)
        for order_id, quantity in fulfilled
    ]
    shipments = collect_sorted_rows(
        orders.build_shipments(tracked_df), "shipment_id", "order_id", "carrier_id"
    )
    assert shipments == [(1, 1, 6), (2, 2, None), (3, 3, 5), (4, 7, None), (5, 5, None)]
