"""Check reports on small inputs against hand-computed results: ties, nulls, unknown IDs and zero denominators."""

from decimal import Decimal

import pytest

from stockledger.cli import commands
from tests.support import day, make_timestamp, collect_sorted_rows, write_inputs


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, *columns, **tables):
        return collect_sorted_rows(
            commands()[name](spark, write_inputs(tmp_path, **tables)), *columns
        )

    return run_report


SUPPLIERS = [(1, "", "", 0.9, 5), (2, "", "", None, None), (3, "", "", 0.5, 9)]
PURCHASES = [
    *[(1, 1, 1, 1, day(1), day(5), day(5), 10, 10)] * 2,
    (2, 1, 1, 1, day(1), day(5), day(6), 10, 12),
    (3, 1, 1, 1, day(-40), day(-30), day(-40), 8, 0),
    (4, 1, 1, 1, day(9), day(5), day(8), 8, 6),
    (5, 2, 1, 1, day(1), None, day(8), 10, 10),
    (6, 2, 1, 1, day(1), day(5), day(3), 0, 0),
    (7, 2, 1, 1, day(1), day(5), None, 10, None),
    (8, 77, 1, 1, day(1), day(5), day(5), 10, -1),
    (9, None, 1, 1, day(1), day(5), day(5), 10, 10),
]


def test_classify_receipts(report):
    assert report("classify_receipts", purchase_orders=PURCHASES) == [
        (1, 1, 0, True, True, 0, 0.0),
        (2, 1, 1, False, True, 0, 0.0),
        (3, 1, -10, True, False, 8, 1.0),
        (4, 1, 3, False, False, 2, 0.25),
        (5, 2, None, None, True, 0, 0.0),
        (6, 2, -2, True, None, None, None),
        (8, 77, 0, True, None, None, None),
        (9, None, 0, True, True, 0, 0.0),
    ]


def test_supplier_otif(report):
    assert report("supplier_otif", purchase_orders=PURCHASES, suppliers=SUPPLIERS) == [
        (1, 0.9, 4, 0.5, 0.5, 0.25),
        (2, None, 0, None, None, None),
        (3, 0.5, 0, None, None, None),
    ]


def test_supplier_lead_time(report):
    assert report(
        "supplier_lead_time", purchase_orders=PURCHASES, suppliers=SUPPLIERS
    ) == [
        (1, 5, 3, 0, 3.0, 5),
        (2, None, 2, 2, 4.5, 7),
        (3, 9, 0, None, None, None),
    ]


# The 45 units fulfill orders 1 to 4 and half of order 5. Order 6 is unfulfilled, and orders 7 and 8 are excluded.
DELIVERIES = {
    "opening_stock": [(1, 1, 45)],
    "carriers": [(1, "", 0.9), (2, "", None), (3, "", 0.5)],
    "sales_orders": [
        *[(1, 1, 1, 1, day(1), 10, day(3))] * 2,
        (2, 1, 1, 1, day(1), 10, day(3)),
        (3, 1, None, 1, day(2), 10, None),
        (4, 1, 77, 1, day(31), 10, day(33)),
        (5, 1, 1, 1, day(32), 10, day(34)),
        (6, 1, 1, 1, day(32), 10, day(34)),
        (7, 1, 2, 1, day(0), 10, day(3)),
        (8, 1, 2, 1, day(5), 0, day(7)),
    ],
    "delivery_events": [
        (1, 1, 1, day(1), day(3), 199.9, make_timestamp(3)),
        (2, 2, 1, day(1), day(2), 50.0, make_timestamp(6)),
        (3, 2, 1, day(1), day(6), 200.0, make_timestamp(6)),
        (4, 3, 2, day(5), day(4), 10.0, make_timestamp(5)),
        (5, 4, 99, day(31), day(34), 399.9, make_timestamp(34)),
        (9, 5, 1, day(32), None, 50.0, make_timestamp(32)),
        (6, 5, 1, None, day(33), -1.0, make_timestamp(33)),
        (7, 6, 3, day(32), day(33), 50.0, make_timestamp(33)),
    ],
}


def test_demand_profile(report):
    assert report("demand_profile", **DELIVERIES) == [
        (1, 1, 6, 60, 180 / 365, 60 / 365)
    ]


def test_fill_rate(report):
    assert report("fill_rate", **DELIVERIES) == [
        (1, day(1), 4, 40, 40, 0, 1.0, 0),
        (1, day(32), 2, 20, 5, 15, 0.25, 2),
    ]


def test_store_service_level(report):
    expected = [
        (None, 1, 0.0, 1.0, 0.0),
        (1, 4, 0.5, 0.5, 0.25),
        (77, 1, 0.0, 1.0, 0.0),
    ]
    assert report("store_service_level", **DELIVERIES) == expected


def test_carrier_on_time(report):
    expected = [
        (1, 0.9, 3, 2 / 3, 3.5),
        (2, None, 1, None, None),
        (3, 0.5, 0, None, None),
    ]
    assert report("carrier_on_time", **DELIVERIES) == expected


def test_delay_by_distance(report):
    assert report("delay_by_distance", **DELIVERIES) == [
        (0, 1, 0, 0.0, None),
        (200, 2, 2, 1.0, 2.0),
    ]


# Book stock for SKU 1 drops from 100 to 90 on day 4. SKUs 2 and 3 have no stock, and SKU 4 has no transactions.
COUNTS = {
    "products": [{"sku_id": 1, "abc_curve": "B"}, {"sku_id": 2, "abc_curve": "a"}],
    "opening_stock": [(1, 1, 100), (4, 1, 5)],
    "sales_orders": [(sku_id, sku_id, 1, 1, day(4), 10) for sku_id in (1, 2, 3)],
    "count_observations": [
        *[(1, 1, day(2), 94)] * 2,
        (1, 1, day(3), -1),
        (1, 1, day(5), 90),
        (1, 1, day(6), 92),
        (1, 1, day(366), 1),
        (2, 1, day(1), 3),
        (3, 1, day(9), 0),
        (4, 1, day(1), 5),
    ],
}


def test_count_variance(report):
    exposure = 100 * 2 + 90 * 3 + 90 * 1
    assert report("count_variance", **COUNTS) == [
        (None, 2, 1, 3, 3, None),
        ("weekly", 3, 1, -4, 8, 4 / exposure),
    ]


def test_count_adjusted_stock(report):
    rows = report("count_adjusted_stock", **COUNTS)
    first_week = [
        (100, None),
        (94, -6),
        (94, None),
        (84, None),
        (90, 6),
        (92, 2),
        (92, None),
    ]
    assert (
        len(rows) == 3 * 365
        and [row[3:] for row in rows[:7]] == first_week
        and rows[364][3:] == (92, None)
    )
    assert [row[3:] for row in rows[365:370]] == [
        (3, 3),
        (3, None),
        (3, None),
        (0, None),
        (0, None),
    ]


def test_abc_classify(report):
    costs = {1: 2.005, 2: 10.05, 3: None, 4: 1.0, 5: 99.0}
    products = [
        {"sku_id": sku_id, "unit_cost": cost, "abc_curve": "B "}
        for sku_id, cost in costs.items()
    ]
    demand = [
        (1, 1, 1, 10),
        (2, 2, 1, 1),
        (3, 2, 2, 1),
        (4, 3, 1, 500),
        (5, 4, 1, 3),
        (6, 5, 1, -9),
        (7, 77, 1, 900),
    ]
    sales = [
        (order_id, sku_id, 1, warehouse_id, day(1), qty)
        for order_id, sku_id, warehouse_id, qty in demand * 2
    ]
    assert report("abc_classify", products=products, sales_orders=sales) == [
        (1, 10, Decimal("20.10"), 1, "A", "B "),
        (2, 2, Decimal("20.10"), 2, "B", "B "),
        (3, 500, 0, 4, "C", "B "),
        (4, 3, 3, 3, "C", "B "),
        (5, 0, 0, 5, "C", "B "),
    ]


def test_fifo_lot_trace(report):
    receipts = [(8, 2, day(2), 4), (7, None, day(2), 3), (6, 2, day(9), 5)]
    orders = [
        (1, None, day(1), 3),
        (2, 5, day(2), 6),
        (3, 5, day(3), 9),
        (4, 5, day(4), 1),
        (0, 5, day(9), 2),
    ]
    assert report(
        "fifo_lot_trace",
        opening_stock=[(1, 1, 5)],
        purchase_orders=[
            (po_id, supplier, 1, 1, day(0), None, date, 9, qty)
            for po_id, supplier, date, qty in receipts
        ],
        sales_orders=[
            (order_id, 1, store, 1, date, qty) for order_id, store, date, qty in orders
        ],
    ) == [
        (0, 6, 2, 5, day(9), 2),
        (1, None, None, None, day(1), 3),
        (2, None, None, 5, day(1), 2),
        (2, 7, None, 5, day(2), 3),
        (2, 8, 2, 5, day(2), 1),
        (3, 8, 2, 5, day(2), 3),
    ]


def test_po_version_history(report):
    def make_po(po_id, qty):
        return po_id, None, 1, 1, day(1), None, None, qty, None

    first_ts = make_timestamp(370)
    second_ts = make_timestamp(371)
    third_ts = make_timestamp(372)
    changes = [
        (9, "update", first_ts, *make_po(1, 10)),
        *[(2, "update", second_ts, *make_po(1, 11))] * 2,
        (3, "update", second_ts, *make_po(1, 12)),
        (5, "delete", first_ts, 2),
        (4, "insert", third_ts, *make_po(2, 20)),
        (6, "delete", first_ts, 3),
    ]
    columns = [
        "po_id",
        "version_no",
        "valid_from",
        "valid_to",
        "is_current",
        "ordered_qty",
    ]
    assert report(
        "po_version_history",
        *columns,
        purchase_orders=[make_po(1, 10), make_po(2, 20)],
        po_changes=changes
    ) == [
        (1, 1, None, second_ts, False, 10),
        (1, 2, second_ts, second_ts, False, 11),
        (1, 3, second_ts, None, True, 12),
        (2, 1, None, first_ts, False, 20),
        (2, 2, third_ts, None, True, 20),
    ]


def test_transfer_proposals(report):
    # Warehouses 1 and 2 each have 6 surplus units. Warehouse 3 needs 8, and warehouse 4 needs 9 minus 2 in transit.
    demand = [(1, 337, 1), (2, 338, 2), (3, 365, 8), (4, 350, 9)]
    assert report(
        "transfer_proposals",
        opening_stock=[(1, 1, 7), (1, 2, 10)],
        sales_orders=[
            (warehouse_id, 1, 1, warehouse_id, day(day_no), qty)
            for warehouse_id, day_no, qty in demand
        ],
        purchase_orders=[(1, 1, 1, 4, day(360), None, None, 2, None)],
    ) == [(1, 1, 3, 6), (1, 2, 3, 2), (1, 2, 4, 4)]


# Order 2 depletes the 10 opening units on day 2. Four arrive and sell out on day 5; six are in stock on days 8 and 9.
SHORTAGES = {
    "opening_stock": [(1, 1, 10)],
    "purchase_orders": [
        *[(1, 7, 1, 1, day(1), day(2), day(5), 4, 4)] * 2,
        (2, 8, 1, 1, day(1), day(3), day(8), 6, 6),
        (3, 9, 1, 1, day(1), day(3), day(8), 1, 0),
        (4, 9, 1, 1, day(1), None, None, 50, None),
    ],
    "sales_orders": [
        *[(1, 1, 1, 1, day(2), 4)] * 2,
        (2, 1, 1, 1, day(2), 6),
        (3, 1, 1, 1, day(2), 3),
        (4, 1, 1, 1, day(3), 2),
        (5, 1, 1, 1, day(5), 4),
        (6, 1, 1, 1, day(10), 7),
        (7, 1, 1, 1, day(10), 1),
        (8, 1, 1, 1, day(10), 0),
    ],
}


def test_stockout_episodes(report):
    assert report("stockout_episodes", **SHORTAGES) == [
        (1, 1, day(2), day(7), 6, 5, 2, False),
        (1, 1, day(10), day(365), 356, 2, 2, True),
    ]


def test_stockout_episodes_on_high_volume_day(report, short_segments):
    orders = [(order_id, 1, 1, 1, day(365), 2) for order_id in range(50)]
    actual = report(
        "stockout_episodes", opening_stock=[(1, 1, 41)], sales_orders=orders
    )
    assert actual == [(1, 1, day(365), day(365), 1, 59, 30, True)]


def test_lost_sales_attribution(report):
    assert report("lost_sales_attribution", **SHORTAGES) == [
        (3, 3, 1, 4, 1, 7),
        (4, 2, 3, 11, 2, 8),
        (6, 1, 0, 0, None, None),
        (7, 1, 0, 0, None, None),
    ]


def test_top_lost_skus(report):
    products = [
        *((sku_id, "", "", 1, 0.125) for sku_id in range(1, 12)),
        (12, "", "", 1, None),
        (13, "", "", 1, 1.17),
    ]
    orders = [(sku_id, sku_id, 1, 1, day(31), 1) for sku_id in range(1, 15)]
    actual = report("top_lost_skus", products=products, sales_orders=orders)
    tied_rows = [
        (1, day(1), sku_id + 1, sku_id, 1, Decimal("0.13"), pytest.approx(0.05))
        for sku_id in range(1, 10)
    ]
    assert actual == [
        (1, day(1), 1, 13, 1, Decimal("1.17"), pytest.approx(0.45)),
        *tied_rows,
    ]


def test_open_po_aging(report):
    overdue_pos = [
        (delay, 1, 1, 1, day(-delay), day(31 - delay), day(32), 10)
        for delay in (0, 1, 7, 8, 30, 31)
    ]
    other_pos = [
        (40, None, 1, 1, day(31), None, day(60), 5),
        (41, 2, 1, 1, day(1), day(2), day(31), 5),
        (42, 2, 1, 1, day(1), day(2), None, 0),
    ]
    assert report("open_po_aging", purchase_orders=2 * overdue_pos + other_pos) == [
        (day(31), None, 1, 5, 0, 0, 0, day(31)),
        (day(31), 1, 6, 60, 2, 2, 1, day(-31)),
        (day(59), None, 1, 5, 0, 0, 0, day(31)),
    ]


def test_order_outcomes(report):
    assert report("order_outcomes", stores=[(1, "", "North", 1)], **DELIVERIES) == [
        (None, day(1), 2, 0, 0, 1, 1, 0, 0.0),
        ("North", day(1), 2, 0, 0, 0, 1, 1, 0.5),
        ("North", day(32), 2, 1, 1, 0, 0, 0, 0.0),
    ]


def test_delivery_reconciliation(report):
    orders = [(order_id, 1, 1, 1, day(2), 1) for order_id in range(1, 7)]
    events = [
        (1, 1, 5, day(2), day(2), 9.0, make_timestamp(2)),
        (2, 3, 5, day(1), None, 9.0, make_timestamp(2)),
        *[(3, 4, 5, day(2), day(3), 9.0, make_timestamp(3))] * 2,
        (4, 4, 6, day(2), None, 9.0, make_timestamp(3)),
        (5, 5, 5, day(3), day(2), 9.0, make_timestamp(3)),
        (6, 99, None, day(2), day(3), 9.0, make_timestamp(3)),
    ]
    actual = report(
        "delivery_reconciliation",
        opening_stock=[(1, 1, 4)],
        sales_orders=orders,
        delivery_events=events,
    )
    assert actual == [
        (2, "no_report", 0, None, None),
        (3, "reversed_dates", 1, 2, 5),
        (4, "not_delivered", 2, 4, 6),
        (5, "not_served", 1, 5, 5),
        (99, "unknown_order", 1, 6, None),
    ]


def test_route_orders(report):
    stores = [(1, "", "", 1), (2, "", "", 99), (3, "", "", None)]
    orders = [
        (order_id, 1, store_id, 1, day(0), None)
        for order_id, store_id in enumerate([1, 2, 3, 77, None])
    ]
    assert report("route_orders", stores=stores, sales_orders=2 * orders) == [
        (0, 1, 1, 1, "same"),
        (1, 2, 1, 99, "moved"),
        (2, 3, 1, None, "no_warehouse"),
        (3, 77, 1, None, "unknown_store"),
        (4, None, 1, None, "unknown_store"),
    ]
