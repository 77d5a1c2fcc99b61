"""Check rules that cannot be expressed in SQL against Python reference implementations on the same data."""

import random
from collections import Counter, defaultdict
from itertools import combinations, count, groupby

import numpy as np
import pytest

from stockledger import DEFAULT_PERIOD
from stockledger.frames import create_small_table
from stockledger.models import carrier_transit
from stockledger.operators.baskets import co_ordered_skus
from stockledger.operators.loads import pack_loads
from stockledger.operators.running import SEGMENT_ROWS_SETTING
from stockledger.operators.whole_orders import filter_reserve_candidates
from stockledger.queries import orders, planning, shipping
from stockledger.sources.parquet import Tables
from tests.support import (
    day,
    run_sql_definition,
    collect_sorted_rows,
    run_sql,
    settings,
    table,
    write_inputs,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("short_segments")
    return request.getfixturevalue(request.param)


def position_key(row):
    return row["sku_id"], row["warehouse_id"]


def query_as_dict(data_dir, statement):
    return dict(zip(*run_sql(data_dir, statement).to_pydict().values()))


def assert_whole_orders_match_reference(spark, data_dir):
    events = [
        (lot["lot_date"], False, 0, position_key(lot), lot["qty"])
        for lot in run_sql_definition(data_dir, "lots")
    ]
    for order in run_sql_definition(data_dir, "demand_orders"):
        events.append(
            (
                order["order_date"],
                True,
                order["order_id"],
                position_key(order),
                order["requested_qty"],
            )
        )
    stock, expected = Counter(), []
    for _, is_order, order_id, position, quantity in sorted(events):
        if is_order:
            fulfilled = quantity if stock[position] >= quantity else 0
            expected.append((order_id, stock[position], fulfilled))
        stock[position] += -fulfilled if is_order else quantity
    result = orders.whole_order_allocation(spark, data_dir)
    assert collect_sorted_rows(
        result, "order_id", "available_qty", "fulfilled_qty"
    ) == sorted(expected)


def test_whole_order_allocation_is_all_or_nothing(spark, data_dir):
    assert_whole_orders_match_reference(spark, data_dir)


def test_bulk_order_does_not_force_entire_position_into_one_task(spark, tmp_path):
    rng = random.Random(8)
    sales = [
        (order_id, 1, 1, 1, day(1 + order_id // 2000), rng.randint(1, 60))
        for order_id in range(100_000)
    ]
    receipts = [
        (day_no, 1, 1, 1, day(0), None, day(day_no), 1, 15_000 if day_no == 3 else 500)
        for day_no in range(1, 50, 2)
    ]
    data_dir = write_inputs(
        tmp_path,
        purchase_orders=receipts,
        sales_orders=[(-1, 1, 1, 1, day(3), 20_000), *sales],
    )
    with settings(spark, {SEGMENT_ROWS_SETTING: "5000"}):
        assert_whole_orders_match_reference(spark, data_dir)
        shortages = orders.allocate_orders(spark, data_dir).filter(
            "available_qty < requested_qty"
        )
        assert (
            shortages.count() > 95_000
            and filter_reserve_candidates(shortages).count() < 5000
        )


def next_fit(parcels, max_weight):
    """Assign parcels to loads per warehouse and day using next-fit bin packing.

    Map (order_id, warehouse_id, order_date, store_id, weight) to (order_id, weight, load_no, load_weight).
    """
    packed = []
    sorted_parcels = sorted(
        parcels,
        key=lambda parcel: (*parcel[1:3], parcel[3] is None, parcel[3] or 0, parcel[0]),
    )
    for _, daily_parcels in groupby(sorted_parcels, key=lambda parcel: parcel[1:3]):
        loads = []
        for order_id, *_, weight in daily_parcels:
            if not loads or sum(loads[-1].values()) + weight > max_weight:
                loads.append({})
            loads[-1][order_id] = weight
        packed += [
            (*item, load_no, sum(load.values()))
            for load_no, load in enumerate(loads, 1)
            for item in load.items()
        ]
    return sorted(packed)


def test_truck_loads_match_next_fit_reference(spark, data_dir):
    weights_g = query_as_dict(
        data_dir,
        "SELECT sku_id, floor(greatest(weight_kg, 0) * 1000 + 0.5)::BIGINT FROM products",
    )
    parcels = [
        (
            row["order_id"],
            row["warehouse_id"],
            row["order_date"],
            row["store_id"],
            qty * weights_g.get(row["sku_id"], 0),
        )
        for row in run_sql_definition(data_dir, "resolve_orders")
        if (qty := row["fulfilled_qty"])
    ]
    result = shipping.truck_loads(spark, data_dir)
    assert collect_sorted_rows(
        result, "order_id", "weight_g", "load_no", "load_weight_g"
    ) == next_fit(parcels, 1_000_000)


def test_load_can_span_multiple_segments(spark, short_segments):
    rng = random.Random(5)
    weight_distributions = [
        [0],
        [0, 0, 0, 0, 1],
        [0, 0, 11],
        [10],
        [0, 1, 2, 5, 10, 11, 40],
        [5, 0],
    ]
    parcels = [
        (
            100 * day_no + parcel_no,
            1,
            day(day_no),
            rng.choice([None, 1, 2]),
            rng.choice(weights),
        )
        for day_no, weights in enumerate(weight_distributions, 1)
        for parcel_no in range(83)
    ]
    schema = "order_id bigint, warehouse_id bigint, order_date date, store_id bigint, weight_g bigint"
    result = pack_loads(create_small_table(spark, parcels, schema), limit_g=10)
    assert collect_sorted_rows(
        result, "order_id", "weight_g", "load_no", "load_weight_g"
    ) == next_fit(parcels, 10)


def demand_histories(data_dir):
    """Yield each position with its lead time and 365-day demand history."""
    lead_times = {
        row["sku_id"]: row["promised_lead_time_days"]
        for row in run_sql_definition(data_dir, "attach_supplier")
    }
    histories = defaultdict(lambda: [0] * 365)
    for row in run_sql_definition(data_dir, "daily_demand"):
        histories[position_key(row)][(row["day"] - day(1)).days] = row["requested_qty"]
    for position, demand in sorted(histories.items()):
        yield position, (
            lead_times[position[0]]
            if 1 <= (lead_times.get(position[0]) or 0) <= 365
            else 7
        ), demand


def test_reorder_policy_backtest_matches_daily_simulation(spark, data_dir):
    opening_stock = {
        position_key(lot): lot["qty"]
        for lot in run_sql_definition(data_dir, "lots")
        if lot["po_id"] is None
    }
    expected = []
    for position, lead_time, demand in demand_histories(data_dir):
        reorder_point, order_up_to = (
            -(-sum(demand) * (lead_time + days) // 365) for days in (5, 35)
        )
        stock = opening_stock.get(position, 0)
        on_order = {}
        n_purchases = 0
        lost_qty = 0
        stock_levels = []
        for day_index, requested_qty in enumerate(demand):
            stock += on_order.pop(day_index, 0)
            lost_qty = lost_qty + max(0, requested_qty - stock)
            stock = max(0, stock - requested_qty)
            if (projected_stock := stock + sum(on_order.values())) < reorder_point:
                on_order[day_index + lead_time] = order_up_to - projected_stock
                n_purchases += 1
            stock_levels.append(stock)
        expected.append(
            (
                *position,
                reorder_point,
                order_up_to,
                n_purchases,
                lost_qty,
                stock,
                sum(stock_levels) / 365,
            )
        )
    assert (
        collect_sorted_rows(planning.reorder_policy_backtest(spark, data_dir))
        == expected
    )


def test_base_stock_is_minimum_level_meeting_target_fill_rate(spark, data_dir):
    def simulate_fulfilled_qty(level, lead_time, demand):
        daily_fulfilled = []
        for day_index, requested_qty in enumerate(demand):
            level += (
                daily_fulfilled[day_index - lead_time] if day_index >= lead_time else 0
            )
            daily_fulfilled.append(min(level, requested_qty))
            level -= daily_fulfilled[-1]
        return sum(daily_fulfilled)

    actual = collect_sorted_rows(planning.base_stock_search(spark, data_dir))
    for (*inputs, level, fulfilled), (position, lead_time, demand) in zip(
        actual, demand_histories(data_dir), strict=True
    ):
        assert inputs == [*position, lead_time, sum(demand)]
        assert fulfilled == simulate_fulfilled_qty(level, lead_time, demand)
        assert (
            100 * simulate_fulfilled_qty(level - 1, lead_time, demand)
            < 95 * sum(demand)
            <= 100 * fulfilled
        )


@pytest.mark.parametrize(
    ("n_large", "min_baskets"), [(1, 5), (4, 5), (8, 5), (12, 5), (40, 5), (6, 1)]
)
def test_sku_pair_counts_are_exact_for_large_baskets(spark, n_large, min_baskets):
    rng, order_ids = random.Random(n_large), count()
    baskets = [rng.sample(range(30), rng.randint(6, 28)) for _ in range(n_large)]
    baskets += [rng.sample(range(24), rng.randint(1, 5)) for _ in range(150)]
    sales = [
        (next(order_ids), sku, store, 1, day(9), 1)
        for store, skus in enumerate(baskets)
        for sku in skus * 2
    ]
    pair_counts = Counter(
        pair for skus in baskets for pair in combinations(sorted(skus), 2)
    )
    expected = sorted((*pair, n) for pair, n in pair_counts.items() if n >= min_baskets)
    result = co_ordered_skus(
        table(spark, "sales_orders", sales), DEFAULT_PERIOD, min_baskets, tile_skus=5
    )
    assert expected
    assert collect_sorted_rows(result, "sku_a", "sku_b", "n_together") == expected


def ridge_carrier_effects(data_dir):
    store_by_order = query_as_dict(
        data_dir,
        "SELECT order_id, store_id FROM sales_orders WHERE store_id IS NOT NULL",
    )
    observations = [
        (
            row["carrier_id"],
            store_by_order[row["order_id"]],
            (row["actual_delivery_date"] - row["ship_date"]).days,
        )
        for row in run_sql_definition(data_dir, "latest_reports")
        if None
        not in (
            store_by_order.get(row["order_id"]),
            row["carrier_id"],
            row["ship_date"],
            row["actual_delivery_date"],
        )
    ]
    carrier, store, days = np.array([row for row in observations if row[2] >= 0]).T
    carriers = np.unique(carrier)
    stores = np.unique(store)
    design = np.hstack([carrier[:, None] == carriers, store[:, None] == stores]).astype(
        float
    )
    penalty = np.diag([0] * len(carriers) + [10] * len(stores))
    effects = np.linalg.solve(design.T @ design + penalty, design.T @ days)
    return [
        (c, sum(carrier == c), days[carrier == c].mean(), effect)
        for c, effect in zip(carriers, effects)
    ]


def test_carrier_effects_match_ridge_regression(spark, data_dir):
    result = collect_sorted_rows(shipping.carrier_adjusted_transit(spark, data_dir))
    np.testing.assert_allclose(result, ridge_carrier_effects(data_dir), rtol=1e-9)


def test_solver_raises_when_convergence_stalls(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(carrier_transit, "_PATIENCE", 2)
    inputs = Tables(spark, awkward_dir).read("sales_orders", "delivery_events")
    with pytest.raises(ArithmeticError, match="stopped converging"):
        carrier_transit.carrier_adjusted_transit(*inputs, store_penalty=float("nan"))
