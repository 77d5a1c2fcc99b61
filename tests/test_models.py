"""Tests for model quality on held-out data and for planning constraints."""

import math
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockledger import DEFAULT_PERIOD, Period
from stockledger.models import (
    demand_forecast,
    late_delivery,
    lead_time,
    stockout_risk,
    store_segments,
)
from stockledger.models.placement import compute_shadow_prices, optimize_assignment
from stockledger.models.store_reassignment import store_reassignment
from stockledger.operators.ledger import Ledger
from stockledger.queries import planning, predictions
from stockledger.sources.parquet import Tables
from tests.support import (
    day,
    run_sql_definition,
    make_timestamp,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)

CUTOFF = date(2026, 10, 1)


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_classifier(spark, out_dir, labels, probabilities, min_auc, max_bias):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    auc = (probabilities.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= min_auc
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=max_bias)
    assert spark.read.parquet(
        str(out_dir / "quality")
    ).first().roc_auc == pytest.approx(auc, abs=0.001)


def test_demand_forecast_beats_both_baselines(spark, data_dir, tmp_path):
    train_demand = Counter()
    last_week_demand = Counter()
    actual_demand = Counter()
    for row in run_sql_definition(data_dir, "daily_demand"):
        position, week = (row["sku_id"], row["warehouse_id"]), (
            row["day"] - day(334)
        ).days // 7
        if week < 0:
            train_demand[position] += row["requested_qty"]
            last_week_demand[position] += row["requested_qty"] * (week == -1)
        actual_demand[position, day(334 + 7 * week)] += row["requested_qty"]
    forecasts = collect_sorted_rows(
        predictions.demand_forecast(spark, data_dir, out_dir=str(tmp_path))
    )
    week_starts = [day(334 + 7 * week) for week in range(4)]
    assert [row[:4] for row in forecasts] == [
        (*key, week_start, actual_demand[key, week_start])
        for key in sorted(train_demand)
        for week_start in week_starts
    ]
    errors = {
        "forecast_qty": sum(abs(row[3] - row[4]) for row in forecasts),
        "mean_week_qty": sum(
            abs(row[3] - train_demand[row[:2]] * 7 / 333) for row in forecasts
        ),
        "last_week_qty": sum(
            abs(row[3] - last_week_demand[row[:2]]) for row in forecasts
        ),
    }
    assert errors["forecast_qty"] <= 0.95 * min(
        errors["mean_week_qty"], errors["last_week_qty"]
    )
    reported_errors = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quality")), "prediction", "total_abs_error"
    )
    assert dict(reported_errors) == pytest.approx(errors)


def test_late_delivery_model_meets_auc_and_bias_thresholds(spark, data_dir, tmp_path):
    scores = predictions.late_delivery_model(
        spark, data_dir, out_dir=str(tmp_path)
    ).toPandas()
    assert scores.late_probability.between(0, 1).all()
    labelled = scores.dropna()
    assert_classifier(
        spark,
        tmp_path,
        labelled.is_late.astype(bool),
        labelled.late_probability,
        0.75,
        0.05,
    )


def test_stockout_risk_model_meets_auc_and_bias_thresholds(spark, data_dir, tmp_path):
    scores = predictions.stockout_risk_model(
        spark, data_dir, out_dir=str(tmp_path)
    ).toPandas()
    assert scores.stockout_probability.between(0, 1).all()
    assert_classifier(
        spark, tmp_path, scores.had_stockout, scores.stockout_probability, 0.92, 0.04
    )


def test_lead_time_model_beats_promised_lead_time_baseline(spark, data_dir):
    scores = predictions.lead_time_model(spark, data_dir).toPandas()
    assert (scores.predicted_lead_days >= 0).all()
    model_rmse, baseline_rmse = (
        math.sqrt(((scores[name] - scores.actual_lead_days) ** 2).mean())
        for name in ("predicted_lead_days", "promised_lead_days")
    )
    assert (
        model_rmse
        <= (0.97 if scores.actual_lead_days.count() >= 5000 else 1.02) * baseline_rmse
    )


def perturb_from_date(df, date_column, start_date, **overrides):
    """Override the given columns on or after `start_date` and repartition to change the row order."""
    should_perturb = F.col(date_column) >= start_date
    perturbed_columns = {
        name: F.when(should_perturb, value).otherwise(df[name])
        for name, value in overrides.items()
    }
    return df.repartition(3).withColumns(perturbed_columns)


def test_held_out_orders_do_not_leak_into_demand_forecast(spark, awkward_dir, tmp_path):
    sales_df = Tables(spark, awkward_dir)["sales_orders"]
    train_period = demand_forecast.get_training_period(DEFAULT_PERIOD)
    assert train_period == Period(day(1), date(2026, 11, 29))
    original, perturbed = (
        collect_sorted_rows(
            demand_forecast.demand_forecast(df, train_period, str(tmp_path)).drop(
                "actual_qty"
            )
        )
        for df in (
            sales_df,
            perturb_from_date(sales_df, "order_date", day(334), requested_qty=999),
        )
    )
    assert original == perturbed
    assert all(0 <= row[-1] < math.inf for row in original)


def test_held_out_deliveries_do_not_leak_into_late_delivery_scores(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    sales_df = tables["sales_orders"]
    events_df = tables["delivery_events"]
    carriers_df = tables["carriers"]
    dated_events_df = events_df.join(
        sales_df.select("order_id", "order_date").distinct(), "order_id"
    )
    original, perturbed = (
        collect_sorted_rows(
            late_delivery.late_delivery_model(
                sales_df, df, carriers_df, CUTOFF, str(tmp_path)
            ).drop("is_late")
        )
        for df in (
            events_df,
            perturb_from_date(
                dated_events_df, "order_date", CUTOFF, actual_delivery_date=day(500)
            ),
        )
    )
    expected = run_sql(
        awkward_dir,
        """SELECT DISTINCT order_id FROM sales_orders SEMI JOIN delivery_events USING (order_id)
           WHERE promised_delivery_date IS NOT NULL AND order_date >= DATE '2026-10-01' ORDER BY 1""",
    )
    assert original == perturbed
    assert [
        order_id for order_id, probability in original if 0 <= probability <= 1
    ] == expected["order_id"].to_pylist()


def test_held_out_receipts_do_not_leak_into_lead_time_predictions(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    purchases_df = tables["purchase_orders"]
    original, perturbed = (
        collect_sorted_rows(
            lead_time.lead_time_model(
                df, tables["suppliers"], CUTOFF, str(tmp_path)
            ).drop("actual_lead_days")
        )
        for df in (
            purchases_df,
            perturb_from_date(
                purchases_df,
                "order_date",
                CUTOFF,
                received_date=day(500),
                received_qty=0,
            ),
        )
    )
    assert original == perturbed
    assert all(0 <= row[-1] < math.inf for row in original)


def test_future_data_does_not_leak_into_weekly_stockout_risk(
    spark, awkward_dir, tmp_path
):
    ledger = Ledger.of(Tables(spark, awkward_dir), DEFAULT_PERIOD)
    week_start = date(2026, 12, 7)
    perturbed_ledger = replace(
        ledger,
        sales_orders=perturb_from_date(
            ledger.sales_orders, "order_date", week_start, requested_qty=999
        ),
        purchase_orders=perturb_from_date(
            perturb_from_date(
                ledger.purchase_orders, "received_date", week_start, received_date=None
            ),
            "order_date",
            week_start,
            ordered_qty=999,
            promised_date=week_start,
        ),
    )
    original, perturbed = (
        collect_sorted_rows(
            stockout_risk.stockout_risk_model(input_ledger, CUTOFF, str(tmp_path))
        )
        for input_ledger in (ledger, perturbed_ledger)
    )
    assert [row[-1] for row in original if row[2] <= week_start] == [
        row[-1] for row in perturbed if row[2] <= week_start
    ]
    stockout_weeks = {
        (row["sku_id"], row["warehouse_id"], row["order_date"].isocalendar()[:2])
        for row in run_sql_definition(awkward_dir, "allocate_orders")
        if row["fulfilled_qty"] < row["requested_qty"]
    }
    assert [row[:4] for row in original] == sorted(
        (*key.values(), week, (*key.values(), week.isocalendar()[:2]) in stockout_weeks)
        for key in run_sql_definition(awkward_dir, "active_keys")
        for week in map(day, range(278, 356, 7))
    )


def test_store_segments_are_compact_and_deterministic(spark, data_dir, tmp_path):
    category_mix = run_sql(
        data_dir,
        """SELECT store_id, category, count(DISTINCT order_id) AS n FROM sales_orders JOIN products USING (sku_id)
           WHERE year(order_date) = 2026 AND requested_qty > 0 AND store_id IS NOT NULL AND category IS NOT NULL
           GROUP BY ALL""",
    )
    counts = (
        category_mix.to_pandas()
        .pivot(index="store_id", columns="category", values="n")
        .fillna(0)
    )
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    store_id, n_orders, segment, distance = map(
        np.array, zip(*collect_sorted_rows(predictions.store_segments(spark, data_dir)))
    )
    assert list(zip(store_id, n_orders)) == list(counts.sum(axis=1).items())
    assert set(segment) == {0, 1, 2, 3}
    centroid_distances = np.array(
        [
            ((profiles - profiles[segment == segment_id].mean(axis=0)) ** 2).sum(axis=1)
            for segment_id in range(4)
        ]
    )
    np.testing.assert_allclose(
        distance, np.choose(segment, centroid_distances), atol=1e-12
    )
    assert np.mean(centroid_distances.argmin(axis=0) == segment) >= 0.98
    assert distance.sum() <= 0.55 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    tables = Tables(spark, data_dir)
    shuffled_df = tables["sales_orders"].repartition(5)
    rerun_df = store_segments.store_segments(
        shuffled_df, tables["products"], DEFAULT_PERIOD, str(tmp_path)
    )
    assert collect_sorted_rows(rerun_df, "store_id", "segment") == list(
        zip(store_id, segment)
    )


@pytest.mark.parametrize(
    ("garden_orders", "n_segments"),
    [([0], 1), ([0, 0, 100], 2), ([0] * 60 + [98, 99, 100], 4)],
)
def test_each_distinct_profile_can_have_its_own_segment(
    spark, tmp_path, garden_orders, n_segments
):
    sales = [
        (100 * store + i, 1 if i < n_garden else 2, store, 1, day(5), 1)
        for store, n_garden in enumerate(garden_orders)
        for i in range(100)
    ]
    data_dir = write_inputs(
        tmp_path, products=[(1, "", "Jardim"), (2, "", "Ótica")], sales_orders=sales
    )
    segments, distances = zip(
        *collect_sorted_rows(
            predictions.store_segments(spark, data_dir), "segment", "squared_distance"
        )
    )
    assert len(set(segments)) == n_segments
    assert max(distances) == pytest.approx(0)


STORE_DEMAND_SQL = """
SELECT store_id, ceil(sum(requested_qty) * 30 / 365) AS load_units, sum(requested_qty * greatest(weight_kg, 0)) / 1000
FROM (SELECT DISTINCT * FROM sales_orders WHERE year(order_date) = 2026 AND requested_qty > 0)
LEFT JOIN products USING (sku_id)
GROUP BY ALL
"""

LANE_DISTANCES_SQL = """
SELECT store_id, warehouse_id, coalesce(min(distance_km) FILTER (is_listed), min(distance_km)) AS km
FROM (
    SELECT *, true AS is_listed FROM store_lanes
    UNION ALL
    SELECT store_id, warehouse_id, distance_km, false FROM sales_orders JOIN delivery_events USING (order_id)
    WHERE year(order_date) = 2026 AND requested_qty > 0
)
SEMI JOIN warehouses USING (warehouse_id)
WHERE distance_km > 0 AND store_id IS NOT NULL
GROUP BY ALL
"""


@pytest.mark.parametrize("source", ["sample_dir", "large_sample_dir", "awkward_dir"])
def test_reassignment_respects_capacity_and_is_near_cost_lower_bound(
    spark, request, source
):
    input_dir = request.getfixturevalue(source)
    plan = (
        planning.store_reassignment(spark, input_dir)
        .toPandas()
        .set_index("store_id")
        .sort_index()
    )
    assert list(plan.index) == sorted(
        run_sql(input_dir, "FROM stores")["store_id"].to_pylist()
    )
    store_demand = (
        run_sql(input_dir, STORE_DEMAND_SQL)
        .to_pandas()
        .set_index("store_id")
        .reindex(plan.index)
        .fillna(0)
    )
    np.testing.assert_allclose(plan[["load_units", "tonnes"]], store_demand)
    lane_km = (
        run_sql(input_dir, LANE_DISTANCES_SQL)
        .to_pandas()
        .set_index(["store_id", "warehouse_id"])
        .km
    )
    for prefix in ("current", "new"):
        lanes = zip(plan.index, plan[f"{prefix}_warehouse_id"])
        np.testing.assert_array_equal(
            plan[f"{prefix}_km"], [lane_km.get(lane, np.nan) for lane in lanes]
        )
    fixed = plan[plan.current_km.isna()]
    movable = plan.dropna(subset="current_km")
    assert (
        fixed.new_warehouse_id.equals(fixed.current_warehouse_id)
        and movable.new_km.notna().all()
    )

    capacity = (
        run_sql(input_dir, "FROM warehouses")
        .to_pandas()
        .set_index("warehouse_id")
        .capacity_units.fillna(0)
    )
    load_before, load_after = (
        plan.groupby(f"{prefix}_warehouse_id")
        .load_units.sum()
        .reindex(capacity.index, fill_value=0)
        for prefix in ("current", "new")
    )
    max_load = np.maximum(capacity, load_before)
    tonne_km = movable.tonnes @ movable.new_km
    assert (
        load_after <= max_load
    ).all() and tonne_km <= movable.tonnes @ movable.current_km
    if source != "awkward_dir":
        costs = (
            lane_km.unstack()
            .reindex(movable.index, columns=capacity.index)
            .mul(movable.tonnes, axis=0)
            .fillna(np.inf)
        )
        assignment = capacity.index.get_indexer(movable.new_warehouse_id)
        _, lower_bound = compute_shadow_prices(
            costs.to_numpy(),
            movable.load_units.to_numpy(),
            assignment,
            (max_load - load_after).to_numpy(),
        )
        assert (
            tonne_km < 1.02 * lower_bound
            and tonne_km < 0.85 * movable.tonnes @ movable.current_km
        )


def test_reassignment_uses_capacity_freed_by_other_stores(spark, tmp_path):
    lanes = {
        1: {1: 500, 2: 100},
        2: {2: 400, 3: 50},
        3: {1: 300, 2: 200},
        4: {4: 10, 1: 900},
        5: {4: 20, 1: 700},
    }
    trips = [
        (store, warehouse, km)
        for store, distances in lanes.items()
        for warehouse, km in distances.items()
    ]
    data_dir = write_inputs(
        tmp_path,
        products=[{"sku_id": 1, "weight_kg": 2.0}],
        warehouses=[
            (warehouse_id, "", "", capacity)
            for warehouse_id, capacity in enumerate([120, 60, 60, 60], 1)
        ],
        stores=[
            (store, "", "Sul", next(iter(distances)))
            for store, distances in lanes.items()
        ],
        sales_orders=[
            (order_id, 1, store, warehouse, day(5), 365)
            for order_id, (store, warehouse, _) in enumerate(trips)
        ],
        delivery_events=[
            (order_id, order_id, 1, None, None, km, make_timestamp(6))
            for order_id, (*_, km) in enumerate(trips)
        ],
    )
    plan = collect_sorted_rows(
        planning.store_reassignment(spark, data_dir),
        "store_id",
        "load_units",
        "new_warehouse_id",
    )
    assert plan == [(1, 60, 2), (2, 60, 3), (3, 60, 1), (4, 60, 4), (5, 60, 4)]


def reassign_stores(spark, base_dir, lanes, capacities, **options):
    """Return each store's new warehouse. Every store has a 30-unit load and starts at its first lane's warehouse."""
    data_dir = write_inputs(
        base_dir,
        products=[{"sku_id": 1, "weight_kg": 2.0}],
        warehouses=[
            (warehouse_id, "", "", capacity)
            for warehouse_id, capacity in enumerate(capacities)
        ],
        stores=[
            (store, "", "", next(iter(distances)))
            for store, distances in enumerate(lanes)
        ],
        store_lanes=[
            (store, *lane)
            for store, distances in enumerate(lanes)
            for lane in distances.items()
        ],
        sales_orders=[(store, 1, store, 0, day(5), 365) for store in range(len(lanes))],
    )
    table_names = [
        "stores",
        "warehouses",
        "store_lanes",
        "products",
        "sales_orders",
        "delivery_events",
    ]
    plan_df = store_reassignment(
        *Tables(spark, data_dir).read(*table_names), DEFAULT_PERIOD, **options
    )
    return [
        warehouse
        for _, warehouse in collect_sorted_rows(plan_df, "store_id", "new_warehouse_id")
    ]


@pytest.mark.parametrize("stores_per_group", [1000, 4])
def test_reassignment_chains_moves_into_unused_warehouse(
    spark, tmp_path, stores_per_group
):
    lanes = [{store: 500, store + 1: 100} for store in range(12)]
    assert reassign_stores(
        spark, tmp_path, lanes, [30] * 13, stores_per_group=stores_per_group
    ) == list(range(1, 13))


@pytest.mark.parametrize("min_saving, expected", [(0, [1, 0, 3]), (0.1, [1, 0, 2])])
def test_reassignment_swaps_between_full_warehouses_and_respects_min_saving(
    spark, tmp_path, min_saving, expected
):
    lanes = [{0: 900, 1: 20}, {1: 900, 0: 20}, {2: 100, 3: 95}]
    assert (
        reassign_stores(spark, tmp_path, lanes, [30] * 4, min_saving=min_saving)
        == expected
    )


@pytest.mark.parametrize("n_stores", [1001, 5000])
def test_reassignment_finds_swaps_and_rotations_at_scale(spark, tmp_path, n_stores):
    lanes = [
        {0: 900, 1: 20},
        {1: 900, 0: 20},
        {2: 900, 3: 20},
        {3: 900, 4: 20},
        {4: 900, 2: 20},
    ]
    already_optimal_lanes = [
        {store % 5: 10, (store + 1) % 5: 2000} for store in range(5, n_stores)
    ]
    assignment = reassign_stores(
        spark, tmp_path, lanes + already_optimal_lanes, [0] * 5
    )
    assert assignment == [1, 0, 3, 4, 2, *(store % 5 for store in range(5, n_stores))]


def test_optimize_assignment_finds_rotation_when_higher_saving_moves_exceed_capacity():
    initial_assignment = np.repeat(np.arange(3), 21)
    costs = np.full((63, 3), np.inf)
    is_small = np.arange(63) % 21 == 0
    (
        costs[np.arange(63), initial_assignment],
        costs[np.arange(63), (initial_assignment + 1) % 3],
    ) = 900, np.where(is_small, 800, 20)
    assignment = optimize_assignment(
        costs,
        np.where(is_small, 1, 1000 + 7 * initial_assignment),
        initial_assignment,
        np.zeros(3),
    )
    assert (
        assignment
        == np.where(is_small, (initial_assignment + 1) % 3, initial_assignment)
    ).all()


def test_optimize_assignment_is_near_brute_force_optimum():
    rng, gaps = np.random.default_rng(4), []
    candidates = np.array(list(product(range(3), repeat=9)))
    stores = np.arange(9)
    for _ in range(50):
        loads, initial_assignment = rng.integers(20, 40, 9), stores % 3
        costs, used_capacity = loads[:, None] * rng.uniform(
            200, 900, (9, 3)
        ), np.bincount(initial_assignment, loads).astype(int)
        is_feasible = np.all(
            [
                (candidates == warehouse) @ loads <= used_capacity[warehouse] + 15
                for warehouse in range(3)
            ],
            axis=0,
        )
        assignment = optimize_assignment(
            costs, loads, initial_assignment, np.full(3, 15)
        )
        assert (np.bincount(assignment, loads, 3) <= used_capacity + 15).all()
        optimal_cost = costs[stores, candidates[is_feasible]].sum(axis=1).min()
        assert compute_shadow_prices(costs, loads, initial_assignment, np.full(3, 15))[
            1
        ] <= optimal_cost * (1 + 1e-12)
        gaps.append(costs[stores, assignment].sum() / optimal_cost - 1)
    assert np.median(gaps) == 0 and np.mean(gaps) < 0.01 and max(gaps) < 0.15


def plan_for_two_suppliers(spark, base_dir, lead_days, order_costs):
    data_dir = write_inputs(
        base_dir,
        suppliers=[
            (supplier_id, "", "", 0.9, days)
            for supplier_id, days in enumerate(lead_days)
        ],
        supplier_costs=[
            (supplier_id, cost, 0.0, 0.25)
            for supplier_id, cost in enumerate(order_costs)
        ],
        products=[(i, "", "", i, 100.0) for i in range(2)],
        warehouses=[(1, "", "", 10_000)],
        sales_orders=[(i, i, 1, 1, day(360), 910) for i in range(2)],
    )
    plan_df = planning.next_quarter_purchases(spark, data_dir)
    return [
        collect_sorted_rows(
            plan_df.where(f"sku_id = {sku_id}"), "order_date", "arrival_date"
        )
        for sku_id in range(2)
    ]


def test_purchase_plan_handles_lead_time_beyond_horizon(spark, tmp_path):
    short_lead_plan, long_lead_plan = plan_for_two_suppliers(
        spark, tmp_path, lead_days=[5, 365], order_costs=[200.0, 200.0]
    )
    assert long_lead_plan[0] == (day(366), day(731)) and [
        line[0] for line in long_lead_plan
    ] == [line[0] for line in short_lead_plan]


def test_higher_order_cost_lengthens_order_cycle(spark, tmp_path):
    low_cost_plan, high_cost_plan = plan_for_two_suppliers(
        spark, tmp_path, lead_days=[5, 5], order_costs=[35.0, 560.0]
    )
    assert [
        (lines[1][0] - lines[0][0]).days for lines in (low_cost_plan, high_cost_plan)
    ] == [10, 40]


def replay_plan(data_dir, plan):
    """Simulate the plan for each position and return daily warehouse stock after deliveries and the fill rate."""
    trailing_demand = Counter()
    opening_stock = {}
    arrivals = defaultdict(dict)
    for row in run_sql_definition(data_dir, "daily_demand"):
        trailing_demand[row["sku_id"], row["warehouse_id"]] += row["requested_qty"] * (
            row["day"] > day(365 - 91)
        )
    for row in run_sql_definition(data_dir, "inventory_snapshots"):
        if row["snapshot_date"] == day(365):
            opening_stock[row["sku_id"], row["warehouse_id"]] = (
                row["theoretical_stock"] + row["in_transit_qty"]
            )
    for line in plan:
        arrivals[line.sku_id, line.warehouse_id][line.arrival_date] = line
    warehouse_stock = Counter()
    total_fulfilled = 0
    total_demand = 0
    for position, stock in opening_stock.items():
        for offset in range(91 + 365):
            if line := arrivals[position].get(day(366 + offset)):
                stock += line.order_qty
                assert stock == line.stock_after
            warehouse_stock[position[1], day(366 + offset)] += stock
            demand = math.floor(
                trailing_demand[position] / 91 * (offset + 1)
            ) - math.floor(trailing_demand[position] / 91 * offset)
            if offset < 91:
                total_fulfilled = total_fulfilled + min(stock, demand)
                total_demand = total_demand + demand
            stock = max(0, stock - demand)
    return warehouse_stock, total_fulfilled / total_demand


@pytest.mark.parametrize("source", ["sample_dir", "awkward_dir"])
def test_purchase_plan_consolidates_orders_and_respects_warehouse_capacity(
    spark, request, source
):
    input_dir = request.getfixturevalue(source)
    plan = planning.next_quarter_purchases(spark, input_dir).collect()
    warehouse_stock, fill_rate = replay_plan(input_dir, plan)
    capacity = {
        row["warehouse_id"]: row["capacity_units"]
        for row in run_sql(input_dir, "FROM warehouses").to_pylist()
    }
    assert plan
    for line in plan:
        assert line.order_qty > 0 and day(365) < line.order_date < line.arrival_date
        if capacity.get(line.warehouse_id) is not None:
            assert (
                warehouse_stock[line.warehouse_id, line.arrival_date]
                <= capacity[line.warehouse_id]
            )
    if source == "sample_dir":
        assert (
            len({(line.supplier_id, line.order_date) for line in plan}) < len(plan) / 3
        )
        assert fill_rate > 0.9
