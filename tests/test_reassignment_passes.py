"""Tests for the store reassignment stopping criteria when stores span multiple groups."""

import numpy as np
import pytest

from stockledger import DEFAULT_PERIOD
from stockledger.frames import create_small_table
from stockledger.models import store_reassignment as reassignment
from stockledger.sources.parquet import Tables
from tests.support import day, collect_sorted_rows, stop, write_inputs


def test_plan_within_optimality_gap_skips_single_task_pass(
    spark, tmp_path, monkeypatch
):
    n_stores, n_slots = 600, 150
    distance_km = np.random.default_rng(1).uniform(100, 900, (n_stores, 2))
    data_dir = write_inputs(
        tmp_path,
        products=[{"sku_id": 1, "weight_kg": 2.0}],
        warehouses=[(0, "", "", 30 * n_stores), (1, "", "", 30 * n_slots)],
        stores=[(store, "", "", 0) for store in range(n_stores)],
        store_lanes=[
            (*lane, distance) for lane, distance in np.ndenumerate(distance_km)
        ],
        sales_orders=[(store, 1, store, 0, day(5), 365) for store in range(n_stores)],
    )
    monkeypatch.setattr(reassignment, "_champions", stop)
    names = [
        "stores",
        "warehouses",
        "store_lanes",
        "products",
        "sales_orders",
        "delivery_events",
    ]
    plan = reassignment.store_reassignment(
        *Tables(spark, data_dir).read(*names), DEFAULT_PERIOD, stores_per_group=300
    )
    assignments = np.array(
        [
            warehouse
            for _, warehouse in collect_sorted_rows(
                plan, "store_id", "new_warehouse_id"
            )
        ]
    )
    optimal_km = (
        distance_km[:, 0].sum()
        + np.sort(distance_km[:, 1] - distance_km[:, 0])[:n_slots].sum()
    )
    assert assignments.sum() <= n_slots
    assert (
        distance_km[np.arange(n_stores), assignments].sum() * (1 - reassignment.MAX_GAP)
        <= optimal_km
    )


def test_optimality_gap_accounts_for_cross_group_swap(spark):
    rows = [
        (store, store, 30, target, 0, 100.0 if target == store else 40.0)
        for store in (0, 1)
        for target in (0, 1)
    ]
    schema = "store_id long, warehouse_id long, load_units long, target_id long, room long, cost double"
    gap = reassignment._compute_optimality_gap(
        create_small_table(spark, rows, schema), n_groups=1000, deal=0
    )
    assert gap > 0.6 or gap == pytest.approx(0.6)
