"""Tests that shuffles feeding orders into the stock ledger are sized for their input."""

import re

import pytest
from pyspark.sql import functions as F

from stockledger import DEFAULT_PERIOD, tasks
from stockledger.operators import counts
from stockledger.operators.ledger import Ledger
from stockledger.operators.movements import sales_activity
from stockledger.sources.parquet import Tables
from tests.support import day, get_executed_plan, collect_sorted_rows, write_inputs


@pytest.fixture
def tables(spark, tmp_path, monkeypatch, short_segments):
    """Build inputs for one position with 500 opening units and 200 sold on day 5, with every order duplicated."""
    monkeypatch.setattr(tasks, "STORED_BYTES_PER_TASK", 1000)
    counts_by_day = dict.fromkeys(range(10, 17), 300) | {17: 250}
    observations = [
        dict(sku_id=1, warehouse_id=1, count_date=day(day_num), counted_qty=qty)
        for day_num, qty in counts_by_day.items()
    ]
    sales = [(order_id, 1, 1, 1, day(5), 1) for order_id in range(200)] * 2
    data_dir = write_inputs(
        tmp_path,
        opening_stock=[(1, 1, 500)],
        sales_orders=sales,
        count_observations=observations,
    )
    return Tables(spark, data_dir)


@pytest.fixture
def ledger(tables):
    return Ledger.of(tables, DEFAULT_PERIOD)


def assert_position_shuffles_sized(df):
    assert not re.search(
        r"Exchange \w+\(sku_id#\w+, warehouse_id#.*ENSURE_REQUIREMENTS",
        get_executed_plan(df),
    )


def test_skewed_position_day_is_aggregated_across_partitions(tables):
    subtotals_df = sales_activity(tables["sales_orders"], DEFAULT_PERIOD)
    partition_counts = [
        n_orders
        for _, n_orders in subtotals_df.groupBy(F.spark_partition_id())
        .sum("n_orders")
        .collect()
    ]
    assert sum(partition_counts) == 200 and max(partition_counts) < 150


def test_count_adjusted_stock_uses_sized_shuffles(tables, ledger):
    adjusted_df = counts.count_adjusted_stock(ledger, tables["count_observations"])
    assert_position_shuffles_sized(adjusted_df)
    expected = [
        (day(day_num), 500 if day_num < 5 else 300 if day_num < 17 else 250)
        for day_num in range(1, 366)
    ]
    assert (
        collect_sorted_rows(adjusted_df, "snapshot_date", "adjusted_stock") == expected
    )


def test_count_anomalies_uses_sized_shuffles(tables, ledger):
    anomalies_df = counts.count_anomalies(ledger, tables["count_observations"])
    assert_position_shuffles_sized(anomalies_df)
    assert collect_sorted_rows(anomalies_df) == [(1, 1, day(17), 250, -50, 0.0, 0.0)]


def test_count_variance_uses_sized_shuffles(tables, ledger):
    variances_df = counts.count_variance(
        ledger, *tables.read("products", "count_observations")
    )
    assert_position_shuffles_sized(variances_df)
    assert collect_sorted_rows(variances_df) == [(None, 8, 7, -50, 50, 50 / (300 * 17))]


def test_count_losses_for_shrinkage_rates_uses_sized_shuffles(tables, ledger):
    losses_df = counts.count_losses(ledger, tables["count_observations"])
    assert_position_shuffles_sized(losses_df)
    assert collect_sorted_rows(losses_df, "missing_qty", "exposure") == [
        *[(0, 300.0)] * 6,
        (0, 3000.0),
        (50, 300.0),
    ]
