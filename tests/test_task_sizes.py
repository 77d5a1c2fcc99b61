"""The stock ledger scales task count rather than task size with its input, without changing the results."""

import re

import pytest

from stockledger import DEFAULT_PERIOD, tasks
from stockledger.cli import commands
from stockledger.models.stockout_risk import stockout_examples
from stockledger.operators.counts import count_losses
from stockledger.operators.inventory import days_of_cover
from stockledger.operators.ledger import Ledger
from stockledger.sources.parquet import Tables
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    day,
    get_executed_plan,
    collect_sorted_rows,
    table,
)

COUNT_REPORTS = [
    "attach_counts",
    "count_adjusted_stock",
    "count_anomalies",
    "count_variance",
]


def get_position_task_counts(df):
    """Return the task count of each explicitly sized repartition on the position keys (SKU and warehouse)."""
    repartition_pattern = (
        r"partitioning\(sku_id#[^,]+, warehouse_id#[^,]+, (\d+)\), REPARTITION_BY_NUM"
    )
    return [
        int(n_tasks)
        for n_tasks in re.findall(repartition_pattern, get_executed_plan(df))
    ]


def assert_tasks_scale_with_input(monkeypatch, build_df, n_shuffles=1):
    task_counts = []
    for bytes_per_task in (1000, 250):
        monkeypatch.setattr(tasks, "STORED_BYTES_PER_TASK", bytes_per_task)
        task_counts.append(get_position_task_counts(build_df()))
    assert len(task_counts[0]) == n_shuffles
    assert task_counts[1] == pytest.approx(
        [4 * n_tasks for n_tasks in task_counts[0]], abs=4
    )


@pytest.mark.parametrize("name", COUNT_REPORTS)
def test_count_reports_use_bounded_task_size(spark, sample_dir, monkeypatch, name):
    assert_tasks_scale_with_input(
        monkeypatch, lambda: commands()[name](spark, sample_dir)
    )
    monkeypatch.setattr(tasks, "STORED_BYTES_PER_TASK", 100_000)
    assert_matches_definition(commands()[name](spark, sample_dir), sample_dir, name)


def test_positions_are_repartitioned_before_exploding_into_weeks(
    spark, sample_dir, monkeypatch
):
    ledger = Ledger.of(Tables(spark, sample_dir), DEFAULT_PERIOD)
    assert_tasks_scale_with_input(
        monkeypatch, lambda: stockout_examples(ledger), n_shuffles=2
    )


def test_recent_demand_is_aggregated_before_filling_date_gaps(spark):
    demand_by_day = {1: 5, 29: 7, 30: 1, 360: 2}
    sales_df = table(
        spark,
        "sales_orders",
        [
            (day_no, 1, 1, 1, day(day_no), quantity)
            for day_no, quantity in demand_by_day.items()
        ],
    )
    opening_df = table(spark, "opening_stock", [(1, 1, 100)])
    purchases_df = table(spark, "purchase_orders", [])
    cover_df = days_of_cover(Ledger(opening_df, purchases_df, sales_df, DEFAULT_PERIOD))
    assert (
        re.search("Generate|Sort|Window", get_executed_plan(cover_df))[0] == "Generate"
    )

    def sum_demand(first_day, last_day):
        return sum(
            quantity
            for day_no, quantity in demand_by_day.items()
            if first_day <= day_no <= last_day
        )

    expected = [
        (day(day_no), 100 - sum_demand(1, day_no), sum_demand(day_no - 27, day_no))
        for day_no in range(1, 366)
    ]
    assert (
        collect_sorted_rows(
            cover_df, "snapshot_date", "theoretical_stock", "recent_qty"
        )
        == expected
    )


def test_count_losses_use_bounded_task_size(spark, sample_dir, monkeypatch):
    tables = Tables(spark, sample_dir)
    inputs = [Ledger.of(tables, DEFAULT_PERIOD), tables["count_observations"]]
    expected = count_losses(*inputs).toArrow()
    assert_tasks_scale_with_input(monkeypatch, lambda: count_losses(*inputs))
    monkeypatch.setattr(tasks, "STORED_BYTES_PER_TASK", 100_000)
    assert_same_rows(count_losses(*inputs).toArrow(), expected)
