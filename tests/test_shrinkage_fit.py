"""The shrinkage fit scales with count observations by adding tasks of bounded size, even without broadcast joins."""

import re

import pytest

from stockledger import tasks
from stockledger.models import shrinkage
from stockledger.queries.counts import shrinkage_rate_fit
from stockledger.sources.scratch import materialize
from tests.support import (
    day,
    get_executed_plan,
    collect_sorted_rows,
    settings,
    write_inputs,
)


def test_counts_are_sorted_only_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    def capture_task_count_and_materialize(df):
        task_counts.append(
            min(
                map(
                    int,
                    re.findall(
                        r"hashpartitioning\(sku_id#\w+, (\d+)\)", get_executed_plan(df)
                    ),
                )
            )
        )
        return materialize(df)

    task_counts = []
    monkeypatch.setattr(shrinkage, "materialize", capture_task_count_and_materialize)
    data_dir = write_inputs(
        tmp_path,
        products=[dict(sku_id=1, category="Tools")],
        opening_stock=[(1, 1, 101), (2, 1, 101)],
        sales_orders=[(sku, sku, 1, 1, day(1), 1) for sku in (1, 2)],
        count_observations=[(1, 1, day(1), 99), (1, 1, day(2), 97), (2, 1, day(2), 90)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for bytes_per_task in (600, 300):
            monkeypatch.setattr(tasks, "STORED_BYTES_PER_TASK", bytes_per_task)
            fitted_rates = shrinkage_rate_fit(spark, data_dir)
            assert collect_sorted_rows(fitted_rates) == [
                (1, None, 1, 0.05, None),
                (1, "Tools", 2, 0.02, 1.0),
            ]
    assert task_counts[1] == pytest.approx(2 * task_counts[0], abs=1)
    assert "SortMergeJoin" not in get_executed_plan(fitted_rates)
