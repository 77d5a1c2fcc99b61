"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from stockledger import DEFAULT_PERIOD
from stockledger.cli import commands
from stockledger.frames import join_aggregate
from stockledger.operators.allocation import allocate_orders
from stockledger.operators.ledger import Ledger
from stockledger.operators.running import DEFAULT_SEGMENT_ROWS
from stockledger.sources.scratch import CHECKPOINT_DIR_SETTING, materialize
from tests.support import day, settings, table

REPORTS = [
    "allocate_orders",
    "count_adjusted_stock",
    "count_audit_sample",
    "days_of_cover",
    "delivery_reconciliation",
    "freight_cube",
    "inventory_valuation",
    "lost_sales_attribution",
    "open_po_aging",
    "reorder_alerts",
    "stockout_episodes",
    "warehouse_utilization",
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        commands()[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_non_equi_joins_and_unpartitioned_windows(
    plan_of, short_segments, name
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan_of(name)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("fill_rate")
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(order_date,2026-12-31\), GreaterThan\(requested_qty,0\)",
        plan,
    )
    assert not re.search("ReadSchema: .*(recorded_at|store_id|promised)", plan)


DAILY_SERIES = [
    "daily_stock",
    "in_transit",
    "daily_movements",
    "count_schedule",
    "days_of_cover",
]


@pytest.mark.parametrize("name", [*DAILY_SERIES, "attach_counts", "attach_curve"])
def test_date_gaps_are_filled_after_last_shuffle(plan_of, name):
    operators = re.findall("Generate|Exchange", plan_of(name))
    assert operators[0] == "Generate"


def test_top_ten_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_lost_skus"))


@pytest.mark.parametrize("id_step", [1, 2**31])
def test_allocation_for_single_position_and_day_is_split_across_tasks(spark, id_step):
    n_orders = 24 * DEFAULT_SEGMENT_ROWS
    one = F.lit(1).cast("bigint")
    sales = spark.range(0, n_orders * id_step, id_step).toDF("order_id")
    sales = sales.withColumns(
        {
            "sku_id": one,
            "warehouse_id": one,
            "order_date": F.lit(day(9)),
            "requested_qty": one,
        }
    )
    sales = materialize(sales).repartition("sku_id", "warehouse_id")
    opening_stock = table(spark, "opening_stock", [(1, 1, 1_000_000)])
    allocated = allocate_orders(
        Ledger(
            opening_stock, table(spark, "purchase_orders", []), sales, DEFAULT_PERIOD
        )
    )
    is_correct = F.col("available_qty") == F.greatest(
        1_000_000 - F.col("order_id") / id_step, F.lit(0)
    )
    correct_per_task = [
        row[1]
        for row in allocated.groupBy(F.spark_partition_id())
        .agg(F.count_if(is_correct))
        .collect()
    ]
    assert sum(correct_per_task) == n_orders
    assert max(correct_per_task) < n_orders / 3


def test_join_aggregate_splits_skewed_partition(spark, capsys):
    key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    df = spark.range(300_000, numPartitions=8).withColumns(
        {"key": key, "payload": F.xxhash64("id")}
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, skew_join_conf):
        joined = join_aggregate(df, df.groupBy("key").count(), "key").agg(
            F.max("count"), F.max("payload")
        )
        assert joined.collect()[0][0] == 100_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    [path] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in path
