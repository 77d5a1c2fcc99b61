"""The export and its downstream jobs keep shuffle and storage volume low without losing rows."""

import csv
import gzip
import re

import pytest

from stockledger import DEFAULT_PERIOD
from stockledger.operators.allocation import allocate_orders
from stockledger.operators.counts import rejected_counts
from stockledger.operators.ledger import Ledger
from stockledger.operators.running import SEGMENT_ROWS_SETTING
from stockledger.queries.tables import rebuild_and_load
from stockledger.sources.parquet import Tables
from tests.support import (
    day,
    get_executed_plan,
    collect_sorted_rows,
    settings,
    write_inputs,
)

CARRIER_NAME = 'Nord,\n"Süd"'


@pytest.fixture
def tables(spark, tmp_path):
    """Create inputs with ten three-unit orders, each duplicated, against a position with 20 units in stock.

    Three other positions have count observations but are inactive.
    """
    count_keys = [(1, 1, 30), (1, 1, 20), (1, 2, 20), (2, 1, 20), (None, 1, 20)]
    folder = write_inputs(
        tmp_path / "inputs",
        carriers=[(1, CARRIER_NAME)],
        opening_stock=[(1, 1, 20)],
        sales_orders=[(order_id, 1, 1, 1, day(5), 3) for order_id in range(10)] * 2,
        count_observations=[
            dict(
                sku_id=sku,
                warehouse_id=warehouse,
                count_date=day(day_num),
                counted_qty=0,
            )
            for sku, warehouse, day_num in count_keys
        ],
    )
    return Tables(spark, folder)


def test_rebuild_exports_tables_as_gzipped_csv(spark, tables, tmp_path):
    rebuild_and_load(spark, tables.folder, DEFAULT_PERIOD, str(tmp_path / "job"))
    export_dir = tmp_path / "job" / "export"
    assert {path.suffix for path in export_dir.glob("*.csv/part-*")} == {".gz"}
    with gzip.open(
        next(export_dir.glob("carriers.csv/part-*")), "rt", encoding="utf-8", newline=""
    ) as file:
        assert [record[:2] for record in csv.reader(file)] == [
            ["carrier_id", "carrier_name"],
            ["1", CARRIER_NAME],
        ]
    assert collect_sorted_rows(
        spark.table("raw.carriers"), "carrier_id", "carrier_name"
    ) == [(1, CARRIER_NAME)]
    assert spark.table("raw.inventory_snapshots").count() == 365


@pytest.mark.parametrize("segment_rows", ["4", "1000"])
def test_allocation_deduplicates_orders_without_extra_shuffle(
    spark, tables, segment_rows
):
    with settings(spark, {SEGMENT_ROWS_SETTING: segment_rows}):
        allocated_df = allocate_orders(Ledger.of(tables, DEFAULT_PERIOD))
    assert "hashpartitioning(order_id" not in get_executed_plan(allocated_df)
    assert collect_sorted_rows(allocated_df, "order_id", "fulfilled_qty") == list(
        enumerate([3, 3, 3, 3, 3, 3, 2, 0, 0, 0])
    )


def test_rejected_counts_does_not_shuffle_observations(spark, tables):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        positions_df = Ledger.of(tables, DEFAULT_PERIOD).mentions()
        rejected_df = rejected_counts(
            tables["count_observations"], positions_df, DEFAULT_PERIOD
        )
        assert "SortMergeJoin" not in get_executed_plan(rejected_df)
    expected = [
        (*position, "inactive_position") for position in ((None, 1), (1, 2), (2, 1))
    ]
    assert (
        collect_sorted_rows(rejected_df, "sku_id", "warehouse_id", "reject_reason")
        == expected
    )
