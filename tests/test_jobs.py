"""Tests for batch job outputs, input validation and recovery from interrupted runs."""

import csv
import shutil
from dataclasses import replace
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockledger import DEFAULT_PERIOD, Period
from stockledger.frames import create_small_table
from stockledger.operators.ledger import Ledger
from stockledger.operators.lookups import UnlistedIdError
from stockledger.plans.month_close import MonthlyCloseStore
from stockledger.plans.purchase_order_table import PurchaseOrderTable
from stockledger.plans.restatement import StoredAllocation
from stockledger.queries import (
    counts,
    orders,
    purchasing,
    shipping,
    stock,
    streams,
    tables,
)
from stockledger.schemas import SchemaError
from stockledger.sources.batches import AppendTable, UpsertTable, partition_by_id_range
from stockledger.sources.parquet import Tables
from tests.support import (
    assert_matches_definition,
    day,
    run_sql_definition,
    make_timestamp,
    collect_sorted_rows,
    run_sql,
    stop,
    write_inputs,
)

RAW_TYPES = {pa.int64(): "bigint", pa.float64(): "double", pa.bool_(): "boolean"}


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


@pytest.mark.parametrize(
    "job", [tables.derive_and_export_tables, tables.validate_inputs]
)
def test_rejects_input_with_invalid_schema(spark, tmp_path, job):
    data_dir = write_inputs(tmp_path)
    pq.write_table(pa.table({"store_id": ["1"]}), tmp_path / "stores.parquet")
    with pytest.raises(
        SchemaError,
        match="store_id should be bigint but is string; store_name .* is missing",
    ):
        job(spark, data_dir)


@pytest.mark.parametrize(
    "query", [orders.fill_rate, stock.daily_stock, streams.stream_stock_balance]
)
@pytest.mark.parametrize("fault", ["missing", "double"])
def test_queries_validate_schema_on_read(spark, tmp_path, query, fault):
    data_dir = write_inputs(tmp_path)
    path = tmp_path / "purchase_orders.parquet"
    name = "received_units" if fault == "missing" else "received_qty"
    pq.write_table(
        pq.read_table(path)
        .drop("received_qty")
        .append_column(name, pa.array([], pa.float64())),
        path,
    )
    with pytest.raises(
        SchemaError,
        match=f"purchase_orders: received_qty should be bigint but is {fault}",
    ):
        query(spark, data_dir)


STRICT_JOBS = [
    tables.derive_and_export_tables,
    tables.validate_inputs,
    stock.inventory_snapshots,
    orders.route_orders,
    purchasing.promise_date,
    purchasing.attach_supplier,
]


@pytest.mark.parametrize("job", STRICT_JOBS)
def test_strict_mode_fails_only_on_unknown_ids(spark, awkward_dir, tmp_path, job):
    with pytest.raises(UnlistedIdError):
        job(spark, awkward_dir, strict=True)
    valid_dir = write_inputs(
        tmp_path,
        suppliers=[(1,)],
        products=[(1, "Pá", "Jardim", 1)],
        warehouses=[(1,)],
        stores=[(1, "Centro", "Sul", 1)],
        purchase_orders=[(1, 1, 1, 1, day(1))],
        sales_orders=[(1, 1, 1, 1, day(1), 5)],
    )
    assert not job(spark, valid_dir, strict=True).isEmpty()


def test_snapshots_are_written_sorted_and_report_unknown_skus(
    spark, awkward_dir, tmp_path
):
    stock.inventory_snapshots(spark, awkward_dir, out_dir=str(tmp_path))
    snapshots = pa.concat_tables(
        map(pq.read_table, sorted((tmp_path / "inventory_snapshots").glob("part-*")))
    )
    assert snapshots == snapshots.sort_by(
        [(name, "ascending") for name in ("sku_id", "warehouse_id", "snapshot_date")]
    )
    unknown_skus = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "unlisted_skus")), "sku_id"
    )
    assert unknown_skus == [(-3,), (600,), (601,), (9_000_000_000,)]


def test_every_observation_is_either_recorded_or_rejected(spark, awkward_dir, tmp_path):
    recorded_df = counts.record_counts(spark, awkward_dir, out_dir=str(tmp_path))
    reject_counts = dict(
        spark.read.parquet(str(tmp_path / "rejected_counts"))
        .groupBy("reject_reason")
        .count()
        .collect()
    )
    assert reject_counts.keys() == {
        "null_quantity",
        "negative_quantity",
        "outside_period",
        "inactive_position",
    }
    observations = run_sql(awkward_dir, "SELECT DISTINCT * FROM count_observations")
    assert recorded_df.count() + sum(reject_counts.values()) == observations.num_rows


def test_shipments_report_unknown_carriers(spark, awkward_dir, tmp_path):
    shipping.build_shipments(spark, awkward_dir, out_dir=str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "unlisted_carriers")), "carrier_id"
    ) == [(99,)]


def test_events_are_sorted_in_allocation_order(spark, awkward_dir):
    order_ids = [
        row.order_id for row in tables.sort_events(spark, awkward_dir).collect()
    ]
    assert order_ids == [
        row["order_id"] for row in run_sql_definition(awkward_dir, "sort_events")
    ]


def test_month_close_resumes_without_earlier_events(spark, awkward_dir, tmp_path):
    ledger = Ledger.of(Tables(spark, awkward_dir), DEFAULT_PERIOD)
    close_store = MonthlyCloseStore(ledger, str(tmp_path))
    january, february, march, *_ = close_store.months
    with pytest.raises(ValueError, match="2026-01 must be closed before 2026-02"):
        close_store.close(february)
    for month in (january, february, february):
        close_store.close(month)
    mtimes_before = get_file_mtimes(tmp_path)
    shutil.copytree(
        tmp_path / "2026-01",
        tmp_path / "2026-03",
        ignore=shutil.ignore_patterns("*_SUCCESS*"),
    )
    ledger_without_history = replace(
        ledger,
        opening_stock=ledger.opening_stock.limit(0),
        purchase_orders=ledger.purchase_orders.filter(
            F.col("received_date") >= march.start
        ),
        sales_orders=ledger.sales_orders.filter(F.col("order_date") >= march.start),
    )
    MonthlyCloseStore(ledger_without_history, str(tmp_path)).catch_up()
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert_matches_definition(
        close_store.read(), awkward_dir, "incremental_month_close"
    )


def test_month_close_is_recomputed_after_partial_month_or_changed_start_date(
    spark, awkward_dir, tmp_path
):
    for period in (
        Period(day(10), day(59)),
        Period(day(1), day(15)),
        Period(day(1), day(39)),
        DEFAULT_PERIOD,
    ):
        closes_df = stock.incremental_month_close(
            spark, awkward_dir, period, str(tmp_path)
        )
    assert_matches_definition(closes_df, awkward_dir, "incremental_month_close")


def test_two_batches_of_late_orders_produce_one_row_per_order(spark, tmp_path):
    sales = [(10, 1, 1, 1, day(5), 10, None, make_timestamp(5))]
    for order_id in (11, 12):
        sales.append((order_id, 1, 1, 1, day(2), 3, None, make_timestamp(order_id)))
        data_dir = write_inputs(
            tmp_path / str(order_id), opening_stock=[(1, 1, 10)], sales_orders=sales
        )
        report_df = orders.restate_late_orders(
            spark, data_dir, out_dir=str(tmp_path / "job")
        )
    outcomes = collect_sorted_rows(
        report_df, "order_id", "is_late", "fulfilled_before", "fulfilled_after"
    )
    assert outcomes == [(10, False, 10, 4), (11, True, None, 3), (12, True, None, 3)]
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        orders.restate_late_orders(spark, data_dir)
    )


def test_restatement_rerun_applies_on_time_orders_and_cancellations(spark, tmp_path):
    def run_restatement(run_name, *sales):
        rows = [
            (
                order_id,
                sku,
                1,
                1,
                day(order_day),
                qty,
                None,
                make_timestamp(recorded_day),
            )
            for order_id, sku, order_day, qty, recorded_day in sales
        ]
        data_dir = write_inputs(
            tmp_path / run_name,
            opening_stock=[(1, 1, 10), (2, 1, 10)],
            sales_orders=rows,
        )
        report_df = orders.restate_late_orders(
            spark, data_dir, out_dir=str(tmp_path / "job")
        )
        assert_matches_definition(
            StoredAllocation(spark, str(tmp_path / "job")).read(),
            data_dir,
            "allocate_orders",
        )
        return collect_sorted_rows(
            report_df, "order_id", "is_late", "fulfilled_before", "fulfilled_after"
        )

    late_order = (11, 1, 2, 3, 20)
    on_time_order = (10, 1, 5, 6, 5)
    assert run_restatement("first", late_order, on_time_order, (9, 3, 1, 1, 1)) == [
        (11, True, None, 3)
    ]
    second_report = run_restatement(
        "second", late_order, on_time_order, (12, 1, 30, 4, 30), (13, 2, 30, 4, 30)
    )
    assert second_report == [(11, True, None, 3), (12, False, 4, 1)]


def test_restatement_is_idempotent_and_matches_full_allocation(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        report_df = orders.restate_late_orders(
            spark, awkward_dir, out_dir=str(tmp_path)
        )
        assert_matches_definition(report_df, awkward_dir, "restate_late_orders")
        assert_matches_definition(
            StoredAllocation(spark, str(tmp_path)).read(),
            awkward_dir,
            "allocate_orders",
        )


def test_merge_is_order_independent_and_atomic(spark, awkward_dir, tmp_path):
    inputs = Tables(spark, awkward_dir)
    po_table = PurchaseOrderTable(spark, str(tmp_path))
    changes_df = inputs["po_changes"]
    is_recent = F.col("changed_at").cast("date") > day(375)
    po_table.start(inputs["purchase_orders"])
    po_table.merge(changes_df.filter(is_recent))
    rows_before = collect_sorted_rows(po_table.read())
    with pytest.raises(Exception, match="lost an executor"):
        po_table.merge(
            changes_df.withColumn(
                "sku_id", F.raise_error(F.lit("lost an executor")).cast("bigint")
            )
        )
    assert collect_sorted_rows(po_table.read()) == rows_before
    for batch_filter in (~is_recent, is_recent, ~is_recent):
        po_table.merge(changes_df.filter(batch_filter))
    assert_matches_definition(po_table.read(), awkward_dir, "merge_po_changes")


def test_compaction_limits_batches_read_and_preserves_tombstones(spark, tmp_path):
    upsert_table = UpsertTable(
        spark,
        str(tmp_path),
        "id int, version int",
        key=["id"],
        version=["version"],
        max_batches=2,
    )
    batches = [
        [(1, 1, False), (2, 1, False)],
        [(1, 5, True)],
        [(3, 1, False)],
        [(1, 4, False), (2, 2, False)],
    ]
    for batch_id, rows in enumerate(batches):
        upsert_table.upsert(
            create_small_table(spark, rows, "id int, version int, is_deleted boolean"),
            batch_id,
        )
    assert collect_sorted_rows(upsert_table.read()) == [(2, 2), (3, 1)]
    assert collect_sorted_rows(upsert_table.read(before=1)) == [(1, 1), (2, 1)]
    assert (
        len({path.rpartition("/")[0] for path in upsert_table.read().inputFiles()}) == 2
    )


def test_append_table_compaction_preserves_rows_and_batch_ids(spark, tmp_path):
    append_table = AppendTable(
        spark, str(tmp_path / "odd, [name]"), "id bigint", max_batches=2
    )
    for batch_id in (0, 1, 2, 2, 3):
        append_table.append(spark.range(batch_id, batch_id + 1), batch_id)
    with pytest.raises(ValueError, match="is past batch 1"):
        append_table.append(spark.range(9), 1)
    assert collect_sorted_rows(append_table.read()) == [(0,), (1,), (2,), (3,)]
    assert [
        collect_sorted_rows(append_table.read_batch(batch_id)) for batch_id in range(4)
    ] == [[(0,)], [(1,)], [(2,)], [(3,)]]


def test_compaction_rewrites_only_frequently_updated_partitions(spark, tmp_path):
    append_table = AppendTable(
        spark,
        str(tmp_path),
        "id bigint",
        part=partition_by_id_range("id", 10),
        max_batches=2,
    )
    for batch_id, batch_df in enumerate(
        [spark.range(25), spark.range(25, 26), spark.range(26, 27)]
    ):
        append_table.append(batch_df, batch_id)
    assert collect_sorted_rows(append_table.read()) == [
        (row_id,) for row_id in range(27)
    ]
    assert collect_sorted_rows(append_table.read(near=spark.range(12, 13))) == [
        (row_id,) for row_id in range(10, 20)
    ]
    assert [path.name for path in tmp_path.glob("batch-*2/part=*")] == ["part=2"]
    with pytest.raises(ValueError, match="is divided by id DIV 10"):
        AppendTable(spark, str(tmp_path), "id bigint").read()
