"""Streaming jobs produce the same result regardless of arrival order, and after recovering from a mid-batch failure."""

import os
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stockledger import DEFAULT_PERIOD
from stockledger.operators.ledger import Ledger
from stockledger.queries.counts import expected_count
from stockledger.queries.streams import stream_delivery_status
from stockledger.schemas import POSITION_KEYS
from stockledger.sources import batches
from stockledger.sources.batches import IDS_PER_PARTITION, SKUS_PER_PARTITION
from stockledger.sources.parquet import Tables, read_table
from stockledger.sources.scratch import materialize
from stockledger.streaming.arrivals import (
    APPEND_ONLY_SETTING,
    RewrittenFileError,
    read_arrivals,
    replay_as_stream,
)
from stockledger.streaming.deliveries import DeliveryBreaches, DeliveryStatus
from stockledger.streaming.orders import OrderIntake, OrderSessions, RollingDemand
from stockledger.streaming.purchasing import OpenPurchaseBalance
from stockledger.streaming.snapshots import SnapshotRestatement
from stockledger.streaming.stock import CountAlerts, StockBalance
from tests.support import (
    arrow_table,
    assert_matches_definition,
    day,
    make_timestamp,
    collect_sorted_rows,
    count_scanned_rows,
    settings,
    write_inputs,
)

# Job name -> (job class, streamed tables, factory for the remaining constructor arguments).
JOBS = {
    "stream_order_intake": (
        OrderIntake,
        ["sales_orders"],
        lambda tables: [tables["products"], tables["stores"]],
    ),
    "stream_rolling_demand": (RollingDemand, ["sales_orders"], lambda tables: []),
    "stream_order_sessions": (OrderSessions, ["sales_orders"], lambda tables: []),
    "stream_stock_balance": (
        StockBalance,
        ["purchase_orders", "sales_orders"],
        lambda tables: [tables["opening_stock"], DEFAULT_PERIOD],
    ),
    "stream_count_alerts": (
        CountAlerts,
        ["count_observations"],
        lambda tables: [expected_count(tables.spark, tables.folder)],
    ),
    "stream_delivery_status": (DeliveryStatus, ["delivery_events"], lambda tables: []),
    "stream_delivery_breaches": (
        DeliveryBreaches,
        ["sales_orders", "delivery_events"],
        lambda tables: [DEFAULT_PERIOD],
    ),
    "stream_open_po_balance": (
        OpenPurchaseBalance,
        ["po_changes"],
        lambda tables: [tables["purchase_orders"]],
    ),
}


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class Inbox:
    """File stream sources with one landing directory per table."""

    def __init__(self, spark, folder, *table_names):
        self.folders = {name: folder / "inbox" / name for name in table_names}
        for path in self.folders.values():
            path.mkdir(parents=True)
        self.streams = [
            read_arrivals(spark, str(path), name) for name, path in self.folders.items()
        ]

    def deliver(self, table_name, rows):
        pq.write_table(
            rows,
            self.folders[table_name]
            / f"{len(list(self.folders[table_name].iterdir()))}.parquet",
        )


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_written_but_uncommitted_batch(
    spark, awkward_dir, tmp_path, name
):
    job_class, table_names, build_args = JOBS[name]
    inbox = Inbox(spark, tmp_path, *table_names)

    class FailingJob(job_class):
        def write_batch(self, batch_df, batch_no):
            super().write_batch(batch_df, batch_no)
            raise RuntimeError("stopped before the checkpoint")

    def run_job(job_type, split_index):
        for table_name in table_names:
            rows = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
            inbox.deliver(
                table_name, rows.take(list(range(split_index, rows.num_rows, 3)))
            )
        return job_type(
            spark, str(tmp_path / "job"), *build_args(Tables(spark, awkward_dir))
        ).run(*inbox.streams)

    run_job(job_class, 2)
    with pytest.raises(StreamingQueryException, match="stopped before the checkpoint"):
        run_job(FailingJob, 0)
    assert_matches_definition(run_job(job_class, 1), awkward_dir, name)


@pytest.mark.parametrize("n_files", [1, 2, 3, 6])
def test_incremental_run_ingests_only_rewritten_file(spark, tmp_path, n_files):
    def write_file(index, *events):
        pq.write_table(
            arrow_table("delivery_events", events),
            tmp_path / "delivery_events.parquet" / f"{index} .pq",
        )

    def run_and_collect_statuses():
        status_df = stream_delivery_status(
            spark, str(tmp_path), out_dir=str(tmp_path / "job")
        )
        return [
            status
            for _, status in collect_sorted_rows(
                status_df, "order_id", "delivery_status"
            )
        ]

    (tmp_path / "delivery_events.parquet").mkdir()
    shipped_events = [
        (index, index, 1, day(2), None, 50.0, make_timestamp(2))
        for index in range(n_files)
    ]
    for index, event in enumerate(shipped_events):
        write_file(index, event)
    assert run_and_collect_statuses() == ["shipped"] * n_files
    write_file(
        0,
        shipped_events[0],
        (10, 0, 1, day(2), day(4), 50.0, make_timestamp(4)),
        (11, 11, 1, None, None, 50.0, make_timestamp(4)),
    )
    assert (
        run_and_collect_statuses()
        == run_and_collect_statuses()
        == ["delivered", *["shipped"] * (n_files - 1), "unknown"]
    )
    assert (
        pq.read_table(tmp_path / "job" / "arrivals" / "delivery_events").num_rows
        == n_files + 3
    )


def test_append_only_table_streams_in_place_and_rejects_rewritten_file(spark, tmp_path):
    def write_file(index, delivery_date=None):
        event = (
            index + 100 * bool(delivery_date),
            index,
            1,
            day(2),
            delivery_date,
            50.0,
            make_timestamp(2),
        )
        pq.write_table(
            arrow_table("delivery_events", [event]),
            tmp_path / "delivery_events.parquet" / f"{index}.pq",
        )

    def run_and_collect_statuses():
        status_df = job.run(
            replay_as_stream(
                Tables(spark, str(tmp_path)), "delivery_events", job.folder
            )
        )
        return [
            status
            for _, status in collect_sorted_rows(
                status_df, "order_id", "delivery_status"
            )
        ]

    job = DeliveryStatus(spark, str(tmp_path / "job"))
    (tmp_path / "delivery_events.parquet").mkdir()
    for index in range(6):
        write_file(index)
    with settings(spark, {APPEND_ONLY_SETTING: "sales_orders, delivery_events"}):
        assert (
            run_and_collect_statuses() == ["shipped"] * 6
            and job.states.next_batch_no() == 3
        )
        write_file(6)
        assert (
            run_and_collect_statuses() == ["shipped"] * 7
            and job.states.next_batch_no() == 4
        )
        assert not (tmp_path / "job" / "arrivals" / "delivery_events").exists()
        write_file(0, day(4))
        with pytest.raises(RewrittenFileError, match="0.pq has changed"):
            run_and_collect_statuses()
    assert run_and_collect_statuses() == ["delivered", *["shipped"] * 6]


def test_ingests_new_file_with_old_modification_time(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "delivery_events")
    job = DeliveryStatus(spark, str(tmp_path / "job"))
    inbox.deliver(
        "delivery_events",
        arrow_table(
            "delivery_events", [(1, 1, 1, day(2), None, 50.0, make_timestamp(2))]
        ),
    )
    assert job.run(*inbox.streams).count() == 1
    inbox.deliver(
        "delivery_events",
        arrow_table(
            "delivery_events", [(2, 2, 1, day(2), None, 50.0, make_timestamp(2))]
        ),
    )
    os.utime(inbox.folders["delivery_events"] / "1.parquet", (10**9, 10**9))
    assert job.run(*inbox.streams).count() == 2


@pytest.mark.parametrize("max_batch_bytes, n_batches", [(1 << 30, 3), (1000, 6)])
def test_replay_limits_batch_size(
    spark, awkward_dir, tmp_path, max_batch_bytes, n_batches
):
    Tables(spark, awkward_dir)["delivery_events"].repartition(6).write.parquet(
        f"{tmp_path}/delivery_events.parquet"
    )
    job = DeliveryStatus(spark, str(tmp_path / "job"))
    with settings(spark, {"spark.sql.files.minPartitionNum": "6"}):
        status_df = job.run(
            replay_as_stream(
                Tables(spark, str(tmp_path)),
                "delivery_events",
                job.folder,
                max_batch_bytes,
            )
        )
    assert_matches_definition(status_df, awkward_dir, "stream_delivery_status")
    assert job.states.next_batch_no() == n_batches


def make_step_rows(step):
    """Return one row per table. Each step falls in a different ID, SKU and time range."""
    row_id = step * IDS_PER_PARTITION
    sku_id = step * SKUS_PER_PARTITION
    day_no = 10 + 50 * step
    purchase = (row_id, 1, sku_id, 1, day(day_no), day(day_no + 5), None, 10, None)
    return {
        "products": {"sku_id": sku_id, "abc_curve": "A"},
        "purchase_orders": purchase,
        "po_changes": (step, "update", make_timestamp(400), *purchase),
        "sales_orders": (
            row_id,
            sku_id,
            1,
            1,
            day(day_no),
            5,
            day(day_no + 2),
            make_timestamp(day_no),
        ),
        "delivery_events": (
            step,
            row_id,
            1,
            day(day_no),
            None,
            50.0,
            make_timestamp(day_no),
        ),
        "count_observations": (sku_id, 1, day(day_no), 99, make_timestamp(day_no)),
    }


@pytest.mark.parametrize(
    "name, late_row",
    [
        ("stream_count_alerts", (0, 1, day(11), 50, make_timestamp(360))),
        (
            "stream_open_po_balance",
            (
                99,
                "update",
                make_timestamp(401),
                0,
                1,
                0,
                1,
                day(10),
                day(15),
                None,
                77,
                None,
            ),
        ),
        (
            "stream_delivery_breaches",
            (1, 0, 1, 1, day(10), 5, day(12), make_timestamp(10)),
        ),
        (
            "stream_order_sessions",
            (1, 0, 1, 1, day(10), 5, day(12), make_timestamp(10)),
        ),
    ],
)
def test_batch_with_late_row_reads_only_affected_partitions(
    spark, tmp_path, monkeypatch, name, late_row
):
    job_class, table_names, build_args = JOBS[name]
    history = {
        table_name: [make_step_rows(step)[table_name] for step in range(7)]
        for table_name in make_step_rows(0)
    }
    data_dir = write_inputs(
        tmp_path / "data",
        **history | {table_names[0]: [*history[table_names[0]], late_row]},
    )
    job = job_class(spark, str(tmp_path / "job"), *build_args(Tables(spark, data_dir)))
    inbox = Inbox(spark, tmp_path, *table_names)
    latest_row = history[table_names[0]].pop()
    for table_name in table_names:
        inbox.deliver(table_name, arrow_table(table_name, history[table_name]))
    job.start(*inbox.streams).awaitTermination()

    partitions_read = defaultdict(set)

    def read_table_spy(session, schema, *paths):
        for path in map(Path, paths):
            partitions_read[path.parents[1]].add(path.name)
        return read_table(session, schema, *paths)

    inbox.deliver(table_names[0], arrow_table(table_names[0], [latest_row, late_row]))
    with monkeypatch.context() as patch:
        patch.setattr(batches, "read_table", read_table_spy)
        job.start(*inbox.streams).awaitTermination()
    assert max(map(len, partitions_read.values())) == 2
    assert_matches_definition(job.finish(), data_dir, name)


def test_session_can_span_multiple_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(OrderSessions, "_SLOTS_PER_PART", 3)
    job = OrderSessions(spark, str(tmp_path / "job"))
    inbox = Inbox(spark, tmp_path, "sales_orders")
    for steps in ([*range(7), *range(8, 14)], [7]):
        rows = [
            (step, 1, 1, 1, day(1), 1, None, make_timestamp(1, minutes=30 * step))
            for step in steps
        ]
        inbox.deliver("sales_orders", arrow_table("sales_orders", rows))
        sessions_df = job.run(*inbox.streams)
    assert collect_sorted_rows(sessions_df, "first_recorded_at", "n_orders") == [
        (make_timestamp(1), 14)
    ]


def test_late_order_merges_sessions_and_finish_closes_last_session(spark, tmp_path):
    job = OrderSessions(spark, str(tmp_path / "job"))
    inbox = Inbox(spark, tmp_path, "sales_orders")

    def ingest_orders(*event_times):
        rows = [
            (int(event_time.timestamp()), 1, 1, 1, day(1), 1, None, event_time)
            for event_time in event_times
        ]
        inbox.deliver("sales_orders", arrow_table("sales_orders", rows))
        job.start(*inbox.streams).awaitTermination()

    eight_am = make_timestamp(1, hours=8)
    nine_am = make_timestamp(1, hours=9)
    after_session_gap = nine_am + timedelta(minutes=30, microseconds=1)
    ingest_orders(eight_am, nine_am, after_session_gap)
    assert collect_sorted_rows(job.read(), "first_recorded_at", "n_orders") == [
        (eight_am, 1),
        (nine_am, 1),
    ]
    ingest_orders(make_timestamp(1, hours=8.5))
    assert collect_sorted_rows(job.read(), "first_recorded_at", "n_orders") == [
        (eight_am, 3)
    ]
    assert collect_sorted_rows(job.finish(), "first_recorded_at", "n_orders") == [
        (eight_am, 3),
        (after_session_gap, 1),
    ]


def test_session_extends_across_in_order_batches(spark, tmp_path):
    job = OrderSessions(spark, str(tmp_path / "job"))
    inbox = Inbox(spark, tmp_path, "sales_orders")
    for minutes in ([0, 600, 625, 650, 675], [600], [705, 730]):
        rows = [
            (
                minute,
                minute % 2,
                1,
                1,
                day(1),
                1,
                None,
                make_timestamp(1, minutes=minute),
            )
            for minute in minutes
        ]
        inbox.deliver("sales_orders", arrow_table("sales_orders", rows))
        sessions_df = job.run(*inbox.streams)
    expected = [(make_timestamp(1), 1, 1), (make_timestamp(1, hours=10), 6, 2)]
    assert (
        collect_sorted_rows(sessions_df, "first_recorded_at", "n_orders", "n_skus")
        == expected
    )


def test_breach_is_emitted_after_deadline_and_retracted_by_late_arriving_event(
    spark, tmp_path
):
    job = DeliveryBreaches(spark, str(tmp_path / "job"), DEFAULT_PERIOD)
    inbox = Inbox(spark, tmp_path, "sales_orders", "delivery_events")

    def ingest_rows(table_name, *rows):
        inbox.deliver(table_name, arrow_table(table_name, rows))
        job.start(*inbox.streams).awaitTermination()

    ingest_rows("delivery_events", (1, 2, 1, day(2), None, 50.0, make_timestamp(2)))
    ingest_rows(
        "sales_orders",
        *(
            (order_id, 1, 1, 1, day(day_no), 1, day(day_no + 2))
            for order_id, day_no in [(1, 1), (2, 1), (3, 9)]
        ),
    )
    assert collect_sorted_rows(job.read(), "order_id", "breach") == [
        (1, "silent"),
        (2, "undelivered"),
    ]
    within_deadline = make_timestamp(5, hours=23)
    past_deadline = make_timestamp(6)
    ingest_rows(
        "delivery_events",
        (2, 1, 1, day(2), day(5), 50.0, within_deadline),
        (3, 2, 1, None, day(5), 9.0, past_deadline),
    )
    assert collect_sorted_rows(job.finish(), "order_id", "breach") == [
        (2, "undelivered"),
        (3, "silent"),
    ]


def test_sparse_changes_scan_small_fraction_of_stored_rows(
    spark, large_sample_dir, tmp_path
):
    inputs = Tables(spark, large_sample_dir)
    reference_dfs = inputs.read("products", "count_observations")
    job = SnapshotRestatement(
        str(tmp_path), Ledger.of(inputs, DEFAULT_PERIOD), *reference_dfs
    )
    changes_df = (
        inputs["po_changes"]
        .dropna(subset=POSITION_KEYS)
        .orderBy(F.xxhash64("change_id"))
        .limit(10)
    )
    positions_df = materialize(changes_df.select(*POSITION_KEYS))
    assert (
        count_scanned_rows(job.snapshots.read(matching=positions_df))
        < 0.03 * job.snapshots.read().count()
    )
    for name in ("sales_orders", "count_observations"):
        assert (
            count_scanned_rows(job.by_position[name].read_matching(positions_df))
            < 0.08 * inputs[name].count()
        )
