"""Snapshot restatement processes one record per position rather than one row per day."""

from stockledger import DEFAULT_PERIOD
from stockledger.operators.ledger import Ledger
from stockledger.streaming.snapshots import SnapshotRestatement
from tests.support import (
    day,
    make_timestamp,
    collect_sorted_rows,
    count_scanned_rows,
    table,
)


def test_detects_changed_days_by_comparing_position_records(spark, tmp_path):
    def make_po(po_id, sku_id, quantity):
        return po_id, 1, sku_id, 1, day(363), day(364), day(364), quantity, quantity

    purchases = table(spark, "purchase_orders", [make_po(1, 1, 10), make_po(2, 2, 4)])
    sales = table(spark, "sales_orders", [(1, 1, 1, 1, day(365), 3)] * 2)
    ledger = Ledger(
        table(spark, "opening_stock", [(1, 1, 5)]), purchases, sales, DEFAULT_PERIOD
    )
    empty_tables = [
        table(spark, name, []) for name in ("products", "count_observations")
    ]
    job = SnapshotRestatement(str(tmp_path), ledger, *empty_tables)
    changes = [
        (1, "delete", make_timestamp(400), 1),
        (2, "update", make_timestamp(400), *make_po(2, 3, 4)),
    ]
    job.write_batch(table(spark, "po_changes", changes), 0)

    updated_rows = [
        (1, 1, day(363), 5, 5, 10, 0),
        (1, 1, day(364), 15, 5, 0, 0),
        (1, 1, day(365), 12, 2, 0, 0),
    ]
    moved_balances = [
        (day(day_no), 4 * (day_no >= 364), 4 * (day_no == 363))
        for day_no in range(1, 366)
    ]
    deleted_rows = [
        (2, 1, date, stock, None, in_transit, None)
        for date, stock, in_transit in moved_balances
    ]
    inserted_rows = [
        (3, 1, date, None, stock, None, in_transit)
        for date, stock, in_transit in moved_balances
    ]
    assert (
        collect_sorted_rows(job.read()) == updated_rows + deleted_rows + inserted_rows
    )
    assert count_scanned_rows(job.read()) == 5
    assert collect_sorted_rows(job.snapshots.read().groupBy("sku_id").count()) == [
        (1, 365),
        (3, 365),
    ]
