"""The streaming stock balance is maintained without per-row state store entries."""

from stockledger import DEFAULT_PERIOD, frames
from stockledger.sources.batches import BATCH_NO
from stockledger.streaming.stock import StockBalance
from tests.support import arrow_table, day, collect_sorted_rows, table
from tests.test_streaming import Inbox


def test_duplicates_are_ignored_and_backdated_receipt_updates_only_its_position(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    opening_stock = table(spark, "opening_stock", [(1, 1, 5), (2, 1, 9), (3, 1, 7)])
    job = StockBalance(spark, str(tmp_path / "job"), opening_stock, DEFAULT_PERIOD)
    inbox = Inbox(spark, tmp_path, "purchase_orders", "sales_orders")

    def process_batch(purchases, sales):
        inbox.deliver("purchase_orders", arrow_table("purchase_orders", purchases))
        inbox.deliver("sales_orders", arrow_table("sales_orders", sales))
        query = job.start(*inbox.streams)
        query.awaitTermination()
        return query.lastProgress

    shortage_order = (1, 1, 1, 1, day(10), 8)
    fulfilled_order = (2, 2, 1, 1, day(1), 4)
    process_batch([], [shortage_order, shortage_order, fulfilled_order])
    assert collect_sorted_rows(job.read()) == [
        (1, 1, 0, 0, 5, 3, day(10)),
        (2, 1, 5, 0, 4, 0, day(1)),
    ]
    progress = process_batch(
        [(1, 1, 1, 1, day(2), day(4), day(4), 6, 6)] * 2,
        [shortage_order, fulfilled_order],
    )
    assert collect_sorted_rows(job.read()) == [
        (1, 1, 3, 6, 8, 0, day(10)),
        (2, 1, 5, 0, 4, 0, day(1)),
    ]
    assert collect_sorted_rows(job.balances.read_numbered(), BATCH_NO, "sku_id") == [
        (0, 1),
        (0, 2),
        (1, 1),
    ]
    assert not progress.stateOperators
