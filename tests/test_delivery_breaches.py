"""Delivery breaches are detected without per-row streaming state, and only status changes are stored."""

from stockledger import DEFAULT_PERIOD, frames
from stockledger.sources.batches import BATCH_NO, IS_DELETED
from stockledger.streaming.deliveries import DeliveryBreaches
from tests.support import arrow_table, day, make_timestamp, collect_sorted_rows
from tests.test_streaming import Inbox


def test_duplicates_count_once_and_immediately_confirmed_orders_are_not_stored(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    job = DeliveryBreaches(spark, str(tmp_path / "job"), DEFAULT_PERIOD)
    inbox = Inbox(spark, tmp_path, "sales_orders", "delivery_events")

    def make_event(event_id, order_id, delivery_date=None):
        return event_id, order_id, 1, day(2), delivery_date, 50.0, make_timestamp(3)

    def run_batch(order_ids, events):
        orders = [(order_id, 1, 1, 1, day(1), 1, day(3)) for order_id in order_ids]
        inbox.deliver("sales_orders", arrow_table("sales_orders", orders))
        inbox.deliver("delivery_events", arrow_table("delivery_events", events))
        query = job.start(*inbox.streams)
        query.awaitTermination()
        return query.lastProgress

    run_batch(
        [1, 2, 2, 3, 4],
        [
            make_event(1, 1, day(3)),
            make_event(2, 2),
            make_event(2, 2),
            make_event(5, 5, day(3)),
        ],
    )
    progress = run_batch(
        [1, 2, 5],
        [
            make_event(1, 1, day(3)),
            make_event(2, 2),
            make_event(3, 2),
            make_event(4, 3, day(3)),
        ],
    )
    assert collect_sorted_rows(
        job.finish(), "order_id", "n_timely_events", "breach"
    ) == [(2, 2, "undelivered"), (4, 0, "silent")]
    stored_rows = collect_sorted_rows(
        job.unconfirmed.read_numbered(), BATCH_NO, "order_id", IS_DELETED
    )
    assert stored_rows == [
        (0, 2, False),
        (0, 3, False),
        (0, 4, False),
        (1, 2, False),
        (1, 3, True),
    ]
    assert not progress.stateOperators
