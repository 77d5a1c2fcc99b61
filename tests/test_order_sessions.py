"""Order sessions are built without a shuffle join against the stored orders."""

from pyspark.sql import DataFrameWriter

from stockledger import frames
from stockledger.streaming.orders import OrderSessions
from tests.support import (
    day,
    make_timestamp,
    get_executed_plan,
    collect_sorted_rows,
    settings,
    table,
)


def test_large_batch_builds_sessions_across_blocks_without_join(
    spark, tmp_path, monkeypatch
):
    job = OrderSessions(spark, str(tmp_path))
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **options)

    def ts(step):
        return make_timestamp(1, minutes=30 * step)

    def make_orders(store_id, steps):
        return [
            (1000 * store_id + step, step % 7, 1, 1, day(1), 2, None, ts(step))
            for step in steps
        ]

    def process_batch(batch_no, steps_by_store):
        batch_df = frames.union_by_name(
            table(spark, "sales_orders", make_orders(store_id, steps)).replace(
                1, store_id, "store_id"
            )
            for store_id, steps in steps_by_store.items()
        )
        job.write_batch(job.transform(batch_df), batch_no)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        process_batch(0, {1: [*range(200), *range(201, 400)], 2: [4, 6, 9], 3: [5]})
        process_batch(1, {1: [200], 2: [3, 5]})
    assert collect_sorted_rows(job.finish()) == [
        (1, 1, ts(0), ts(399), 400, 7, 800),
        (2, 1, ts(3), ts(6), 4, 4, 8),
        (2, 1, ts(9), ts(9), 1, 1, 2),
        (3, 1, ts(5), ts(5), 1, 1, 2),
    ]
    assert plans and not any("Join" in plan for plan in plans)
