"""Streaming jobs for carrier delivery events: order delivery status and missed deadlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.frames import latest_per_key, union_by_name, prefilter_by_keys
from stockledger.operators.ledger import is_demand_order
from stockledger.operators.orders import REPORT_COLUMNS, REPORT_VERSION_COLUMNS
from stockledger.period import Period
from stockledger.schemas import COLUMNS, ddl
from stockledger.sources.batches import (
    BATCH_NO,
    IS_DELETED,
    AppendTable,
    UpsertTable,
    partition_by_id_range,
)
from stockledger.sources.parquet import write_table
from stockledger.streaming.job import StreamJob

_ORDER_PARTITIONING = partition_by_id_range("order_id")


class DeliveryStatus(StreamJob):
    """Maintains the latest delivery event for each order. Rows are versioned, so no streaming state is needed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{ddl(COLUMNS['delivery_events'])}, delivery_status string"
        self.states = UpsertTable(
            spark,
            f"{folder}/delivery_status",
            schema,
            ["order_id"],
            REPORT_VERSION_COLUMNS,
            _ORDER_PARTITIONING,
        )

    def transform(self, delivery_events: DataFrame) -> DataFrame:
        status = (
            F.when(F.col("actual_delivery_date").isNotNull(), "delivered")
            .when(F.col("ship_date").isNotNull(), "shipped")
            .otherwise("unknown")
        )
        return delivery_events.withColumn("delivery_status", status)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        self.states.upsert(
            latest_per_key(batch_df, ["order_id"], REPORT_VERSION_COLUMNS), batch_no
        )

    def read(self) -> DataFrame:
        return self.states.read().select(
            "order_id", "event_id", *REPORT_COLUMNS, "recorded_at", "delivery_status"
        )


class DeliveryBreaches(StreamJob):
    """Flags orders with no carrier delivery confirmation within ``grace_days`` of the promised date.

    An event can arrive before its order or months after it, and a watermarked join would drop it. Instead, both
    streams are appended to one log and each batch re-evaluates the affected orders. That step deduplicates by
    ``order_id`` and ``event_id``, so no streaming state is needed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, period: Period, grace_days: int = 2
    ) -> None:
        super().__init__(spark, folder)
        self.period = period
        self.grace_days = grace_days
        order_schema = "order_id bigint, warehouse_id bigint, deadline_date date"
        log_schema = f"{order_schema}, day date, event_id bigint, is_delivery boolean"
        breach_schema = f"{order_schema}, n_timely_events bigint, breach string"
        self.log = AppendTable(
            spark, f"{folder}/log", log_schema, part=_ORDER_PARTITIONING
        )
        self.unconfirmed = UpsertTable(
            spark,
            f"{folder}/unconfirmed",
            breach_schema,
            ["order_id"],
            part=_ORDER_PARTITIONING,
        )

    def transform(
        self, sales_orders: DataFrame, delivery_events: DataFrame
    ) -> DataFrame:
        promised_date = F.col("promised_delivery_date")
        orders = sales_orders.filter(
            is_demand_order(self.period) & (promised_date >= F.col("order_date"))
        ).select(
            "order_id",
            "warehouse_id",
            F.date_add(promised_date, self.grace_days).alias("deadline_date"),
            F.col("order_date").alias("day"),
        )
        events = delivery_events.select(
            "order_id",
            "event_id",
            F.col("recorded_at").cast("date").alias("day"),
            F.col("actual_delivery_date").isNotNull().alias("is_delivery"),
        )
        return union_by_name([orders, events])

    def _entries_around(self, batch_no: int) -> DataFrame:
        """Read all log entries for the batch's orders. Large batches also include other orders in the same ID ranges."""
        order_ids = self.log.read_batch(batch_no).select("order_id")
        return prefilter_by_keys(
            self.log.read_numbered(parts=self.log.parts_of(order_ids)),
            order_ids,
            order_ids.count(),
        )

    def _verdicts(self, log_entries: DataFrame, batch_no: int) -> DataFrame:
        """Return the unconfirmed-order records that this batch inserts, updates or deletes."""
        is_order = F.col("deadline_date").isNotNull()
        is_new = F.col(BATCH_NO) == batch_no
        orders = log_entries.filter(is_order).select(
            "order_id",
            "warehouse_id",
            "deadline_date",
            F.col("day").alias("order_date"),
            BATCH_NO,
        )
        events = log_entries.filter(~is_order).select(
            F.col("order_id").alias("reported_id"),
            "event_id",
            "day",
            "is_delivery",
            is_new.alias("is_new_report"),
        )
        is_timely = (F.col("order_id") == F.col("reported_id")) & F.col("day").between(
            F.col("order_date"), F.col("deadline_date")
        )
        # This filters out most orders: those confirmed in an earlier batch or on arrival have no record to delete.
        is_already_confirmed = is_timely & (is_new | ~F.col("is_new_report"))
        pending_orders = (
            orders.join(
                events.filter("is_delivery").hint("merge"),
                is_already_confirmed,
                "left_anti",
            )
            .groupBy("order_id")
            .agg(
                *(
                    F.min_by(name, BATCH_NO).alias(name)
                    for name in ("warehouse_id", "deadline_date", "order_date")
                ),
                F.every(is_new).alias("is_new_order"),
            )
        )
        return (
            pending_orders.join(events.hint("merge"), is_timely, "left")
            .groupBy("order_id", "warehouse_id", "deadline_date")
            .agg(
                F.count_distinct("event_id").alias("n_timely_events"),
                (F.count_if("is_delivery") > 0).alias(IS_DELETED),
                F.some(F.col("is_new_order") | F.col("is_new_report")).alias(
                    "has_news"
                ),
            )
            .filter("has_news")
            .withColumn(
                "breach",
                F.when(F.col("n_timely_events") == 0, "silent").otherwise(
                    "undelivered"
                ),
            )
            .drop("has_news")
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        self.log.append(batch_df, batch_no)
        self.unconfirmed.upsert(
            self._verdicts(self._entries_around(batch_no), batch_no), batch_no
        )

    def read(self) -> DataFrame:
        """Return current breaches: unconfirmed orders with a deadline before the latest date seen on either stream."""
        return self.unconfirmed.read().filter(
            F.col("deadline_date") < self.log.read().agg(F.max("day")).scalar()
        )

    def finish(self) -> DataFrame:
        """Treat all unconfirmed orders as overdue and write them to the ``breaches`` table."""
        return write_table(self.unconfirmed.read(), f"{self.folder}/breaches")
