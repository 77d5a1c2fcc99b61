"""Streaming jobs for sales orders: intake, rolling demand and sessionization."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.frames import union_by_name, prefilter_by_keys
from stockledger.functions.dates import days_between, time_slot, week_start
from stockledger.functions.numbers import non_negative, null_to_zero
from stockledger.operators.ledger import ORDER_COLUMNS
from stockledger.operators.lookups import flag_known_ids
from stockledger.operators.running import cumulative_frame
from stockledger.schemas import COLUMNS, POSITION_KEYS, ddl
from stockledger.sources.batches import (
    BATCH_NO,
    IS_DELETED,
    SKUS_PER_PARTITION,
    AppendTable,
    UpsertTable,
    partition_by_id_range,
)
from stockledger.sources.parquet import write_table
from stockledger.streaming.arrivals import deduplicate_stream
from stockledger.streaming.job import StreamJob
from stockledger.tasks import repartition_by_size


class OrderIntake(StreamJob):
    """Validates new orders and appends each to ``accepted``, or to ``quarantined`` with a rejection reason."""

    def __init__(
        self, spark: SparkSession, folder: str, products: DataFrame, stores: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.products = products
        self.stores = stores
        order_schema = ddl(COLUMNS["sales_orders"])
        validated_schema = f"{order_schema}, intake_status string, days_late bigint"
        order_partitioning = partition_by_id_range("order_id")
        self.received = AppendTable(
            spark, f"{folder}/received", order_schema, max_batches=None
        )
        self.accepted = AppendTable(
            spark, f"{folder}/accepted", validated_schema, part=order_partitioning
        )
        self.quarantined = AppendTable(
            spark, f"{folder}/quarantined", validated_schema, part=order_partitioning
        )

    def transform(self, sales_orders: DataFrame) -> DataFrame:
        return deduplicate_stream(sales_orders, ["order_id"])

    def _judge(self, orders: DataFrame) -> DataFrame:
        flagged = flag_known_ids(orders, self.products, "sku_id", "has_sku")
        flagged = flag_known_ids(flagged, self.stores, "store_id", "has_store")
        status = (
            F.when(null_to_zero("requested_qty") <= 0, "bad_quantity")
            .when(~F.col("has_sku"), "unknown_sku")
            .when(~F.col("has_store"), "unknown_store")
            .otherwise("accepted")
        )
        days_late = non_negative(
            days_between("order_date", F.col("recorded_at").cast("date"))
        )
        return flagged.select(
            *orders.columns, status.alias("intake_status"), days_late.alias("days_late")
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        # Run the lookup joins on the stored batch, so adaptive query execution can handle skewed SKU or store keys.
        self.received.append(batch_df, batch_no)
        validated = self._judge(self.received.read_batch(batch_no))
        is_accepted = F.col("intake_status") == "accepted"
        self.accepted.append(validated.filter(is_accepted), batch_no)
        self.quarantined.append(validated.filter(~is_accepted), batch_no)

    def read(self) -> DataFrame:
        all_orders = self.accepted.read().unionByName(self.quarantined.read())
        return all_orders.select(
            "order_id",
            "warehouse_id",
            "order_date",
            "requested_qty",
            "intake_status",
            "days_late",
        )


class RollingDemand(StreamJob):
    """Maintains demand per position over sliding windows of ``n_weeks``, one starting every Monday."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, n_weeks: int = 4) -> None:
        super().__init__(spark, folder)
        self.n_weeks = n_weeks
        schema = (
            "sku_id bigint, warehouse_id bigint, window_start date, window_end date, "
            "n_orders bigint, requested_qty bigint, max_order_qty bigint"
        )
        keys = [*POSITION_KEYS, "window_start"]
        sku_partitioning = partition_by_id_range("sku_id", SKUS_PER_PARTITION)
        self.totals = UpsertTable(
            spark, f"{folder}/rolling_demand", schema, keys, part=sku_partitioning
        )

    def transform(self, sales_orders: DataFrame) -> DataFrame:
        orders = deduplicate_stream(
            sales_orders.filter(F.col("requested_qty") > 0).select(*ORDER_COLUMNS),
            ["order_id"],
        )
        window_starts = F.array(
            *(
                F.date_sub(week_start("order_date"), 7 * week_offset)
                for week_offset in range(self.n_weeks)
            )
        )
        return (
            orders.withColumn("window_start", F.explode(window_starts))
            .groupBy(*POSITION_KEYS, "window_start")
            .agg(
                F.date_add("window_start", 7 * self.n_weeks).alias("window_end"),
                F.count("*").alias("n_orders"),
                F.sum("requested_qty").alias("requested_qty"),
                F.max("requested_qty").alias("max_order_qty"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        self.totals.upsert(batch_df, batch_no)

    def read(self) -> DataFrame:
        return self.totals.read()


class OrderSessions(StreamJob):
    """Sessionizes orders by route (store and warehouse), starting a new session after more than ``gap`` of inactivity.

    Spark's session windows drop data behind the watermark, so sessions are built from fixed time slots instead.
    Each slot is as long as the gap, so a route's orders in one slot always share a session. A session is keyed by its
    first slot, and each batch rewrites only the affected sessions.

    Each batch shuffles the stored orders once, by route and block of slots, to spread a high-volume store across
    tasks. This produces partial sessions, and only the few at block boundaries need to be merged.
    """

    _ROUTE = ["store_id", "warehouse_id"]
    _SLOTS_PER_PART = 1024
    _MAX_SLOTS_PER_BLOCK = 128

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap
        key_schema = "store_id bigint, warehouse_id bigint, slot bigint"
        slot_partitioning = partition_by_id_range("slot", self._SLOTS_PER_PART)
        order_schema = f"{key_schema}, recorded_at timestamp_ntz, sku_id bigint, requested_qty bigint"
        session_schema = (
            f"{key_schema}, first_recorded_at timestamp_ntz, last_recorded_at timestamp_ntz, "
            "n_orders bigint, n_skus bigint, requested_qty bigint"
        )
        self.orders = AppendTable(
            spark, f"{folder}/slots", order_schema, part=slot_partitioning
        )
        self.sessions = UpsertTable(
            spark,
            f"{folder}/live_sessions",
            session_schema,
            [*self._ROUTE, "slot"],
            part=slot_partitioning,
        )

    def transform(self, sales_orders: DataFrame) -> DataFrame:
        orders = sales_orders.filter(
            F.col("store_id").isNotNull() & (F.col("requested_qty") > 0)
        )
        columns = ["order_id", *self._ROUTE, "sku_id", "recorded_at", "requested_qty"]
        return deduplicate_stream(orders.select(*columns), ["order_id"])

    def _slot(self, timestamp_col: str) -> Column:
        return time_slot(F.col(timestamp_col), int(self.gap.total_seconds()))

    def _parts_around(self, df: DataFrame, end_col: str) -> set[int]:
        """Return the partitions covering each row's slot through its ``end_col`` slot, plus one slot on either side."""
        slot_range = F.sequence(F.col("slot") - 1, self._slot(end_col) + 1)
        return self.orders.parts_of(df.select(F.explode(slot_range).alias("slot")))

    def _first_slot(self, keys: list[str], start_col: str, end_col: str) -> Column:
        """Sessionize the ``start_col`` to ``end_col`` intervals by key and return the first slot of each row's session."""
        window = Window.partitionBy(*keys).orderBy(start_col)
        is_same_session = F.col(start_col) <= F.lag(end_col).over(window) + F.lit(
            self.gap
        )
        return F.max(
            F.when(is_same_session, None).otherwise(self._slot(start_col))
        ).over(cumulative_frame(window))

    def _pieces(self, history: DataFrame, batch_no: int) -> DataFrame:
        """Return partial sessions with an order from this batch or at a block boundary. Only the latter keep ``skus``."""
        slots_per_block = math.gcd(self._SLOTS_PER_PART, self._MAX_SLOTS_PER_BLOCK)
        keys = ["block", *self._ROUTE]
        derived_columns = {
            "block": F.expr(partition_by_id_range("slot", slots_per_block)),
            "is_new": F.col(BATCH_NO) == batch_no,
        }
        is_at_boundary = (F.col("slot") % slots_per_block == 0) | (
            self._slot("last_recorded_at") % slots_per_block == slots_per_block - 1
        )
        return (
            repartition_by_size(
                history.withColumns(derived_columns).drop("slot", BATCH_NO),
                keys,
                in_order=True,
            )
            .withColumn("slot", self._first_slot(keys, "recorded_at", "recorded_at"))
            .groupBy(*keys, "slot")
            .agg(
                F.min("recorded_at").alias("first_recorded_at"),
                F.max("recorded_at").alias("last_recorded_at"),
                F.count("*").alias("n_orders"),
                F.collect_set("sku_id").alias("skus"),
                F.sum("requested_qty").alias("requested_qty"),
                F.max("is_new").alias("is_new"),
            )
            .withColumns(
                {"at_edge": is_at_boundary, "n_skus": F.size("skus").cast("bigint")}
            )
            .withColumn("skus", F.when(F.col("at_edge"), F.col("skus")))
            .filter(F.col("at_edge") | F.col("is_new"))
            .drop("block")
        )

    def _join_up(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions across block boundaries and return the sessions that contain a new order."""
        is_first_sku = null_to_zero("sku_no") == 0
        return (
            partial_sessions.withColumn(
                "slot",
                self._first_slot(self._ROUTE, "first_recorded_at", "last_recorded_at"),
            )
            .select("*", F.posexplode_outer("skus").alias("sku_no", "sku_id"))
            .groupBy(*self._ROUTE, "slot")
            .agg(
                F.min("first_recorded_at").alias("first_recorded_at"),
                F.max("last_recorded_at").alias("last_recorded_at"),
                F.sum(F.when(is_first_sku, F.col("n_orders"))).alias("n_orders"),
                F.count_distinct("sku_id").alias("n_skus"),
                F.sum(F.when(is_first_sku, F.col("requested_qty"))).alias(
                    "requested_qty"
                ),
                F.max("is_new").alias("is_new"),
            )
            .filter("is_new")
            .drop("is_new")
        )

    def _touched_sessions(self, batch_no: int) -> DataFrame:
        """Return the sessions that contain an order from this batch.

        Reads only the partitions around the batch's slots, widening the scan while a session borders an unread one.
        """
        batch_df = self.orders.read_batch(batch_no)
        routes = write_table(
            batch_df.select(*self._ROUTE).distinct(), f"{self.folder}/touched_routes"
        )
        n_routes = routes.count()
        partial_sessions = []
        scanned_partitions = set()
        pending_partitions = self._parts_around(batch_df, "recorded_at")
        while True:
            history = prefilter_by_keys(
                self.orders.read_numbered(parts=pending_partitions).dropna(
                    subset=self._ROUTE
                ),
                routes,
                n_routes,
            )
            partial_sessions.append(
                write_table(
                    self._pieces(history, batch_no),
                    f"{self.folder}/pieces/{len(partial_sessions)}",
                )
            )
            merged_sessions = write_table(
                self._join_up(union_by_name(partial_sessions).filter("at_edge")),
                f"{self.folder}/joined_pieces",
            )
            scanned_partitions |= pending_partitions
            if not (
                pending_partitions := self._parts_around(
                    merged_sessions, "last_recorded_at"
                )
                - scanned_partitions
            ):
                interior_sessions = (
                    union_by_name(partial_sessions)
                    .filter(~F.col("at_edge"))
                    .select(*merged_sessions.columns)
                )
                return union_by_name(
                    [interior_sessions, merged_sessions.repartitionByRange("slot")]
                )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        self.orders.append(
            batch_df.drop("order_id").withColumn("slot", self._slot("recorded_at")),
            batch_no,
        )
        sessions = self._touched_sessions(batch_no)
        first_slot = F.col("slot")
        last_slot = self._slot("last_recorded_at")
        later_slots = F.explode(
            F.when(last_slot > first_slot, F.sequence(first_slot + 1, last_slot))
        )
        tombstones = sessions.select(
            *self._ROUTE, later_slots.alias("slot"), F.lit(True).alias(IS_DELETED)
        )
        self.sessions.upsert(
            union_by_name([sessions, tombstones]), batch_no, in_ranges=True
        )

    def read(self) -> DataFrame:
        """Return closed sessions: those that ended more than ``gap`` before the latest order seen."""
        max_recorded_at = self.orders.read().agg(F.max("recorded_at")).scalar()
        is_closed = F.col("last_recorded_at") + F.lit(self.gap) < max_recorded_at
        return self.sessions.read().filter(is_closed).drop("slot")

    def finish(self) -> DataFrame:
        """Treat open sessions as closed and write all sessions to the ``sessions`` table."""
        return write_table(self.sessions.read().drop("slot"), f"{self.folder}/sessions")
