"""Streaming jobs for stock monitoring: live balances and physical count discrepancy alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.frames import union_by_name, prefilter_by_keys
from stockledger.functions.numbers import non_negative
from stockledger.operators.ledger import is_demand_order, is_receipt
from stockledger.operators.series import closing_value, deal_positions, total_by_day
from stockledger.operators.stock import with_stock
from stockledger.period import Period
from stockledger.schemas import POSITION_KEYS
from stockledger.sources.batches import (
    BATCH_NO,
    SKUS_PER_PARTITION,
    AppendTable,
    UpsertTable,
    partition_by_id_range,
    partition_by_week,
)
from stockledger.sources.parquet import write_table
from stockledger.sources.scratch import make_scratch_folder
from stockledger.streaming.job import StreamJob
from stockledger.tasks import repartition_by_size

# Typical counting noise is 1% of book stock plus one unit; the alert tolerance is three times that.
NOISE_PCT = 1
NOISE_UNITS = 1
NOISE_MULTIPLE = 3


class StockBalance(StreamJob):
    """Maintains the stock balance of every position with movements in the purchase or sales order stream.

    A backdated row affects all later balances, so each batch stores its totals per position and day, then recomputes
    the ledger for the affected positions. Each batch is deduplicated against the stored movements in its own ID
    ranges, so no streaming state is needed.
    """

    _IDS = ["po_id", "order_id"]

    def __init__(
        self, spark: SparkSession, folder: str, opening_stock: DataFrame, period: Period
    ) -> None:
        super().__init__(spark, folder)
        self.opening_stock = opening_stock
        self.period = period
        balance_schema = (
            "sku_id bigint, warehouse_id bigint, stock_qty bigint, "
            "received_qty bigint, fulfilled_qty bigint, lost_qty bigint, last_event_date date"
        )
        totals_schema = "sku_id bigint, warehouse_id bigint, day date, received_qty bigint, requested_qty bigint"
        sku_partitioning = partition_by_id_range("sku_id", SKUS_PER_PARTITION)
        id_partitioning = partition_by_id_range("coalesce(po_id, order_id, 0)")
        self.movements = AppendTable(
            spark,
            f"{folder}/movements",
            f"po_id bigint, order_id bigint, {totals_schema}",
            id_partitioning,
        )
        self.days = AppendTable(
            spark, f"{folder}/daily_totals", totals_schema, sku_partitioning
        )
        self.balances = UpsertTable(
            spark,
            f"{folder}/stock_balance",
            balance_schema,
            POSITION_KEYS,
            part=sku_partitioning,
        )

    def transform(
        self, purchase_orders: DataFrame, sales_orders: DataFrame
    ) -> DataFrame:
        receipts = purchase_orders.filter(is_receipt(self.period)).select(
            "po_id", *POSITION_KEYS, F.col("received_date").alias("day"), "received_qty"
        )
        orders = sales_orders.filter(is_demand_order(self.period)).select(
            "order_id",
            *POSITION_KEYS,
            F.col("order_date").alias("day"),
            "requested_qty",
        )
        return union_by_name([receipts, orders])

    def _drop_resends(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        """Deduplicate the batch by ID and drop IDs seen in earlier batches."""
        known_ids = self.movements.read(before=batch_no, near=batch_df).select(
            *self._IDS, F.lit(True).alias("is_known")
        )
        first_values = (
            F.first(name).alias(name)
            for name in batch_df.columns
            if name not in self._IDS
        )
        return (
            repartition_by_size(union_by_name([known_ids, batch_df]), self._IDS)
            .groupBy(*self._IDS)
            .agg(*first_values, F.max("is_known").alias("is_known"))
            .filter(F.col("is_known").isNull())
            .drop("is_known")
        )

    def _days_around(self, batch_no: int) -> DataFrame:
        """Return daily totals for the batch's positions, and possibly others. ``n_new`` marks days the batch updated."""
        batch_positions = (
            self.days.read_batch(batch_no).select(*POSITION_KEYS).distinct()
        )
        affected_positions = write_table(
            batch_positions, f"{self.folder}/touched_positions"
        )
        partitions = self.days.parts_of(affected_positions)
        is_new = F.col(BATCH_NO) == batch_no
        daily_totals = (
            self.days.read_numbered(parts=partitions)
            .withColumn("n_new", is_new.cast("int"))
            .drop(BATCH_NO)
        )
        opening_stock = (
            self.opening_stock.dropna(subset=POSITION_KEYS)
            .filter(self.days.part_number().isin(partitions))
            .select(
                *POSITION_KEYS,
                F.lit(self.period.start).alias("day"),
                non_negative("opening_qty").alias("opening_qty"),
            )
        )
        # A struct join key is null-safe, so positions with a null warehouse still match.
        position_key = F.struct(*POSITION_KEYS).alias("position")
        events = prefilter_by_keys(
            union_by_name([daily_totals, opening_stock]).select("*", position_key),
            affected_positions.select(position_key),
            affected_positions.count(),
        )
        return total_by_day(
            [deal_positions(events.drop("position"))], readings=["opening_qty"]
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        self.movements.append(self._drop_resends(batch_df, batch_no), batch_no)
        self.days.append(
            total_by_day([self.movements.read_batch(batch_no).drop(*self._IDS)]),
            batch_no,
        )
        balances = (
            with_stock(self._days_around(batch_no))
            .groupBy(*POSITION_KEYS)
            .agg(
                closing_value("theoretical_stock").alias("stock_qty"),
                *(
                    F.sum(name).alias(name)
                    for name in ("received_qty", "fulfilled_qty", "lost_qty", "n_new")
                ),
                F.max("day").alias("last_event_date"),
            )
        )
        self.balances.upsert(
            balances.filter(F.col("n_new") > 0).drop("n_new"), batch_no
        )

    def read(self) -> DataFrame:
        return self.balances.read()


class CountAlerts(StreamJob):
    """Appends an alert for each scheduled count with a discrepancy beyond expected shrinkage and counting noise.

    ``expected_counts`` is the output of ``expected_count``. It is written once, partitioned by week, so a batch reads
    only the weeks it needs. Resent counts are deduplicated against the stored alerts, so no streaming state is needed.
    """

    _KEY = [*POSITION_KEYS, "count_date"]

    def __init__(
        self, spark: SparkSession, folder: str, expected_counts: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        key_schema = "sku_id bigint, warehouse_id bigint, count_date date"
        week_partitioning = partition_by_week("count_date")
        stock_schema = "theoretical_stock bigint, expected_qty bigint"
        self.expected = AppendTable(
            spark,
            make_scratch_folder(spark),
            f"{key_schema}, {stock_schema}",
            part=week_partitioning,
        )
        self.expected.append(
            expected_counts.select(*self._KEY, "theoretical_stock", "expected_qty"), 0
        )
        alert_schema = (
            f"{key_schema}, counted_qty bigint, {stock_schema}, difference_qty bigint"
        )
        self.alerts = AppendTable(
            spark, f"{folder}/count_alerts", alert_schema, part=week_partitioning
        )

    def transform(self, count_observations: DataFrame) -> DataFrame:
        return count_observations.filter(F.col("counted_qty") >= 0).select(
            *self._KEY, "counted_qty"
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        tolerance_hundredths = NOISE_MULTIPLE * (
            NOISE_PCT * F.col("theoretical_stock") + 100 * NOISE_UNITS
        )
        alerts = (
            batch_df.distinct()
            .join(self.expected.read(near=batch_df), self._KEY)
            .withColumn("difference_qty", F.col("counted_qty") - F.col("expected_qty"))
            .filter(100 * F.abs("difference_qty") > tolerance_hundredths)
            .join(
                self.alerts.read(before=batch_no, near=batch_df), self._KEY, "left_anti"
            )
        )
        self.alerts.append(alerts, batch_no)

    def read(self) -> DataFrame:
        return self.alerts.read()
