"""Streaming jobs for the purchase order change feed: the order table and open purchase balances per position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.frames import union_by_name
from stockledger.plans.purchase_order_table import PurchaseOrderTable
from stockledger.schemas import POSITION_KEYS
from stockledger.sources.batches import (
    IS_DELETED,
    SKUS_PER_PARTITION,
    AppendTable,
    UpsertTable,
    partition_by_id_range,
)
from stockledger.streaming.job import StreamJob


class PurchaseOrderMerge(StreamJob):
    """Merges changes into the purchase order table. Table batch 0 is the initial load, so batches are offset by one."""

    def __init__(
        self, spark: SparkSession, folder: str, purchase_orders: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.orders = PurchaseOrderTable(spark, f"{folder}/purchase_orders")
        self.orders.start(purchase_orders)

    def transform(self, po_changes: DataFrame) -> DataFrame:
        return po_changes

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        self.orders.merge(batch_df, batch_no + 1)

    def read(self) -> DataFrame:
        return self.orders.read()


def _build_postings(orders: DataFrame, sign: int) -> DataFrame:
    is_open = (F.col("ordered_qty") > 0) & F.col("received_date").isNull()
    return (
        orders.filter(is_open)
        .dropna(subset=POSITION_KEYS)
        .withColumns({"n_open": F.lit(sign), "open_qty": sign * F.col("ordered_qty")})
    )


def _aggregate_postings(postings: DataFrame) -> DataFrame:
    return postings.groupBy(*POSITION_KEYS, "promised_date").agg(
        F.sum("n_open").alias("n_open"), F.sum("open_qty").alias("open_qty")
    )


class OpenPurchaseBalance(PurchaseOrderMerge):
    """Merges purchase order changes and maintains each position's open purchase balance.

    A change reverses the order's previous posting and posts its new state. Postings are stored per promised date, so
    the next promised date can still be derived after the earliest one is reversed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, purchase_orders: DataFrame
    ) -> None:
        super().__init__(spark, folder, purchase_orders)
        totals_schema = (
            "sku_id bigint, warehouse_id bigint, n_open bigint, open_qty bigint"
        )
        sku_partitioning = partition_by_id_range("sku_id", SKUS_PER_PARTITION)
        balance_schema = f"{totals_schema}, next_promised_date date"
        self.postings = AppendTable(
            spark,
            f"{folder}/postings",
            f"{totals_schema}, promised_date date",
            sku_partitioning,
            key=POSITION_KEYS,
        )
        self.balances = UpsertTable(
            spark,
            f"{folder}/open_balance",
            balance_schema,
            POSITION_KEYS,
            part=sku_partitioning,
        )
        if self.balances.next_batch_no() == 0:
            self._post(_build_postings(self.orders.read(before=1), +1), 0)

    def _post(self, postings: DataFrame, table_batch_no: int) -> None:
        self.postings.append(_aggregate_postings(postings), table_batch_no)
        affected_positions = self.postings.read_batch(table_batch_no).select(
            *POSITION_KEYS
        )
        balances = (
            _aggregate_postings(self.postings.read_matching(affected_positions))
            .groupBy(*POSITION_KEYS)
            .agg(
                F.sum("n_open").alias("n_open"),
                F.sum("open_qty").alias("open_qty"),
                F.min(F.when(F.col("n_open") > 0, F.col("promised_date"))).alias(
                    "next_promised_date"
                ),
                (F.sum("n_open") == 0).alias(IS_DELETED),
            )
        )
        self.balances.upsert(balances, table_batch_no)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        super().write_batch(batch_df, batch_no)
        changed_ids = batch_df.select("po_id")
        old_orders, new_orders = (
            self.orders.read(before=batch_no + offset, matching=changed_ids)
            for offset in (1, 2)
        )
        self._post(
            union_by_name(
                [_build_postings(old_orders, -1), _build_postings(new_orders, +1)]
            ),
            batch_no + 1,
        )

    def read(self) -> DataFrame:
        return self.balances.read()
