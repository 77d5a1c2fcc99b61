"""Incrementally restate a stored allocation for late-arriving orders."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.frames import rows_checksum, union_by_name
from stockledger.operators.allocation import allocate_orders
from stockledger.operators.ledger import ORDER_COLUMNS, Ledger, is_demand_order
from stockledger.schemas import POSITION_KEYS
from stockledger.sources.batches import IS_DELETED, UpsertTable, partition_by_id_range
from stockledger.sources.parquet import read_table, write_table
from stockledger.sources.scratch import materialize

# An order is late if it was recorded more than this many days after its order date.
GRACE_DAYS = 2

_ALLOCATION_SCHEMA = (
    "order_id bigint, sku_id bigint, warehouse_id bigint, order_date date, "
    "requested_qty bigint, available_qty bigint, fulfilled_qty bigint, fulfilled_before bigint"
)


class StoredAllocation:
    """Stores a first-come, first-served allocation, plus each order's baseline quantity with late orders excluded.

    Each batch stores a checksum of every position's orders and supply. A correction reallocates only the positions
    whose checksum has changed, whether due to late orders, on-time orders or any other change.
    """

    def __init__(
        self, spark: SparkSession, folder: str, grace_days: int = GRACE_DAYS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.grace_days = grace_days
        id_partition = partition_by_id_range("order_id")
        self.orders = UpsertTable(
            spark,
            f"{folder}/allocation",
            _ALLOCATION_SCHEMA,
            ["order_id"],
            part=id_partition,
        )

    def _is_late(self) -> Column:
        return (
            F.datediff(F.col("recorded_at").cast("date"), "order_date")
            > self.grace_days
        ).eqNullSafe(True)

    def _digests_path(self, batch_no: int) -> str:
        """Alternate between two paths, so the last committed batch's checksums survive a failure in the next batch."""
        return f"{self.folder}/digests.{batch_no % 2}"

    def _store_digests(self, ledger: Ledger, batch_no: int) -> DataFrame:
        orders = ledger.sales_orders.filter(is_demand_order(ledger.period))
        movements = union_by_name(
            [
                orders.select(*ORDER_COLUMNS, self._is_late().alias("is_late")),
                ledger.lots(),
            ]
        )
        checksums = movements.groupBy(*POSITION_KEYS).agg(
            rows_checksum(*movements.columns).alias("digest")
        )
        return write_table(checksums, self._digests_path(batch_no))

    def start(self, ledger: Ledger) -> None:
        """Write the initial allocation using only on-time orders, unless one already exists."""
        if self.orders.next_batch_no() == 0:
            on_time_ledger = replace(
                ledger, sales_orders=ledger.sales_orders.filter(~self._is_late())
            )
            self._store_digests(on_time_ledger, 0)
            self.orders.upsert(
                allocate_orders(on_time_ledger).withColumn(
                    "fulfilled_before", F.col("fulfilled_qty")
                ),
                0,
            )

    def correct(self, ledger: Ledger) -> None:
        """Reconcile the stored allocation with the full ledger by upserting the orders whose allocation changed."""
        batch_no = self.orders.next_batch_no()
        checksums = self._store_digests(ledger, batch_no)
        previous_checksums = read_table(
            self.spark, checksums.schema, self._digests_path(batch_no - 1)
        )
        checksum_counts = (
            union_by_name([checksums, previous_checksums])
            .groupBy(*checksums.columns)
            .count()
        )
        affected_positions = materialize(
            checksum_counts.filter(F.col("count") == 1)
            .select(*POSITION_KEYS)
            .distinct()
        )

        def filter_affected(df: DataFrame) -> DataFrame:
            return df.join(affected_positions, POSITION_KEYS, "left_semi").select(
                *df.columns
            )

        sales = materialize(
            filter_affected(ledger.sales_orders.select(*ORDER_COLUMNS, "recorded_at"))
        )
        affected_ledger = Ledger(
            filter_affected(ledger.opening_stock),
            filter_affected(ledger.purchase_orders),
            sales,
            ledger.period,
        )
        on_time_allocation = allocate_orders(
            replace(affected_ledger, sales_orders=sales.filter(~self._is_late()))
        )
        baseline = on_time_allocation.select(
            "order_id", F.col("fulfilled_qty").alias("fulfilled_before")
        )
        stored = filter_affected(self.orders.read())
        old, new = (
            df.select("order_id", F.struct(*stored.columns[1:]).alias(name))
            for name, df in (
                ("old", stored),
                (
                    "new",
                    allocate_orders(affected_ledger).join(baseline, "order_id", "left"),
                ),
            )
        )
        changed = old.join(new, "order_id", "full").filter(
            ~F.col("old").eqNullSafe(F.col("new"))
        )
        self.orders.upsert(
            changed.select(
                "order_id", "new.*", F.col("new").isNull().alias(IS_DELETED)
            ),
            batch_no,
        )

    def read(self) -> DataFrame:
        """Read the stored allocation."""
        return self.orders.read().drop("fulfilled_before")

    def changed_outcomes(self) -> DataFrame:
        """Return the late orders and any orders whose fulfilled quantity changed because of them."""
        before = F.col("fulfilled_before")
        after = F.col("fulfilled_qty")
        changed = self.orders.read().filter(~after.eqNullSafe(before))
        outcome_columns = [
            before.isNull().alias("is_late"),
            before,
            after.alias("fulfilled_after"),
        ]
        return changed.select(
            "order_id", *POSITION_KEYS, "order_date", *outcome_columns
        )


def restate_late_orders(
    ledger: Ledger, folder: str, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Write the allocation of on-time orders, restate it to include late orders, and return the changes.

    A rerun on the same folder applies new data incrementally and returns the same result as a fresh run on that ledger.
    """
    allocation = StoredAllocation(ledger.sales_orders.sparkSession, folder, grace_days)
    allocation.start(ledger)
    allocation.correct(ledger)
    return allocation.changed_outcomes()
