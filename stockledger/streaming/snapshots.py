"""Incremental restatement of daily inventory snapshots as purchase orders are corrected, added and cancelled."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.frames import latest_per_key, create_small_table, union_by_name
from stockledger.operators.ledger import Ledger
from stockledger.operators.movements import sales_activity
from stockledger.operators.series import total_by_day
from stockledger.operators.snapshots import inventory_snapshots, snapshot_days
from stockledger.period import Period
from stockledger.schemas import COLUMNS, EXPORTED_COLUMNS, POSITION_KEYS, ddl
from stockledger.session import run_concurrently
from stockledger.sources.batches import (
    BATCH_NO,
    IS_DELETED,
    SKUS_PER_PARTITION,
    AppendTable,
    UpsertTable,
    partition_by_id_range,
)
from stockledger.sources.parquet import write_table
from stockledger.streaming.purchasing import PurchaseOrderMerge

_COLUMNS = EXPORTED_COLUMNS["inventory_snapshots"]
_STATIC_COLUMNS = ["safety_stock", "reorder_point", "avg_daily_demand", "curve"]
_DAILY_COLUMNS = ["theoretical_stock", "in_transit_qty", "physical_stock"]
_RECORD_SCHEMA = ddl(
    {name: _COLUMNS[name] for name in (*POSITION_KEYS, *_STATIC_COLUMNS)}
    | dict.fromkeys(_DAILY_COLUMNS, "array<bigint>")
)
_SKU_PARTITIONING = partition_by_id_range("sku_id", SKUS_PER_PARTITION)


def _pack_position_records(
    batches: Iterable[pa.RecordBatch], n_days: int
) -> Iterator[pa.RecordBatch]:
    """Pack every ``n_days`` rows into one record. Each group must hold a single position, sorted by ``day_no``."""
    remainder = []
    for batch in filter(len, batches):
        [rows] = (
            pa.Table.from_batches([*remainder, batch]).combine_chunks().to_batches()
        )
        if not np.array_equal(rows["day_no"], np.arange(len(rows)) % n_days):
            raise ValueError("snapshots must come in order of position and date")
        offsets = np.arange(0, len(rows) + 1, n_days, dtype=np.int32)
        remainder = [rows.slice(offsets[-1])] if len(rows) % n_days else []
        static_columns = {
            name: rows[name].take(offsets[:-1])
            for name in (*POSITION_KEYS, *_STATIC_COLUMNS)
        }
        yield pa.record_batch(
            static_columns
            | {
                name: pa.ListArray.from_arrays(offsets, rows[name])
                for name in _DAILY_COLUMNS
            }
        )
    if remainder:
        raise ValueError("snapshots must cover the whole period")


class SnapshotTable:
    """Daily inventory snapshots for a period. Each batch replaces or deletes entire positions.

    Each position is stored as one record with an array per daily measure. Versions are therefore merged and compared
    per position, and the arrays are only exploded into daily rows after the last shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str, period: Period) -> None:
        self.period = period
        self.records = UpsertTable(
            spark, folder, _RECORD_SCHEMA, POSITION_KEYS, part=_SKU_PARTITIONING
        )

    def _each_day(
        self, records: DataFrame, series: dict[str, Column], *passthrough_columns: str
    ) -> DataFrame:
        """Explode the series arrays into one row per position and day. A missing series yields nulls."""
        daily_values = F.arrays_zip(
            *(
                F.coalesce(values, F.array()).alias(name)
                for name, values in series.items()
            )
        )
        exploded = records.select(
            *POSITION_KEYS,
            *passthrough_columns,
            F.posexplode(daily_values).alias("day_no", "values"),
        )
        snapshot_date = F.date_add(F.lit(self.period.start), F.col("day_no")).alias(
            "snapshot_date"
        )
        return exploded.select(
            *POSITION_KEYS, *passthrough_columns, snapshot_date, "values.*"
        )

    def replace(
        self,
        snapshots: DataFrame,
        batch_no: int,
        deleted_positions: DataFrame | None = None,
    ) -> None:
        """Store the ``inventory_snapshots`` of some positions and remove others, unless this batch has been applied."""
        day_no = F.datediff("snapshot_date", F.lit(self.period.start)).alias("day_no")
        pack_records = partial(
            _pack_position_records,
            n_days=(self.period.end - self.period.start).days + 1,
        )
        records = snapshots.select(
            *POSITION_KEYS, *_STATIC_COLUMNS, *_DAILY_COLUMNS, day_no
        ).mapInArrow(pack_records, _RECORD_SCHEMA)
        if deleted_positions is not None:
            records = union_by_name(
                [
                    records,
                    deleted_positions.repartitionByRange(*POSITION_KEYS).withColumn(
                        IS_DELETED, F.lit(True)
                    ),
                ]
            )
        self.records.upsert(records, batch_no, in_ranges=True)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current daily rows, or their state ``before`` a batch, optionally filtered to ``matching`` positions."""
        daily_df = self._each_day(
            self.records.read(before, matching),
            {name: F.col(name) for name in _DAILY_COLUMNS},
            *_STATIC_COLUMNS,
        )
        return daily_df.withColumn(
            "is_counted", F.col("physical_stock").isNotNull()
        ).select(*_COLUMNS)

    def changed_days(self, **measures: str) -> DataFrame:
        """Return the days where a measure differs from batch 0, with ``NAME_before`` and ``NAME_after`` columns."""
        values = F.struct(*measures.values())
        baseline = self.records.read(before=1).select(
            *POSITION_KEYS, values.alias("before")
        )
        updates = self.records.read_numbered().filter(F.col(BATCH_NO) > 0)
        latest = latest_per_key(
            updates.select(*POSITION_KEYS, BATCH_NO, values.alias("after")),
            POSITION_KEYS,
            [BATCH_NO],
        )
        series = {
            f"{name}_{side}": F.col(side)[column]
            for name, column in measures.items()
            for side in ("before", "after")
        }
        before, after = (
            F.struct(*(f"{name}_{side}" for name in measures))
            for side in ("before", "after")
        )
        return self._each_day(
            latest.join(baseline.hint("merge"), POSITION_KEYS, "left"), series
        ).filter(before != after)


class SnapshotRestatement(PurchaseOrderMerge):
    """Stores the ledger's ``inventory_snapshots``, and corrects them for each batch of purchase order changes.

    A change takes effect on its order's own dates. Only the positions that an order has left or entered are derived
    and written again. An order without a position or a date counts as cancelled.

    At the start, the job stores the ledger's other tables in order of position, the sales orders as daily totals, and
    a list of each position's purchase orders. A batch then reads the pages of its own positions, and none of the input
    tables but the products.
    """

    def __init__(
        self,
        folder: str,
        ledger: Ledger,
        products: DataFrame,
        count_observations: DataFrame,
    ) -> None:
        super().__init__(products.sparkSession, folder, ledger.purchase_orders)
        self.period = ledger.period
        self.products = products
        self.snapshots = SnapshotTable(
            self.spark, f"{folder}/inventory_snapshots", self.period
        )
        initial_data = {
            "opening_stock": ledger.opening_stock,
            "sales_orders": total_by_day(
                [sales_activity(ledger.sales_orders, self.period)]
            ),
            "count_observations": count_observations.drop("recorded_at"),
            "purchase_ids": ledger.purchase_orders.select(*POSITION_KEYS, "po_id"),
        }
        self.by_position = {
            name: AppendTable(
                self.spark,
                f"{folder}/by_position/{name}",
                df.schema.toDDL(),
                _SKU_PARTITIONING,
                key=POSITION_KEYS,
            )
            for name, df in initial_data.items()
        }
        uninitialized_tables = {
            name: table
            for name, table in self.by_position.items()
            if table.next_batch_no() == 0
        }
        run_concurrently(
            self.spark,
            [
                partial(table.append, initial_data[name], 0)
                for name, table in uninitialized_tables.items()
            ],
        )
        if self.snapshots.records.next_batch_no() == 0:
            sales = self.by_position["sales_orders"].read()
            initial_snapshots = self._derive(
                ledger.opening_stock, ledger.purchase_orders, sales, count_observations
            )
            self.snapshots.replace(initial_snapshots, 0)

    def _derive(
        self,
        opening_stock: DataFrame,
        purchases: DataFrame,
        sales: DataFrame,
        counts: DataFrame,
    ) -> DataFrame:
        ledger = Ledger(
            opening_stock,
            purchases,
            create_small_table(self.spark, [], ddl(COLUMNS["sales_orders"])),
            self.period,
        )
        # Like counts, sales totals have one row per day. Adding counted_qty lets them also shuffle directly by position.
        history = [sales.withColumn("counted_qty", F.lit(None).cast("bigint"))]
        return inventory_snapshots(
            snapshot_days(ledger, self.products, counts, history=history)
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        super().write_batch(batch_df, batch_no)
        order_versions = union_by_name(
            self.orders.read(
                before=batch_no + offset, matching=batch_df.select("po_id")
            )
            for offset in (1, 2)
        )
        affected_keys = write_table(
            order_versions.select(*POSITION_KEYS, "po_id").dropna().distinct(),
            f"{self.folder}/touched_positions",
        )
        self.by_position["purchase_ids"].append(affected_keys, batch_no + 1)
        positions = affected_keys.select(*POSITION_KEYS)
        read_tasks = [
            partial(table.read_matching, positions)
            for table in self.by_position.values()
        ]
        opening_stock, sales, counts, purchase_ids = run_concurrently(
            self.spark, read_tasks
        )
        candidate_orders = self.orders.read(
            batch_no + 2, matching=purchase_ids.select("po_id")
        )
        active_orders = candidate_orders.join(
            positions, POSITION_KEYS, "left_semi"
        ).dropna(subset="order_date")
        purchases = write_table(active_orders, f"{self.folder}/touched_purchases")
        positions_with_sales = sales.select(*POSITION_KEYS).distinct()
        deleted_positions = positions.subtract(
            union_by_name(
                df.select(*POSITION_KEYS) for df in (purchases, positions_with_sales)
            ).hint("merge")
        )
        self.snapshots.replace(
            self._derive(opening_stock, purchases, sales, counts),
            batch_no + 1,
            deleted_positions,
        )

    def read(self) -> DataFrame:
        """Return the days whose stock or in-transit quantity differs from the initial load, excluding reverted changes."""
        return self.snapshots.changed_days(
            stock="theoretical_stock", transit="in_transit_qty"
        )
