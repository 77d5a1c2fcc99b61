"""Post landed orders and count sheets, and incrementally extend the daily inventory past the closed period.

Closing writes the inventory table and one history row per position. Posting then uses that row, the last closed day
and the records dated after it. Only the ids of closed records are read, for deduplication.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.frames import create_small_table, union_by_name
from stockledger.operators.ledger import Ledger
from stockledger.operators.movements import purchase_activity, sales_activity
from stockledger.operators.series import total_by_day
from stockledger.operators.snapshots import inventory_snapshots, snapshot_days
from stockledger.period import Period
from stockledger.plans.order_files import SALES_ORDER_FILES, FileLayout, read_conformed
from stockledger.plans.staleness import output_stamps
from stockledger.schemas import (
    COLUMNS,
    EXPORTED_COLUMNS,
    LEDGER_TABLES,
    POSITION_KEYS,
    ddl,
)
from stockledger.session import run_concurrently
from stockledger.sources.batches import (
    AppendTable,
    UpsertTable,
    partition_by_id_range,
    months,
    partition_by_week,
)
from stockledger.sources.manifests import read_manifest, write_with_manifest
from stockledger.sources.parquet import Tables, read_table, write_table
from stockledger.sources.scratch import materialize

_log = logging.getLogger(__name__)

PURCHASE_ORDER_FILES = FileLayout(
    "purchase_orders",
    COLUMNS["purchase_orders"],
    ["po_id", *POSITION_KEYS, "order_date"],
)
COUNT_SHEETS = FileLayout(
    "count_sheets",
    {
        name: data_type
        for name, data_type in COLUMNS["count_observations"].items()
        if name != "recorded_at"
    },
    [*POSITION_KEYS, "count_date"],
    ignored=["is_counted", "remark"],
)


class _IngestSpec(NamedTuple):
    """Ingestion settings for one input table: file layout, record ``key``, effective ``dates`` and partitioning."""

    layout: FileLayout
    key: list[str]
    dates: Sequence[str]
    part: str


_INGEST_SPECS = {
    "sales_orders": _IngestSpec(
        SALES_ORDER_FILES,
        ["order_id"],
        ["order_date"],
        partition_by_id_range("order_id"),
    ),
    "purchase_orders": _IngestSpec(
        PURCHASE_ORDER_FILES,
        ["po_id"],
        ["order_date", "received_date"],
        partition_by_id_range("po_id"),
    ),
    "count_observations": _IngestSpec(
        COUNT_SHEETS,
        [*POSITION_KEYS, "count_date"],
        ["count_date"],
        partition_by_week("count_date"),
    ),
}
_SNAPSHOT_KEY = [*POSITION_KEYS, "snapshot_date"]


class ClosedBooksError(ValueError):
    """Raised when the input tables or period differ from those used to close the stored inventory."""


class InventoryBooks:
    """Maintains the inventory table and posted records in ``folder``, on top of input tables with a ``closed`` period.

    Each table is updated in atomic batches, so it can be read at any time. After an interrupted run, repost the files.
    """

    def __init__(self, tables: Tables, closed_period: Period, folder: str) -> None:
        self.spark = tables.spark
        self.tables = tables
        self.closed = closed_period
        self.folder = folder
        schema = ddl(EXPORTED_COLUMNS["inventory_snapshots"])
        month_partition = months("snapshot_date")
        self.snapshots = UpsertTable(
            self.spark,
            f"{folder}/inventory_snapshots",
            schema,
            _SNAPSHOT_KEY,
            part=month_partition,
        )
        self.posted = {
            name: AppendTable(
                self.spark,
                f"{folder}/posted_{name}",
                ddl(spec.layout.columns),
                spec.part,
            )
            for name, spec in _INGEST_SPECS.items()
        }

    def _is_open(self, name: str) -> Column:
        """Return a predicate for input rows with an effective date after the closed period."""
        conditions = (
            F.col(date_column) > self.closed.end
            for date_column in _INGEST_SPECS[name].dates
        )
        return reduce(or_, conditions)

    def _history(self) -> DataFrame:
        """Aggregate closed records into the state that later days need: positions, order sizes and units in transit."""
        purchases, sales = (
            self.tables[name].filter(~self._is_open(name).eqNullSafe(True))
            for name in ("purchase_orders", "sales_orders")
        )
        next_day = self.closed.following(1)
        return total_by_day(
            [
                purchase_activity(purchases, next_day, with_transit=True),
                sales_activity(sales, next_day),
            ]
        )

    def close(self) -> None:
        """Write the closed period's inventory table and history, unless already closed.

        Raises ``ClosedBooksError`` if the existing close used different input data or a different period.
        """
        path = f"{self.folder}/history"
        is_closed = self.snapshots.next_batch_no() > 0
        sources = {"history": [*LEDGER_TABLES, "count_observations"]}
        fingerprint = output_stamps(self.tables, sources, self.folder, self.closed)[
            "history"
        ]
        if not is_closed:
            write_with_manifest(
                self._history(), path, partial(write_table, path=path), fingerprint
            )
            products, counts = self.tables.read("products", "count_observations")
            daily_stock = snapshot_days(
                Ledger.of(self.tables, self.closed), products, counts
            )
            self.snapshots.upsert(inventory_snapshots(daily_stock), 0)
        elif read_manifest(self.spark, path).stamp != fingerprint:
            raise ClosedBooksError(
                f"{self.folder} was closed on other tables or another period; use a new folder"
            )

    def _post_records(self, name: str, conformed: DataFrame) -> DataFrame:
        """Append the first valid record for each new key, and return the rejected records."""
        spec = _INGEST_SPECS[name]
        posted = self.posted[name]
        is_closed = reduce(
            or_, (F.col(date_column) <= self.closed.end for date_column in spec.dates)
        )
        reject_reason = F.coalesce("reject_reason", F.when(is_closed, "closed_period"))
        records = materialize(conformed.withColumn("reject_reason", reject_reason))
        accepted = records.filter(F.col("reject_reason").isNull())
        sortable_record = F.struct(
            "file_path",
            "source",
            "byte_offset",
            F.struct(*spec.layout.columns).alias("row"),
        )
        deduplicated = accepted.groupBy(*spec.key).agg(
            F.min(sortable_record).alias("first")
        )
        # Semi-join existing keys to the incoming ones first, so a small batch does not shuffle the stored tables.
        existing_keys = union_by_name(
            df.select(*spec.key)
            for df in (self.tables[name], posted.read(near=accepted))
        )
        duplicate_keys = existing_keys.join(
            accepted.select(*spec.key), spec.key, "left_semi"
        )
        posted.append(
            deduplicated.join(duplicate_keys, spec.key, "left_anti").select(
                "first.row.*"
            ),
            posted.next_batch_no(),
        )
        rejected = records.filter(F.col("reject_reason").isNotNull())
        return rejected.select(
            "file_path", "source", "byte_offset", "raw_text", "reject_reason"
        )

    def post(self, landing_dir: str) -> DataFrame:
        """Post the landed sales orders, purchase orders and count sheets, and return this run's ``quarantine`` table.

        A record is rejected if it is malformed or would change the closed period. For duplicate keys, input table rows
        take precedence, then previously posted rows, then the first record by file and line.
        """
        conformed = read_conformed(
            self.spark, landing_dir, *(spec.layout for spec in _INGEST_SPECS.values())
        )
        rejected = run_concurrently(
            self.spark,
            [
                partial(self._post_records, *args)
                for args in zip(_INGEST_SPECS, conformed)
            ],
        )
        return write_table(union_by_name(rejected), f"{self.folder}/quarantine")

    def days(self, period: Period) -> DataFrame:
        """Read the inventory snapshots for ``period``, scanning only the relevant month partitions."""
        date_range = create_small_table(
            self.spark, [(period.start, period.end)], "first date, last date"
        )
        return self.snapshots.read(
            matching=date_range.select(
                F.explode(F.sequence("first", "last")).alias("snapshot_date")
            )
        )

    def carry_forward(self, n_days: int) -> DataFrame:
        """Update the inventory snapshots for the ``n_days`` after the closed period, and return the stored result."""
        period = self.closed.following(n_days)
        ledger = Ledger.of(self.tables, self.closed)
        closing = self.days(self.closed.last(1)).select(
            *POSITION_KEYS, F.col("theoretical_stock").alias("opening_qty")
        )
        open_records = {
            name: union_by_name(
                [self.tables[name].filter(self._is_open(name)), posted.read()]
            )
            for name, posted in self.posted.items()
        }
        counts = open_records.pop("count_observations")
        opening = union_by_name(
            [closing, ledger.opening_stock.join(closing, POSITION_KEYS, "left_anti")]
        )
        history = read_table(
            self.spark, self._history().schema, f"{self.folder}/history"
        )
        open_ledger = replace(
            ledger, opening_stock=opening, period=period, **open_records
        )
        new_snapshots = inventory_snapshots(
            snapshot_days(
                open_ledger, self.tables["products"], counts, history=[history]
            )
        )
        self.snapshots.upsert(
            new_snapshots.subtract(self.days(period)), self.snapshots.next_batch_no()
        )
        _log.info("the inventory in %s now runs to %s", self.folder, period.end)
        return self.days(period)


def post_landed_files(
    tables: Tables, landing_dir: str, closed_period: Period, n_days: int, folder: str
) -> DataFrame:
    """Close the period if needed, post the landed files, and return the inventory for the following ``n_days``."""
    books = InventoryBooks(tables, closed_period, folder)
    books.close()
    books.post(landing_dir)
    return books.carry_forward(n_days)
