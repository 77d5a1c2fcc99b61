"""The purchase order table, maintained from its change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.frames import latest_per_key
from stockledger.operators.changes import (
    PO_COLUMNS,
    PO_VERSION_COLUMNS,
    changed_states,
    initial_states,
)
from stockledger.schemas import COLUMNS, ddl
from stockledger.sources.batches import UpsertTable, partition_by_id_range

_STATE_SCHEMA = ddl(
    {name: COLUMNS["po_changes"][name] for name in (*PO_COLUMNS, *PO_VERSION_COLUMNS)}
)


class PurchaseOrderTable:
    """Stores the latest state of each purchase order.

    Every row, including delete tombstones, keeps the version of the change that produced it. Merges are therefore
    idempotent and independent of batching and arrival order. Batch 0 is the initial load.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.states = UpsertTable(
            spark,
            folder,
            _STATE_SCHEMA,
            ["po_id"],
            PO_VERSION_COLUMNS,
            partition_by_id_range("po_id"),
        )

    def start(self, purchase_orders: DataFrame) -> None:
        """Write the initial load, unless the table is already initialized."""
        if self.states.next_batch_no() == 0:
            self.states.upsert(initial_states(purchase_orders), 0)

    def merge(self, po_changes: DataFrame, batch_no: int | None = None) -> None:
        """Merge a batch of changes. ``batch_no`` defaults to the next batch number."""
        latest_states = latest_per_key(
            changed_states(po_changes), ["po_id"], PO_VERSION_COLUMNS
        )
        self.states.upsert(
            latest_states, self.states.next_batch_no() if batch_no is None else batch_no
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the non-deleted orders, as of now or ``before`` a batch; ``matching`` filters them by ``po_id``."""
        return self.states.read(before, matching).select(*PO_COLUMNS)
