"""Change data capture (CDC) for purchase orders. Each change is a full row image or a delete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.frames import union_by_name
from stockledger.functions.dates import time_slot
from stockledger.operators.running import (
    RunningAggregate,
    accumulate,
    id_block,
    latest_before,
    total_before,
)
from stockledger.schemas import COLUMNS
from stockledger.sources.scratch import materialize

PO_COLUMNS = list(COLUMNS["purchase_orders"])
PO_FIELDS = PO_COLUMNS[1:]

# Sort key for an order's states, from oldest to newest. Both columns are null for the initial state.
PO_VERSION_COLUMNS = ["changed_at", "change_id"]

_STARTING, _CHANGED, _ENDED = range(3)


def initial_states(purchase_orders: DataFrame) -> DataFrame:
    """Return the deduplicated stored orders as initial states that sort before any change."""
    null_version_cols = {
        name: F.lit(None).cast(COLUMNS["po_changes"][name])
        for name in PO_VERSION_COLUMNS
    }
    return (
        purchase_orders.select(*PO_COLUMNS)
        .distinct()
        .withColumns({**null_version_cols, "is_deleted": F.lit(False)})
    )


def changed_states(po_changes: DataFrame) -> DataFrame:
    """Return the order state after each change, with ``PO_FIELDS`` set to null for deletes."""
    is_deleted = F.col("change_type") == "delete"
    fields = (F.when(~is_deleted, F.col(name)).alias(name) for name in PO_FIELDS)
    return po_changes.select(
        "po_id", *fields, *PO_VERSION_COLUMNS, is_deleted.alias("is_deleted")
    )


def _with_previous_state(
    events: DataFrame, sizing_df: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Add a ``previous`` struct holding the order's preceding event, plus any extra running aggregates."""
    order_by = ["phase", *PO_VERSION_COLUMNS]
    hour_bucket = F.struct("phase", time_slot(F.col("changed_at"), 3600).alias("hour"))
    timestamp_bucket = F.struct("changed_at", id_block("change_id").alias("block"))
    previous = latest_before(F.struct(*order_by, "state"))
    return accumulate(
        events,
        ["po_id"],
        order_by,
        [hour_bucket, timestamp_bucket],
        sizing_df,
        previous=previous,
        **aggregates,
    )


def po_version_history(purchase_orders: DataFrame, po_changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each order, with a validity interval per version. No-op changes are ignored.

    Each event closes the order's previous version, and a sentinel event with a null timestamp emits the current one.
    Unchanged orders have a single version and bypass the window functions.
    """
    state = F.when(~F.col("is_deleted"), F.struct(*PO_FIELDS)).alias("state")
    changed_ids = po_changes.select("po_id").distinct()
    initial = initial_states(purchase_orders).select(
        "po_id", F.lit(_STARTING).alias("phase"), *PO_VERSION_COLUMNS, state
    )
    changes = (
        changed_states(po_changes)
        .distinct()
        .select("po_id", F.lit(_CHANGED).alias("phase"), *PO_VERSION_COLUMNS, state)
    )
    events = _with_previous_state(
        initial.join(changed_ids, "po_id", "left_semi").unionByName(changes), po_changes
    )
    effective_events = materialize(
        events.filter(~F.col("state").eqNullSafe(F.col("previous.state"))).drop(
            "previous"
        )
    )
    transitions = _with_previous_state(
        union_by_name(
            [effective_events, changed_ids.withColumn("phase", F.lit(_ENDED))]
        ),
        po_changes,
        version_no=total_before(F.col("state").isNotNull().cast("int")),
    )
    changed_versions = transitions.filter(F.col("previous.state").isNotNull()).select(
        "po_id",
        "version_no",
        F.col("previous.changed_at").alias("valid_from"),
        F.col("changed_at").alias("valid_to"),
        "previous.state",
    )
    unchanged = initial.join(changed_ids, "po_id", "left_anti").select(
        "po_id", F.lit(1).alias("version_no"), "state"
    )
    return union_by_name([changed_versions, unchanged]).select(
        "po_id",
        "version_no",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "state.*",
    )
