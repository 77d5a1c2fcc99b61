"""Orders bucketed and pre-sorted in allocation order, so that allocation needs no shuffle or sort.

Allocating raw orders counts rows per position, deduplicates and sorts by position on every run. When allocation runs
often, or for several periods, it is cheaper to precompute those three steps:

- ``stock_moves`` holds the deduplicated orders, receipts and opening stock, bucketed and sorted by *segment*. A
  segment is a whole position or, for a skewed position, one block of order ids within one day.
- ``segment_sizes`` holds each segment's row count and net quantity. The starting stock for each segment of a skewed
  position can be computed from this table alone.
- ``latest_reports`` holds each order's latest delivery report, bucketed and sorted by order id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.frames import union_by_name
from stockledger.functions.numbers import non_negative, null_to_zero
from stockledger.operators.ledger import ORDER_COLUMNS, is_demand_order
from stockledger.operators.orders import (
    REPORT_COLUMNS,
    RESOLVED_COLUMNS,
    is_served,
    latest_reports,
)
from stockledger.operators.running import (
    accumulate,
    balance_before,
    find_skewed_groups,
    preceding_frame,
    id_block,
    id_split_keys,
    cumulative_frame,
    segment_rows,
)
from stockledger.period import Period
from stockledger.schemas import LEDGER_TABLES, POSITION_KEYS
from stockledger.session import apply_defaults, run_concurrently, shuffle_partitions
from stockledger.sources import files
from stockledger.sources.catalog import Buckets, Schema
from stockledger.sources.manifests import IncompleteError
from stockledger.sources.parquet import Tables

CLUSTERED_SCHEMA = "clustered"

_SEGMENT_KEYS = [*POSITION_KEYS, "segment_date", "segment_block"]
# Opening stock has a null date and receipts a null order id, so both sort before the orders that can consume them.
_SERVING_ORDER = ["order_date", "order_id"]
# Without this setting, Spark re-sorts a bucket even if it is a single sorted file.
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


def _stock_movements(
    opening_stock: DataFrame, purchase_orders: DataFrame, sales_orders: DataFrame
) -> DataFrame:
    """Return stock movements for all dates, with a signed ``change_qty`` and segment keys. Includes every order."""
    orders = sales_orders.select(
        *ORDER_COLUMNS, "store_id", "promised_delivery_date"
    ).distinct()
    receipts = (
        purchase_orders.filter(
            F.col("received_date").isNotNull() & (F.col("received_qty") > 0)
        )
        .select(
            "po_id",
            *POSITION_KEYS,
            F.col("received_date").alias("order_date"),
            "received_qty",
        )
        .distinct()
        .groupBy(*POSITION_KEYS, "order_date")
        .agg(F.sum("received_qty").alias("change_qty"))
    )
    opening = opening_stock.select(
        *POSITION_KEYS, non_negative("opening_qty").alias("change_qty")
    )
    movements = union_by_name(
        [
            orders.withColumn("change_qty", -non_negative("requested_qty")),
            receipts,
            opening,
        ]
    )
    skewed = find_skewed_groups(
        sales_orders, POSITION_KEYS, F.lit(True).alias("is_split")
    )
    flagged = (
        movements.withColumn("is_split", F.lit(False))
        if skewed is None
        else movements.join(skewed, POSITION_KEYS, "left")
    )
    split_keys = {
        "segment_date": F.col("order_date"),
        "segment_block": id_block("order_id"),
    }
    return flagged.withColumns(
        {name: F.when(F.col("is_split"), expr) for name, expr in split_keys.items()}
    ).fillna(False)


class ClusteredOrders:
    """Maintains the three precomputed tables in a catalog schema and allocates orders from them."""

    def __init__(self, schema: Schema) -> None:
        apply_defaults(schema.spark, _SORTED_BUCKET_SCAN_CONF)
        self.schema = schema

    def refresh(self, tables: Tables, n_buckets: int | None = None) -> list[str]:
        """Rebuild tables whose inputs changed and return their names. Defaults to one bucket per shuffle partition."""
        spark, refreshed = tables.spark, []
        n_buckets = n_buckets or shuffle_partitions(spark)

        def fingerprint_inputs(names: Sequence[str]) -> str:
            versions = [files.version(spark, tables.path(name)) for name in names]
            return files.fingerprint(versions, n_buckets, segment_rows())

        def refresh_table(
            name: str,
            build: Callable[[], DataFrame],
            fingerprint: str,
            buckets: Buckets | None = None,
        ) -> None:
            if not self.schema.reuse(name, fingerprint, buckets=buckets):
                self.schema.replace_table(
                    build(), name, stamp=fingerprint, buckets=buckets
                )
                refreshed.append(name)

        def compute_segment_sizes() -> DataFrame:
            segments = self.schema.table("stock_moves").groupBy(
                *_SEGMENT_KEYS, "is_split"
            )
            return segments.agg(
                F.count("*").alias("n_rows"), F.sum("change_qty").alias("change_qty")
            )

        def refresh_movements() -> None:
            fingerprint = fingerprint_inputs(LEDGER_TABLES)
            segment_buckets = Buckets(n_buckets, _SEGMENT_KEYS, _SERVING_ORDER)
            refresh_table(
                "stock_moves",
                lambda: _stock_movements(*tables.read(*LEDGER_TABLES)),
                fingerprint,
                segment_buckets,
            )
            refresh_table("segment_sizes", compute_segment_sizes, fingerprint)

        def refresh_reports() -> None:
            build_reports = partial(
                latest_reports, tables["delivery_events"], *REPORT_COLUMNS
            )
            refresh_table(
                "latest_reports",
                build_reports,
                fingerprint_inputs(["delivery_events"]),
                Buckets(n_buckets, ["order_id"]),
            )

        run_concurrently(spark, [refresh_movements, refresh_reports])
        return sorted(refreshed)

    def _segment_starts(self, period: Period) -> DataFrame:
        """Return the ``start_qty`` for each segment of the skewed positions."""
        versions = [
            self.schema.current(name) for name in ("stock_moves", "segment_sizes")
        ]
        if not all(versions) or versions[0].stamp != versions[1].stamp:
            raise IncompleteError(
                f"the tables of {self.schema.name} are not all stored; refresh them first"
            )
        is_in_scope = F.col("segment_date").isNull() | period.contains("segment_date")
        return accumulate(
            self.schema.table("segment_sizes").filter(F.col("is_split") & is_in_scope),
            POSITION_KEYS,
            order=["segment_date", "segment_block"],
            cuts=[F.col("segment_date"), *id_split_keys("segment_block")],
            start_qty=balance_before(F.col("change_qty")),
        ).select(*_SEGMENT_KEYS, "start_qty")

    def _served(self, period: Period) -> DataFrame:
        """Return every order with its available and fulfilled quantities; the latter is 0 for non-demand orders."""
        segment_starts = self._segment_starts(period)
        segment_window = Window.partitionBy(*_SEGMENT_KEYS).orderBy(*_SERVING_ORDER)
        is_opening = F.col("order_date").isNull() & F.col("order_id").isNull()
        change_qty = F.when(
            is_opening | period.contains("order_date"), F.col("change_qty")
        )
        # Available stock is the running sum plus the greater of the starting stock and the cumulative lost demand.
        available_qty = F.col("unfloored") + F.greatest("start_qty", -F.col("lowest"))
        fulfilled_qty = F.when(
            is_demand_order(period), F.least("requested_qty", "available_qty")
        ).otherwise(0)
        return (
            self.schema.table("stock_moves")
            .withColumn(
                "unfloored",
                null_to_zero(F.sum(change_qty).over(preceding_frame(segment_window))),
            )
            .withColumn(
                "lowest", F.min("unfloored").over(cumulative_frame(segment_window))
            )
            .filter(F.col("order_id").isNotNull())
            .join(segment_starts, _SEGMENT_KEYS, "left")
            .withColumn("available_qty", available_qty)
            .withColumn("fulfilled_qty", fulfilled_qty)
        )

    def allocate_orders(self, period: Period) -> DataFrame:
        """Equivalent to ``operators.allocation.allocate_orders`` for any period, in one scan of ``stock_moves``."""
        return (
            self._served(period)
            .filter(is_demand_order(period))
            .select(*ORDER_COLUMNS, "available_qty", "fulfilled_qty")
        )

    def tracked_orders(self, period: Period) -> DataFrame:
        """Return every order with its allocation and, if it ships, its latest report. Shuffles only orders, once."""
        tracked = self._served(period).join(
            self.schema.table("latest_reports"), "order_id", "left"
        )
        return tracked.withColumns(
            {name: F.when(is_served(), F.col(name)) for name in REPORT_COLUMNS}
        )

    def resolve_orders(self, period: Period) -> DataFrame:
        """Equivalent to ``operators.orders.resolve_orders``."""
        return self.tracked_orders(period).select(*RESOLVED_COLUMNS)
