"""FIFO lot tracing from receipts to orders, and aging of the remaining stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.operators.allocation import allocate_with_issued_qty
from stockledger.operators.ledger import Ledger
from stockledger.operators.queues import match_queues
from stockledger.operators.running import accumulate, id_split_keys, total_before
from stockledger.operators.series import total_to_date, position_window
from stockledger.operators.stock import stock_days
from stockledger.schemas import POSITION_KEYS
from stockledger.sources.scratch import materialize


def fifo_lot_trace(ledger: Ledger) -> DataFrame:
    """Return the quantity each order consumed from each lot. Opening stock is a lot with a null ``po_id``."""
    issues = (
        allocate_with_issued_qty(ledger, "store_id")
        .filter(F.col("fulfilled_qty") > 0)
        .withColumnsRenamed({"issued_before": "ahead", "fulfilled_qty": "qty"})
        .select(*POSITION_KEYS, "ahead", "qty", "order_id", "store_id")
    )
    lots = accumulate(
        ledger.lots("supplier_id").withColumnRenamed("lot_qty", "qty"),
        POSITION_KEYS,
        order=["lot_date", "po_id"],
        cuts=[F.col("lot_date"), *id_split_keys("po_id")],
        census=ledger.purchase_orders,
        ahead=total_before(F.col("qty")),
    )
    return match_queues(materialize(issues), materialize(lots), POSITION_KEYS).select(
        "taker.order_id",
        "giver.po_id",
        "giver.supplier_id",
        "taker.store_id",
        "giver.lot_date",
        F.col("matched_qty").alias("taken_qty"),
    )


def stock_aging(ledger: Ledger) -> DataFrame:
    """Split each position's closing stock into age buckets by days in the warehouse."""
    inflow = F.col("opening_qty") + F.col("received_qty")
    total_issued = F.sum("fulfilled_qty").over(position_window())
    age = F.datediff(F.lit(ledger.period.end), "day")
    remaining = F.col("left_qty")
    age_buckets = {
        "qty_0_30": age <= 30,
        "qty_31_90": age.between(31, 90),
        "qty_91_180": age.between(91, 180),
        "qty_over_180": age > 180,
    }
    return (
        stock_days(ledger)
        .withColumn("left_qty", F.least(inflow, total_to_date(inflow) - total_issued))
        .filter(remaining > 0)
        .groupBy(*POSITION_KEYS)
        .agg(
            F.sum(remaining).alias("closing_qty"),
            *(
                F.sum(F.when(in_bucket, remaining).otherwise(0)).alias(name)
                for name, in_bucket in age_buckets.items()
            ),
            (F.sum(remaining * age) / F.sum(remaining)).alias("mean_age_days"),
        )
    )
