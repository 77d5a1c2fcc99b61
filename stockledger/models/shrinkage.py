"""Estimate shrinkage rates from physical stock counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.frames import broadcast_if_small, join_aggregate
from stockledger.operators.counts import count_losses
from stockledger.operators.ledger import Ledger
from stockledger.operators.lookups import attach_product
from stockledger.sources.scratch import materialize, materialize_with_count
from stockledger.tasks import repartition_by_size


def shrinkage_rate_fit(
    ledger: Ledger, products: DataFrame, count_observations: DataFrame
) -> DataFrame:
    """Regress missing units on exposure per warehouse and category; return the least-squares daily rate and its MAE."""
    exposure = F.col("exposure")
    missing_qty = F.col("missing_qty")
    # Without repartitioning, a join to a large products table would sort all counts in a fixed number of tasks.
    losses = repartition_by_size(
        count_losses(ledger, count_observations).filter(exposure > 0), ["sku_id"]
    )
    # Use a struct as the join key so that rows with a null category still match.
    group_key = F.struct("warehouse_id", "category").alias("group")
    counts = materialize(
        attach_product(losses, products, "category").select(
            group_key, exposure, missing_qty
        )
    )
    rates = counts.groupBy("group").agg(
        (F.sum(exposure * missing_qty) / F.sum(exposure * exposure)).alias("daily_rate")
    )
    mean_abs_error = F.avg(F.abs(missing_qty - F.col("daily_rate") * exposure))
    return (
        join_aggregate(
            counts, broadcast_if_small(*materialize_with_count(rates)), "group"
        )
        .groupBy("group.warehouse_id", "group.category")
        .agg(
            F.count("*").alias("n_counts"),
            F.max("daily_rate").alias("daily_rate"),
            F.when(F.count("*") > 1, mean_abs_error).alias("mean_abs_error"),
        )
    )
