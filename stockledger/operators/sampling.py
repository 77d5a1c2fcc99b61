"""Deterministic stratified sampling of shelf counts for audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.counting import COUNT_TYPES
from stockledger.functions.numbers import null_to_zero, ceil_divide
from stockledger.operators.counts import is_valid_count
from stockledger.operators.lookups import attach_curve
from stockledger.operators.running import preceding_frame
from stockledger.period import Period
from stockledger.schemas import POSITION_KEYS

_STRATUM_KEYS = ["warehouse_id", "stratum_class"]
_COUNT_COLUMNS = [*POSITION_KEYS, "count_date", "counted_qty"]

# Hashes are uniformly distributed, so each of the 2**12 hash ranges holds a small fraction of its stratum.
_RANGE_BITS = 12


def count_audit_sample(
    count_observations: DataFrame,
    products: DataFrame,
    period: Period,
    one_in: int = 50,
    seed: int = 42,
) -> DataFrame:
    """Sample exactly one in ``one_in`` counts (rounded up) per warehouse and ABC class, with sample weights.

    Each count gets a seeded hash of its key (``ticket``), and the lowest hashes per stratum are selected. A histogram
    identifies the hash ranges that contain them, so only those are sorted and no task processes a whole stratum.
    """
    counts = (
        count_observations.filter(is_valid_count(period))
        .select(*_COUNT_COLUMNS)
        .dropna()
        .distinct()
    )
    curve = F.col("curve")
    hashed_counts = (
        attach_curve(counts, products)
        .withColumn(
            "stratum_class", F.when(curve.isin(*COUNT_TYPES), curve).otherwise("other")
        )
        .withColumn("ticket", F.xxhash64(F.lit(seed), *POSITION_KEYS, "count_date"))
        .withColumn("ticket_range", F.shiftright("ticket", 64 - _RANGE_BITS))
    )
    stratum_window = Window.partitionBy(*_STRATUM_KEYS)
    sample_size = ceil_divide(F.col("stratum_size"), one_in)
    selected_ranges = (
        hashed_counts.groupBy(*_STRATUM_KEYS, "ticket_range")
        .count()
        .withColumn(
            "n_ahead",
            null_to_zero(
                F.sum("count").over(
                    preceding_frame(stratum_window.orderBy("ticket_range"))
                )
            ),
        )
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .filter(F.col("n_ahead") < sample_size)
    )
    range_window = Window.partitionBy(*_STRATUM_KEYS, "ticket_range").orderBy(
        "ticket", "sku_id", "count_date"
    )
    return (
        hashed_counts.join(selected_ranges, [*_STRATUM_KEYS, "ticket_range"])
        .withColumn("place", F.col("n_ahead") + F.row_number().over(range_window))
        .filter(F.col("place") <= sample_size)
        .select(
            *_COUNT_COLUMNS,
            "stratum_class",
            "stratum_size",
            (F.col("stratum_size") / sample_size).alias("sample_weight"),
        )
    )
