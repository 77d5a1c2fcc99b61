"""FIFO matching of a demand queue against a supply queue, without a range join.

Each entry is an interval ``[ahead, ahead + qty)`` of cumulative quantity, where ``ahead`` is the total quantity
of the preceding entries. A sweep over the interval starts, forward-filling the current entry of each queue,
finds every overlap. There are never more overlaps than entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.frames import union_by_name
from stockledger.operators.running import accumulate, id_split_keys, latest_before


def _queue_boundaries(queue: DataFrame, keys: list[str], side: str) -> DataFrame:
    payload_columns = [
        name for name in queue.columns if name not in (*keys, "ahead", "qty")
    ]
    entry = F.struct((F.col("ahead") + F.col("qty")).alias("end"), *payload_columns)
    return queue.select(
        *keys, "ahead", F.lit(side == "taker").alias("is_taker"), entry.alias(side)
    )


def match_queues(
    demand: DataFrame,
    supply: DataFrame,
    keys: list[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Return one row per overlapping pair of demand and supply entries with the same keys.

    Both inputs must have the keys, ``ahead`` and a positive ``qty``. The result has the keys, ``matched_qty``, and
    the remaining columns of each side in the structs ``taker`` (demand) and ``giver`` (supply).
    """
    boundaries = accumulate(
        union_by_name(
            [
                _queue_boundaries(demand, keys, "taker"),
                _queue_boundaries(supply, keys, "giver"),
            ]
        ),
        keys,
        order=["ahead", "is_taker"],
        cuts=id_split_keys("ahead"),
        census=census,
        current_taker=latest_before(F.col("taker")),
        current_giver=latest_before(F.col("giver")),
    )
    overlaps = boundaries.select(
        *keys,
        "ahead",
        F.coalesce("taker", "current_taker").alias("taker"),
        F.coalesce("giver", "current_giver").alias("giver"),
    ).filter(
        (F.col("taker.end") > F.col("ahead")) & (F.col("giver.end") > F.col("ahead"))
    )
    matched_qty = F.least("taker.end", "giver.end") - F.col("ahead")
    return overlaps.select(*keys, "taker", "giver", matched_qty.alias("matched_qty"))
