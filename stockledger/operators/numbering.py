"""Global sorting and consecutive row numbering without a single-partition window.

Use ``number_by_key`` when the leading sort columns divide the rows into small groups: it needs only the group sizes.
``assign_ids`` supports any ordering, at the cost of a sampled range sort and materializing the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.frames import broadcast_if_small
from stockledger.operators.running import (
    accumulate_table,
    id_block,
    id_split_keys,
    total_before,
)
from stockledger.schemas import POSITION_KEYS
from stockledger.sources.scratch import (
    materialize,
    materialize_with_count,
    with_shuffle_reuse,
)

# monotonically_increasing_id stores the per-partition row index in the low 33 bits and the partition id above them.
_ROW_BITS = 33


def number_by_key(
    df: DataFrame,
    keys: list[str],
    order_by: Sequence[Column | str],
    split_keys: Sequence[Column],
    id_column: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Prepend a column of consecutive ids from 1, ordered by ``keys`` ascending and then by ``order_by``.

    An exact histogram of the keys is materialized, and its prefix sums give each key's id offset. Nothing is sampled,
    so ids are deterministic across task retries. Each key's rows must fit in one task. ``split_keys`` control how a
    large histogram is partitioned, like ``cuts`` in ``running.accumulate``. ``census`` is an optional, cheaper source
    of the rows' keys to count. Any row not covered by the histogram, such as one with a null key, fails the job.
    """
    ranked = df.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return number_ranked(ranked, keys, split_keys, id_column, census)


def number_ranked(
    ranked: DataFrame,
    keys: list[str],
    split_keys: Sequence[Column],
    id_column: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Assign ids like ``number_by_key``, using an existing per-key ``_rank`` column to avoid another sort."""
    df = ranked.drop("_rank")
    key_counts = (
        (df if census is None else census)
        .groupBy(*keys)
        .agg(F.count("*").alias("_size"))
    )
    histogram, n_keys = materialize_with_count(key_counts)
    offsets = accumulate_table(
        histogram, n_keys, keys, split_keys, _offset=total_before(F.col("_size"))
    )
    missing_id_error = F.raise_error(
        F.concat(
            F.lit(f"no {id_column} was set aside for "), F.to_json(F.struct(*keys))
        )
    )
    row_id = F.when(
        F.col("_rank") <= F.col("_size"), F.col("_offset") + F.col("_rank")
    ).otherwise(missing_id_error)
    return ranked.join(broadcast_if_small(offsets, n_keys), keys, "left").select(
        row_id.alias(id_column), *df.columns
    )


def number_events(
    events: DataFrame,
    keys: list[str],
    split_keys: Sequence[Column],
    old_id: str,
    id_column: str,
) -> DataFrame:
    """Assign ids like ``number_by_key`` for groups of any size, ordering and bucketing by the unique ``old_id``."""
    bucketed = events.withColumn("_block", id_block(old_id))
    block_split_keys = [*split_keys, F.shiftright("_block", 24)]
    return number_by_key(
        bucketed, [*keys, "_block"], [old_id], block_split_keys, id_column
    ).drop("_block")


def _number_sorted(df: DataFrame, id_column: str) -> DataFrame:
    """Prepend a column of consecutive ids from 1 to a globally sorted DataFrame.

    Range partition boundaries are sampled and may differ between runs, so the rows are materialized before they
    are counted. Only one count per partition is collected to the driver.
    """
    indexed = materialize(df.withColumn("_place", F.monotonically_increasing_id()))
    partition_id = F.shiftright("_place", _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    first_ids = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    first_id = F.expr(f"array({', '.join(f'{value}L' for value in first_ids)})")[
        partition_id
    ]
    row_in_partition = F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed.select((first_id + row_in_partition).alias(id_column), *df.columns)


def assign_ids(
    df: DataFrame, order_by: Sequence[Column | str], id_column: str
) -> DataFrame:
    """Assign consecutive ids from 1 in a total order. Range partitioning balances the rows regardless of key skew."""
    return _number_sorted(df.orderBy(*order_by), id_column)


def renumber(events: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate an order table and assign new consecutive ids, ordered by SKU, order date and old id."""
    deduped = events.select(
        F.col(id_column).alias("old_id"), "sku_id", "order_date"
    ).distinct()
    split_keys = [*id_split_keys("sku_id"), F.struct("sku_id", "order_date")]
    numbered = number_events(
        with_shuffle_reuse(deduped),
        ["sku_id", "order_date"],
        split_keys,
        "old_id",
        "new_id",
    )
    return numbered.select("old_id", "new_id", "sku_id", "order_date")


def sort_events(events: DataFrame, date_column: str, id_column: str) -> DataFrame:
    """Sort events by date (nulls last), then by id."""
    return events.orderBy(F.asc_nulls_last(date_column), id_column)


def sort_snapshots(
    snapshots: DataFrame, date_column: str = "snapshot_date"
) -> DataFrame:
    """Sort daily snapshots by SKU, warehouse and date."""
    return snapshots.orderBy(*POSITION_KEYS, date_column)
