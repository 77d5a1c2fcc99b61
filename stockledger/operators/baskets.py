"""Market basket analysis of co-ordered SKUs. A basket is the set of SKUs that one store ordered on one day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.frames import union_by_name
from stockledger.functions.numbers import null_to_zero
from stockledger.operators.components import component_roots
from stockledger.operators.ledger import is_demand_order
from stockledger.period import Period
from stockledger.session import shuffle_partitions
from stockledger.sources.scratch import materialize

BASKET = ["store_id", "order_date"]
PAIR = ["sku_a", "sku_b"]
MIN_BASKETS = 5

# Baskets with more SKUs than this are tiled rather than collected into one row and paired in a single task.
TILE_SKUS = 64

# Two SKUs are linked when their Jaccard index is at least 1/20.
LINK_THRESHOLD_DENOMINATOR = 20


def basket_items(sales_orders: DataFrame, period: Period) -> DataFrame:
    """Return one row per distinct basket and SKU."""
    orders = sales_orders.filter(
        is_demand_order(period) & F.col("store_id").isNotNull()
    )
    return orders.select(*BASKET, "sku_id").distinct()


def _count_pairs(tiles: DataFrame) -> DataFrame:
    """Count the SKU pairs between ``skus`` and ``other_skus``, which may be the same list.

    Pairs are generated and counted in one stage, so only counts are ever stored or shuffled.
    """
    return (
        tiles.select("is_same", F.explode("skus").alias("one"), "other_skus")
        .select("is_same", "one", F.explode("other_skus").alias("other"))
        .filter(~F.col("is_same") | (F.col("one") < F.col("other")))
        .groupBy(
            F.least("one", "other").alias("sku_a"),
            F.greatest("one", "other").alias("sku_b"),
        )
        .agg(F.count("*").alias("n_together"))
    )


def _untiled_baskets(items: DataFrame) -> DataFrame:
    baskets = items.groupBy(*BASKET).agg(F.collect_list("sku_id").alias("skus"))
    return baskets.select(
        "skus", F.col("skus").alias("other_skus"), F.lit(True).alias("is_same")
    )


def _tiled_baskets(items: DataFrame, tile_skus: int) -> DataFrame:
    """Split baskets into slices by SKU hash and distribute the slice pairs evenly across partitions.

    The slice count is a power of two, so the largest baskets send a given SKU pair to the same partition for map-side
    aggregation. Baskets with too few slices to cover all partitions are also salted by basket key.
    """
    n_partitions = shuffle_partitions(items.sparkSession)
    grid_size = 2 ** math.ceil(math.log2(8 * math.sqrt(n_partitions)))
    n_slices = (2 ** F.ceil(F.log2(F.col("basket_size") / tile_skus))).cast("bigint")
    slices = items.groupBy(
        *BASKET,
        n_slices.alias("n_slices"),
        F.pmod(F.xxhash64("sku_id"), n_slices).alias("slice"),
    )
    slices = materialize(slices.agg(F.collect_list("sku_id").alias("skus")))
    left_slice = F.col("slice")
    right_slice = F.col("other_slice")
    salt = F.when(F.col("n_slices") < grid_size, F.xxhash64(*BASKET))
    return (
        slices.repartition(n_partitions, *BASKET, left_slice)
        .withColumn(
            "other_slice", F.explode(F.sequence(left_slice, F.col("n_slices") - 1))
        )
        .join(
            slices.drop("n_slices").toDF(*BASKET, "other_slice", "other_skus"),
            [*BASKET, "other_slice"],
        )
        .repartition(
            n_partitions, left_slice % grid_size, right_slice % grid_size, salt
        )
        .sortWithinPartitions(left_slice % grid_size, right_slice % grid_size)
        .select("skus", "other_skus", (left_slice == right_slice).alias("is_same"))
    )


def _add_pruned_counts(
    candidates: DataFrame, large_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Add to each candidate pair's count the shared baskets that were pruned for either SKU.

    Pick the SKU whose smallest pruned basket sorts first. Shared baskets before that one are already counted, and
    the rest are all in this SKU's pruned list, so only that list needs to be probed for the other SKU.
    """
    pruned_baskets = (
        large_items.filter("is_withheld")
        .groupBy("sku_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("basket_size", *BASKET))).alias(
                "baskets"
            )
        )
    )
    probe_baskets = F.least("baskets_a", "baskets_b")
    other_sku = F.when(probe_baskets == F.col("baskets_a"), F.col("sku_b")).otherwise(
        F.col("sku_a")
    )
    viable_pairs = materialize(
        candidates.join(pruned_baskets.toDF("sku_a", "baskets_a"), "sku_a", "left")
        .join(pruned_baskets.toDF("sku_b", "baskets_b"), "sku_b", "left")
        .select(
            *PAIR,
            "n_together",
            probe_baskets.alias("baskets"),
            other_sku.alias("sku_id"),
        )
        .filter(
            F.col("n_together") + null_to_zero(F.array_size("baskets")) >= min_baskets
        )
    )
    matches = viable_pairs.select(*PAIR, "sku_id", F.inline("baskets")).join(
        large_items, [*BASKET, "sku_id"], "left_semi"
    )
    counts = union_by_name(
        [
            viable_pairs.select(*PAIR, "n_together"),
            matches.select(*PAIR, F.lit(1).alias("n_together")),
        ]
    )
    return counts.groupBy(*PAIR).agg(F.sum("n_together").alias("n_together"))


def _flag_pruned_baskets(large_items: DataFrame, n_pruned: int) -> DataFrame:
    """Flag each SKU's ``n_pruned`` largest baskets. Spark applies the rank limit before the shuffle."""
    largest_first = Window.partitionBy("sku_id").orderBy(
        *(F.desc(name) for name in ("basket_size", *BASKET))
    )
    ranked = large_items.select(
        *BASKET, "sku_id", F.row_number().over(largest_first).alias("place")
    )
    flagged = large_items.join(
        ranked.filter(F.col("place") <= n_pruned), [*BASKET, "sku_id"], "left"
    )
    return flagged.withColumn("is_withheld", F.col("place").isNotNull())


def _should_prune(large_items: DataFrame, n_pruned: int) -> bool:
    """Return whether the pairs saved by pruning outnumber the added lookups, up to ``n_pruned`` per remaining pair."""
    sizes = large_items.groupBy(*BASKET).agg(
        F.count("*").alias("all"), F.count_if(~F.col("is_withheld")).alias("left")
    )
    total_pairs, remaining_pairs = sizes.agg(
        F.sum(F.col("all") ** 2), F.sum(F.col("left") ** 2)
    ).first()
    return total_pairs - remaining_pairs > n_pruned * remaining_pairs


def _count_shared_baskets(
    items: DataFrame, min_baskets: int, tile_skus: int
) -> DataFrame:
    """Compute the exact ``n_together`` for every pair in at least ``min_baskets`` baskets; rarer pairs may also appear.

    A frequent pair must co-occur in a basket that is not among the ``min_baskets - 1`` largest of either SKU (prefix
    filtering). When basket sizes are heavily skewed, that many large baskets per SKU are therefore pruned from
    pair generation and only probed for the candidate pairs found elsewhere.
    """
    sizes = items.groupBy(*BASKET).agg(F.count("*").alias("basket_size"))
    large_baskets = materialize(sizes.filter(F.col("basket_size") > tile_skus))
    if large_baskets.isEmpty():
        return _count_pairs(_untiled_baskets(items))
    small_baskets = _untiled_baskets(items.join(large_baskets, BASKET, "left_anti"))
    large_items = materialize(
        _flag_pruned_baskets(items.join(large_baskets, BASKET), min_baskets - 1)
    )
    if not _should_prune(large_items, min_baskets - 1):
        return _count_pairs(
            union_by_name([_tiled_baskets(large_items, tile_skus), small_baskets])
        )
    prefix_tiles = _tiled_baskets(large_items.filter(~F.col("is_withheld")), tile_skus)
    return _add_pruned_counts(
        _count_pairs(union_by_name([prefix_tiles, small_baskets])),
        large_items,
        min_baskets,
    )


def _count_sku_support(items: DataFrame) -> DataFrame:
    return materialize(items.groupBy("sku_id").agg(F.count("*").alias("n_baskets")))


def _pair_counts(
    items: DataFrame, supports: DataFrame, min_baskets: int, tile_skus: int
) -> DataFrame:
    """Return the frequent pairs with basket counts for each SKU and for their union.

    SKUs below the minimum support are filtered out first, since they cannot be part of a frequent pair.
    """
    frequent_items = items.join(
        supports.filter(F.col("n_baskets") >= min_baskets), "sku_id", "left_semi"
    )
    return (
        _count_shared_baskets(frequent_items, min_baskets, tile_skus)
        .filter(F.col("n_together") >= min_baskets)
        .join(supports.toDF("sku_a", "n_a"), "sku_a")
        .join(supports.toDF("sku_b", "n_b"), "sku_b")
        .withColumn("n_either", F.col("n_a") + F.col("n_b") - F.col("n_together"))
    )


def co_ordered_skus(
    sales_orders: DataFrame,
    period: Period,
    min_baskets: int = MIN_BASKETS,
    tile_skus: int = TILE_SKUS,
) -> DataFrame:
    """Return the SKU pairs that co-occur in at least ``min_baskets`` baskets, with their Jaccard index and lift."""
    items = materialize(basket_items(sales_orders, period))
    n_baskets = items.select(*BASKET).distinct().count()
    n_together = F.col("n_together").cast("double")
    return _pair_counts(
        items, _count_sku_support(items), min_baskets, tile_skus
    ).select(
        *PAIR,
        "n_together",
        "n_a",
        "n_b",
        (n_together / F.col("n_either")).alias("jaccard"),
        (n_together * n_baskets / (F.col("n_a").cast("double") * F.col("n_b"))).alias(
            "lift"
        ),
    )


def sku_affinity_groups(
    sales_orders: DataFrame, period: Period, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Group SKUs into the connected components of the graph of frequently co-ordered pairs."""
    items = materialize(basket_items(sales_orders, period))
    supports = _count_sku_support(items)
    pairs = _pair_counts(items, supports, min_baskets, TILE_SKUS)
    edges = materialize(
        pairs.filter(
            LINK_THRESHOLD_DENOMINATOR * F.col("n_together") >= F.col("n_either")
        ).select(*PAIR)
    )
    roots = component_roots(edges, *PAIR).toDF("sku_id", "group_id")
    sizes = roots.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    degrees = (
        edges.select(F.explode(F.array(*PAIR)).alias("sku_id"))
        .groupBy("sku_id")
        .count()
    )
    return (
        supports.join(degrees, "sku_id", "left")
        .join(roots, "sku_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "sku_id"))
        .join(sizes, "group_id", "left")
        .select("sku_id", "group_id", "group_size", F.col("count").alias("n_links"))
        .fillna({"group_size": 1, "n_links": 0})
    )
