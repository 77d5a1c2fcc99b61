"""Partition-based candidate generation for an exact Jaccard join on shingles (Deng, Li, Wen and Feng, 2015).

Similar sets differ in at most H shingles. If a set allocates H + 1 units across its segments, at most two each, then
by the pigeonhole principle any similar set has fewer differences than units in some segment. One unit probes for
identical subsets in that segment; two also probe for subsets one deletion away. Units go to the cheapest inverted
lists, which avoids empty segments and passages shared by many documents. Lists contained in the set's own block are
the cheapest, since one comparison covers them all; a set with enough of those skips cost estimation for other lists.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.frames import join_aggregate, union_by_name
from stockledger.functions.numbers import null_to_zero
from stockledger.llm.blocks import assign_blocks
from stockledger.llm.buffers import (
    binary_array,
    lengths_to_offsets,
    mix64,
    text_bytes,
    text_chunks,
)
from stockledger.llm.shingles import Bands, ShingleSets
from stockledger.session import shuffle_partitions
from stockledger.sources.scratch import materialize

# Fixed cost of a deletion-neighbourhood lookup, in set comparisons. Inverted lists below this count as low-cost.
NEIGHBOURHOOD_COST = 16
_SHINGLES_PER_SHARD = 500_000
# Bytes of text whose postings are packed together. Larger values put more postings in each shard's row.
_PACKED_BYTES = 1 << 21
_ONE = np.uint64(1)


def _pack_postings(
    chunk: pa.RecordBatch, width: int, bands: Bands, n_shards: int
) -> pa.RecordBatch:
    """Pack a chunk's signatures and set ids into one row per shard. A signature's lowest bit is the guest flag."""
    sets = ShingleSets.of(chunk["text"], width)
    set_ids = chunk["set_id"].to_numpy()
    home = bands.signatures(sets, False)
    guest = bands.signatures(sets, True)
    signatures = np.concatenate([home.value << _ONE, guest.value << _ONE | _ONE])
    owner_ids = set_ids[np.concatenate([home.owner, guest.owner])]
    # Salt signatures that repeat within the chunk to limit skew. Only one representative goes to the original shard.
    _, first_indices, inverse, counts = np.unique(
        signatures >> _ONE, return_index=True, return_inverse=True, return_counts=True
    )
    representatives = first_indices[counts > 1]
    salt = mix64(~set_ids[:1]) << _ONE
    signatures = np.concatenate(
        [
            np.where(counts[inverse] > 1, signatures + salt, signatures),
            signatures[representatives],
        ]
    )
    owner_ids = np.concatenate([owner_ids, owner_ids[representatives]])

    shard_ids = ((signatures >> _ONE) % np.uint64(n_shards)).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    shards, sizes = np.unique(shard_ids, return_counts=True)
    packed = [
        binary_array(column[order], 8 * lengths_to_offsets(sizes)).cast(pa.binary())
        for column in (signatures, owner_ids)
    ]
    return pa.record_batch(
        [shards.astype(np.int64), *packed], ["shard", "signatures", "holders"]
    )


def _count_shared(shard: pa.Table) -> pa.Table:
    """Count each set's home and guest signatures that are shared with another set in this shard."""
    signatures, owner_ids = (
        text_bytes(shard[name].combine_chunks())[0].view(np.int64)
        for name in ("signatures", "holders")
    )
    _, inverse, counts = np.unique(
        signatures >> 1, return_inverse=True, return_counts=True
    )
    is_shared = counts[inverse] > 1
    set_ids, set_indices = np.unique(owner_ids[is_shared], return_inverse=True)
    totals = np.bincount(
        2 * set_indices + (signatures[is_shared] & 1), minlength=2 * len(set_ids)
    )
    return pa.table({"set_id": set_ids, "home": totals[0::2], "guest": totals[1::2]})


def count_shared_segments(
    sets: DataFrame, width: int, bands: Bands, n_shingles: int
) -> DataFrame:
    """Return upper bounds on the number of ``home`` and ``guest`` segments each ``set_id`` shares with other sets.

    A set with both counts below ``Bands.min_matches`` has no similar set. This is the only step that shuffles data
    for every segment in the corpus, so its postings are packed into shards of bounded size.
    """
    n_shards = max(
        shuffle_partitions(sets.sparkSession), n_shingles // _SHINGLES_PER_SHARD
    )
    postings = sets.select("set_id", "text").mapInArrow(
        lambda batches: (
            _pack_postings(chunk, width, bands, n_shards)
            for chunk in text_chunks(batches, _PACKED_BYTES)
        ),
        "shard long, signatures binary, holders binary",
    )
    shard_counts = postings.groupBy("shard").applyInArrow(
        _count_shared, "set_id long, home long, guest long"
    )
    return shard_counts.groupBy("set_id").agg(
        F.sum("home").alias("home"), F.sum("guest").alias("guest")
    )


def _explode_signatures(
    sets: DataFrame, width: int, bands: Bands, deletions: bool
) -> DataFrame:
    """Return one row per subset, or per single-deletion variant, with its set's match threshold and unit budget."""

    def explode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            shingle_sets = ShingleSets.of(chunk["text"], width)
            set_ids = chunk["set_id"].to_numpy()
            for as_guest in (False, True):
                owner, segment, signature = bands.signatures(
                    shingle_sets, as_guest, deletions
                )
                yield pa.record_batch(
                    {
                        "set_id": set_ids[owner],
                        "is_guest": np.full(len(owner), as_guest),
                        "segment": segment,
                        "signature": signature.view(np.int64),
                        "min_matches": bands.min_matches(shingle_sets.sizes, as_guest)[
                            owner
                        ],
                        "n_units": bands.max_difference(
                            shingle_sets.sizes, shingle_sets.sizes
                        )[owner]
                        + 1,
                    }
                )

    schema = "set_id long, is_guest boolean, segment long, signature long, min_matches long, n_units long"
    return sets.select("set_id", "text").mapInArrow(explode_batches, schema)


def _cross_group_cost() -> Column:
    """Aggregate an inverted list's cost beyond its length: each extra group is compared with all of the largest one."""
    return (F.count_distinct("group") - 1) * F.max("group_size")


def _filter_by_min_matches(subsets: DataFrame) -> DataFrame:
    """Return the ids of sets whose home or guest subset count reaches ``min_matches``."""
    subset_counts = subsets.groupBy("set_id", "is_guest", "min_matches").count()
    return materialize(
        subset_counts.filter(F.col("count") >= F.col("min_matches")).select("set_id")
    )


def _cross_block_subsets(
    postings: DataFrame, blocks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ids of sets that may match across blocks, and all their subsets with each inverted list's ``cost``."""
    shared_postings = postings.filter(F.col("length") > 1)
    spans_blocks = (F.min("block.number") != F.max("block.number")).alias(
        "spans_blocks"
    )
    by_signature = shared_postings.join(blocks, "set_id").groupBy("signature")
    cross_block_lists = materialize(
        by_signature.agg(_cross_group_cost().alias("mixing_cost"), spans_blocks).filter(
            "spans_blocks"
        )
    )
    cross_block_ids = _filter_by_min_matches(
        shared_postings.join(cross_block_lists, "signature", "semi")
    )
    subsets = postings.join(
        blocks.join(cross_block_ids, "set_id", "semi"), "set_id"
    ).join(cross_block_lists, "signature", "left")
    cost = (F.col("length") - 1 + null_to_zero("mixing_cost")).alias("cost")
    columns = [
        "set_id",
        "block",
        "is_guest",
        "segment",
        "signature",
        "min_matches",
        "n_units",
    ]
    return cross_block_ids, materialize(subsets.select(*columns, cost))


def _high_cost_sets(subsets: DataFrame) -> DataFrame:
    """Return the ids of sets that could match another set without sharing a low-cost inverted list with it.

    All low-cost lists are probed before any segment gets a second unit, so only these sets need neighbourhoods.
    """
    return _filter_by_min_matches(subsets.filter(F.col("cost") >= NEIGHBOURHOOD_COST))


def _allocate(
    subsets: DataFrame, neighbours: DataFrame, crowded: DataFrame
) -> DataFrame:
    """Allocate each set's units by lowest cost and return the signatures to probe in the deletion or subset index."""

    def build_probes(
        df: DataFrame,
        unit: int,
        is_deletion: bool,
        cost: Column,
        penalty: Column | int = 0,
    ) -> DataFrame:
        return df.filter(~F.col("is_guest")).select(
            *("set_id", "block", "n_units", "segment", "signature"),
            F.lit(unit).alias("unit"),
            F.lit(is_deletion).alias("is_deletion"),
            (cost > 0).alias("finds_any"),
            (cost + penalty).alias("cost"),
        )

    cost = F.col("cost")
    superset_costs = neighbours.groupBy("signature").agg(
        (F.count("*") + _cross_group_cost()).alias("superset_cost")
    )
    high_cost_subsets = join_aggregate(
        subsets.join(crowded, "set_id", "semi"), superset_costs, "signature", "left"
    )
    # The penalty ranks a segment's second unit after its first, and after every low-cost list.
    ranked_probes = (
        build_probes(subsets, 1, False, cost)
        .unionByName(
            build_probes(
                high_cost_subsets,
                2,
                True,
                null_to_zero("superset_cost"),
                cost + NEIGHBOURHOOD_COST,
            )
        )
        .unionByName(build_probes(neighbours, 2, False, cost + 1))
        .repartition("set_id")
        .withColumn(
            "price", F.sum("cost").over(Window.partitionBy("set_id", "segment", "unit"))
        )
        .withColumn(
            "place",
            F.dense_rank().over(
                Window.partitionBy("set_id").orderBy("price", "unit", "segment")
            ),
        )
    )
    return ranked_probes.filter(
        (F.col("place") <= F.col("n_units")) & F.col("finds_any")
    )


def candidate_blocks(
    sets: DataFrame, width: int, bands: Bands, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``assign_blocks`` result for materialized sets and the block pairs to compare (``left >= right``).

    Every similar pair of sets falls in exactly one block pair. Inverted lists are joined by block instead of by set,
    so a large group of near-duplicates yields a few block pairs and is never expanded into document pairs.
    """
    signatures = _explode_signatures(sets, width, bands, deletions=False)
    list_stats = signatures.groupBy("signature").agg(
        F.count("*").alias("length"), F.min("set_id").alias("head")
    )
    postings = materialize(join_aggregate(signatures, list_stats, "signature"))
    blocks = assign_blocks(
        sets, postings.filter(F.col("length") > 1), width, bands.percent, block_bytes
    )
    cross_block_ids, subsets = _cross_block_subsets(postings, blocks)

    high_cost_ids = _high_cost_sets(subsets)
    costs = subsets.select("signature", "cost").distinct()
    deletions = _explode_signatures(
        sets.join(high_cost_ids, "set_id", "semi"), width, bands, deletions=True
    )
    neighbours = materialize(
        join_aggregate(deletions, costs, "signature").join(blocks, "set_id")
    )

    def deduplicate_by_block(df: DataFrame, block_alias: str) -> DataFrame:
        return (
            df.select("signature", "is_deletion", F.col("block").alias(block_alias))
            .distinct()
            .hint("rebalance")
        )

    index = union_by_name(
        df.withColumn("is_deletion", F.lit(df is neighbours))
        for df in (subsets, neighbours)
    )
    probes = deduplicate_by_block(
        _allocate(subsets, neighbours, high_cost_ids), "reader"
    )
    matches = probes.join(
        deduplicate_by_block(index, "holder"), ["signature", "is_deletion"]
    )
    pair_cols = [
        F.greatest("reader", "holder").alias("left"),
        F.least("reader", "holder").alias("right"),
    ]
    self_pairs = blocks.join(cross_block_ids, "set_id", "anti").select("block", "block")
    return blocks, matches.select(*pair_cols).union(self_pairs).distinct()
