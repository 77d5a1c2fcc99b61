"""Partition candidate sets into blocks, and batch block pairs into comparisons of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.frames import join_aggregate
from stockledger.llm.buffers import text_chunks
from stockledger.llm.shingles import compute_overlaps
from stockledger.session import shuffle_partitions
from stockledger.sources.scratch import materialize

_MAX_SETS_PER_BLOCK = 1000
# A block is heavy if its weight exceeds block_bytes divided by this value.
_HEAVY_BLOCK_DIVISOR = 4


def _sets_near_leader(df: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the ``set_id`` of each set within half the maximum Jaccard distance of its ``group``'s leader."""

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            groups = chunk["group"].to_numpy()
            for members in (
                chunk.filter(groups == group) for group in np.unique(groups)
            ):
                texts = pa.concat_arrays([members["leader_text"][:1], members["text"]])
                intersection_sizes, union_sizes = compute_overlaps(
                    texts, width, slice(0, 1), slice(1, len(texts))
                )
                yield members.select(["set_id"]).filter(
                    200 * intersection_sizes[0] >= (100 + percent) * union_sizes[0]
                )

    return df.select("set_id", "group", "text", "leader_text").mapInArrow(
        filter_batches, "set_id long"
    )


def _hash_bucket(n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("set_id"), n_buckets)


def assign_blocks(
    sets: DataFrame,
    posting_lists: DataFrame,
    width: int,
    percent: int,
    block_bytes: int,
) -> DataFrame:
    """Return the ``group``, ``group_size``, ``block`` and ``clique_links`` of each set in the posting lists.

    Each set's parent is the most frequent ``head`` of its posting lists, and its group leader is that parent's parent.
    This keeps near duplicates together. Each group is split into blocks of at most about ``block_bytes``.

    Jaccard distance satisfies the triangle inequality, so sets close to a large group's leader all match each other
    without pairwise comparison. They form a single block, a clique, which is split into ``n_pieces`` only for
    comparison with other blocks. ``clique_links`` counts the documents linked to a set through its clique.
    """
    parents = materialize(
        posting_lists.groupBy("set_id").agg(
            F.mode("head", deterministic=True).alias("head")
        )
    )
    weight = F.greatest(
        F.octet_length("text"), F.lit(block_bytes // _MAX_SETS_PER_BLOCK)
    ).alias("weight")
    grouped = parents.join(parents.toDF("head", "group"), "head")
    grouped = materialize(
        grouped.join(sets.select("set_id", "n_copies", weight), "set_id")
    )

    oversized = (
        grouped.groupBy("group")
        .agg(F.sum("weight").alias("total"))
        .filter(F.col("total") > block_bytes)
    )
    leaders = oversized.join(
        sets.select(F.col("set_id").alias("group"), F.col("text").alias("leader_text")),
        "group",
    )
    cliques = _sets_near_leader(
        join_aggregate(grouped.join(sets, "set_id"), leaders, "group"), width, percent
    )
    flagged = grouped.join(
        cliques.withColumn("is_clique", F.lit(True)), "set_id", "left"
    ).fillna({"is_clique": False})
    sizes = (
        flagged.groupBy("group", "is_clique")
        .agg(
            F.count("*").alias("n_sets"),
            F.sum("weight").alias("total"),
            F.sum("n_copies").alias("n_documents"),
        )
        .withColumn("group_size", F.sum("n_sets").over(Window.partitionBy("group")))
    )
    is_clique = F.col("is_clique")
    n_buckets = F.least(F.ceil(F.col("total") / block_bytes), "n_sets")
    block = F.struct(
        F.ceil(F.col("total") / n_buckets).alias("weight"),
        F.xxhash64(
            "group", F.when(is_clique, -1).otherwise(_hash_bucket(n_buckets))
        ).alias("number"),
        F.when(is_clique, n_buckets).otherwise(1).alias("n_pieces"),
        is_clique,
    )
    clique_links = F.when(is_clique, F.col("n_documents") - F.col("n_copies")).alias(
        "clique_links"
    )
    with_sizes = join_aggregate(flagged, sizes, ["group", "is_clique"])
    return materialize(
        with_sizes.select(
            "set_id", "group", "group_size", block.alias("block"), clique_links
        )
    )


def comparisons(
    members: DataFrame, block_pairs: DataFrame, block_bytes: int
) -> DataFrame:
    """Return one row of ``sets`` per comparison: a block piece against itself or a batch of smaller paired pieces.

    A heavy piece is therefore shuffled once per ``block_bytes`` of paired data, however many small blocks that spans.
    """
    left, right = F.col("left"), F.col("right")
    for side in ("left", "right"):
        block_pairs = block_pairs.withColumn(
            f"{side}_piece", F.explode(F.sequence(F.lit(1), f"{side}.n_pieces"))
        )
    pairs = block_pairs.filter(
        (left != right) | (F.col("left_piece") >= F.col("right_piece"))
    ).select(
        *(
            F.xxhash64(f"{side}.number", f"{side}_piece").alias(side)
            for side in ("left", "right")
        ),
        "right.weight",
    )
    n_bundles = pairs.groupBy("left").agg(
        F.ceil(F.sum("weight") / block_bytes).alias("n_bundles")
    )
    bundle = (
        F.when(left != right, F.pmod(right, "n_bundles")).otherwise(-1).alias("bundle")
    )
    pieces = join_aggregate(pairs, n_bundles, "left").select(
        left, bundle, F.explode(F.array(left, right)).alias("piece")
    )
    piece_id = F.xxhash64("block.number", _hash_bucket(F.col("block.n_pieces")) + 1)
    entry = F.struct(
        "set_id", "n_copies", "text", (F.col("piece") != left).alias("on_right")
    )
    return (
        pieces.distinct()
        .join(members.withColumn("piece", piece_id), "piece")
        .repartition(shuffle_partitions(members.sparkSession), "left", "bundle")
        .groupBy("left", "bundle")
        .agg(
            F.collect_list(entry).alias("sets"),
            (F.col("bundle") == -1).alias("with_itself"),
        )
    )


def split_heavy_pairs(
    block_pairs: DataFrame, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split block pairs into a first pass and deferred pairs that may be redundant when only connectivity matters.

    The number of pairs of heavy blocks grows quadratically with group size. The first pass compares each heavy block
    only with its lowest-ordered heavy counterpart, and uses only one piece of each clique.
    """
    left, right = F.col("left"), F.col("right")
    is_heavy = (left != right) & (right["weight"] * _HEAVY_BLOCK_DIVISOR > block_bytes)
    heavy_pairs = block_pairs.filter(is_heavy)
    spanning = heavy_pairs.groupBy("left").agg(F.min("right").alias("right"))
    initial = spanning.select(
        *(
            F.col(side).withField("n_pieces", F.lit(1)).alias(side)
            for side in ("left", "right")
        )
    )
    return block_pairs.filter(~is_heavy).union(initial), heavy_pairs.join(
        initial, ["left", "right"], "anti"
    )


def find_unresolved_pairs(
    blocks: DataFrame, block_pairs: DataFrame, roots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return block assignments and block pairs covering all pairs of sets not yet known to share a ``root``.

    Assignments have columns ``set_id`` and ``block``. When two blocks have the same dominant component, each is
    compared only with the other's outliers (``strays``), the sets outside that component.
    """
    labeled = blocks.join(roots, "set_id", "left").select(
        "set_id", "block", F.coalesce("root", "set_id").alias("root")
    )
    size = F.col("count")
    n_sets = F.sum("count")
    n_outliers = F.sum("count") - F.max("count")
    outlier_block = (
        F.col("block")
        .withField("weight", F.ceil(F.col("block.weight") * n_outliers / n_sets))
        .withField("number", F.xxhash64("block.number", F.lit("strays")))
    )
    aggs = [
        F.max(F.struct(size, "root"))["root"].alias("main"),
        F.when(n_outliers > 0, outlier_block).alias("strays"),
    ]
    summaries = materialize(
        labeled.groupBy("block", "root").count().groupBy("block").agg(*aggs)
    )
    for side in ("left", "right"):
        block_pairs = block_pairs.join(
            summaries.toDF(side, f"{side}_main", f"{side}_strays"), side
        )

    def pair(left_column: str, right_column: str) -> Column:
        return F.struct(
            F.col(left_column).alias("left"), F.col(right_column).alias("right")
        )

    outlier_pairs = F.array(pair("left", "right_strays"), pair("right", "left_strays"))
    pending = F.when(
        F.col("left_main") == F.col("right_main"), outlier_pairs
    ).otherwise(F.array(pair("left", "right")))
    outliers = (
        labeled.join(summaries, "block")
        .filter(F.col("root") != F.col("main"))
        .select("set_id", "strays")
    )
    return (
        blocks.select("set_id", "block").union(outliers),
        block_pairs.select(F.inline(pending)).dropna(),
    )
