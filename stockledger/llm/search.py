"""Exact top-k inner-product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates are partitioned into shards by descending norm, and queries into blocks, both of bounded size. Each task
sorts its shard by every dimension, and each query traverses the sorted lists until no unseen vector can beat its kth
result. All queries search the first shard. Each then searches only the shards whose norms are large enough to reach
its current kth score, using that score as a lower bound.

Pruning depends on the data: it is effective when a few dimensions dominate the score or norms vary, and saves little
for equal-norm vectors whose weight is spread evenly over many dimensions.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.llm.buffers import run_indices, concat_ranges, slice_by_weight
from stockledger.operators.numbering import assign_ids
from stockledger.session import shuffle_partitions
from stockledger.sources.scratch import materialize

_SCORES_PER_BATCH = 1 << 20
_NO_SCORE = -np.iinfo(np.int64).max
# Once a query has accessed this fraction of a shard, a full scan by matrix product is cheaper than further lookups.
_SCAN_FRACTION = 1 / 8
# Norms are compared in log-scale buckets, this many per doubling, with a one-bucket margin for rounding.
_STEPS_PER_OCTAVE = 64


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    is_invalid = F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)
    )
    return F.when(
        ~is_invalid, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _max_norm(vectors: np.ndarray) -> float:
    return np.linalg.norm(vectors, axis=1).max(initial=0)


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query_idx: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
):
    """Merge new scores into each query's top k, ordered by descending score and then ascending id."""
    (n_queries, k), qualifies = scores.shape, new_scores >= scores[query_idx, -1]
    query_idx = np.append(np.repeat(np.arange(n_queries), k), query_idx[qualifies])
    scores = np.append(scores, new_scores[qualifies])
    ids = np.append(ids, new_ids[qualifies])
    order = np.lexsort((ids, -scores, query_idx))
    top_idx = order[
        np.searchsorted(query_idx[order], np.arange(n_queries))[:, None] + np.arange(k)
    ]
    return scores[top_idx], ids[top_idx]


class SortedLists:
    """An index of a shard's vectors, with one list per dimension sorted in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.vectors = vectors
        self.as_floats = vectors.astype(np.float64)
        self.rows = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.rows, axis=0)
        self.extent = _max_norm(np.abs(self.as_floats).max(axis=0, keepdims=True))

    def _sorted_access(self, queries: np.ndarray, depths: slice) -> np.ndarray:
        """Return a mask of each query's rows at these depths: descending for positive weights, else ascending."""
        accessed = np.zeros((len(queries), len(self.ids)), bool)
        for lists, sign_mask in (
            (self.rows[::-1], queries > 0),
            (self.rows, queries < 0),
        ):
            query_idx, dimension = np.nonzero(sign_mask)
            accessed[query_idx, lists[depths, dimension]] = True
        # An all-zero query has no list to read and ties on every row.
        accessed[~queries.any(axis=1)] = True
        return accessed

    def _threshold(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's upper bound on the score of any row not accessed before this depth."""
        return (
            np.maximum(queries, 0) @ self.values[-1 - depth]
            + np.minimum(queries, 0) @ self.values[depth]
        )

    def _look_up(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        batches = slice_by_weight(
            np.full(len(row_idx), queries.shape[1]), _SCORES_PER_BATCH
        )
        products = (
            np.einsum(
                "ij,ij->i", queries[query_idx[batch]], self.vectors[row_idx[batch]]
            )
            for batch in batches
        )
        return np.concatenate([np.zeros(0, np.int64), *products])

    def _scan(self, queries: np.ndarray, seen: np.ndarray, n_best: int) -> np.ndarray:
        """Return a mask of the unseen rows in each query's top ``n_best``, using floating point only when exact."""
        is_exact = _max_norm(queries) * self.extent < 2**52
        products = queries @ (self.as_floats if is_exact else self.vectors).T
        n_best = min(n_best, len(self.ids))
        return ~seen & (
            products >= np.partition(products, -n_best, axis=1)[:, -n_best, None]
        )

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None,
        min_scores: np.ndarray | int = _NO_SCORE,
    ) -> tuple[np.ndarray, ...]:
        """Return each query's top-k scores and ids and its number of rows scored, skipping its id in ``excluded_ids``.

        All queries traverse their lists together, doubling the depth each iteration, but each scores only the rows
        it has accessed. Scores below a query's entry in ``min_scores`` may be omitted.
        """
        if _max_norm(queries) * self.extent >= 2**62:
            raise OverflowError("the vectors are too long for 64-bit inner products")
        scores = np.full((len(queries), k), _NO_SCORE)
        ids = np.zeros((len(queries), k), np.int64)
        seen = np.zeros((len(queries), len(self.ids)), bool)
        active = np.arange(len(queries))
        depths = slice(0, 1)
        while len(active):
            # An unseen row that ties the kth score could still win the tie-break on id.
            active = active[
                self._threshold(queries[active], depths.start)
                >= np.maximum(scores[:, -1], min_scores)[active]
            ]
            prev_seen = seen[active]
            accessed = self._sorted_access(queries[active], depths) | prev_seen
            to_score = accessed & ~prev_seen
            use_scan = accessed.mean(axis=1) > _SCAN_FRACTION
            to_score[use_scan], accessed[use_scan] = (
                self._scan(queries[active[use_scan]], prev_seen[use_scan], k + 1),
                True,
            )
            if excluded_ids is not None:
                to_score &= excluded_ids[active, None] != self.ids
            active_idx, row_idx = np.nonzero(to_score)
            new_scores = self._look_up(queries, active[active_idx], row_idx)
            scores, ids = _merge_top_k(
                scores, ids, active[active_idx], new_scores, self.ids[row_idx]
            )
            seen[active], active, depths = (
                accessed,
                active[~use_scan],
                slice(depths.stop, 2 * depths.stop),
            )
        return scores, ids, seen.sum(axis=1)


def _pad_vectors(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[run_indices(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(shard):
        width = max(
            1,
            *(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (queries, shard)
            ),
        )
        index = SortedLists(
            shard["vec_id"].to_numpy(), _pad_vectors(shard["vector"], width)
        )
        batch_size = max(1, _SCORES_PER_BATCH // (len(shard) + k))
        for start in range(0, len(queries), batch_size):
            batch = queries.slice(start, batch_size)
            query_ids = batch["vec_id"].to_numpy()
            min_scores = batch["floor"].to_numpy()
            excluded_ids = query_ids if skip_own_id else None
            scores, ids, _ = index.search(
                _pad_vectors(batch["vector"], width), k, excluded_ids, min_scores
            )
            is_valid = (scores != _NO_SCORE) & (scores >= min_scores[:, None])
            results.append(
                np.stack(
                    [
                        query_ids[np.nonzero(is_valid)[0]],
                        ids[is_valid],
                        scores[is_valid],
                    ]
                )
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _prepare_vectors(vectors: DataFrame, part_size: int) -> tuple[DataFrame, int, int]:
    """Return valid vectors deduplicated by id with their norm as ``length``, the row count and the partition count."""
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    by_id = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    norm = F.sqrt(
        F.aggregate(
            F.col("vector").cast("array<double>"),
            F.lit(0.0),
            lambda acc, x: acc + x * x,
        )
    )
    deduped_df = by_id.agg(F.max(F.col("vector").cast("array<long>")).alias("vector"))
    prepared_df = materialize(deduped_df.withColumn("length", norm))
    n_rows, width = prepared_df.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(16))
    ).first()
    return prepared_df, n_rows, max(1, math.ceil(n_rows * width / part_size))


def _last_candidate_shard(shards: DataFrame) -> Column:
    """Return the last shard with a norm large enough to reach a query's minimum score, ``floor`` (Cauchy-Schwarz)."""

    def norm_bucket(norm: Column) -> Column:
        return F.floor(_STEPS_PER_OCTAVE * F.log2(F.greatest(norm, F.lit(1.0)))).cast(
            "int"
        )

    last_shard_by_bucket = dict(
        shards.groupBy(norm_bucket(F.col("length"))).agg(F.max("shard")).collect()
    )
    last_shards = [
        last_shard_by_bucket.get(bucket, 0)
        for bucket in range(max(last_shard_by_bucket, default=0), -1, -1)
    ]
    shard_lookup = F.expr(
        f"array({', '.join(map(str, np.maximum.accumulate(last_shards)[::-1]))})"
    )
    return F.get(
        shard_lookup,
        F.greatest(norm_bucket(F.try_divide("floor", "length")) - 1, F.lit(0)),
    )


def _search(
    visits: DataFrame, shards: DataFrame, n_tasks: int, k: int, skip_own_id: bool
) -> DataFrame:
    """Return the top k per query and ``shard`` in ``visits``, replicating shards only to the blocks that need them."""
    replicas = shards.select("shard", "vec_id", "vector").join(
        visits.select("block", "shard").distinct(), "shard"
    )
    # Set the partition count explicitly: these tasks need far more compute than their input size suggests.
    query_groups, candidate_groups = (
        df.toDF(*df.columns)
        .repartition(n_tasks, "block", "shard")
        .groupBy("block", "shard")
        for df in (visits, replicas)
    )
    return query_groups.cogroup(candidate_groups).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, skip_own_id),
        "query_id long, vec_id long, score long",
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    part_size: int = 1 << 21,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to k highest inner products per query.

    Both inputs need ``vec_id`` and an integer array ``vector``, as produced by ``quantize``; other columns are ignored.
    Ties go to the smaller id. Rows with a null id, vector or component are dropped, shorter vectors are zero-padded,
    and duplicate ids keep only their greatest vector. If either input is empty, the result is empty.
    ``part_size``, the number of components per shard or block, bounds task memory and does not affect the result.
    """
    if min(k, part_size) < 1:
        raise ValueError("k and part_size must be positive")
    (query_df, _, n_blocks), (candidate_df, n_candidates, n_shards) = _prepare_vectors(
        queries, part_size
    ), _prepare_vectors(candidates, part_size)
    n_shards = max(n_shards, shuffle_partitions(queries.sparkSession) // n_blocks)
    # The first shard has enough rows to give every query a kth score, unless it is the only shard.
    shard = F.floor(
        (F.col("place") - 1) / max(k + 1, math.ceil(n_candidates / n_shards))
    ).cast("int")
    shards = assign_ids(candidate_df, [F.desc("length"), "vec_id"], "place").withColumn(
        "shard", shard
    )
    blocks = query_df.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)))

    initial_visits = blocks.withColumns({"shard": F.lit(0), "floor": F.lit(_NO_SCORE)})
    initial_results = materialize(
        _search(
            initial_visits, shards.filter(F.col("shard") == 0), n_blocks, k, skip_own_id
        )
    )
    min_scores = initial_results.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.min("score").alias("floor")
    )
    last_shard = _last_candidate_shard(shards)
    remaining_visits = blocks.join(min_scores, "vec_id").withColumn(
        "shard", F.explode(F.when(last_shard > 0, F.sequence(F.lit(1), last_shard)))
    )
    n_tasks = min(n_blocks * n_shards, 8 * (n_blocks + n_shards))
    results = initial_results.union(
        _search(remaining_visits, shards, n_tasks, k, skip_own_id)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
