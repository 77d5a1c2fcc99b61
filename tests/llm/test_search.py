"""Compare top-k search with a brute-force scan."""

import numpy as np
import pytest

from stockledger.frames import create_small_table
from stockledger.llm import definitions, queries, search
from stockledger.llm.search import SortedLists, quantize, top_k
from tests.llm.support import run_sql
from tests.support import assert_same_rows, collect_sorted_rows


def vectors(spark, rows):
    return create_small_table(spark, rows, "vec_id long, vector array<long>")


def brute_force_top_k(query_rows, candidates, k):
    for query_id, query in query_rows:
        ranked = sorted(
            (-int(np.dot(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_top_k_breaks_ties_across_shards_and_blocks(spark):
    rows = list(
        enumerate(
            [[0, 0, 0], *np.random.default_rng(1).integers(-2, 3, (300, 3)).tolist()],
            -50,
        )
    )
    result_df = top_k(
        vectors(spark, rows[::10]), vectors(spark, rows), k=7, part_size=300
    )
    assert collect_sorted_rows(result_df) == list(
        brute_force_top_k(rows[::10], rows, 7)
    )


@pytest.mark.parametrize(
    "dimensions, spread", [(1, 3), (2, 2), (2, 1000), (5, 4), (30, 2**27)]
)
def test_single_queries_match_brute_force(dimensions, spread):
    rng = np.random.default_rng(dimensions)
    ids = rng.permutation(400)
    matrix = rng.integers(-spread, spread + 1, (400, dimensions))
    index = SortedLists(ids, matrix)
    for row in range(60):
        scores, neighbor_ids, _ = index.search(matrix[None, row], 5, ids[None, row])
        expected = brute_force_top_k(
            [(ids[row], matrix[row])], list(zip(ids, matrix)), 5
        )
        assert list(zip(neighbor_ids[0], scores[0])) == [
            result[2:] for result in expected
        ]


def test_threshold_terminates_search_early():
    matrix = np.random.default_rng(2).integers(-1000, 1000, (20_000, 2))
    *_, n_scored = SortedLists(np.arange(len(matrix)), matrix).search(
        np.array([[3, -2]]), 10, None
    )
    assert n_scored[0] < len(matrix) / 8


def test_batching_sparse_queries_does_not_increase_rows_scored():
    rng = np.random.default_rng(3)
    matrix = rng.integers(1, 1000, (20_000, 64)) * (rng.random((20_000, 64)) < 0.05)
    index = SortedLists(np.arange(len(matrix)), matrix)
    query_vectors = matrix[matrix.any(axis=1)][:52]
    scores, _, n_scored_batched = index.search(query_vectors, 10, None)
    assert n_scored_batched.tolist() == [
        index.search(query[None], 10, None)[2][0] for query in query_vectors
    ]
    assert (
        np.median(n_scored_batched) < 0.1 * len(matrix)
        and (scores == -np.sort(-query_vectors @ matrix.T)[:, :10]).all()
    )


def test_low_norm_shards_are_pruned(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = list(
        enumerate(
            (rng.normal(size=(2000, 8)) * rng.lognormal(4, 1, (2000, 1)))
            .astype(int)
            .tolist()
        )
    )
    search_inputs = []
    original_search = search._search
    monkeypatch.setattr(
        search,
        "_search",
        lambda *args: search_inputs.append(args[0]) or original_search(*args),
    )
    result_df = top_k(
        vectors(spark, rows[::50]), vectors(spark, rows), k=5, part_size=1600
    )
    assert collect_sorted_rows(result_df) == list(
        brute_force_top_k(rows[::50], rows, 5)
    )
    assert sum(df.count() for df in search_inputs) < 0.25 * 40 * 20


def test_int64_score_overflow_raises():
    with pytest.raises(OverflowError):
        SortedLists(np.arange(2), np.full((2, 2), 2**40)).search(
            np.full((1, 2), 2**40), 1, None
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1, 1]),
        (1, [1, 1]),
        (2, [5]),
        (3, None),
        (4, [1, None]),
        (None, [9, 9]),
        (5, []),
        (6, [2, 3]),
    ]
    df = vectors(spark, rows).selectExpr("*", "'x' AS shard", "'y' AS score")
    assert collect_sorted_rows(top_k(df.filter("vec_id = 1"), df)) == [
        (1, 1, 2, 5),
        (1, 2, 6, 5),
        (1, 3, 5, 0),
    ]
    assert (
        collect_sorted_rows(top_k(df, vectors(spark, [])))
        == collect_sorted_rows(top_k(vectors(spark, []), df))
        == []
    )


def test_quantize_floors_values_and_rejects_invalid_vectors(spark):
    rows = enumerate(
        [[0.5, -0.0001], None, [1.0, None], [float("nan")], [float("-inf")], []]
    )
    df = create_small_table(spark, rows, "id long, embedding array<float>")
    assert [row[1] for row in collect_sorted_rows(df, "id", quantize("embedding"))] == [
        [512, -1],
        None,
        None,
        None,
        None,
        [],
    ]


def test_nearest_vectors_query_matches_reference_sql(spark, sample_dir):
    actual = queries.nearest_vectors(spark, sample_dir).toArrow()
    assert_same_rows(actual, run_sql(sample_dir, definitions.NEAREST_VECTORS_SQL))
