"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from stockledger import frames
from stockledger.llm import definitions, jaccard, pigeonhole, queries
from stockledger.llm.blocks import comparisons
from stockledger.llm.jaccard import JaccardJoin
from stockledger.llm.shingles import Bands, ShingleSets, compute_overlaps
from tests.llm.support import ascii_lower, make_documents, run_sql, split_words
from tests.support import assert_same_rows, collect_sorted_rows, settings


def get_shingles(text, width):
    words = split_words(ascii_lower(text or ""))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    )


def brute_force_similar_pairs(texts, width, percent):
    sets = [get_shingles(text, width) for text in texts]
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    return sets, [
        pair for pair in overlaps if pair[2] and 100 * pair[2] >= percent * pair[3]
    ]


def make_near_duplicates(seed, word_counts, cluster_size):
    """Generate clusters of near-duplicate texts with pairwise similarities on both sides of any threshold."""
    rng, texts = random.Random(seed), []
    for n_words in word_counts:
        original = [f"w{rng.randrange(10**5)}" for _ in range(n_words)]
        for _ in range(cluster_size):
            words = list(original)
            for _ in range(rng.randrange(n_words // 8 + 2)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(2)] = [
                    f"É{rng.randrange(50)}"
                ] * rng.randrange(2)
            texts.append(
                rng.choice([" ", "\n\t"]).join(words).replace("w", rng.choice("wW"))
            )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, percent, block_bytes", [(1, 85, 1), (2, 80, 4000), (4, 60, 1 << 20)]
)
def test_pairs_and_components_match_brute_force(
    spark, monkeypatch, width, percent, block_bytes
):
    texts = make_near_duplicates(
        width, [1, 3, 6, 9, 13, 20, 27, 38, 55, 75, 140], 6
    ) + make_near_duplicates(9, [30, 52], 45)
    sets, pairs = brute_force_similar_pairs(texts, width, percent)
    roots, canonical_ids = list(range(len(texts))), set(map(sets.index, sets))
    for left, right, *_ in pairs:
        low, high = sorted([roots[left], roots[right]])
        roots = [low if root == high else root for root in roots]
    n_links = np.bincount(
        [doc_id for pair in pairs for doc_id in pair[:2]], minlength=len(texts)
    )

    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        join = JaccardJoin(
            make_documents(spark, enumerate(texts)), width, percent, block_bytes
        )
        expected = list(zip(range(len(texts)), map(len, sets), roots, n_links))
        assert collect_sorted_rows(join.components(count_links=True)) == expected
        assert collect_sorted_rows(join.components()) == [row[:3] for row in expected]
        assert collect_sorted_rows(join.pairs()) == [
            pair for pair in pairs if canonical_ids.issuperset(pair[:2])
        ]


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join([*words, f"page{i}"]) for i in range(3000)] + [
        " ".join(words[:85])
    ]
    comparison_dfs = []
    monkeypatch.setattr(
        jaccard,
        "comparisons",
        lambda *args: comparison_dfs.append(comparisons(*args)) or comparison_dfs[0],
    )
    components = JaccardJoin(
        make_documents(spark, enumerate(texts)), block_bytes=20_000
    ).components(count_links=True)
    assert (
        collect_sorted_rows(components, "component_id", "n_links") == [(0, 3000)] * 3001
    )
    assert comparison_dfs[0].selectExpr("sum(size(sets))").first()[0] < 1.1 * len(texts)


def test_comparisons_scale_near_linearly_for_templated_pages(spark, monkeypatch):
    def make_page(page_id, n_changed):
        changed_positions = random.Random(page_id).sample(range(200), n_changed)
        return " ".join(
            f"p{page_id}x{pos}" if pos in changed_positions else f"w{pos}"
            for pos in range(200)
        )

    def count_comparisons(n_pages):
        texts = [
            make_page(page_id, 2 if page_id % 100 else 4) for page_id in range(n_pages)
        ]
        comparison_dfs = []
        monkeypatch.setattr(
            jaccard,
            "comparisons",
            lambda *args: comparison_dfs.append(comparisons(*args))
            or comparison_dfs[-1],
        )
        result = JaccardJoin(
            make_documents(spark, enumerate(texts)), 4, 85, block_bytes=50_000
        ).components()
        intersection_sizes, union_sizes = compute_overlaps(
            pa.array(texts), 4, slice(0, n_pages), slice(0, n_pages)
        )
        roots = np.arange(n_pages)
        adjacency = 100 * intersection_sizes >= 85 * union_sizes
        while (
            roots != (min_roots := np.where(adjacency, roots, n_pages).min(axis=1))
        ).any():
            roots = min_roots
        assert collect_sorted_rows(result, "doc_id", "component_id") == list(
            enumerate(roots)
        )
        set_counts = frames.union_by_name(comparison_dfs).selectExpr(
            "size(sets) AS n", "size(filter(sets, s -> s.on_right)) AS n_right"
        )
        return sum(
            n_right * (n - n_right) if n_right else n * (n - 1) / 2
            for n, n_right in set_counts.collect()
        )

    small_count = count_comparisons(1000)
    large_count = count_comparisons(2000)
    assert large_count < 2.4 * small_count and large_count < 0.15 * 2000 * 1999 / 2


def candidate_pairs(spark, texts, width, percent):
    sets = make_documents(spark, enumerate(texts)).selectExpr(
        "doc_id AS set_id", "1L AS n_copies", "text"
    )
    blocks, block_pairs = pigeonhole.candidate_blocks(
        sets, width, Bands(percent), block_bytes=1
    )
    ids_by_block = {}
    for set_id, block in blocks.select("set_id", "block").collect():
        ids_by_block.setdefault(block, []).append(set_id)
    candidates = (
        frozenset(pair)
        for left, right in block_pairs.collect()
        for pair in product(ids_by_block[left], ids_by_block[right])
    )
    return {pair for pair in candidates if len(pair) == 2}


def test_deletion_neighbourhoods_find_all_pairs_when_shared_posting_lists_are_expensive(
    spark, monkeypatch
):
    monkeypatch.setattr(pigeonhole, "NEIGHBOURHOOD_COST", 1)
    boilerplate = " ".join(f"p{i}" for i in range(60))
    texts = [
        f"{boilerplate} {body}" for body in make_near_duplicates(10, range(8, 40), 5)
    ]
    assert {
        frozenset(pair[:2]) for pair in brute_force_similar_pairs(texts, 2, 85)[1]
    } <= candidate_pairs(spark, texts, 2, 85)


def test_shared_boilerplate_produces_few_candidate_pairs(spark):
    boilerplate = " ".join(f"p{i}" for i in range(400))
    texts = [
        boilerplate + "".join(f" d{doc_id}w{i}" for i in range(110))
        for doc_id in range(150)
    ]
    assert len(candidate_pairs(spark, texts, 1, 85)) < 0.05 * 150 * 149 / 2


def test_skips_cost_based_allocation_for_block_local_posting_lists(spark, monkeypatch):
    base_texts = [
        " ".join(f"f{cluster_id}w{i}" for i in range(120)) for cluster_id in range(30)
    ]
    texts = [f"{text} end{suffix}" for text in base_texts for suffix in range(3)]
    input_counts = []
    allocate = pigeonhole._allocate
    monkeypatch.setattr(
        pigeonhole,
        "_allocate",
        lambda *args: input_counts.append(args[0].count()) or allocate(*args),
    )
    assert (
        collect_sorted_rows(
            JaccardJoin(make_documents(spark, enumerate(texts))).pairs()
        )
        == brute_force_similar_pairs(texts, 5, 80)[1]
    )
    assert input_counts == [0]


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_similar_sets_meet_minimum_signature_matches(percent):
    texts = make_near_duplicates(11, range(1, 90, 4), 12)
    bands = Bands(percent)
    shingle_sets = ShingleSets.of(pa.array(texts), 1)
    signatures = {
        is_guest: bands.signatures(shingle_sets, is_guest) for is_guest in (False, True)
    }
    for pair in brute_force_similar_pairs(texts, 1, percent)[1]:
        for left, right in (pair[:2], pair[1::-1]):
            right_values = np.concatenate(
                [sigs.value[sigs.owner == right] for sigs in signatures.values()]
            )
            matches = {
                is_guest: np.isin(sigs.value[sigs.owner == left], right_values).sum()
                for is_guest, sigs in signatures.items()
            }
            assert any(
                matches[is_guest]
                >= bands.min_matches(shingle_sets.sizes, is_guest)[left]
                for is_guest in signatures
            )


@pytest.mark.parametrize("width", [1, 9])
def test_overlaps_are_exact_for_common_and_rare_shingles(width):
    texts = make_near_duplicates(12, [200], 40) + make_near_duplicates(
        13, range(5, 45), 2
    )
    sets = [get_shingles(text, width) for text in texts]
    intersection_sizes, union_sizes = compute_overlaps(
        pa.array(texts), width, slice(0, 90), slice(20, 120)
    )
    assert intersection_sizes.tolist() == [
        [len(left & right) for right in sets[20:]] for left in sets[:90]
    ]
    assert union_sizes.tolist() == [
        [len(left | right) for right in sets[20:]] for left in sets[:90]
    ]


def test_handles_edge_case_rows_and_pair_at_exact_threshold(spark):
    long_text = " ".join(map(str, range(300_000)))
    rows = [
        *[(1, "a b c d e f g h i")] * 2,
        (2, "a b c d e f g h"),
        (3, "a b c d e f g"),
        (3, "a shorter text"),
        (4, "Two words"),
        (5, "two\nwords"),
        *[(6, None), (7, ""), (8, " "), (None, "two words")],
        *[(9, long_text), (10, long_text + " more")],
    ]
    docs = make_documents(spark, rows).selectExpr(
        "*", "'x' AS set_id", "'y' AS component_id"
    )
    join = JaccardJoin(docs)
    assert collect_sorted_rows(join.components(count_links=True)) == [
        *[(1, 5, 1, 1), (2, 4, 1, 1), (3, 3, 3, 0), (4, 1, 4, 1), (5, 1, 4, 1)],
        *[
            (6, 0, 6, 0),
            (7, 0, 7, 0),
            (8, 0, 8, 0),
            (9, 299_996, 9, 1),
            (10, 299_997, 9, 1),
        ],
    ]
    assert collect_sorted_rows(join.membership().filter("doc_id != set_id")) == [
        (5, 1, 4)
    ]
    expected = [rows[i] for i in (10, 0, 3, 5, 7, 8, 9, 11)]
    assert collect_sorted_rows(join.deduplicated()) == [
        (*row, "x", "y") for row in expected
    ]


def test_handles_empty_input(spark):
    join = JaccardJoin(make_documents(spark, []))
    assert (
        collect_sorted_rows(join.components())
        == collect_sorted_rows(join.pairs())
        == collect_sorted_rows(join.deduplicated())
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.near_duplicates(spark, sample_dir).toArrow()
    assert_same_rows(result, run_sql(sample_dir, definitions.NEAR_DUPLICATES_SQL))
