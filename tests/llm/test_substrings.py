"""Compare hash-based suffix sorting with ``sorted``, and substring deduplication with a sliding-window reference."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockledger.llm import anchors, definitions, queries, substrings
from stockledger.llm.suffixes import HASH_BASE, PrefixHashes, sort_suffixes
from tests.llm.support import make_documents, run_sql
from tests.support import assert_same_rows, collect_sorted_rows, settings


def reference_dedup(rows, width):
    """Yield the document ID, removed spans and remaining bytes for each row."""
    encoded = [
        (2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(encoded):
        for start in range(len(data) - width + 1):
            min_rank_by_window.setdefault(data[start : start + width], rank)
    for (doc_id, _), (rank, data) in zip(rows, encoded):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if min_rank_by_window[data[start : start + width]] < rank:
                removal_mask[start : start + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def collect_dedup_results(docs, *size_args):
    rows = substrings.remove_spans(
        docs, substrings.find_repeated_spans(docs, *size_args)
    ).collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in rows
    )


def make_overlapping_texts(seed, n_texts):
    """Generate (doc_id, text) rows that mix random letters with substrings of earlier texts, using random IDs."""
    rng, texts = random.Random(seed), ["abcé" * 9]
    for _ in range(n_texts):
        fragments = [
            rng.choice(texts)[rng.randrange(40) :][: rng.randrange(150)]
            for _ in range(2)
        ]
        texts.append("".join(rng.choices("abcé ", k=rng.randrange(60))).join(fragments))
    return list(zip(rng.sample(range(-50, 10**6), len(texts)), texts))


def assert_sorted(data, depth, groups, base):
    result = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(groups)), depth, groups, base
    )
    keys = [(groups[start], data[start : start + depth]) for start in result.starts]
    assert keys == sorted(keys) and sorted(result.starts) == list(range(len(groups)))
    assert result.is_new.tolist() == [
        key != prev_key for key, prev_key in zip(keys, [None, *keys])
    ]
    return result


def test_binary_search_finds_longest_common_extension():
    data = bytes(random.Random(1).choices(b"ab", [20, 1], k=400))
    left_starts, right_starts = np.random.default_rng(1).integers(0, 350, (2, 2000))
    expected = [
        len(os.path.commonprefix([data[a : a + 50], data[b : b + 50]]))
        for a, b in zip(left_starts, right_starts)
    ]
    assert (
        PrefixHashes(np.frombuffer(data, np.uint8))
        .extensions(left_starts, right_starts, 50)
        .tolist()
        == expected
    )


@pytest.mark.parametrize("depth", [1, 7, 50, 130])
@pytest.mark.parametrize("base", [HASH_BASE, 1])
def test_suffix_sort_handles_hash_collisions(depth, base):
    data = bytes(random.Random(depth).choices(b"\0\xff", [9, 1], k=1500)) * 2
    result = assert_sorted(data, depth, np.arange(len(data) - depth + 1) % 3, base)
    assert result.had_collision == (base == 1 and depth > 7)


def test_suffix_sort_distinguishes_strings_that_collide_for_every_base():
    thue_morse = bytes(97 + i.bit_count() % 2 for i in range(2048))
    data = b"c" * 8 + thue_morse[1024:] + b"c" * 8 + thue_morse[:1024]
    assert PrefixHashes(np.frombuffer(data, np.uint8)).extensions(
        np.array([0]), np.array([1032]), 1032
    ) == [1032]
    assert_sorted(data, 1032, np.zeros(1033, int), HASH_BASE)


@pytest.mark.parametrize(
    "width, part_windows", [(50, substrings.PART_WINDOWS), (12, 512), (3, 1024)]
)
def test_deduplication_matches_reference(spark, width, part_windows):
    rows = make_overlapping_texts(width, 300)
    rows += [
        (doc_id, text[::-1] + rows[i + 1][1])
        for i, (doc_id, text) in enumerate(rows[:20])
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_dedup_results(
            make_documents(spark, rows), width, part_windows
        ) == Counter(reference_dedup(rows, width))


def test_partition_size_is_bounded_when_documents_share_a_passage(spark, monkeypatch):
    rng = random.Random(2)
    boilerplate = (
        "All rights reserved; no part of this may be copied without our consent."
    )
    rows = [
        (doc_id, f"{rng.getrandbits(24):b}{boilerplate}{rng.getrandbits(24):b}")
        for doc_id in range(3000)
    ]
    rows += [
        (3000, "z" * 50),
        (3001, "z" * 40_000),
        (3002, "z" * 40_000),
        (3003, "y" * 40_000),
    ]
    plans = []
    partition_results = []
    original_plan_shards = anchors._plan_shards
    original_in_parts = substrings._in_parts
    monkeypatch.setattr(substrings, "_FAN_OUT", 4)
    monkeypatch.setattr(
        anchors,
        "_plan_shards",
        lambda *args: plans.append(original_plan_shards(*args)) or plans[-1],
    )
    monkeypatch.setattr(
        substrings,
        "_in_parts",
        lambda *args: partition_results.append(original_in_parts(*args))
        or partition_results[-1],
    )
    assert collect_dedup_results(make_documents(spark, rows), 50, 1024) == Counter(
        reference_dedup(rows, 50)
    )
    assert len(plans[0][1]["anchor"]) > 0 and len(partition_results) == 2
    for spans, _ in partition_results:
        partition_sizes = spans.groupBy("part").agg(
            F.sum(F.col("stop") - F.col("start")).alias("size")
        )
        assert partition_sizes.agg(F.max("size")).first()[0] < 3 * 1024


def test_handles_edge_case_rows(spark):
    line = "".join(map(str, range(100, 117)))[:50]
    long_text = " ".join(map(str, range(60_000)))
    rows = [
        *[(5, line * 2)] * 2,
        (5, f"same id, other text: {line}"),
        *[
            (6, line[:49]),
            (7, line),
            (8, line[:25]),
            (9, line[25:]),
            (None, f"<{line}>"),
        ],
        *[(1, None), (2, ""), (11, long_text), (10, long_text[1000:-1000])],
    ]
    docs = make_documents(spark, rows).selectExpr(
        "*", *(f"'x' AS {name}" for name in ("block", "part", "removed_spans"))
    )
    actual = collect_dedup_results(docs)
    assert actual == Counter(reference_dedup(rows, 50))
    assert (
        actual[5, (), line.encode() * 2] == 2
        and actual[7, ((0, 50),), b""] == actual[None, ((1, 51),), b"<>"] == 1
    )


def test_first_byte_determines_whether_multibyte_character_is_removed(spark):
    rows = [(1, "xé-middle-ä"), (2, "y©-middle-öz"), (3, None), (4, "©-middle-ö")]
    assert collect_sorted_rows(
        substrings.deduplicate(make_documents(spark, rows), 8)
    ) == [rows[0], (2, "y©z"), (3, None), (4, "")]


def test_handles_empty_input(spark):
    assert not collect_dedup_results(make_documents(spark, []))


def test_repeated_substrings_query_matches_reference_sql(spark, sample_dir):
    actual = queries.repeated_substrings(spark, sample_dir).toArrow()
    assert_same_rows(actual, run_sql(sample_dir, definitions.REPEATED_SUBSTRINGS_SQL))
