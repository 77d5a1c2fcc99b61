"""Test importance resampling against a reference that builds and hashes each n-gram individually."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stockledger.llm import definitions, queries
from stockledger.llm.importance import ImportanceSampler
from stockledger.llm.ngrams import hashed_features
from tests.llm.support import ascii_lower, make_documents, run_sql
from tests.support import assert_same_rows, collect_sorted_rows


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))


def hash_ngrams(text, max_words=2, n_buckets=10_000):
    words = tokenize(text)
    ngrams = (
        words[start : start + size]
        for size in range(1, max_words + 1)
        for start in range(len(words) - size + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]


def smoothed_counts(texts):
    return np.bincount(
        [bucket for text in texts for bucket in hash_ngrams(text)] + list(range(10_000))
    ).tolist()


def reference_sample(rows, target_texts, percent, min_words):
    source_counts = smoothed_counts(text for _, text in rows)
    target_counts = smoothed_counts(target_texts)
    source_total = sum(source_counts)
    target_total = sum(target_counts)
    scored = []
    log_ratios = [
        math.floor(1000 * math.log(n_target * source_total / (n_source * target_total)))
        for n_source, n_target in zip(source_counts, target_counts)
    ]
    for doc_id, text in set(rows):
        features = hash_ngrams(text)
        weight = sum(log_ratios[bucket] for bucket in features) // max(len(features), 1)
        id_hash = int(
            hashlib.sha256(
                f"7:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        scored.append(
            (
                len(tokenize(text)) < min_words,
                -score,
                doc_id is None,
                doc_id,
                len(features),
                weight,
                score,
            )
        )
    n_sampled = percent * sum(not row[0] for row in scored) // 100
    return [
        (*row[3:], rank if rank <= n_sampled else None)
        for rank, row in enumerate(sorted(scored), 1)
    ]


@pytest.mark.parametrize("max_words, n_buckets", [(1, 7), (2, 10_000), (4, 1 << 22)])
def test_hashed_features_match_reference_ngram_hashes(max_words, n_buckets):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aAb9 ,_\n\0àÉ \u0085😀", k=rng.randrange(40)))
        for _ in range(500)
    ]
    texts += [None, "", "a a a a", "x" * 70_000 + " y " + "z" * 300]
    result = hashed_features(pa.array(texts), max_words, n_buckets)
    assert [
        part.tolist() for part in np.split(result.buckets, result.bounds[1:-1])
    ] == [hash_ngrams(text, max_words, n_buckets) for text in texts]
    assert result.n_words.tolist() == [len(tokenize(text)) for text in texts]


def test_texts_without_words_have_no_features():
    assert hashed_features(pa.array([None, "", "?!"]), 2, 10).bounds.tolist() == [
        0,
        0,
        0,
        0,
    ]


def test_sample_matches_reference_with_edge_cases_and_ties(spark):
    rng = random.Random(2)

    def generate_text(vocabulary):
        return " ".join(rng.choices(vocabulary.split(), k=rng.randrange(12)))

    rows = [
        (i, generate_text("Red green blue sum" if i % 2 else "sum root prime red"))
        for i in range(900)
    ]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "root prime sum root"),
        (-3, "sum root " * 150_000),
    ]
    rows += [(-4, "sum root sum")] * 2
    target_texts = [None, *(generate_text("sum root prime") for _ in range(400))]
    docs = make_documents(spark, rows).selectExpr(
        "*", "'x' AS weight", "'y' AS rank", "'z' AS text_hash"
    )
    sampler = ImportanceSampler(docs, make_documents(spark, enumerate(target_texts)))
    expected = reference_sample(rows, target_texts, percent=40, min_words=3)
    result = sampler.draw(percent=40, min_words=3)
    assert Counter(
        collect_sorted_rows(result, "doc_id", "n_features", "weight", "score", "rank")
    ) == Counter(expected)

    sampled_scores = {row[0]: row[3] for row in expected if row[4]}
    assert len(set(sampled_scores.values())) < len(sampled_scores)
    assert sum(doc_id % 2 == 0 for doc_id in sampled_scores if doc_id) > 0.7 * len(
        sampled_scores
    )
    expected_sample = [
        (*row, "x", "y", "z") for row in rows if row[0] in sampled_scores
    ]
    assert Counter(
        collect_sorted_rows(sampler.resample(percent=40, min_words=3))
    ) == Counter(expected_sample)


def test_handles_empty_inputs(spark):
    empty_docs = make_documents(spark, [])
    rows = [(1, "one two"), (2, "two")]
    assert (
        collect_sorted_rows(
            ImportanceSampler(empty_docs, make_documents(spark, rows)).draw()
        )
        == []
    )
    result = ImportanceSampler(make_documents(spark, rows), empty_docs).draw(
        percent=100, min_words=2
    )
    assert collect_sorted_rows(
        result, "doc_id", "n_features", "weight", "score", "rank"
    ) == sorted(reference_sample(rows, [], 100, 2))


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.importance_ranks(spark, sample_dir).toArrow()
    assert_same_rows(result, run_sql(sample_dir, definitions.IMPORTANCE_RANKS_SQL))
