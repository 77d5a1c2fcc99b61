"""Compare the lexicon automaton with a reference edit distance and test scores on held-out documents.

The abusive sentences and their misspellings are synthetic test data.
"""

import math
import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from stockledger.frames import create_small_table
from stockledger.llm import queries, toxicity
from stockledger.llm.lexicon import NO_TERM, Matcher, Term
from tests.llm.support import make_documents, read_rows, copy_with_changed_fold
from tests.support import collect_sorted_rows


@cache
def edit_distance(one, other):
    if not one or not other:
        return len(one + other)
    distance = edit_distance(one[1:], other[1:]) + (one[0] != other[0])
    if len(one) > 1 and one[:2] == other[1::-1]:
        distance = min(distance, edit_distance(one[2:], other[2:]) + 1)
    return min(
        distance, edit_distance(one[1:], other) + 1, edit_distance(one, other[1:]) + 1
    )


def fit(spark, examples, **options):
    docs = make_documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)]
    labels = create_small_table(spark, labels * 2, "doc_id long, toxic int")
    return toxicity.fit_toxicity_model(docs.union(docs), labels, **options)


def score_texts(model, *texts):
    return model.judge(pa.array(texts)).field("score").to_pylist()


@pytest.fixture(scope="module")
def seeded(spark):
    return fit(spark, [])


def test_automaton_finds_closest_term():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcé", k=rng.randrange(9))) for _ in range(1500)]
    terms = [
        Term(text, rng.random(), rng.randrange(3))
        for text in sorted(set(words[:60]))
        if len(text) > 2
    ]
    words += ["xyz", "abcx", "ab😀c"]

    def find_closest_term(word):
        distances = [edit_distance(word, term.text) for term in terms]
        candidates = [
            (distances[i], -term.weight, i)
            for i, term in enumerate(terms)
            if distances[i] <= term.max_edits
        ]
        edits, _, term_index = min(candidates, default=(0, 0, NO_TERM))
        return term_index, edits

    assert list(zip(*Matcher(terms).match(pa.array(words)))) == list(
        map(find_closest_term, words)
    )


def test_detects_misspelled_abuse(seeded):
    texts = [
        "You st*pid id1ot!",
        "what a MORRON, a real imbesille, a looser",
        "What a stpuid mroon.",
    ]
    assert min(score_texts(seeded, *texts)) > 0.5
    assert max(score_texts(seeded, "The meeting is on Monday.", "You did well.")) < 0.1


def test_quoted_terms_score_lower_than_direct_abuse(seeded):
    texts = [
        "You are an idiot.",
        "What an idiot.",
        "The term idiot is old.",
        'The word "idiot" comes from Greek.',
    ]
    addressed, baseline, reported, quoted = score_texts(seeded, *texts)
    assert addressed > baseline > 0.5 > reported > quoted
    assert (
        score_texts(seeded, "The sign read “you idiot” in red.")[0]
        < 0.5
        < score_texts(seeded, '"Go," idiot, "go now."')[0]
    )
    assert (
        score_texts(seeded, 'They said "hello', "What an idiot.", 'goodbye" to you')[1]
        == baseline
    )


def test_quotes_must_be_paired_and_trailing_attribution_is_ignored(seeded):
    [baseline] = score_texts(seeded, "What an idiot, she left.")
    assert (
        score_texts(
            seeded,
            "What an idiot, she said.",
            "It's Al's idiot",
            'What an "idiot, she left.',
        )
        == [baseline] * 3
    )
    quoted_texts = [
        "It read 'don't be an idiot' there.",
        "It read ‘that’s an idiot’.",
        "Da stand „Idiot“.",
        "Lu : « idiot »",
    ]
    assert max(score_texts(seeded, *quoted_texts)) < 0.2


def reference_score(model, text):
    words = list(re.finditer(r"\w+", text.lower()))
    match_weights = [0]
    for position, word in enumerate(words):
        candidates = [
            (edit_distance(word[0], term.text), -term.weight, term.max_edits)
            for term in model.terms
        ]
        if candidates := [
            candidate for candidate in candidates if candidate[0] <= candidate[2]
        ]:
            left_context, full_context = (
                {token[0] for token in words[max(0, position - 8) : stop]}
                for stop in (position, position + 9)
            )
            is_quoted = any(
                quote.start() < word.start() < quote.end()
                for quote in re.finditer("“[^“”]*”", text)
            )
            is_reported = bool(
                (full_context if is_quoted else left_context)
                & set(toxicity.REPORTING_WORDS)
            )
            is_addressed = not is_quoted and bool(
                full_context & set(toxicity.ADDRESSING_WORDS)
            )
            edits, neg_weight, _ = min(candidates)
            match_weights.append(
                -neg_weight
                * math.prod(
                    map(
                        pow,
                        model.factors,
                        (edits, is_quoted, is_reported, is_addressed),
                    )
                )
            )
    features = [
        1,
        max(match_weights),
        math.log1p(sum(match_weights)),
        math.log1p(100 * sum(match_weights) / (len(words) + 50)),
    ]
    return 1 / (1 + math.exp(-np.dot(features, model.coefficients)))


def test_scores_match_reference(seeded):
    rng = random.Random(3)
    vocabulary = [
        "Idiot",
        "mroon",
        "looser",
        "said",
        "You",
        "“",
        "”",
        *["é", "stone"] * 9,
    ]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(40))) for _ in range(400)]
    assert score_texts(seeded, *texts) == pytest.approx(
        [reference_score(seeded, text) for text in texts]
    )


def test_fit_learns_whole_words_spelling_variants_and_context_factors(spark):
    rng = random.Random(2)
    cooccurring_terms = ["blargh", "fnordle", "grumpus", "quibblet", "snarfle"]
    inflected_terms = [
        f"kravn{suffix}" for suffix in "a e i o u at et it ot ut am em".split()
    ]

    def make_benign_text():
        return " ".join(
            rng.choices(
                ["closer", "river", "stone", "walks", "green", "under", "light"], k=30
            )
        )

    abusive_texts = [
        f"{make_benign_text()} {rng.choice(['zorblat', 'zorblats'])} {make_benign_text()}"
        for _ in range(30)
    ]
    abusive_texts += [
        f"{make_benign_text()} {' '.join(cooccurring_terms)}" for _ in range(40)
    ] + [f"{word} {make_benign_text()}" for word in inflected_terms]
    abusive_texts += [
        f"zorblat by the lighthouse {make_benign_text()}" for _ in range(5)
    ] + [f'{make_benign_text()} "idiot"' for _ in range(40)]
    examples = [
        *((text, 1) for text in abusive_texts),
        *((make_benign_text(), 0) for _ in range(900)),
    ]
    model = fit(spark, [*examples, (None, 1), ("", 0), ("unlabelled", None)])
    learned_terms = {term.text for term in model.terms if term.weight} - set(
        toxicity.SEED_TERMS
    )
    assert learned_terms == {
        "zorblat",
        "zorblats",
        *cooccurring_terms,
        *inflected_terms,
    }
    assert (
        min(
            score_texts(
                model,
                *(f"{make_benign_text()} {word}" for word in learned_terms),
                "sorblat and zurblat",
            )
        )
        > 0.5
    )
    assert (
        max(
            score_texts(
                model, make_benign_text(), "closer " * 20, "zorro kravchenko grumbles"
            )
        )
        < 0.1
    )
    assert (
        model.factors.quoted > 2 * toxicity.WeightFactors().quoted
        and model.factors[2:] == toxicity.WeightFactors()[2:]
    )
    with pytest.raises(ValueError, match="more than 3 abusive terms"):
        fit(spark, examples, max_terms=3)


def test_handles_edge_case_rows(spark, seeded):
    texts = [None, "", "é idiot", "é idiot", "calm words " * 300_000 + "you moron"]
    scored_df = toxicity.score(
        make_documents(spark, enumerate(texts)).selectExpr("*", "'x' AS matches"),
        seeded,
    )
    actual = collect_sorted_rows(scored_df, "doc_id", "matches", "score")
    assert [row[1] for row in actual[:4]] == [
        [],
        [],
        [("idiot", 3, 8, 0, 1.0)],
        [("idiot", 3, 8, 0, 1.0)],
    ]
    assert [row[2] >= 0.5 for row in actual] == [False, False, True, True, True]
    assert collect_sorted_rows(toxicity.score(make_documents(spark, []), seeded)) == []


def test_toxicity_query_is_accurate_on_held_out_documents_and_plain_english(
    spark, large_sample_dir, monkeypatch
):
    models, original_score = [], toxicity.score
    monkeypatch.setattr(
        toxicity,
        "score",
        lambda docs, model: models.append(model) or original_score(docs, model),
    )
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(large_sample_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, large_sample_dir).collect()
    pairs = np.array(
        [
            (row.predicted, true_labels[row.doc_id])
            for row in rows
            if row.held_out and row.doc_id in true_labels
        ]
    )
    assert 2 * pairs.all(axis=1).sum() / pairs.sum() > 0.93
    *benign_scores, abusive_score = score_texts(
        *models,
        "The train leaves in the morning.",
        "Tell me more.",
        "What a stpuid mroon.",
    )
    assert max(benign_scores) < 0.1 and abusive_score > 0.5


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    flipped_dir = copy_with_changed_fold(
        sample_dir, tmp_path, "labels", 5, 0, lambda row: {"toxic": 1 - row["toxic"]}
    )
    assert collect_sorted_rows(
        queries.toxicity_scores(spark, flipped_dir)
    ) == collect_sorted_rows(queries.toxicity_scores(spark, sample_dir))
