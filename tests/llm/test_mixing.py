"""Test fitted domain sampling rates against their token targets and a closed-form solution."""

import random
from collections import Counter

import numpy as np
import pytest

from stockledger.frames import create_small_table
from stockledger.llm import mixing, queries
from tests.llm.support import make_documents
from tests.support import collect_sorted_rows

WORDS = {
    "code": ["def", "return", "import", "lambda"],
    "news": ["mayor", "vote", "city"],
    "poem": ["moon", "sigh"],
}
DOMAIN_BY_WORD = {word: domain for domain, words in WORDS.items() for word in words}


def labels(spark, rows):
    return create_small_table(spark, rows, "doc_id long, domain string")


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents (about 70% news, some mixing two domains) and a domain model fitted on a labelled subset."""
    rng = random.Random(1)
    domains = rng.choices(list(WORDS), [2, 7, 1], k=3000)
    vocabularies = [WORDS[domain] for domain in domains] + [
        WORDS["code"] + WORDS["news"]
    ] * 100
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randrange(10, 60)))
        for vocabulary in vocabularies
    ]
    docs = make_documents(spark, enumerate(texts))
    train_labels = labels(
        spark, [*enumerate(domains[:900]), (None, "news"), (5, None), (10**6, "unseen")]
    )
    return docs, mixing.fit_domain_model(docs, train_labels, examples_per_domain=50)


def test_expected_and_sampled_token_counts_match_targets(corpus):
    docs, model = corpus
    mixture = mixing.fit_mixture(
        docs, model, {"code": 5, "news": 3, "poem": 2, "absent": 9}, budget=0.8
    )
    result = mixing.assign_rates(docs, mixture).toArrow().to_pydict()
    tokens, rates, posteriors = (
        np.array(result[name]) for name in ("n_tokens", "rate", "posteriors")
    )
    targets = 0.8 * tokens.sum() * np.array([0.5, 0.3, 0.2])
    np.testing.assert_allclose(
        (tokens * rates) @ posteriors, targets, atol=0.001 * targets.sum()
    )
    np.testing.assert_allclose(
        (tokens * rates) @ posteriors,
        [row[3] for row in collect_sorted_rows(mixture.report)],
    )

    multipliers = np.linalg.solve(
        posteriors.T * tokens @ posteriors, targets - 0.8 * tokens @ posteriors
    )
    np.testing.assert_allclose(rates, 0.8 + posteriors @ multipliers, atol=0.02)

    sampled_tokens = Counter(
        DOMAIN_BY_WORD[word]
        for row in mixing.resample(docs, mixture).collect()
        for word in row.text.split()
    )
    np.testing.assert_allclose(
        [sampled_tokens[domain] for domain in WORDS], targets, rtol=0.1
    )


def test_rates_stay_within_bounds_when_targets_are_infeasible(corpus, caplog):
    docs, model = corpus
    mixture = mixing.fit_mixture(
        docs, model, {"poem": 9, "code": 1, "news": 0}, max_rate=2
    )
    rates = np.array(collect_sorted_rows(mixing.assign_rates(docs, mixture), "rate"))
    assert (
        (rates.min(), rates.max()) == (0, 2)
        and "out of reach" in caplog.text
        and mixture.gap > 0.5
    )
    code, news, poem = mixture.report.orderBy("domain").collect()
    assert code.expected_tokens == pytest.approx(code.target_tokens, rel=0.05)
    assert poem.expected_tokens == pytest.approx(2 * poem.available_tokens, rel=0.05)
    assert news.expected_tokens < 0.02 * news.available_tokens


def test_clipped_rates_match_projected_gradient_descent_totals(corpus):
    mixture = mixing.fit_mixture(
        *corpus, {"poem": 9, "code": 1, "news": 0}, max_rate=2, tolerance=1e-4
    )
    result = mixing.assign_rates(corpus[0], mixture).toArrow().to_pydict()
    tokens = np.array(result["n_tokens"])
    posteriors = np.array(result["posteriors"])
    targets, rates = tokens.sum() * np.array([0.1, 0, 0.9]), np.ones(len(tokens))
    for _ in range(3000):
        rates = np.clip(
            rates
            + posteriors
            @ ((targets - tokens * rates @ posteriors) / (tokens @ posteriors)),
            0,
            2,
        )
    # The optimal rates are not unique, but every optimum gives the same per-domain totals.
    actual, expected = (
        tokens * solution @ posteriors for solution in (np.array(result["rate"]), rates)
    )
    np.testing.assert_allclose(actual, expected, atol=0.002 * tokens.sum())


def test_checkpointing_between_steps_does_not_change_rates(corpus, monkeypatch):
    def fit(checkpoint_interval):
        monkeypatch.setattr(mixing, "_STEPS_PER_STORE", checkpoint_interval)
        return mixing.fit_mixture(
            *corpus, {"poem": 9, "code": 1, "news": 0}, max_rate=2
        )

    checkpointed, replayed = fit(2), fit(10**6)
    assert (
        replayed.memberships.n_steps
        == 0
        < len(checkpointed.descent.pulls) - 2
        <= checkpointed.memberships.n_steps
    )
    columns = ["doc_id", "n_tokens", "rate", "n_copies"]
    expected = collect_sorted_rows(mixing.assign_rates(corpus[0], replayed), *columns)
    np.testing.assert_allclose(
        collect_sorted_rows(mixing.fitted_rates(checkpointed), *columns),
        expected,
        atol=1e-6,
    )


def test_domain_without_weight_keeps_original_share(corpus):
    mixture = mixing.fit_mixture(*corpus, {"code": 1, "poem": 2})
    code, news, poem = mixture.report.orderBy("domain").collect()
    assert (
        news.expected_tokens == pytest.approx(news.available_tokens, rel=0.002)
        and mixture.gap <= 0.001
    )
    assert poem.expected_tokens == pytest.approx(2 * code.expected_tokens, rel=0.02)


def test_handles_edge_case_rows(spark, corpus):
    texts = [None, "", "moon sigh", "moon sigh", "city vote " * 300_000]
    docs = make_documents(spark, [(None, text) for text in texts]).selectExpr(
        "*", "'x' AS rate", "'y' AS row"
    )
    mixture = mixing.fit_mixture(docs, corpus[1], {}, budget=2, keep=["rate", "row"])
    result = collect_sorted_rows(
        mixing.assign_rates(docs, mixture), "n_tokens", "rate", "n_copies"
    )
    assert result == [(0, 0, 0), (0, 0, 0), (2, 2, 2), (2, 2, 2), (600_000, 2, 2)]
    assert collect_sorted_rows(mixing.fitted_rates(mixture).drop("posteriors")) == [
        (None, "y", *row) for row in result
    ]
    assert collect_sorted_rows(mixing.resample(docs, mixture)) == [
        (None, text, "x", "y") for text in sorted(texts[2:] * 2)
    ]


def test_handles_empty_inputs(spark, corpus):
    empty_docs = make_documents(spark, [])
    single_doc = make_documents(spark, [(1, "words")])
    assert (
        collect_sorted_rows(
            mixing.resample(
                empty_docs, mixing.fit_mixture(empty_docs, corpus[1], {"news": 1})
            )
        )
        == []
    )
    empty_model = mixing.fit_domain_model(single_doc, labels(spark, []))
    assert collect_sorted_rows(
        mixing.resample(
            single_doc, mixing.fit_mixture(single_doc, empty_model, {"news": 1})
        )
    ) == [(1, "words")]
    assert collect_sorted_rows(
        mixing.fitted_rates(mixing.fit_mixture(single_doc, empty_model, {}))
    ) == [(1, 1, [], 1, 1)]
    assert (
        collect_sorted_rows(
            mixing.fitted_rates(mixing.fit_mixture(empty_docs, corpus[1], {}))
        )
        == []
    )


def test_query_matches_production_domain_weights(spark, sample_dir):
    expected_tokens = Counter()
    for row in queries.mixing_rates(spark, sample_dir).collect():
        expected_tokens.update(
            {
                domain: row.rate * row.n_tokens * posterior
                for domain, posterior in row.membership
            }
        )
    shares = {
        domain: tokens / expected_tokens.total()
        for domain, tokens in expected_tokens.items()
    }
    assert shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.002)
