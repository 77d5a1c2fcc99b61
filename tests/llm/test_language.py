"""Test language identification on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stockledger.llm import language, queries
from stockledger.llm.profiles import compute_ngram_profiles
from tests.llm.support import make_documents, read_rows, copy_with_changed_fold
from tests.support import collect_sorted_rows

# Synthetic syllables. The two Scandinavian sets differ by a single syllable, as do the two Iberian sets.
SYLLABLES = {
    "da": ["sk", "en", "et", "or", "ig", "ud"],
    "no": ["sk", "en", "et", "or", "ig", "ut"],
    "es": ["la", "mo", "da", "ri", "po", "ción"],
    "pt": ["la", "mo", "da", "ri", "po", "ção"],
    "xx": ["ко", "ра", "ни"],
}


def generate_documents(seed, count):
    rng = random.Random(seed)
    for doc_id in range(count):
        lang = rng.choice(list(SYLLABLES))
        yield doc_id, " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(25)
        ), lang


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "zz"), (1000, "123", "zz"), (1001, "no label", None)]
    docs = make_documents(
        spark, [*generate_documents(1, 1000), *invalid_rows], "lang string"
    )
    return language.fit_language_model(docs, examples_per_side=60)


def test_fits_svms_between_and_within_language_families(model):
    assert model.families == [("da", "no"), ("es", "pt"), ("xx",)]
    assert len(model.machines) == 3 + 1 + 1 and (("da",), ("no",)) in model.machines


def test_distinguishes_closely_related_languages(spark, model):
    result = language.identify(
        make_documents(spark, generate_documents(2, 300), "lang string"), model
    ).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in result)


def test_predictions_match_reference_one_vs_one_voting(model):
    def predict_one_vs_one(features, classes):
        def compute_margins(label):
            pairs = [
                pair
                for pair in model.machines
                if label in pair and {*pair} <= {*classes}
            ]
            return [
                float(features @ model.machines[pair]) * (-1) ** pair.index(label)
                for pair in pairs
            ] or [np.inf]

        best = max(
            classes,
            key=lambda label: (
                sum(margin > 0 for margin in compute_margins(label)),
                min(compute_margins(label)),
            ),
        )
        return best, 1 / (1 + np.exp(-4 * min(compute_margins(best))))

    rng = random.Random(4)
    syllables = sorted(
        {
            syllable
            for lang_syllables in SYLLABLES.values()
            for syllable in lang_syllables
        }
    )
    texts = pa.array([" ".join(rng.choices(syllables, k=8)) for _ in range(200)])
    for features, prediction in zip(
        compute_ngram_profiles(texts, 12), model.predict(texts).to_pylist()
    ):
        family, family_score = predict_one_vs_one(features, model.families)
        (lang,), score = predict_one_vs_one(features, [(member,) for member in family])
        assert prediction == {
            "lang_pred": lang,
            "score": pytest.approx(family_score * score, abs=1e-5),
        }


def test_breaks_ties_alphabetically():
    zero_weight_model = language.LanguageModel(
        [("da", "no")], {(("da",), ("no",)): np.zeros(1 << 12)}
    )
    assert zero_weight_model.predict(pa.array(["ord"])).to_pylist() == [
        {"lang_pred": "da", "score": 0.5}
    ]


def test_handles_edge_case_rows(spark, model):
    texts = [None, "", "12 + 3 😀", "кора", "кора", "lamo " * 20 + "корани " * 400_000]
    docs = make_documents(spark, enumerate(texts)).selectExpr(
        "*", "'x' AS score", "'y' AS _record"
    )
    result = collect_sorted_rows(
        language.identify(docs, model), "doc_id", "lang_pred", "score", "_record"
    )
    assert result[:3] == [(doc_id, "und", 0, "y") for doc_id in range(3)]
    assert [row[1] for row in result[3:]] == ["xx"] * 3 and result[3][2] == result[4][2]
    assert collect_sorted_rows(
        language.filter_by_confidence(docs, model), "doc_id", "score"
    ) == [(3, "x"), (4, "x"), (5, "x")]
    assert (
        collect_sorted_rows(language.identify(make_documents(spark, []), model)) == []
    )


@pytest.mark.parametrize(
    "known, expected", [([], ("und", 0)), ([(1, "some words", "en")], ("en", 1))]
)
def test_fits_model_with_zero_or_one_language(spark, known, expected):
    model = language.fit_language_model(make_documents(spark, known, "lang string"))
    assert collect_sorted_rows(
        language.identify(make_documents(spark, [(1, "text")]), model),
        "lang_pred",
        "score",
    ) == [expected]


def test_svm_minimizes_squared_hinge_loss():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(200, 5))
    labels = np.sign(features[:, 0] + rng.normal(size=200))
    weights = language.fit_svm(features, labels, cost=0.5, tolerance=1e-8)
    slack = np.maximum(0, 1 - labels * (features @ weights))
    np.testing.assert_allclose(weights, (slack * labels) @ features, atol=1e-5)


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    result = queries.languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out
    ]
    assert (
        len(result) == len(true_labels)
        and 0.2 < len(is_correct) / len(result) < 0.3
        and np.mean(is_correct) > 0.97
    )
    relabelled_dir = copy_with_changed_fold(
        sample_dir, tmp_path, "documents", 4, 2, lambda row: {"lang": "xx"}
    )
    assert sorted(queries.languages(spark, relabelled_dir).collect()) == sorted(result)
