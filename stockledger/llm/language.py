"""Hierarchical language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear SVMs over byte n-gram profiles. Training a classifier on just two related languages
lets it focus on the features that distinguish them.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.frames import create_small_table
from stockledger.llm.buffers import as_matrix, matrix_to_list_array, make_text_udf
from stockledger.llm.profiles import ngram_profile, compute_ngram_profiles
from stockledger.llm.rows import label_counts, sample_per_label, with_struct_fields

_log = logging.getLogger(__name__)

UNDETERMINED = "und"

# ISO 639-1 codes by family. All unlisted labels are grouped into one additional family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo_iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo_polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_PROFILE_BITS = 12
_LETTER = r"\p{L}"
# Maps an SVM margin of 1 to 98% confidence.
_LOG_ODDS_PER_MARGIN = 4.0

Side = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages, grouped by family, and the SVM weights for each pair of classes."""

    families: list[Side]
    machines: dict[tuple[Side, Side], np.ndarray]

    def _tournament(
        self, features: np.ndarray, classes: list[Side]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top class by one-vs-one votes and its lowest pairwise confidence, which also breaks ties."""
        votes = np.zeros((len(classes), len(features)))
        min_confidence = np.ones((len(classes), len(features)))
        for i, j in combinations(range(len(classes)), 2):
            margin = (features * self.machines[classes[i], classes[j]]).sum(
                axis=1, dtype=np.float64
            )
            for k, class_margin in ((i, margin), (j, -margin)):
                votes[k] += class_margin > 0
                min_confidence[k] = np.minimum(
                    min_confidence[k],
                    0.5 + 0.5 * np.tanh(0.5 * _LOG_ODDS_PER_MARGIN * class_margin),
                )
        predictions = (2 * votes + min_confidence).argmax(axis=0)
        return predictions, min_confidence[predictions, np.arange(len(features))]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            has_letter = np.asarray(
                pc.match_substring_regex(texts, _LETTER).fill_null(False)
            )
            features = compute_ngram_profiles(texts, _PROFILE_BITS)
            family_ids, family_score = self._tournament(features, self.families)
            for family_id, family in enumerate(self.families):
                rows = np.flatnonzero(has_letter & (family_ids == family_id))
                predictions, score = self._tournament(features[rows], _members(family))
                languages[rows], scores[rows] = (
                    np.array(family, object)[predictions],
                    family_score[rows] * score,
                )
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )


def _members(family: Side) -> list[Side]:
    return [(language,) for language in family]


def fit_svm(
    features: np.ndarray, signs: np.ndarray, cost: float, tolerance: float = 0.01
) -> np.ndarray:
    """Fit linear SVM weights with squared hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    hessian = features @ features.T
    hessian *= signs
    hessian *= signs[:, None]
    hessian[np.diag_indices(len(signs))] += 0.5 / cost
    duals = np.zeros(len(signs))
    gradient = np.full(len(signs), -1.0)
    rng = np.random.default_rng(0)
    while len(
        unconverged := np.flatnonzero(
            (gradient < -tolerance) | (duals > 0) & (gradient > tolerance)
        )
    ):
        for row in rng.permutation(unconverged):
            step = max(-duals[row], -gradient[row] / hessian[row, row])
            duals[row] += step
            gradient += step * hessian[row]
    return (duals * signs).astype(features.dtype) @ features


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    examples_per_side: int = 1000,
    max_languages: int = 200,
    cost: float = 10.0,
) -> LanguageModel:
    """Train a language classifier on rows that have a ``lang`` label and at least one letter in ``text``.

    Each pairwise SVM is fitted in its own task, on the full text of at most ``examples_per_side`` documents per
    class. Documents are sampled by a hash of ``doc_id`` and text, and duplicate rows count once. If there are no
    usable rows, the returned model is empty.
    """
    usable_docs = docs.filter(F.col("text").rlike(_LETTER)).select(
        "doc_id", "lang", "text"
    )
    counts = label_counts(usable_docs, "lang", max_languages)
    family_by_lang = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    langs_by_family: dict[str | None, Side] = {}
    for language in counts:
        langs_by_family[family_by_lang.get(language)] = (
            *langs_by_family.get(family_by_lang.get(language), ()),
            language,
        )
    observed_families = list(langs_by_family.values())
    pairs = [
        pair
        for classes in (observed_families, *map(_members, observed_families))
        for pair in combinations(classes, 2)
    ]
    if not pairs:
        return LanguageModel(observed_families, {})

    assignments = [
        (pair_id, language, sign, max(1, examples_per_side // len(side)))
        for pair_id, pair in enumerate(pairs)
        for side, sign in zip(pair, (1, -1))
        for language in side
    ]
    examples = (
        sample_per_label(usable_docs, "lang", counts, examples_per_side)
        .select("lang", "place", ngram_profile("text", _PROFILE_BITS).alias("features"))
        .join(
            F.broadcast(
                create_small_table(
                    docs.sparkSession,
                    assignments,
                    "duel int, lang string, sign int, quota int",
                )
            ),
            "lang",
        )
        .filter(F.col("place") <= F.col("quota"))
    )

    def fit_pair(group: pa.Table) -> pa.Table:
        weights = fit_svm(as_matrix(group["features"]), group["sign"].to_numpy(), cost)
        return pa.table(
            {"duel": group["duel"][:1], "weights": matrix_to_list_array(weights[None])}
        )

    # Sort the examples so that training is deterministic.
    sorted_examples = examples.repartition("duel").sortWithinPartitions(
        "duel", "lang", "place"
    )
    fitted = (
        sorted_examples.groupBy("duel")
        .applyInArrow(fit_pair, "duel int, weights array<float>")
        .toArrow()
        .sort_by("duel")
    )
    return LanguageModel(
        observed_families, dict(zip(pairs, as_matrix(fitted["weights"]), strict=True))
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, computed from each row's full ``text`` without a shuffle.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model is empty.
    Exact ties resolve to the language that sorts first. Duplicate rows are preserved and get the same prediction, and
    empty input returns no rows. Existing columns with the same names are overwritten.
    """
    predict_udf = make_text_udf(model.predict, "lang_pred string, score double")
    return with_struct_fields(docs, predict_udf("text"), ["lang_pred", "score"])


def filter_by_confidence(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4, strict: bool = True
) -> DataFrame:
    """Return the rows, unchanged, whose text contains a letter and scores at least ``min_score``.

    The score only compares known languages, so it does not distinguish text from noise. An empty model cannot
    reject any text that contains a letter. If such text exists, ``ValueError`` is raised when ``strict`` is set;
    otherwise all such rows are kept and a warning is logged.
    """
    if not model.families:
        docs_with_letters = docs.filter(F.col("text").rlike(_LETTER))
        if not docs_with_letters.isEmpty():
            message = "no language was learned, as no text has a lang; pass a model that was fitted elsewhere"
            if strict:
                raise ValueError(message)
            _log.warning("Keeping every text with a letter: %s", message)
        return docs_with_letters
    score_udf = make_text_udf(
        lambda texts: model.predict(texts).field("score"), "double"
    )
    return docs.filter(score_udf("text") >= max(min_score, np.finfo(float).tiny.item()))
