"""Lexicon-based toxicity scoring with fuzzy matching and context weights that distinguish quotation from abuse.

The lexicon contains whole words: seed terms and terms learned from labelled documents. Each match is weighted by its
term, edit distance and context, and a logistic regression converts a document's aggregated weights into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.buffers import (
    as_matrix,
    binary_array,
    find_runs,
    list_array,
    matrix_to_list_array,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
    text_bytes,
    text_chunks,
    make_text_udf,
)
from stockledger.llm.lexicon import NO_TERM, Matcher, Term
from stockledger.llm.rows import (
    collect_at_most,
    label_counts,
    labelled_texts,
    with_struct_fields,
)
from stockledger.llm.terms import learn_terms
from stockledger.sources.scratch import materialize

# Common English insults, used to bootstrap the lexicon when there are no labels.
SEED_TERMS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "scumbag",
    "stupid",
)
# Context cues for reported speech or mentions of a word, and for second-person address.
REPORTING_WORDS = (
    "called",
    "insult",
    "phrase",
    "quote",
    "quoted",
    "reported",
    "said",
    "says",
    "slur",
    "term",
    "word",
)
ADDRESSING_WORDS = ("you", "your", "yours", "yourself", "yourselves")
WINDOW_WORDS = 8
MAX_EDITS = 2

# Matches a single-line quotation in each quote style. A single quote between two letters is an apostrophe.
QUOTATION = re.compile(
    r"""
      "(?<!\w")(?=\S) [^"\n]* "
    | '(?<!\w')(?=\S) (?:[^'\n]|(?<=\w)'(?=\w))* '(?!\w)
    | ‘ (?:[^‘’\n]|(?<=\w)’(?=\w))* ’(?!\w)
    | “ [^“”\n]* ”
    | „ [^„“”\n]* [“”]
    | « [^«»\n]* »
    """,
    re.VERBOSE,
)

# Default coefficients for ``_features`` when there are no labels. Fitting regularizes towards these values.
_PRIOR_COEFFICIENTS = (-4.0, 2.0, 2.0, 2.0)
# All combinations of (edit distance, quoted, reported, addressed).
_MATCH_KINDS = np.array(list(product(range(MAX_EDITS + 1), (0, 1), (0, 1), (0, 1))))

_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_IS_MASK = np.array([chr(byte) in "*@$!" for byte in range(256)])


class WeightFactors(NamedTuple):
    """Multipliers for a match's weight. The defaults apply without labels and serve as the prior when fitting."""

    edit: float = 0.5
    quoted: float = 0.2
    reported: float = 0.4
    addressed: float = 1.5

    def by_kind(self) -> np.ndarray:
        """Return the product of the factors for each match kind."""
        return (np.array(self) ** _MATCH_KINDS).prod(axis=1)


class _Words(NamedTuple):
    """Tokenized texts: indices into a lowercase vocabulary, with the raw bytes, word spans and text boundaries."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def _split_words(texts: pa.Array) -> _Words:
    """Tokenize into alphanumeric runs. A mask character between two alphanumerics (``st*pid``) stays in the word."""
    data, offsets = text_bytes(texts)
    is_word_byte = _IS_LETTER[data]
    # These UTF-8 lead bytes start Latin-1 symbols, general punctuation and symbols, and emoji.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        symbol_starts = np.flatnonzero(data == lead_byte)
        is_word_byte[
            concat_ranges(symbol_starts, np.full(len(symbol_starts), width))
        ] = False
    mask_positions = (
        np.flatnonzero(_IS_MASK[data[1:-1]] & is_word_byte[:-2] & is_word_byte[2:]) + 1
    )
    is_word_byte[
        mask_positions[
            ~np.isin(mask_positions, offsets) & ~np.isin(mask_positions + 1, offsets)
        ]
    ] = True
    starts, ends, bounds = find_runs(is_word_byte, offsets)
    words = binary_array(
        data[is_word_byte], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    lowered = pc.utf8_lower(words.dictionary.cast(pa.string())).dictionary_encode()
    return _Words(
        data,
        offsets,
        starts,
        ends,
        bounds,
        lowered.indices.to_numpy()[words.indices],
        lowered.dictionary,
    )


def _are_quoted(
    words: _Words, match_indices: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    quoted = np.zeros(len(match_indices), bool)
    for text_index in np.unique(text_indices):
        data, in_text = (
            words.data[words.offsets[text_index] : words.offsets[text_index + 1]],
            text_indices == text_index,
        )
        quote_bounds = [
            position
            for match in QUOTATION.finditer(data.tobytes().decode())
            for position in match.span()
        ]
        byte_offsets = words.starts[match_indices[in_text]] - words.offsets[text_index]
        char_offsets = byte_offsets - np.searchsorted(
            np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
        )
        quoted[in_text] = np.searchsorted(quote_bounds, char_offsets, "right") % 2
    return quoted


def _classify_contexts(
    words: _Words, match_indices: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each matched word's index into ``_MATCH_KINDS``, assuming an edit distance of 0.

    A match is reported if a reporting word precedes it in its window or, for a quoted match, appears anywhere in the
    window. A match is addressed if it is unquoted and its window contains a second-person word.
    """
    window_start = np.maximum(match_indices - WINDOW_WORDS, words.bounds[text_indices])
    window_stop = np.minimum(
        match_indices + WINDOW_WORDS + 1, words.bounds[text_indices + 1]
    )

    def has_cue(cues: Sequence[str], stop: np.ndarray) -> np.ndarray:
        cue_indices = np.flatnonzero(
            np.asarray(pc.is_in(words.vocabulary, pa.array(cues)))[words.codes]
        )
        return np.searchsorted(cue_indices, stop) > np.searchsorted(
            cue_indices, window_start
        )

    quoted = _are_quoted(words, match_indices, text_indices)
    reported = has_cue(REPORTING_WORDS, np.where(quoted, window_stop, match_indices))
    addressed = has_cue(ADDRESSING_WORDS, window_stop) & ~quoted
    return 4 * quoted + 2 * reported + addressed


class _Matches(NamedTuple):
    """Word count per text, plus each match's text index, term index, byte span, edit distance and context code."""

    n_words: np.ndarray
    text: np.ndarray
    term: np.ndarray
    start: np.ndarray
    end: np.ndarray
    edits: np.ndarray
    context: np.ndarray


def _aggregate_match_weights(matches: _Matches, weights: np.ndarray) -> np.ndarray:
    """Return one row per text: word count, maximum weight per match kind, then total weight per match kind."""
    max_weights, total_weights = np.zeros((2, len(matches.n_words), len(_MATCH_KINDS)))
    indices = matches.text, 8 * matches.edits + matches.context
    np.maximum.at(max_weights, indices, weights)
    np.add.at(total_weights, indices, weights)
    return np.column_stack([matches.n_words, max_weights, total_weights])


def _features(evidence: np.ndarray, factors: WeightFactors) -> np.ndarray:
    """Build features per text: intercept, maximum weight, and log1p of total and smoothed per-100-word weight."""
    max_weights, total_weights = (
        part * factors.by_kind() for part in np.hsplit(evidence[:, 1:], 2)
    )
    total = total_weights.sum(axis=1)
    density = 100 * total / (evidence[:, 0] + 50)
    return np.column_stack(
        [
            np.ones(len(evidence)),
            max_weights.max(axis=1),
            np.log1p(total),
            np.log1p(density),
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with the factors and coefficients that score its matches. Zero-weight terms are benign near matches."""

    terms: list[Term]
    factors: WeightFactors = WeightFactors()
    coefficients: Sequence[float] = _PRIOR_COEFFICIENTS

    @cached_property
    def matcher(self) -> Matcher:
        """The lexicon's matching automaton, built lazily in each task."""
        return Matcher(self.terms)

    def find(self, texts: pa.Array) -> _Matches:
        """Find all matches of the lexicon's positive-weight terms in the texts."""
        words = _split_words(texts)
        term_indices, edits = self.matcher.match(words.vocabulary)
        is_harmful = np.array([*(term.weight > 0 for term in self.terms), False])
        match_indices = np.flatnonzero(
            ((term_indices != NO_TERM) & is_harmful[term_indices])[words.codes]
        )
        text_indices = np.searchsorted(words.bounds, match_indices, "right") - 1
        codes = words.codes[match_indices]
        spans = [
            positions[match_indices] - words.offsets[text_indices]
            for positions in (words.starts, words.ends)
        ]
        return _Matches(
            np.diff(words.bounds),
            text_indices,
            term_indices[codes],
            *spans,
            edits[codes],
            _classify_contexts(words, match_indices, text_indices),
        )

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``score`` and ``matches`` for each text."""
        matches = self.find(texts)
        terms = [self.terms[index] for index in matches.term]
        features = _features(
            _aggregate_match_weights(
                matches, np.array([term.weight for term in terms])
            ),
            self.factors,
        )
        term_texts = pa.array([term.text for term in terms], pa.string())
        context_factors = self.factors.by_kind()[matches.context]
        match_structs = pa.StructArray.from_arrays(
            [term_texts, *matches[3:-1], context_factors], _Matches._fields[2:]
        )
        matches_per_text = list_array(
            match_structs, np.searchsorted(matches.text, np.arange(len(texts) + 1))
        )
        scores = _sigmoid((features * self.coefficients).sum(axis=1))
        return pa.StructArray.from_arrays(
            [scores, matches_per_text], ["score", "matches"]
        )


def _make_term(text: str, weight: float, max_edits: int) -> Term:
    """Build a term that allows one edit at five or more characters and two at nine or more, up to ``max_edits``."""
    return Term(text, weight, min(max_edits, (len(text) - 1) // 4))


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the text indices and word codes of distinct (text, word) pairs, sorted by text, plus the vocabulary."""
    words = _split_words(texts)
    pairs = np.sort(run_indices(np.diff(words.bounds)) << 32 | words.codes)
    text_indices, word_codes = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)
    return text_indices, word_codes, words.vocabulary


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        text_indices, word_codes, vocabulary = _distinct_words(chunk["text"])
        counts = np.bincount(
            2 * word_codes + chunk["toxic"].to_numpy()[text_indices],
            minlength=2 * len(vocabulary),
        )
        yield pa.record_batch(
            {"word": vocabulary, "n_clean": counts[0::2], "n_toxic": counts[1::2]}
        )


def _list_words(texts: pa.Array) -> pa.Array:
    text_indices, word_codes, vocabulary = _distinct_words(texts)
    return list_array(
        vocabulary.take(word_codes),
        lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
    )


def _find_benign_near_matches(
    word_counts: DataFrame, terms: list[Term], max_terms: int
) -> list[Term]:
    """Find words that match a term inexactly but occur mostly in clean documents, e.g. ``closer`` for ``loser``."""
    model = ToxicityModel(terms)
    edit_distance_udf = make_text_udf(
        lambda words: pa.array(model.matcher.match(words)[1]), "long", row_bytes=16
    )
    near_matches = (
        word_counts.filter(F.col("n_clean") > F.col("n_toxic"))
        .filter(edit_distance_udf("word") > 0)
        .select("word")
    )
    return [
        Term(row.word, 0.0)
        for row in sorted(
            collect_at_most(near_matches, max_terms, "harmless look-alikes")
        )
    ]


def _fit_coefficients(
    features: np.ndarray, toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by coordinate descent, regularized towards the prior.

    All coefficients but the intercept are non-negative, so more evidence never lowers a score.
    """
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    lower_bounds = [-np.inf, 0, 0, 0]
    for _ in range(200):
        for i, column in enumerate(features.T):
            probabilities = _sigmoid(features @ coefficients)
            gradient = (
                (sample_weights * (probabilities - toxic)) @ column
                + coefficients[i]
                - _PRIOR_COEFFICIENTS[i]
            )
            step = gradient / (
                (sample_weights * probabilities * (1 - probabilities)) @ column**2 + 1
            )
            coefficients[i] = max(
                lower_bounds[i], coefficients[i] - np.clip(step, -0.5, 0.5)
            )
    return coefficients


def _fit_scoring(
    evidence: np.ndarray, toxic: np.ndarray, sample_weights: np.ndarray
) -> tuple[WeightFactors, np.ndarray]:
    """Alternate between fitting the coefficients and grid-searching each factor under a log-normal prior."""

    def loss(candidate: WeightFactors) -> float:
        log_odds = _features(evidence, candidate) @ coefficients
        log_loss = sample_weights @ (np.logaddexp(0, log_odds) - toxic * log_odds)
        return log_loss + 2 * np.sum(np.log(np.divide(candidate, WeightFactors())) ** 2)

    factors = WeightFactors()
    for step in (2.0, 1.4, 1.1):
        coefficients = _fit_coefficients(
            _features(evidence, factors), toxic, sample_weights
        )
        for name in WeightFactors._fields:
            grid = getattr(factors, name) * step ** np.arange(-3, 4)
            factors = min(
                (factors._replace(**{name: value}) for value in grid.tolist()), key=loss
            )
    return factors, _fit_coefficients(
        _features(evidence, factors), toxic, sample_weights
    ).round(6)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    examples_per_label: int = 20_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Fit a lexicon and scoring parameters on documents whose ``doc_id`` has a ``toxic`` of 0 or 1 in ``labels``.

    Training uses the full text of at most ``examples_per_label`` documents per label, deduplicated by text. Every task
    holds the lexicon in memory, so ``ValueError`` is raised if either the learned terms or the benign near matches
    exceed ``max_terms``. Scoring parameters are fitted on leave-one-out weights, which exclude each document from its
    own terms' counts. Without labels, the lexicon contains only the seed terms.
    """
    labels = labels.filter(F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("int")
    )
    class_counts = label_counts(labels, "toxic", 2)
    examples = labelled_texts(docs, labels, "toxic", class_counts, examples_per_label)
    examples = materialize(examples.withColumn("text", F.make_valid_utf8("text")))
    word_counts = examples.mapInArrow(
        _count_words, "word string, n_clean long, n_toxic long"
    ).groupBy("word")
    word_counts = materialize(
        word_counts.agg(
            F.sum("n_clean").alias("n_clean"), F.sum("n_toxic").alias("n_toxic")
        )
    )
    words_col = make_text_udf(_list_words, "array<string>")("text").alias("words")
    toxic_words = examples.filter(F.col("toxic") == 1).select(
        F.xxhash64("text").alias("document"), words_col
    )

    seeds = sorted({text.lower() for text in seed_terms if text})
    learned_terms = sorted(
        collect_at_most(
            learn_terms(word_counts, toxic_words), max_terms, "abusive terms"
        )
    )
    learned_terms = [row for row in learned_terms if row.word not in seeds]
    terms = [
        *(_make_term(row.word, row.weight, 1) for row in learned_terms),
        *(_make_term(text, 1.0, MAX_EDITS) for text in seeds),
    ]
    model = ToxicityModel(
        terms + _find_benign_near_matches(word_counts, terms, max_terms)
    )
    weights = np.array([term.weight for term in terms])
    leave_one_out_weights = np.column_stack([weights, weights])
    leave_one_out_weights[: len(learned_terms)] = np.reshape(
        [row.without for row in learned_terms], (-1, 2)
    )

    def extract_evidence(chunk: pa.RecordBatch) -> pa.RecordBatch:
        matches = model.find(chunk["text"])
        exact_match_weights = leave_one_out_weights[
            matches.term, chunk["toxic"].to_numpy()[matches.text]
        ]
        evidence = _aggregate_match_weights(
            matches,
            np.where(matches.edits == 0, exact_match_weights, weights[matches.term]),
        )
        return pa.record_batch(
            {
                "toxic": chunk["toxic"],
                "evidence": matrix_to_list_array(evidence.astype(np.float32)),
            }
        )

    evidence_df = examples.mapInArrow(
        lambda batches: map(extract_evidence, text_chunks(batches)),
        "toxic int, evidence array<float>",
    )
    training_data = evidence_df.toArrow()
    toxic = training_data["toxic"].to_numpy()
    if len(set(toxic)) < 2:
        return model
    sample_weights = (
        np.array([class_counts[0], class_counts[1]]) / np.bincount(toxic)
    )[toxic]
    factors, coefficients = _fit_scoring(
        as_matrix(training_data["evidence"]),
        toxic,
        sample_weights / sample_weights.mean(),
    )
    return replace(model, factors=factors, coefficients=coefficients.tolist())


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the ``matches`` for each row's full ``text``, without a shuffle.

    Each match has a ``term``, ``start`` and ``end`` offsets in UTF-8 bytes, ``edits`` and a ``context`` factor. Ties
    in edit distance go to the highest-weight term. Null or empty text gets no matches and the minimum score. Duplicate
    rows are preserved and get the same score, and empty input returns no rows. Existing ``score`` and ``matches``
    columns are overwritten.
    """
    match_schema = (
        "struct<term: string, start: long, end: long, edits: long, context: double>"
    )
    score_udf = make_text_udf(
        model.judge, f"score double, matches array<{match_schema}>"
    )
    return with_struct_fields(
        docs, score_udf(F.make_valid_utf8("text")), ["score", "matches"]
    )
