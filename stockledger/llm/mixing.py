"""Resample a corpus to target domain weights using soft domain membership.

A classifier trained on a labelled table assigns each document posterior probabilities over the domains. Projected
gradient descent then finds nonnegative per-document sampling rates that minimize the squared error between each
domain's expected and target token counts. Each step is one pass over a narrow table and returns one sum per domain.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.frames import create_small_table
from stockledger.llm.buffers import (
    IS_WORD_BYTE,
    as_matrix,
    find_runs,
    matrix_to_list_array,
    text_bytes,
    make_text_udf,
)
from stockledger.llm.columns import text_hash, uniform
from stockledger.llm.profiles import ngram_profile, compute_ngram_profiles
from stockledger.llm.rows import label_counts, labelled_texts, with_struct_fields
from stockledger.sources.scratch import materialize

_PROFILE_BITS = 10
_MEMBERSHIP = "n_tokens long, posteriors array<double>"
# Checkpoint the rates at this interval to limit the number of steps each pass has to replay.
_STEPS_PER_STORE = 16

log = logging.getLogger(__name__)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class DomainModel:
    """A multinomial logistic regression that predicts a text's domain from its byte n-gram profile."""

    domains: list[str]
    weights: np.ndarray
    intercepts: np.ndarray

    def memberships(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's whitespace-delimited token count and its domain posteriors."""
        data, offsets = text_bytes(texts)
        n_tokens = np.diff(find_runs(IS_WORD_BYTE[data], offsets)[2])
        return n_tokens, _softmax(
            compute_ngram_profiles(texts, _PROFILE_BITS) @ self.weights
            + self.intercepts
        )


def _fit_softmax(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularized weights by accelerated gradient descent with Böhning's fixed Hessian bound."""
    preconditioner = np.linalg.inv(
        0.5 * features.T @ features + penalty * np.eye(features.shape[1])
    )
    weights = lookahead = np.zeros((features.shape[1], targets.shape[1]))
    for step in range(40):
        gradient = (
            features.T @ (_softmax(features @ lookahead) - targets)
            + penalty * lookahead
        )
        weights, prev_weights = lookahead - preconditioner @ gradient, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def fit_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_domain: int = 500,
    max_domains: int = 50,
    penalty: float = 0.003,
) -> DomainModel:
    """Train a classifier to predict ``domain`` from ``text``, matching ``labels`` to documents on ``doc_id``.

    Training uses the full text of at most ``examples_per_domain`` documents per domain. The intercepts are then
    adjusted to the class priors of the full labelled table. Labels with a null field or no matching text are ignored.
    """
    labels = labels.select("doc_id", "domain").dropna()
    counts = label_counts(labels, "domain", max_domains)
    examples = labelled_texts(docs, labels, "domain", counts, examples_per_domain)
    examples = examples.select(
        "domain",
        text_hash().alias("order"),
        ngram_profile("text", _PROFILE_BITS).alias("features"),
    )
    sample = examples.toArrow().sort_by(
        [("domain", "ascending"), ("order", "ascending")]
    )
    if not len(sample):
        return DomainModel([], np.zeros((1 << _PROFILE_BITS, 0)), np.zeros(0))
    domains, domain_ids, n_sampled = np.unique(
        sample["domain"].to_numpy(), return_inverse=True, return_counts=True
    )
    features = np.column_stack([as_matrix(sample["features"]), np.ones(len(sample))])
    weights = _fit_softmax(features, np.eye(len(domains))[domain_ids], penalty)
    return DomainModel(
        list(domains),
        weights[:-1],
        weights[-1] + np.log([counts[name] for name in domains] / n_sampled),
    )


@dataclass(frozen=True)
class DescentState:
    """The gradient descent history, which each task replays to recompute its documents' sampling rates.

    A document's gradient is its posteriors times a short vector shared by all documents. Storing these vectors means
    that few steps need to write a table, and that any document's rate can be computed from its posteriors alone.
    """

    start: float
    max_rate: float
    pulls: tuple[np.ndarray, ...] = ()

    def rates(
        self,
        posteriors: np.ndarray,
        start_step: int = 0,
        checkpoint: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return two rows: the sampling rates after all steps, and the lookahead point for the next gradient.

        To resume from ``start_step``, pass the two rows as they were after that many steps in ``checkpoint``.
        """
        rates, lookahead = (
            checkpoint
            if start_step
            else np.full((2, len(posteriors)), min(self.start, self.max_rate), float)
        )
        for step, update in enumerate(self.pulls[start_step:], start_step):
            rates, prev_rates = (
                np.clip(lookahead + posteriors @ update, 0, self.max_rate),
                rates,
            )
            lookahead = rates + step / (step + 3) * (rates - prev_rates)
        return np.stack([rates, lookahead])


class Memberships(NamedTuple):
    """Materialized per-document token counts and posteriors, with rates checkpointed in ``reached`` at ``n_steps``."""

    rows: DataFrame
    n_steps: int = 0

    def advanced(self, descent: DescentState) -> DataFrame:
        """Return the rows with the ``reached`` checkpoint advanced through all steps of ``descent``."""
        n_steps = self.n_steps

        def advance_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            checkpoint = matrix_to_list_array(
                np.ascontiguousarray(_compute_rates(batch, descent, n_steps).T)
            )
            return batch.select(
                ["kept", "text_hash", "n_tokens", "posteriors"]
            ).append_column("reached", checkpoint)

        schema = (
            self.rows.drop("reached")
            .withColumn("reached", F.lit(None).cast("array<double>"))
            .schema
        )
        return self.rows.mapInArrow(
            lambda batches: map(advance_batch, filter(len, batches)), schema
        )

    def expected_tokens(self, descent: DescentState, n_domains: int) -> np.ndarray:
        """Return two rows of expected tokens per domain: at the current rates and at the lookahead point."""
        n_steps = self.n_steps

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((2, n_domains))
            for batch in filter(len, batches):
                tokens = (
                    _compute_rates(batch, descent, n_steps)
                    * batch["n_tokens"].to_numpy()
                )
                totals += tokens @ as_matrix(batch["posteriors"])
            yield pa.record_batch(
                {"totals": matrix_to_list_array(totals.reshape(1, -1))}
            )

        partial_totals = self.rows.drop("kept", "text_hash").mapInArrow(
            sum_partition, "totals array<double>"
        )
        sums = [
            F.coalesce(F.sum(F.col("totals")[i]), F.lit(0.0))
            for i in range(2 * n_domains)
        ]
        return np.reshape(
            partial_totals.agg(*sums).first() if sums else [], (2, n_domains)
        )


class Mixture(NamedTuple):
    """Fitted rates, a per-domain token ``report``, and the largest ``gap`` to a target as a fraction of the total."""

    model: DomainModel
    descent: DescentState
    report: DataFrame
    gap: float
    memberships: Memberships


def _compute_rates(
    batch: pa.RecordBatch, descent: DescentState, n_steps: int
) -> np.ndarray:
    checkpoint = as_matrix(batch["reached"]).T if n_steps else None
    return descent.rates(as_matrix(batch["posteriors"]), n_steps, checkpoint)


def _classify(docs: DataFrame, model: DomainModel, keep: Sequence[str]) -> Memberships:
    def predict_membership(texts: pa.Array) -> pa.Array:
        n_tokens, posteriors = model.memberships(texts)
        return pa.StructArray.from_arrays(
            [n_tokens, matrix_to_list_array(posteriors)], ["n_tokens", "posteriors"]
        )

    passthrough = F.struct(*dict.fromkeys(["doc_id", *keep]))
    membership = make_text_udf(predict_membership, _MEMBERSHIP)("text")
    classified = docs.select(
        passthrough.alias("kept"),
        text_hash().alias("text_hash"),
        membership.alias("of"),
    )
    return Memberships(materialize(classified.select("kept", "text_hash", "of.*")))


def _target_tokens(weights: np.ndarray, available: np.ndarray) -> np.ndarray:
    """Redistribute the available tokens among the domains whose weight is not NaN."""
    is_weighted = ~np.isnan(weights) & (available > 0)
    if not (total_weight := weights[is_weighted].sum()):
        return np.where(is_weighted, 0, available)
    return np.where(
        is_weighted, available[is_weighted].sum() * weights / total_weight, available
    )


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float = math.inf,
    tolerance: float = 0.001,
    keep: Sequence[str] = (),
) -> Mixture:
    """Fit sampling rates, capped at ``max_rate``, that yield ``budget`` times the input tokens at the given weights.

    A domain without a weight keeps its current share; only a weight of 0 removes it. Weighted domains that have tokens
    split the remainder proportionally. If there are none, as with empty input, every rate equals the budget. Each
    domain's squared error is normalized by its token count, which makes 1 a safe step size. The descent starts from
    uniform rates and converges when every gap is within ``tolerance`` times the total. If the targets are infeasible,
    it stops with a warning once the totals plateau; the mixture's ``gap`` and ``report`` show what was achieved.

    The texts are read once. ``keep`` lists the columns besides ``doc_id`` to pass through to ``fitted_rates``.
    """
    if min(budget, max_rate, tolerance) <= 0 or any(
        weight < 0 for weight in weights.values()
    ):
        raise ValueError(
            "budget, max_rate and tolerance must be positive, and weights must not be negative"
        )

    descent = DescentState(budget, max_rate)
    n_domains = len(model.domains)
    memberships = _classify(docs, model, keep)
    available = memberships.expected_tokens(DescentState(1, 1), n_domains)[0]
    expected = lookahead = min(budget, max_rate) * available
    targets = budget * _target_tokens(
        np.array([weights.get(domain, np.nan) for domain in model.domains]), available
    )
    allowed_gap = tolerance * targets.sum()
    while np.abs(targets - expected).max(initial=0) > allowed_gap:
        if len(descent.pulls) - memberships.n_steps == _STEPS_PER_STORE:
            memberships = Memberships(
                materialize(memberships.advanced(descent)), len(descent.pulls)
            )
        update = np.divide(
            targets - lookahead, available, out=np.zeros(n_domains), where=available > 0
        )
        descent = replace(descent, pulls=(*descent.pulls, update))
        prev_expected = expected
        expected, lookahead = memberships.expected_tokens(descent, n_domains)
        if (
            np.abs(expected - prev_expected).max()
            < allowed_gap / 20
            < np.abs(targets - expected).max() / 20
        ):
            log.warning(
                "The target weights are out of reach with rates from 0 to %s", max_rate
            )
            break

    report_rows = zip(
        model.domains, available.tolist(), targets.tolist(), expected.tolist()
    )
    schema = "domain string, available_tokens double, target_tokens double, expected_tokens double"
    gap = np.abs(targets - expected).max(initial=0) / max(targets.sum(), 1)
    return Mixture(
        model,
        descent,
        create_small_table(docs.sparkSession, report_rows, schema),
        float(gap),
        memberships,
    )


def _sample_copy_count(seed: int, doc_id: str, hashed_text: Column) -> Column:
    return F.floor(F.col("rate") + uniform(F.lit(seed), doc_id, hashed_text)).cast(
        "int"
    )


def fitted_rates(mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return the passthrough and ``assign_rates`` columns for the fitted rows, without rereading the texts."""
    rate = F.when(F.col("n_tokens") > 0, F.col("reached")[0]).otherwise(0.0)
    with_rates = mixture.memberships.advanced(mixture.descent).withColumn("rate", rate)
    added_cols = ["n_tokens", "posteriors", "rate", "n_copies"]
    passthrough = [
        F.col("kept")[name].alias(name)
        for name in with_rates.select("kept.*").columns
        if name.lower() not in added_cols
    ]
    return with_rates.withColumn(
        "n_copies", _sample_copy_count(seed, "kept.doc_id", F.col("text_hash"))
    ).select(*passthrough, *added_cols)


def assign_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add ``n_tokens``, ``posteriors``, ``rate`` and ``n_copies``, a sampled count whose expected value is the rate.

    Sampling depends only on ``doc_id``, the text and the seed, so duplicate rows get the same count. Null or empty text
    has no tokens and a rate of 0. Existing columns with the same names are overwritten. No shuffle is required.
    """
    model, descent = mixture.model, mixture.descent
    field_names = ["n_tokens", "posteriors", "rate"]

    def predict_rates(texts: pa.Array) -> pa.Array:
        n_tokens, posteriors = model.memberships(texts)
        rates = descent.rates(posteriors)[0] * (n_tokens > 0)
        return pa.StructArray.from_arrays(
            [n_tokens, matrix_to_list_array(posteriors), rates], field_names
        )

    with_rates = with_struct_fields(
        docs,
        make_text_udf(predict_rates, f"{_MEMBERSHIP}, rate double")("text"),
        field_names,
    )
    return with_rates.withColumn(
        "n_copies", _sample_copy_count(seed, "doc_id", text_hash())
    )


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Resample the corpus by emitting each row, unchanged, ``n_copies`` times as computed by ``assign_rates``."""
    with_rates = assign_rates(
        docs.select("doc_id", "text", F.struct("*").alias("row")), mixture, seed
    )
    return with_rates.select(
        "row", F.explode(F.array_repeat(F.lit(0), "n_copies"))
    ).select("row.*")
