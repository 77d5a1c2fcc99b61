"""Learn abusive terms from labelled documents by scoring each word's log odds.

A word is scored by its toxic and clean document counts. Individual inflected forms are too rare to score alone, so
evidence is also pooled across forms that share a stem. Only observed whole words become terms, never their stems.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.sources.scratch import materialize

# Assume that one word in a thousand is abusive, and that it multiplies the odds of a toxic label by 70.
_PRIOR_LOG_ODDS = math.log(0.001)
_ABUSIVE_ODDS_RATIO = 70
# Assume that one in twenty words that begin with an abusive stem is still harmless.
_INHERITED_LOG_ODDS = math.log(20)
_MIN_STEM, _MAX_ENDING = 3, 4
_MIN_WEIGHT = 0.25


class _OddsParams(NamedTuple):
    """The expected precision of an abusive word, and the log-likelihood ratio per toxic and per clean document."""

    precision: float
    per_toxic: float
    per_clean: float

    @classmethod
    def at(cls, toxic_rate: float) -> _OddsParams:
        precision = 1 / (1 + (1 - toxic_rate) / (_ABUSIVE_ODDS_RATIO * toxic_rate))
        return cls(
            precision,
            math.log(precision / toxic_rate),
            math.log((1 - precision) / (1 - toxic_rate)),
        )

    def evidence(self, n_toxic: Column, n_clean: Column) -> Column:
        return self.per_toxic * n_toxic + self.per_clean * n_clean

    def weight(self, n_toxic: Column, n_clean: Column) -> Column:
        """Return the probability that a word is abusive, given its counts and ``stem_odds``, times its precision."""
        n_toxic, n_clean = (F.greatest(count, F.lit(0)) for count in (n_toxic, n_clean))
        log_odds = F.least("stem_odds", F.lit(_INHERITED_LOG_ODDS)) + self.evidence(
            n_toxic, n_clean
        )
        pseudocount = 2 / (1 + F.exp(-F.col("stem_odds")))
        return (
            (n_toxic + pseudocount * self.precision)
            / (n_toxic + n_clean + pseudocount)
            / (1 + F.exp(-log_odds))
        )


def _stem_log_odds(counts: DataFrame, params: _OddsParams) -> DataFrame:
    """Return the log odds of each word's most abusive stem, where positive.

    Each word form counts as one observation, and one toxic observation is subtracted per stem.
    """
    length = F.length("word")
    toxic_rate = F.col("n_toxic") / (F.col("n_toxic") + F.col("n_clean"))
    stem_lengths = F.sequence(
        F.greatest(length - _MAX_ENDING, F.lit(_MIN_STEM)), length
    )
    forms = counts.filter(length >= _MIN_STEM).withColumn(
        "cut", F.explode(stem_lengths)
    )
    forms = forms.withColumn("stem", F.left("word", "cut"))
    log_odds = _PRIOR_LOG_ODDS + params.evidence(
        F.sum(toxic_rate) - 1, F.sum(1 - toxic_rate)
    )
    abusive_stems = materialize(
        forms.groupBy("stem")
        .agg(F.round(log_odds, 6).alias("votes"))
        .filter(F.col("votes") > 0)
    )
    return (
        forms.join(abusive_stems, "stem")
        .groupBy("word")
        .agg(F.max("votes").alias("stem_odds"))
    )


def learn_terms(counts: DataFrame, toxic_words: DataFrame) -> DataFrame:
    """Return ``word``, ``weight`` and ``without``, the leave-one-out weights omitting one clean or one toxic document.

    ``counts`` has the ``n_toxic`` and ``n_clean`` document counts per ``word``, and ``toxic_words`` has the ``words``
    of each toxic ``document``. A word without an abusive stem is dropped if every toxic document containing it has
    another word with at least twice its evidence. This excludes harmless rare words from near-duplicate toxic texts.
    """
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")
    params = _OddsParams.at(
        counts.agg((F.sum(n_toxic) + 1) / (F.sum(n_toxic + n_clean) + 2)).first()[0]
        or 0.5
    )
    leave_one_out = F.array(
        params.weight(n_toxic, n_clean - 1), params.weight(n_toxic - 1, n_clean)
    )
    evidence = F.greatest(
        params.evidence(n_toxic, n_clean), F.col("stem_odds") - _PRIOR_LOG_ODDS
    )
    candidates = materialize(
        counts.join(_stem_log_odds(counts, params), "word", "left")
        .fillna({"stem_odds": _PRIOR_LOG_ODDS})
        .withColumns(
            {
                "weight": params.weight(n_toxic, n_clean),
                "without": leave_one_out,
                "evidence": evidence,
            }
        )
        .filter(F.col("without")[0] >= _MIN_WEIGHT)
    )
    dominant_terms = (
        toxic_words.select("document", F.explode("words").alias("word"))
        .join(candidates, "word")
        .withColumn("strongest", F.max("evidence").over(Window.partitionBy("document")))
        .filter(2 * F.col("evidence") > F.col("strongest"))
    )
    selected_terms = candidates.filter(F.col("stem_odds") > 0).unionByName(
        dominant_terms, allowMissingColumns=True
    )
    return selected_terms.select("word", "weight", "without").distinct()
