"""Quality filters with cutoffs calibrated to bound the false rejection rate on good documents.

Cutoffs are chosen by hypothesis tests on a labelled holdout, as in "Learn then Test" (Angelopoulos et al., 2021).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.llm.columns import WHITESPACE, bind_once, null_to_empty, split_words
from stockledger.llm.rows import left_join_null_safe, unique_column_name
from stockledger.sources.scratch import materialize

SYMBOLS = "[#*$%&|<>]"
_TERMS_PER_BATCH = 4096


class Rule(NamedTuple):
    """Rejects a document whose ``signal``, a SQL expression over its quality metrics, exceeds the selected cutoff.

    ``cutoffs`` are the candidate thresholds, and ``risk`` is the fraction of good documents the rule may reject.
    """

    name: str
    signal: str
    cutoffs: Sequence[float]
    risk: float


# Together these rules may reject up to 5% of a stratum's good documents.
RULES = (
    Rule(
        "symbols",
        "try_divide(n_symbols, n_words)",
        (0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1, 2),
        0.03,
    ),
    Rule(
        "repeated_words",
        "try_divide(n_repeat_words, n_words)",
        (0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45),
        0.01,
    ),
    Rule(
        "repeated_lines",
        "try_divide(n_dup_lines, n_lines)",
        (0.1, 0.2, 0.3, 0.4, 0.5, 0.7),
        0.005,
    ),
    Rule(
        "long_words", "try_divide(word_chars, n_words)", (8, 9, 10, 12, 15, 20), 0.005
    ),
)


def _sorted_windows(tokens: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    count = F.greatest(F.size(tokens) - 2, F.lit(0))
    shifted = [
        F.slice(tokens, shift + 1, count).alias(f"word{shift}") for shift in range(3)
    ]
    return F.sort_array(
        F.arrays_zip(
            *shifted, F.slice(F.sequence(F.lit(0), count), 1, count).alias("position")
        )
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate trigrams. ``windows`` must be sorted."""

    def duplicate_positions(window: Column, index: Column) -> Column:
        next_window = F.get(windows, index + 1)
        words_equal = [
            window[f"word{shift}"].eqNullSafe(next_window[f"word{shift}"])
            for shift in range(3)
        ]
        positions = [
            trigram["position"] + shift
            for trigram in (window, next_window)
            for shift in range(3)
        ]
        return F.when(
            words_equal[2] & words_equal[1] & words_equal[0], F.array(*positions)
        )

    return F.size(
        F.array_distinct(
            F.flatten(F.array_compact(F.transform(windows, duplicate_positions)))
        )
    )


def add_quality_metrics(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add quality metrics for each row's full ``text``, replacing columns of the same names. Does not shuffle.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in a trigram that occurs more than
    once). ``base_failed`` flags texts with too few words or too many repeated words. All metrics are 0 for null or
    empty text. Duplicate rows are preserved, and empty input returns no rows.
    """
    tokens_col = unique_column_name(docs, "_words")
    windows_col = unique_column_name(docs, "_windows")
    lines = F.filter(
        F.split(null_to_empty("text"), "\n"),
        lambda line: F.btrim(line, F.lit(WHITESPACE)) != "",
    )
    metrics = {
        "n_words": F.size(tokens_col),
        "word_chars": F.length(F.concat_ws("", tokens_col)),
        "n_symbols": F.regexp_count(null_to_empty("text"), F.lit(SYMBOLS)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(windows_col) > 1,
            bind_once(F.col(windows_col), _count_repeated_words),
        ).otherwise(0),
    }
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return (
        docs.withColumn(tokens_col, split_words("text"))
        .withColumn(windows_col, _sorted_windows(F.col(tokens_col)))
        .withColumns({name: value.cast("long") for name, value in metrics.items()})
        .withColumn("base_failed", (F.col("n_words") < min_words) | is_repetitive)
        .drop(tokens_col, windows_col)
    )


def binomial_cdf(successes: Column, trials: Column, probability: Column) -> Column:
    """Compute the exact binomial CDF at ``successes``, summing terms in log space with bounded memory."""

    def make_accumulator(log_term: Column, log_total: Column) -> Column:
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["term"] + F.log(
            (trials - k + 1) / k * probability / (1 - probability)
        )
        return make_accumulator(
            log_term,
            F.greatest(log_term, acc["total"])
            + F.log1p(F.exp(-F.abs(log_term - acc["total"]))),
        )

    def add_batch(acc: Column, offset: Column) -> Column:
        k_values = F.sequence(offset + 1, F.least(offset + _TERMS_PER_BATCH, successes))
        return F.when(
            offset < successes, F.aggregate(k_values, acc, add_term)
        ).otherwise(acc)

    log_prob_zero = trials * F.log1p(-probability)
    batch_offsets = F.sequence(F.lit(0), successes, F.lit(_TERMS_PER_BATCH))
    return F.exp(
        F.aggregate(
            batch_offsets, make_accumulator(log_prob_zero, log_prob_zero), add_batch
        )["total"]
    )


def _count_rejections(holdout: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the good and bad documents that would be rejected, per stratum, rule and candidate cutoff."""
    rule_structs = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(float(rule.risk)).alias("risk"),
            F.expr(rule.signal).cast("double").alias("signal"),
            F.lit([float(cutoff) for cutoff in rule.cutoffs]).alias("cutoffs"),
        )
        for rule in rules
    ]
    exploded = holdout.select(
        "stratum", "good", F.inline(F.array(*rule_structs))
    ).withColumn("cutoff", F.explode("cutoffs"))
    is_good = F.col("good")
    is_rejected = F.col("signal") > F.col("cutoff")
    return exploded.groupBy("stratum", "rule", "risk", "cutoff").agg(
        F.count_if(is_good).alias("n_good"),
        F.count_if(is_good & is_rejected).alias("good_rejected"),
        F.count_if(~is_good & is_rejected).alias("bad_rejected"),
    )


def select_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum: str,
    rules: Sequence[Rule] = RULES,
    alpha: float = 0.05,
) -> DataFrame:
    """Select a ``cutoff`` per ``stratum`` and ``rule``, returning it with its holdout counts and ``p_value``.

    The holdout is every document in ``metrics_df`` that passes the base rules and has a ``quality`` in ``labels``. A
    document is good if any of its labels is 1. A cutoff is certified if an exact binomial test rules out a false
    rejection rate above the rule's risk. A rule's candidates are nested, so they form one fixed sequence of tests;
    the family-wise error rate ``alpha`` is split across all strata and rules (Bonferroni). With probability at least
    ``1 - alpha``, the combined false rejection rate is then at most the sum of the risks in all strata simultaneously.

    The certified cutoff with the fewest holdout errors is selected, with ties going to the loosest. A rule has no row
    if no cutoff is certified (e.g. too few labels) or if none rejects more bad documents than good ones.
    Null is treated as its own stratum, and duplicate rows count once.
    """
    if not rules or not all(
        0 < probability < 1 for probability in (alpha, *(rule.risk for rule in rules))
    ):
        raise ValueError(
            "there must be a rule, and risks and error_chance must lie between 0 and 1"
        )
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.bool_or(F.col("quality") == 1).alias("good"))
        .dropna()
    )
    signals = [F.expr(rule.signal).alias(f"signal{i}") for i, rule in enumerate(rules)]
    eligible_docs = metrics_df.filter(~F.col("base_failed")).select(
        "doc_id", F.col(stratum).alias("stratum"), *signals
    )
    aliased_rules = [rule._replace(signal=f"signal{i}") for i, rule in enumerate(rules)]
    counts = materialize(
        _count_rejections(
            eligible_docs.join(doc_labels, "doc_id").distinct(), aliased_rules
        )
    )

    n_sequences = max(1, counts.select("stratum", "rule").distinct().count())
    gain = F.col("bad_rejected") - F.col("good_rejected")
    candidates = counts.filter(
        (gain > 0) & (F.col("good_rejected") < F.col("n_good") * F.col("risk"))
    )
    with_p_values = candidates.withColumn(
        "p_value", binomial_cdf(F.col("good_rejected"), F.col("n_good"), F.col("risk"))
    )
    certified = with_p_values.filter(F.col("p_value") <= alpha / n_sequences)
    best = F.max(
        F.struct(
            gain.alias("gain"),
            "cutoff",
            "n_good",
            "good_rejected",
            "bad_rejected",
            "p_value",
        )
    )
    best_cutoffs = certified.groupBy("stratum", "rule").agg(best.alias("best"))
    return materialize(best_cutoffs.select("stratum", "rule", "best.*").drop("gain"))


def apply_cutoffs(
    metrics_df: DataFrame,
    cutoffs: DataFrame,
    stratum: str,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add ``failed_rules`` and ``kept`` to every row, replacing columns of the same names.

    A row is kept unless it fails the base rules or strictly exceeds a cutoff for its stratum. Duplicate rows get the
    same result. Empty input returns no rows, and if there are no cutoffs only the base rules apply.
    """
    cutoffs_col = unique_column_name(metrics_df, "_cutoffs")
    cutoffs_by_stratum = cutoffs.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias(
            cutoffs_col
        )
    )
    failed_rules = [
        F.when(
            F.expr(rule.signal) > F.try_element_at(cutoffs_col, F.lit(rule.name)),
            rule.name,
        )
        for rule in rules
    ]
    return (
        left_join_null_safe(
            metrics_df,
            cutoffs_by_stratum.hint("rebalance"),
            {"stratum": F.col(stratum)},
        )
        .withColumn("failed_rules", F.array_compact(F.array(*failed_rules)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop(cutoffs_col)
    )
