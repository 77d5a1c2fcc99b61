"""Compare quality metrics with a Python reference and test the statistical guarantee of the cutoffs."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockledger.frames import create_small_table
from stockledger.llm import quality, queries
from tests.llm.support import (
    make_documents,
    get_executed_plan,
    has_python_operator,
    read_rows,
    copy_with_changed_fold,
    split_words,
)
from tests.support import collect_sorted_rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NOISE_RULE = quality.Rule("noise", "noise", (1, 2, 3), 0.05)


def reference_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def make_holdout(spark, group_counts):
    """Build metrics and labels DataFrames from row counts keyed by (stratum, quality, noise)."""
    rows = [
        (doc_id, *group)
        for doc_id, group in enumerate(Counter(group_counts).elements())
    ]
    df = create_small_table(
        spark, rows, "doc_id long, site string, quality int, noise double"
    )
    return df.drop("quality").withColumn("base_failed", F.lit(False)), df.select(
        "doc_id", "quality"
    )


def test_metrics_match_reference(spark):
    rng = random.Random(4)
    fragments = [
        "a ",
        "b ",
        "A ",
        "é😀 ",
        "\n",
        "\n",
        " \t",
        "\v",
        "\u00a0",
        "<#>",
        "c\r\n",
    ]
    texts = [None, "", " \n ", "a", "a a", "a a a", "a a a a", "x\nx\n x\n\n\nx"]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)]
    texts.append(" ".join(str(rng.randrange(70)) for _ in range(200_000)))
    docs = make_documents(spark, enumerate(texts)).selectExpr(
        "*", "'x' AS n_words", "'y' AS _words"
    )
    metrics_df = quality.add_quality_metrics(docs)
    assert collect_sorted_rows(metrics_df, "doc_id", "_words", *METRIC_COLUMNS) == [
        (doc_id, "y", *reference_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_binomial_cdf_matches_exact_sum(spark):
    cases = [
        (0, 100, 0.05),
        (3, 100, 0.05),
        (7, 7, 0.3),
        (4096, 90_000, 0.05),
        (9900, 200_000, 0.05),
    ]
    df = create_small_table(spark, cases, "k long, n long, p double")
    for k, n, p, cdf in df.select(
        "*", quality.binomial_cdf(*map(F.col, "knp"))
    ).collect():
        log_coeffs = [
            math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1)
            for j in range(k + 1)
        ]
        terms = [
            math.exp(log_coeff + j * math.log(p) + (n - j) * math.log1p(-p))
            for j, log_coeff in enumerate(log_coeffs)
        ]
        assert cdf == pytest.approx(sum(terms), rel=1e-6)


def test_selects_best_certified_cutoff_per_stratum(spark):
    group_counts = {
        **{("clean", 1, 0.0): 200, ("clean", 0, 1.5): 30},
        **{
            ("noisy", 1, 0.0): 192,
            ("noisy", 1, 2.0): 8,
            ("noisy", 0, 1.5): 50,
            ("noisy", 0, 2.5): 30,
        },
        **{("few", 1, 0.0): 20, ("few", 0, 9.0): 20},
        **{(None, 1, 0.0): 200, (None, 0, 9.0): 5, (None, None, 9.0): 1},
    }
    metrics_df, labels = make_holdout(spark, group_counts)
    cutoffs = quality.select_cutoffs(
        metrics_df.union(metrics_df), labels.union(labels), "site", [NOISE_RULE]
    )
    assert collect_sorted_rows(cutoffs, "stratum", "cutoff", "n_good") == [
        (None, 3, 200),
        ("clean", 1, 200),
        ("noisy", 2, 200),
    ]
    verdicts_df = quality.apply_cutoffs(
        metrics_df.withColumn("stratum", F.lit(0)), cutoffs, "site", [NOISE_RULE]
    )
    assert Counter(collect_sorted_rows(verdicts_df.filter("NOT kept"), "site")) == {
        ("clean",): 30,
        ("noisy",): 30,
        (None,): 6,
    }


def test_selected_cutoffs_match_brute_force(spark):
    rng = random.Random(6)
    group_counts = Counter()
    expected = []
    for site in map(str, range(10, 40)):
        scale = rng.uniform(0.1, 1)
        good_noise, bad_noise = (
            [rng.expovariate(1 / mean) for _ in range(n)]
            for mean, n in ((scale, 400), (2, 60))
        )
        group_counts.update(
            [(site, 1, noise) for noise in good_noise]
            + [(site, 0, noise) for noise in bad_noise]
        )
        certified = []
        for cutoff in NOISE_RULE.cutoffs:
            n_good_rejected, n_bad_rejected = (
                sum(noise > cutoff for noise in values)
                for values in (good_noise, bad_noise)
            )
            p_value = sum(
                math.comb(400, k)
                * NOISE_RULE.risk**k
                * (1 - NOISE_RULE.risk) ** (400 - k)
                for k in range(n_good_rejected + 1)
            )
            certified += [(n_bad_rejected - n_good_rejected, cutoff)] * (
                n_bad_rejected > n_good_rejected and p_value <= 0.05 / 30
            )
        expected += [(site, max(certified)[1])] if certified else []
    cutoffs = quality.select_cutoffs(
        *make_holdout(spark, group_counts), "site", [NOISE_RULE]
    )
    assert (
        collect_sorted_rows(cutoffs, "stratum", "cutoff") == expected
        and 5 < len(expected) < 30
    )


def test_significance_level_is_corrected_for_number_of_strata(spark):
    def count_certified(n_strata):
        group_counts = {
            (str(site), is_good, 9.0 * (1 - is_good)): 60
            for site in range(n_strata)
            for is_good in (0, 1)
        }
        return quality.select_cutoffs(
            *make_holdout(spark, group_counts), "site", [NOISE_RULE]
        ).count()

    assert 0.05 / 2 < 0.95**60 < 0.05
    assert (count_certified(1), count_certified(2)) == (1, 0)


def test_overly_strict_cutoff_is_not_certified_by_chance(spark):
    rng = random.Random(5)
    group_counts = Counter(
        (str(site), 1, 1.5 * (rng.random() < 0.06))
        for site in range(100)
        for _ in range(200)
    )
    assert any(group_counts[str(site), 1, 1.5] < 0.05 * 200 for site in range(100))
    group_counts.update({(str(site), 0, 1.5): 50 for site in range(100)})
    assert quality.select_cutoffs(
        *make_holdout(spark, group_counts), "site", [NOISE_RULE]
    ).isEmpty()


def test_handles_empty_inputs(spark):
    metrics_df = quality.add_quality_metrics(make_documents(spark, [], "lang string"))
    cutoffs = quality.select_cutoffs(metrics_df, make_holdout(spark, {})[1], "lang")
    assert (
        collect_sorted_rows(cutoffs)
        == collect_sorted_rows(quality.apply_cutoffs(metrics_df, cutoffs, "lang"))
        == []
    )


def test_metrics_plan_has_no_python_operator_or_shuffle(spark, sample_dir):
    metrics_df = quality.add_quality_metrics(
        queries.read(spark, sample_dir, "documents")
    )
    assert not has_python_operator(metrics_df) and "Exchange" not in get_executed_plan(
        metrics_df
    )


def test_quality_query_is_accurate_on_held_out_documents(
    spark, large_sample_dir, tmp_path
):
    data_dir = copy_with_changed_fold(
        large_sample_dir, tmp_path, "labels", 4, 1, lambda row: {"quality": None}
    )
    label_pairs = zip(
        read_rows(large_sample_dir, "labels"), read_rows(data_dir, "labels")
    )
    held_out_labels = {
        original["doc_id"]: original["quality"]
        for original, masked in label_pairs
        if masked["quality"] is None
    }
    rows = queries.quality_verdicts(spark, data_dir).collect()
    assert not any(row.kept and row.base_failed for row in rows)
    outcomes = Counter(
        (held_out_labels.get(row.doc_id), row.kept)
        for row in rows
        if not row.base_failed
    )
    assert (
        outcomes[1, False] < 0.01 * outcomes[1, True]
        and outcomes[0, True] < 0.05 * outcomes[0, False]
    )
