"""Test fill-in-the-middle examples against a slicing-based reference, and check that they round-trip exactly."""

import hashlib
import random
import re

import pytest

from stockledger.frames import create_small_table
from stockledger.llm import definitions, infilling, queries
from stockledger.llm.infilling import Sentinels
from tests.llm.support import make_documents, get_executed_plan, run_sql
from tests.support import assert_same_rows, collect_sorted_rows

COLUMNS = [
    "doc_id",
    "text",
    "n_units",
    "form",
    "prefix_chars",
    "middle_chars",
    "output",
    "restored",
]


def reference_infill(
    doc_id, text, seed=1, percent=90, spm_percent=20, sentinels=("<P>", "<M>", "<S>")
):
    full_text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", full_text)
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hashes = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not full_text
        or any(sentinel in full_text for sentinel in sentinels)
        or hashes[2] % 100 >= percent
    ):
        return doc_id, text, len(units), "plain", None, None, full_text, full_text
    low, high = sorted(value % (len(units) + 1) for value in hashes[:2])
    segments = ["".join(part) for part in (units[:low], units[low:high], units[high:])]
    form, order = (
        ("spm", (2, 0, 1)) if hashes[3] % 100 < spm_percent else ("psm", (0, 2, 1))
    )
    output = "".join(sentinels[i] + segments[i] for i in order)
    return (
        doc_id,
        text,
        len(units),
        form,
        len(segments[0]),
        len(segments[1]),
        output,
        full_text,
    )


def random_texts(n_texts):
    rng = random.Random(1)
    return [
        "".join(rng.choices("abZ <>PSM\n1é€😀", k=rng.randrange(25)))
        for _ in range(n_texts)
    ]


@pytest.mark.parametrize("n_at_once", [1, 3, 1 << 16])
def test_rotate_swaps_two_blocks(monkeypatch, n_at_once):
    monkeypatch.setattr(infilling, "_SWAPPED_AT_ONCE", n_at_once)
    original = bytes(range(17))
    for start in range(18):
        for split in range(start, 18):
            buffer = bytearray(original)
            infilling.rotate(buffer, start, split)
            assert buffer == original[:start] + original[split:] + original[start:split]


def test_examples_match_reference_and_round_trip(spark):
    rows = list(enumerate(random_texts(1500), -5))
    rows += [
        (2000, None),
        (2001, ""),
        (None, "no id at all"),
        (2002, "a <M> b"),
        (2003, "word, é " * 400_000),
    ]
    rows += [(2004, "said twice, cut alike")] * 2
    docs = make_documents(spark, rows).selectExpr(
        "*", "7 AS output", "8 AS form", "9 AS restored", "'x' AS _record"
    )
    result = infilling.restore(infilling.transform(docs))
    expected = [reference_infill(*row) for row in rows]
    assert collect_sorted_rows(result, *COLUMNS) == sorted(
        expected, key=lambda row: (row[0] is not None, row[0])
    )
    assert {row[3] for row in expected} == {"plain", "psm", "spm"} and any(
        row[5] == 0 for row in expected
    )
    assert collect_sorted_rows(result.select("_record").distinct()) == [("x",)]


def test_supports_custom_rates_and_sentinels(spark):
    sentinels = ("<|begin|>", "«hole»", "<|end of it|>")
    rows = list(enumerate(random_texts(300)))
    examples = infilling.transform(
        make_documents(spark, rows), 5, 100, 50, Sentinels(*sentinels)
    )
    result = infilling.restore(examples, Sentinels(*sentinels))
    assert collect_sorted_rows(result, *COLUMNS) == [
        reference_infill(*row, 5, 100, 50, sentinels) for row in rows
    ]


@pytest.mark.parametrize(
    "marks",
    [("<P>", "<P>", "<S>"), ("", "m", "s"), ("##", "<M>", "<S>"), ("ab", "bc", "<S>")],
)
def test_rejects_overlapping_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)


def test_restore_returns_null_for_malformed_examples(spark):
    # Synthetic outputs that are deliberately malformed.
    malformed = [
        ("<P>a<S>c", "psm"),
        ("<S>c<P>a<M>b", "psm"),
        ("<P>a<S>c<M>b<M>", "psm"),
        ("a", None),
        (None, "plain"),
    ]
    df = create_small_table(
        spark, [*malformed, ("<S>c<P>a<M>b", "spm")], "output string, form string"
    )
    assert collect_sorted_rows(infilling.restore(df), "restored") == [(None,)] * 5 + [
        ("abc",)
    ]


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(
            infilling.restore(infilling.transform(make_documents(spark, [])))
        )
        == []
    )


def test_query_matches_reference_sql_without_shuffle(spark, sample_dir):
    result = queries.infilling_round_trip(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(result)
    assert_same_rows(
        result.toArrow(), run_sql(sample_dir, definitions.INFILLING_ROUND_TRIP_SQL)
    )
