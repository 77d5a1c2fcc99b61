"""Test line deduplication against a pure-Python reference implementation."""

import random

from stockledger.llm import definitions, lines, queries
from tests.llm.support import (
    ascii_lower,
    make_documents,
    get_executed_plan,
    run_sql,
    has_python_operator,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_dedup(rows):
    first_doc_by_key = {}
    for doc_id, text in sorted(rows):
        keyed_lines = [
            (line, ascii_lower(line.strip(" \t\n\v\f\r"))) for line in text.split("\n")
        ]
        kept_lines = [
            line
            for line, key in keyed_lines
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
        yield doc_id, "\n".join(kept_lines)


def test_matches_reference_on_random_documents_with_shared_footer(spark):
    rng = random.Random(3)
    line_pool = [
        "",
        "nine char",
        "ten chars!",
        "\tTEN CHARS!\r",
        "ééééééééé",
        "Étienne vient",
        "étienne vient",
    ]
    line_pool += [f"line number {i}" for i in range(150)]
    rows = [
        (doc_id, "\n".join([*rng.choices(line_pool, k=9), "the common footer"]))
        for doc_id in range(-20, 200)
    ]
    assert collect_sorted_rows(lines.deduplicate(make_documents(spark, rows))) == list(
        reference_dedup(rows)
    )


def test_keep_bitmaps_are_run_length_encoded(spark):
    docs = make_documents(
        spark,
        [
            (1, "shared line\nshared line"),
            (2, "a\nb\nShared Line\n shared line\nc"),
            (3, None),
        ],
    )
    bitmaps = lines.build_keep_bitmaps(docs)
    assert collect_sorted_rows(
        bitmaps, "doc_id", "n_lines", "n_dropped", "keep_runs"
    ) == [
        (1, 2, 0, [(0, 2)]),
        (2, 5, 2, [(0, 2), (4, 1)]),
        (3, 1, 0, [(0, 1)]),
    ]
    assert "rangepartitioning(hash" in get_executed_plan(
        bitmaps
    ) and "hashpartitioning(hash" not in get_executed_plan(bitmaps)


def test_handles_edge_case_rows(spark):
    line = "a line that repeats"
    rows = [
        (1, line),
        (1, line),
        (1, f"{line}\nx"),
        (2, line),
        (2, f"y\n{line}"),
        (None, line),
        (3, None),
        (4, ""),
    ]
    docs = make_documents(spark, rows).selectExpr(
        "*", "7 AS n_lines", "8 AS text_hash", "9 AS _keep_runs"
    )
    result = lines.deduplicate(docs)
    assert result.columns == docs.columns
    expected = [
        (None, ""),
        (1, line),
        (1, line),
        (1, f"{line}\nx"),
        (2, ""),
        (2, "y"),
        (3, None),
        (4, ""),
    ]
    assert collect_sorted_rows(result) == [(*row, 7, 8, 9) for row in expected]
    assert collect_sorted_rows(lines.deduplicate(make_documents(spark, []))) == []


def test_deduplicates_very_long_document(spark):
    numbered_lines = [f"line number {i}" for i in range(100_000)]
    rows = [(1, "\n".join(numbered_lines[::2])), (2, "\n".join(numbered_lines))]
    assert collect_sorted_rows(lines.deduplicate(make_documents(spark, rows))) == [
        rows[0],
        (2, "\n".join(numbered_lines[1::2])),
    ]


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result = queries.repeated_lines(spark, sample_dir)
    assert not has_python_operator(result)
    actual = result.toArrow()
    expected = run_sql(sample_dir, definitions.REPEATED_LINES_SQL)
    assert_same_rows(actual.drop("keep_runs"), expected.drop("keep_runs"))
    assert (
        actual.sort_by("doc_id")["keep_runs"].to_pylist()
        == expected.sort_by("doc_id")["keep_runs"].to_pylist()
    )
