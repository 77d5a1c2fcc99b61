"""Tests for interrupting and resuming a multi-stage pipeline run."""

import pytest

from stockledger.frames import create_small_table
from stockledger.llm.stages import build_funnel_report, resume_stages
from tests.llm.support import make_documents
from tests.support import collect_sorted_rows


@pytest.fixture
def data_dir(spark, tmp_path):
    rows = [
        (1, "a", "web", 1),
        (2, "bb", "web", 2),
        (3, "ccc", None, 3),
        (4, None, None, None),
    ]
    make_documents(spark, rows, "source string, n_chars long").write.parquet(
        f"{tmp_path}/in/documents.parquet"
    )
    create_small_table(spark, [(1, 1)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/in/labels.parquet"
    )
    return f"{tmp_path}/in"


@pytest.fixture
def run_filters(spark, data_dir, tmp_path):
    """Provide a function that runs one filter stage per condition and returns executed stage names and all outputs."""

    def run(**conditions):
        executed_stages = []

        def make_stage(name):
            def filter_docs(spark, docs, data_dir):
                executed_stages.append(name)
                return docs.filter(conditions[name])

            return name, filter_docs

        return executed_stages, resume_stages(
            spark, list(map(make_stage, conditions)), data_dir, f"{tmp_path}/out"
        )

    return run


def test_restart_resumes_from_failed_stage(run_filters):
    with pytest.raises(Exception, match="stopped"):
        run_filters(
            first="doc_id > 1", second="assert_true(doc_id < 3, 'stopped') IS NULL"
        )
    executed_stages, outputs = run_filters(first="doc_id > 1", second="doc_id < 4")
    assert executed_stages == ["second"] and collect_sorted_rows(
        outputs[-1].rows, "doc_id"
    ) == [(2,), (3,)]
    assert run_filters(first="doc_id > 1", second="doc_id < 4")[0] == []
    assert run_filters(another="doc_id > 2", second="doc_id < 4")[0] == [
        "another",
        "second",
    ]


@pytest.mark.parametrize("table", ["documents", "labels"])
def test_changed_input_reruns_all_stages(spark, run_filters, data_dir, table):
    run_filters(first="true", second="true")
    spark.read.parquet(f"{data_dir}/{table}.parquet").write.parquet(
        f"{data_dir}/{table}.parquet", mode="append"
    )
    assert run_filters(first="true", second="true")[0] == ["first", "second"]


def test_funnel_report_counts_output_of_each_stage(run_filters):
    _, outputs = run_filters(some="doc_id > 2", none="false")
    assert collect_sorted_rows(build_funnel_report(outputs)) == [
        (0, "documents", 4, 6),
        (1, "some", 2, 3),
        (2, "none", 0, 0),
    ]
    expected_by_source = [
        (0, "documents", None, 2, 3),
        (0, "documents", "web", 2, 3),
        (1, "some", None, 2, 3),
    ]
    assert (
        collect_sorted_rows(build_funnel_report(outputs, "source"))
        == expected_by_source
    )
