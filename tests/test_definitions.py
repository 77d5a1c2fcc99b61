"""Check each query that has a SQL definition against that definition's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest

from stockledger.cli import commands
from stockledger.operators.running import SEGMENT_ROWS_SETTING
from stockledger.queries.definitions import list_definition_names, sql_definition
from tests.support import assert_same_rows, run_sql, settings

DEFINED_QUERIES = sorted(commands().keys() & set(list_definition_names()))

# Force large-input query plans on small tables: split groups into segments and use shuffle joins.
LARGE_INPUT_SETTINGS = {
    SEGMENT_ROWS_SETTING: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# These queries overwrite the same catalog tables, so they must not run concurrently.
CATALOG_QUERIES = {
    *("allocate_clustered_orders", "resolve_clustered_orders"),
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def results(request, spark):
    """Map each selected query to a future of its Spark and DuckDB results.

    Queries run concurrently because planning dominates their runtime on small inputs.
    """
    data_dir = request.getfixturevalue(request.param)
    catalog_lock = Lock()

    def run_on_both_engines(name):
        with catalog_lock if name in CATALOG_QUERIES else nullcontext():
            return commands()[name](spark, data_dir).toArrow(), run_sql(
                data_dir, sql_definition(name)
            )

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with settings(
        spark, LARGE_INPUT_SETTINGS if request.param == "awkward_dir" else {}
    ):
        pool = ThreadPoolExecutor(4)
        yield {
            case["name"]: pool.submit(run_on_both_engines, case["name"])
            for case in selected
            if case["results"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_query_matches_sql_definition(results, name):
    actual, expected = results.pop(name).result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
