"""Test helpers for building small input tables and comparing results."""

import uuid
from contextlib import contextmanager
from datetime import date, datetime, timedelta

import duckdb
import hypothesis
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from stockledger.queries.definitions import sql_definition
from stockledger.schemas import COLUMNS, ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Limit the number of Hypothesis examples, since each one runs several Spark jobs.
few_examples = hypothesis.settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(hypothesis.HealthCheck),
)


class SimulatedCrash(Exception):
    """Raised to simulate a crash in tests."""


def stop(*args, **options):
    raise SimulatedCrash


def day(number):
    """Return the date for a day number, where day 1 is 2026-01-01."""
    return date(2025, 12, 31) + timedelta(days=number)


def make_timestamp(number, **offset):
    return datetime(2025, 12, 31) + timedelta(days=number, **offset)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def jobs_started(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Execute the DataFrame and return the total number of rows output by its scans."""
    with settings(
        df.sparkSession,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.exchange.reuse": "false"},
    ):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numOutputRows").value()
        for i in range(leaves.size())
    )


def arrow_table(name, rows):
    """Build an Arrow input table from dicts or tuples of leading column values. Omitted columns are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in COLUMNS[name].items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows), ddl(COLUMNS[name]))


def write_inputs(folder, without=(), **tables):
    """Write all input tables except those in `without` and return the folder path. Tables default to empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in COLUMNS.keys() - without:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(data_dir, name):
    """Run the named SQL definition in DuckDB and return its rows as dicts."""
    return run_sql(data_dir, sql_definition(name)).to_pylist()


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order. Doubles use a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    order = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda field: field.type == pa.float64())
    ]
    for name, actual_col, expected_col in zip(
        actual.column_names,
        actual.sort_by(order).columns,
        expected.sort_by(order).columns,
    ):
        if actual_col.type == pa.float64():
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name


def assert_matches_definition(df, data_dir, name):
    assert_same_rows(df.toArrow(), run_sql(data_dir, sql_definition(name)))
