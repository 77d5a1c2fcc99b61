"""Data quality checks to run on the inputs before a rebuild."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.frames import union_by_name
from stockledger.operators.lookups import UnlistedIdError
from stockledger.operators.profiles import column_profiles
from stockledger.operators.validation import (
    REFERENCES,
    RULES,
    failing_rows,
    rule_summary,
)
from stockledger.schemas import COLUMNS, ddl
from stockledger.sources.footers import find_missing_columns
from stockledger.sources.parquet import Tables, read_table, write_table


def validate_inputs(tables: Tables, folder: str, strict: bool = False) -> DataFrame:
    """Validate the input schemas, write ``failing_rows``, and return checked and failed row counts per rule.

    In strict mode, referential integrity violations raise after the failing rows have been written for inspection.
    """
    tables.read(
        *sorted({*RULES, *(parent_table for _, parent_table in REFERENCES.values())})
    )
    failures = write_table(failing_rows(tables), f"{folder}/failing_rows")
    if strict and not failures.filter(F.col("rule_name").isin(*REFERENCES)).isEmpty():
        raise UnlistedIdError(
            f"the inputs have broken references; see {folder}/failing_rows"
        )
    return rule_summary(tables, failures)


def audit_files(tables: Tables, names: Sequence[str]) -> DataFrame:
    """For each declared column of the named tables, count stored nulls and the rows and files missing the column.

    Other jobs fail fast on files with missing columns; this reports the full extent of the problem.
    """
    spark = tables.spark
    unvalidated = {
        name: read_table(spark, ddl(COLUMNS[name]), tables.path(name)) for name in names
    }
    missing_columns = union_by_name(
        find_missing_columns(spark, tables.path(name), COLUMNS[name]).withColumn(
            "table_name", F.lit(name)
        )
        for name in names
    )
    missing_stats = missing_columns.groupBy("table_name", "column_name").agg(
        F.sum("n_rows").alias("n_rows_lacking"),
        F.count("*").alias("n_files_lacking"),
        F.min("file_path").alias("first_file_lacking"),
    )
    audit = (
        column_profiles(spark, unvalidated)
        .join(missing_stats, ["table_name", "column_name"], "left")
        .fillna(0)
    )
    n_stored_nulls = (F.col("n_nulls") - F.col("n_rows_lacking")).alias(
        "n_stored_nulls"
    )
    return audit.select(
        "table_name",
        "column_name",
        "n_rows",
        n_stored_nulls,
        *missing_stats.columns[2:],
    )
