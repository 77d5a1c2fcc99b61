"""Distributed schema validation of every Parquet file in a table, using the file footers.

Spark infers a table's schema from one file and reads columns missing from other files as null. This module instead
gives each column an unlikely sentinel value as its default and filters on those sentinels. Predicate pushdown skips
files that have all their columns based on footer statistics, so none of their rows are read.

Spark cannot push down these filters for timestamps. Those columns are counted from the footers using aggregate
pushdown, and scanned only if that fails.

Types are validated by merging the schemas of all footers, because a scan would silently coerce some of them.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from contextlib import suppress
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stockledger.schemas import COLUMNS, SchemaError, check_schema, ddl
from stockledger.sources import files

_SENTINELS = {
    "bigint": "-9223372036854775783L",
    "double": "-1.7976931348623E308D",
    "string": "'\U0010ffff'",
    "date": "DATE '9999-11-23'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-11-23 05:08:13'",
}
_TYPE_MISMATCH_PATTERN = r"while reading file (\S+)\. .*?column \[(\w+)\]\. Expected Spark type (\w+), actual Parquet type (\w+)"
_ERROR_FIELD_PATTERN = r"(?:STRUCT<|, )(\w+): ([A-Z_]+)"
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
_MAX_EXAMPLES = 5
# An empty file is little more than its footer, so the search for empty files can skip anything larger than this.
_MAX_EMPTY_FILE_BYTES = 1 << 20


def build_sentinel_schema(columns: Mapping[str, str]) -> StructType:
    """Build a read schema in which a column missing from a file defaults to its sentinel instead of null."""
    fields = StructType.fromDDL(ddl(columns))
    defaults = (
        {"EXISTS_DEFAULT": _SENTINELS[data_type]} for data_type in columns.values()
    )
    return StructType(
        [
            StructField(field.name, field.dataType, True, metadata)
            for field, metadata in zip(fields, defaults)
        ]
    )


def _sentinel_predicates(columns: Mapping[str, str]) -> dict[str, str]:
    return {
        name: f"{name} = {_SENTINELS[data_type]}" for name, data_type in columns.items()
    }


def _missing_column_exprs(columns: Mapping[str, str]) -> list[Column]:
    return [
        F.when(F.expr(predicate), name)
        for name, predicate in _sentinel_predicates(columns).items()
    ]


def fail_on_missing_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Fail the job if a file lacks a column. ``df``, batch or streaming, must use ``build_sentinel_schema``."""
    missing_column = F.coalesce(*_missing_column_exprs(COLUMNS[table_name]))
    error_message = F.format_string(
        f"{table_name}: %s is missing in %s", missing_column, "_metadata.file_path"
    )
    validated_df = df.filter(
        F.assert_true(missing_column.isNull(), error_message).isNull()
    )
    # Replace the column metadata so that the sentinel defaults do not propagate to downstream tables.
    return validated_df.select(
        *(F.col(name).alias(name, metadata={"checked": True}) for name in df.columns)
    )


def _all_footers_have_stats(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> bool:
    """Return whether the columns can be counted from footers alone, which requires their statistics in every file."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | _AGGREGATE_PUSHDOWN_SETTINGS).items():
        # Static configs cannot be set, but they are application-wide, so the new session already has them.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    try:
        session.read.schema(ddl(columns)).parquet(files.literal_pattern(path)).agg(
            *map(F.count, columns)
        ).collect()
    except (Py4JJavaError, PySparkException):
        return False
    return True


def find_missing_columns(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return ``file_path``, ``column_name`` and ``n_rows`` for each column that is missing from a non-empty file."""
    timestamp_columns = {
        name: data_type
        for name, data_type in columns.items()
        if data_type == "timestamp_ntz"
    }
    if 0 < len(timestamp_columns) < len(columns) and _all_footers_have_stats(
        spark, path, timestamp_columns
    ):
        columns = {
            name: data_type
            for name, data_type in columns.items()
            if name not in timestamp_columns
        }

    def count_sentinels(schema: StructType | str) -> DataFrame:
        df = spark.read.schema(schema).parquet(files.literal_pattern(path))
        sentinels_df = df.filter(
            " OR ".join(_sentinel_predicates(columns).values())
        ).select(
            "_metadata.file_path",
            F.explode(F.array(*_missing_column_exprs(columns))).alias("column_name"),
        )
        return (
            sentinels_df.dropna()
            .groupBy("file_path", "column_name")
            .agg(F.count("*").alias("n_rows"))
        )

    # Exclude false positives: a sentinel that also appears without the defaults is a real stored value.
    return count_sentinels(build_sentinel_schema(columns)).exceptAll(
        count_sentinels(ddl(columns))
    )


def _find_distinct_empty_files(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> list[str]:
    """List zero-row files, deduplicated by content hash. Those with the same writer and schema are byte-identical."""
    is_small = F.col("_metadata.file_size") <= _MAX_EMPTY_FILE_BYTES
    df = (
        spark.read.schema(ddl(columns))
        .parquet(files.literal_pattern(path))
        .filter(is_small)
    )
    small_files_df = spark.read.load(
        files.literal_pattern(path), "binaryFile", recursiveFileLookup=True
    ).filter(is_small)
    hashed_df = small_files_df.select(
        "_metadata.file_path", "path", F.xxhash64("content").alias("digest")
    )
    empty_files_df = hashed_df.join(
        df.select("_metadata.file_path").distinct(), "file_path", "left_anti"
    )
    return [
        row.path
        for row in empty_files_df.groupBy("digest")
        .agg(F.min("path").alias("path"))
        .toLocalIterator()
    ]


def _has_type_mismatch(
    spark: SparkSession, paths: Sequence[str], columns: Mapping[str, str]
) -> bool:
    """Return whether a column has the wrong type in the merged schema, or in the first two conflicting schemas."""
    try:
        actual_types = spark.read.parquet(
            *map(files.literal_pattern, paths), mergeSchema=True
        ).dtypes
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        actual_types = re.findall(_ERROR_FIELD_PATTERN, str(error))
    return any(
        columns[name] != data_type.lower()
        for name, data_type in actual_types
        if name in columns
    )


def find_type_mismatch_file(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> str | None:
    """Return a file in which a declared column has the wrong type, or None if none is found.

    A valid table costs one job over its footers. Otherwise, the file list is bisected down to one file. Undeclared
    columns may have any type, but if they conflict first, they mask a conflict among the declared columns.
    """

    def bisect_files(paths: Sequence[str]) -> str | None:
        if not _has_type_mismatch(spark, paths, columns):
            return None
        mid = len(paths) // 2
        return (
            (bisect_files(paths[:mid]) or bisect_files(paths[mid:]))
            if mid
            else paths[0]
        )

    if not _has_type_mismatch(spark, [path], columns):
        return None
    df = spark.read.schema(ddl(columns)).parquet(files.literal_pattern(path))
    return bisect_files(sorted(map(unquote, df.inputFiles())))


def check_file_schemas(spark: SparkSession, path: str, table_name: str) -> None:
    """Raise ``SchemaError``, naming the file and column, if a declared column is missing or has the wrong type."""
    columns = COLUMNS[table_name]
    is_single_file = files.is_file(spark, path)
    try:
        missing_columns = (
            []
            if is_single_file
            else find_missing_columns(spark, path, columns)
            .sort("file_path")
            .take(_MAX_EXAMPLES)
        )
    except Py4JJavaError as error:
        if not (mismatch := re.search(_TYPE_MISMATCH_PATTERN, str(error))):
            raise
        file, name, expected_type, actual_type = mismatch.groups()
        raise SchemaError(
            f"{table_name}: {name} should be {expected_type} but is {actual_type.lower()} in {file}"
        ) from None
    if missing_columns:
        messages = (
            f"{name} should be {columns[name]} but is missing in {file}"
            for file, name, _ in missing_columns
        )
        raise SchemaError(f"{table_name}: {'; '.join(messages)}")
    files_to_check = (
        []
        if is_single_file
        else [
            *_find_distinct_empty_files(spark, path, columns),
            find_type_mismatch_file(spark, path, columns),
        ]
    )
    for file in filter(None, [*files_to_check, path]):
        check_schema(spark.read.parquet(files.literal_pattern(file)), table_name, file)
