"""Streaming sources for incoming Parquet files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.frames import broadcast_if_small
from stockledger.schemas import COLUMNS
from stockledger.session import shuffle_partitions
from stockledger.sources import files
from stockledger.sources.footers import (
    check_file_schemas,
    fail_on_missing_columns,
    build_sentinel_schema,
)
from stockledger.sources.parquet import Tables, read_table, write_table

REPLAY_BATCHES = 3
MAX_BATCH_BYTES = 8 << 30
# Comma-separated list of tables whose files are never rewritten.
APPEND_ONLY_SETTING = "spark.stockledger.appendOnlyTables"

# Approximate minimum file size when splitting a table for replay.
_MIN_FILE_BYTES = 128 << 10
# By default Spark ignores files a week older than the newest one, which could skip files restored from an archive.
_MAX_FILE_AGE = "36500d"


class RewrittenFileError(RuntimeError):
    """Raised when a file in an append-only table has been modified."""


def _read_parquet_stream(
    spark: SparkSession, pattern: str, table_name: str, max_batch_bytes: int
) -> DataFrame:
    reader = spark.readStream.schema(build_sentinel_schema(COLUMNS[table_name])).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    return fail_on_missing_columns(
        reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(pattern),
        table_name,
    )


def read_arrivals(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a folder's incoming files in size-limited micro-batches, using the table's declared schema.

    Raises ``SchemaError`` if an existing file is missing a declared column. If a later file is missing one, the
    stream fails before that batch is written.
    """
    if files.list_names(spark, folder):
        check_file_schemas(spark, folder, table_name)
    return _read_parquet_stream(
        spark, files.literal_pattern(folder), table_name, max_batch_bytes
    )


def _copy_changed_files(tables: Tables, table_name: str, staging_folder: str) -> None:
    """Copy rows from new and modified files to the next numbered staging folder, then write a manifest of those files.

    Files are listed before they are read, so a file modified during the copy is picked up again by the next call.
    """
    spark = tables.spark
    prior_runs = files.list_names(tables.spark, staging_folder)
    manifest_folder = f"{staging_folder}.sources"
    changed_files = files.list_data_files(spark, tables.path(table_name))
    df = tables[table_name]
    if manifest_paths := [
        f"{manifest_folder}/{run_id}"
        for run_id in prior_runs
        if files.is_complete(spark, f"{manifest_folder}/{run_id}")
    ]:
        changed_files = changed_files.join(
            read_table(spark, changed_files.schema, *manifest_paths),
            changed_files.columns,
            "left_anti",
        )
    n_files, n_bytes, min_mtime_micros = changed_files.agg(
        F.count("*"), F.sum("file_size"), F.min(F.unix_micros("file_modification_time"))
    ).first()
    if not n_files:
        return
    if manifest_paths:
        recent_df = df.filter(
            F.col("_metadata.file_modification_time")
            >= F.timestamp_micros(F.lit(min_mtime_micros))
        )
        with_file_path = recent_df.select("*", "_metadata.file_path")
        df = with_file_path.join(
            broadcast_if_small(changed_files, n_files), "file_path", "left_semi"
        ).drop("file_path")
    files_per_batch = min(
        1 + n_bytes // (REPLAY_BATCHES * _MIN_FILE_BYTES), shuffle_partitions(spark)
    )
    run_id = f"{len(prior_runs):010d}"
    n_output_files = REPLAY_BATCHES * files_per_batch
    df.write.option(
        "maxRecordsPerFile", math.ceil(df.count() / n_output_files)
    ).parquet(f"{staging_folder}/{run_id}")
    write_table(changed_files, f"{manifest_folder}/{run_id}")


def _is_append_only(tables: Tables, table_name: str) -> bool:
    append_only_tables = map(
        str.strip, tables.spark.conf.get(APPEND_ONLY_SETTING, "").split(",")
    )
    return table_name in append_only_tables and not files.is_file(
        tables.spark, tables.path(table_name)
    )


def _check_no_rewrites(tables: Tables, table_name: str, manifest_folder: str) -> None:
    """Check the table's files against earlier manifests, and record new files in the next numbered manifest."""
    spark = tables.spark
    prior_runs = files.list_names(tables.spark, manifest_folder)
    changed_files = files.list_data_files(spark, tables.path(table_name))
    if manifest_paths := [
        f"{manifest_folder}/{run_id}"
        for run_id in prior_runs
        if files.is_complete(spark, f"{manifest_folder}/{run_id}")
    ]:
        known_files = read_table(spark, changed_files.schema, *manifest_paths)
        changed_files = changed_files.join(
            known_files, changed_files.columns, "left_anti"
        )
        if rewritten := changed_files.join(
            known_files.select("file_path"), "file_path", "left_semi"
        ).first():
            raise RewrittenFileError(
                f"{rewritten.file_path} has changed; take {table_name} off {APPEND_ONLY_SETTING}"
            )
    write_table(changed_files, f"{manifest_folder}/{len(prior_runs):010d}")


def replay_as_stream(
    tables: Tables,
    table_name: str,
    work_folder: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Replay a stored table as several size-limited micro-batches to backfill a streaming job.

    Files are tracked by path, size and modification time. Files added or modified since the last call with this
    work folder are staged there and streamed; jobs treat previously seen rows as duplicates. Staging ensures that
    a batch retried after a restart contains the same rows, even if the source table has changed.

    Table folders listed in ``APPEND_ONLY_SETTING`` skip staging, and their files are streamed in place without
    splitting. Raises ``RewrittenFileError`` if one was modified; remove the table from the setting to resume the job.
    """
    spark = tables.spark
    folder = f"{work_folder}/arrivals/{table_name}"
    glob_suffix = "/*"
    if _is_append_only(tables, table_name):
        tables.read(table_name)
        _check_no_rewrites(tables, table_name, f"{folder}.listings")
        folder, glob_suffix = tables.path(table_name), ""
    else:
        _copy_changed_files(tables, table_name, folder)
    # File sizes vary, so allow some headroom over an even split.
    target_batch_bytes = max(
        1, math.ceil(1.3 * files.total_size(spark, folder) / REPLAY_BATCHES)
    )
    return _read_parquet_stream(
        spark,
        files.literal_pattern(folder) + glob_suffix,
        table_name,
        min(target_batch_bytes, max_batch_bytes),
    )


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate by key. Duplicates can arrive arbitrarily late, so there is no watermark and state is never evicted."""
    return stream.dropDuplicates(keys)
