"""Run a corpus through checkpointed stages, so an interrupted application can resume."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.frames import union_by_name
from stockledger.functions.numbers import null_to_zero
from stockledger.sources import files
from stockledger.sources.parquet import Tables

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_INPUT_TABLES = ("documents", "labels")
_SIZE_COLUMNS = ("n_chars", "n_tokens")


class StageOutput(NamedTuple):
    """The persisted output of a stage."""

    name: str
    path: str
    rows: DataFrame


def _input_fingerprint(tables: Tables) -> tuple:
    """Return a fingerprint that changes whenever an input file is added, removed or rewritten."""
    files_df = files.list_data_files(tables.spark, *map(tables.path, _INPUT_TABLES))
    return tuple(
        files_df.agg(F.count("*"), F.bit_xor(F.xxhash64(*files_df.columns))).first()
    )


def resume_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, out_dir: str
) -> list[StageOutput]:
    """Chain the stages, checkpointing under ``out_dir``, and return the ``documents`` table followed by each output.

    A stage is skipped if a checkpoint with its name is complete for the same input and ``labels``. Code changes are
    not detected, so rename the stage or use another directory. Every attempt writes to a new directory; those left
    by failed attempts or earlier inputs are never read or cleaned up.
    """
    tables = Tables(spark, data_dir)
    fingerprint = _input_fingerprint(tables)
    out_dir = files.qualify_path(spark, out_dir)
    outputs = [
        StageOutput(
            "documents",
            files.qualify_path(spark, tables.path("documents")),
            tables.as_stored("documents"),
        )
    ]
    for name, stage in stages:
        checkpoint_dir = (
            f"{out_dir}/{name}/{files.fingerprint(fingerprint, outputs[-1].path)}"
        )
        attempts = (
            f"{checkpoint_dir}/{attempt}"
            for attempt in files.list_names(spark, checkpoint_dir)
        )
        path = next(
            (attempt for attempt in attempts if files.is_complete(spark, attempt)), None
        )
        if path is None:
            path = f"{checkpoint_dir}/{uuid.uuid4().hex}"
            stage(spark, outputs[-1].rows, data_dir).write.parquet(path)
            files.mark_complete(spark, path)
        outputs.append(
            StageOutput(name, path, spark.read.parquet(files.literal_pattern(path)))
        )
    return outputs


def build_funnel_report(outputs: Sequence[StageOutput], *group_cols: str) -> DataFrame:
    """Return ``place``, ``stage`` and ``n_rows`` per output, plus ``n_chars`` and ``n_tokens`` totals where present.

    ``group_cols`` lists columns to group by, such as ``source``; nulls form their own group. No text is read.
    """

    def summarize_stage(position: int, output: StageOutput) -> DataFrame:
        size_aggs = [
            null_to_zero(F.sum(name)).alias(name)
            for name in _SIZE_COLUMNS
            if name in output.rows.columns
        ]
        totals_df = output.rows.groupBy(*group_cols).agg(
            F.count("*").alias("n_rows"), *size_aggs
        )
        return totals_df.select(
            F.lit(position).alias("place"), F.lit(output.name).alias("stage"), "*"
        )

    return union_by_name(
        summarize_stage(position, output) for position, output in enumerate(outputs)
    )
