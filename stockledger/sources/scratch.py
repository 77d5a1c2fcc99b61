"""Intermediate tables, materialized to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from stockledger.session import is_local
from stockledger.sources import files
from stockledger.sources.manifests import write_with_metrics
from stockledger.sources.parquet import read_table, write_table

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(
        files.make_temporary_folder(
            spark, f"file://{tempfile.gettempdir()}", "stockledger"
        )
    )
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in the shared checkpoint directory. It is deleted when the application exits."""
    return files.make_temporary_folder(spark, _get_checkpoint_dir(spark), "stockledger")


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a scratch table to compute it once and truncate its lineage."""
    return write_table(df, f"{make_scratch_folder(df.sparkSession)}/rows", partition_by)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with ``n_rows`` and any additional metrics collected during the write."""
    path = f"{make_scratch_folder(df.sparkSession)}/rows"
    metric_values = write_with_metrics(
        df, lambda observed_df: write_table(observed_df, path), **metrics
    )
    return read_table(df.sparkSession, df.schema, path), metric_values


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    materialized_df, metric_values = materialize_with_metrics(df)
    return materialized_df, metric_values["n_rows"]


def materialize_in_order(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a checkpoint, which preserves partitioning and ordering and so avoids a sort."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(make_scratch_folder(spark))
    return df.checkpoint()


def with_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Return a DataFrame whose jobs reuse shuffle output and recompute only the final stage. Nothing is persisted.

    This is ``createDataFrame(df.rdd)`` within the JVM. Lineage is preserved, so lost shuffle files are recomputed.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )
