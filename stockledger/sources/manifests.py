"""Write metrics, and the manifest files that describe an output folder's contents."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stockledger.sources import files

_MANIFEST = "_manifest"


class IncompleteError(RuntimeError):
    """Raised when stored data has missing or extra rows compared with what was written."""


def write_with_metrics(
    df: DataFrame, write: Callable[[DataFrame], object], **metrics: Column
) -> dict[str, Any]:
    """Write ``df`` and return ``n_rows`` and any additional metrics without a second scan.

    The write tasks collect the metrics, and Spark counts each task once, even if it is retried.
    """
    observation = Observation()
    metric_exprs = [
        metric.alias(name)
        for name, metric in {"n_rows": F.count("*"), **metrics}.items()
    ]
    write(df.observe(observation, *metric_exprs))
    return observation.get


class Manifest(NamedTuple):
    """Metadata for a completed write. ``stamp`` identifies the inputs that produced the data, if known."""

    stamp: str | None
    n_rows: int
    control_total: int | None = None
    version: int = 0


def read_manifest(spark: SparkSession, folder: str) -> Manifest | None:
    """Read the folder's manifest, or return None if it is missing or the latest write has not completed."""
    text = files.read_text(spark, f"{folder}/{_MANIFEST}")
    return Manifest(**json.loads(text)) if text and text.endswith("\n") else None


def write_with_manifest(
    df: DataFrame,
    folder: str,
    write: Callable[[DataFrame], object],
    stamp: str | None = None,
    version: int = 0,
    check: Callable[[Manifest], None] = lambda manifest: None,
    **metrics: Column,
) -> Manifest:
    """Invalidate the manifest, overwrite the folder using ``write``, and write a new manifest once ``check`` passes."""
    spark = df.sparkSession
    path = f"{folder}/{_MANIFEST}"
    if files.exists(spark, path):
        files.write_text(spark, path, "")
    manifest = Manifest(
        stamp, version=version, **write_with_metrics(df, write, **metrics)
    )
    check(manifest)
    files.write_text(spark, path, json.dumps(manifest._asdict()) + "\n")
    return manifest
