"""Spark session configuration and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Settings that the library's query plans rely on.
_PLAN_SETTINGS = {
    # Spark 4.1 may assume a union preserves its inputs' partitioning but lose it at runtime, giving wrong results.
    "spark.sql.unionOutputPartitioning": "false",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each Arrow batch sent to Python is held in several copies, all off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

# Vectored reads of mounted files use a thread pool whose buffers accumulate off-heap on the executor.
_READER_SETTINGS = {"parquet.hadoop.vectored.io.enabled": "false"}

_SETTINGS = {
    **_PLAN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The jobs share most of their stages, so cache and reuse the generated and compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every expression takes longer than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("stockledger").config(
        map=_SETTINGS | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_plan_settings(spark)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply each default that is not already set, directly or under ``spark.hadoop``, and return the applied keys."""
    unset_keys = [
        key
        for key in defaults
        if spark.conf.get(key, spark.conf.get(f"spark.hadoop.{key}", None)) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def apply_plan_settings(spark: SparkSession) -> None:
    """Apply the settings that the library's query plans rely on, without overriding existing values."""
    apply_defaults(spark, _PLAN_SETTINGS | _READER_SETTINGS)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which is assumed to be sized for the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@lru_cache(maxsize=64)
def java_class(spark: SparkSession, name: str):
    """Look up a JVM class, for the file system and JDBC calls that PySpark does not wrap."""
    return getattr(spark._jvm, name)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Submit independent actions to a thread pool in order, so small jobs leave no cores idle, and wait for all."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
