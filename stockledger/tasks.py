"""Repartition DataFrames based on their estimated input size.

Spark sizes tasks by compressed bytes and caps shuffle parallelism at the session's shuffle partition count. Narrow rows
of ids and dates take many times their compressed size in a hash table or a sort, so steps that hold several of these
structures in memory choose their own partition count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockledger.session import shuffle_partitions

# In Parquet, this is up to about a million narrow rows.
STORED_BYTES_PER_TASK = 4 << 20
# Cap on the size-based partition count, unless the session's shuffle partition count is higher.
MAX_TASKS = 8192

_UNKNOWN_SIZE = 2**63 - 1


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables from plan statistics, without running a job. Skip unknown sizes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], in_order: bool = False
) -> DataFrame:
    """Hash-partition by ``keys``, or range-partition if ``in_order`` is set. Larger inputs get more partitions."""
    spark = df.sparkSession
    repartition = df.repartitionByRange if in_order else df.repartition
    n_partitions = min(
        math.ceil(_estimate_input_bytes(df) / STORED_BYTES_PER_TASK),
        max(MAX_TASKS, shuffle_partitions(spark)),
    )
    return (
        repartition(max(n_partitions, spark.sparkContext.defaultParallelism), *keys)
        if n_partitions > 1
        else repartition(*keys)
    )
