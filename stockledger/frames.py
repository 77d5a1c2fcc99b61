"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockledger.period import Period

MAX_BROADCAST_ROWS = 500_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_variants(
    rows: DataFrame, keep: Sequence[str], variants: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Return the equivalent of a union of one projection per variant, scanning the input only once."""
    exploded = rows.withColumn("_variant", F.explode(F.lit(list(range(len(variants))))))
    cases: dict[str, Column] = {}
    for index, variant in enumerate(variants):
        is_current = F.col("_variant") == index
        for name, value in variant.items():
            cases[name] = (
                cases[name].when(is_current, value)
                if name in cases
                else F.when(is_current, value)
            )
    return exploded.select(*keep, *(value.alias(name) for name, value in cases.items()))


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if the row count allows, assuming narrow rows. Larger tables use a shuffle join."""
    return F.broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Filter rows with a broadcast semi join. If there are too many keys, return all rows to avoid a shuffle."""
    return (
        rows.join(F.broadcast(keys), keys.columns, "left_semi")
        if n_keys <= MAX_BROADCAST_ROWS
        else rows
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as per-table load metrics, that can be read without starting a Python worker."""
    struct_type, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def clip_to_period(rows: DataFrame, date_column: str, period: Period) -> DataFrame:
    """Return the rows whose date falls within the period."""
    return rows.filter(period.contains(date_column))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for each table, including empty tables."""
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, df in tables.items()
    )


def rows_checksum(*columns: str) -> Column:
    """Return an order-independent aggregate checksum of the columns. Duplicate rows affect the result."""
    # xxhash64 skips nulls, so include null flags to capture their positions.
    return F.sum(F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28,0)"))


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping keys, allowing Spark's skew join optimization to apply.

    Adaptive query execution splits a skewed join only if both sides come directly from the join's shuffle. An aggregate
    is already partitioned by its keys and would skip that shuffle, so it is rebalanced first.
    """
    return rows.join(aggregated.hint("rebalance"), keys, how)


def latest_per_key(
    rows: DataFrame, keys: list[str], version: list[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``version`` for each key, along with any per-key aggregates.

    Partial aggregation keeps one candidate per key in each task before the shuffle, so hot keys do not cause skew.
    """
    value_columns = [name for name in rows.columns if name not in (*keys, *version)]
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*version, *value_columns)).alias("_latest"), *aggregates
    )
    fields = [
        name if name in keys else F.col("_latest")[name].alias(name)
        for name in rows.columns
    ]
    return latest.select(*fields, *latest.columns[len(keys) + 1 :])
