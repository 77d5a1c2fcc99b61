"""Join and sampling helpers with bounded cost on large or skewed corpora."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from stockledger.frames import broadcast_if_small
from stockledger.llm.columns import uniform


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: list[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing columns of the same names."""
    temp_col = unique_column_name(df, "_record")
    return (
        df.withColumn(temp_col, struct_col)
        .withColumns({name: F.col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def _prepare_null_safe_join(
    df: DataFrame, other: DataFrame, keys: Mapping[str, Column]
) -> tuple[DataFrame, dict, list[Column]]:
    aliases = {name: unique_column_name(df, f"_other_{name}") for name in other.columns}
    return (
        other.toDF(*aliases.values()),
        aliases,
        [expr.eqNullSafe(F.col(aliases[name])) for name, expr in keys.items()],
    )


def left_join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Left-join ``lookup_df``, whose non-key columns replace columns of the same names in ``df``.

    ``keys`` maps each join key in ``lookup_df`` to an expression over ``df``. Null keys match each other.
    """
    renamed, aliases, conditions = _prepare_null_safe_join(df, lookup_df, keys)
    value_cols = {
        name: F.col(alias) for name, alias in aliases.items() if name not in keys
    }
    return (
        df.join(renamed, conditions, "left")
        .withColumns(value_cols)
        .drop(*aliases.values())
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Mapping[str, Column], how: str = "semi"
) -> DataFrame:
    """Keep rows whose keys are in the materialized ``keys_df``, or exclude them with ``how="anti"``.

    ``keys_df`` is counted first. If it is small, it is broadcast to avoid shuffling wide rows; otherwise a shuffle
    join is used.
    """
    renamed, _, conditions = _prepare_null_safe_join(df, keys_df.select(*keys), keys)
    return df.join(broadcast_if_small(renamed, keys_df.count()), conditions, how)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` instead of truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit} {description}")
    return rows


def label_counts(df: DataFrame, label_col: str, max_labels: int) -> dict:
    """Count documents per non-null label, sorted by label. Raise if there are more than ``max_labels`` labels."""
    labelled = (
        df.filter(F.col(label_col).isNotNull()).select("doc_id", label_col).distinct()
    )
    counts = collect_at_most(
        labelled.groupBy(label_col).count(),
        max_labels,
        f"different values of {label_col}",
    )
    return dict(sorted(map(tuple, counts)))


def sample_per_label(
    df: DataFrame, label_col: str, counts: Mapping, size: int
) -> DataFrame:
    """Deterministically sample up to ``size`` distinct rows per label in ``counts``, numbered from 1 in ``place``.

    Rows are downsampled before the shuffle, so little more than ``size`` rows are shuffled even for frequent labels.
    """
    sample_key = uniform(*df.columns)
    rate = F.when(F.lit(False), 0.0)
    for label, count in counts.items():
        rate = rate.when(F.col(label_col) == label, (1.25 * size + 50) / count)
    row_number = F.row_number().over(Window.partitionBy(label_col).orderBy(sample_key))
    return (
        df.filter(sample_key < rate)
        .distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= size)
    )


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, counts: Mapping, size: int
) -> DataFrame:
    """Return distinct (``text``, label) pairs for a sample of up to ``size`` documents per label in ``counts``.

    The bounded sample is broadcast to avoid shuffling the corpus. Duplicate ids resolve to their maximum ``text``.
    """
    sampled_labels = sample_per_label(
        labels.select("doc_id", label_col), label_col, counts, size
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return (
        texts.groupBy("doc_id", label_col)
        .agg(F.max("text").alias("text"))
        .select("text", label_col)
        .dropna()
        .distinct()
    )
