"""Line-level deduplication across documents.

Duplicate detection shuffles only line hashes. They are range-partitioned and sorted by document and position, so the
first occurrence of a line is the first row of its window. The result is a run-length encoded bitmap per document.
Applying the bitmaps requires a join, which shuffles the texts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.llm.columns import (
    WHITESPACE,
    ascii_lower,
    bind_once,
    null_to_empty,
    text_hash,
)
from stockledger.llm.rows import left_join_null_safe, filter_by_keys, unique_column_name
from stockledger.session import shuffle_partitions
from stockledger.sources.scratch import materialize


def _split_lines() -> Column:
    return F.split(null_to_empty("text"), "\n")


def _line_hash(line: Column, min_chars: int) -> Column:
    """Return a 128-bit hash of the normalized line, or null if it is shorter than ``min_chars``."""
    stripped = F.btrim(line, F.lit(WHITESPACE))
    return bind_once(
        stripped,
        lambda key: F.when(
            F.length(key) >= min_chars, F.unhex(F.md5(ascii_lower(key)))
        ),
    )


def _flag_first_document(occurrences: DataFrame, *keys: str) -> DataFrame:
    """Scan each key's occurrences in order and flag those in the first document with ``is_first``."""
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("doc_id"), "position")
    first_doc_id = F.first("doc_id").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return occurrences.repartitionByRange(*keys).withColumn(
        "is_first", first_doc_id.eqNullSafe(F.col("doc_id"))
    )


def _duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return the occurrences of each line outside the first document that contains it.

    To avoid skew, lines are salted by document into one bucket per shuffle partition, which spreads a very common
    line across many partitions. Only the first document in each bucket enters the global comparison.
    """
    salt = F.pmod(F.hash("doc_id"), F.lit(shuffle_partitions(occurrences.sparkSession)))
    flagged_by_salt = _flag_first_document(
        occurrences.withColumn("lane", salt), "hash", "lane"
    )
    flagged_globally = _flag_first_document(flagged_by_salt.filter("is_first"), "hash")
    return flagged_by_salt.unionByName(flagged_globally).filter(~F.col("is_first"))


def _retained_line_runs(dropped_positions: Column, n_lines: Column) -> Column:
    """Return the runs of retained lines, given the sorted positions of the dropped lines."""
    gaps = F.zip_with(
        F.array_prepend(dropped_positions, -1),
        F.array_append(dropped_positions, n_lines),
        lambda left, right: F.struct(
            (left + 1).alias("start"), (right - left - 1).alias("length")
        ),
    )
    return F.filter(gaps, lambda run: run["length"] > 0)


def build_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Build bitmaps of the lines to keep: ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep_runs``.

    The deduplication key is the line trimmed of ASCII whitespace, with A-Z lowercased. A key of at least ``min_chars``
    code points is kept only in the smallest ``doc_id`` that contains it, including any repeats there. ``keep_runs`` is
    the run-length encoded bitmap: the zero-based ``start`` and the ``length`` of each run of retained lines.

    Null or empty text counts as one empty line. Rows sharing an ID are one document and are not deduplicated against
    each other; they get one bitmap per distinct text. Null IDs sort last. Empty input returns no bitmaps.
    """
    hashes = F.transform(_split_lines(), lambda line: _line_hash(line, min_chars))
    hashed = materialize(
        docs.select("doc_id", text_hash().alias("text_hash"), hashes.alias("hashes"))
    )
    occurrences = hashed.select(
        "doc_id", "text_hash", F.posexplode("hashes").alias("position", "hash")
    )
    duplicates = _duplicate_occurrences(
        occurrences.filter(F.col("hash").isNotNull())
    ).select("doc_id", "text_hash", "position")
    line_counts = hashed.select(
        "doc_id", "text_hash", F.size("hashes").alias("n_lines")
    )
    aggregated = (
        line_counts.unionByName(duplicates, allowMissingColumns=True)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_lines").alias("n_lines"),
            F.sort_array(F.collect_set("position")).alias("dropped"),
        )
    )
    return aggregated.select(
        "doc_id",
        "text_hash",
        F.col("n_lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        _retained_line_runs(F.col("dropped"), F.col("n_lines")).alias("keep_runs"),
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, details: Sequence[str] = ()
) -> DataFrame:
    """Reduce each row's ``text`` to its retained lines. Text that is null or has no bitmap is unchanged.

    ``details`` lists bitmap columns to add, overwriting any with the same names. Other columns are unchanged.
    """
    runs_col = unique_column_name(docs, "_keep_runs")
    lookup = bitmaps.select(
        "doc_id", "text_hash", *details, F.col("keep_runs").alias(runs_col)
    )
    joined = left_join_null_safe(
        docs, lookup, {"doc_id": F.col("doc_id"), "text_hash": text_hash()}
    )
    slices = bind_once(
        _split_lines(),
        lambda lines: F.transform(
            runs_col, lambda run: F.slice(lines, run["start"] + 1, run["length"])
        ),
    )
    deduped_text = F.when(
        F.col("text").isNotNull(), F.array_join(F.flatten(slices), "\n")
    )
    return joined.withColumn("text", F.coalesce(deduped_text, "text")).drop(runs_col)


def deduplicate(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Remove the duplicate lines identified by ``build_keep_bitmaps``, preserving every row."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars))


def find_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` of the originals that contain every line hash of a document with the same ID."""
    hashes = F.transform(_split_lines(), lambda line: F.xxhash64(line))
    original_hashes = originals.select(
        "doc_id", text_hash().alias("text_hash"), hashes.alias("all_lines")
    )
    deduped_hashes = docs.select(
        F.col("doc_id").alias("cut_id"), hashes.alias("kept_lines")
    )
    is_source = (F.col("doc_id") == F.col("cut_id")) & (
        F.size(F.array_except("kept_lines", "all_lines")) == 0
    )
    unmatched = materialize(
        original_hashes.join(deduped_hashes, is_source, "anti").drop("all_lines")
    )
    join_keys = {"doc_id": F.col("doc_id"), "text_hash": text_hash()}
    return filter_by_keys(
        originals.select("doc_id", "text"), unmatched, join_keys, "anti"
    )
