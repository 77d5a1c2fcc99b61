"""Exact substring deduplication: remove byte spans that also occur in an earlier document (Lee et al., 2022).

A corpus-wide suffix array would be too large, and most of its suffixes match nothing. Instead, ``anchors`` first
finds candidate duplicate spans and groups them by the text block where they first appear (the head). Each group gets
its own suffix array, in which equal windows are adjacent and only those of the earliest document are kept.

A group that is too large for one task is split into partitions, with its head replicated to each. The few windows
left unresolved go through another round, in which each window is its own anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.frames import join_aggregate, union_by_name
from stockledger.llm.anchors import MAX_BLOCK_WINDOWS, AnchorConfig, find_shared_spans
from stockledger.llm.buffers import (
    binary_array,
    find_runs,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
    slice_by_weight,
    text_bytes,
)
from stockledger.llm.columns import bind_once, null_to_empty, text_hash
from stockledger.llm.rows import left_join_null_safe, unique_column_name
from stockledger.llm.suffixes import sort_suffixes
from stockledger.session import shuffle_partitions
from stockledger.sources.scratch import materialize

MIN_BYTES = 50
PART_WINDOWS = 1 << 18

# Per-span overhead added to the window count, so a partition's rows and bytes are bounded too.
_SPAN_WEIGHT = 7
# Heads are replicated to their partitions in two steps, so no single task makes all the copies.
_FAN_OUT = 1024
_HEAD_COLUMNS = ["head_id", "head_block"]
_CLASSIFIED_SCHEMA = (
    "doc_id long, text_hash long, block int, first int, n_windows int, text binary"
)


def _doc_id_or_max() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max))


def _text_as_binary() -> Column:
    return null_to_empty("text").cast("binary")


def _blocks(docs: DataFrame, width: int, block_windows: int) -> DataFrame:
    """Split texts into overlapping passages, each containing the windows that start in one block."""
    texts = docs.select(
        _doc_id_or_max().alias("doc_id"),
        text_hash().alias("text_hash"),
        _text_as_binary().alias("text"),
    )
    last_block = F.floor((F.length("text") - width) / block_windows).cast("int")
    passage = F.substring(
        "text", F.col("block") * block_windows + 1, F.lit(block_windows + width - 1)
    )
    blocks = texts.withColumn(
        "block", F.explode(F.when(last_block >= 0, F.sequence(F.lit(0), last_block)))
    )
    return blocks.withColumns({"first": F.lit(0), "text": passage})


def _in_parts(spans: DataFrame, part_windows: int) -> tuple[DataFrame, int]:
    """Assign each span a ``part`` of its group, replicating head spans to all. Return the spans and total weight."""
    weight = F.sum(F.col("stop") - F.col("start") + _SPAN_WEIGHT)
    n_parts = F.col("n_parts")
    part = F.col("part")
    is_head = F.col("is_head")
    large_groups = (
        spans.groupBy(*_HEAD_COLUMNS)
        .agg(F.ceil(weight / part_windows).alias("n_parts"))
        .filter(n_parts > 1)
    )
    hashed_part = F.array(F.pmod(F.xxhash64("doc_id", "block"), n_parts))
    initial_parts = F.when(
        is_head, F.sequence(F.lit(0), F.least(n_parts, F.lit(_FAN_OUT)) - 1)
    ).otherwise(hashed_part)
    final_parts = F.when(
        is_head, F.sequence(part, n_parts - 1, F.lit(_FAN_OUT))
    ).otherwise(F.array(part))
    partitioned_df = (
        join_aggregate(spans, large_groups, _HEAD_COLUMNS, "left")
        .fillna({"n_parts": 1})
        .withColumn(
            "is_head",
            (F.col("doc_id") == F.col("head_id"))
            & (F.col("block") == F.col("head_block")),
        )
        .withColumn("part", F.explode(initial_parts))
        .repartition(shuffle_partitions(spans.sparkSession), "doc_id", "block", "part")
        .withColumn("part", F.explode(final_parts))
        .withColumns(
            {"part": F.xxhash64(*_HEAD_COLUMNS, part), "is_split": n_parts > 1}
        )
    )
    return (
        partitioned_df.drop(*_HEAD_COLUMNS, "n_parts"),
        spans.agg(weight).first()[0] or 0,
    )


def _classify_parts(passages: pa.Table, part_idx: np.ndarray, width: int) -> pa.Table:
    """Return runs of windows found in an earlier document (null ``text``) and unresolved runs (with ``text``)."""
    data, offsets = text_bytes(passages["text"].combine_chunks())
    columns = {
        name: passages[name].to_numpy()
        for name in passages.column_names
        if name != "text"
    }
    n_windows = np.diff(offsets) - width + 1
    suffixes = sort_suffixes(
        data,
        concat_ranges(offsets[:-1], n_windows),
        width,
        np.repeat(part_idx, n_windows),
    )
    passage_idx = run_indices(np.diff(offsets))[suffixes.starts]
    run_starts = np.flatnonzero(suffixes.is_new)
    run_idx = np.cumsum(suffixes.is_new) - 1
    doc_ids = columns["doc_id"][passage_idx]
    is_duplicate = doc_ids > np.minimum.reduceat(doc_ids, run_starts)[run_idx]
    # No document before the head contains a window of its group, so any window matching the head is resolved.
    matches_head = np.logical_or.reduceat(columns["is_head"][passage_idx], run_starts)[
        run_idx
    ]
    is_unresolved = columns["is_split"][passage_idx] & ~is_duplicate & ~matches_head

    def build_runs(suffix_mask: np.ndarray, with_text: bool) -> pa.Table:
        window_mask = np.zeros(len(data), bool)
        window_mask[suffixes.starts[suffix_mask]] = True
        starts, stops, bounds = find_runs(window_mask, offsets)
        row_idx = run_indices(np.diff(bounds))
        lengths = stops - starts + width - 1
        text = (
            binary_array(
                data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            )
            if with_text
            else pa.nulls(len(starts))
        )
        return pa.table(
            {
                **{
                    name: columns[name][row_idx]
                    for name in ("doc_id", "text_hash", "block")
                },
                "first": (columns["first"][row_idx] + starts - offsets[row_idx]).astype(
                    np.int32
                ),
                "n_windows": (stops - starts).astype(np.int32),
                "text": text.cast(pa.binary()),
            }
        )

    return pa.concat_tables(
        [build_runs(is_duplicate, False), build_runs(is_unresolved, True)]
    )


def _classify_shard(shard: pa.Table, width: int, batch_bytes: int) -> pa.Table:
    shard = shard.sort_by("part")
    _, part_idx, n_rows = np.unique(
        shard["part"].to_numpy(), return_inverse=True, return_counts=True
    )
    n_bytes = np.bincount(part_idx, pc.binary_length(shard["text"])).astype(np.int64)
    bounds = lengths_to_offsets(n_rows)
    batches = (
        slice(bounds[parts.start], bounds[parts.stop])
        for parts in slice_by_weight(n_bytes, batch_bytes)
    )
    return pa.concat_tables(
        [_classify_parts(shard[rows], part_idx[rows], width) for rows in batches]
    )


def _judge(
    passages: DataFrame, spans: DataFrame, width: int, part_windows: int
) -> DataFrame:
    """Extract the spans from the passages and classify their windows by sorting each partition's suffixes."""
    partitioned_df, weight = _in_parts(spans, part_windows)
    n_tasks = shuffle_partitions(spans.sparkSession)
    first = F.greatest("first", "start")
    stop = F.least(F.col("first") + F.col("n_windows"), "stop")
    span_cols = {
        "first": first,
        "text": F.substring(
            "text", first - F.col("first") + 1, stop - first + width - 1
        ),
    }
    return (
        passages.withColumn("n_windows", F.length("text") - width + 1)
        .join(partitioned_df, ["doc_id", "block"])
        .filter(first < stop)
        .withColumns(
            span_cols
            | {"shard": F.pmod("part", F.lit(max(n_tasks, weight // part_windows)))}
        )
        .drop("start", "stop", "n_windows")
        .repartition(n_tasks, "shard")
        .distinct()
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _classify_shard(shard, width, part_windows // 4),
            _CLASSIFIED_SCHEMA,
        )
    )


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given independently sorted arrays of their starts and ends."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, part_windows: int = PART_WINDOWS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``removed_spans`` for each document that contains duplicate spans.

    A byte of the UTF-8 ``text`` is a duplicate if it lies in a ``min_bytes``-byte substring that also occurs in a
    document with a smaller ``doc_id``. Substrings are matched on the original input and never cross documents. Spans
    are the maximal runs of duplicate bytes, in order, each with a zero-based ``start`` and an exclusive ``end``.

    Texts are never truncated; null texts and those shorter than ``min_bytes`` have no spans. Repeats within a text or
    between rows with the same id do not count, and such rows yield one row per distinct text. A null id is treated and
    returned as the largest 64-bit id. Other columns are ignored, and empty input yields no rows. ``part_windows``,
    the number of suffixes per suffix array, bounds task memory and does not affect the result.
    """
    if min_bytes < 1 or part_windows < 16:
        raise ValueError("min_bytes must be positive, and part_windows at least 16")
    block_windows = min(part_windows // 16, MAX_BLOCK_WINDOWS)
    pending = _blocks(docs, min_bytes, block_windows)
    anchor_config = AnchorConfig.sparse(min_bytes)
    rounds = []
    while not rounds or not pending.isEmpty():
        spans = materialize(
            find_shared_spans(pending, anchor_config, shard_size=4 * part_windows)
        )
        rounds.append(materialize(_judge(pending, spans, min_bytes, part_windows)))
        pending = rounds[-1].filter(F.col("text").isNotNull())
        anchor_config = AnchorConfig(min_bytes)
    start = F.col("block") * block_windows + F.col("first")
    bounds = {"starts": start, "ends": start + F.col("n_windows") + (min_bytes - 1)}
    return (
        union_by_name(rounds)
        .filter(F.col("text").isNull())
        .groupBy("doc_id", "text_hash")
        .agg(
            *(
                F.sort_array(F.collect_list(bound)).alias(name)
                for name, bound in bounds.items()
            )
        )
        .select(
            "doc_id",
            "text_hash",
            _merge_spans(F.col("starts"), F.col("ends")).alias("removed_spans"),
        )
    )


def _with_spans(docs: DataFrame, spans: DataFrame, name: str) -> DataFrame:
    joined_df = left_join_null_safe(
        docs,
        spans.toDF("doc_id", "text_hash", name),
        {"doc_id": _doc_id_or_max(), "text_hash": text_hash()},
    )
    return joined_df.withColumn(name, F.coalesce(name, F.array()))


def _text_outside_spans(spans: Column, whole_characters: bool) -> Column:
    """Return the bytes of the text outside the spans, as a string that may not be valid UTF-8."""

    def concat_gaps(data: Column) -> Column:
        def align_offset(offset: Column) -> Column:
            if not whole_characters:
                return offset
            continuation = F.regexp_extract(
                F.hex(F.substring(data, offset + 1, F.lit(3))), "^([89AB].)*", 0
            )
            return offset + F.shiftright(F.length(continuation), 1)

        def extract_gap(start: Column, end: Column) -> Column:
            return F.substring(
                data, align_offset(start) + 1, align_offset(end) - align_offset(start)
            ).cast("string")

        bounds = F.array_prepend(spans["end"], 0), F.array_append(
            spans["start"], F.length(data)
        )
        return F.array_join(F.zip_with(*bounds, extract_gap), "")

    return bind_once(_text_as_binary(), concat_gaps)


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``removed_spans`` (possibly empty) and the remaining ``kept_bytes`` to every row. Null text counts as empty.

    A span boundary may split a character. Existing columns with these names are overwritten; others are unchanged.
    """
    joined_df = _with_spans(docs, spans, "removed_spans")
    return joined_df.withColumn(
        "kept_bytes",
        _text_outside_spans(F.col("removed_spans"), whole_characters=False).cast(
            "binary"
        ),
    )


def deduplicate(
    docs: DataFrame, min_bytes: int = MIN_BYTES, part_windows: int = PART_WINDOWS
) -> DataFrame:
    """Return every row with the spans from ``find_repeated_spans`` removed from ``text``.

    A character is kept or removed along with its first byte, so texts remain valid UTF-8. Null text stays null, and
    other columns are unchanged.
    """
    spans_col = unique_column_name(docs, "_removed_spans")
    joined_df = _with_spans(
        docs, find_repeated_spans(docs, min_bytes, part_windows), spans_col
    )
    deduped_text = F.when(
        F.col("text").isNotNull(),
        _text_outside_spans(F.col(spans_col), whole_characters=True),
    )
    return joined_df.withColumn("text", deduped_text).drop(spans_col)
