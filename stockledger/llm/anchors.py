"""Find candidate spans whose byte windows may also occur in another document.

Each window has an *anchor*: a content-defined substring, so identical windows have identical anchors and adjacent
windows usually share one (mod-minimizers; Groot Koerkamp and Pibiri, 2024). This shuffles one posting per anchor
instead of one per byte. An anchor found in multiple documents is assigned a *head*, the first text block containing
it. Identical windows therefore have the same head, as do all windows of a long duplicated passage.

Input rows are *passages*: ``doc_id``, ``block``, the ``first`` window's offset in that block, and binary ``text``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.buffers import (
    binary_array,
    concat_ranges,
    mix64,
    text_bytes,
    text_chunks,
    text_slices,
)
from stockledger.session import shuffle_partitions
from stockledger.sources.scratch import materialize

MAX_BLOCK_WINDOWS = 1 << 15
# Caps the list of common anchors sent to every task. Anchors beyond the cap get no special skew handling.
MAX_COMMON_ANCHORS = 1 << 20

_GRAM_BYTES = 4
_HASHED_BYTES, _PACKED_BYTES = 1 << 17, 1 << 22
_SAMPLED_PER_SHARD = 4096

_SPAN = {
    "doc_id": np.int64,
    "block": np.int32,
    "first": np.uint16,
    "n_windows": np.uint16,
}
_POSTING = {**_SPAN, "tag": np.uint32}
_REPLY = {**_SPAN, "head_id": np.int64, "head_block": np.int32}

Columns = dict[str, np.ndarray]


def _take(columns: Columns, indexer: np.ndarray) -> Columns:
    return {name: values[indexer] for name, values in columns.items()}


def _is_run_start(*keys: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def _pack(
    columns: Columns, dtypes: Mapping[str, type], shard_ids: np.ndarray
) -> pa.RecordBatch:
    """Pack columns into one row per shard, serializing each column's values for that shard as bytes."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    shard_starts = np.flatnonzero(_is_run_start(shard_ids[order]))
    packed = {"shard": shard_ids[order[shard_starts]].astype(np.int64)}
    bounds = np.append(shard_starts, len(order))
    for name, dtype in dtypes.items():
        values = columns[name].astype(dtype, copy=False)[order]
        packed[name] = binary_array(values, values.itemsize * bounds).cast(pa.binary())
    return pa.record_batch(packed)


def _unpack(packed: pa.Table, dtypes: Mapping[str, type]) -> Columns:
    return {
        name: text_bytes(packed[name].combine_chunks())[0].view(dtype)
        for name, dtype in dtypes.items()
    }


def _packed_schema(dtypes: Mapping[str, type]) -> str:
    return ", ".join(["shard long", *(f"{name} binary" for name in dtypes)])


def _block_hash(spans: Columns) -> np.ndarray:
    return mix64(mix64(spans["doc_id"]) + spans["block"].astype(np.uint64))


def _minimizer_positions(data: np.ndarray, n_grams: int) -> np.ndarray:
    """Return the position of the leftmost minimum-hash gram in each sliding window of ``n_grams`` grams."""
    grams = np.ndarray(len(data) - _GRAM_BYTES + 1, "<u4", data, strides=(1,))
    minima = (grams * np.uint32(0x9E3779B1)).astype(np.int64) << 31 | np.arange(
        len(grams)
    )
    covered = 1
    while covered < n_grams:
        step = min(covered, n_grams - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & (1 << 31) - 1


def _string_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    words64 = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = mix64(
            hashes
            + (words64[offset:][starts] & np.uint64(256 ** min(length - offset, 8) - 1))
        )
    return hashes.view(np.int64)


@dataclass(frozen=True)
class AnchorConfig:
    """Anchor selection settings for windows of ``width`` bytes.

    Up to ``stride`` consecutive windows share an anchor. With a stride of 1, each window is its own anchor.
    """

    width: int
    stride: int = 1

    @classmethod
    def sparse(cls, width: int) -> AnchorConfig:
        """Create a config with anchors just over half a window long, about three per window length."""
        return cls(width, max(1, (width - _GRAM_BYTES + 1) // 2))

    def _runs(self, passages: pa.RecordBatch) -> Columns:
        data, offsets = text_bytes(passages["text"])
        positions = windows = concat_ranges(
            offsets[:-1], np.diff(offsets) - self.width + 1
        )
        if self.stride > 1:
            positions = _minimizer_positions(data, 2 * self.stride)[windows]
            positions -= self.stride * (positions - windows >= self.stride)
        run_starts = np.flatnonzero(_is_run_start(positions))
        anchors = _string_hashes(
            data, positions[run_starts], self.width - self.stride + 1
        )
        passage_indices = np.searchsorted(offsets, windows[run_starts], "right") - 1
        is_start = _is_run_start(anchors, passage_indices)
        run_starts, passage_indices = run_starts[is_start], passage_indices[is_start]
        runs = {
            name: passages[name].to_numpy()[passage_indices]
            for name in ("doc_id", "block", "first")
        }
        runs["first"] = runs["first"] + windows[run_starts] - offsets[passage_indices]
        return runs | {
            "n_windows": np.diff(run_starts, append=len(windows)),
            "anchor": anchors[is_start],
        }

    def runs(self, passages: pa.RecordBatch) -> Columns:
        """Return the runs of consecutive windows that share an anchor.

        The columns are ``doc_id``, ``block``, ``first``, ``n_windows`` and the hashed ``anchor``.
        """
        parts = [
            self._runs(passages[rows])
            for rows in text_slices(passages["text"], _HASHED_BYTES, self.width)
        ]
        return {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }

    def map_runs(
        self, passages: DataFrame, fn: Callable[[Columns], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``fn`` to the runs of each chunk of passages."""
        return passages.select("doc_id", "block", "first", "text").mapInArrow(
            lambda batches: (
                fn(self.runs(chunk))
                for chunk in text_chunks(batches, _PACKED_BYTES, self.width)
            ),
            schema,
        )


def _lookup_sorted(
    anchors: np.ndarray, sorted_anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's insertion index in ``sorted_anchors`` and whether it is present."""
    indices = np.searchsorted(sorted_anchors, anchors)
    return indices, indices < np.searchsorted(sorted_anchors, anchors, "right")


def _plan_shards(
    passages: DataFrame, anchoring: AnchorConfig, shard_size: int
) -> tuple[int, Columns]:
    """Return the shard count and the common anchors (each large enough to fill half a shard) with their heads.

    The shard count and common anchors are estimated from a sample, which only affects load balancing. The heads are
    then computed over all passages.
    """

    def count_anchors(runs: Columns) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(runs["anchor"], return_counts=True)), ["anchor", "n"]
        )

    sample_rate = min(1.0, _SAMPLED_PER_SHARD / shard_size)
    counts = materialize(
        anchoring.map_runs(
            passages.sample(sample_rate, seed=0), count_anchors, "anchor long, n long"
        )
    )
    n_postings = (counts.agg(F.sum("n")).first()[0] or 0) / sample_rate
    n_shards = max(
        shuffle_partitions(passages.sparkSession), int(n_postings / shard_size)
    )
    frequent = (
        counts.groupBy("anchor")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= sample_rate * shard_size / 2)
    )
    common = np.sort(
        frequent.orderBy(F.desc("n"))
        .limit(MAX_COMMON_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
    )
    if not len(common):
        return n_shards, {"anchor": common}

    def find_head_candidates(runs: Columns) -> pa.RecordBatch:
        hits = _take(runs, _lookup_sorted(runs["anchor"], common)[1])
        return pa.record_batch(
            {
                "anchor": hits["anchor"],
                "head_id": hits["doc_id"],
                "head_block": hits["block"],
            }
        )

    candidates = anchoring.map_runs(
        passages, find_head_candidates, "anchor long, head_id long, head_block int"
    )
    heads = candidates.groupBy("anchor").agg(
        F.min(F.struct("head_id", "head_block")).alias("head")
    )
    heads_table = heads.select("anchor", "head.*").toArrow().sort_by("anchor")
    return n_shards, {
        name: heads_table[name].to_numpy() for name in heads_table.column_names
    }


def _post(runs: Columns, n_shards: int, common: Columns) -> pa.RecordBatch:
    """Partition runs into shards by anchor. Common anchors, whose heads are known, are salted across extra shards."""
    anchors = runs["anchor"].view(np.uint64)
    shard_ids = (anchors >> np.uint64(32)) % np.uint64(n_shards)
    tags = anchors.astype(np.uint32)
    indices, is_common = _lookup_sorted(runs["anchor"], common["anchor"])
    salted_shards = (
        _block_hash(_take(runs, is_common)) + anchors[is_common]
    ) % np.uint64(n_shards)
    shard_ids[is_common], tags[is_common] = (
        salted_shards + np.uint64(n_shards),
        indices[is_common],
    )
    return _pack(runs | {"tag": tags}, _POSTING, shard_ids)


def _with_first_blocks(postings: Columns) -> Columns:
    """Return the postings whose tag occurs in multiple documents, each with the first block containing that tag."""
    # Packing the tag and index into one integer and sorting it is several times faster than argsort.
    sort_keys = np.sort(
        postings["tag"].astype(np.int64) << 31 | np.arange(len(postings["tag"]))
    )
    is_start = _is_run_start(sort_keys >> 31)
    is_duplicate = ~(is_start & np.append(is_start[1:], True))
    postings = _take(postings, sort_keys[is_duplicate] & (1 << 31) - 1)
    starts = np.flatnonzero(is_start[is_duplicate])
    doc_ids = postings["doc_id"]
    run_ids = np.cumsum(is_start[is_duplicate]) - 1
    head_ids = np.minimum.reduceat(doc_ids, starts)[run_ids]
    blocks = np.where(doc_ids == head_ids, postings["block"], np.iinfo(np.int32).max)
    heads = {
        "head_id": head_ids,
        "head_block": np.minimum.reduceat(blocks, starts)[run_ids],
    }
    return _take(
        postings | heads, np.maximum.reduceat(doc_ids, starts)[run_ids] > head_ids
    )


def _build_shard_replies(shard: pa.Table, n_shards: int, common: Columns) -> pa.Table:
    postings = _unpack(shard, _POSTING)
    is_common = shard["shard"][0].as_py() >= n_shards
    replies = (
        postings | _take(common, postings["tag"])
        if is_common
        else _with_first_blocks(postings)
    )
    # Sorting by document id makes the replies compress much better.
    replies = _take(replies, np.argsort(replies["doc_id"]))
    return pa.table(_pack(replies, _REPLY, _block_hash(replies) % np.uint64(n_shards)))


def _join_up(shard: pa.Table) -> pa.Table:
    """Merge adjacent or overlapping runs that have the same block and head."""
    replies, keys = _unpack(shard, _REPLY), ["doc_id", "block", "head_id", "head_block"]
    replies = _take(replies, np.lexsort([replies[name] for name in keys]))
    offsets = (
        np.cumsum(_is_run_start(*(replies[name] for name in keys)))
        * 2
        * MAX_BLOCK_WINDOWS
    )
    starts = offsets + replies["first"]
    starts, stops = np.sort(starts), np.sort(starts + replies["n_windows"])
    is_start = starts > np.append(0, stops[:-1])
    spans = {name: replies[name][is_start] for name in keys}
    bounds = {"start": starts[is_start], "stop": stops[np.roll(is_start, -1)]}
    return pa.table(
        spans
        | {
            name: (values - offsets[is_start]).astype(np.int32)
            for name, values in bounds.items()
        }
    )


def find_shared_spans(
    passages: DataFrame, anchoring: AnchorConfig, shard_size: int
) -> DataFrame:
    """Return window spans ``[start, stop)`` per ``doc_id`` and ``block``, with their ``head_id`` and ``head_block``.

    Every window that also occurs in another document is covered by a span, with the same head in both documents. Each
    passage must contain at least one window. A task sorts about ``shard_size`` postings at a time.
    """
    n_shards, common = _plan_shards(passages, anchoring, shard_size)

    def group_by_shard(df: DataFrame):
        return df.repartition(shuffle_partitions(df.sparkSession), "shard").groupBy(
            "shard"
        )

    postings = anchoring.map_runs(
        passages, lambda runs: _post(runs, n_shards, common), _packed_schema(_POSTING)
    )
    replies = group_by_shard(postings).applyInArrow(
        lambda shard: _build_shard_replies(shard, n_shards, common),
        _packed_schema(_REPLY),
    )
    schema = "doc_id long, block int, head_id long, head_block int, start int, stop int"
    return group_by_shard(replies).applyInArrow(_join_up, schema)
