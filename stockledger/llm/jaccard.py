"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. The pigeonhole filter then generates blocks of candidate sets, which are
verified word by word. Connected components only need a spanning forest, so when computing them the blocks of a large
group are compared in two passes, and the second pass skips sets already connected by the first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.frames import join_aggregate, union_by_name
from stockledger.llm.blocks import comparisons, split_heavy_pairs, find_unresolved_pairs
from stockledger.llm.buffers import text_chunks
from stockledger.llm.columns import text_hash
from stockledger.llm.pigeonhole import candidate_blocks, count_shared_segments
from stockledger.llm.rows import filter_by_keys
from stockledger.llm.shingles import Bands, ShingleSets, compute_overlaps
from stockledger.operators.components import component_roots
from stockledger.sources.scratch import materialize, materialize_with_count

_ROWS_PER_BATCH = 50_000


class _Links(NamedTuple):
    """The sets in one comparison, with the endpoint indices, intersection size and union size of each link."""

    set_ids: np.ndarray
    n_copies: np.ndarray
    one: np.ndarray
    other: np.ndarray
    n_shared: np.ndarray
    n_either: np.ndarray


def _verify_pairs(
    sets: pa.StructArray, is_self_join: bool, width: int, percent: int
) -> _Links:
    """Find pairs that meet the threshold between the left and right sets, or within one block for a self-join."""
    on_right = np.asarray(sets.field("on_right"))
    sets, n_left = sets.take(np.argsort(on_right)), len(sets) - on_right.sum()
    right_slice = slice(0 if is_self_join else n_left, len(sets))
    intersection_sizes, union_sizes = compute_overlaps(
        sets.field("text"), width, slice(0, n_left), right_slice
    )
    is_match = np.triu(
        100 * intersection_sizes >= percent * union_sizes, 1 - right_slice.start
    )
    left_idx, right_idx = np.nonzero(is_match)
    ids, n_copies = (sets.field(name).to_numpy() for name in ("set_id", "n_copies"))
    return _Links(
        ids,
        n_copies,
        left_idx,
        right_idx + right_slice.start,
        intersection_sizes[is_match],
        union_sizes[is_match],
    )


def _as_pairs(links: _Links) -> list[np.ndarray]:
    endpoints = links.set_ids[links.one], links.set_ids[links.other]
    return [
        np.minimum(*endpoints),
        np.maximum(*endpoints),
        links.n_shared,
        links.n_either,
    ]


def _as_forest(links: _Links) -> list[np.ndarray]:
    """Reduce links to one row per linked set, with its ID, local component root and linked document count."""
    src = np.concatenate([links.one, links.other])
    dst = np.concatenate([links.other, links.one])
    roots = np.arange(len(links.set_ids))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    n_links = np.bincount(src, links.n_copies[dst], len(roots)).astype(np.int64)
    return [
        column[n_links > 0] for column in (links.set_ids, links.set_ids[roots], n_links)
    ]


def _find_roots(forest: DataFrame) -> DataFrame:
    return component_roots(forest, "set_id", "anchor").toDF("set_id", "root")


def _summarize_shingle_sets(
    chunk: pa.RecordBatch, width: int, bands: Bands
) -> pa.RecordBatch:
    sets = ShingleSets.of(chunk["text"], width)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "digest": sets.digests(),
            "n_shingles": sets.sizes,
            "min_home": bands.min_matches(sets.sizes, False),
            "min_guest": bands.min_matches(sets.sizes, True),
        }
    )


def _group_identical_sets(docs: DataFrame, width: int, bands: Bands) -> DataFrame:
    """Return one row per document with its ``set_id`` (the smallest ID with the same shingle set) and ``n_copies``."""
    texts = docs.select(
        F.col("doc_id").cast("long"), text_hash().alias("text_hash"), "text"
    ).dropna(subset="doc_id")
    summaries = texts.mapInArrow(
        lambda batches: (
            _summarize_shingle_sets(chunk, width, bands)
            for chunk in text_chunks(batches)
        ),
        "doc_id long, text_hash long, digest binary, n_shingles long, min_home long, min_guest long",
    )
    largest = F.max(
        F.struct("n_shingles", "text_hash", "digest", "min_home", "min_guest")
    ).alias("largest")
    by_id = summaries.groupBy("doc_id").agg(F.count("*").alias("n_rows"), largest)
    documents = materialize(by_id.select("doc_id", "n_rows", "largest.*"))
    duplicates = documents.filter(F.col("n_shingles") > 0).groupBy("digest")
    duplicates = duplicates.agg(
        F.min("doc_id").alias("set_id"), F.count("*").alias("n_copies")
    ).filter(F.col("n_copies") > 1)
    defaults = {
        "set_id": F.coalesce("set_id", "doc_id"),
        "n_copies": F.coalesce("n_copies", F.lit(1)),
    }
    return materialize(
        join_aggregate(documents, duplicates, "digest", "left")
        .withColumns(defaults)
        .drop("digest")
    )


class JaccardJoin:
    """Link documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    The full ``text`` is tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words has
    one shingle. Null or blank text has no shingles and never matches. The threshold is inclusive. Rows with the same
    ``doc_id`` are treated as one document, using the text with the most shingles, and rows with a null ID are excluded
    from matching. Other columns are ignored, and empty input produces empty results.

    The constructor runs the candidate filter eagerly. ``block_bytes`` controls the size of each comparison and does
    not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 80,
        block_bytes: int = 1 << 20,
    ) -> None:
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")
        self.docs = docs
        self.width = width
        self.percent = percent
        self.block_bytes = block_bytes
        bands = Bands(percent)
        self._members = _group_identical_sets(docs, width, bands)
        self._sets = self._sets_that_may_link(bands)
        self._blocks, block_pairs = candidate_blocks(
            self._sets, width, bands, block_bytes
        )
        self._block_pairs = materialize(block_pairs)

    def _one_row_each(self, docs: DataFrame, members: DataFrame) -> DataFrame:
        join_keys = {"doc_id": F.col("doc_id"), "text_hash": text_hash()}
        return filter_by_keys(docs, members, join_keys).dropDuplicates(["doc_id"])

    def _sets_that_may_link(self, bands: Bands) -> DataFrame:
        """Return ``set_id``, ``n_copies`` and ``text`` for distinct sets sharing enough segments to be candidates."""
        texts = self.docs.select(F.col("doc_id").cast("long"), "text")
        is_duplicate = F.col("doc_id") != F.col("set_id")
        representatives = self._members.filter(~is_duplicate)
        distinct_texts = filter_by_keys(
            texts.dropna(),
            self._members.filter(is_duplicate),
            {"doc_id": F.col("doc_id")},
            "anti",
        )
        n_shingles = representatives.agg(F.sum("n_shingles")).first()[0] or 0
        shared_counts = count_shared_segments(
            distinct_texts.toDF("set_id", "text"), self.width, bands, n_shingles
        )
        is_candidate = (F.col("home") >= F.col("min_home")) | (
            F.col("guest") >= F.col("min_guest")
        )
        candidates = materialize(
            representatives.join(shared_counts, "set_id")
            .filter(is_candidate)
            .select("doc_id", "text_hash", "n_copies")
        )
        candidate_texts = self._one_row_each(texts, candidates).join(
            candidates, "doc_id"
        )
        return materialize(
            candidate_texts.select(F.col("doc_id").alias("set_id"), "n_copies", "text")
        )

    def _verified(
        self,
        blocks: DataFrame,
        block_pairs: DataFrame,
        to_columns: Callable[[_Links], list],
        column_names: list[str],
    ) -> DataFrame:
        width, percent = self.width, self.percent

        def verify_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffered, n_buffered = [], 0
            for sets, is_self_join in (
                task
                for batch in batches
                for task in zip(batch["sets"], batch["with_itself"])
            ):
                buffered.append(
                    to_columns(
                        _verify_pairs(sets.values, is_self_join.as_py(), width, percent)
                    )
                )
                n_buffered += len(buffered[-1][0]) + 1
                if n_buffered >= _ROWS_PER_BATCH:
                    yield pa.record_batch(list(np.hstack(buffered)), column_names)
                    buffered, n_buffered = [], 0
            if buffered:
                yield pa.record_batch(list(np.hstack(buffered)), column_names)

        tasks = comparisons(
            self._sets.join(blocks, "set_id"), block_pairs, self.block_bytes
        )
        return tasks.mapInArrow(
            verify_partition, ", ".join(f"{name} long" for name in column_names)
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``set_id``, the smallest document ID with the same shingle set."""
        return self._members.select("doc_id", "n_shingles", "set_id")

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets, with ``set_id < other_set_id``.

        ``n_shared`` and ``n_either`` are the sizes of the intersection and union of their shingles.
        """
        column_names = ["set_id", "other_set_id", "n_shared", "n_either"]
        return self._verified(self._blocks, self._block_pairs, _as_pairs, column_names)

    def _forest(self, blocks: DataFrame, block_pairs: DataFrame) -> DataFrame:
        pairs_to_verify = block_pairs.filter(
            (F.col("left") != F.col("right")) | ~F.col("left.is_clique")
        )
        return self._verified(
            blocks, pairs_to_verify, _as_forest, ["set_id", "anchor", "n_links"]
        )

    def _forest_with_cliques(self, block_pairs: DataFrame) -> DataFrame:
        cliques = self._blocks.filter("block.is_clique").select(
            "set_id", "group", "clique_links"
        )
        return materialize(self._forest(self._blocks, block_pairs).union(cliques))

    def _spanned_roots(self) -> DataFrame:
        initial_pairs, deferred_pairs = split_heavy_pairs(
            self._block_pairs, self.block_bytes
        )
        roots, (deferred_pairs, n_deferred) = _find_roots(
            self._forest_with_cliques(initial_pairs)
        ), materialize_with_count(deferred_pairs)
        if not n_deferred:
            return roots
        deferred_forest = self._forest(
            *find_unresolved_pairs(self._blocks, deferred_pairs, roots)
        )
        return _find_roots(materialize(deferred_forest.drop("n_links").union(roots)))

    def _classes(self, set_roots: DataFrame) -> DataFrame:
        members_with_roots = join_aggregate(self._members, set_roots, "set_id", "left")
        return members_with_roots.withColumn(
            "component_id", F.coalesce("root", "set_id")
        )

    def components(self, count_links: bool = False) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in the connected component.

        ``count_links`` adds an exact ``n_links`` column, which requires comparing all loosely similar sets in a group.
        """
        columns = ["doc_id", "n_shingles", "component_id"]
        if not count_links:
            return self._classes(self._spanned_roots()).select(*columns)
        forest = self._forest_with_cliques(self._block_pairs)
        linked_sets = (
            forest.groupBy("set_id")
            .agg(F.sum("n_links").alias("n_links"))
            .join(_find_roots(forest), "set_id", "left")
        )
        n_links = F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1
        return self._classes(linked_sets).select(*columns, n_links.alias("n_links"))

    def deduplicated(self, also_linked: DataFrame | None = None) -> DataFrame:
        """Keep one original row per connected component, choosing the smallest ID. All rows with a null ID are kept.

        ``also_linked`` optionally supplies extra links between these documents, from ``doc_id`` to ``component_id``.
        """
        links = self.components().select("doc_id", "component_id")
        links = union_by_name(
            [links]
            if also_linked is None
            else [links, also_linked.select(*links.columns)]
        )
        links = materialize(
            links.filter(F.col("doc_id") != F.col("component_id")).distinct()
        )
        dropped_ids = component_roots(links, *links.columns).select(
            F.col("node").alias("doc_id")
        )
        multi_row_docs = materialize(
            self._members.filter(F.col("n_rows") > 1).join(
                dropped_ids, "doc_id", "anti"
            )
        )
        affected_ids = dropped_ids.union(multi_row_docs.select("doc_id"))
        unaffected_docs = filter_by_keys(
            self.docs, affected_ids, {"doc_id": F.col("doc_id")}, "anti"
        )
        return unaffected_docs.union(self._one_row_each(self.docs, multi_row_docs))
