"""Select documents similar to a target corpus using importance resampling (Xie et al., 2023).

Both corpora are represented as hashed word n-gram counts. A document's weight is the mean target-to-source log ratio
of its features. Adding Gumbel noise and taking the top scores samples without replacement. Log ratios and noise are
fixed-point integers (thousandths), so results do not depend on summation order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.buffers import (
    binary_array,
    lengths_to_offsets,
    text_bytes,
    text_chunks,
    make_text_udf,
)
from stockledger.llm.columns import hashed_draws, text_hash
from stockledger.llm.ngrams import hashed_features
from stockledger.llm.rows import filter_by_keys
from stockledger.operators.numbering import assign_ids
from stockledger.sources.scratch import materialize

# Capped because every task receives one log ratio per bucket.
MAX_BUCKETS = 1 << 22

_STEPS_PER_NAT = 1000
# Bytes of text per automaton. Larger chunks mean fewer repeated insertions of the same words.
_AUTOMATON_BYTES = 1 << 22


class ImportanceSampler:
    """Weight each document by how much more likely its features are in ``target`` than in ``docs``.

    The full ``text`` is tokenized into runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Features are all n-grams of 1 to ``max_words`` words, hashed into ``n_buckets``. Counts cover every row of both
    tables, including duplicates, and use add-one smoothing, so an empty target gives a uniform distribution.

    After counting, rows are deduplicated by ``doc_id`` and text. Rows with a null ID all get the same noise. Null or
    empty text has no features and a weight of 0. Other columns are ignored, and empty input produces empty results.
    The constructor scans both tables once and stores two bytes per feature for up to 65,536 buckets.
    """

    def __init__(
        self,
        docs: DataFrame,
        target: DataFrame,
        max_words: int = 2,
        n_buckets: int = 10_000,
    ) -> None:
        if max_words < 1 or not 1 <= n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"max_words must be positive, and n_buckets from 1 to {MAX_BUCKETS}"
            )
        self.docs = docs
        self.max_words = max_words
        self.n_buckets = n_buckets
        self._bucket_type = np.min_scalar_type(n_buckets - 1)
        self._features = materialize(
            self._hashed(docs.select("doc_id", text_hash().alias("text_hash"), "text"))
        )
        source_counts, target_counts = (
            self._count(df) + 1.0
            for df in (self._features, self._hashed(target[["text"]]))
        )
        ratios = (
            target_counts * source_counts.sum() / (source_counts * target_counts.sum())
        )
        self.gains = np.floor(_STEPS_PER_NAT * np.log(ratios)).astype(np.int64)

    def _hashed(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_words`` and ``buckets``, the packed bucket indices of its features."""
        max_words = self.max_words
        n_buckets = self.n_buckets
        bucket_type = self._bucket_type

        def featurize(chunk: pa.RecordBatch) -> pa.RecordBatch:
            features = hashed_features(chunk["text"], max_words, n_buckets)
            packed = binary_array(
                features.buckets.astype(bucket_type),
                bucket_type.itemsize * features.bounds,
            )
            result = chunk.drop_columns("text").append_column(
                "n_words", pa.array(features.n_words)
            )
            return result.append_column("buckets", packed.cast(pa.binary()))

        schema = df.drop("text").schema.add("n_words", "long").add("buckets", "binary")
        return df.mapInArrow(
            lambda batches: map(featurize, text_chunks(batches, _AUTOMATON_BYTES)),
            schema,
        )

    def _count(self, features: DataFrame) -> np.ndarray:
        """Count features per bucket. Each task pre-aggregates its input to at most one row per bucket."""
        n_buckets = self.n_buckets
        bucket_type = self._bucket_type

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(n_buckets, np.int64)
            for batch in batches:
                counts += np.bincount(
                    text_bytes(batch["buckets"])[0].view(bucket_type),
                    minlength=n_buckets,
                )
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        partial_counts = features.select("buckets").mapInArrow(
            aggregate_partition, "bucket long, n long"
        )
        totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        return np.bincount(
            totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets
        )

    def weights(self) -> DataFrame:
        """Return ``doc_id``, ``text_hash``, ``n_words``, ``n_features`` and ``weight`` for each document.

        The weight is the mean log ratio of the document's features, rounded down.
        """
        log_ratios = self.gains
        bucket_type = self._bucket_type

        def compute_weights(buckets: pa.Array) -> pa.StructArray:
            data, byte_offsets = text_bytes(buckets)
            offsets = byte_offsets // bucket_type.itemsize
            totals = np.diff(
                lengths_to_offsets(log_ratios[data.view(bucket_type)])[offsets]
            )
            counts = np.diff(offsets)
            return pa.StructArray.from_arrays(
                [counts, totals // np.maximum(counts, 1)], ["n_features", "weight"]
            )

        weighted = self._features.withColumn(
            "of",
            make_text_udf(compute_weights, "n_features long, weight long")("buckets"),
        )
        return weighted.select("doc_id", "text_hash", "n_words", "of.*").distinct()

    def draw(self, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
        """Return ``weights`` with a Gumbel-perturbed ``score`` and a 1-based ``rank`` (null if not sampled).

        Among documents with at least ``min_words`` words, the top ``percent`` by score are sampled, with the sample
        size rounded down. Ties are broken by ascending ID, nulls last.
        """
        if not 0 <= percent <= 100:
            raise ValueError("percent must be from 0 to 100")
        [draw], is_eligible = (
            hashed_draws(seed, "doc_id", 1),
            F.col("n_words") >= min_words,
        )
        noise = F.floor(-_STEPS_PER_NAT * F.ln(-F.ln((draw + 0.5) / 2.0**32)))
        scored = materialize(
            self.weights().withColumn("score", F.col("weight") + noise)
        )
        eligible = scored.filter(is_eligible)
        ranked = assign_ids(
            eligible, [F.desc("score"), F.asc_nulls_last("doc_id"), "text_hash"], "rank"
        )
        rank = F.when(F.col("rank") <= percent * eligible.count() // 100, F.col("rank"))
        return scored.filter(~is_eligible).unionByName(
            ranked.withColumn("rank", rank), allowMissingColumns=True
        )

    def resample(
        self, percent: int = 25, min_words: int = 20, seed: int = 7
    ) -> DataFrame:
        """Return the original rows of the documents sampled by ``draw``."""
        sampled = materialize(
            self.draw(percent, min_words, seed).filter(F.col("rank").isNotNull())
        )
        return filter_by_keys(
            self.docs, sampled, {"doc_id": F.col("doc_id"), "text_hash": text_hash()}
        )
