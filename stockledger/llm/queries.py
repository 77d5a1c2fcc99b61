"""Queries that run the corpus operators on full stored tables with production settings."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.frames import create_small_table
from stockledger.llm import (
    infilling,
    language,
    lines,
    mixing,
    pieces,
    quality,
    search,
    substrings,
    toxicity,
    urls,
    warc,
)
from stockledger.llm.columns import in_fold, null_to_empty
from stockledger.llm.importance import ImportanceSampler
from stockledger.llm.jaccard import JaccardJoin
from stockledger.sources.parquet import Tables
from stockledger.sources.scratch import materialize, make_scratch_folder

# (host, path prefix, action)
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

LOW_QUALITY = "low_quality"
# Target token shares: good text by language, plus a little low-quality text. Other languages keep their existing share.
DOMAIN_WEIGHTS = {"en": 0.46, "de": 0.18, "fr": 0.18, "es": 0.15, LOW_QUALITY: 0.03}

PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``<name>.parquet`` from ``data_dir``."""
    return Tables(spark, data_dir).as_stored(name)


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the production SentencePiece model path under ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def fit_production_mixture(
    docs: DataFrame, labels: DataFrame, keep: Sequence[str] = ()
) -> mixing.Mixture:
    """Fit sampling rates for ``DOMAIN_WEIGHTS``. Documents labelled as good use their language as the domain."""
    domain = F.when(F.col("quality") == 1, F.col("lang")).when(
        F.col("quality") == 0, LOW_QUALITY
    )
    labelled_docs = docs.select("doc_id", "lang").join(
        labels.select("doc_id", "quality"), "doc_id"
    )
    model = mixing.fit_domain_model(
        docs, labelled_docs.select("doc_id", domain.alias("domain"))
    )
    return mixing.fit_mixture(docs, model, DOMAIN_WEIGHTS, keep=keep)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, with vectors quantized to 1/1024."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", search.quantize("embedding").alias("vector")
    )
    return search.top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def url_verdicts(
    spark: SparkSession, data_dir: str, infer_aliases: bool = True
) -> DataFrame:
    """Classify each page as allowed or blocked by matching URL rules directly or through an alias.

    Aliases are those declared by the pages. With ``infer_aliases``, each URL's inferred canonical form is included too.
    """
    pages = read(spark, data_dir, "pages")
    rules = create_small_table(
        spark, URL_RULES, "host string, path string, action string"
    )
    links = urls.extract_declared_links(pages)
    if infer_aliases:
        links = links.unionByName(urls.infer_canonical_links(pages))
    return urls.apply_url_rules(pages.select("page_id", "url"), rules, links).drop(
        "url"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and return line counts, a hash of the remaining text and the keep bitmap."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = lines.apply_bitmaps(
        docs,
        lines.build_keep_bitmaps(docs),
        details=["n_lines", "n_dropped", "keep_runs"],
    )
    digest = F.sha2(null_to_empty("text"), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest, "keep_runs")


def archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back and index the records."""
    archive_dir = out_dir or make_scratch_folder(spark)
    warc.write_archives(read(spark, data_dir, "pages"), archive_dir)
    return warc.index_pages(warc.read_archives(spark, archive_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the cutoffs certified for its language."""
    docs = read(spark, data_dir, "documents").select("doc_id", "lang", "text")
    metrics_df = materialize(quality.add_quality_metrics(docs).drop("text"))
    cutoffs = quality.select_cutoffs(
        metrics_df, read(spark, data_dir, "labels"), "lang"
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    flagged_docs = quality.apply_cutoffs(metrics_df, cutoffs, "lang")
    return flagged_docs.select("doc_id", *metric_cols, "base_failed", "kept")


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids, decoded text and byte offsets."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode(docs, piece_model_path(tokenizer_dir), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.xxhash64("offsets").alias("offsets_hash"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels in the ``held_out`` fold (one of five) are excluded from training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 5, 0)
    model = toxicity.fit_toxicity_model(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        F.size("matches").alias("n_matches"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate for the target weights and number of sampled copies."""
    docs = read(spark, data_dir, "documents")
    mixture = fit_production_mixture(
        docs, read(spark, data_dir, "labels"), keep=["source"]
    )
    domains = (
        F.array(*map(F.lit, mixture.model.domains))
        .cast("array<string>")
        .alias("domain")
    )
    membership = F.arrays_zip(domains, F.col("posteriors").alias("posterior")).alias(
        "membership"
    )
    rates = mixing.fitted_rates(mixture).withColumn("target_gap", F.lit(mixture.gap))
    return rates.select(
        "doc_id", "source", "n_tokens", "rate", "n_copies", membership, "target_gap"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at an 85% Jaccard similarity threshold on four-word shingles."""
    return JaccardJoin(
        read(spark, data_dir, "documents"), width=4, percent=85
    ).components()


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The ``held_out`` fold (one of four) is excluded from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    predictions = language.identify(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format, split lengths, and hashes of its output and restored text."""
    examples = infilling.transform(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return infilling.restore(examples.drop("text")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if it is in the 25% sample."""
    sampler = ImportanceSampler(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return sampler.draw().select("doc_id", "n_features", "weight", "score", "rank")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in earlier documents and return counts and a hash of the remaining bytes."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.octet_length(null_to_empty("text")).cast("long")
    return substrings.remove_spans(docs, substrings.find_repeated_spans(docs)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
