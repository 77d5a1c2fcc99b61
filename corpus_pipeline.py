"""Convert raw documents to token ids for training: filter by language, deduplicate, mix domains and tokenize.

Each stage consumes the full output of the previous one, and all but the last preserve their input schema, passing
extra columns through unchanged regardless of name. Texts are never truncated, and every stage accepts an empty
DataFrame. Run with ``spark-submit corpus_pipeline.py --data FOLDER --out FOLDER``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm import language, lines, mixing, pieces
from stockledger.llm.columns import WORD
from stockledger.llm.jaccard import JaccardJoin
from stockledger.llm.queries import fit_production_mixture, piece_model_path, read
from stockledger.llm.stages import build_funnel_report, resume_stages
from stockledger.session import apply_plan_settings, get_session
from stockledger.sources import files
from stockledger.sources.scratch import materialize


def filter_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: language.LanguageModel | None = None,
    strict: bool = False,
) -> DataFrame:
    """Drop documents with no letters (including null or empty text) or no confident language prediction.

    If no ``model`` is given, one is trained on the documents' ``lang`` labels. Unlabeled and duplicate rows are
    classified by their text like any other. If no document has a ``lang``, all documents containing a letter are kept
    with a warning, or ``ValueError`` is raised in ``strict`` mode.
    """
    apply_plan_settings(spark)
    return language.filter_by_confidence(
        docs, model or language.fit_language_model(docs), strict=strict
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also occur in a document with a smaller id, and recompute ``n_chars``.

    Documents left with no words, such as exact duplicates or those with null text, are dropped. Rows with the same id
    are not deduplicated against each other, so duplicate rows are all kept.
    """
    apply_plan_settings(spark)
    deduplicated = lines.deduplicate(docs).filter(F.col("text").rlike(WORD))
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster (80% Jaccard similarity of five-word shingles).

    Near duplicates share most of their lines, so they are no longer similar after line deduplication. Documents are
    therefore also linked if their original texts in the input ``documents`` table match. Duplicate rows form one
    cluster. Documents with no words or no id are not clustered and are always kept.
    """
    apply_plan_settings(spark)
    original_components = None
    if files.exists(spark, f"{sf_dir}/documents.parquet"):
        original_docs = lines.find_original_texts(
            docs, read(spark, sf_dir, "documents")
        )
        original_components = JaccardJoin(
            original_docs, width=5, percent=80
        ).components()
    return JaccardJoin(docs, width=5, percent=80).deduplicated(
        also_linked=original_components
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample rows to match the target domain weights while preserving the total token count.

    Domains are learned from ``labels``, and a domain with no target keeps its current share. Documents with no words
    are dropped, and duplicate rows are sampled identically.
    """
    return mixing.resample(
        docs, fit_production_mixture(docs, read(spark, sf_dir, "labels"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``ids`` and byte ``offsets``, with a round-trip check. Null text is treated as empty."""
    apply_plan_settings(spark)
    encoded = pieces.encode(
        docs.select("doc_id", "lang", "source", "text"),
        piece_model_path(),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        "offsets",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("is_lossless"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("mixing", mix_domains),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input ``documents``, materializing each output as Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages missing from the output directory, then print each stage's output path and row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--out",
        required=True,
        metavar="FOLDER",
        help="keeps every stage's output, for restarts too",
    )
    args = parser.parse_args(argv)
    outputs = resume_stages(get_session(), STAGES, args.data, args.out)
    for output in outputs:
        print(f"{output.name}: {output.path}")
    build_funnel_report(outputs).orderBy("place").show()


if __name__ == "__main__":
    main()
