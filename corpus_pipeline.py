"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Stage outputs are written to the cluster's
shared storage and read back, so losing an executor never recomputes a completed stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from starcast.llm.credentials import SecretScanner
from starcast.llm.language import LanguageModel, filter_by_language
from starcast.llm.near_duplicates import drop_near_duplicates
from starcast.llm.packing import assemble_sequences, pack_pieces
from starcast.llm.quality import Cascade
from starcast.llm.queries import END_OF_DOCUMENT, corpus_table, document_pieces
from starcast.llm.shingles import Similarity
from starcast.llm.starter_labels import secret_labels
from starcast.session import build_session
from starcast.toolkit.scratch import leaves_only_result, release


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters or match none of the corpus's labelled languages.

    The full text is classified, whether or not it has a label. Duplicate rows are treated identically.
    Empty input returns an empty result.
    """
    return filter_by_language(docs, LanguageModel.fit(docs), labels="lang")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones.

    Rules apply to the full text. Duplicate rows are treated identically. Empty input returns an empty result.
    """
    return Cascade.tuned(docs).keep(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster.

    Documents match at 80% Jaccard similarity over the 5-word shingles of their full text. Null and
    empty texts never match and are all kept. Empty input returns an empty result.
    """
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets anywhere in the text with a placeholder, and update `n_chars` if the column exists.

    All rows are kept, including duplicates. Null, empty and secret-free texts are unchanged.
    Empty input returns an empty result.
    """
    scanner = SecretScanner.fit(secret_labels(spark))
    scanned = docs.select(
        struct("*").alias("doc"), scanner.redact("text", "[REDACTED]").alias("text")
    )
    redacted = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        redacted = redacted.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    doc = when(col("text") != col("doc.text"), redacted).otherwise(col("doc"))
    return scanned.select(doc.alias("doc")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences of 1,024, returning one row per document chunk with its token `ids`.

    `doc_id` is the only document column retained. A null or empty text becomes a single end-of-document
    token, and long texts are split. Duplicate rows are packed separately. Empty input returns an empty result.
    """
    return pack_pieces(document_pieces(docs))


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input returns an empty result."""
    docs = corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = leaves_only_result(stage)(spark, docs, sf_dir)
        release(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, and write one row per padded sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args(argv)
    assemble_sequences(
        run(build_session(), args.data), pad_id=END_OF_DOCUMENT
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
