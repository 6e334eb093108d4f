"""Tests for each stage of the corpus pipeline, using synthetic documents and fake credentials."""

import hashlib

import numpy as np

import corpus_pipeline
from starcast.toolkit.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_preserved,
    to_multiset,
    documents,
    frame,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def test_each_stage_takes_effect_and_preserves_schema(spark, sample_dir):
    text_with_secret = (
        f"{generate_text(7, 60)} token = {hashlib.sha1(b'made up').hexdigest()} end"
    )
    texts = {20: generate_text(6, 200), 21: generate_text(6, 199), 22: text_with_secret}
    rows = [
        *make_edge_case_rows(),
        *((key, text, "xx", "test", len(text)) for key, text in texts.items()),
    ]
    docs = with_clashing_columns(frame(spark, rows, DOCUMENTS_SCHEMA))
    input_dtypes, rows_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sample_dir))
        rows_by_stage[name] = docs.collect()

    def get_doc_ids(stage_name):
        return to_multiset([row.doc_id] for row in rows_by_stage[stage_name])

    assert all(any(map(str.isalpha, row.text)) for row in rows_by_stage["language_id"])
    assert get_doc_ids("quality_rules") == to_multiset(
        [key] for key in (8, 10, 10, 10, 10, None, 20, 21, 22)
    )
    assert (
        get_doc_ids("near_duplicates")
        == get_doc_ids("secret_scan")
        == to_multiset([key] for key in (8, 10, 10, None, 20, 22))
    )
    (redacted_row,) = set(rows_by_stage["secret_scan"]) - set(
        rows_by_stage["near_duplicates"]
    )
    assert (
        redacted_row.text == f"{generate_text(7, 60)} [REDACTED] end"
        and redacted_row.n_chars == len(redacted_row.text)
    )
    assert_clashing_columns_preserved(rows_by_stage["secret_scan"])
    assert to_multiset(
        [piece.doc_id] for piece in rows_by_stage["packing"] if piece.start == 0
    ) == get_doc_ids("secret_scan")


def test_packs_most_generated_documents_into_nearly_full_sequences(
    spark, sample_dir, tmp_path
):
    corpus_pipeline.main([sample_dir, f"{tmp_path}/sequences"])
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    ids = np.concatenate(
        [np.frombuffer(row.ids, "<u4")[: row.n_tokens] for row in sequences]
    )
    assert 120 < np.count_nonzero(ids == 0) < 190 and len(ids) > 0.97 * 1024 * len(
        sequences
    )


def test_redacts_secrets_without_n_chars_column(spark, sample_dir):
    docs = documents(spark, ["password = madeUpForTheTest1", None, ""])
    redacted = corpus_pipeline.redact_secrets(spark, docs, sample_dir)
    assert sorted(redacted.collect()) == [(0, "[REDACTED]"), (1, None), (2, "")]


def test_empty_corpus_yields_empty_output(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).count() == 0
