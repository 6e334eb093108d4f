"""Tests for the two-tier BPE encoder: parity with tiktoken and the encode/decode round trip."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.bpe import BytePairCodec, Vocabulary, merge_bytes, read_ranks
from starcast.llm.perfect_hash import MinimalPerfectHash
from starcast.llm.queries import MULTILINGUAL_RANKS, token_round_trip
from starcast.llm.tokens import resolve_vocabulary_path
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    to_multiset,
    make_edge_case_rows,
    with_clashing_columns,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
# The published pre-tokenization regex for the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_vocabulary_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


@pytest.fixture(scope="module")
def encode(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def report(rows, encode):
    encoded_rows = [
        (doc_id, encode(text), (text or "").encode()) for doc_id, text in rows
    ]
    return to_multiset(
        (
            doc_id,
            len(ids) // 4,
            *(hashlib.sha256(payload).hexdigest() for payload in (ids, text_bytes)),
        )
        for doc_id, ids, text_bytes in encoded_rows
    )


def test_document_token_ids_match_tiktoken(spark, larger_dir, sample_documents, encode):
    result_df = token_round_trip(spark, larger_dir)
    assert to_multiset(result_df.collect()) == report(
        [(doc["doc_id"], doc["text"]) for doc in sample_documents], encode
    )
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)


def test_handles_edge_case_rows_and_empty_table(
    spark, odd_corpus_dir, empty_corpus_dir, encode
):
    assert to_multiset(token_round_trip(spark, odd_corpus_dir).collect()) == report(
        [row[:2] for row in make_edge_case_rows()], encode
    )
    assert token_round_trip(spark, empty_corpus_dir).count() == 0


def test_round_trip_restores_text_and_preserves_other_columns(
    spark, odd_documents, ranks
):
    codec = BytePairCodec(spark, ranks)
    rows = (
        with_clashing_columns(odd_documents)
        .withColumn("back", codec.decode(codec.encode("text")))
        .collect()
    )
    assert all(row.back == (row.text or "").encode() for row in rows)
    assert_clashing_columns_preserved(rows)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(" \n\t\x1c\x85\u00a0\u2003\u3000'stlé漢1.😀") | st.text(), min_size=1
    )
)
def test_arbitrary_text_batches_match_tiktoken(vocabulary, encode, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        encode(text) for text in texts
    ]


def test_pre_tokenization_matches_tiktoken_for_every_code_point(vocabulary, encode):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    ]
    # A symbol absorbs the following apostrophe, whereas a letter or digit leaves the contraction intact.
    texts = [f"a{chr(code_point)}'s 1{chr(code_point)}1" for code_point in code_points]
    actual = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        hex(code_point)
        for code_point, text, ids in zip(code_points, texts, actual)
        if ids != encode(text)
    ] == []


def test_exact_pre_token_match_is_used_even_if_unreachable_by_merges():
    ranks = {**BYTE_VOCAB, b"abc": 300}
    assert merge_bytes(b"abc", ranks) == list(b"abc")
    assert Vocabulary(ranks).encode(pa.array(["abc"])).to_pylist() == [
        (300).to_bytes(4, "little")
    ]


def test_equal_pairs_merge_left_to_right():
    assert merge_bytes(b"aaaaa", {**BYTE_VOCAB, b"aa": 256}) == [256, 256, ord("a")]


@given(st.sets(st.binary(max_size=6), max_size=300))
def test_hash_is_perfect_and_minimal(keys):
    assert sorted(MinimalPerfectHash(list(keys)).slots(list(keys))) == list(
        range(len(keys))
    )


def test_rejects_unknown_token_ids_and_incomplete_vocabularies(spark):
    with pytest.raises(ValueError, match="not ids"):
        Vocabulary({**BYTE_VOCAB, b"ab": 300}).decode(
            pa.array([(299).to_bytes(4, "little")])
        )
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec(spark, {b"a": 0})
