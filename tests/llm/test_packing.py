"""Tests for sequence chunking, packing and assembly, using synthetic prompts and responses."""

import json
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starcast.llm.packing import (
    Limits,
    assemble_sequences,
    cut,
    build_document_examples,
    dot_product_packing,
    build_instruction_examples,
    pack_pieces,
)
from starcast.llm.queries import (
    PACKING_VOCABULARY,
    packed_conversations,
    packed_documents,
)
from starcast.llm.tokens import JsonTokenizer, resolve_vocabulary_path
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    frame,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(PACKING_VOCABULARY)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer(spark):
    return JsonTokenizer(spark, resolve_vocabulary_path(PACKING_VOCABULARY))


def group_by_sequence(pieces):
    """Group pieces by sequence, asserting that each sequence is contiguous from offset 0."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


def assert_tokens_packed_once(pieces, rows, encode):
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*encode(text), 0], "<u4")
        for start in range(0, len(ids), 1024):
            expected[
                doc_id,
                start,
                len(ids[start : start + 1024]),
                zlib.crc32(ids[start : start + 1024]),
                len(ids),
            ] += 1
    assert Counter(tuple(piece[:5]) for piece in pieces) == expected
    assert all(
        sum(piece.length for piece in sequence) <= 1024
        for sequence in group_by_sequence(pieces)
    )


def test_packs_documents_with_little_padding(
    spark, larger_dir, sample_documents, encode
):
    pieces = packed_documents(spark, larger_dir).collect()
    assert_tokens_packed_once(
        pieces, [(doc["doc_id"], doc["text"]) for doc in sample_documents], encode
    )
    assert sum(piece.length for piece in pieces) > 0.99 * 1024 * len(
        group_by_sequence(pieces)
    )


def test_packs_all_edge_case_and_duplicate_rows(
    spark, odd_corpus_dir, empty_corpus_dir, encode
):
    assert_tokens_packed_once(
        packed_documents(spark, odd_corpus_dir).collect(),
        [row[:2] for row in make_edge_case_rows()],
        encode,
    )
    assert packed_documents(spark, empty_corpus_dir).count() == 0


def test_instruction_packing_respects_all_limits_and_preserves_tokens(
    spark, tokenizer, encode
):
    limits = Limits(tokens=96, segments=3, loss_tokens=40)
    pairs = [
        (generate_text(n, n % 25), generate_text(-n, n * 7 % 11)) for n in range(120)
    ] + [(None, None), ("Why?", generate_text(0, 60))]
    examples = build_instruction_examples(
        frame(spark, pairs, "prompt string, response string"),
        tokenizer.encode,
        end_id=7,
    )
    sequences = assemble_sequences(
        pack_pieces(cut(examples, limits), limits, pool_size=50),
        pad_id=9,
        limits=limits,
    ).collect()

    loss_token_counts = Counter()
    masked_token_counts = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else limits.tokens
        )
        assert (
            set(ids[sequence.n_tokens :]) <= {9}
            and len(sequence.segments) <= limits.segments
        )
        assert (
            sum(segment.loss_tokens for segment in sequence.segments)
            <= limits.loss_tokens
        )
        for offset, length, loss_tokens in sequence.segments:
            masked_token_counts.update(ids[offset : offset + length - loss_tokens])
            loss_token_counts.update(
                ids[offset + length - loss_tokens : offset + length]
            )
    assert masked_token_counts == Counter(
        token for prompt, _ in pairs for token in encode(prompt)
    )
    assert loss_token_counts == Counter(
        token for _, response in pairs for token in [*encode(response), 7]
    )


def test_packs_conversations_with_loss_token_limit_as_binding_constraint(
    spark, larger_dir, encode
):
    pieces = packed_conversations(spark, larger_dir).collect()
    totals = np.array(
        [
            np.sum([(p.length, 1, p.loss_tokens) for p in sequence], axis=0)
            for sequence in group_by_sequence(pieces)
        ]
    )
    turns = pq.read_table(f"{larger_dir}/conversations.parquet").to_pylist()
    assert totals[:, 2].sum() == sum(
        len(encode(turn["text"])) + 1 for turn in turns if turn["role"] == "assistant"
    )
    assert (totals <= [1024, 8, 512]).all()
    assert totals[:, 2].mean() / 512 > max(0.9, totals[:, 0].mean() / 1024)


@given(
    st.lists(
        st.tuples(st.integers(0, 16), st.just(1), st.integers(0, 8)),
        min_size=16,
        max_size=16,
    )
)
def test_dot_product_packing_matches_brute_force(items):
    # Powers of two throughout keep the floating-point scores exact, so rounding cannot create or break ties.
    bin_ids, offsets = dot_product_packing(np.array(items), np.array([16, 4, 8]))
    assert list(zip(bin_ids, offsets)) == brute_force.pack_by_dot_product(
        items, (16, 4, 8)
    )


def test_dot_product_packing_pairs_complementary_items():
    demands = np.array([[30, 1, 25]] * 20 + [[70, 1, 5]] * 20)
    bin_ids, _ = dot_product_packing(demands, np.array([100, 8, 30]))
    assert len(set(bin_ids)) == 20


@given(
    st.lists(
        st.tuples(st.integers(0, 20), st.just(1), st.integers(0, 9)),
        min_size=1,
        max_size=40,
    )
)
def test_no_bin_overflows(items):
    demands = np.array(items)
    capacity = np.array([20, 4, 9])
    bin_ids, _ = dot_product_packing(demands, capacity)
    assert all(
        (demands[bin_ids == bin_id].sum(axis=0) <= capacity).all() for bin_id in bin_ids
    )


def test_distributes_duplicates_across_pools_and_preserves_other_columns(
    spark, tokenizer
):
    docs = with_clashing_columns(documents(spark, ["the same"] * 200).drop("doc_id"))
    pieces = pack_pieces(
        cut(build_document_examples(docs, tokenizer.encode, 0)), pool_size=20
    ).collect()
    assert len(pieces) == 200 and len(group_by_sequence(pieces)) == 10
    assert_clashing_columns_preserved(pieces)


def test_rejects_invalid_settings(spark, tmp_path):
    with pytest.raises(ValueError, match="exceeds"):
        dot_product_packing(np.array([[9, 1, 0]]), np.array([8, 1, 1]))
    with pytest.raises(ValueError, match="at least 1"):
        Limits(segments=0)
    (tmp_path / "other.json").write_text(
        json.dumps({"pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        JsonTokenizer(spark, tmp_path / "other.json")
