"""Byte-level BPE with a two-tier lookup: a perfect hash for whole pre-tokens, and heap-based merging for misses."""

from __future__ import annotations

import base64
import re
import struct
import sys
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from starcast.llm.batches import (
    WorkerCache,
    sizes_to_bounds,
    binary_array_from_buffers,
    concat_ranges,
    map_slices,
    to_python_objects,
    raw,
    make_struct_array,
)
from starcast.llm.perfect_hash import MinimalPerfectHash
from starcast.llm.tokens import (
    ENCODING_SLICE_BYTES,
    ID_BYTES,
    ID_TYPE,
    WordTokenCache,
    encode_by_words,
)

# Characters with the Unicode White_Space property, formatted for use inside a regex character class.
_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SURROGATES = slice(0xD800, 0xE000)


class BytePairCodec:
    """Encodes and decodes columns using BPE merge ranks, without special tokens and without a shuffle.

    Only the vocabulary is broadcast. Null text and null token ids are treated as empty. Texts and
    individual pre-tokens may have any length; merging n bytes takes O(n log n) time.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a rank for every single byte."
            )
        self._vocabulary = WorkerCache(spark, Vocabulary, dict(ranks))

    @classmethod
    def from_file(cls, spark: SparkSession, path: str | Path) -> BytePairCodec:
        """Load a codec from a rank file; see `read_ranks` for the format."""
        return cls(spark, read_ranks(path))

    def encode(self, text: Column | str) -> Column:
        """Encode each text as one binary value of token ids. Duplicates get equal ids; empty input yields no rows."""
        return map_slices(
            text,
            lambda texts: self._vocabulary.get().encode(texts),
            "binary",
            ENCODING_SLICE_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. An out-of-vocabulary id raises an error."""
        return map_slices(
            ids, lambda values: self._vocabulary.get().decode(values), "binary"
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of each text's token `ids` and their `decoded` bytes, computed in a single UDF call."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._vocabulary.get().encode(texts)
            return make_struct_array(
                ids=ids, decoded=self._vocabulary.get().decode(ids)
            )

        return map_slices(
            text, encode_and_decode, "ids binary, decoded binary", ENCODING_SLICE_BYTES
        )


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read merge ranks from a file with one Base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Vocabulary:
    """Per-worker lookup tables for encoding and decoding."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._hash = MinimalPerfectHash(list(ranks))
        self._id_in_slot = np.zeros(len(ranks), ID_TYPE)
        self._id_in_slot[self._hash.slots(list(ranks))] = list(ranks.values())
        tokens = {rank: token for token, rank in ranks.items()}
        self._token_of_id = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )
        self._split = _build_pre_token_pattern().findall
        self._memory = WordTokenCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids."""
        return encode_by_words(texts, self._encode_words)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each sequence of token ids to bytes."""
        data, offsets = raw(ids)
        tokens = self._token_of_id.take(data.view(ID_TYPE))
        if tokens.null_count or (offsets % ID_BYTES).any():
            raise ValueError("The values to decode are not ids of this vocabulary.")
        return concat_ranges(tokens, offsets // ID_BYTES)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        pre_tokens = [
            pre_token
            for word in to_python_objects(words.cast(pa.string()))
            for pre_token in self._split(word)
        ]
        dict_encoded = (
            pa.array(pre_tokens, pa.string()).cast(pa.binary()).dictionary_encode()
        )
        sizes = (
            pc.binary_length(dict_encoded.dictionary)
            .take(dict_encoded.indices)
            .to_numpy()
        )
        ids = self._encode_pre_tokens(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return concat_ranges(
            ids, np.searchsorted(sizes_to_bounds(sizes), raw(words)[1])
        )

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        candidate_ids = self._id_in_slot[
            self._hash.slots(to_python_objects(pre_tokens))
        ]
        is_miss = pc.not_equal(self._token_of_id.take(candidate_ids), pre_tokens)
        merged_ids = self._memory.ids(
            to_python_objects(pre_tokens.filter(is_miss)), self._merge_all
        )
        single_token_ids = binary_array_from_buffers(
            candidate_ids.view(np.uint8), ID_BYTES * np.arange(len(candidate_ids) + 1)
        )
        return pc.replace_with_mask(single_token_ids, is_miss, merged_ids)

    def _merge_all(self, pre_tokens: list[bytes]) -> list[bytes]:
        merged_ids = (merge_bytes(pre_token, self._ranks) for pre_token in pre_tokens)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in merged_ids]


def _build_pre_token_pattern() -> re.Pattern[str]:
    """Build the GPT-2 pre-tokenizer regex.

    It matches contractions, runs of letters, digits or symbols with an optional leading space, and whitespace.
    Libraries use different Unicode versions and so disagree on what counts as a letter or digit.
    The character classes are generated from Arrow's tables, which match tiktoken's.
    """
    letter = _build_character_class(pc.utf8_is_alpha)
    digit = _build_character_class(pc.utf8_is_numeric)
    space = _WHITE_SPACE
    runs = f" ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d|{runs}|[{space}]+(?![^{space}])|[{space}]+"
    )


def _build_character_class(predicate: Callable[[pa.Array], pa.Array]) -> str:
    """Return regex character class ranges covering all characters that satisfy `predicate`."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    matches = code_points[
        pc.indices_nonzero(predicate(pa.array(code_points.view("<U1"))))
    ]
    ranges = np.split(matches, np.flatnonzero(np.diff(matches) > 1) + 1)
    return "".join(
        f"{chr(char_range[0])}-{chr(char_range[-1])}" for char_range in ranges
    )


def merge_bytes(data: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges, lowest rank first and leftmost on ties, until none remain, and return the token ids.

    Tokens are stored in a doubly linked list indexed by start offset. Each heap entry identifies a pair
    to merge, and is skipped as stale if either token has changed since it was pushed.
    """
    size, get_rank = len(data), ranks.get
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(data[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if next_start[start] != middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, 0, start
        if start and (rank := get_rank(data[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], start, end))
        if end < size and (rank := get_rank(data[start : next_start[end]])) is not None:
            heappush(heap, (rank, start, end, next_start[end]))
    return [ranks[data[start:end]] for start, end in enumerate(next_start) if end]
