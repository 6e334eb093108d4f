"""Token id columns and an encoder for vocabularies from the `tokenizers` library.

A text's ids are packed into one binary value of little-endian unsigned 32-bit integers. A trainer
can read it with `numpy.frombuffer`, and Spark can slice, concatenate and hash it without unpacking.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import length
from tokenizers import Tokenizer

from starcast.llm.batches import (
    BATCH_BYTES,
    WorkerCache,
    sizes_to_bounds,
    binary_array_from_buffers,
    concat_ranges,
    map_slices,
    to_python_objects,
    raw,
)

ID_TYPE, ID_BYTES = "<u4", 4
# Encode a whole batch at a time, because larger slices benefit more from word deduplication.
ENCODING_SLICE_BYTES = 2 * BATCH_BYTES
_REMEMBERED_WORDS = 400_000
_LONGEST_REMEMBERED = 32
_SLOTS = 1 << 20
_WORDS_PER_CALL = 256

# The ASCII control characters and space, plus the UTF-8 lead bytes that can start a whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_IS_NON_WHITESPACE_LEAD_BYTE = ~np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of `name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(directory, name)


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (length(ids) / ID_BYTES).cast("long")


def encode_by_words(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode texts by passing each distinct word of the batch to `encode_words` once; see `_find_word_boundaries`."""
    data, offsets = raw(texts)
    is_boundary = _find_word_boundaries(data, offsets)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    words = binary_array_from_buffers(data, starts).dictionary_encode()
    return concat_ranges(
        encode_words(words.dictionary).take(words.indices),
        np.searchsorted(starts, offsets),
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of positions that no byte-level BPE pre-token spans, so splitting there preserves the ids.

    Boundaries fall before a space or newline that precedes a visible character, and between a letter
    and a following digit or punctuation mark.
    """
    is_separator = (data == ord(" ")) | (data == ord("\n"))
    is_separator[offsets[offsets > 0] - 1] = False
    separator_indices = np.flatnonzero(is_separator)
    symbol_indices = 1 + np.flatnonzero((data[1:] > ord(" ")) & (data[1:] < ord("A")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        separator_indices[_IS_NON_WHITESPACE_LEAD_BYTE[data[separator_indices + 1]]]
    ] = is_boundary[symbol_indices[_IS_LETTER[data[symbol_indices - 1]]]] = True
    return is_boundary


class WordTokenCache:
    """A bounded cache of token ids for short words. It never evicts, as the words seen first tend to be frequent.

    Every worker has its own cache, so entries are stored in two Arrow arrays rather than as Python
    objects. A word's hash selects the slot that holds its index. On a collision, the existing entry stays.
    """

    def __init__(self) -> None:
        self._slots = np.zeros(_SLOTS, np.int32)
        # Free slots point to the empty word, which has no ids.
        self._words = self._ids = pa.array([b""], pa.binary())

    def ids(
        self, words: Sequence[bytes], encode: Callable[[list[bytes]], list[bytes]]
    ) -> pa.Array:
        """Return the token ids of `words`, passing only the cache misses to `encode`."""
        word_array = pa.array(words, pa.binary())
        slots = np.fromiter(map(hash, words), np.int64, len(words)) % _SLOTS
        cache_indices = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(cache_indices), word_array).to_numpy(
                zero_copy_only=False
            )
        )
        new_words = word_array.take(misses)
        new_ids = pa.array(encode(to_python_objects(new_words)), pa.binary())
        order = np.arange(len(words))
        order[misses] = len(words) + np.arange(len(misses))
        self._remember(new_words, new_ids, slots[misses])
        return pa.concat_arrays([self._ids.take(cache_indices), new_ids]).take(order)

    def _remember(self, words: pa.Array, ids: pa.Array, slots: np.ndarray) -> None:
        cacheable = np.flatnonzero(
            (np.diff(raw(words)[1]) <= _LONGEST_REMEMBERED) & (self._slots[slots] == 0)
        )
        if len(to_insert := cacheable[: _REMEMBERED_WORDS - len(self._words)]):
            self._slots[slots[to_insert]] = len(self._words) + np.arange(len(to_insert))
            self._words = pa.concat_arrays([self._words, words.take(to_insert)])
            self._ids = pa.concat_arrays([self._ids, ids.take(to_insert)])


class JsonTokenizer:
    """A byte-level BPE tokenizer in the `tokenizers` JSON format. Special tokens in the input are treated as plain text."""

    def __init__(self, spark: SparkSession, path: str | Path):
        config_json = Path(path).read_text(encoding="utf-8")
        if not _supports_wordwise_encoding(json.loads(config_json)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        self._encoder = WorkerCache(spark, _WordEncoder, config_json)

    def encode(self, text: Column | str) -> Column:
        """Encode each text in full as packed token ids. A null or empty text yields no ids."""
        encoder = self._encoder
        return map_slices(
            text, lambda texts: encode_by_words(texts, encoder.get()), "binary"
        )


def _supports_wordwise_encoding(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            config.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and all(token["special"] for token in config.get("added_tokens", []))
    )


class _WordEncoder:
    """Encodes many words per tokenizer call, then splits the ids back into words using each token's byte length."""

    def __init__(self, config_json: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._memory = WordTokenCache()

    def __call__(self, words: pa.Array) -> pa.Array:
        return self._memory.ids(to_python_objects(words), self._encode)

    def _encode(self, words: list[bytes]) -> list[bytes]:
        data, offsets = raw(pa.array(words, pa.binary()))
        is_chunk_start = ~_find_word_boundaries(data, offsets)[offsets]
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = to_python_objects(
            binary_array_from_buffers(data, offsets[is_chunk_start]).cast(pa.string())
        )
        encoded = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        token_offsets = np.searchsorted(
            sizes_to_bounds(self._token_bytes[ids]), offsets
        )
        return to_python_objects(
            binary_array_from_buffers(ids.view(np.uint8), ID_BYTES * token_offsets)
        )
