"""Per-text counts used by the quality rules, each computed over a whole batch of texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.batches import to_python_objects, bounds_to_range_ids, sum_ranges, raw
from starcast.llm.words import (
    window_coverage_mask,
    hash_windows,
    find_window_starts,
    word_byte_mask,
    hash_words,
    find_word_spans,
)

REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
# ASCII letters and UTF-8 lead bytes, excluding the lead bytes of the symbol and emoji blocks.
_STARTS_LETTER = np.array(
    [
        bytes([byte]).isalpha() or (0xC3 <= byte < 0xF0 and byte != 0xE2)
        for byte in range(256)
    ]
)


def n_words(texts: pa.Array) -> np.ndarray:
    """Count the words, delimited by ASCII whitespace."""
    return np.diff(find_word_spans(*raw(texts))[2])


def word_chars(texts: pa.Array) -> np.ndarray:
    """Count the code points in words."""
    data, offsets = raw(texts)
    return sum_ranges(word_byte_mask(data) & (data & 0xC0 != 0x80), offsets)


def n_symbols(texts: pa.Array) -> np.ndarray:
    """Count the characters that are in SYMBOLS."""
    data, offsets = raw(texts)
    return sum_ranges(_IS_SYMBOL[data], offsets)


def n_dup_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line."""
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()]
        for text in to_python_objects(texts.cast(pa.binary()))
    )
    return np.array(
        [len(lines) - len(set(lines)) for lines in lines_per_text], np.int64
    )


def n_repeat_words(texts: pa.Array) -> np.ndarray:
    """Count the words in n-grams of REPEAT_WINDOW words that repeat within a text, including the first occurrence."""
    hashes, bounds = hash_words(texts)
    starts, window_bounds = find_window_starts(bounds, REPEAT_WINDOW)
    window_keys = hash_windows(hashes, starts, REPEAT_WINDOW) + bounds_to_range_ids(
        window_bounds
    )
    order = np.argsort(window_keys)
    equal_to_next = np.flatnonzero(np.diff(window_keys[order]) == 0)
    repeated_starts = starts[order[np.concatenate([equal_to_next, equal_to_next + 1])]]
    return sum_ranges(
        window_coverage_mask(len(hashes), repeated_starts, REPEAT_WINDOW), bounds
    )


def n_echo_words(texts: pa.Array) -> np.ndarray:
    """Count the words that are identical to the preceding word."""
    hashes, bounds = hash_words(texts)
    pair_starts, pair_bounds = find_window_starts(bounds, 2)
    return sum_ranges(hashes[pair_starts] == hashes[pair_starts + 1], pair_bounds)


def n_letter_words(texts: pa.Array) -> np.ndarray:
    """Count the words that contain a letter in any script."""
    data, offsets = raw(texts)
    starts, _, bounds = find_word_spans(data, offsets)
    return sum_ranges(np.logical_or.reduceat(_STARTS_LETTER[data], starts), bounds)


def n_capitals(texts: pa.Array) -> np.ndarray:
    """Count the uppercase ASCII letters."""
    data, offsets = raw(texts)
    return sum_ranges((data >= ord("A")) & (data <= ord("Z")), offsets)


def n_lines(texts: pa.Array) -> np.ndarray:
    """Count the lines, including empty ones."""
    return pc.count_substring(texts, "\n").to_numpy() + np.int64(1)


Measure = Callable[[pa.Array], np.ndarray]
