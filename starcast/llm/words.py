"""Word splitting and 64-bit hashing for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from starcast.llm.batches import sizes_to_bounds, raw

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_SHORT_WORD_BYTES = 48
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes: all except space and the control characters from tab to carriage return."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start and end offsets in `data`, and each text's bounds in those arrays."""
    is_word_byte = word_byte_mask(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of the full bytes of every word, and each text's bounds in that array."""
    data, offsets = raw(texts)
    starts, ends, bounds = find_word_spans(data, offsets)
    sizes = ends - starts
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    hashes = mix64(
        (uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(sizes, 8)])
        ^ (sizes.view(np.uint64) * _GOLDEN_RATIO)
    )
    pending_indices = np.flatnonzero(sizes > 8)
    for byte_offset in range(8, _MAX_SHORT_WORD_BYTES, 8):
        remaining_bytes = sizes[pending_indices] - byte_offset
        hashes[pending_indices] = mix64(
            hashes[pending_indices]
            ^ (
                uint64_view[starts[pending_indices] + byte_offset]
                & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
        )
        pending_indices = pending_indices[remaining_bytes > 8]
    for word_index in pending_indices:
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            data[starts[word_index] : ends[word_index]]
        )
    return hashes, bounds


def find_window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of every sliding window of `width` words within a text, and each text's bounds in that array."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    window_bounds = sizes_to_bounds(counts)
    return (
        np.arange(window_bounds[-1])
        + np.repeat(bounds[:-1] - window_bounds[:-1], counts),
        window_bounds,
    )


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray | slice, width: int
) -> np.ndarray:
    """Return a signed 64-bit hash of the window of `width` words at each of `starts`."""
    window_hashes = hashes[starts]
    for offset in range(1, width):
        window_hashes = window_hashes * _GOLDEN_RATIO + hashes[offset:][starts]
    return mix64(window_hashes).view(np.int64)


def window_coverage_mask(n_words: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the words covered by a window that begins at one of `starts`."""
    is_covered = np.zeros(n_words, bool)
    for offset in range(width):
        is_covered[starts + offset] = True
    return is_covered
