"""A minimal perfect hash over a fixed set of byte strings."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

from starcast.llm.batches import sizes_to_bounds
from starcast.llm.words import mix64

_BITS_PER_KEY = 2


class MinimalPerfectHash:
    """Maps n keys one-to-one to the slots 0 to n - 1, using a few bits per key (BBHash, Limasset et al. 2017).

    Each key sets a bit in the first level where it does not collide with another remaining key. Its
    slot is the rank of that bit, i.e. the number of set bits before it.
    """

    def __init__(self, keys: Sequence[bytes]):
        pending_digests, n_assigned = _digests(keys), 0
        if len(np.unique(pending_digests)) < len(keys):
            raise ValueError("The keys of a perfect hash must be distinct.")
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(pending_digests):
            n_bits = 64 * (_BITS_PER_KEY * len(pending_digests) // 64 + 1)
            positions = _bit_positions(
                pending_digests, len(self._levels), n_bits
            ).astype(np.int64)
            is_set = np.bincount(positions, minlength=n_bits) == 1
            words = np.packbits(is_set, bitorder="little").view("<u8")
            ranks = n_assigned + sizes_to_bounds(np.bitwise_count(words))
            self._levels.append((words, ranks))
            pending_digests = pending_digests[~is_set[positions]]
            n_assigned = ranks[-1]

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return each key's slot. Unknown keys map to another key's slot, so callers must verify the stored key."""
        digests = _digests(keys)
        slots = np.zeros(len(keys), np.int64)
        pending_indices = np.arange(len(keys))
        for level, (words, ranks) in enumerate(self._levels):
            word_index, bit_offset = np.divmod(
                _bit_positions(digests[pending_indices], level, 64 * len(words)),
                np.uint64(64),
            )
            shifted_words = words[word_index] >> bit_offset
            is_set = (shifted_words & np.uint64(1)).astype(bool)
            slots[pending_indices[is_set]] = (
                ranks[1:][word_index] - np.bitwise_count(shifted_words)
            )[is_set]
            pending_indices = pending_indices[~is_set]
        return slots


def _digests(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def _bit_positions(digests: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return mix64(digests + np.uint64(level)) % np.uint64(n_bits)
