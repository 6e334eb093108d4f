"""Represent texts as sets of hashed word shingles and compute their exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import floor

from starcast.llm.batches import sizes_to_bounds, bounds_to_range_ids
from starcast.llm.words import hash_windows, find_window_starts, hash_words

_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Similarity:
    """Two texts match when their sets of `words`-word shingles have a Jaccard similarity of at least `percent`."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                f"A shingle needs a word, and the similarity must be 1 to 100 percent: {self}"
            )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between matching sets."""
        return 1 - self.percent / 100

    def slack(self, size: Column) -> Column:
        """Return how many shingles of a set of this size can be missing from a matching set."""
        return floor(size * (100 - self.percent) / 100)

    def links(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether sets with these intersection and union sizes match, using integer arithmetic."""
        return 100 * intersection >= self.percent * union


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than `shingle_size` words becomes a single shingle, and a text without words has none.
    """
    hashes, bounds = hash_words(pc.ascii_lower(texts))
    word_counts = np.diff(bounds)
    padding = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    starts, shingle_bounds = find_window_starts(
        sizes_to_bounds(word_counts + padding), shingle_size
    )
    shingles = hash_windows(
        np.insert(hashes, np.repeat(bounds[1:], padding), 0), starts, shingle_size
    )
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in zip(shingle_bounds, shingle_bounds[1:])
    )
    return [
        np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
        for values in sorted_shingles
    ]


def sets_to_arrow(sets: Sequence[np.ndarray]) -> pa.Array:
    """Convert sets to an Arrow list array."""
    return pa.ListArray.from_arrays(
        sizes_to_bounds([len(values) for values in sets]).astype(np.int32),
        np.concatenate(sets),
    )


def sets_from_arrow(lists: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert an Arrow list array to sets. Inverse of `sets_to_arrow`."""
    values = pc.list_flatten(lists).to_numpy()
    bounds = sizes_to_bounds(pc.list_value_length(lists).to_numpy())
    return [values[start:end] for start, end in zip(bounds, bounds[1:])]


def compute_pairwise_overlaps(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for every pair of left and right sets. `right` defaults to `left`.

    Elements that occur more than once become the columns of a binary incidence matrix, which is multiplied in blocks.
    """
    sets = [*left, *(right or ())]
    sizes = np.array([len(values) for values in sets])
    right_start = len(left) if right else 0
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    counts = np.diff(
        np.flatnonzero(np.diff(elements[order])) + 1, prepend=0, append=len(order)
    )
    set_ids = bounds_to_range_ids(sizes_to_bounds(sizes))[
        order[np.repeat(counts > 1, counts)]
    ]
    bounds = sizes_to_bounds(counts[counts > 1])
    intersection = np.zeros((len(left), len(sets) - right_start), np.int64)
    block_width = max(1, _MAX_MATRIX_CELLS // len(sets))
    for start in range(0, len(bounds) - 1, block_width):
        block_bounds = bounds[start : start + block_width + 1]
        incidence = np.zeros((len(sets), len(block_bounds) - 1), np.float32)
        incidence[
            set_ids[block_bounds[0] : block_bounds[-1]],
            bounds_to_range_ids(block_bounds),
        ] = 1
        intersection += (incidence[: len(left)] @ incidence[right_start:].T).astype(
            np.int32
        )
    if not right:
        np.fill_diagonal(intersection, sizes)
    return intersection, sizes[: len(left), None] + sizes[right_start:] - intersection
