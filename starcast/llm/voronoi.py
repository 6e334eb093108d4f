"""Per-task steps of the metric similarity join: choose pivots, partition sets into cells, and join a small region.

Jaccard distance is a metric. If x is nearest to pivot p, y is nearest to q and the two are within
r, then by the triangle inequality d(y, p) <= d(y, q) + 2r. So y is replicated to the cell of every
earlier pivot in that window, and each similar pair is found in the earlier of its two cells (Jacox
and Samet 2008; Silva and Reed 2012).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from starcast.llm.shingles import Similarity, compute_pairwise_overlaps

PIVOT_CANDIDATES = 32
# A cell is split recursively only if it holds at most this fraction of its parent region.
MAX_CELL_FRACTION = 0.8
FLOAT_TOLERANCE = 1e-9


class VoronoiCell(NamedTuple):
    """The sets in one cell, as indices into the region. `pivot` is None for the outlier cell."""

    pivot: int | None
    members: np.ndarray
    is_guest: np.ndarray
    common: np.ndarray
    union: np.ndarray


def _cell_radius(similarity: Similarity) -> float:
    """Return the radius of a pivot's cell, chosen to keep its window below 1, the distance of unrelated sets."""
    return 0.6 * (1 - similarity.radius)


def choose_pivots(
    candidates: Sequence[np.ndarray], similarity: Similarity
) -> list[int]:
    """Return the indices of the most central candidates that lie outside each other's windows."""
    distances = 1 - np.divide(*compute_pairwise_overlaps(candidates))
    pivots = []
    for candidate_index in np.argsort(distances.sum(axis=1), kind="stable").tolist():
        if (
            distances[candidate_index, pivots]
            > _cell_radius(similarity) + similarity.radius
        ).all():
            pivots.append(candidate_index)
    return pivots


def cells(
    sets: Sequence[np.ndarray], candidates: Sequence[np.ndarray], similarity: Similarity
) -> Iterator[VoronoiCell]:
    """Assign each set to its nearest pivot's cell and replicate it to earlier cells whose window contains it.

    Replicas are flagged by `is_guest`. Sets outside every pivot's cell radius form a final outlier
    cell. Without it they would lie on every boundary, since unrelated texts are equidistant from all pivots.
    """
    pivots = choose_pivots(candidates, similarity)
    cell_radius = _cell_radius(similarity)
    join_radius = similarity.radius
    intersection_sizes, union_sizes = compute_pairwise_overlaps(
        sets, [candidates[i] for i in pivots]
    )
    distances = np.column_stack(
        [1 - intersection_sizes / union_sizes, np.full(len(sets), cell_radius)]
    )
    nearest_cell = distances.argmin(axis=1)
    window = (
        np.minimum(distances.min(axis=1) + 2 * join_radius, cell_radius + join_radius)
        + FLOAT_TOLERANCE
    )
    for cell_index, pivot in enumerate(pivots):
        members = np.flatnonzero(
            (nearest_cell >= cell_index) & (distances[:, cell_index] <= window)
        )
        yield VoronoiCell(
            pivot,
            members,
            nearest_cell[members] > cell_index,
            intersection_sizes[members, cell_index],
            union_sizes[members, cell_index],
        )
    members = np.flatnonzero(nearest_cell == len(pivots))
    yield VoronoiCell(
        None,
        members,
        np.zeros(len(members), bool),
        np.zeros_like(members),
        np.ones_like(members),
    )


def join_region(
    sets: Sequence[np.ndarray], wanted: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Return a symmetric mask of the `wanted` pairs that are similar, recursing while cells shrink enough."""
    is_similar = np.zeros_like(wanted)
    for cell in cells(
        sets, sets[: min(PIVOT_CANDIDATES, (len(sets) + 1) // 2)], similarity
    ):
        pair_indices = np.ix_(cell.members, cell.members)
        if (
            candidate_pairs := wanted[pair_indices]
            & ~np.outer(cell.is_guest, cell.is_guest)
        ).any():
            join_fn = (
                join_region
                if len(cell.members) <= MAX_CELL_FRACTION * len(sets)
                else _find_similar_pairs
            )
            is_similar[pair_indices] |= join_fn(
                [sets[i] for i in cell.members], candidate_pairs, similarity
            )
    return is_similar


def _find_similar_pairs(
    sets: Sequence[np.ndarray], wanted: np.ndarray, similarity: Similarity
) -> np.ndarray:
    return wanted & similarity.links(*compute_pairwise_overlaps(sets))
