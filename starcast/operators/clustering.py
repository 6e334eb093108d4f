"""K-means clustering of sparse vectors, with exact centroids and each member's distance to its centroid."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from starcast.operators.vectors import SparseRows, Vectors
from starcast.session import create_small_df

CONVERGENCE_FRACTION = 0.99
# The sample is only used to initialize the centers; every later iteration scans all rows.
INIT_SAMPLE_SIZE = 4_096
_SEEDING_TRIES, _SEEDING_STEPS = 4, 15
_DISTANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Clusters:
    """K-means result: `members` with `cluster_id` and `distance`, and `centers` with `size` and centroid `center`.

    `dimensions` maps each `index` of a center vector to its `name`.
    """

    members: DataFrame
    centers: DataFrame
    dimensions: DataFrame


def k_means(
    vectors: Vectors,
    k: int,
    seed: int,
    convergence_fraction: float = CONVERGENCE_FRACTION,
) -> Clusters:
    """Assign rows, identified by their first column, to at most `k` clusters.

    Each iteration updates the centers to their members' means and counts the rows that are closer to another
    cluster's mean than to their own. It stops once at least `convergence_fraction` of rows keep their cluster.
    """
    centers = _init_centers(vectors, k, seed)
    means, sizes, _ = _step(vectors, centers, centers)
    while True:
        next_means, next_sizes, n_reassigned = _step(vectors, centers, means)
        if n_reassigned <= (1 - convergence_fraction) * sizes.sum():
            break
        centers, means, sizes = means, next_means, next_sizes

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = SparseRows.of(batch["vector"])
            cluster_ids = _squared_distances(points, centers).argmin(axis=1)
            labeled_batch = batch.drop_columns("vector").append_column(
                "cluster_id", pa.array(cluster_ids, pa.int32())
            )
            yield labeled_batch.append_column(
                "distance",
                pa.array(_distances_to_assigned_centers(points, means, cluster_ids)),
            )

    df = vectors.rows
    members = df.mapInArrow(
        assign_batches,
        f"{df.drop('vector').schema.toDDL()}, cluster_id int, distance double",
    )
    center_rows = [
        (cluster_id, int(size), means[:, cluster_id])
        for cluster_id, size in enumerate(sizes)
        if size
    ]
    schema = "cluster_id int, size long, center array<double>"
    return Clusters(
        members,
        create_small_df(df.sparkSession, center_rows, schema),
        vectors.dimensions,
    )


def _step(
    vectors: Vectors, earlier: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Assign rows to `centers` and return the cluster means, sizes and number of rows reassigned since `earlier`."""
    sums, counts = vectors.weighted_sums(
        partial(_assign_clusters, earlier=earlier, centers=centers),
        centers.shape[1] + 1,
    )
    return _update_centers(centers, sums[:, :-1], counts[:-1]), counts[:-1], counts[-1]


def _assign_clusters(
    points: SparseRows, earlier: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    sq_dists = _squared_distances(points, centers)
    is_reassigned = (
        sq_dists[
            np.arange(len(points)), _squared_distances(points, earlier).argmin(axis=1)
        ]
        > sq_dists.min(axis=1) + _DISTANCE_TOLERANCE
    )
    return np.column_stack(
        [np.eye(centers.shape[1])[sq_dists.argmin(axis=1)], is_reassigned]
    )


def _update_centers(
    centers: np.ndarray, sums: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    return np.where(sizes > 0, sums / np.maximum(sizes, 1), centers)


def _squared_distances(points: SparseRows, centers: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to each center. `centers` has one column per center."""
    return (
        points.squared_norms()[:, None]
        - 2 * points.times(centers)
        + (centers * centers).sum(axis=0)
    ).clip(min=0)


def _distances_to_assigned_centers(
    points: SparseRows, centers: np.ndarray, cluster_ids: np.ndarray
) -> np.ndarray:
    """Return each point's distance to its center, avoiding the cancellation error of `_squared_distances` near 0."""
    row_indices = points.rows
    center_values = centers[points.indices, cluster_ids[row_indices]]
    sq_diff_sum, overlap_sq_norm, n_overlap = (
        np.bincount(row_indices, weights, len(points))
        for weights in (
            (points.values - center_values) ** 2,
            center_values**2,
            center_values != 0,
        )
    )
    has_extra_dims = np.count_nonzero(centers, axis=0)[cluster_ids] > n_overlap
    return np.sqrt(
        sq_diff_sum
        + has_extra_dims
        * ((centers * centers).sum(axis=0)[cluster_ids] - overlap_sq_norm).clip(min=0)
    )


def _init_centers(vectors: Vectors, k: int, seed: int) -> np.ndarray:
    """Return the best centers from several k-means++ runs (Arthur and Vassilvitskii 2007) on a hash-based sample."""
    row_hash = xxhash64(lit(seed), vectors.rows.columns[0])
    sample = (
        vectors.rows.orderBy(row_hash)
        .limit(INIT_SAMPLE_SIZE)
        .select("vector")
        .toArrow()["vector"]
    )
    if not len(sample):
        return np.zeros((vectors.size, 1))
    points = SparseRows.of(sample)
    rng = np.random.default_rng(seed)

    def run_trial() -> np.ndarray:
        centers = np.zeros((vectors.size, 0))
        sampling_weights = np.ones(len(points))
        while centers.shape[1] < k and sampling_weights.max() > _DISTANCE_TOLERANCE:
            new_center = points.take(
                rng.choice(len(points), 1, p=sampling_weights / sampling_weights.sum())
            )
            centers = np.hstack([centers, new_center.dense(np.arange(vectors.size)).T])
            sampling_weights = _squared_distances(points, centers).min(axis=1)
        for _ in range(_SEEDING_STEPS):
            membership = np.eye(centers.shape[1])[
                _squared_distances(points, centers).argmin(axis=1)
            ]
            centers = _update_centers(
                centers,
                points.weighted_sums(membership, vectors.size),
                membership.sum(axis=0),
            )
        return centers

    return min(
        (run_trial() for _ in range(_SEEDING_TRIES)),
        key=lambda centers: _squared_distances(points, centers).min(axis=1).sum(),
    )
