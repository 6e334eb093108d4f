"""Approximate nearest neighbor search over user vectors, iterated until a target recall is reached.

Each pass partitions users into leaves of bounded size, and each leaf is searched within one task. Two
kinds of pass alternate. The first uses locality-sensitive hashing: hyperplanes that bisect random pairs
of users give each vector a hash code, close vectors tend to share a prefix, and leaves are ranges of the
sorted codes. The second is NN-Descent, which compares a user's current neighbors with each other
(Dong, Charikar and Li 2011).

Every pass shuffles the vectors again, and the number of passes grows with the number of leaves per sort
order. As the user count grows, leaves therefore grow in size first, up to a limit, and only then in number.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    when,
    xxhash64,
)

from starcast.operators.vectors import SparseRows
from starcast.session import create_small_df
from starcast.toolkit.joins import lookup_join
from starcast.toolkit.ordering import top_k_per_group, with_global_row_number
from starcast.toolkit.scratch import materialize, release
from starcast.toolkit.sizing import estimate_task_count

LEAF_SIZE = 2_048
LEAVES_PER_TASK = 128
_ORDERS_PER_PASS = 4
_LEAVES_PER_ORDER = 16
_MOST_GROWTH = 32
_USERS_PER_STRIP = 64
_CANDIDATES_PER_ROW = 512
# Sparse multiplication is cheaper for dimensions used by less than this fraction of the candidates.
_DENSE_SHARE = 1 / 16
_CODE_BITS = 56
_PROBES = 512
_SAME_DISTANCE = 1e-9
_PAIR_SCHEMA = "user_id long, neighbor_id long, distance double"


def find_nearest_users(
    vectors: DataFrame, k: int = 5, recall: float = 0.95, seed: int = 1
) -> DataFrame:
    """Return `k` approximate nearest neighbors by `vector` for each `user_id`, with exact Euclidean `distance`.

    Recall is measured against an exact search for random probe users, which are not used to choose
    the hyperplanes. The search stops once at least the fraction `recall` of their neighbors are within
    their true k-th nearest distance. It terminates because later passes can put any two users in one leaf.
    """
    if not (0 < 2 * k < LEAF_SIZE and 0 < recall < 1):
        raise ValueError(
            f"k must be from 1 to {LEAF_SIZE // 2 - 1}, and recall between 0 and 1"
        )
    vectors = vectors.select("user_id", "vector")
    sampled = (
        vectors.orderBy(xxhash64(lit(seed), "user_id")).limit(2 * _PROBES).toArrow()
    )
    probes = sampled[: len(sampled) // 2]
    anchors = sampled[len(sampled) // 2 :]
    n_users = vectors.count()
    kth_distances = broadcast(materialize(_exact_kth_distances(vectors, probes, k)))
    is_true_neighbor = (col("distance") <= col("radius") + _SAME_DISTANCE).cast(
        "double"
    )
    neighbors = create_small_df(vectors.sparkSession, [], _PAIR_SCHEMA)
    for iteration in count():
        if iteration % 2:
            leaves = _assign_leaves_by_neighbors(neighbors, n_users, k, iteration)
            leaves_per_user = 2 * k
        else:
            leaves = _assign_leaves_by_code(
                _with_hash_codes(vectors, anchors, seed, iteration), n_users
            )
            leaves_per_user = _ORDERS_PER_PASS
        candidates = _search_leaves(
            leaves, leaves_per_user * n_users / LEAF_SIZE, vectors, k
        )
        previous_neighbors = neighbors
        neighbors = materialize(
            _top_k_neighbors(candidates.unionByName(neighbors.drop("place")), k)
        )
        release(previous_neighbors)
        measured_recall = (
            neighbors.join(kth_distances, "user_id")
            .agg(avg(is_true_neighbor))
            .first()[0]
        )
        if measured_recall is None or measured_recall >= recall:
            return neighbors.select("user_id", "place", "neighbor_id", "distance")


def _top_k_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    distinct_pairs = pairs.groupBy("user_id", "neighbor_id").agg(
        F.min("distance").alias("distance")
    )
    return top_k_per_group(distinct_pairs, ["user_id"], ["distance", "neighbor_id"], k)


def _exact_kth_distances(vectors: DataFrame, probes: pa.Table, k: int) -> DataFrame:
    """Compute the exact distance from each probe user to their k-th nearest neighbor in a single scan."""

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_closest_pairs(
                probes, pa.Table.from_batches([batch]), k
            ).to_batches()

    nearest = top_k_per_group(
        vectors.mapInArrow(search_batches, _PAIR_SCHEMA), ["user_id"], ["distance"], k
    )
    return nearest.groupBy("user_id").agg(F.max("distance").alias("radius"))


def _with_hash_codes(
    vectors: DataFrame, anchors: pa.Table, seed: int, iteration: int
) -> DataFrame:
    """Return one row per user and sort order, with a hash `code` whose high bits hold the order's index.

    After the first pass, one of the sort orders is purely random.
    """

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_vectors = SparseRows.of(anchors["vector"])
        for batch in batches:
            similarity = (
                2 * SparseRows.of(batch["vector"]).inner_products(anchor_vectors)
                - anchor_vectors.squared_norms()
            )
            for order in range(_ORDERS_PER_PASS):
                left_idx, right_idx = np.random.default_rng(
                    [seed, iteration, order]
                ).choice(len(anchor_vectors), (2, _CODE_BITS))
                codes = (similarity[:, left_idx] > similarity[:, right_idx]) @ (
                    1 << np.arange(_CODE_BITS)
                ) + (order << _CODE_BITS)
                yield pa.record_batch({"user_id": batch["user_id"], "code": codes})

    hash_codes = vectors.mapInArrow(hash_batches, "user_id long, code long")
    code = col("code")
    code_limit = lit(1 << _CODE_BITS)
    randomized_code = when(
        code < code_limit, pmod(xxhash64(lit(iteration), "user_id"), code_limit)
    ).otherwise(code)
    return hash_codes.withColumn("code", randomized_code) if iteration else hash_codes


def _assign_leaves_by_code(hash_codes: DataFrame, n_users: int) -> DataFrame:
    leaf_size = min(
        max(LEAF_SIZE, math.ceil(n_users / _LEAVES_PER_ORDER)), _MOST_GROWTH * LEAF_SIZE
    )
    # Each sort order occupies exactly n_users positions, so no leaf spans two orders.
    scaled_position = (col("position") - 1).cast("decimal(20)") * math.ceil(
        n_users / leaf_size
    )
    leaf = call_function("div", scaled_position, lit(max(n_users, 1)))
    return with_global_row_number(hash_codes, ["code", "user_id"]).select(
        leaf.alias("leaf"), "user_id"
    )


def _assign_leaves_by_neighbors(
    neighbors: DataFrame, n_users: int, k: int, iteration: int
) -> DataFrame:
    """Assign each user's neighbors and up to `k` of their reverse neighbors to the same leaf."""
    reverse_neighbors = top_k_per_group(
        neighbors, ["neighbor_id"], [xxhash64(lit(iteration), "user_id")], k
    )
    neighborhoods = neighbors.select("user_id", "neighbor_id").union(
        reverse_neighbors.select("neighbor_id", "user_id")
    )
    leaf = pmod(
        xxhash64(lit(iteration), "center"), lit(math.ceil(2 * k * n_users / LEAF_SIZE))
    )
    return (
        neighborhoods.toDF("center", "user_id")
        .select(leaf.alias("leaf"), "user_id")
        .distinct()
    )


def _search_leaves(
    leaves: DataFrame, n_leaves: float, vectors: DataFrame, k: int
) -> DataFrame:
    n_tasks = estimate_task_count(vectors.sparkSession, n_leaves, LEAVES_PER_TASK)
    partitioned = lookup_join(leaves, "user_id", vectors).repartition(n_tasks, "leaf")
    return partitioned.groupBy("leaf").applyInArrow(
        lambda leaf: _find_closest_pairs(leaf, leaf, k), _PAIR_SCHEMA
    )


def _find_closest_pairs(
    query_users: pa.Table, candidate_users: pa.Table, k: int
) -> pa.Table:
    """Return the closest candidates for each query user, taking `k` + 1 to allow for dropping a self-match."""
    candidate_users = candidate_users.sort_by("user_id")
    queries = SparseRows.of(query_users["vector"])
    candidates = SparseRows.of(candidate_users["vector"])
    n_nearest = min(k + 1, len(candidates))
    candidate_idx = np.concatenate(
        [
            _lowest(scores, n_nearest)
            for scores in _iter_distance_scores(queries, candidates)
        ]
    ).ravel()
    query_idx = np.repeat(np.arange(len(queries)), n_nearest)
    user_ids = query_users["user_id"].to_numpy()[query_idx]
    neighbor_ids = candidate_users["user_id"].to_numpy()[candidate_idx]
    chunks = np.array_split(
        np.arange(len(query_idx)), math.ceil(len(queries) / LEAF_SIZE)
    )
    distances = np.concatenate(
        [
            queries.take(query_idx[chunk]).distances(
                candidates.take(candidate_idx[chunk])
            )
            for chunk in chunks
        ]
    )
    pairs = pa.table(
        {"user_id": user_ids, "neighbor_id": neighbor_ids, "distance": distances}
    )
    return pairs.filter(user_ids != neighbor_ids)


def _iter_distance_scores(
    queries: SparseRows, candidates: SparseRows
) -> Iterator[np.ndarray]:
    """For each batch of queries, yield the squared distance to every candidate minus the query's squared norm."""
    dimensions, dimension_counts = np.unique(candidates.indices, return_counts=True)
    dense_dimensions = dimensions[dimension_counts >= _DENSE_SHARE * len(candidates)]
    query_matrix = np.column_stack(
        [queries.dense(dense_dimensions), np.ones(len(queries))]
    )
    candidate_matrix = np.vstack(
        [-2 * candidates.dense(dense_dimensions).T, candidates.squared_norms()]
    )

    sparse_entries = np.flatnonzero(~np.isin(candidates.indices, dense_dimensions))
    sparse_entries = sparse_entries[
        np.argsort(candidates.indices[sparse_entries], kind="stable")
    ]
    match_starts, match_ends = (
        np.searchsorted(candidates.indices[sparse_entries], queries.indices, side)
        for side in ("left", "right")
    )
    query_rows = queries.rows
    candidate_rows = candidates.rows[sparse_entries]
    candidate_values = -2 * candidates.values[sparse_entries]
    buffer = np.empty((_USERS_PER_STRIP, len(candidates)))
    for start in range(0, len(queries), _USERS_PER_STRIP):
        stop = min(start + _USERS_PER_STRIP, len(queries))
        scores = np.matmul(
            query_matrix[start:stop], candidate_matrix, out=buffer[: stop - start]
        )
        batch_entries = np.arange(*np.searchsorted(query_rows, [start, stop]))
        match_counts = match_ends[batch_entries] - match_starts[batch_entries]
        query_idx = np.repeat(batch_entries, match_counts)
        match_idx = np.arange(len(query_idx)) + np.repeat(
            match_ends[batch_entries] - np.cumsum(match_counts), match_counts
        )
        np.add.at(
            scores.ravel(),
            (query_rows[query_idx] - start) * len(candidates)
            + candidate_rows[match_idx],
            queries.values[query_idx] * candidate_values[match_idx],
        )
        yield scores


def _lowest(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the `k` smallest values in each row.

    Wide rows are first split into strided groups of columns. The smallest values must be in the `k`
    groups with the smallest minimums or in the remainder, so only those columns are searched.
    """
    group_size = values.shape[1] // _CANDIDATES_PER_ROW
    n_groups = _CANDIDATES_PER_ROW
    if group_size < 2 or k >= n_groups:
        return np.argpartition(values, k - 1, axis=1)[:, :k].copy()
    group_minima = (
        values[:, : group_size * n_groups]
        .reshape(len(values), group_size, n_groups)
        .min(axis=1)
    )
    group_columns = np.argpartition(group_minima, k - 1, axis=1)[
        :, :k, None
    ] + n_groups * np.arange(group_size)
    remainder_columns = np.tile(
        np.arange(group_size * n_groups, values.shape[1]), (len(values), 1)
    )
    columns = np.hstack([group_columns.reshape(len(values), -1), remainder_columns])
    smallest_idx = np.argpartition(
        np.take_along_axis(values, columns, axis=1), k - 1, axis=1
    )[:, :k]
    return np.take_along_axis(columns, smallest_idx, axis=1)
