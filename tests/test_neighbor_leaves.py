"""Tests for large leaves in the nearest-neighbor search over users."""

import numpy as np
import pyarrow as pa
import pytest

from starcast.operators import neighbors


def test_leaf_size_grows_with_user_count_up_to_limit(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "LEAF_SIZE", 16)
    leaf_sizes = {}
    for n_users in (320, 3_200, 32_768):
        codes_df = spark.range(n_users).selectExpr("id AS user_id", "id AS code")
        leaf_sizes[n_users] = [
            n
            for _, n in neighbors._assign_leaves_by_code(codes_df, n_users)
            .groupBy("leaf")
            .count()
            .collect()
        ]
    assert leaf_sizes == {320: [20] * 16, 3_200: [200] * 16, 32_768: [512] * 64}


def test_search_is_exact_in_large_leaf_with_dense_and_sparse_dimensions():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1_300, 30)) * (
        rng.random((1_300, 30)) < [0.9] * 4 + [0.03] * 26
    )
    vectors = [
        [{"index": i, "value": point[i]} for i in np.flatnonzero(point)]
        for point in points
    ]
    leaf = pa.table({"user_id": np.arange(len(points)), "vector": vectors})
    actual = neighbors._find_closest_pairs(leaf, leaf, 5).sort_by(
        [("user_id", "ascending"), ("distance", "ascending")]
    )
    expected_distances = [
        np.sort(np.linalg.norm(points - point, axis=1))[1:6] for point in points
    ]
    assert actual["distance"].to_numpy() == pytest.approx(
        np.concatenate(expected_distances)
    )
