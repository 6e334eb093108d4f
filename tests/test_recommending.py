"""Tests for edge cases that could break the recommendation, similarity, clustering and graph optimizations."""

import random
from unittest import mock

import pandas as pd
import pytest

from starcast.operators import graph, neighbors
from starcast.operators.clustering import k_means
from starcast.operators.vectors import Vectors
from starcast.session import create_small_df
from tests import brute_force
from tests.helpers import assert_same_rows, make_input_df, collect_rows


def links(spark, edges):
    ratings_df = make_input_df(
        spark, "ratings", [(user, movie, 3.0, 0) for user, movie in edges]
    )
    return ratings_df, pd.DataFrame(edges, columns=["user_id", "movie_id"])


def make_vectors(spark, points):
    entries = [
        (user, str(index), value)
        for user, point in enumerate(points)
        for index, value in enumerate(point)
    ]
    return Vectors.of(
        create_small_df(spark, entries, "user_id bigint, name string, value double"),
        ["user_id"],
    )


def test_connected_components_of_long_chains(spark):
    ratings_df, edges = links(
        spark,
        [
            (user, user + offset)
            for user in range(900)
            for offset in (0, 1)
            if user % 400
        ],
    )
    assert_same_rows(
        graph.connected_components(ratings_df), brute_force.components(edges)
    )


def test_k_core_removes_chain_and_keeps_cycle(spark):
    ratings_df, edges = links(
        spark,
        [(user, user + offset) for user in range(8) for offset in (0, 1)]
        + [(1, 0), (1, 0)],
    )
    expected = brute_force.core(edges, 2)
    assert len(expected) == 4
    assert_same_rows(graph.k_core(ratings_df, 2), expected)
    assert graph.k_core(ratings_df, 3).isEmpty()


def test_k_core_peels_long_chain_in_one_iteration(spark):
    ratings_df, _ = links(
        spark, [(user, user + offset) for user in range(300) for offset in (0, 1)]
    )
    with mock.patch.object(graph, "_peel", wraps=graph._peel) as peel_spy:
        assert graph.k_core(ratings_df, 2).isEmpty()
    assert peel_spy.call_count == 1


def test_k_core_matches_brute_force_with_multiple_partitions(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", 200)
    rng = random.Random(0)
    ratings_df, edges = links(
        spark, [(rng.randrange(100), int(rng.paretovariate(0.4))) for _ in range(600)]
    )
    assert_same_rows(graph.k_core(ratings_df, 3), brute_force.core(edges, 3))


def test_nearest_users_returns_all_other_users_when_fewer_than_k(spark):
    neighbors_df = neighbors.find_nearest_users(
        make_vectors(spark, [[0.0], [3.0], [4.0]]).rows
    )
    assert collect_rows(neighbors_df.filter("user_id = 1").orderBy("place")) == [
        (1, 1, 2, 1.0),
        (1, 2, 0, 3.0),
    ]


@pytest.mark.parametrize("distinct", [1, 2, 3])
def test_k_means_with_fewer_distinct_vectors_than_clusters(spark, distinct):
    clusters = k_means(
        make_vectors(spark, [[float(i % distinct)] for i in range(12)]), k=8, seed=1
    )
    assert {row.distance for row in clusters.members.collect()} == {0.0}
    assert [row.size for row in clusters.centers.collect()] == [
        12 // distinct
    ] * distinct
