"""Tests for dense near-duplicate clusters, checked against an all-pairs comparison. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import metric_join
from starcast.llm.components import find_local_roots
from starcast.llm.near_duplicates import similarity_components
from starcast.llm.shingles import (
    Similarity,
    compute_pairwise_overlaps,
    build_shingle_sets,
)
from starcast.llm.staging import group_in_tasks
from tests.llm.corpus import documents, generate_text


def crowd(size, min_gap):
    """Generate near-duplicates of one text, each with two words replaced away from the ends and at least `min_gap` words apart."""
    rng = random.Random(size)
    words = generate_text("crowd", 150).split()
    texts = []
    while len(texts) < size:
        positions = rng.sample(range(5, 145), 2)
        if abs(positions[0] - positions[1]) >= min_gap:
            texts.append(
                " ".join(
                    f"new{len(texts)}" if i in positions else word
                    for i, word in enumerate(words)
                )
            )
    return texts


def count_rows_shuffled_to_regions(spark, monkeypatch, texts, similarity, task_weight):
    """Assert that the connected components are correct and return the number of rows shuffled to join regions."""
    counts = []

    def group_in_tasks_spy(df, keys, loads):
        counts.append(df.count() if keys == ["region"] else 0)
        return group_in_tasks(df, keys, loads)

    monkeypatch.setattr(metric_join, "group_in_tasks", group_in_tasks_spy)
    actual = sorted(
        similarity_components(
            documents(spark, texts), similarity, False, task_weight
        ).collect()
    )
    adjacency = similarity.links(
        *compute_pairwise_overlaps(
            build_shingle_sets(pa.array(texts), similarity.words)
        )
    )
    assert [row.component_id for row in actual] == find_local_roots(
        len(texts), *np.nonzero(adjacency)
    ).tolist()
    return sum(counts)


def test_shuffled_rows_scale_linearly_with_cluster_size(spark, monkeypatch):
    clusters = crowd(400, 1), crowd(1_600, 1)
    small_count, large_count = (
        count_rows_shuffled_to_regions(
            spark, monkeypatch, texts, Similarity(4, 85), 130_000
        )
        for texts in clusters
    )
    assert 0 < large_count <= 5 * small_count


@pytest.mark.parametrize("similarity", [Similarity(4, 85), Similarity(5, 80)], ids=str)
def test_nested_dense_clusters_preserve_connectivity(spark, monkeypatch, similarity):
    tiled_row_count = 900 * (2 * 900 * metric_join.MEMBER_WEIGHT / 20_000)
    assert (
        count_rows_shuffled_to_regions(
            spark, monkeypatch, crowd(900, 6), similarity, 20_000
        )
        < 0.75 * tiled_row_count
    )
