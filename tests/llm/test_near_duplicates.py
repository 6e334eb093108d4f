"""Tests for the Jaccard metric join, checked against brute-force comparison of all pairs."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import metric_join
from starcast.llm.components import merge_stars
from starcast.llm.near_duplicates import drop_near_duplicates, similarity_components
from starcast.llm.queries import jaccard_components
from starcast.llm.shingles import Similarity
from starcast.llm.voronoi import cells, join_region
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    to_multiset,
    documents,
    frame,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def make_near_duplicate_texts():
    """Generate a cluster of near duplicates, a chain of overlapping windows, and texts sharing a long prefix."""
    rng = random.Random(0)
    base_words = generate_text("crowd", 150).split()
    chain_words = generate_text("chain", 500).split()

    def make_variant(n_edits):
        words = list(base_words)
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
        return " ".join(words)

    cluster = [make_variant(rng.choice([0, 1, 1, 1, 2, 3, 5])) for _ in range(110)]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 4)]
    return (
        cluster
        + chain
        + [
            f"{generate_text('passage', 80)} {generate_text(n, n % 20)}"
            for n in range(40)
        ]
    )


def test_components_match_brute_force_on_generated_documents(
    spark, larger_dir, sample_documents
):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_documents]
    expected = brute_force.similarity_components(rows, 4, 85)
    assert to_multiset(
        jaccard_components(spark, larger_dir, count_links=True).collect()
    ) == to_multiset(expected)
    assert to_multiset(jaccard_components(spark, larger_dir).collect()) == to_multiset(
        row[:3] for row in expected
    )


def test_handles_edge_case_rows_and_empty_table(
    spark, odd_corpus_dir, empty_corpus_dir
):
    expected = brute_force.similarity_components(
        [row[:2] for row in make_edge_case_rows()], 4, 85
    )
    assert to_multiset(
        jaccard_components(spark, odd_corpus_dir, count_links=True).collect()
    ) == to_multiset(expected)
    assert jaccard_components(spark, empty_corpus_dir).count() == 0


@pytest.mark.parametrize("count_links", [True, False])
def test_splitting_oversized_regions_preserves_all_links(
    spark, no_broadcast, count_links
):
    texts = make_near_duplicate_texts()
    result = similarity_components(
        documents(spark, texts), Similarity(4, 85), count_links, task_weight=20_000
    ).collect()
    assert to_multiset(result) == to_multiset(
        row[: len(result[0])]
        for row in brute_force.similarity_components(list(enumerate(texts)), 4, 85)
    )


def test_triangle_inequality_links_dense_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_on_join(region, similarity):
        raise AssertionError("compared")

    monkeypatch.setattr(metric_join, "_join", fail_on_join)
    cluster_df = documents(
        spark, [f"{generate_text(0, 200)} copy{i}" for i in range(300)]
    )
    result = similarity_components(cluster_df, task_weight=20_000).drop("doc_id")
    assert to_multiset(result.collect()) == {(197, 0, 299): 300}


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    words = generate_text(0, 104).split()
    full_text = " ".join(words)
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[-83:])
    rows = [
        (5, full_text),
        (3, at_threshold),
        (3, at_threshold),
        (None, full_text),
        (4, below_threshold),
        (3, "other"),
        (7, None),
        (7, None),
        (8, ""),
    ]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(frame(spark, rows, "doc_id long, text string"))
    ).collect()
    assert to_multiset(row[:2] for row in deduplicated) == to_multiset(
        [rows[1], *rows[4:]]
    )
    assert_clashing_columns_preserved(deduplicated)


def test_deduplicates_thousands_of_identical_rows(spark, no_broadcast):
    rows = [(1, generate_text(1, 20))] * 3_000 + [(2, generate_text(2, 20))]
    assert to_multiset(
        drop_near_duplicates(frame(spark, rows, "doc_id long, text string")).collect()
    ) == to_multiset(rows[-2:])


RANGES = st.tuples(st.integers(0, 40), st.integers(1, 25)).map(
    lambda span: set(range(span[0], sum(span)))
)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(RANGES | st.sets(st.integers(0, 8), min_size=1), min_size=1, max_size=40),
    st.sampled_from([30, 60, 85, 100]),
)
def test_recursive_voronoi_join_matches_brute_force(sets, threshold_percent):
    adjacency = join_region(
        [np.array(sorted(shingles)) for shingles in sets],
        ~np.eye(len(sets), dtype=bool),
        Similarity(1, threshold_percent),
    )
    expected = [
        [100 * len(a & b) >= threshold_percent * len(a | b) for b in sets] for a in sets
    ]
    assert (adjacency | np.eye(len(sets), dtype=bool)).tolist() == expected


def test_replicates_only_sets_near_cell_boundary():
    sets = [
        np.arange(start, start + 100) for start in (0, 5, 33, 37, 70, 200, 205, 900)
    ]
    assignments = [
        dict(zip(cell.members.tolist(), cell.is_guest))
        for cell in cells(sets, [sets[0], sets[5]], Similarity(1, 85))
    ]
    assert assignments == [
        {0: False, 1: False, 2: False, 3: True},
        {5: False, 6: False},
        {3: False, 4: False, 7: False},
    ]


def test_merges_long_chain_of_star_graphs_into_one_component(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    edges = [(node, root) for root in range(150) for node in (root, root + 1)] + [
        (500, 500),
        (501, 500),
    ]
    roots = dict(merge_stars(frame(spark, edges, "node long, root long")).collect())
    assert (
        len(roots) == 153
        and len({roots[node] for node in range(151)}) == 1
        and roots[501] == roots[500] != roots[0]
    )
