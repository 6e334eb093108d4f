"""Tests for MaxScore top-k search, checked against brute-force scoring of all pairs."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import maxscore
from starcast.llm.maxscore import (
    LARGEST_SCORE,
    InvertedIndex,
    ShardedIndex,
    quantize_vectors,
    top_k_search,
)
from starcast.llm.queries import nearest_embeddings
from starcast.llm.staging import group_in_tasks
from tests.helpers import get_physical_plan
from tests.llm.brute_force import quantized, top_k
from tests.llm.corpus import to_multiset, frame, with_clashing_columns

SPARSE_VECTORS = st.dictionaries(st.integers(0, 11), st.integers(-4, 4))
LARGE_WEIGHT_VECTORS = st.dictionaries(
    st.integers(0, 3),
    st.sampled_from([1, -3, 2**31, -(2**31), 2**61, 2**63 - 1, -(2**63)]),
)
DENSE_VECTORS = st.lists(st.integers(-4, 4), min_size=8, max_size=8).map(
    lambda weights: dict(enumerate(weights))
)


def build_index(corpus):
    list_columns = [
        pa.array([list(getter(vector)) for _, vector in corpus], pa.list_(pa.int64()))
        for getter in (dict.keys, dict.values)
    ]
    return InvertedIndex.of(
        pa.table(
            [pa.array([key for key, _ in corpus], pa.int64()), *list_columns],
            ["id", "terms", "weights"],
        )
    )


def search(index, query_id, query, k):
    ids, scores = index.search(
        np.array(list(query), int), np.array(list(query.values()), int), k, query_id
    )
    return [(query_id, rank, *hit) for rank, hit in enumerate(zip(ids, scores), 1)]


def test_nearest_embeddings_match_brute_force(spark, larger_dir, empty_corpus_dir):
    corpus = quantized(
        zip(
            *pq.read_table(
                f"{larger_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
            )
            .to_pydict()
            .values()
        )
    )
    queries = [row for row in corpus if row[0] % 50 == 0]
    assert to_multiset(nearest_embeddings(spark, larger_dir).collect()) == to_multiset(
        top_k(queries, corpus, 5)
    )
    assert nearest_embeddings(spark, empty_corpus_dir).count() == 0


@pytest.mark.parametrize("shard_postings", [60, 100_000])
def test_handles_edge_case_vectors_ties_and_duplicates_for_any_shard_count(
    spark, shard_postings
):
    rng = random.Random(0)
    rows = [
        (key, [rng.randint(-3, 3) / 4 for _ in range(5)]) for key in range(-5, 30)
    ] + [(40, [1.0] * 5)] * 9
    rows += [
        (50, None),
        (51, [0.5, None]),
        (52, [math.nan]),
        (53, [-math.inf]),
        (54, []),
        (55, [-0.001]),
        (None, [9.0]),
    ]
    vectors = quantize_vectors(
        with_clashing_columns(frame(spark, rows, "key long, id array<float>")),
        "key",
        "id",
    )
    result = top_k_search(with_clashing_columns(vectors), vectors, 4, shard_postings)
    assert to_multiset(result.collect()) == to_multiset(
        top_k(quantized(rows), quantized(rows), 4)
    )


def test_shuffle_size_does_not_grow_with_query_count(spark, monkeypatch):
    shuffle_row_counts = []

    def group_in_tasks_spy(df, *args):
        shuffle_row_counts.append(df.count())
        return group_in_tasks(df, *args)

    monkeypatch.setattr(maxscore, "group_in_tasks", group_in_tasks_spy)
    vectors = spark.range(400).selectExpr(
        "id", "array(0) AS terms", "array(id) AS weights"
    )
    assert top_k_search(vectors, vectors, 1, shard_postings=200).count() == 400
    assert max(shuffle_row_counts) < 1.5 * 400


def test_query_blocks_reuse_index_without_shuffle_or_per_block_jobs(spark, monkeypatch):
    rng, sc = random.Random(1), spark.sparkContext
    rows = [(key, [rng.randint(-3, 3) / 4 for _ in range(7)]) for key in range(160)]
    vectors = quantize_vectors(
        frame(spark, rows, "key long, vector array<float>"), "key", "vector"
    )
    index = ShardedIndex.of(vectors, shard_postings=100)
    n_jobs = {}
    monkeypatch.setattr(maxscore, "MAX_LANES", 2)
    for n_blocks in (1, 16):
        sc.setJobGroup(f"{n_blocks} blocks", "")
        result = index.search(vectors, 3, block_postings=160 * 8 // n_blocks)
        assert re.search(
            r"Coalesce 2\n(.*(Project|ColumnarToRow).*\n)*.*FileScan",
            get_physical_plan(result),
        )
        assert to_multiset(result.collect()) == to_multiset(
            top_k(quantized(rows), quantized(rows), 3)
        )
        n_jobs[n_blocks] = len(
            sc.statusTracker().getJobIdsForGroup(f"{n_blocks} blocks")
        )
    sc.setJobGroup("", "")
    assert 0 < n_jobs[16] <= n_jobs[1] + 1


@settings(deadline=None, max_examples=300)
@given(
    st.lists(SPARSE_VECTORS, max_size=25) | st.lists(DENSE_VECTORS, max_size=25),
    SPARSE_VECTORS,
    st.integers(1, 6),
)
def test_single_shard_returns_exact_top_k(vectors, query, k):
    corpus = list(enumerate(vectors))
    assert search(build_index(corpus[::-1]), 3, query, k) == top_k(
        [(3, query)], corpus, k
    )


def test_avoids_full_scan_of_common_term_postings():
    corpus = [
        (key, {0: 1, 1: 1, 2: 2, 3: 1, 10 + key % 100: 50}) for key in range(2_000)
    ]
    index = build_index(corpus)
    assert search(index, 7, corpus[7][1], 5) == top_k([corpus[7]], corpus, 5)
    assert index.postings_read < 200


def test_large_products_cancel_exactly_and_scores_saturate_on_int64_overflow():
    corpus = [
        (1, {0: 2**40}),
        (2, {0: 2**50}),
        (3, {0: 2**50, 1: -(2**50), 2: 7}),
        (4, {1: -(2**40)}),
        (5, {2: 8}),
    ]
    hits = search(build_index(corpus), 0, {0: 2**40, 1: 2**40, 2: 1}, 5)
    assert [hit[2:] for hit in hits] == [
        (1, LARGEST_SCORE),
        (2, LARGEST_SCORE),
        (5, 8),
        (3, 7),
        (4, -LARGEST_SCORE),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(LARGE_WEIGHT_VECTORS, max_size=12), LARGE_WEIGHT_VECTORS, st.integers(1, 6)
)
def test_returns_exact_top_k_for_weights_of_any_magnitude(vectors, query, k):
    corpus = list(enumerate(vectors))
    assert search(build_index(corpus), 3, query, k) == top_k([(3, query)], corpus, k)


def test_handles_large_magnitude_and_high_dimensional_vectors(spark):
    rng = random.Random(2)
    rows = [(key, [rng.randint(-3, 3) / 4 for _ in range(3)]) for key in range(20)]
    rows += [(20, [3e38]), (21, [-3e38]), (22, [0.0, 1e9, -1e9]), (23, [0.5] * 5_000)]
    vectors = quantize_vectors(
        frame(spark, rows, "key long, vector array<double>"), "key", "vector"
    )
    assert to_multiset(
        top_k_search(vectors, vectors, 3, 2_000).collect()
    ) == to_multiset(top_k(quantized(rows), quantized(rows), 3))
