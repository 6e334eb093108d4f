"""Tests for rank-one updates and whitening, checked against a direct eigendecomposition."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from starcast.llm import whitening
from starcast.llm.queries import whitened_embeddings
from starcast.llm.secular import rank_one_update
from starcast.llm.whitening import Spectrum, Whitener
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    frame,
    with_clashing_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def embeddings(spark, vectors):
    return frame(spark, list(enumerate(vectors)), EMBEDDINGS_SCHEMA)


def assert_valid_eigendecomposition(eigenvalues, eigenvectors, matrix):
    scale = max(np.abs(matrix).max(), 1e-300)
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-12
    )
    assert (
        np.abs((eigenvectors * eigenvalues) @ eigenvectors.T - matrix).max()
        < 1e-12 * scale
    )
    assert (np.diff(eigenvalues) >= 0).all()


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    arrays(
        float,
        (12, 5),
        elements=st.sampled_from([0, 0, 1, -1, 0.3, 1e-7, 1 + 1e-15, 1e6, 1e-30]),
    )
)
def test_rank_one_update_handles_zero_weights_and_repeated_eigenvalues(rows):
    eigenvalues, eigenvectors = np.zeros(5), np.eye(5)
    for row in rows:
        eigenvalues, eigenvectors = rank_one_update(eigenvalues, eigenvectors, row)
    assert_valid_eigendecomposition(eigenvalues, eigenvectors, rows.T @ rows)


def test_merged_spectra_are_accurate_without_refinement():
    rows = (
        np.random.default_rng(0).normal(size=(300, 40)) * np.logspace(0, -5, 40) + 100
    )
    first, second = (
        Spectrum.empty(40).with_rows(part[:1]).with_rows(part[1:])
        for part in np.split(rows, [7])
    )
    merged = Spectrum.empty(40).merged(first).merged(second)
    centered = rows - rows.mean(axis=0)
    assert merged.n == 300 and merged.mean == pytest.approx(
        rows.mean(axis=0), abs=1e-12
    )
    assert_valid_eigendecomposition(
        merged.values, merged.vectors, centered.T @ centered
    )


def test_whitened_embeddings_match_numpy_eigendecomposition(
    spark, larger_dir, tmp_path
):
    vectors = pq.read_table(f"{larger_dir}/embeddings.parquet")["embedding"].to_pylist()
    valid_vectors = vectors + vectors[:1] * 300
    invalid_vectors = [
        None,
        *([value, *vectors[0][1:]] for value in (None, math.nan, math.inf, -1e30)),
    ]
    embeddings(spark, valid_vectors + invalid_vectors).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result = (
        whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(valid_vectors), 16)
        for name in result.column_names
    }

    points = np.floor(64 * np.array(valid_vectors)).astype(np.int64) + 1_000_000
    distinct = np.unique(points, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, components = (
        np.flip(array, -1) for array in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    expected = (points - sums / n) @ components[:, :16] / np.sqrt(variances[:16])
    assert (actual["n"] == n).all() and (actual["component"] == np.arange(1, 17)).all()
    assert (actual["deviation"].T == ((n * points - sums) ** 2).sum(axis=1)).all()
    assert (
        np.abs(
            actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]) - expected
        ).max()
        < 1e-9
    )
    assert actual["explained"][0] == pytest.approx(
        variances[:16] / variances.sum(), rel=1e-12
    )
    assert 0 < actual["identity_error"].max() < 1e-12


def test_fit_is_independent_of_partitioning_and_merge_depth(spark, monkeypatch):
    monkeypatch.setattr(whitening, "SPECTRA_PER_MERGE", 2)
    df = embeddings(spark, np.random.default_rng(1).normal(size=(9, 4)).tolist())
    single_partition, multi_partition = (
        Whitener.fit(df.repartition(n)) for n in (1, 13)
    )
    assert multi_partition.components == pytest.approx(
        single_partition.components, abs=1e-12
    )
    assert multi_partition.variances == pytest.approx(single_partition.variances)


def test_whitener_handles_malformed_vectors_tied_eigenvalues_and_zero_variance_directions(
    spark,
):
    square_corners = [[], [2.0], [0.0, 2.0], [2.0, 2.0, 0.0]]
    df = with_clashing_columns(
        embeddings(
            spark, [*square_corners, *square_corners, None, [None], [math.nan], [1e200]]
        )
    )
    model = Whitener.fit(df)
    assert (model.n, model.variances.tolist()) == (8, pytest.approx([1, 1]))
    assert (
        model.identity_error(df) < 1e-12
        and model.identity_error(df.filter("vec_id < 2")) > 0.4
    )
    rows = sorted(df.withColumn("whitened", model.transform("embedding")).collect())
    assert [row.whitened and math.hypot(*row.whitened) for row in rows] == [
        pytest.approx(2**0.5)
    ] * 8 + [None] * 4
    assert_clashing_columns_preserved(rows)


def test_zero_variance_yields_no_components(spark, empty_corpus_dir, tmp_path):
    embeddings(spark, [[0.5, 0.25]] * 3).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert [
        whitened_embeddings(spark, data_dir).count()
        for data_dir in (empty_corpus_dir, str(tmp_path))
    ] == [0, 0]


@pytest.mark.parametrize("n_rows", [0, 9])
def test_whitener_save_load_round_trip_is_exact(spark, tmp_path, n_rows):
    df = embeddings(
        spark, np.random.default_rng(2).normal(size=(n_rows, 3)).tolist()
    ).coalesce(1)
    fitted = Whitener.fit(df)
    fitted.save(spark, str(tmp_path))
    loaded = Whitener.load(spark, str(tmp_path))
    assert all(
        np.array_equal(value, vars(loaded)[name])
        for name, value in vars(fitted).items()
    )
    pairs = df.select(
        fitted.transform("embedding"), loaded.transform("embedding")
    ).collect()
    assert len(pairs) == n_rows and all(before == after for before, after in pairs)
