"""Sparse vectors with any number of named dimensions, and principal component analysis (PCA) on them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct, when

from starcast.toolkit.joins import lookup_join
from starcast.toolkit.ordering import with_global_row_number
from starcast.toolkit.scratch import materialize, release

_DIMENSIONS_PER_STEP = 512
_KRYLOV_BLOCK_SIZE = 64
_CONVERGENCE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class SparseRows:
    """A task-local batch of sparse vectors: indices and values in row-major order, plus the entry count per row."""

    indices: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Array | pa.ChunkedArray) -> SparseRows:
        """Build sparse rows from an Arrow `vector` column."""
        indices, values = (
            field.to_numpy() for field in pc.list_flatten(vectors).flatten()
        )
        return cls(
            indices, values, pc.list_value_length(vectors).to_numpy().astype(np.int64)
        )

    def __len__(self) -> int:
        return len(self.lengths)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select rows by index, in the given order."""
        lengths = self.lengths[rows]
        entries = np.arange(lengths.sum()) + np.repeat(
            np.cumsum(self.lengths)[rows] - np.cumsum(lengths), lengths
        )
        return SparseRows(self.indices[entries], self.values[entries], lengths)

    def dense(self, indices: np.ndarray) -> np.ndarray:
        """Return a dense matrix with one column per dimension in `indices`, which must be sorted."""
        matrix = np.zeros((len(self), len(indices)))
        mask = np.isin(self.indices, indices)
        matrix[self.rows[mask], np.searchsorted(indices, self.indices[mask])] = (
            self.values[mask]
        )
        return matrix

    def squared_norms(self) -> np.ndarray:
        """Return the squared L2 norm of each row."""
        return np.bincount(self.rows, self.values * self.values, len(self)).astype(
            float
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per dimension."""
        rows = self.rows
        columns = [
            np.bincount(rows, self.values * column[self.indices], len(self))
            for column in matrix.T
        ]
        return np.column_stack(columns).astype(float)

    def weighted_sums(self, weights: np.ndarray, size: int) -> np.ndarray:
        """Return `X.T @ weights`, where `X` holds these rows and has `size` dimensions."""
        rows = self.rows
        columns = [
            np.bincount(self.indices, self.values * column[rows], size)
            for column in weights.T
        ]
        return np.column_stack(columns).astype(float)

    def inner_products(self, other: SparseRows) -> np.ndarray:
        """Return the pairwise dot products with the rows of `other`, computed over their shared dimensions."""
        shared_indices = np.intersect1d(self.indices, other.indices)
        products = np.zeros((len(self), len(other)))
        for start in range(0, len(shared_indices), _DIMENSIONS_PER_STEP):
            chunk = shared_indices[start : start + _DIMENSIONS_PER_STEP]
            products += self.dense(chunk) @ other.dense(chunk).T
        return products

    def distances(self, other: SparseRows) -> np.ndarray:
        """Return the Euclidean distance between corresponding rows, without losing precision near 0."""
        keys = np.concatenate(
            [operand.rows << 32 | operand.indices for operand in (self, other)]
        )
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        diffs = np.bincount(inverse, np.concatenate([self.values, -other.values]))
        return np.sqrt(np.bincount(unique_keys >> 32, diffs * diffs, len(self)))


@dataclass(frozen=True)
class Vectors:
    """A distributed collection of sparse vectors with `size` dimensions.

    `rows` has a `vector` column of (`index`, `value`) entries, and `dimensions` maps each `index` to its `name`.
    """

    rows: DataFrame
    dimensions: DataFrame
    size: int

    @classmethod
    def of(cls, entries: DataFrame, keys: Sequence[str]) -> Vectors:
        """Group (`name`, `value`) rows into one vector per key. A null name adds no entry, but its key is kept."""
        entries = materialize(entries.select(*keys, "name", "value"))
        numbered_names = with_global_row_number(
            entries.select("name").dropna().distinct(), ["name"]
        )
        dimensions = materialize(
            numbered_names.select(
                (col("position") - 1).cast("int").alias("index"), "name"
            )
        )
        entry = when(col("index").isNotNull(), struct("index", "value"))
        vector = sort_array(collect_list(entry)).alias("vector")
        rows = materialize(
            lookup_join(entries, "name", dimensions).groupBy(*keys).agg(vector)
        )
        release(entries)
        return cls(rows, dimensions, dimensions.count())

    def weighted_sums(
        self, weight_fn: Callable[[SparseRows], np.ndarray], width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the weighted sum and total weight for each of the `width` columns from `weight_fn`, in one scan.

        Each partition is pre-aggregated, so the amount of data shuffled and collected does not depend on the row count.
        """
        size = self.size

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((size + 1, width))
            for points in (SparseRows.of(batch["vector"]) for batch in batches):
                weights = weight_fn(points)
                sums += np.vstack(
                    [points.weighted_sums(weights, size), weights.sum(axis=0)]
                )
            yield pa.record_batch(
                {"cell": np.flatnonzero(sums), "total": sums[sums != 0]}
            )

        partial_sums = self.rows.select("vector").mapInArrow(
            sum_partition, "cell long, total double"
        )
        flat_indices, totals = (
            partial_sums.groupBy("cell").sum("total").toArrow().columns
        )
        sums = np.zeros((size + 1, width))
        sums.flat[flat_indices.to_numpy()] = totals.to_numpy()
        return sums[:-1], sums[-1]


def principal_components(vectors: Vectors, k: int = 5) -> DataFrame:
    """Return each dimension's `loading` on the top `k` principal components, with each component's `variance_share`.

    Components have unit norm and are signed so that the loading with the largest magnitude is positive.
    """
    k = min(k, vectors.size)
    loadings, variance_shares = (
        _top_eigenpairs(vectors, k) if k else (np.zeros((0, 0)), np.zeros(0))
    )
    index, component = np.indices(loadings.shape, np.int32).reshape(2, -1)
    columns = {"index": index, "component": component + 1, "loading": loadings.ravel()}
    loadings_df = vectors.rows.sparkSession.createDataFrame(
        pa.table({**columns, "variance_share": variance_shares[component]})
    )
    return loadings_df.join(vectors.dimensions, "index").select(
        "component", "name", "loading", "variance_share"
    )


def _top_eigenpairs(vectors: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Find the top `k` covariance eigenvectors and their explained variance ratios with a restarted block Krylov method.

    The covariance matrix is never formed; each scan multiplies it by a block of search directions.
    For low-dimensional data, the first block spans the whole space.
    """
    basis, cov_basis = np.zeros((2, vectors.size, 0))
    block_size = max(_KRYLOV_BLOCK_SIZE, 2 * k)
    residuals = np.random.default_rng(0).normal(size=(vectors.size, block_size))
    while True:
        directions = np.linalg.qr(np.hstack([basis, residuals]))[0][:, basis.shape[1] :]
        products, total_variance = _multiply_by_covariance(vectors, directions)
        basis, cov_basis = np.hstack([basis, directions]), np.hstack(
            [cov_basis, products]
        )
        variances, rotation = (
            array[..., ::-1][..., : 3 * block_size]
            for array in np.linalg.eigh(basis.T @ cov_basis)
        )
        is_full_basis, basis, cov_basis = (
            basis.shape[1] == vectors.size,
            basis @ rotation,
            cov_basis @ rotation,
        )
        residuals = (cov_basis - basis * variances)[:, :block_size]
        if is_full_basis or np.linalg.norm(
            residuals[:, :k]
        ) <= _CONVERGENCE_TOLERANCE * max(total_variance, 1):
            components = basis[:, :k] * np.sign(
                basis[np.abs(basis[:, :k]).argmax(axis=0), np.arange(k)]
            )
            return components, (
                variances[:k].clip(min=0) / total_variance
                if total_variance > 0
                else np.zeros(k)
            )


def _multiply_by_covariance(
    vectors: Vectors, directions: np.ndarray
) -> tuple[np.ndarray, float]:
    def compute_weights(points: SparseRows) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(points)), points.squared_norms(), points.times(directions)]
        )

    sums, (n, sum_of_squares, *_) = vectors.weighted_sums(
        compute_weights, directions.shape[1] + 2
    )
    mean = sums[:, 0] / n
    return (
        sums[:, 2:] / n - np.outer(mean, mean @ directions),
        sum_of_squares / n - mean @ mean,
    )
