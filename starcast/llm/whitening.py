"""PCA whitening of embeddings using an incrementally updated eigendecomposition.

Each task aggregates its rows into a spectrum with centred rank-one updates, and the spectra are
merged the same way in a tree reduction. A final pass over all rows corrects the accumulated rounding
error. Memory, shuffle size and data collected to the driver scale with the square of the vector
width, not with the row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    col,
    count,
    greatest,
    lit,
    size,
    spark_partition_id,
    when,
)

from starcast.llm.saving import Saveable
from starcast.llm.secular import rank_one_update

SPECTRA_PER_MERGE = 16
# Squares of entries up to this magnitude can be summed over any number of rows without overflow.
LARGEST_ENTRY = 1e140
_SPECTRUM = (
    "part int, n long, mean array<double>, values array<double>, vectors array<double>"
)


@dataclass(frozen=True)
class Spectrum:
    """The count and mean of a set of rows, with the ascending eigenvalues and the eigenvectors of their scatter matrix."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        """Return the spectrum of zero rows."""
        return cls(0, np.zeros(width), np.zeros(width), np.eye(width))

    def with_rows(self, rows: np.ndarray) -> Spectrum:
        """Return the spectrum with `rows` added, centred and reduced by QR to at most `width` rank-one updates."""
        mean = rows[0] + (rows - rows[0]).mean(axis=0)
        return self._updated(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def merged(self, other: Spectrum) -> Spectrum:
        """Return the combined spectrum, applying each eigenpair of `other` as a rank-one update."""
        return (
            self._updated(
                other.n, other.mean, (other.vectors * np.sqrt(other.values)).T
            )
            if self.n
            else other
        )

    def _updated(self, n: int, mean: np.ndarray, updates: np.ndarray) -> Spectrum:
        mean_delta = mean - self.mean
        weight = n / (self.n + n)
        eigenvalues = self.values
        eigenvectors = self.vectors
        for row in (*updates, math.sqrt(self.n * weight) * mean_delta):
            eigenvalues, eigenvectors = rank_one_update(eigenvalues, eigenvectors, row)
        return Spectrum(
            self.n + n, self.mean + weight * mean_delta, eigenvalues, eigenvectors
        )


@dataclass(frozen=True)
class Whitener(Saveable):
    """The mean of `n` rows and their principal components as unit column vectors, ordered by descending `variances`."""

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, rows: DataFrame, vector: str = "embedding", n_components: int | None = None
    ) -> Whitener:
        """Fit the top `n_components` (default: all) components of the population covariance of the valid vectors.

        Duplicate rows each count, and shorter vectors are zero-padded. Zero-variance directions cannot
        be whitened and are dropped, so fewer than two distinct vectors yield no components. Repeated
        eigenvalues get an arbitrary basis of their eigenspace. Each component's largest-magnitude entry is positive.
        """
        vectors_df = _select_valid_vectors(rows, vector)
        sizes_df = vectors_df.select(
            size("vector").alias("width"), spark_partition_id().alias("part")
        )
        n, width, max_partition_id = sizes_df.agg(
            count("*"), F.max("width"), F.max("part")
        ).first()
        if not width:
            return cls(n, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
        spectrum = _merge_spectra(
            _compute_partition_spectra(vectors_df, width), max_partition_id + 1
        )

        # Rayleigh-Ritz: the covariance is nearly diagonal in the estimated basis, and its eigenvectors refine that basis.
        mean_correction, projected_covariance = _moments(
            vectors_df, spectrum.mean, spectrum.vectors
        )
        variances, rotation = (
            np.flip(array, axis=-1) for array in np.linalg.eigh(projected_covariance)
        )
        component_indices = np.flatnonzero(
            variances > 4 * width * np.finfo(float).eps * variances[0]
        )[:n_components]
        components = spectrum.vectors @ rotation[:, component_indices]
        signs = np.sign(
            components[np.abs(components).argmax(axis=0), component_indices]
        )
        mean = spectrum.mean + spectrum.vectors @ mean_correction
        return cls(
            n,
            mean,
            components * signs,
            variances[component_indices],
            float(np.trace(projected_covariance)),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, vector: Column | str) -> Column:
        """Project a vector onto the components and scale to unit variance; null if the vector is invalid.

        Entries beyond the fitted width are ignored in the projection.
        """
        mean = self.mean
        whitening_matrix = self.components / np.sqrt(self.variances)

        def whiten(vectors: pa.Array) -> pa.Array:
            coordinates = (_to_matrix(vectors, len(mean)) - mean) @ whitening_matrix
            offsets = (
                np.arange(len(vectors) + 1, dtype=np.int32) * whitening_matrix.shape[1]
            )
            return pa.ListArray.from_arrays(
                offsets, coordinates.ravel(), mask=vectors.is_null()
            )

        truncated_vector = when(
            is_valid_vector(vector), F.slice(vector, 1, len(mean)).cast("array<double>")
        )
        return arrow_udf(whiten, "array<double>").asNondeterministic()(truncated_vector)

    def identity_error(self, rows: DataFrame, vector: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity; 0 without components."""
        if not len(self.variances):
            return 0.0
        identity = np.eye(len(self.variances))
        whitened_df = rows.select(self.transform(vector).alias("vector")).dropna()
        return float(
            np.abs(
                _moments(whitened_df, np.zeros(len(identity)), identity)[1] - identity
            ).max()
        )


def is_valid_vector(
    vector: Column | str, max_magnitude: float = LARGEST_ENTRY
) -> Column:
    """Return whether a vector is non-null and all its entries are non-null, finite and within `max_magnitude`."""
    entries = (col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    # Unlike higher-order functions, these support codegen. With no match, array_contains returns null if an entry is null.
    has_no_null_or_nan = array_contains(entries, math.nan).eqNullSafe(False)
    return has_no_null_or_nan & (
        greatest(array_max(entries), -array_min(entries), lit(0)) <= max_magnitude
    )


def _select_valid_vectors(rows: DataFrame, vector: str) -> DataFrame:
    return rows.filter(is_valid_vector(vector)).select(
        col(vector).cast("array<double>").alias("vector")
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _iter_matrices(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    return (_to_matrix(batch["vector"], width) for batch in batches if len(batch))


def _spectrum_to_batch(spectrum: Spectrum, part: int) -> pa.RecordBatch:
    arrays = {
        name: [getattr(spectrum, name).ravel()]
        for name in ("mean", "values", "vectors")
    }
    return pa.record_batch(
        {"part": pa.array([part], pa.int32()), "n": [spectrum.n], **arrays}
    )


def _iter_spectra(rows: pa.Table) -> Iterator[Spectrum]:
    for _, n, *arrays in zip(*rows.sort_by("part").columns[:5]):
        mean, eigenvalues, eigenvectors = (array.values.to_numpy() for array in arrays)
        yield Spectrum(
            n.as_py(), mean, eigenvalues, eigenvectors.reshape(len(mean), -1)
        )


def _compute_partition_spectra(vectors_df: DataFrame, width: int) -> DataFrame:
    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (
            spectrum := reduce(
                Spectrum.with_rows,
                _iter_matrices(batches, width),
                Spectrum.empty(width),
            )
        ).n:
            yield _spectrum_to_batch(spectrum, 0)

    return vectors_df.mapInArrow(aggregate_partition, _SPECTRUM).withColumn(
        "part", spark_partition_id()
    )


def _merge_spectra(spectra_df: DataFrame, n_parts: int) -> Spectrum:
    """Tree-reduce the spectra to one, merging up to SPECTRA_PER_MERGE per group in partition order."""

    def merge_group(group: pa.Table) -> pa.Table:
        return pa.table(
            _spectrum_to_batch(
                reduce(Spectrum.merged, _iter_spectra(group)), group["merge"][0].as_py()
            )
        )

    while n_parts > 1:
        n_parts = math.ceil(n_parts / SPECTRA_PER_MERGE)
        repartitioned_df = spectra_df.withColumn(
            "merge", col("part") % n_parts
        ).repartition(n_parts, "merge")
        spectra_df = repartitioned_df.groupBy("merge").applyInArrow(
            merge_group, _SPECTRUM
        )
    return reduce(Spectrum.merged, _iter_spectra(spectra_df.toArrow()))


def _moments(
    vectors_df: DataFrame, centre: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and covariance of the vectors in `basis`, after subtracting a `centre` close to their mean."""

    def compute_gram_matrix(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Prepend a column of ones so that the same product also yields the row count and column sums.
        gram = np.zeros((len(centre) + 1,) * 2)
        for rows in _iter_matrices(batches, len(centre)):
            coordinates = np.column_stack([np.ones(len(rows)), (rows - centre) @ basis])
            gram += coordinates.T @ coordinates
        yield pa.record_batch({"cell": np.flatnonzero(gram), "total": gram[gram != 0]})

    gram_entries = (
        vectors_df.mapInArrow(compute_gram_matrix, "cell long, total double")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    gram = np.zeros((len(centre) + 1,) * 2)
    np.put(gram, *(column.to_numpy() for column in gram_entries.columns))
    raw_moments = gram / max(gram[0, 0], 1)
    return raw_moments[0, 1:], raw_moments[1:, 1:] - np.outer(
        raw_moments[0, 1:], raw_moments[0, 1:]
    )
