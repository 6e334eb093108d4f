"""Utilities for running NumPy kernels over text columns in size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, Generic, Iterator, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Value = TypeVar("Value")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to BATCH_BYTES, unless a limit is already configured.

    Several copies of each batch are held off-heap, which at Spark's default size adds up to
    hundreds of megabytes per executor.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def map_slices(
    column: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to a string or binary column in slices of whole values. Nulls are passed as empty values."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = batch.fill_null("")
            for start, stop in iter_slice_ranges(raw(values)[1], slice_bytes):
                yield kernel(values[start:stop])
            _release_unused_memory()

    limit_arrow_batch_size(SparkSession.active())
    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for every reference to its result.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()(column)


def _release_unused_memory() -> None:
    """Release unused pool memory. Spark reuses Python workers, so it would otherwise stay allocated in later jobs."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_slice_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose values span at most `max_size`. An oversized value gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def raw(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of a string or binary array and its zero-based offsets, including the end offset."""
    large_values = values.cast(pa.large_binary())
    _, offsets, data = large_values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_values) + 1, 8 * large_values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets; the inverse of `raw`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_ranges(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive `bounds`."""
    data, offsets = raw(values)
    return binary_array_from_buffers(data, offsets[bounds])


def compressed(data: bytes) -> bytes:
    """Compress bytes with Zstandard, which makes text a third smaller than Spark's shuffle codec does."""
    return len(data).to_bytes(4) + pa.compress(data, "zstd", asbytes=True)


def decompress_bytes(packed: bytes) -> bytes:
    """Decompress the output of `compressed`."""
    return pa.decompress(packed[4:], expanded_size(packed), "zstd", asbytes=True)


def expanded_size(packed: bytes) -> int:
    """Return the size in bytes of the `decompress_bytes` output, read from the length prefix."""
    return int.from_bytes(packed[:4])


def to_python_objects(values: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary array to a Python list; several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the bounds of consecutive ranges with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_range_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the range that contains each position."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_ranges(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each range. An empty range sums to 0."""
    sums = np.zeros(len(bounds) - 1, np.int64)
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=np.int64
    )
    return sums


def make_struct_array(**fields: Any) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class WorkerCache(Generic[Value]):
    """A value that each Python worker builds once from broadcast arguments and caches across tasks."""

    def __init__(
        self, spark: SparkSession, build: Callable[..., Value], *arguments: Any
    ):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Value:
        """Return this process's cached value, building it on first access."""
        cache = self._shared.value
        if "value" not in cache:
            _release_unused_memory()
            cache["value"] = self._build(*cache["arguments"])
        return cache["value"]
