"""Exact ranks, row numbers and top-k queries that never sort a whole table or group in a single task."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from starcast.toolkit.scratch import materialize

MAX_HISTOGRAM_ROWS = 50_000
_RANGES_PER_STEP = 256


@dataclass(frozen=True)
class RankedValue:
    """The value at a given rank, with the counts of smaller rows, equal rows and all rows."""

    value: Any
    below: int
    copies: int
    total: int


def find_values_at_ranks(
    rows: DataFrame, column: str, get_ranks: Callable[[int], Sequence[int]]
) -> list[RankedValue]:
    """Return exact order statistics of a numeric or ASCII column. `get_ranks` maps the row count to 1-based ranks.

    Rows are first counted per value. While there are too many distinct values to collect, they are
    range-partitioned, and only the ranges containing a requested rank are searched further.
    """
    return _search_ranks(rows.groupBy(col(column).alias("value")).count(), get_ranks)


def _search_ranks(
    counts_df: DataFrame, get_ranks: Callable[[int], Sequence[int]]
) -> list[RankedValue]:
    histogram = counts_df.limit(MAX_HISTOGRAM_ROWS + 1).toArrow()
    if len(histogram) <= MAX_HISTOGRAM_ROWS:
        return find_ranks_in_histogram(zip(*histogram.to_pydict().values()), get_ranks)

    counts_df = materialize(counts_df)
    partitioned_df = counts_df.repartitionByRange(_RANGES_PER_STEP, "value").withColumn(
        "range", spark_partition_id()
    )
    range_stats = (
        partitioned_df.groupBy("range")
        .agg(F.min("value"), F.max("value"), F.sum("count"))
        .collect()
    )
    ranges = find_ranks_in_histogram(
        (((low, high), size) for _, low, high, size in range_stats), get_ranks
    )
    range_sizes = {entry.value: entry.copies for entry in ranges}
    total = ranges[0].total
    offsets = [
        entry.below
        - sum(size for bounds, size in range_sizes.items() if bounds < entry.value)
        for entry in ranges
    ]
    remaining_df = counts_df.filter(
        reduce(or_, (col("value").between(*bounds) for bounds in range_sizes))
    )
    results = _search_ranks(
        remaining_df,
        lambda _: [rank - offset for rank, offset in zip(get_ranks(total), offsets)],
    )
    return [
        replace(result, below=result.below + offset, total=total)
        for result, offset in zip(results, offsets)
    ]


def find_ranks_in_histogram(
    counts: Iterable[tuple[Any, int]], get_ranks: Callable[[int], Sequence[int]]
) -> list[RankedValue]:
    """Return order statistics from (value, row count) pairs; see `find_values_at_ranks`."""
    entries = sorted(counts)
    if not entries:
        return []
    values, sizes = zip(*entries)
    cumulative_counts = list(accumulate(sizes))
    indices = [
        bisect_left(cumulative_counts, rank)
        for rank in get_ranks(cumulative_counts[-1])
    ]
    return [
        RankedValue(
            values[i], cumulative_counts[i] - sizes[i], sizes[i], cumulative_counts[-1]
        )
        for i in indices
    ]


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Add a 1-based row number for a total order by sorting range partitions and adding each one's offset."""
    partitioned_df = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition, which bounds the size of both the window and the broadcast.
    range_stats_df = partitioned_df.groupBy("_range").agg(
        count("*").alias("n"), F.max("_serial").alias("last")
    )
    offset = F.sum("n").over(Window.orderBy("_range")) - col("last")
    offsets_df = broadcast(range_stats_df.select("_range", offset.alias("_offset")))
    row_number = (col("_serial") + col("_offset")).alias(name)
    return partitioned_df.join(offsets_df, "_range").select(*rows.columns, row_number)


def with_exclusive_prefix_sums(
    rows: DataFrame, keys: Sequence[str], order: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add `earlier_<column>` for each of `sum_cols`: its sum over the key's preceding rows by `order`.

    `order` must be unique within a key. Rows are range-partitioned by key and order, so a hot key spans
    many partitions, each summed independently. Only a partition's first key can have started in an
    earlier partition, so only that key receives a carry-over total.
    """
    key = struct(lit(0), *keys)
    range_window = Window.orderBy("_range")
    partitioned_df = materialize(
        rows.repartitionByRange(*keys, order).withColumn("_range", spark_partition_id())
    )
    subtotals_df = partitioned_df.groupBy("_range", *keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    # One row per shuffle partition, which bounds the size of the next two windows and the broadcast.
    last_key_df = subtotals_df.groupBy("_range").agg(
        F.max(struct(key.alias("key"), *sum_cols)).alias("last")
    )
    running_totals = [
        F.sum(col("last")[name]).over(range_window.partitionBy("last.key")).alias(name)
        for name in sum_cols
    ]
    carry_df = last_key_df.select(
        "_range", struct("last.key", *running_totals).alias("_carried")
    )
    carry_df = broadcast(
        carry_df.withColumn("_carried", lag("_carried").over(range_window))
    )

    preceding_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = when(col("_carried.key") == key, col("_carried"))
    prefix_sums = {
        f"earlier_{name}": zeroifnull(carry[name])
        + zeroifnull(F.sum(name).over(preceding_window))
        for name in sum_cols
    }
    return (
        partitioned_df.join(carry_df, "_range")
        .withColumns(prefix_sums)
        .select(*rows.columns, *prefix_sums)
    )


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in `place`.

    Spark applies the limit within each input partition before the shuffle, so the task for a hot
    key receives at most `k` rows from each partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", rank).filter(col("place") <= k)


def top_k_rows(rows: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows, with their 1-based rank in `place`. Only those rows are ranked in a single task."""
    rank = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(k).select(rank.alias("place"), "*")
