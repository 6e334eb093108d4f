"""Reshaping helpers for exploding rows and unpivoting aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    inline_outer,
    least,
    lit,
    sequence,
    struct,
)

from starcast.toolkit.sizing import get_shuffle_partitions

ROWS_PER_CHUNK = 50_000


def repeat_rows(rows: DataFrame, n_copies: Column, name: str) -> DataFrame:
    """Repeat each row `n_copies` times, numbering the copies from 1 in column `name`.

    Large repeat counts are split into chunks and shuffled first, so no single task explodes one in full.
    """
    counted_df = rows.withColumn("_times", n_copies.cast("long"))
    n_copies = col("_times")
    chunk_start = col("_first")
    one = lit(1).cast("long")
    single_chunk_df = counted_df.filter(n_copies.between(1, ROWS_PER_CHUNK)).withColumn(
        "_first", one
    )
    multi_chunk_df = (
        counted_df.filter(n_copies > ROWS_PER_CHUNK)
        .withColumn("_first", explode(sequence(one, n_copies, lit(ROWS_PER_CHUNK))))
        .repartition(get_shuffle_partitions(rows.sparkSession))
    )
    copy_number = explode(
        sequence(chunk_start, least(n_copies, chunk_start + ROWS_PER_CHUNK - 1))
    )
    return single_chunk_df.unionByName(multi_chunk_df).select(
        *rows.columns, copy_number.alias(name)
    )


def build_summary_table(
    rows: DataFrame, metrics: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Compute a summary in a single scan, with one row per mapping of column names to labels and aggregates."""
    records = [
        struct(*(lit(value).alias(name) for name, value in metric.items()))
        for metric in metrics
    ]
    return rows.agg(array(*records).alias("figures")).select(inline("figures"))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def with_columns_evaluated_once(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns. Unlike with `withColumns`, a later filter on them does not re-evaluate them."""
    record = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline_outer(array(record)))
