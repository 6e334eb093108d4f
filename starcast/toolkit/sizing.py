"""Size-based heuristics for join strategies and partition counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from starcast.toolkit.scratch import materialize

_SMALL_TABLE_TASK_THRESHOLD = 3
# Smaller inputs do not justify the overhead of a separate task.
_MIN_BYTES_PER_TASK = 128 << 10
_ML_TASKS = 8
_LEAST_ML_ROWS = 10_000
_MOST_ML_ROWS = 1_000_000
_CANDIDATES_PER_PARTITION_KEY = 32


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold.

    The estimate starts from the input file sizes and assumes the worst case for each join.
    It does not account for exploded rows, so a plan that contains a generator never fits.
    """
    if (
        _estimate_size_in_bytes(df)
        > _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    ):
        return False
    return "Generate" not in _get_optimized_plan(df).toString()


def with_reliable_size(df: DataFrame) -> DataFrame:
    """Materialize a table unless it is already broadcastable, since the optimizer cannot predict filter selectivity."""
    return df if fits_broadcast(df) else materialize(df)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a table so small that Spark would read it in one or two tasks. Larger tables are unchanged."""
    is_small = (
        _estimate_size_in_bytes(rows)
        < _SMALL_TABLE_TASK_THRESHOLD
        * _get_sql_conf(rows.sparkSession).filesOpenCostInBytes()
    )
    if is_small and len(rows.inputFiles()) < _SMALL_TABLE_TASK_THRESHOLD <= tasks_for(
        rows
    ):
        return rows.repartition(tasks_for(rows), *rows.columns)
    return rows


def repartition_deterministically(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Partition and sort using only the keys and row count, so that Spark ML's seeded sampling is reproducible."""
    n_partitions = max(
        n_rows // _MOST_ML_ROWS, min(_ML_TASKS, n_rows // _LEAST_ML_ROWS + 1)
    )
    return rows.repartition(n_partitions, *keys).sortWithinPartitions(*keys)


def estimate_file_count(rows: DataFrame) -> int:
    """Estimate how many files of `spark.sql.files.maxPartitionBytes` the rows would fill."""
    return (
        _estimate_size_in_bytes(rows)
        // _get_sql_conf(rows.sparkSession).filesMaxPartitionBytes()
        + 1
    )


def tasks_for(rows: DataFrame) -> int:
    """Return a task count for the rows: one per core, fewer for tiny inputs, or one per file if that is more."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        estimate_file_count(rows),
        min(n_cores, _estimate_size_in_bytes(rows) // _MIN_BYTES_PER_TASK + 1),
    )


def estimate_task_count(
    spark: SparkSession, total_work: float, work_per_task: float
) -> int:
    """Estimate the task count for a compute-heavy shuffle, never going below the shuffle partition count."""
    return max(get_shuffle_partitions(spark), math.ceil(total_work / work_per_task))


def find_partition_keys(spark: SparkSession, n_tasks: int) -> list[int]:
    """Return up to `n_tasks` 64-bit keys that hash to distinct partitions. Consecutive keys would collide."""
    candidates_df = spark.range(0, _CANDIDATES_PER_PARTITION_KEY * n_tasks, 1, 1)
    return sorted(
        key
        for _, key in candidates_df.groupBy(pmod(F.hash("id"), lit(n_tasks)))
        .min("id")
        .collect()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return _get_sql_conf(spark).numShufflePartitions()


def _estimate_size_in_bytes(df: DataFrame) -> int:
    return _get_optimized_plan(df).stats().sizeInBytes()


def _get_optimized_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().optimizedPlan()


def _get_sql_conf(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().conf()
