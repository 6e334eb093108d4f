"""Helpers for long jobs: choose task counts and materialize intermediate results with immediate shuffle cleanup."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from starcast.toolkit.scratch import materialize
from starcast.toolkit.sizing import get_shuffle_partitions

LOADS_PER_TASK = 8
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def group_in_tasks(df: DataFrame, keys: Sequence[str], n_loads: float) -> GroupedData:
    """Repartition and group rows for a UDF. `n_loads` is the data size as a multiple of the UDF's intended maximum input.

    The task count scales with the data, which bounds both the per-task sort and the work lost when an
    executor fails. An explicit partition count also stops Spark from coalescing partitions, which are
    small in bytes but expensive to process.
    """
    n_tasks = max(
        get_shuffle_partitions(df.sparkSession), math.ceil(n_loads / LOADS_PER_TASK)
    )
    return df.repartition(n_tasks, *keys).groupBy(*keys)


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of an integer column, or 0 if there are no rows."""
    return df.agg(F.sum(column)).first()[0] or 0


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` and delete its shuffle files, which plain `materialize` leaves until garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)
