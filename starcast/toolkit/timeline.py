"""Point-in-time cumulative sums that shuffle the rows once and never hold a long history in a single task.

Time is split into periods of roughly equal row count. A key with few rows is summed in one window
partition. A hot key gets one window partition per period, plus the carried-over totals of its earlier periods.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from starcast.toolkit.joins import LookupJoiner, KeyedAggregator
from starcast.toolkit.ordering import with_exclusive_prefix_sums
from starcast.toolkit.scratch import materialize

_PERIODS_PER_TASK = 4
_SAMPLES_PER_PERIOD = 200
_MIN_TIME = -(1 << 63)
# The period and salt columns for all rows, and their counterparts that apply only to hot keys.
_PLACE = ("_period", "_share")
_PART = ("_hot_period", "_hot_share")


def with_periods(df: DataFrame, time_col: str) -> DataFrame:
    """Add the period and salt columns that `Timeline` needs. `time_col` must hold non-null integers.

    Period boundaries never affect the sums. Each boundary timestamp is its own period, and every hot
    timestamp is a boundary. Rows with equal timestamps do not contribute to each other's sums, so
    these periods are salted across several window partitions.
    """
    n_periods = _PERIODS_PER_TASK * KeyedAggregator(df, time_col).n_tasks()
    sample_df = df.select(time_col).sample(
        min(1.0, _SAMPLES_PER_PERIOD * n_periods / max(df.count(), 1)), seed=0
    )
    quantiles = lit(np.arange(1, n_periods) / n_periods)
    boundaries = np.unique(
        sample_df.agg(percentile_approx(time_col, quantiles, 10 * n_periods)).first()[0]
        or [0]
    )

    @arrow_udf("int")
    def assign_period(timestamps: pa.Array) -> pa.Array:
        return pa.array(
            sum(
                np.searchsorted(boundaries, timestamps.to_numpy(), side)
                for side in ("left", "right")
            ),
            pa.int32(),
        )

    salt = when(col("_period") % 2 == 1, spark_partition_id()).otherwise(0)
    return df.withColumn("_period", assign_period(time_col)).withColumn("_share", salt)


class Timeline:
    """Computes cumulative sums over time for rows derived from `probe_df`, per `key` or globally if there is none."""

    def __init__(self, probe_df: DataFrame, time_col: str, key: str | None = None):
        self._time = time_col
        self._keys = [key] if key else []
        aggregator = KeyedAggregator(probe_df, key or time_col)
        self._n_tasks = aggregator.n_tasks()
        self._is_hot = aggregator.is_hot() if key else lit(True)
        self._part = _PART if self.has_hot_keys else ()

    @property
    def has_hot_keys(self) -> bool:
        """Whether any history is split into periods. Only then is the input read more than once."""
        return self._is_hot is not None

    def gathered(
        self,
        df: DataFrame,
        lookup_df: DataFrame | None = None,
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Repartition rows from `with_periods` for windowing, optionally joining a lookup table with one row per key.

        `source` is a proxy for rows that are expensive to recompute; it must have the same keys and periods.
        """
        partition_cols = [*self._keys, *self._part]
        if lookup_df is None:
            return self._parted(df).repartition(self._n_tasks, *partition_cols)
        value_cols = [name for name in lookup_df.columns if name not in self._keys]
        lookup_df = lookup_df.select(*self._keys, struct(*value_cols).alias("_found"))
        non_hot_lookup_df = lookup_df.withColumns(
            {name: self._if_hot(lit(0)) for name in self._part}
        )
        joined_df = self.gathered(df).join(
            non_hot_lookup_df.repartition(self._n_tasks, *partition_cols),
            partition_cols,
            "left",
        )
        lookup_values = col("_found")
        if self.has_hot_keys:
            hot_lookup_df = materialize(
                lookup_df.filter(self._is_hot).withColumnRenamed("_found", "_of_hot")
            )
            joined_df, lookup_values = LookupJoiner(source or df, self._keys)(
                joined_df, hot_lookup_df
            ), coalesce(lookup_values, "_of_hot")
        return joined_df.withColumns(
            {name: lookup_values[name] for name in value_cols}
        ).drop("_found", "_of_hot")

    def with_past(
        self,
        df: DataFrame,
        measures: Mapping[str, Column],
        by: Sequence[str] = (),
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Add each measure's sum over strictly earlier rows with the same key and `by` values.

        `df` must come from `gathered`. `source` is a proxy for rows that are expensive to recompute;
        it must have the same keys, periods and measures.
        """
        keys = [*self._keys, *by]
        timestamp = col(self._time)
        # The minimum timestamp has no predecessor, and computing its frame bound would overflow.
        preceding_window = (
            Window.partitionBy(*keys, *self._part)
            .orderBy("_moment")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        sums = {
            name: zeroifnull(
                when(timestamp > _MIN_TIME, F.sum(expr).over(preceding_window))
            )
            for name, expr in measures.items()
        }
        summed_df = (
            df.withColumn("_moment", when(timestamp > _MIN_TIME, timestamp))
            .withColumns(sums)
            .drop("_moment")
        )
        if not self.has_hot_keys:
            return summed_df

        source = self._parted(source or df)
        period_keys = [*keys, _PART[0]]
        period_totals_df = (
            source.filter(self._is_hot)
            .groupBy(period_keys)
            .agg(*(F.sum(measures[name]).alias(name) for name in sums))
        )
        carry_df = with_exclusive_prefix_sums(
            materialize(period_totals_df), keys, _PART[0], list(sums)
        ).drop(*sums)
        cumulative_sums = {
            name: col(name) + zeroifnull(col(f"earlier_{name}")) for name in sums
        }
        return (
            LookupJoiner(source, period_keys)(summed_df, materialize(carry_df))
            .withColumns(cumulative_sums)
            .select(summed_df.columns)
        )

    def _parted(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                hot_col: self._if_hot(col(base_col))
                for hot_col, base_col in zip(self._part, _PLACE)
            }
        )

    def _if_hot(self, value: Column) -> Column:
        return when(self._is_hot, value).otherwise(-1)
