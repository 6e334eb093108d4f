"""Skew-resistant joins and aggregations for data where one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    create_map,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starcast.toolkit.reshape import repeat_rows
from starcast.toolkit.scratch import materialize
from starcast.toolkit.sizing import (
    fits_broadcast,
    with_reliable_size,
    get_shuffle_partitions,
    estimate_task_count,
)

MAX_HOT_KEYS = 1_000
ROWS_PER_TASK = 500_000
ROWS_PER_STRIP = 500
TILES_PER_TASK = 64
_PROBE_FRACTION = 0.01
_SALTS_PER_PARTITION = 12
_ROUTES_TO_BUCKETS = 1 << 15
_SALT, _STORED, _HOT = "_salt", "_stored", "_hot"


class _ShuffleProfile:
    """Row count and key skew estimates for a shuffle by `keys`, based on a sample of `probe_df`.

    The sample only affects partitioning. It never changes a result.
    """

    def __init__(self, probe_df: DataFrame, keys: str | Sequence[str]):
        self._keys = [keys] if isinstance(keys, str) else list(keys)
        self._probe = probe_df.select(
            *(key for key in self._keys if key in probe_df.columns)
        )

    @cached_property
    def _sample(self) -> tuple[int, dict[int, int]]:
        """The total sampled row count, and the counts of the most frequent keys by key hash."""
        sample_df = self._probe.select(self._key_hash().alias("key")).sample(
            _PROBE_FRACTION, seed=0
        )
        counts = dict(
            sample_df.rollup("key")
            .count()
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS + 1)
        )
        return counts.pop(None, 0), counts

    @cached_property
    def _hot_keys(self) -> dict[int, int]:
        """Salt counts by key hash, proportional to row count, for keys that would fill over half a partition."""
        total, counts = self._sample
        partition_size = total / self._partitions
        hot_key_loads = {
            key: count / partition_size
            for key, count in counts.items()
            if count > partition_size / 2
        }
        return {
            key: math.ceil(_SALTS_PER_PARTITION * load)
            for key, load in hot_key_loads.items()
        }

    @property
    def _cores(self) -> int:
        return self._probe.sparkSession.sparkContext.defaultParallelism

    @property
    def _partitions(self) -> int:
        return max(
            get_shuffle_partitions(self._probe.sparkSession), self._tasks_needed()
        )

    def _tasks_needed(self, weight: float = 1) -> int:
        return math.ceil(weight * self._sample[0] / _PROBE_FRACTION / ROWS_PER_TASK)

    def _key_hash(self) -> Column:
        return xxhash64(
            *(
                col(field.name).cast(field.dataType)
                for field in self._probe.schema.toNullable()
            )
        )


class KeyedAggregator(_ShuffleProfile):
    """Aggregates rows derived from `probe_df` into groups within each key, in tasks of about ROWS_PER_TASK rows.

    With small groups, map-side aggregation saves nothing and holds a whole input partition in memory,
    so rows are shuffled first, except those with hot keys. The result is partitioned by the keys,
    so a window over them needs no further shuffle.
    """

    def __call__(
        self,
        rows: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        weight: float = 1,
    ) -> DataFrame:
        """Apply `aggregate`, which groups by the keys and further columns. `weight` is the relative cost per row."""
        if fits_broadcast(self._probe):
            return aggregate(rows)
        n_tasks = self.n_tasks(weight)
        is_hot = self.is_hot()
        if is_hot is None:
            return aggregate(rows.repartition(n_tasks, *self._keys))
        non_hot_df = aggregate(rows.filter(~is_hot).repartition(n_tasks, *self._keys))
        return non_hot_df.unionByName(aggregate(rows.filter(is_hot))).repartition(
            n_tasks, *self._keys
        )

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition unskewed rows for a window over the keys, unless the probe is small enough to broadcast."""
        return (
            rows
            if fits_broadcast(self._probe)
            else rows.repartition(self.n_tasks(), *self._keys)
        )

    def n_tasks(self, weight: float = 1) -> int:
        """Return the number of tasks needed for the rows, at least one per core."""
        return max(self._tasks_needed(weight), self._cores)

    def is_hot(self) -> Column | None:
        """Return a predicate matching rows with hot keys, or None if there are no hot keys."""
        return self._key_hash().isin(list(self._hot_keys)) if self._hot_keys else None


class LookupJoiner(_ShuffleProfile):
    """Joins lookup tables with one row per key to rows derived from `probe_df`.

    A table within `spark.sql.autoBroadcastJoinThreshold` is broadcast. Larger tables use a shuffle
    join, in which hot keys are salted across many partitions and their lookup rows are replicated
    for each salt. If the probe is within the threshold, the table is first filtered to the probe's
    keys, so a small batch never shuffles a large table. The task count scales with the row count.

    The probe is a proxy for rows that are expensive to recompute. It must contain all their key
    values, in at least one of the key columns.
    """

    def __call__(
        self, rows: DataFrame, *tables: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join each table to `rows`. `how` is left, inner, left_semi or left_anti."""
        large_tables = []
        for table in tables:
            if fits_broadcast(table):
                rows = rows.join(broadcast(table), self._keys, how)
            else:
                large_tables.append(table)
        if large_tables:
            rows = self._laid_out(rows)
        for table in large_tables:
            rows = rows.join(
                self._dealt(self._copied(self._asked_for(table))), self._join_keys, how
            )
        return rows.drop(_SALT)

    @property
    def _join_keys(self) -> list[str]:
        return [*self._keys, _SALT] if self._hot_keys else self._keys

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return self._dealt(self._salted(rows))

    def _dealt(self, df: DataFrame) -> DataFrame:
        # Without an explicit count, AQE coalesces partitions by compressed size, down to one per core.
        return (
            df.repartition(self._partitions, *self._join_keys)
            if self._tasks_needed() > self._cores
            else df
        )

    def _salted(self, rows: DataFrame) -> DataFrame:
        return _with_salt(rows, self._salts()) if self._hot_keys else rows

    def _asked_for(self, table: DataFrame) -> DataFrame:
        if fits_broadcast(self._probe):
            return table.join(
                broadcast(self._probe.distinct()), self._probe.columns, "left_semi"
            )
        return table

    def _copied(self, table: DataFrame) -> DataFrame:
        exploded_salts = explode(sequence(lit(0), self._salts() - 1))
        return table.withColumn(_SALT, exploded_salts) if self._hot_keys else table

    def _salts(self) -> Column:
        salt_counts = create_map(
            *(lit(value) for entry in self._hot_keys.items() for value in entry)
        )
        return when(
            self._key_hash().isin(list(self._hot_keys)), salt_counts[self._key_hash()]
        ).otherwise(1)


class IterativeLookupJoiner(LookupJoiner):
    """Joins a new lookup table to the same rows in each iteration of a loop. Use it as a context manager.

    The rows are shuffled and sorted only for the first table that is too large to broadcast, and
    are then cached in that layout. Partitions lost with an executor are recomputed from lineage.
    """

    def __init__(self, rows: DataFrame, keys: str | Sequence[str]):
        super().__init__(rows, keys)
        self._rows = rows
        self._cached: DataFrame | None = None

    def __enter__(self) -> IterativeLookupJoiner:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._cached is not None:
            self._cached.unpersist()

    def attach(self, table: DataFrame, how: str = "left") -> DataFrame:
        """Join a lookup table to the rows."""
        return self(self._rows, table, how=how)

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        if self._cached is None:
            partitioned_df = self._salted(rows).repartition(
                self._partitions, *self._join_keys
            )
            self._cached = partitioned_df.sortWithinPartitions(
                *self._join_keys
            ).persist()
        return self._cached


class BucketedLookupJoiner(LookupJoiner):
    """Joins lookup tables that are bucketed by the join keys, shuffling the rows but not the table.

    A bucketed table cannot be salted. Rows with hot keys are instead spread evenly across all buckets
    without matching, and get their values from a separate join to the few lookup rows for those keys.
    The first key column present in the probe must be numeric or a string.
    """

    def __call__(
        self, rows: DataFrame, *tables: DataFrame, how: str = "left"
    ) -> DataFrame:
        for table in tables:
            use_buckets = how == "left" and not fits_broadcast(table)
            rows = (
                self._join_in_place(rows, table)
                if use_buckets
                else super().__call__(rows, table, how=how)
            )
        return rows

    def _join_in_place(self, rows: DataFrame, table: DataFrame) -> DataFrame:
        value_cols = [name for name in table.columns if name not in self._keys]
        # Input small enough to broadcast cannot overload a task, and is not worth a second scan of the table.
        hot_keys = [] if fits_broadcast(self._probe) else list(self._hot_keys)
        is_hot = self._key_hash().isin(hot_keys)
        salted_key = self._probe.columns[0]
        # Cast each key to the table's type, since a cast on the bucketed side would force it to shuffle.
        key_exprs = {
            key: col(key).try_cast(table.schema[key].dataType) for key in self._keys
        }
        key_exprs[salted_key] = when(
            is_hot, col(_SALT).try_cast(table.schema[salted_key].dataType)
        ).otherwise(key_exprs[salted_key])
        bucketed_df = self._asked_for(table).select(*self._keys, struct(*value_cols))
        bucketed_df = bucketed_df.toDF(*(_STORED + key for key in self._keys), _STORED)
        conditions = [
            ~is_hot,
            *(expr == col(_STORED + key) for key, expr in key_exprs.items()),
        ]
        joined_df, lookup_values = _with_salt(rows, lit(_ROUTES_TO_BUCKETS)).join(
            bucketed_df, conditions, "left"
        ), col(_STORED)
        if hot_keys:
            hot_lookup_df = with_reliable_size(
                table.filter(is_hot).select(
                    *self._keys, struct(*value_cols).alias(_HOT)
                )
            )
            joined_df, lookup_values = super().__call__(
                joined_df, hot_lookup_df
            ), coalesce(lookup_values, _HOT)
        return joined_df.select(
            *rows.columns, *(lookup_values[name].alias(name) for name in value_cols)
        )


def _with_salt(rows: DataFrame, n_salts: Column) -> DataFrame:
    """Add a salt column with values below `n_salts` that is stable across task retries.

    Hashing the integer columns, such as ids and timestamps, spreads a key's rows even when they share an
    input partition, and the partition id separates duplicate rows. Doubles are excluded from the hash,
    since the last digits of a floating-point sum can differ on a retry.
    """
    integer_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype in ("int", "bigint") and rows.columns.count(name) == 1
    ]
    row_hash = F.hash(lit(0), *integer_cols).cast("long") + spark_partition_id()
    return rows.withColumn(_SALT, pmod(row_hash, n_salts).cast("int"))


def lookup_join(
    rows: DataFrame, keys: str | Sequence[str], *tables: DataFrame, how: str = "left"
) -> DataFrame:
    """Join lookup tables with one row per key to `rows`; see `LookupJoiner`."""
    return LookupJoiner(rows, keys)(rows, *tables, how=how)


def null_safe_anti_join(rows: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the rows with no match in `other_df` on their shared columns, treating nulls as equal."""
    join_key = struct(*(name for name in rows.columns if name in other_df.columns))
    excluded_df = other_df.select(join_key.alias("_values")).distinct()
    return lookup_join(
        rows.withColumn("_values", join_key), "_values", excluded_df, how="left_anti"
    ).select(rows.columns)


def upsert_rows(
    rows: DataFrame, changes_df: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Upsert changes into a table with one row per key, applying each key's change with the highest `order`."""
    values = struct(*(name for name in rows.columns if name not in keys))
    latest_df = (
        changes_df.groupBy(*keys)
        .agg(max_by(values, order).alias("newest"))
        .select(*keys, "newest.*")
    )
    return (
        rows.join(changes_df, list(keys), "left_anti")
        .unionByName(latest_df)
        .select(rows.columns)
    )


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a many-to-many inner join of two tables of distinct rows, where both sides may be skewed.

    On each side, a key's rows are hashed into strips of about ROWS_PER_STRIP rows. Each pair of a left
    and a right strip forms a tile, and the tiles of a hot key are distributed across all tasks.
    """
    sides = {"left": left, "right": right}
    tagged_dfs = [
        df.select(*keys, lit(side).alias("_side")) for side, df in sides.items()
    ]
    strip_counts = [
        ceil(count_if(col("_side") == side) / ROWS_PER_STRIP).alias(f"_{side}_strips")
        for side in sides
    ]
    strip_counts_df = (
        tagged_dfs[0].unionByName(tagged_dfs[1]).groupBy(*keys).agg(*strip_counts)
    )
    hot_keys_df = materialize(
        strip_counts_df.filter(greatest("_left_strips", "_right_strips") > 1)
    )
    if (
        n_tiles := hot_keys_df.agg(
            F.sum(col("_left_strips") * col("_right_strips"))
        ).first()[0]
    ) is None:
        return left.join(right, list(keys))
    tile_keys = [*keys, "_left_strip", "_right_strip"]
    n_tasks = estimate_task_count(left.sparkSession, n_tiles, TILES_PER_TASK)

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        df = lookup_join(sides[side], keys, hot_keys_df).fillna(
            1, ["_left_strips", "_right_strips"]
        )
        strip_id = pmod(xxhash64(*sides[side].columns), f"_{side}_strips") + 1
        replicated_df = repeat_rows(
            df.withColumn(f"_{side}_strip", strip_id),
            col(f"_{other_side}_strips"),
            f"_{other_side}_strip",
        )
        # A fixed partition count stops AQE from coalescing tiles, whose input is small relative to their output.
        return replicated_df.drop("_left_strips", "_right_strips").repartition(
            n_tasks, *tile_keys
        )

    return (
        assign_tiles("left", "right")
        .join(assign_tiles("right", "left"), tile_keys)
        .drop("_left_strip", "_right_strip")
    )
