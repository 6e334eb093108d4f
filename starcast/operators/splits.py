"""Deterministic stratified holdout splits that depend only on the seed and the row values."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import reduce
from itertools import accumulate, count, groupby, takewhile
from operator import itemgetter, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    conv,
    count_if,
    explode,
    get,
    lit,
    percentile_approx,
    posexplode,
    substring,
    when,
)

from starcast.functions.ratings import (
    RATING_COLUMNS,
    genre_key,
    hashed_uniform,
    rating_digest,
)
from starcast.toolkit.joins import LookupJoiner, KeyedAggregator
from starcast.toolkit.ordering import (
    RankedValue,
    find_ranks_in_histogram,
    find_values_at_ranks,
)
from starcast.toolkit.reshape import repeat_rows, union_all
from starcast.toolkit.scratch import materialize
from starcast.toolkit.sizing import with_reliable_size, repartition_if_small

# The validation set is 10% of all ratings; the inner test set is 30% of the training set.
HOLDOUT_FRACTION, HOLDOUT_SEED = 0.1, 1
TUNING_FRACTION, TUNING_SEED = 0.3, 42

_QUARTILES = (Fraction(1, 4), Fraction(2, 4), Fraction(3, 4))
_STRATA = (1, 2, 3, 4)
_APPROXIMATE_ACCURACY = 1_000
# Rows are bucketed by the leading hex digits of their digest, so a stratum has at most 4,096 buckets.
_BUCKET_DIGITS = 3
# A (sample number, stratum) pair.
_SampleStratum = tuple[int, int]


@dataclass(frozen=True)
class Sample:
    """One of several samples of the same rows. All but the first suffix their column names with their number."""

    number: int = 0

    def name(self, column: str) -> str:
        """Return the name of `column` for this sample."""
        return f"{column}_{self.number}" if self.number else column

    def __getitem__(self, column: str) -> Column:
        return col(self.name(column))


@dataclass(frozen=True)
class Split:
    """A train/test split of ratings, with each row labeled by its `dataset` column.

    `movie_totals` holds each movie's training rating count (`n`) and sum (`total`), if computed while splitting.
    Each sample in `draws` has its own `dataset`, `n` and `total` columns; `train` and `test` use the first sample.
    """

    rows: DataFrame
    train_name: str = "train"
    test_name: str = "validation"
    movie_totals: DataFrame | None = None
    draws: tuple[Sample, ...] = (Sample(),)

    @classmethod
    def of(
        cls,
        train: DataFrame,
        test: DataFrame,
        train_name: str = "train",
        test_name: str = "validation",
    ) -> Split:
        """Build a split from separate train and test DataFrames."""
        datasets = ((train_name, train), (test_name, test))
        rows = union_all(
            [df.select(lit(name).alias("dataset"), "*") for name, df in datasets]
        )
        return cls(rows, train_name, test_name)

    def with_rows(self, rows: DataFrame) -> Split:
        """Return a copy of this split over `rows` derived from its own, with `movie_totals` cleared."""
        return replace(self, rows=rows, movie_totals=None)

    @property
    def held_out(self) -> Column:
        """Whether a row is held out."""
        return col("dataset") == self.test_name

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter(~self.held_out).drop("dataset")

    @property
    def test(self) -> DataFrame:
        """The held-out rows."""
        return self.rows.filter(self.held_out).drop("dataset")


@dataclass(frozen=True)
class _BoundaryBucket:
    """The bucket in which a stratum's quota is reached, with its row count and the remaining quota."""

    bucket: int
    rows: int
    quota: int


@dataclass(frozen=True)
class _Cutoff:
    """The highest sampled digest in a stratum, the number of rows tied at it, and how many of them to sample."""

    digest: str
    copies: int
    quota: int


def holdout_split(
    ratings: DataFrame,
    fraction: float = HOLDOUT_FRACTION,
    seed: int | tuple[int, ...] = HOLDOUT_SEED,
) -> Split:
    """Hold out `fraction` of valid ratings for validation, stratified by rating, then apply `repair_holdout`.

    A tuple of seeds gives one sample per seed. Extra samples add columns, but no scans or shuffles of the ratings.
    """
    return repair_holdout(stratified_sample(ratings, "rating", fraction, seed))


def repair_holdout(flagged_ratings: DataFrame) -> Split:
    """Use the sampled rows as the validation set, except those whose user or movie has no unsampled row.

    These cold-start rows move back to training, because a model cannot be evaluated on an unseen key.
    The check runs once: rows that move back do not mark their keys as seen.
    """
    samples = _list_samples(flagged_ratings)
    unsampled_totals = _aggregate_unsampled_totals(flagged_ratings)
    dataset_exprs = {}
    moved_exprs = {}
    for sample in samples:
        is_cold_start = sample["drawn"] & (
            sample["user_unseen"] | sample["movie_unseen"]
        )
        dataset_exprs[sample.name("dataset")] = when(
            sample["drawn"] & ~is_cold_start, "validation"
        ).otherwise("train")
        moved_exprs[sample.name("n")] = is_cold_start.cast("int")
        moved_exprs[sample.name("total")] = when(is_cold_start, col("rating"))
    columns = [*dataset_exprs, *RATING_COLUMNS]
    sampled = materialize(
        _with_unseen_flags(flagged_ratings, unsampled_totals)
        .withColumns(dataset_exprs | moved_exprs)
        .select(*columns, *moved_exprs)
    )
    unsampled = flagged_ratings.filter(
        ~_any_of(sample["drawn"] for sample in samples)
    ).withColumns(dict.fromkeys(dataset_exprs, lit("train")))
    moved = sampled.filter(_any_of(sample["n"] > 0 for sample in samples)).select(
        "movie_id", *moved_exprs
    )
    totals = (
        unsampled_totals.dropna(subset="movie_id").select(moved.columns).union(moved)
    )
    totals = totals.groupBy("movie_id").agg(
        *(F.sum(name).alias(name) for name in moved_exprs)
    )
    return Split(
        unsampled.select(columns).union(sampled.select(columns)),
        movie_totals=totals,
        draws=samples,
    )


def tuning_split(
    train: DataFrame,
    by: str = "movie_id",
    fraction: float = TUNING_FRACTION,
    seed: int = TUNING_SEED,
) -> Split:
    """Split a training set into inner train and test sets, so that tuning never uses the validation set.

    Cold-start rows are not moved back to training. An existing `genres` column, as in saved splits, is preserved.
    """
    dataset = when(col("drawn"), "inner_test").otherwise("inner_train").alias("dataset")
    columns = [*RATING_COLUMNS, *{"genres"}.intersection(train.columns)]
    rows = stratified_sample(train, by, fraction, seed, columns).select(
        dataset, *columns
    )
    return Split(rows, "inner_train", "inner_test")


def flag_unseen_keys(flagged_ratings: DataFrame) -> DataFrame:
    """Return the sampled rows, with `user_unseen` and `movie_unseen` set where that key has no unsampled row."""
    return _with_unseen_flags(
        flagged_ratings, _aggregate_unsampled_totals(flagged_ratings)
    ).drop("drawn")


def _aggregate_unsampled_totals(flagged_ratings: DataFrame) -> DataFrame:
    """Aggregate unsampled ratings per sample: `n` and `total` for every movie, `n` for users unseen in any sample.

    There can be almost as many users as ratings, so the user aggregation sizes its tasks by row count.
    """
    samples = _list_samples(flagged_ratings)
    counts = [count_if(~sample["drawn"]).alias(sample.name("n")) for sample in samples]
    totals = [
        F.sum(when(~sample["drawn"], col("rating"))).alias(sample.name("total"))
        for sample in samples
    ]
    movie_totals = flagged_ratings.groupBy("movie_id").agg(*counts, *totals)
    # A user's aggregation entry takes about as much memory as eight count values.
    memory_weight = (7 + len(samples)) / 8
    user_counts = KeyedAggregator(flagged_ratings, "user_id")(
        flagged_ratings,
        lambda rows: rows.groupBy("user_id").agg(*counts),
        memory_weight,
    )
    unseen_users = user_counts.filter(_any_of(sample["n"] == 0 for sample in samples))
    return materialize(unseen_users.unionByName(movie_totals, allowMissingColumns=True))


def _with_unseen_flags(
    flagged_ratings: DataFrame, unsampled_totals: DataFrame
) -> DataFrame:
    samples = _list_samples(flagged_ratings)
    sample_flags = [sample["drawn"] for sample in samples]
    sampled = result = flagged_ratings.filter(_any_of(sample_flags)).select(
        *RATING_COLUMNS, *sample_flags
    )
    for key, flag_name in (("user_id", "user_unseen"), ("movie_id", "movie_unseen")):
        unseen_flags = {sample.name(flag_name): sample["n"] == 0 for sample in samples}
        unseen_keys = (
            unsampled_totals.filter(
                col(key).isNotNull() & _any_of(unseen_flags.values())
            )
            .withColumns(unseen_flags)
            .select(key, *unseen_flags)
        )
        result = LookupJoiner(sampled, key)(
            result, with_reliable_size(unseen_keys)
        ).fillna(False, list(unseen_flags))
    return result


def stratified_sample(
    ratings: DataFrame,
    by: str,
    fraction: float,
    seed: int | tuple[int, ...],
    columns: Sequence[str] = RATING_COLUMNS,
) -> DataFrame:
    """Flag exactly ceil(fraction * n) valid ratings as `drawn` in each quartile range of column `by`.

    The rows with the lowest seeded digests are sampled, so sampling is a comparison with one cutoff per
    stratum. The ratings are hashed once to find the cutoffs, and only the few in a cutoff's bucket are
    sorted or shuffled. A tuple of seeds gives one flag column per seed; see `Sample`.
    """
    _validate_fraction(fraction)
    seeds = seed if isinstance(seed, tuple) else (seed,)
    digests = {
        Sample(number): rating_digest(sample_seed)
        for number, sample_seed in enumerate(seeds)
    }
    buckets = {
        sample.name("bucket"): _bucket(digest) for sample, digest in digests.items()
    }
    bucketed = materialize(
        repartition_if_small(ratings.select(*columns)).withColumns(buckets)
    )
    rows, histogram = _assign_strata(bucketed, by, list(buckets))

    boundaries = _find_boundary_buckets(histogram, Fraction(str(fraction)))
    below_boundary = {
        sample.name("drawn"): sample["bucket"]
        < _lookup_by_stratum(boundaries, sample, "bucket")
        for sample in digests
    }
    is_boundary_row = _any_of(
        _in_boundary_bucket(boundaries, sample) for sample in digests
    )
    boundary_rows = (
        rows.filter(is_boundary_row)
        if len(seeds) == 1
        else materialize(rows.filter(is_boundary_row))
    )
    cutoffs = _find_cutoffs(boundary_rows, digests, boundaries)
    output_columns = [*columns, "stratum", *below_boundary]

    if len(seeds) == 1 and all(
        cutoff.quota == cutoff.copies for cutoff in cutoffs.values()
    ):
        within_cutoff = digests[Sample()] <= _lookup_by_stratum(
            cutoffs, Sample(), "digest"
        )
        return rows.withColumn(
            "drawn",
            when(is_boundary_row, within_cutoff).otherwise(below_boundary["drawn"]),
        ).select(output_columns)
    # Resolve the boundary rows separately so that later scans need not compare digests for each seed.
    resolved_rows = _apply_cutoffs_with_ties(boundary_rows, digests, cutoffs)
    return (
        rows.filter(~is_boundary_row)
        .withColumns(below_boundary)
        .select(output_columns)
        .union(resolved_rows.select(output_columns))
    )


def approx_stratified_sample(
    ratings: DataFrame, by: str, fraction: float, seed: int
) -> DataFrame:
    """Flag about `fraction` of valid ratings as `drawn`, and add their approximate quartile of `by` as `stratum`.

    Each row is sampled by its seeded hash, independently of other ratings. Duplicate rows have the
    same hash, so they are counted and sampled proportionally.
    """
    _validate_fraction(fraction)
    quartiles = percentile_approx(
        by, [float(quantile) for quantile in _QUARTILES], _APPROXIMATE_ACCURACY
    )
    rows = ratings.select(
        *RATING_COLUMNS,
        _stratum(by, ratings.agg(quartiles).first()[0] or []).alias("stratum"),
    )
    uniform_hash = hashed_uniform(lit(seed), *RATING_COLUMNS)
    numbered = repeat_rows(rows.groupBy(rows.columns).count(), col("count"), "copy")
    return numbered.select(
        *rows.columns,
        (col("copy") - 1 + uniform_hash < col("count") * fraction).alias("drawn"),
    )


def _validate_fraction(fraction: float) -> None:
    if not 0 < fraction < 1:
        raise ValueError(
            f"The fraction to hold out must lie between 0 and 1, not {fraction}"
        )


def _list_samples(rows: DataFrame) -> tuple[Sample, ...]:
    return tuple(
        takewhile(
            lambda sample: sample.name("drawn") in rows.columns, map(Sample, count())
        )
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def _bucket(digest: Column) -> Column:
    return conv(substring(digest, 1, _BUCKET_DIGITS), 16, 10).cast("int")


def _stratum(by: str, cut_points: Sequence[float]) -> Column:
    return sum(((col(by) > cut_point).cast("int") for cut_point in cut_points), lit(1))


def _assign_strata(
    bucketed: DataFrame, by: str, buckets: Sequence[str]
) -> tuple[DataFrame, list[tuple[_SampleStratum, int, int]]]:
    """Return the rows with a `stratum` column, and the row counts per sample, stratum and bucket.

    Valid ratings have only ten distinct values, so when stratifying by rating one histogram also gives the quartiles.
    """

    def collect_histogram(rows: DataFrame, column: str) -> list[tuple]:
        exploded = rows.select(
            column, posexplode(array(*buckets)).alias("draw", "bucket")
        )
        bucket_counts = exploded.groupBy("draw", column, "bucket").count()
        return list(
            zip(*(values.to_numpy().tolist() for values in bucket_counts.toArrow()))
        )

    if by != "rating":
        rows = bucketed.withColumn(
            "stratum",
            _stratum(
                by, _quartile_cuts(find_values_at_ranks(bucketed, by, _quartile_ranks))
            ),
        )
        return rows, [
            ((sample_number, stratum), bucket, n)
            for sample_number, stratum, bucket, n in collect_histogram(rows, "stratum")
        ]
    histogram = collect_histogram(bucketed, by)
    counts_by_rating = Counter()
    counts_by_bucket = Counter()
    for sample_number, rating, _, n in histogram:
        if sample_number == 0:
            counts_by_rating[rating] += n
    cut_points = _quartile_cuts(
        find_ranks_in_histogram(counts_by_rating.items(), _quartile_ranks)
    )
    for sample_number, rating, bucket, n in histogram:
        counts_by_bucket[
            (sample_number, 1 + bisect_left(cut_points, rating)), bucket
        ] += n
    return bucketed.withColumn("stratum", _stratum(by, cut_points)), [
        (*key, n) for key, n in counts_by_bucket.items()
    ]


def _quartile_ranks(n: int) -> list[int]:
    return [int(quantile * (n - 1)) + 1 for quantile in _QUARTILES]


def _quartile_cuts(ranked_values: Sequence[RankedValue]) -> list[float]:
    """Return cut points that split the rows exactly as the distinct interpolated quartiles would.

    No row lies between a quartile and the nearest value at or below it, so that value is used instead,
    which avoids casting 64-bit ids to doubles. A quartile equal to the minimum produces no cut point.
    """
    return sorted(
        {
            ranked.value
            for quantile, ranked in zip(_QUARTILES, ranked_values)
            if ranked.below > 0 or quantile * (ranked.total - 1) > ranked.copies - 1
        }
    )


def _find_boundary_buckets(
    histogram: Iterable[tuple[_SampleStratum, int, int]], fraction: Fraction
) -> dict[_SampleStratum, _BoundaryBucket]:
    """Find the bucket in which each stratum's cumulative row count reaches its quota."""
    boundaries = {}
    for stratum, entries in groupby(sorted(histogram), key=itemgetter(0)):
        _, buckets, sizes = zip(*entries)
        cumulative_sizes = [0, *accumulate(sizes)]
        quota = math.ceil(fraction * cumulative_sizes[-1])
        idx = bisect_left(cumulative_sizes, quota) - 1
        boundaries[stratum] = _BoundaryBucket(
            buckets[idx], sizes[idx], quota - cumulative_sizes[idx]
        )
    return boundaries


def _in_boundary_bucket(
    boundaries: Mapping[_SampleStratum, _BoundaryBucket], sample: Sample
) -> Column:
    return sample["bucket"] == _lookup_by_stratum(boundaries, sample, "bucket")


def _find_cutoffs(
    rows: DataFrame,
    digests: Mapping[Sample, Column],
    boundaries: Mapping[_SampleStratum, _BoundaryBucket],
) -> dict[_SampleStratum, _Cutoff]:
    """Find each stratum's cutoff with one rank lookup over the boundary rows, ordered by sample, stratum and digest."""
    key_exprs = [
        when(
            _in_boundary_bucket(boundaries, sample),
            concat_ws(":", lit(f"{sample.number:06d}"), "stratum", digest),
        )
        for sample, digest in digests.items()
    ]
    sort_keys = rows.select(explode(array(*key_exprs)).alias("key")).dropna()
    offsets = accumulate((boundary.rows for boundary in boundaries.values()), initial=0)
    ranks = [
        offset + boundary.quota
        for offset, boundary in zip(offsets, boundaries.values())
    ]
    return {
        stratum: _Cutoff(
            ranked.value.rpartition(":")[2], ranked.copies, rank - ranked.below
        )
        for stratum, rank, ranked in zip(
            boundaries, ranks, find_values_at_ranks(sort_keys, "key", lambda _: ranks)
        )
    }


def _apply_cutoffs_with_ties(
    rows: DataFrame,
    digests: Mapping[Sample, Column],
    cutoffs: Mapping[_SampleStratum, _Cutoff],
) -> DataFrame:
    """Flag the rows below each cutoff as `drawn`, plus enough rows tied at the cutoff to fill the quota.

    Ties are broken by numbering the duplicate rows, ordered by genres if that column is present.
    """
    sample_flags = {}
    for sample, digest in digests.items():
        cutoff_digest, quota = (
            _lookup_by_stratum(cutoffs, sample, field) for field in ("digest", "quota")
        )
        within_quota = col("earlier") + col("copy") <= quota
        sample_flags[sample.name("drawn")] = when(
            digest == cutoff_digest, within_quota
        ).otherwise(digest < cutoff_digest)
    tiebreakers = [genre_key(), "genres"] if "genres" in rows.columns else ["stratum"]
    preceding_count = F.sum("count").over(
        Window.partitionBy(*RATING_COLUMNS).orderBy(*tiebreakers)
    ) - col("count")
    numbered = repeat_rows(
        rows.groupBy(rows.columns).count().withColumn("earlier", preceding_count),
        col("count"),
        "copy",
    )
    return materialize(
        numbered.withColumns(sample_flags).select(*rows.columns, *sample_flags)
    )


def _lookup_by_stratum(
    entries: Mapping[_SampleStratum, _BoundaryBucket | _Cutoff],
    sample: Sample,
    field: str,
) -> Column:
    """Look up `field` in the entry for `sample` and each row's stratum."""
    values_by_stratum = {
        stratum: getattr(entry, field)
        for (number, stratum), entry in entries.items()
        if number == sample.number
    }
    return get(
        lit([values_by_stratum.get(stratum) for stratum in _STRATA]), col("stratum") - 1
    )
