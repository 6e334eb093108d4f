"""Validation predicates, derived keys and hashes for ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
# A cell is a (user, genre string) pair: the `guk` as a two-column composite key.
CELL_KEY = ("user_id", "genre_key")
# 0.5 to 5 stars in half-star steps.
RATING_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
# Placeholder for missing values in keys and in the legacy CSV exports.
MISSING_TEXT = "NA"


def is_on_rating_scale(rating: Column) -> Column:
    """Check whether a rating is one of the ten values in `RATING_SCALE`. False for null and NaN."""
    return rating.isNotNull() & rating.isin(*RATING_SCALE)


def has_keys_and_timestamp() -> Column:
    """Check that `user_id`, `movie_id` and `rated_at` are all non-null."""
    return (
        col("user_id").isNotNull()
        & col("movie_id").isNotNull()
        & col("rated_at").isNotNull()
    )


def is_valid_rating() -> Column:
    """Check that a row is valid for modelling: no null fields and a rating on the scale. Never null."""
    return has_keys_and_timestamp() & is_on_rating_scale(col("rating"))


def genre_key() -> Column:
    """Return the full genre string as a single category, with null genres in their own `NA` category."""
    return coalesce(col("genres"), lit(MISSING_TEXT))


def user_genre_key(genres_col: str = "genres") -> Column:
    """Build the `guk`: the user id and verbatim genre string joined by a space, with `NA` for nulls."""
    parts = [
        coalesce(col(name).cast("string"), lit(MISSING_TEXT))
        for name in ("user_id", genres_col)
    ]
    return concat_ws(" ", *parts)


def rating_digest(seed: int) -> Column:
    """Return a valid rating's seeded MD5 hash, which is independent of row order and partitioning."""
    half_stars = (col("rating") * 2).cast("int")
    return md5(concat_ws(":", lit(seed), "user_id", "movie_id", "rated_at", half_stars))


def digest_bucket(digest: Column, n_buckets: int) -> Column:
    """Map a digest to a bucket in [0, `n_buckets`) using its first eight hex digits."""
    return (conv(substring(digest, 1, 8), 16, 10).cast("long") % n_buckets).cast("int")


def assign_fold(n_folds: int) -> Column:
    """Assign a fold by hashing user and movie, so repeat ratings cannot leak across folds."""
    return digest_bucket(md5(concat_ws(":", "user_id", "movie_id")), n_folds)


def hashed_uniform(*cols: Column | str) -> Column:
    """Return a hash-based pseudo-random number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)
