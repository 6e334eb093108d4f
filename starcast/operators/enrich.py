"""Enrich ratings with movie catalog columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substring_index

from starcast.functions.ratings import genre_key, user_genre_key
from starcast.toolkit.joins import lookup_join


def with_catalog(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join the movie catalog and add the user-genre key `guk`. Unmatched rows are kept, with nulls."""
    catalog_cols = [name for name in movies.columns if name != "movie_id"]
    return lookup_join(df, "movie_id", movies).select(
        *df.columns, *catalog_cols, user_genre_key().alias("guk")
    )


def with_genre_key(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add `genre_key`, which together with `user_id` identifies a `guk`."""
    return lookup_join(df, "movie_id", movies.select("movie_id", "genres")).select(
        *df.columns, genre_key().alias("genre_key")
    )


def filter_by_guk(df: DataFrame, movies: DataFrame, guk: str | None) -> DataFrame:
    """Return the rows that exactly match `guk`, with their catalog columns, or no rows if `guk` is None.

    The user ID in the key is filtered on first, because that predicate is pushed down to the file scan.
    """
    user_id = substring_index(lit(guk), " ", 1).try_cast("long")
    return with_catalog(df.filter(col("user_id").eqNullSafe(user_id)), movies).filter(
        col("guk") == guk
    )
