"""K-means clustering of users, movies and genre strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    explode,
    explode_outer,
    lit,
    when,
)

from starcast.functions.catalog import single_genres
from starcast.models.tastes import build_preference_vectors
from starcast.operators.clustering import Clusters, k_means
from starcast.operators.vectors import Vectors

# Name of the mean rating dimension in movie vectors. It cannot collide with a genre, because `|` is the genre delimiter.
RATING_DIMENSION = "|mean_rating"


def fit_user_clusters(
    ratings: DataFrame, movies: DataFrame, k: int = 8, seed: int = 1
) -> Clusters:
    """Cluster users by their preferences for individual genres."""
    return k_means(build_preference_vectors(ratings, movies), k, seed)


def fit_movie_clusters(
    ratings: DataFrame, movies: DataFrame, k: int = 20, seed: int = 1
) -> Clusters:
    """Cluster rated movies by mean rating and individual genres. All movies are weighted equally."""
    entries = (
        ratings.groupBy("movie_id")
        .agg(avg("rating").alias("mean_rating"))
        .join(movies.select("movie_id", "genres"), "movie_id", "left")
        .withColumn("name", explode(array_append(single_genres(), RATING_DIMENSION)))
        .withColumn(
            "value",
            when(col("name") == RATING_DIMENSION, col("mean_rating")).otherwise(1.0),
        )
    )
    return k_means(Vectors.of(entries, ["movie_id", "mean_rating"]), k, seed)


def fit_genre_clusters(movies: DataFrame, k: int = 20, seed: int = 1) -> Clusters:
    """Cluster the catalog's distinct genre strings by the individual genres they contain."""
    genre_strings = movies.select("genres").dropna().distinct()
    entries = genre_strings.select(
        "genres", explode_outer(single_genres()).alias("name"), lit(1.0).alias("value")
    )
    return k_means(Vectors.of(entries, ["genres"]), k, seed)
