"""Clustering and similarity queries for users, movies and genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs.segmenting import save_clusters
from starcast.models.clusters import fit_movie_clusters, fit_user_clusters
from starcast.models.tastes import build_preference_vectors
from starcast.operators.neighbors import find_nearest_users
from starcast.operators.vectors import principal_components
from starcast.sources.inputs import Inputs
from starcast.toolkit.scratch import leaves_only_result, scratch_folder


def cluster_users(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Cluster users by genre preferences and return each user's cluster and distance to its centroid."""
    inputs = Inputs(spark, data_dir)
    return save_clusters(
        fit_user_clusters(inputs.valid_ratings(), inputs.movies(), k),
        scratch_folder(spark, "clusters"),
    )


def cluster_movies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Cluster movies by genres and rating level and return each movie's cluster and distance to its centroid."""
    inputs = Inputs(spark, data_dir)
    return save_clusters(
        fit_movie_clusters(inputs.valid_ratings(), inputs.movies(), k),
        scratch_folder(spark, "clusters"),
    )


@leaves_only_result
def genre_taste_components(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the principal components of user genre preferences, which show correlated genres."""
    inputs = Inputs(spark, data_dir)
    components_df = principal_components(
        build_preference_vectors(inputs.valid_ratings(), inputs.movies()), k
    )
    return components_df.withColumnRenamed("name", "genre")


@leaves_only_result
def approx_similar_users(
    spark: SparkSession, data_dir: str, k: int = 5, min_ratings: int = 20
) -> DataFrame:
    """Find approximate nearest neighbors by genre preferences among users with at least `min_ratings` ratings."""
    inputs = Inputs(spark, data_dir)
    return find_nearest_users(
        build_preference_vectors(
            inputs.valid_ratings(), inputs.movies(), min_ratings
        ).rows,
        k,
    )
