"""Exploratory analysis of the ratings and the movie catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starcast.functions.catalog import bare_title, release_year
from starcast.functions.ratings import RATING_COLUMNS
from starcast.operators import graph, profiles
from starcast.operators.enrich import filter_by_guk, with_catalog
from starcast.operators.splits import holdout_split
from starcast.sources.inputs import Inputs
from starcast.toolkit.ordering import top_k_rows
from starcast.toolkit.scratch import leaves_only_result


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add title, genres, `guk` and a `catalogued` flag to every stored rating, including invalid rows."""
    inputs = Inputs(spark, data_dir)
    enriched = with_catalog(
        inputs.table("ratings"), inputs.movies().withColumn("catalogued", lit(True))
    )
    return enriched.select(
        *RATING_COLUMNS, "title", "genres", "guk", "catalogued"
    ).fillna(False, "catalogued")


def title_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's release year and its title without the year."""
    title_columns = [
        release_year().alias("release_year"),
        bare_title().alias("bare_title"),
    ]
    return Inputs(spark, data_dir).movies().select("movie_id", "title", *title_columns)


def preview_user_genre_rows(
    spark: SparkSession, data_dir: str, guk: str | None = None, rows: int = 6
) -> DataFrame:
    """Return the earliest ratings for one user-genre key, by default the most frequent key."""
    inputs = Inputs(spark, data_dir)
    ratings = inputs.valid_ratings()
    movies = inputs.movies()
    selected_guk = (
        profiles.find_most_frequent_guk(ratings, movies) if guk is None else guk
    )
    return top_k_rows(
        filter_by_guk(ratings, movies, selected_guk),
        ["rated_at", "movie_id", "rating"],
        rows,
    )


@leaves_only_result
def training_set_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training set: its size, and each column's data type, null count and distinct count."""
    inputs = Inputs(spark, data_dir)
    return profiles.profile_columns(
        holdout_split(inputs.valid_ratings()).train, inputs.movies()
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify movies as rated, never rated, or rated but missing from the catalog."""
    inputs = Inputs(spark, data_dir)
    return profiles.coverage_by_movie(inputs.valid_ratings(), inputs.movies())


def key_support_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sparsity with a histogram of rating counts per movie, user and user-genre key."""
    inputs = Inputs(spark, data_dir)
    return profiles.support_histogram(inputs.valid_ratings(), inputs.movies())


def ratings_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings by release year and rating year."""
    inputs = Inputs(spark, data_dir)
    return profiles.release_year_summary(inputs.valid_ratings(), inputs.movies())


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct key counts per year and overall, for sizing the coefficient tables."""
    inputs = Inputs(spark, data_dir)
    return profiles.estimate_distinct_counts(inputs.valid_ratings(), inputs.movies())


def approx_most_rated_movies(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter movies, whose share of the ratings is large enough to dominate the mean and the error."""
    return profiles.find_heavy_hitter_movies(
        Inputs(spark, data_dir).valid_ratings(), share
    )


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie graph. Effects are not comparable across components."""
    return graph.connected_components(Inputs(spark, data_dir).valid_ratings())


@leaves_only_result
def well_supported_core(
    spark: SparkSession, data_dir: str, min_partners: int = 10
) -> DataFrame:
    """Return the k-core of the user-movie graph, in which every node has at least `min_partners` neighbors."""
    return graph.k_core(Inputs(spark, data_dir).valid_ratings(), min_partners)
