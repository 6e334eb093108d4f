"""Individual pipeline steps, from text files to scored ratings, as standalone queries.

The larger jobs combine these steps. To debug an unexpected result, use these queries to inspect the
intermediate output of each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from starcast.evaluation.inspection import TERM_COLUMNS
from starcast.functions import metrics
from starcast.functions.catalog import release_year
from starcast.functions.ratings import RATING_COLUMNS, is_valid_rating, user_genre_key
from starcast.jobs.training import fit_and_save
from starcast.models.additive import (
    DEFAULT_LAMBDAS,
    AdditiveModel,
    Lambdas,
    fit_effects,
    fit_movie_effects,
    fit_standard_model,
    fit_user_effects,
    aggregate_ratings,
)
from starcast.operators import splits
from starcast.operators.enrich import filter_by_guk, with_catalog
from starcast.operators.profiles import find_most_frequent_guk, profile_columns
from starcast.sources import replay
from starcast.sources.archives import RATINGS_MEMBER, ArchiveFolder
from starcast.sources.csv_files import SPLIT_COLUMNS, CsvTable, parse_labelled_csv
from starcast.sources.delimited import (
    MOVIE_COLUMNS,
    movie_fields,
    parse_movies,
    parse_ratings,
    replace_separators_with_tabs,
)
from starcast.sources.inputs import Inputs
from starcast.toolkit.joins import null_safe_anti_join
from starcast.toolkit.ordering import top_k_rows
from starcast.toolkit.reshape import build_summary_table
from starcast.toolkit.scratch import scratch_folder


def scan_zip_member(
    spark: SparkSession, data_dir: str, member: str = RATINGS_MEMBER
) -> DataFrame:
    """Read the lines of one archive member from a directory of zip files."""
    archive_dir = replay.write_zip_files(
        Inputs(spark, data_dir).table("rating_archives")
    )
    return ArchiveFolder(spark, archive_dir).unpack([member]).lines().select("raw_line")


def scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accepted ratings from headerless text files."""
    return parse_ratings(
        _read_as_text_files(spark, data_dir, "rating_lines")
    ).accepted.select(*RATING_COLUMNS)


def scan_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accepted catalog entries from headerless text files, keeping duplicates."""
    return parse_movies(
        _read_as_text_files(spark, data_dir, "movie_lines")
    ).accepted.select(*MOVIE_COLUMNS)


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed records from the legacy tool's CSV files."""
    return parse_labelled_csv(
        _read_as_text_files(spark, data_dir, "saved_split_lines")
    ).accepted.select(*SPLIT_COLUMNS)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full rating log, including invalid rows, to CSV with titles and genres, and read it back."""
    inputs = Inputs(spark, data_dir)
    enriched_df = with_catalog(inputs.table("ratings"), inputs.movies()).select(
        *SPLIT_COLUMNS
    )
    return CsvTable(spark, scratch_folder(spark, "csv")).replace(enriched_df)


def replace_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the delimiters in each rating line with tabs, as the parser does before splitting."""
    lines_df = Inputs(spark, data_dir).table("rating_lines")
    return lines_df.select(
        "line_id", replace_separators_with_tabs(col("raw_line")).alias("tab_line")
    )


def split_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each catalog line into three string fields."""
    lines_df = Inputs(spark, data_dir).table("movie_lines")
    return lines_df.withColumns(movie_fields(col("raw_line"))).select(
        "line_id", *MOVIE_COLUMNS
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID field of each catalog line before and after the numeric cast."""
    parsed_df = parse_movies(Inputs(spark, data_dir).table("movie_lines")).rows
    return parsed_df.select(
        "line_id",
        movie_fields(col("raw_line"))["movie_id"].alias("id_text"),
        "movie_id",
        "status",
    )


def title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the release year from the title of each accepted catalog line."""
    movies_df = parse_movies(Inputs(spark, data_dir).table("movie_lines")).accepted
    return movies_df.select(
        "line_id", "movie_id", "title", release_year().alias("release_year")
    )


def partition_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored rating as `valid` or `invalid`."""
    dataset = when(is_valid_rating(), "valid").otherwise("invalid")
    return Inputs(spark, data_dir).table("ratings").withColumn("dataset", dataset)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three columns used for model fitting from the valid ratings."""
    return (
        Inputs(spark, data_dir).valid_ratings().select("user_id", "movie_id", "rating")
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid stored and feed ratings, keeping duplicates."""
    inputs = Inputs(spark, data_dir)
    return inputs.valid_ratings().unionByName(
        inputs.feed_ratings().select(*RATING_COLUMNS)
    )


def join_left_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the valid ratings to the catalog to add title, genres and `guk`, keeping unmatched ratings."""
    inputs = Inputs(spark, data_dir)
    return with_catalog(inputs.valid_ratings(), inputs.movies())


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct rated combination of user and genres with its composite key, `guk`."""
    return (
        join_left_catalog(spark, data_dir).select("user_id", "genres", "guk").distinct()
    )


def filter_equals(
    spark: SparkSession, data_dir: str, guk: str | None = None
) -> DataFrame:
    """Filter the valid ratings to one user-genre key, defaulting to the most frequent key."""
    inputs = Inputs(spark, data_dir)
    ratings_df = inputs.valid_ratings()
    movies_df = inputs.movies()
    return filter_by_guk(
        ratings_df,
        movies_df,
        find_most_frequent_guk(ratings_df, movies_df) if guk is None else guk,
    )


def preview(spark: SparkSession, data_dir: str, rows: int = 6) -> DataFrame:
    """Return the first `rows` valid ratings in sort order, with their catalog columns."""
    inputs = Inputs(spark, data_dir)
    return with_catalog(
        top_k_rows(inputs.valid_ratings(), RATING_COLUMNS, rows), inputs.movies()
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the unfiltered rating log: row count, column types, null counts and distinct counts."""
    inputs = Inputs(spark, data_dir)
    return profile_columns(inputs.table("ratings"), inputs.movies())


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of movies, users and genre strings in the valid ratings; null counts as a value."""
    inputs = Inputs(spark, data_dir)
    ratings_df = inputs.valid_ratings().select("user_id", "movie_id")
    movies_df = inputs.movies().drop("title")
    columns = {"n_movies": "movie_id", "n_users": "user_id", "n_genres": "genres"}
    counts = {
        alias: F.max(when(col("column_name") == column, col("n_distinct")))
        for alias, column in columns.items()
    }
    return build_summary_table(profile_columns(ratings_df, movies_df), [counts])


def split_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid rating's holdout stratum and whether it was sampled."""
    return _sample_holdout(spark, data_dir)


def join_semi_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled ratings whose user and movie each appear in the unsampled ratings."""
    return splits.holdout_split(Inputs(spark, data_dir).valid_ratings()).test


def join_anti_natural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anti join the sampled ratings against the validation set to find those that move back to training."""
    sample_df = _sample_holdout(spark, data_dir)
    return null_safe_anti_join(
        sample_df.filter("drawn").select(*RATING_COLUMNS),
        splits.repair_holdout(sample_df).test,
    )


def holdout_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid rating's split after moving sampled ratings with unseen keys back to training."""
    return splits.repair_holdout(_sample_holdout(spark, data_dir)).rows


def split_by_movie_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training rating's stratum in the tuning split and whether it was sampled."""
    train_df = splits.holdout_split(Inputs(spark, data_dir).valid_ratings()).train
    return splits.stratified_sample(
        train_df, "movie_id", splits.TUNING_FRACTION, splits.TUNING_SEED
    )


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of the valid ratings."""
    return aggregate_ratings(Inputs(spark, data_dir).valid_ratings()).select(
        "n", try_divide("total", "n").alias("br")
    )


def group_mean(spark: SparkSession, data_dir: str, key: str = "movie_id") -> DataFrame:
    """Return the mean of the valid ratings per key."""
    totals_df = aggregate_ratings(Inputs(spark, data_dir).valid_ratings(), key)
    return totals_df.select(key, (col("total") / col("n")).alias("mean_rating"))


def group_shrunk_mean(
    spark: SparkSession,
    data_dir: str,
    key: str = "user_id",
    shrinkage: float = DEFAULT_LAMBDAS.user,
) -> DataFrame:
    """Return the count, sum and regularized mean of the valid ratings per key."""
    totals_df = aggregate_ratings(Inputs(spark, data_dir).valid_ratings(), key)
    return totals_df.withColumn(
        "shrunk_mean", metrics.shrunk_mean(col("total"), col("n"), shrinkage)
    )


def user_effects_regularized(
    spark: SparkSession, data_dir: str, shrinkage: float = DEFAULT_LAMBDAS.user
) -> DataFrame:
    """Return the user coefficients of the final model, fitted on the training set."""
    train_df = splits.holdout_split(Inputs(spark, data_dir).valid_ratings()).train
    return fit_user_effects(train_df, shrinkage).tables["uf"].select("user_id", "uf")


def user_genre_effects_regularized(
    spark: SparkSession, data_dir: str, lambdas: Lambdas = DEFAULT_LAMBDAS
) -> DataFrame:
    """Return the user-genre coefficients of the final model, fitted on the training set."""
    inputs = Inputs(spark, data_dir)
    model = fit_standard_model(
        splits.holdout_split(inputs.valid_ratings()).train, inputs.movies(), lambdas
    )
    return model.tables["gf"].select(user_genre_key("genre_key").alias("guk"), "gf")


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training and validation sets using only the training mean."""
    split = splits.holdout_split(Inputs(spark, data_dir).valid_ratings())
    return fit_effects(split.train, []).score(split.rows)


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the valid ratings with the movie-effect model; user effects are fitted on these residuals."""
    ratings_df = Inputs(spark, data_dir).valid_ratings()
    return fit_movie_effects(ratings_df).score(ratings_df)


def join_left_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each feed rating to the coefficients fitted on the stored ratings; unmatched keys yield null."""
    inputs = Inputs(spark, data_dir)
    return (
        _fit_stored_model(inputs)
        .forecast(inputs.feed_ratings(), inputs.movies())
        .select("event_id", "mf", "uf", "gf")
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients for each feed rating, filling missing values with 0."""
    return score_ratings(spark, data_dir).select("event_id", "mf", "uf", "gf")


def score_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed rating and return its forecast terms and residual."""
    inputs = Inputs(spark, data_dir)
    scored_df = _fit_stored_model(inputs).score(inputs.feed_ratings(), inputs.movies())
    return scored_df.select("event_id", *RATING_COLUMNS, *TERM_COLUMNS)


def error_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residual and squared error of each feed rating."""
    return score_ratings(spark, data_dir).select(
        "event_id", "resid", F.pow("resid", 2).alias("sq_error")
    )


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root mean squared error over all feed ratings."""
    return score_ratings(spark, data_dir).agg(metrics.rmse(col("resid")).alias("rmse"))


def _read_as_text_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay.replay_as_text_files(Inputs(spark, data_dir).table(table))


def _sample_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings_df = Inputs(spark, data_dir).valid_ratings()
    return splits.stratified_sample(
        ratings_df, "rating", splits.HOLDOUT_FRACTION, splits.HOLDOUT_SEED
    )


def _fit_stored_model(inputs: Inputs) -> AdditiveModel:
    return fit_and_save(
        inputs.table("ratings"), inputs.movies(), scratch_folder(inputs.spark, "model")
    )
