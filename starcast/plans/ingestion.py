"""Queries that parse raw input files and update the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.ratings import RATING_COLUMNS
from starcast.jobs.current_ratings import CurrentRatings
from starcast.jobs.loading import (
    Catalog,
    RatingLog,
    extract_archives,
    import_labelled_csv,
    ingest_delivery,
    validate_log,
)
from starcast.sources import replay
from starcast.sources.archives import ArchiveFolder
from starcast.sources.delimited import MOVIE_COLUMNS, parse_movies, parse_ratings
from starcast.sources.inputs import Inputs
from starcast.toolkit.scratch import scratch_folder


def archive_member_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract numbered lines from the rating and catalog members of every intact zip archive."""
    return extract_archives(
        Inputs(spark, data_dir).table("rating_archives"),
        scratch_folder(spark, "archives"),
    )


def archive_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the size and checksum of every zip archive member without decompressing it."""
    archive_dir = replay.write_zip_files(
        Inputs(spark, data_dir).table("rating_archives")
    )
    entries_df = ArchiveFolder(spark, archive_dir).directory()
    return entries_df.select(
        replay.archive_id("archive").alias("archive_id"), "*"
    ).drop("archive")


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw rating line into typed columns, with a status that gives any rejection reason."""
    parsed = parse_ratings(Inputs(spark, data_dir).table("rating_lines"))
    return parsed.rows.select("line_id", "status", *RATING_COLUMNS)


def parse_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw catalog line into movie ID, title and genres."""
    return parse_movies(Inputs(spark, data_dir).table("movie_lines")).rows.select(
        "line_id", *MOVIE_COLUMNS
    )


def load_saved_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed records from the CSV splits saved by the legacy tool."""
    return import_labelled_csv(
        Inputs(spark, data_dir).table("saved_split_lines"),
        scratch_folder(spark, "imported"),
    )


def ingest_text_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered text files into one typed table of ratings with title and genres."""
    inputs = Inputs(spark, data_dir)
    lines_df = replay.replay_as_text_files(inputs.table("rating_lines"))
    return ingest_delivery(
        lines_df, inputs.table("movie_lines"), scratch_folder(spark, "delivery")
    )


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the stored rating log that fail each data quality check."""
    return validate_log(Inputs(spark, data_dir), scratch_folder(spark, "validated"))


def append_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming ratings that are not already in the rating log and return the updated log."""
    inputs = Inputs(spark, data_dir)
    rating_log = RatingLog(spark, scratch_folder(spark, "log"))
    rating_log.start_from(inputs.table("ratings"))
    rating_log.append(inputs.table("rating_lines"), "rating_lines")
    return rating_log.table.read()


def merge_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's inserts, updates and deletes and return the current rating per user and movie."""
    inputs = Inputs(spark, data_dir)
    current_ratings = CurrentRatings(spark, scratch_folder(spark, "current"))
    current_ratings.start_from(inputs.valid_ratings())
    for batch_name, batch_df in replay.split_by_log_time(inputs.table("rating_feed")):
        current_ratings.merge(batch_df, batch_name)
    return current_ratings.read()


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming lines into the catalog and mark each movie as inserted, updated or unchanged."""
    inputs = Inputs(spark, data_dir)
    catalog = Catalog(spark, scratch_folder(spark, "catalog"))
    catalog.start_from(inputs.movies())
    return catalog.upsert(inputs.table("movie_lines"), "movie_lines")
