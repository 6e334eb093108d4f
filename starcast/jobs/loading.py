"""Ingestion of ratings and catalog records into tables. Invalid records are quarantined."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, lit, struct, when

from starcast.functions.ratings import RATING_COLUMNS, is_valid_rating, user_genre_key
from starcast.operators.enrich import with_catalog
from starcast.operators.profiles import run_quality_checks, invalid_rating_conditions
from starcast.session import run_concurrently
from starcast.sources.archives import MEMBERS, ArchiveFolder, ExtractedArchives, unpack
from starcast.sources.csv_files import SPLIT_COLUMNS, parse_labelled_csv
from starcast.sources.delimited import (
    MOVIE_COLUMNS,
    deduplicate_movies,
    parse_movies,
    parse_ratings,
)
from starcast.sources.inputs import Inputs
from starcast.sources.tables import KeyedTable, Table
from starcast.toolkit.joins import lookup_join
from starcast.toolkit.reshape import repeat_rows
from starcast.toolkit.scratch import materialize, scratch_scope
from starcast.toolkit.sizing import repartition_if_small


def validate_log(inputs: Inputs, output: str) -> DataFrame:
    """Split the log into `valid` and `quarantine` (with all `reasons`) tables; return the quality check counts."""
    ratings = inputs.checked_table("ratings")
    movies = inputs.checked_table("movies")
    reasons = array_compact(
        array(
            *(
                when(condition, name)
                for name, condition in invalid_rating_conditions().items()
            )
        )
    )
    tables = {
        "valid": ratings.filter(is_valid_rating()),
        "quarantine": ratings.filter(~is_valid_rating()).withColumn("reasons", reasons),
        "checks": run_quality_checks(ratings, movies),
    }
    return _overwrite_tables(inputs.spark, output, tables)["checks"]


def extract_archives(
    archives: DataFrame, output: str, members: Collection[str] = MEMBERS
) -> DataFrame:
    """Extract the given members to `text`, write corrupt archives to `quarantine`, and return the lines."""
    spark = archives.sparkSession
    blocks_df = Table(spark, f"{output}/text").replace(
        unpack(archives, "archive_id", members).blocks
    )
    extracted = ExtractedArchives(blocks_df, "archive_id")
    Table(spark, f"{output}/quarantine").replace(extracted.damaged())
    return extracted.lines()


@scratch_scope()
def extract_folder(
    archives: ArchiveFolder, output: str, members: Collection[str] = MEMBERS
) -> DataFrame:
    """Extract the given members to `lines`, write corrupt archives to `quarantine`, and return the lines."""
    extracted = archives.unpack(members)
    tables = {"lines": extracted.lines(), "quarantine": extracted.damaged()}
    return _overwrite_tables(extracted.blocks.sparkSession, output, tables)["lines"]


@scratch_scope()
def ingest_delivery(
    rating_lines: DataFrame, movie_lines: DataFrame, output: str
) -> DataFrame:
    """Parse a delivery into a typed `ratings` table enriched with title and genres; return the written table."""
    spark = rating_lines.sparkSession
    parsed_ratings = parse_ratings(repartition_if_small(rating_lines)).once()
    parsed_movies = parse_movies(movie_lines)
    tables = {
        "movies": deduplicate_movies(parsed_movies.accepted),
        "quarantine/movie_lines": parsed_movies.rejected,
        "quarantine/rating_lines": parsed_ratings.rejected,
    }
    catalog_df = _overwrite_tables(spark, output, tables)["movies"]
    return Table(spark, f"{output}/ratings").replace(
        with_catalog(parsed_ratings.accepted.select(*RATING_COLUMNS), catalog_df)
    )


@scratch_scope()
def import_labelled_csv(lines: DataFrame, output: str) -> DataFrame:
    """Parse the legacy CSV exports into a typed `ratings` table; return the written table."""
    parsed = parse_labelled_csv(repartition_if_small(lines)).once()
    tables = {
        "ratings": parsed.accepted.select(
            "file_name", *SPLIT_COLUMNS, user_genre_key().alias("guk")
        ),
        "quarantine": parsed.rejected,
    }
    return _overwrite_tables(lines.sparkSession, output, tables)["ratings"]


class RatingLog:
    """Append-only log of ratings. Each row's `origin` is `stored` or `delivery`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, f"{folder}/ratings")
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def start_from(self, ratings: DataFrame) -> None:
        """Initialize the log with these rows as is. No-op if it already exists."""
        if not self.table.exists():
            self.table.replace(
                ratings.select(*RATING_COLUMNS, lit("stored").alias("origin"))
            )

    @scratch_scope()
    def append(self, lines: DataFrame, delivery_id: str) -> None:
        """Append all valid records that are not already in the log. Reloading a delivery is a no-op."""
        if self.table.has_batch(delivery_id):
            return
        parsed = parse_ratings(repartition_if_small(lines)).once()
        columns = list(RATING_COLUMNS)
        self.quarantine.append(parsed.rejected, delivery_id)
        incoming_df = materialize(parsed.accepted.groupBy(columns).count())
        # The log is far larger than a delivery, so semi-join it down to the incoming rows first.
        existing_df = lookup_join(
            self.table.read().select(columns),
            columns,
            incoming_df.select(columns),
            how="left_semi",
        )
        new_counts_df = incoming_df.join(existing_df.distinct(), columns, "left_anti")
        new_ratings_df = repeat_rows(new_counts_df, col("count"), "copy").select(
            *columns, lit("delivery").alias("origin")
        )
        self.table.append(new_ratings_df, delivery_id)


class Catalog:
    """Movie catalog maintained by upserting deliveries of catalog lines. Rows are never deleted."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/movies", ["movie_id"])
        self.changes = Table(spark, f"{folder}/changes")
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def start_from(self, movies: DataFrame) -> None:
        """Initialize the catalog with these movies. No-op if it already exists."""
        if not self.table.exists():
            self.table.replace(movies.select(*MOVIE_COLUMNS))

    def upsert(self, lines: DataFrame, delivery_id: str) -> DataFrame:
        """Upsert the last line for each movie and return the catalog with the delivery's `outcome` per movie.

        Changes are logged before they are applied, so a rerun reports the same outcomes.
        """
        parsed = parse_movies(lines)
        self.quarantine.append(parsed.rejected, delivery_id)
        attributes = struct("title", "genres")
        stored_attributes = col("stored")
        changes_df = (
            deduplicate_movies(parsed.accepted)
            .join(
                self.table.read().select("movie_id", attributes.alias("stored")),
                "movie_id",
                "left",
            )
            .filter(~attributes.eqNullSafe(stored_attributes))
            .select(
                *MOVIE_COLUMNS,
                when(stored_attributes.isNull(), "inserted")
                .otherwise("updated")
                .alias("outcome"),
            )
        )
        self.changes.append(changes_df, delivery_id)
        logged_changes_df = self.changes.read_batch(delivery_id)
        self.table.upsert(logged_changes_df.drop("outcome"), delivery_id)
        outcomes_df = logged_changes_df.select("movie_id", "outcome")
        return (
            self.table.read()
            .join(outcomes_df, "movie_id", "left")
            .fillna("unchanged", "outcome")
        )


def _overwrite_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    written_dfs = run_concurrently(
        spark,
        lambda name: Table(spark, f"{folder}/{name}").replace(tables[name]),
        tables,
    )
    return dict(zip(tables, written_dfs))
