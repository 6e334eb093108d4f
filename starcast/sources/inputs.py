"""Input tables of the rating service and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.functions.ratings import is_valid_rating

FILES_PER_BATCH = 1_000
_LINES_SCHEMA = "line_id bigint, file_name string, raw_line string"
SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movies": "movie_id bigint, title string, genres string",
    "rating_lines": _LINES_SCHEMA,
    "movie_lines": _LINES_SCHEMA,
    "saved_split_lines": _LINES_SCHEMA,
    "rating_archives": "archive_id bigint, file_name string, content binary",
    "rating_feed": (
        "event_id bigint, op string, user_id bigint, movie_id bigint, rating double, "
        "rated_at bigint, logged_at timestamp"
    ),
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint, requested_at bigint",
}


@dataclass(frozen=True)
class Inputs:
    """A folder that stores each table as `<name>.parquet`, either a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema, including any invalid rows."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def checked_table(self, name: str) -> DataFrame:
        """Read a table and validate its schema, raising a ValueError that lists every missing or mistyped column."""
        actual_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
        df = self.table(name)
        mismatches = [
            f"{column} should be {expected_type} but is {actual_types.get(column, 'absent')}"
            for column, expected_type in df.dtypes
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise ValueError(f"Unexpected schema of {name}: {'; '.join(mismatches)}")
        return df

    def movies(self) -> DataFrame:
        """Return the movie catalog, one row per movie."""
        return self.table("movies")

    def valid_ratings(self) -> DataFrame:
        """Return the stored ratings that are valid for modelling. Duplicates are kept."""
        return self.table("ratings").filter(is_valid_rating())

    def feed_ratings(self) -> DataFrame:
        """Return the valid new ratings from the feed, deduplicated on `event_id`."""
        return feed_ratings(self.table("rating_feed"))

    def requests(self) -> DataFrame:
        """Return the forecast requests, with retries deduplicated on `request_id`."""
        return drop_redeliveries(self.table("score_requests"), "request_id")


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from a folder, using the schema of table `name`."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def feed_ratings(feed: DataFrame) -> DataFrame:
    """Return the valid `rate` events of a batch or streaming feed, deduplicated on `event_id`."""
    return drop_redeliveries(
        feed.filter((col("op") == "rate") & is_valid_rating()).drop("op"), "event_id"
    )


def drop_redeliveries(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate redelivered rows, which are identical in all columns. Streaming state stores only the ID."""
    return (
        deduplicate_within_batches(df, id_column) if df.isStreaming else df
    ).dropDuplicates([id_column])


def deduplicate_within_batches(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per ID in each Arrow batch, without a shuffle.

    Spark deduplicates map-side before the shuffle in batch queries, but not in streaming ones.
    Without this step, a heavily redelivered event would be a hot key processed by a single task.
    """

    def keep_first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[id_column]
            yield batch.take(pc.index_in(ids.unique(), value_set=ids))

    return df.mapInArrow(keep_first, df.schema)
