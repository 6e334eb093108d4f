"""Readers and parsers for `::`-delimited rating and movie catalog files.

Spark's CSV reader is not used: these files have no quoting, and it would corrupt titles that start
with a quote and silently drop extra fields.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from starcast.functions.ratings import RATING_COLUMNS, is_on_rating_scale
from starcast.functions.text import plain_decimal, plain_integer, split_fixed
from starcast.sources.inputs import FILES_PER_BATCH
from starcast.toolkit.reshape import with_columns_evaluated_once
from starcast.toolkit.scratch import materialize

SEPARATOR = "::"
MOVIE_COLUMNS = ("movie_id", "title", "genres")
STATUS_OK = "ok"


@dataclass(frozen=True)
class ParsedLines:
    """Parsed lines with typed `values` columns and a `status` that is `ok` or the rejection reason."""

    rows: DataFrame
    values: Sequence[str]

    @property
    def accepted(self) -> DataFrame:
        """The typed values of the valid lines, with their source metadata."""
        return self.rows.filter(col("status") == STATUS_OK).drop("status", "raw_line")

    @property
    def rejected(self) -> DataFrame:
        """The raw invalid lines, each with its rejection `reason`."""
        return (
            self.rows.filter(col("status") != STATUS_OK)
            .drop(*self.values)
            .withColumnRenamed("status", "reason")
        )

    @property
    def compact_rows(self) -> DataFrame:
        """All rows, with `raw_line` set to null for valid lines, where the parsed values make it redundant."""
        return self.rows.withColumn(
            "raw_line", when(col("status") != STATUS_OK, col("raw_line"))
        )

    def once(self) -> ParsedLines:
        """Materialize the parsed rows, so that reading both `accepted` and `rejected` parses only once."""
        return ParsedLines(materialize(self.compact_rows), self.values)


def read_lines(
    spark: SparkSession, path: str, line_ending: str | None = None
) -> DataFrame:
    """Read headerless text files as `line_id`, `file_name` and `raw_line`; large files are split.

    `line_id` sorts by file, then by position within the file. Lines end at LF, CRLF or CR unless
    `line_ending` is given.
    """
    lines = spark.read.text(path, lineSep=line_ending, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("raw_line"),
    )
    line_id = struct(
        "file_name", "block", monotonically_increasing_id().alias("serial")
    )
    return lines.select(line_id.alias("line_id"), "file_name", "raw_line")


def read_lines_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream headerless text files from a folder as `file_name` and `raw_line`."""
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        folder, recursiveFileLookup=True
    )
    return lines.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("raw_line")
    )


def replace_separators_with_tabs(line: Column) -> Column:
    """Replace each separator with a tab, matching left to right."""
    return regexp_replace(line, re.escape(SEPARATOR), "\t")


def parse_ratings(lines: DataFrame) -> ParsedLines:
    """Parse `raw_line` as user ID, movie ID, rating and timestamp, delimited by `::` or tabs.

    The status is the first match among `field_count`, `bad_number`, `off_scale` and `ok`. The
    parsed values are null for the first two.
    """
    fields = col("fields")
    parsers = dict.fromkeys(RATING_COLUMNS, plain_integer) | {"rating": plain_decimal}
    typed_df = with_columns_evaluated_once(
        lines.withColumn(
            "fields", split(replace_separators_with_tabs(col("raw_line")), "\t")
        ),
        {"n_fields": size(fields)}
        | {
            name: parsers[name](get(fields, index))
            for index, name in enumerate(parsers)
        },
    )
    has_valid_field_count = col("n_fields") == len(RATING_COLUMNS)
    is_numeric = has_valid_field_count
    for name in RATING_COLUMNS:
        is_numeric &= col(name).isNotNull()
    status = (
        when(~has_valid_field_count, "field_count")
        .when(~is_numeric, "bad_number")
        .when(~is_on_rating_scale(col("rating")), "off_scale")
        .otherwise(STATUS_OK)
    )
    value_columns = [when(is_numeric, col(name)).alias(name) for name in RATING_COLUMNS]
    return ParsedLines(
        typed_df.select(*lines.columns, status.alias("status"), *value_columns),
        RATING_COLUMNS,
    )


def movie_fields(line: Column) -> dict[str, Column]:
    """Split a catalog line on its first two separators into three string columns."""
    return dict(zip(MOVIE_COLUMNS, split_fixed(line, SEPARATOR, len(MOVIE_COLUMNS))))


def parse_movies(lines: DataFrame) -> ParsedLines:
    """Parse `raw_line` as movie ID, verbatim title and verbatim genres. The only rejection reason is `bad_movie_id`."""
    fields = movie_fields(col("raw_line"))
    typed_df = lines.withColumns(
        fields | {"movie_id": plain_integer(fields["movie_id"])}
    )
    status = when(col("movie_id").isNull(), "bad_movie_id").otherwise(STATUS_OK)
    return ParsedLines(typed_df.withColumn("status", status), MOVIE_COLUMNS)


def deduplicate_movies(
    movies: DataFrame, order_by: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Deduplicate the catalog on `movie_id`, keeping the last record according to `order_by`."""
    latest = max_by(struct("title", "genres"), struct(*order_by))
    return (
        movies.groupBy("movie_id")
        .agg(latest.alias("latest"))
        .select("movie_id", "latest.*")
    )
