"""Replay stored input data in its original delivery format, for backfills and dry runs.

Every row is replayed exactly once, unmodified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    regexp_extract,
    split,
    timestamp_micros,
    unhex,
    unix_micros,
)

from starcast.sources.delimited import read_lines
from starcast.sources.inputs import Inputs, read_stream
from starcast.toolkit.files import Folder, WorkerFileSystem
from starcast.toolkit.scratch import scratch_folder
from starcast.toolkit.sizing import estimate_file_count

REPLAY_BATCHES = 3
LINE_ENDING = "\n"


def replay_as_text_files(lines: DataFrame) -> DataFrame:
    """Round-trip stored lines through headerless text files, preserving `line_id` and `file_name`.

    Each line is prefixed with its source metadata. This also keeps a byte-order mark from starting a file,
    where the reader would strip it. Lines containing the line separator cannot be written and bypass the files.
    """
    spark = lines.sparkSession
    has_newline = col("raw_line").contains(LINE_ENDING)
    folder = scratch_folder(spark, "lines")
    prefixed_line = concat_ws(" ", "line_id", F.hex("file_name"), "raw_line")
    lines.filter(~has_newline).select(prefixed_line).write.text(
        folder, lineSep=LINE_ENDING
    )
    line_id, file_name, line = (split("raw_line", " ", 3)[i] for i in range(3))
    replayed_df = read_lines(spark, folder, LINE_ENDING).select(
        line_id.cast("long"), unhex(file_name).cast("string"), line
    )
    return (
        lines.filter(has_newline)
        .select("line_id", "file_name", "raw_line")
        .union(replayed_df)
    )


def write_zip_files(archives: DataFrame) -> str:
    """Write stored archives as ZIP files whose names sort by archive ID, and return the output directory."""
    spark = archives.sparkSession
    folder = Folder(spark, scratch_folder(spark, "archives"))
    folder.create()
    # Spark has no writer for raw binary files.
    folder_uri = folder.uri
    fs = WorkerFileSystem(folder.uri)

    def write_partition(rows: Iterable[Row]) -> None:
        for archive_id, content in rows:
            fs.write(
                f"{folder_uri}/{archive_id + (1 << 63):016x}_{archive_id}.zip",
                content or b"",
            )

    archives.select("archive_id", "content").foreachPartition(write_partition)
    return folder.path


def archive_id(path_col: str) -> Column:
    """Extract the archive ID from the path of a file written by `write_zip_files`."""
    return regexp_extract(path_col, r"_(-?[0-9]+)\.zip\z", 1).cast("long")


def replay_as_stream(
    inputs: Inputs, table_name: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stage a stored table as Parquet files and stream it back in micro-batches, in arbitrary order."""
    df = inputs.table(table_name)
    folder = scratch_folder(inputs.spark, table_name)
    files_per_batch = estimate_file_count(df)
    df.repartition(num_batches * files_per_batch).write.parquet(folder)
    return read_stream(inputs.spark, folder, table_name, files_per_batch)


def split_by_log_time(
    feed: DataFrame, num_batches: int = REPLAY_BATCHES
) -> Iterator[tuple[str, DataFrame]]:
    """Split a stored feed into named batches that cover equal intervals of `logged_at`."""
    logged_micros = unix_micros("logged_at")
    min_micros, max_micros = feed.agg(
        F.min(logged_micros), F.max(logged_micros)
    ).first()
    if min_micros is None:
        return
    interval = (max_micros - min_micros) // num_batches + 1
    for start in range(min_micros, max_micros + 1, interval):
        bounds = (
            timestamp_micros(lit(micros))
            for micros in (start, min(start + interval - 1, max_micros))
        )
        yield f"from_{start}", feed.filter(col("logged_at").between(*bounds))
