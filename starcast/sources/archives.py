"""Extraction of text members from zip archives.

Spark has no zip reader, so Python workers decompress the members. They return blocks of complete
lines, which the JVM splits and parses. Archives in a folder are streamed from their paths, so they
can be of any size: a task buffers about a megabyte of text, or one line if that is longer.
"""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    input_file_name,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    split,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.toolkit.files import Folder, WorkerFileSystem
from starcast.toolkit.joins import lookup_join
from starcast.toolkit.scratch import materialize, release

RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"
MEMBERS = (RATINGS_MEMBER, MOVIES_MEMBER)
# Keep blocks small, because Spark reads materialized blocks in batches of thousands.
BLOCK_SIZE = 2 << 10
HELD_BYTES = 64 << 20
# Target uncompressed bytes per task. Opening an archive adds an estimated cost of OPENING_BYTES.
TASK_BYTES, OPENING_BYTES = 128 << 20, 64 << 10
_BLOCK_COLUMNS = "member_name string, first_line bigint, text string, damage string"
_ENTRY_COLUMNS = (
    "member_name string, size bigint, packed_size bigint, crc32 bigint, damage string"
)
_ROWS_PER_BATCH, _BYTES_PER_BATCH = 4_096, 1 << 20
# Exceptions raised by `zipfile` and its decompressors on truncated, corrupt, encrypted or unsupported input.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


@dataclass(frozen=True)
class ExtractedArchives:
    """Extracted text blocks, plus one row per unreadable archive with the error in `damage`."""

    blocks: DataFrame
    key: str

    def lines(self, member: str | None = None) -> DataFrame:
        """Explode blocks into `member_name`, 1-based `line_no` and `raw_line`, optionally filtered by member name."""
        blocks = self.blocks.filter(col("damage").isNull())
        if member is not None:
            blocks = blocks.filter(substring_index("member_name", "/", -1) == member)
        return blocks.select(
            "*", posexplode_outer(split("text", "\n")).alias("offset", "raw_line")
        ).select(
            self.key,
            "member_name",
            (col("first_line") + col("offset")).alias("line_no"),
            "raw_line",
        )

    def damaged(self) -> DataFrame:
        """Return the unreadable archives, which produce no lines, with the error in `reason`."""
        return self.blocks.filter(col("damage").isNotNull()).select(
            self.key, col("damage").alias("reason")
        )


class ArchiveFolder:
    """The `.zip` files (case-insensitive) under a folder, keyed by URI in the `archive` column.

    Workers read only the central directory and the requested members. If they cannot access the file
    system directly, Spark loads each file in full and fails the job on any file larger than 2 GB.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._files = spark.read.load(
            folder,
            "binaryFile",
            pathGlobFilter="*.[zZ][iI][pP]",
            recursiveFileLookup=True,
        )

    def fingerprint(self) -> int | None:
        """Return a hash that changes when an archive is added, removed or rewritten. Reads only file metadata."""
        return self._files.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def directory(self) -> DataFrame:
        """List each `member_name` per `archive` with its declared `size`, `packed_size` and `crc32`.

        For duplicate names, the last entry is kept. An unreadable central directory yields one row with `damage` set.
        """
        return self._opened(self._addresses(), _list_members, _ENTRY_COLUMNS)

    def unpack(
        self,
        members: Collection[str] = MEMBERS,
        store: Callable[..., DataFrame] = materialize,
    ) -> ExtractedArchives:
        """Extract the named members with the semantics of the module-level `unpack`, decompressing each once.

        The task count is derived from the uncompressed sizes in the central directories. The members
        of a large archive are distributed across tasks. `store` persists blocks as they are produced,
        and blocks from archives found to be corrupt are filtered out afterwards.
        """
        has_error = isnotnull("damage")
        is_requested = substring_index("member_name", "/", -1).isin(list(members))
        entries = materialize(self.directory().filter(has_error | is_requested))
        # Cap the cost: declared sizes are unverified, and a member cannot be split across tasks.
        cost_bytes = least("size", lit(TASK_BYTES)) + OPENING_BYTES
        size_aggs = (
            count("size"),
            F.sum(when(~has_error, cost_bytes)),
            F.max("size"),
            F.sum(col("size").cast("double")),
        )
        n_members, total_cost, max_member_bytes, total_bytes = (
            value or 0 for value in entries.agg(*size_aggs).first()
        )
        n_tasks = max(
            total_cost // TASK_BYTES + 1,
            min(n_members, self._spark.sparkContext.defaultParallelism),
        )
        group_key = when(col("size") > OPENING_BYTES, col("member_name"))
        member_groups = (
            entries.filter(~has_error)
            .groupBy("archive", group_key)
            .agg(collect_list("member_name").alias("names"))
        )
        partitioned_groups = member_groups.select("archive", "names").repartition(
            n_tasks
        )
        blocks = store(
            _rebalance_blocks(
                self._opened(partitioned_groups, _read_blocks_or_error, _BLOCK_COLUMNS),
                max_member_bytes,
                total_bytes,
            )
        )

        errors = entries.unionByName(blocks, allowMissingColumns=True).filter(has_error)
        corrupt_archives = materialize(
            errors.groupBy("archive").agg(F.min("damage").alias("damage"))
        )
        release(entries)
        valid_blocks = lookup_join(
            blocks, "archive", corrupt_archives.select("archive"), how="left_anti"
        )
        return ExtractedArchives(
            valid_blocks.unionByName(corrupt_archives, allowMissingColumns=True),
            "archive",
        )

    @cached_property
    def _storage(self) -> WorkerFileSystem | None:
        return WorkerFileSystem.reaching(self._folder)

    def _addresses(self) -> DataFrame:
        """Return archive URIs from the reader's existing file listing, because Spark emits no row for an empty file."""
        jvm = self._spark._jvm
        paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            self._files._jdf.inputFiles()
        )
        paths_jdf = self._spark._jsparkSession.createDataset(
            paths, jvm.org.apache.spark.sql.Encoders.STRING()
        ).toDF()
        return DataFrame(paths_jdf, self._spark).toDF("archive")

    def _opened(
        self, rows: DataFrame, read_func: Callable[..., Iterable[dict]], columns: str
    ) -> DataFrame:
        """Open each row's `archive` and flat-map `read_func` over the file and the row's remaining columns."""
        if not (filesystem := self._storage):
            contents = self._files.select(input_file_name().alias("archive"), "content")
            with_content = rows.join(contents, "archive", "left").select(
                "archive", "content", *rows.columns[1:]
            )
            return _flat_map_rows(
                with_content,
                lambda content, *args: read_func(io.BytesIO(content or b""), *args),
                columns,
            )

        def read_from_uri(uri: str, *args: object) -> Iterator[dict]:
            with filesystem.open(uri) as file:
                yield from read_func(file, *args)

        return _flat_map_rows(
            rows.select("archive", col("archive").alias("address"), *rows.columns[1:]),
            read_from_uri,
            columns,
        )


def unpack(
    archives: DataFrame, key: str, members: Collection[str] = MEMBERS
) -> ExtractedArchives:
    """Extract the named members, at any directory depth, from the zip file in each row's `content`.

    Extraction is all-or-nothing per archive: if a requested member fails its checksum, none is returned.
    Text is decoded as UTF-8 with invalid bytes replaced by U+FFFD, and lines end at LF, CRLF or CR.
    """
    wanted = frozenset(members)
    blocks = _flat_map_rows(
        archives.select(key, "content"),
        lambda content: _read_verified_blocks(content, wanted),
        _BLOCK_COLUMNS,
    )
    return ExtractedArchives(blocks.hint("rebalance"), key)


def _rebalance_blocks(
    blocks: DataFrame, max_member_bytes: int, total_bytes: float
) -> DataFrame:
    """Repartition the blocks across all cores when one large member would skew the parsing work.

    A task's materialized output can only be split about every TASK_BYTES. The shuffle is skipped
    when the input already gives each core that much, or when it fits in one batch.
    """
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    is_skewed = min(max_member_bytes, TASK_BYTES) > max(
        2 * total_bytes / n_cores, _BYTES_PER_BATCH
    )
    return (
        blocks.repartition(n_cores, "archive", "member_name", "first_line")
        if is_skewed
        else blocks
    )


def _list_members(file: BinaryIO) -> list[dict]:
    try:
        entries = {entry.filename: entry for entry in zipfile.ZipFile(file).infolist()}
        if any(
            max(entry.file_size, entry.compress_size) >> 63
            for entry in entries.values()
        ):
            raise zipfile.BadZipFile("A member has an impossible size")
    except _DAMAGE as error:
        return [_make_error_record(error)]
    return [
        {
            "member_name": name,
            "size": entry.file_size,
            "packed_size": entry.compress_size,
            "crc32": entry.CRC,
        }
        for name, entry in entries.items()
    ]


def _read_blocks_or_error(file: BinaryIO, names: Iterable[str]) -> Iterator[dict]:
    try:
        yield from _read_member_blocks(zipfile.ZipFile(file), names)
    except _DAMAGE as error:
        yield _make_error_record(error)


def _read_verified_blocks(
    content: bytes | None, wanted: frozenset[str]
) -> Iterable[dict]:
    """Buffer blocks until the checksums are verified. Above HELD_BYTES, decompress twice instead of buffering."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        entries = {
            entry.filename: entry
            for entry in archive.infolist()
            if entry.filename.rpartition("/")[2] in wanted
        }
        if sum(entry.file_size for entry in entries.values()) <= HELD_BYTES:
            return list(_read_member_blocks(archive, entries))
        for entry in entries.values():
            with archive.open(entry) as member:
                while member.read(BLOCK_SIZE):
                    pass
    except _DAMAGE as error:
        return [_make_error_record(error)]
    return _read_member_blocks(archive, entries)


def _read_member_blocks(
    archive: zipfile.ZipFile, names: Iterable[str]
) -> Iterator[dict]:
    for name in names:
        with io.TextIOWrapper(
            archive.open(name), encoding="utf-8", errors="replace"
        ) as member:
            first_line = 1
            while text := member.read(BLOCK_SIZE) + member.readline():
                yield {
                    "member_name": name,
                    "first_line": first_line,
                    "text": text.removesuffix("\n"),
                }
                first_line += text.count("\n")


def _make_error_record(error: Exception) -> dict:
    return {"damage": f"{type(error).__name__}: {error}"}


def _flat_map_rows(
    rows: DataFrame, func: Callable[..., Iterable[dict]], columns: str
) -> DataFrame:
    """Keep each row's first column as the key and flat-map `func` over the rest, in size-bounded Arrow batches."""
    key_field = rows.schema[0]
    schema = StructType([key_field, *StructType.fromDDL(columns)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_size = [], 0
        for row in (row for batch in batches for row in zip(*batch.columns)):
            key_value, *values = (value.as_py() for value in row)
            for record in func(*values):
                buffer.append({key_field.name: key_value, **record})
                buffered_size += len(record.get("text", ""))
                if buffered_size >= _BYTES_PER_BATCH or len(buffer) >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(map_batches, schema)
