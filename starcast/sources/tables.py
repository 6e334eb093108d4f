"""Output tables with atomic commits, so an interrupted job never exposes a partial write.

A table is a regular partitioned Parquet directory with one partition per write. Parquet has no
transactions, so a write is committed by creating a single marker file. Nothing is overwritten or
deleted: concurrent readers are unaffected, and superseded versions are left to the storage's
retention policy. Each table supports only one writer at a time.

    000002-full/_write=base/...          base data from the latest full replace
    000002-full/_COMMITTED               its commit marker
    000002-full/_write=batch-7@3f2a/...  an attempt to append batch 7
    _batches/batch-7/000002-full@3f2a    its commit marker

A table's own partition columns precede `_write`, as in `000002-full/week=9/_write=base`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starcast.toolkit.files import Folder
from starcast.toolkit.joins import upsert_rows

MAX_PENDING_UPSERTS = 100
_MARKER = "_COMMITTED"
_SCHEMA = "_schema.json"
_BATCHES = "_batches"
_WRITE, _BASE, _STEP = "_write", "base", "_step"


@dataclass(frozen=True, order=True)
class TableVersion:
    """A single full version of an output."""

    number: int
    label: str
    path: str


class VersionStore:
    """Manages the version subdirectories `000001-<label>`, `000002-<label>`, ... of a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def exist(self, label: str | None = None) -> bool:
        """Return whether a committed version exists, optionally restricted to the given label."""
        return any(label in (None, version.label) for version in self._newest_first())

    def newest(self) -> TableVersion:
        """Return the latest committed version."""
        for version in self._newest_first():
            return version
        raise FileNotFoundError(f"Nothing has been written to {self.folder.path}")

    @contextmanager
    def add(self, label: str = "full") -> Iterator[Folder]:
        """Yield a new, empty version directory and commit it if the block exits without an error."""
        next_number = (
            max((version.number for version in self._attempts()), default=0) + 1
        )
        version_dir = self.folder / f"{next_number:06d}-{label}"
        version_dir.create()
        yield version_dir
        version_dir.touch(_MARKER)

    def _attempts(self) -> Iterator[TableVersion]:
        for name in self.folder.names():
            number, _, label = name.partition("-")
            if number.isdecimal():
                yield TableVersion(int(number), label, f"{self.folder.path}/{name}")

    def _newest_first(self) -> Iterator[TableVersion]:
        attempts = sorted(self._attempts(), reverse=True)
        return (
            version
            for version in attempts
            if Folder(self.folder.spark, version.path).has(_MARKER)
        )


class Table:
    """A fixed-schema Parquet table made up of its latest full version and the batches appended since.

    `partition_by` enables partition pruning on those columns. The cost of an append is independent
    of earlier appends, and the cost of `read_partitions` is independent of appends to other
    partitions. A full read lists every batch until `compact` is run.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self._versions = VersionStore(spark, path)
        self._partition_by = list(partition_by)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.exist()

    def has_batch(self, batch: str | int) -> bool:
        """Return whether a batch with this ID has been committed."""
        return bool(self._markers(_encode_batch_label(batch)).names())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with `rows`, which may derive from the table, and read them back."""
        with self._new_version(rows) as version:
            self._store(rows, version, _BASE)
        return self.read()

    def append(self, rows: DataFrame, batch: str | int) -> None:
        """Append rows idempotently, skipping the write if this batch ID is already committed."""
        if self.has_batch(batch):
            return
        if not self.exists():
            with self._new_version(rows) as initial_version:
                (initial_version / f"{_WRITE}={_BASE}").create()
        # Give each attempt its own directory so a retry never picks up partial output from a failed one.
        version = self._current()
        label = _encode_batch_label(batch)
        attempt_id = uuid.uuid4().hex
        self._store(rows, version, f"{label}@{attempt_id}")
        self._markers(label).touch(f"{version.name}@{attempt_id}")

    def read(self) -> DataFrame:
        """Read the table's current committed rows."""
        version = self._current()
        return self._rows(version, self._committed(version, _list_write_dirs(version)))

    def read_partitions(self, partition_values: Iterable[int]) -> DataFrame:
        """Read the given integer values of the first partition column, without listing other partitions."""
        version = self._current()
        partitions = (
            version / f"{self._partition_by[0]}={value:d}"
            for value in sorted(set(partition_values))
        )
        return self._rows(
            version,
            self._committed(
                version,
                (
                    path
                    for partition in partitions
                    for path in _list_write_dirs(partition)
                ),
            ),
        )

    def read_batch(self, batch: str | int) -> DataFrame:
        """Read the rows appended by a single batch."""
        [marker] = self._markers(label := _encode_batch_label(batch)).names()
        version_name, attempt_id = marker.split("@")
        version = self._versions.folder / version_name
        write_dir = f"{_WRITE}={label}@{attempt_id}"
        paths = (
            [f"{version.path}/{write_dir}"]
            if version.has(write_dir)
            else _list_write_dirs(version)
        )
        return self._rows(version, [path for path in paths if path.endswith(write_dir)])

    def read_or_build(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, building it first if no earlier run has committed it."""
        return self.read() if self.exists() else self.replace(build_fn())

    def compact(self) -> None:
        """Rewrite the table as a single version with evenly sized files. Committed batch IDs are retained."""
        self.replace(self.read().hint("rebalance", *self._partition_by))

    def _current(self) -> Folder:
        return Folder(self.spark, self._versions.newest().path)

    def _markers(self, label: str) -> Folder:
        return self._versions.folder / f"{_BATCHES}/{label}"

    @contextmanager
    def _new_version(self, rows: DataFrame) -> Iterator[Folder]:
        with self._versions.add() as version:
            version.write_json(_SCHEMA, rows.schema.jsonValue())
            yield version

    def _committed(self, version: Folder, paths: Iterable[str]) -> list[str]:
        """Filter a version's write directories to those that are committed."""

        @cache
        def is_committed(write_id: str) -> bool:
            label, _, attempt_id = write_id.partition("@")
            return write_id == _BASE or self._versions.folder.has(
                f"{_BATCHES}/{label}/{version.name}@{attempt_id}"
            )

        return [path for path in paths if is_committed(path.rpartition("=")[2])]

    def _store(self, rows: DataFrame, version: Folder, write_id: str) -> None:
        if self._partition_by:
            self._write(
                rows.withColumn(_WRITE, lit(write_id)),
                version.path,
                [*self._partition_by, _WRITE],
            )
        else:
            self._write(rows, f"{version.path}/{_WRITE}={write_id}", None)

    def _rows(self, version: Folder, paths: Sequence[str]) -> DataFrame:
        """Read write partitions by explicit path rather than by filter, so the optimizer sees their true size."""
        schema = StructType.fromJson(version.read_json(_SCHEMA)).toNullable()
        return self._read(
            version.path, paths, StructType([*schema]).add(_WRITE, "string")
        ).to(schema)

    def _write(
        self, rows: DataFrame, path: str, partition_by: list[str] | None
    ) -> None:
        rows.write.parquet(path, mode="append", partitionBy=partition_by)

    def _read(
        self, base_path: str, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        return (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per non-null key, where each batch appends only changed rows.

    The table is compacted whenever MAX_PENDING_UPSERTS batches have accumulated.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self.key = list(key)

    def upsert(self, rows: DataFrame, batch: str | int) -> None:
        """Upsert rows, which must be unique by key, unless this batch ID is already committed."""
        sequence_number = (
            len(self._base_and_batches(self._current())[1]) + 1 if self.exists() else 1
        )
        self.append(rows.withColumn(_STEP, lit(sequence_number)), batch)
        if sequence_number >= MAX_PENDING_UPSERTS:
            self.compact()

    def replace(self, rows: DataFrame) -> DataFrame:
        return super().replace(rows.withColumn(_STEP, lit(0)))

    def read_batch(self, batch: str | int) -> DataFrame:
        return super().read_batch(batch).drop(_STEP)

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """Read the latest row per key, optionally filtered by a semi join on the key columns in `wanted`."""
        version = self._current()
        dfs = [self._rows(version, paths) for paths in self._base_and_batches(version)]
        if wanted is not None:
            dfs = [
                df.join(wanted, wanted.columns, "left_semi").select(df.columns)
                for df in dfs
            ]
        return upsert_rows(*dfs, self.key, _STEP).drop(_STEP)

    def _base_and_batches(self, version: Folder) -> tuple[list[str], list[str]]:
        base_path = f"{version.path}/{_WRITE}={_BASE}"
        return [base_path], [
            path
            for path in self._committed(version, _list_write_dirs(version))
            if path != base_path
        ]


def _list_write_dirs(folder: Folder) -> Iterator[str]:
    """Recursively list all write directories, committed or not, under a version or one of its partitions."""
    for name in folder.names():
        if name.startswith(f"{_WRITE}="):
            yield f"{folder.path}/{name}"
        elif "=" in name:
            yield from _list_write_dirs(folder / name)


def _encode_batch_label(batch: str | int) -> str:
    """Encode a batch ID as a path-safe label. Distinct IDs never collide."""
    return "batch-" + quote(str(batch), safe="").replace("%", "+")
