"""File utilities for any file system that Spark supports: HDFS, object stores or local disk."""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any, BinaryIO
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from py4j.java_gateway import JavaClass, JavaObject
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import SparkSession

# Map Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_READ_AHEAD_BYTES = 1 << 20


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def full_path(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._location).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._system.exists(self._location):
            return []
        # Join the paths into one string in the JVM to avoid a Py4J round trip per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._location)
        )
        joined_paths = (
            self._java("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._system.exists(self._entry(name))

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._system.create(self._entry(name), False).close()

    def write_json(self, name: str, value: Any) -> None:
        """Write a new JSON file, failing if it already exists."""
        stream = self._system.create(self._entry(name), False)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Read a JSON file written by `write_json`."""
        stream = self._system.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _entry(self, name: str) -> JavaObject:
        return self._location.suffix(f"/{name}")

    def _java(self, name: str) -> JavaClass:
        return JavaClass(name, self.spark._jvm._gateway_client)


class StorageError(Exception):
    """A storage read failed. Deliberately not an OSError, which decompressors raise for corrupt files."""


class WorkerFileSystem:
    """Arrow-based file system access for Python workers. Instances can be serialized with a task."""

    def __init__(self, uri: str):
        parts = urlsplit(uri)
        self._root = (
            f"{_ARROW_SCHEMES.get(parts.scheme, parts.scheme)}://{parts.netloc}/"
        )

    @classmethod
    def reaching(cls, folder: Folder) -> WorkerFileSystem | None:
        """Return the file system for `folder`, or None if Arrow lacks the connector or credentials to access it."""
        try:
            fs, path = cls(folder.uri)._locate(folder.uri)
            return (
                cls(folder.uri)
                if fs.get_file_info(path).type != FileType.NotFound
                else None
            )
        except (pa.ArrowException, OSError):
            return None

    @contextmanager
    def open(self, uri: str) -> Iterator[BinaryIO]:
        """Open a file for random-access reads. Data is fetched on demand through a 1 MiB buffer."""
        fs, path = self._locate(uri)
        with fs.open_input_file(path) as file:
            yield io.BufferedReader(_RangeReader(file), _READ_AHEAD_BYTES)

    def write(self, uri: str, content: bytes) -> None:
        """Write `content` as the entire contents of a file."""
        fs, path = self._locate(uri)
        with fs.open_output_stream(path, compression=None) as file:
            file.write(content)

    @cached_property
    def _connection(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self._root)

    def _locate(self, uri: str) -> tuple[FileSystem, str]:
        fs, root = self._connection
        return fs, root.rstrip("/") + unquote(urlsplit(uri).path)


class _RangeReader(io.RawIOBase):
    """A seekable reader that distinguishes invalid offsets, which a corrupt file can cause, from storage failures."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if (position := offset + (0, self._position, self._size)[whence]) < 0:
            raise OSError("The position lies before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self._size - self._position)
        try:
            data = (
                self._file.read_at(bytes_to_read, self._position)
                if bytes_to_read > 0
                else b""
            )
        except OSError as error:
            raise StorageError(error) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)
