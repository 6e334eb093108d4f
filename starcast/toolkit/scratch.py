"""Intermediate tables stored in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, protects it from executor loss, and gives the optimizer
its actual size. Each Spark application uses a new subdirectory of `spark.checkpoint.dir`, which is
deleted on exit.
"""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from starcast.toolkit.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class _ScratchFolder(Folder):
    """A randomly named directory owned by this run. It is the only folder type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._location, True)


_lock = threading.Lock()
_scratch_roots: dict[tuple[str, str], _ScratchFolder] = {}
_materialized_folders: WeakKeyDictionary[DataFrame, _ScratchFolder] = (
    WeakKeyDictionary()
)
_scope_folders: ContextVar[list[_ScratchFolder]] = ContextVar("scratch_scope")
_local_folders: dict[str, tempfile.TemporaryDirectory] = {}


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return the path of a new scratch directory that all executors can access."""
    return _ScratchFolder(spark, _root(spark).path, prefix).path


def materialize(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    The result is read with the DataFrame's own session unless `reader` is given.
    """
    spark = reader or frame.sparkSession
    folder = _ScratchFolder(spark, _root(spark).path, "table")
    _scope_folders.get([]).append(folder)
    frame.write.parquet(folder.path)
    materialized_df = spark.read.schema(frame.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing results of `materialize` that will not be read again."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete everything materialized inside a `with` block or decorated function when it exits."""
    folders: list[_ScratchFolder] = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            folder.remove()


def leaves_only_result(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @wraps(query)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        outer_folders = _scope_folders.get([])
        with scratch_scope():
            result = materialize(query(*args, **kwargs))
            outer_folders.append(_scope_folders.get().pop())
        return result

    return wrapper


@atexit.register
def release_all() -> None:
    """Delete all scratch data for this run. DataFrames that depend on it can no longer be read."""
    while _scratch_roots:
        with suppress(Py4JError, ConnectionError):
            _scratch_roots.popitem()[1].remove()


def _root(spark: SparkSession) -> _ScratchFolder:
    with _lock:
        shared_dir = _get_shared_folder(spark)
        key = (spark.sparkContext.applicationId, shared_dir)
        if key not in _scratch_roots:
            _scratch_roots[key] = _ScratchFolder(spark, shared_dir, "starcast")
        return _scratch_roots[key]


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    if sc.applicationId not in _local_folders:
        _local_folders[sc.applicationId] = tempfile.TemporaryDirectory(
            ignore_cleanup_errors=True
        )
    return f"file://{_local_folders[sc.applicationId].name}"
