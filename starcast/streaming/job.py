"""Base class for streaming jobs, with shared checkpoint, trigger and state store configuration."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starcast.toolkit.scratch import materialize, scratch_scope

# Arbitrarily late rows are accepted, so state is never evicted. Use RocksDB to keep it on disk, off the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()


class StreamingJob(ABC):
    """A streaming job whose micro-batches update tables stored in the same directory as its checkpoint.

    After a restart, Spark replays the unfinished batch with the same batch ID, and each table
    commits a batch ID only once. Together these provide exactly-once semantics.
    """

    # Input tables that define the schemas of the job's streams, in the order they are passed to `start`.
    follows: tuple[str, ...] = ("rating_feed",)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operations."""

    @abstractmethod
    def apply(self, rows: DataFrame, batch: int) -> None:
        """Write one micro-batch of prepared rows to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result from its output tables."""

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval `every`, e.g. '1 minute'. If omitted, process available data and stop.

        `partitions` sets the state partition count, fixed at the first start. It defaults to the shuffle partition count.
        """
        writer = self.prepare(*streams).writeStream.foreachBatch(self._handle)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        settings = {
            name: self.spark.conf.get(name, default)
            for name, default in _ROCKSDB_STATE_SETTINGS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        with _override_settings(self.spark, settings):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, *streams: DataFrame, partitions: int | None = None) -> None:
        """Process all available data and block until it is written."""
        self.start(*streams, partitions=partitions).awaitTermination()

    def _handle(self, rows: DataFrame, batch: int) -> None:
        # Materialize the whole batch exactly once, even on a replay that the tables skip, because
        # Spark commits streaming state only when the batch is fully consumed.
        with scratch_scope():
            self.apply(materialize(rows, self.spark), batch)


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config so that a streaming query copies it on startup."""
    with _start_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
