"""Tables bucketed by their join keys, so that joins on those keys do not shuffle them.

Spark stores bucketing metadata in the catalog rather than in the files. Each folder is therefore
registered as an external table just long enough to write or open it. Dropping an external table
leaves its files intact, so any later session can open the folder again.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starcast.toolkit.files import Folder
from starcast.toolkit.sizing import estimate_file_count, fits_broadcast, tasks_for

# A single task sorts each bucket on write and on join, and compressed size is a poor estimate of the memory needed.
ROWS_PER_BUCKET = 500_000
# A bucket's task also processes its partition of the other join side, so buckets are smaller than regular files.
_BUCKETS_PER_FILE = 4
_MOST_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"


def write_bucketed(
    rows: DataFrame, path: str, keys: Sequence[str], n_buckets: int | None = None
) -> int:
    """Write a new folder with one sorted file per bucket. Return the bucket count, estimated from size by default."""
    spark = rows.sparkSession
    n_buckets = n_buckets or min(
        int(spark.conf.get(_MOST_BUCKETS_SETTING)), _estimate_bucket_count(rows)
    )
    writer = (
        rows.repartition(n_buckets, *keys)
        .write.bucketBy(n_buckets, *keys)
        .sortBy(*keys)
    )
    with _temp_catalog_table(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=Folder(spark, path).full_path)
    return n_buckets


def read_bucketed(
    spark: SparkSession, path: str, keys: Sequence[str], n_buckets: int, schema: str
) -> DataFrame:
    """Read a table written by `write_bucketed` with the same keys and bucket count."""
    quoted_keys = ", ".join(f"`{key.replace('`', '``')}`" for key in keys)
    location = Folder(spark, path).full_path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_catalog_table(spark) as table_name:
        bucket_spec = f"CLUSTERED BY ({quoted_keys}) SORTED BY ({quoted_keys}) INTO {n_buckets:d} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


def estimate_buckets_for_max_rows(
    spark: SparkSession, n_rows: int, *tables: DataFrame
) -> int:
    """Estimate a bucket count sufficient for any of `tables`, using the upper bound `n_rows` to avoid a count."""
    n_buckets = max(1, math.ceil(n_rows / ROWS_PER_BUCKET), *map(tasks_for, tables))
    return min(int(spark.conf.get(_MOST_BUCKETS_SETTING)), n_buckets)


def _estimate_bucket_count(rows: DataFrame) -> int:
    buckets_by_size = max(
        tasks_for(rows), _BUCKETS_PER_FILE * (estimate_file_count(rows) - 1)
    )
    return (
        buckets_by_size
        if fits_broadcast(rows)
        else max(buckets_by_size, math.ceil(rows.count() / ROWS_PER_BUCKET))
    )


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"starcast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
