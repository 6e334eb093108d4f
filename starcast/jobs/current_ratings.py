"""The latest rating per user and movie, maintained incrementally from the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from starcast.functions.ratings import (
    RATING_COLUMNS,
    has_keys_and_timestamp,
    is_on_rating_scale,
)
from starcast.sources.tables import KeyedTable, Table
from starcast.toolkit.scratch import materialize, release

_KEY_COLUMNS = ["user_id", "movie_id"]
# The record that sorts highest by these columns takes precedence. Stored rows have a null event id,
# so feed events win timestamp ties. Deletes have a null rating.
_PRECEDENCE_COLUMNS = ("rated_at", "event_id", "rating")


class CurrentRatings:
    """Table with one row per user and movie, independent of how the feed is batched or ordered.

    A delete that takes precedence is kept as a tombstone (a row with a null rating), so that a
    late-arriving older rating cannot restore the deleted key.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/current_ratings", _KEY_COLUMNS)
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def start_from(self, ratings: DataFrame) -> None:
        """Initialize the table with the latest of these valid ratings per key. No-op if it already exists."""
        if not self.table.exists():
            initial_df = _get_latest_events(
                ratings.withColumn("event_id", lit(None).cast("long"))
            )
            self.table.replace(
                initial_df.withColumn("replaced_rating", lit(None).cast("double"))
            )

    def merge(self, feed: DataFrame, batch_id: str | int) -> DataFrame:
        """Merge a feed batch and return the changed rows, with `rating` and `replaced_rating`.

        Only changed rows are written. Idempotent: replaying a batch returns its original result.
        """
        if not self.table.has_batch(batch_id):
            validated_df = feed.withColumn("reason", _rejection_reason())
            self.quarantine.append(
                validated_df.filter(col("reason").isNotNull()), batch_id
            )
            valid_df = validated_df.filter(col("reason").isNull())
            incoming_df = materialize(
                _get_latest_events(
                    valid_df.withColumn(
                        "rating", when(col("op") == "rate", col("rating"))
                    )
                )
            )
            existing_df = self.table.read(incoming_df.select(_KEY_COLUMNS)).select(
                *_KEY_COLUMNS, struct(*_PRECEDENCE_COLUMNS).alias("held")
            )
            updates_df = incoming_df.join(existing_df, _KEY_COLUMNS, "left").filter(
                col("held").isNull() | (struct(*_PRECEDENCE_COLUMNS) > col("held"))
            )
            self.table.upsert(
                updates_df.select(
                    *incoming_df.columns, col("held.rating").alias("replaced_rating")
                ),
                batch_id,
            )
            release(incoming_df)
        return self.table.read_batch(batch_id)

    def read(self) -> DataFrame:
        """Return the current ratings, excluding tombstones, with an `origin` of `stored` or `feed`."""
        origin = when(col("event_id").isNull(), "stored").otherwise("feed")
        return (
            self.table.read()
            .filter(col("rating").isNotNull())
            .select(*RATING_COLUMNS, origin.alias("origin"))
        )


def _rejection_reason() -> Column:
    op = col("op")
    return (
        when(op.isNull() | ~op.isin("rate", "delete"), "unknown_op")
        .when(~has_keys_and_timestamp(), "missing_field")
        .when((op == "rate") & ~is_on_rating_scale(col("rating")), "off_scale")
    )


def _get_latest_events(events_df: DataFrame) -> DataFrame:
    return (
        events_df.groupBy(_KEY_COLUMNS)
        .agg(F.max(struct(*_PRECEDENCE_COLUMNS)).alias("winner"))
        .select(*_KEY_COLUMNS, "winner.*")
    )
