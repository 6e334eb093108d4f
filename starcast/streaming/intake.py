"""Streaming ingestion jobs that route incoming rows to tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit

from starcast.functions.dates import WEEK, period_number
from starcast.functions.metrics import null_to_zero
from starcast.functions.ratings import RATING_COLUMNS, digest_bucket, rating_digest
from starcast.operators.outcomes import join_new_outcomes
from starcast.operators.splits import HOLDOUT_SEED, Split
from starcast.sources.delimited import ParsedLines, parse_ratings
from starcast.sources.inputs import feed_ratings, drop_redeliveries
from starcast.sources.tables import Table
from starcast.streaming.job import StreamingJob
from starcast.toolkit.joins import lookup_join
from starcast.toolkit.scratch import materialize

_PAIR = ["user_id", "movie_id"]
MAX_LISTED_PERIODS = 1_000


class LineLoader(StreamingJob):
    """Parses a stream of rating lines, writing valid rows to `ratings` and rejected rows to `quarantine`."""

    follows = ("rating_lines",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ratings = Table(spark, f"{folder}/ratings")
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def prepare(self, lines: DataFrame) -> DataFrame:
        return parse_ratings(lines).compact_rows

    def apply(self, rows: DataFrame, batch: int) -> None:
        parsed = ParsedLines(rows, RATING_COLUMNS)
        self.ratings.append(parsed.accepted, batch)
        self.quarantine.append(parsed.rejected, batch)

    def read(self) -> DataFrame:
        """Return load and rejection statistics per `file_name`, aggregated from both tables."""
        combined_df = self.ratings.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return combined_df.groupBy("file_name").agg(
            count("rating").alias("n_loaded"),
            count("reason").alias("n_rejected"),
            null_to_zero(F.sum("rating")).alias("rating_sum"),
            F.max("rated_at").alias("last_rated_at"),
        )


class HoldoutRouter(StreamingJob):
    """Routes about one in `one_in` feed ratings to `validation` and the rest to `train`.

    A rating is held out only if both its user and its movie appear in the stored ratings. Those keys
    are persisted on the first run, so the split never depends on arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stored: DataFrame,
        one_in: int = 10,
        seed: int = HOLDOUT_SEED,
    ):
        super().__init__(spark, folder)
        self.train = Table(spark, f"{folder}/train")
        self.validation = Table(spark, f"{folder}/validation")
        self._drawn = digest_bucket(rating_digest(seed), one_in) == 0
        self._known = {
            key: Table(spark, f"{folder}/known/{key}").read_or_build(
                stored.select(key).distinct
            )
            for key in ("movie_id", "user_id")
        }

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed_ratings(feed).select("event_id", *RATING_COLUMNS)

    def apply(self, rows: DataFrame, batch: int) -> None:
        holdout_df = rows.filter(self._drawn)
        for key, known_keys_df in self._known.items():
            holdout_df = lookup_join(holdout_df, key, known_keys_df, how="left_semi")
        self.validation.append(holdout_df.select(rows.columns), batch)
        self.train.append(
            rows.join(self.validation.read_batch(batch), "event_id", "left_anti"), batch
        )

    def read(self) -> DataFrame:
        """Return all ratings routed so far, labeled with their `dataset`."""
        routed_df = Split.of(self.train.read(), self.validation.read()).rows
        return routed_df.select("event_id", *RATING_COLUMNS, "dataset")


class OutcomeMatcher(StreamingJob):
    """Joins requests to their matching ratings, in either arrival order, and appends the pairs to `outcomes`.

    A stream-stream join would keep every row in state and process each user-movie key in a single task.
    Instead, rows are stored in `arrivals` and each batch is joined with its candidate matches there. Only
    the batch's own and adjacent period partitions are listed, so cost does not grow with stream history.
    """

    follows = ("score_requests", "rating_feed")

    def __init__(self, spark: SparkSession, folder: str, horizon: int = WEEK):
        super().__init__(spark, folder)
        self.outcomes = Table(spark, f"{folder}/outcomes")
        self.arrivals = Table(spark, f"{folder}/arrivals", partition_by=["period"])
        self._horizon = horizon

    def prepare(self, requests: DataFrame, feed: DataFrame) -> DataFrame:
        requests_df = drop_redeliveries(requests.dropna(subset=_PAIR), "request_id")
        ratings_df = feed_ratings(feed.drop("logged_at"))
        period = period_number(coalesce("requested_at", "rated_at"), self._horizon)
        return requests_df.unionByName(ratings_df, allowMissingColumns=True).withColumn(
            "period", period
        )

    def apply(self, rows: DataFrame, batch: int) -> None:
        self.arrivals.append(rows.withColumn("batch", lit(batch).cast("long")), batch)
        candidates_df = materialize(
            lookup_join(
                self._close_in_time(rows),
                _PAIR,
                rows.select(_PAIR).distinct(),
                how="left_semi",
            )
        )
        requests_df, ratings_df = (
            candidates_df.dropna(subset=id_col) for id_col in ("request_id", "event_id")
        )
        self.outcomes.append(
            join_new_outcomes(
                requests_df, ratings_df, col("batch") == batch, self._horizon
            ),
            batch,
        )

    def read(self) -> DataFrame:
        """Return the request-rating pairs matched so far."""
        return self.outcomes.read()

    def _close_in_time(self, rows: DataFrame) -> DataFrame:
        """Read arrivals in or adjacent to the periods of `rows`, or all arrivals if there are too many periods to list."""
        period = col("period")
        nearby_periods = (
            rows.select(explode(array(period - 1, period, period + 1)))
            .distinct()
            .take(MAX_LISTED_PERIODS + 1)
        )
        if len(nearby_periods) > MAX_LISTED_PERIODS:
            return self.arrivals.read()
        return self.arrivals.read_partitions(value for (value,) in nearby_periods)
