"""Streaming inference and monitoring jobs. The fitted model stays frozen while they run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, unix_micros

from starcast.functions.dates import HOUR, MICROS_PER_SECOND, is_valid_epoch, utc_date
from starcast.functions.metrics import TARGET_RMSE
from starcast.models.additive import AdditiveModel
from starcast.sources.inputs import feed_ratings, drop_redeliveries
from starcast.sources.tables import KeyedTable, Table
from starcast.streaming.job import StreamingJob


class RequestForecaster(StreamingJob):
    """Appends one forecast per request to `forecasts`, deduplicating retries however late they arrive."""

    follows = ("score_requests",)

    def __init__(
        self, spark: SparkSession, folder: str, model_folder: str, movies: DataFrame
    ):
        super().__init__(spark, folder)
        self.forecasts = Table(spark, f"{folder}/forecasts")
        self._model = AdditiveModel.load(spark, model_folder)
        self._movies = movies

    def prepare(self, requests: DataFrame) -> DataFrame:
        return drop_redeliveries(requests, "request_id")

    def apply(self, rows: DataFrame, batch: int) -> None:
        self.forecasts.append(
            self._model.forecast(rows, self._movies).select(
                *rows.columns, "fcast_rating"
            ),
            batch,
        )

    def read(self) -> DataFrame:
        """Return the requests scored so far, with their forecasts."""
        return self.forecasts.read()


class ErrorMonitor(StreamingJob):
    """Tracks model error per UTC rating date in `days`. A late-arriving rating updates the day it was made."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_folder: str,
        movies: DataFrame,
        target: float = TARGET_RMSE,
        late_threshold_seconds: int = HOUR,
    ):
        super().__init__(spark, folder)
        self.days = KeyedTable(spark, f"{folder}/days", ["rating_day"])
        self._model = AdditiveModel.load(spark, model_folder)
        self._movies = movies
        self._target = target
        self._late_after = late_threshold_seconds

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed_ratings(feed.filter(is_valid_epoch())).withColumn(
            "rating_day", utc_date()
        )

    def apply(self, rows: DataFrame, batch: int) -> None:
        residual = col("resid")
        is_late = (
            unix_micros("logged_at")
            > (col("rated_at") + self._late_after) * MICROS_PER_SECOND
        )
        stat_exprs = {
            "n": lit(1),
            "n_late": is_late.cast("int"),
            "total": residual,
            "squares": residual * residual,
        }
        stats_df = (
            self._model.score(rows, self._movies)
            .withColumns(stat_exprs)
            .select("rating_day", *stat_exprs)
        )
        if self.days.exists():
            stats_df = stats_df.unionByName(
                self.days.read(rows.select("rating_day").distinct())
            )
        self.days.upsert(
            stats_df.groupBy("rating_day").agg(
                *(F.sum(name).alias(name) for name in stat_exprs)
            ),
            batch,
        )

    def read(self) -> DataFrame:
        """Return each day's rating count, late rating count, bias and RMSE, and whether the RMSE meets the target."""
        rmse = sqrt(col("squares") / col("n"))
        return self.days.read().select(
            "rating_day",
            "n",
            "n_late",
            (col("total") / col("n")).alias("bias"),
            rmse.alias("rmse"),
            (rmse < self._target).alias("meets_target"),
        )
