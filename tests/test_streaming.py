"""Tests that streaming jobs produce exact results after a mid-batch failure, a restart and late-arriving files."""

import pytest
from pyspark.errors import StreamingQueryException

from starcast.models.additive import fit_standard_model
from starcast.plans import streams, streams_sql
from starcast.sources.delimited import read_lines_stream
from starcast.sources.inputs import Inputs, read_stream, deduplicate_within_batches
from starcast.streaming import intake
from starcast.streaming.intake import HoldoutRouter, LineLoader, OutcomeMatcher
from starcast.streaming.learning import (
    DailyLearningCurve,
    MovieEffectUpdater,
    UserEffectUpdater,
)
from starcast.streaming.scoring import ErrorMonitor, RequestForecaster
from starcast.toolkit import joins
from tests.datasets import LARGEST, NEW_YEAR_EPOCH_SECONDS, make_timestamp, write_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_input_df,
    get_physical_plan,
    collect_rows,
    fail_before_commit,
)

# (job class, constructor dependencies, last table written in each batch, SQL for the expected result)
JOBS = [
    (LineLoader, [], "quarantine", streams_sql.STREAM_INGEST_RATING_LINES),
    (HoldoutRouter, ["stored"], "train", streams_sql.STREAM_HOLDOUT_ROUTING),
    (OutcomeMatcher, [], "outcomes", streams_sql.STREAM_REQUEST_OUTCOMES),
    (
        RequestForecaster,
        ["model", "movies"],
        "forecasts",
        streams_sql.STREAM_FORECAST_REQUESTS,
    ),
    (ErrorMonitor, ["model", "movies"], "days", streams_sql.STREAM_DAILY_RMSE),
    (MovieEffectUpdater, ["stored"], "movies", streams_sql.STREAM_MOVIE_EFFECTS),
    (
        UserEffectUpdater,
        ["stored", "movies"],
        "coefficients",
        streams_sql.STREAM_USER_EFFECTS,
    ),
    (DailyLearningCurve, ["stored"], "movie_days", streams_sql.STREAM_TEST_THEN_LEARN),
]


@pytest.fixture(scope="module")
def parts(spark, awkward_dir, tmp_path_factory):
    inputs = Inputs(spark, awkward_dir)
    model_dir = str(tmp_path_factory.mktemp("model"))
    fit_standard_model(inputs.valid_ratings(), inputs.movies()).save(model_dir)
    return {
        "stored": inputs.valid_ratings(),
        "movies": inputs.movies(),
        "model": model_dir,
    }


@pytest.mark.parametrize(
    ("kind", "needs", "table", "expected"), JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_restart_after_failure_processes_rows_exactly_once(
    spark, awkward_dir, parts, tmp_path, kind, needs, table, expected
):
    rows_by_source = {
        name: collect_rows(Inputs(spark, awkward_dir).table(name))[::-1]
        for name in kind.follows
    }

    def write_input_chunk(chunk_index):
        for name, rows in rows_by_source.items():
            make_input_df(spark, name, rows[chunk_index::3]).coalesce(1).write.mode(
                "append"
            ).parquet(f"{tmp_path}/{name}")

    def run_job():
        job = kind(spark, f"{tmp_path}/output", *(parts[name] for name in needs))
        job.catch_up(
            *(
                read_stream(spark, f"{tmp_path}/{name}", name, files_per_batch=1)
                for name in rows_by_source
            )
        )
        return job.read()

    write_input_chunk(0)
    write_input_chunk(1)
    with fail_before_commit(table, "batch-1"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_job()
    write_input_chunk(2)
    assert_matches_sql(run_job(), awkward_dir, expected)


def test_batch_written_but_not_checkpointed_is_counted_once(
    spark, awkward_dir, parts, tmp_path
):
    class FailAfterWriteMonitor(ErrorMonitor):
        def apply(self, rows, batch):
            super().apply(rows, batch)
            raise RuntimeError("stopped after writing")

    Inputs(spark, awkward_dir).table("rating_feed").repartition(2).write.parquet(
        f"{tmp_path}/feed"
    )
    feed = read_stream(spark, f"{tmp_path}/feed", "rating_feed", files_per_batch=1)
    job_args = spark, f"{tmp_path}/output", parts["model"], parts["movies"]
    with pytest.raises(StreamingQueryException, match="stopped after writing"):
        FailAfterWriteMonitor(*job_args).catch_up(feed)
    job = ErrorMonitor(*job_args)
    job.catch_up(feed)
    assert_matches_sql(job.read(), awkward_dir, streams_sql.STREAM_DAILY_RMSE)


@pytest.mark.parametrize("listed_periods", [intake.MAX_LISTED_PERIODS, 1])
def test_outcomes_are_complete_for_hot_user_movie_key(
    spark, tmp_path, monkeypatch, listed_periods
):
    monkeypatch.setattr(joins, "ROWS_PER_STRIP", 5)
    monkeypatch.setattr(intake, "MAX_LISTED_PERIODS", listed_periods)
    event_times = list(
        enumerate(
            range(NEW_YEAR_EPOCH_SECONDS, NEW_YEAR_EPOCH_SECONDS + 21 * 86_400, 10_800)
        )
    )
    requests = [(i, 1, 2, event_time) for i, event_time in event_times]
    feed = [
        (i, "rate", 1, 2, 4.0, event_time, make_timestamp(0))
        for i, event_time in event_times
    ]
    input_dir = write_tables(tmp_path, score_requests=requests, rating_feed=feed)
    assert_matches_sql(
        streams.stream_request_outcomes(spark, input_dir),
        input_dir,
        streams_sql.STREAM_REQUEST_OUTCOMES,
    )


def test_deduplicate_within_batches_removes_duplicates_without_shuffle(spark):
    distinct_rows = [(LARGEST, None, 2, 5), (LARGEST - 1, 1, None, 5), (None, 1, 2, 5)]
    deduplicated_df = deduplicate_within_batches(
        make_input_df(spark, "score_requests", distinct_rows * 1_000).coalesce(1),
        "request_id",
    )
    assert "Exchange" not in get_physical_plan(deduplicated_df)
    assert_same_rows(deduplicated_df, distinct_rows)


def test_text_files_are_ingested_as_they_arrive(spark, tmp_path):
    landing_dir = tmp_path / "drop"
    job = LineLoader(spark, f"{tmp_path}/output")
    landing_dir.mkdir()
    (landing_dir / "first.dat").write_text("1::2::3::4\nnot a rating\n")
    (tmp_path / "second.dat").write_text("1::2::3::4\r\n1::2::0.5::9")
    query = job.start(
        read_lines_stream(spark, str(landing_dir)), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        (landing_dir / "second.dat").hardlink_to(tmp_path / "second.dat")
        query.processAllAvailable()
    finally:
        query.stop()
    assert [row[1:] for row in sorted(job.read().collect())] == [
        (1, 1, 3.0, 4),
        (2, 0, 3.5, 9),
    ]
