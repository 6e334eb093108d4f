"""Tests for batch job outputs, failure recovery and idempotency."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, substring_index

from starcast.jobs import loading, report, training
from starcast.jobs.current_ratings import CurrentRatings
from starcast.jobs.publishing import retrain_and_publish
from starcast.jobs.refreshing import RefreshableModel, diff_coefficients
from starcast.jobs.segmenting import save_clusters
from starcast.jobs.splitting import Holdout, load_holdout, save_holdout
from starcast.jobs.workspace import read_split
from starcast.models.additive import AdditiveModel, Lambdas
from starcast.models.clusters import RATING_DIMENSION, fit_movie_clusters
from starcast.plans import accuracy_sql, fitting_sql, ingestion_sql
from starcast.sources.inputs import Inputs
from starcast.sources.tables import Table
from tests.datasets import make_timestamp, write_tables, make_zip
from tests.helpers import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    make_input_df,
    collect_rows,
    run_sql,
    fail_before_commit,
)


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


def reasons(table):
    return dict(table.read().groupBy("reason").count().collect())


def list_committed_versions(directory):
    return sorted(directory.rglob("_COMMITTED"))


def test_training_from_archives_quarantines_and_resumes(spark, tmp_path):
    landing_dir = tmp_path / "drop"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()
    lines = "".join(f"{i % 7}::{i % 5}::{1 + i % 4}::{i}\n" for i in range(200))
    (landing_dir / "a.zip").write_bytes(
        make_zip(
            [("ratings.dat", lines + "1::2::9::3"), ("movies.dat", "1::A::Epic\nx")]
        )
    )
    (landing_dir / "b.zip").write_bytes(b"made up, and not a zip file")
    (landing_dir / "c 100%.zip").write_bytes(make_zip([("movies.dat", "2::B::Spy")]))
    (landing_dir / "d.zip").touch()

    def run_job(**kwargs):
        return training.train_from_archives(
            spark, str(landing_dir), str(output_dir), lambdas=Lambdas(2, 3), **kwargs
        )

    with fail_before_commit("/model"), pytest.raises(Stopped):
        run_job()
    committed_before = list_committed_versions(output_dir)
    errors = {row.dataset: row for row in run_job().collect()}
    assert {
        path.parts[-3]
        for path in set(list_committed_versions(output_dir)) - set(committed_before)
    } == {"model"}
    assert errors["train"].n + errors["validation"].n == 200

    model = AdditiveModel.load(spark, f"{output_dir}/model")
    validation_df = read_split(spark, f"{output_dir}/splits").test
    movies_df = Table(spark, f"{output_dir}/movies").read()
    assert model.lambdas == Lambdas(2, 3)
    [(mse,)] = (
        model.score(validation_df, movies_df).agg(avg(F.pow("resid", 2))).collect()
    )
    assert errors["validation"].rmse == pytest.approx(mse**0.5)
    assert reasons(Table(spark, f"{output_dir}/quarantine/rating_lines")) == {
        "off_scale": 1
    }
    assert reasons(Table(spark, f"{output_dir}/quarantine/movie_lines")) == {
        "bad_movie_id": 1
    }
    corrupt_archives_df = Table(spark, f"{output_dir}/quarantine/archives").read()
    assert_same_rows(
        corrupt_archives_df.select(substring_index("archive", "/", -1)),
        [("b.zip",), ("d.zip",)],
    )
    with pytest.raises(ValueError, match="use a new folder"):
        run_job(seed=2)
    (landing_dir / "e.zip").write_bytes(make_zip([("ratings.dat", lines)]))
    with pytest.raises(ValueError, match="use a new folder"):
        run_job()


def test_restarted_report_recomputes_only_uncommitted_section(
    spark, awkward_dir, tmp_path
):
    with fail_before_commit("sweep_gf"), pytest.raises(Stopped):
        report.write_report(Holdout.drawn(Inputs(spark, awkward_dir)), str(tmp_path))
    committed_before = list_committed_versions(tmp_path)
    metrics_df = report.write_report(
        Holdout.drawn(Inputs(spark, awkward_dir)), str(tmp_path)
    )
    assert {
        path.parts[-3]
        for path in set(list_committed_versions(tmp_path)) - set(committed_before)
    } == {"sweep_gf", "figures"}
    assert_matches_sql(metrics_df, awkward_dir, accuracy_sql.ANALYSIS_REPORT)


def test_validation_routes_each_row_to_valid_or_quarantine_with_all_reasons(
    spark, inputs, tmp_path
):
    check_counts = dict(loading.validate_log(inputs, str(tmp_path)).collect())
    valid_df, quarantine_df = (
        Table(spark, f"{tmp_path}/{name}").read() for name in ("valid", "quarantine")
    )
    assert_same_rows(
        valid_df.unionByName(quarantine_df.drop("reasons")), inputs.table("ratings")
    )
    reason_counts = dict(
        quarantine_df.select(explode("reasons")).groupBy("col").count().collect()
    )
    assert len(reason_counts) == 5 and reason_counts.items() <= check_counts.items()


def test_ingestion_is_idempotent(spark, inputs, tmp_path):
    line_dfs = inputs.table("rating_lines"), inputs.table("movie_lines")
    first_run_rows = collect_rows(loading.ingest_delivery(*line_dfs, str(tmp_path)))
    loading.ingest_delivery(*line_dfs, str(tmp_path))
    assert_same_rows(Table(spark, f"{tmp_path}/ratings").read(), first_run_rows)
    assert (
        len(first_run_rows)
        + sum(reasons(Table(spark, f"{tmp_path}/quarantine/rating_lines")).values())
        == line_dfs[0].count()
    )


def test_append_deduplicates_resent_batch_regardless_of_batch_id(
    spark, inputs, tmp_path
):
    rating_log = loading.RatingLog(spark, str(tmp_path))
    lines_df = inputs.table("rating_lines")
    rating_log.start_from(inputs.table("ratings"))
    with fail_before_commit("/ratings"), pytest.raises(Stopped):
        rating_log.append(lines_df, "monday")
    rating_log.append(lines_df, "monday")
    rejected_sql = f"SELECT line_id, status FROM ({ingestion_sql.PARSE_RATING_LINES}) WHERE status <> 'ok'"
    assert_same_rows(
        rating_log.quarantine.read().select("line_id", "reason"),
        run_sql(inputs.folder, rejected_sql),
    )
    rating_log.start_from(inputs.table("ratings"))
    rating_log.append(lines_df, "monday")
    rating_log.append(lines_df, "monday, sent again")
    assert_matches_sql(
        rating_log.table.read(), inputs.folder, ingestion_sql.APPEND_NEW_RATINGS
    )


def test_upsert_retried_after_failure_returns_same_outcomes(spark, inputs, tmp_path):
    catalog = loading.Catalog(spark, str(tmp_path))
    lines_df = inputs.table("movie_lines")
    catalog.start_from(inputs.movies())
    with fail_before_commit("/movies"), pytest.raises(Stopped):
        catalog.upsert(lines_df, "monday")
    outcomes_df = catalog.upsert(lines_df, "monday")
    assert_matches_sql(outcomes_df, inputs.folder, ingestion_sql.UPSERT_CATALOG)
    assert reasons(catalog.quarantine) == {"bad_movie_id": 3}
    assert_same_rows(
        catalog.upsert(lines_df, "tuesday"),
        outcomes_df.withColumn("outcome", lit("unchanged")),
    )


def test_merge_is_independent_of_batching_order_and_failures(spark, inputs, tmp_path):
    current_ratings = CurrentRatings(spark, str(tmp_path))
    feed_df = inputs.table("rating_feed")
    current_ratings.start_from(inputs.valid_ratings())
    with fail_before_commit("/current_ratings"), pytest.raises(Stopped):
        current_ratings.merge(feed_df.filter("event_id >= 150"), "late")
    current_ratings.merge(feed_df.filter("event_id >= 150"), "late")
    current_ratings.table.compact()
    current_ratings.merge(feed_df.filter("event_id < 250"), "early")
    current_ratings.merge(feed_df.filter("event_id >= 150"), "late")
    assert_matches_sql(
        current_ratings.read(), inputs.folder, ingestion_sql.MERGE_RATING_FEED
    )
    assert set(reasons(current_ratings.quarantine)) == {
        "unknown_op",
        "missing_field",
        "off_scale",
    }


def test_older_rating_does_not_undo_delete(spark, tmp_path):
    current_ratings = CurrentRatings(spark, str(tmp_path))
    current_ratings.start_from(make_input_df(spark, "ratings", []))
    events = [("delete", None, 50), ("rate", 4.0, 49), ("rate", 2.0, 50)]
    snapshots = []
    for event_id, (op, rating, event_time) in enumerate(events):
        current_ratings.merge(
            make_input_df(
                spark,
                "rating_feed",
                [(event_id, op, 1, 1, rating, event_time, make_timestamp(0))],
            ),
            event_id,
        )
        snapshots.append(collect_rows(current_ratings.read()))
    assert snapshots == [[], [], [(1, 1, 2.0, 50, "feed")]]


def test_refresh_counts_events_exactly_once_despite_failures_and_overlapping_batches(
    spark, inputs, tmp_path
):
    model_store = RefreshableModel(spark, str(tmp_path))
    feed_df = inputs.table("rating_feed")
    model_store.start_from(inputs.valid_ratings(), inputs.movies())
    initial_model = model_store.load()
    with fail_before_commit("/model"), pytest.raises(Stopped):
        model_store.refresh(feed_df.filter("event_id >= 150"), "late")
    assert model_store.load().n == initial_model.n
    model_store.refresh(feed_df.filter("event_id < 250"), "early")
    model_store.refresh(feed_df.filter("event_id >= 150"), "late")
    assert_matches_sql(
        diff_coefficients(initial_model, model_store.load()),
        inputs.folder,
        fitting_sql.REFRESH_MODEL,
    )


def test_save_holdout_overwrites_previous_split(spark, inputs, tmp_path):
    ratings_df = inputs.table("ratings")
    movies_df = inputs.movies()
    save_holdout(ratings_df, movies_df, str(tmp_path), 0.5, file_format="csv")
    second_split = save_holdout(
        ratings_df, movies_df, str(tmp_path), 0.2, seed=2, file_format="csv"
    )
    assert_same_rows(load_holdout(spark, str(tmp_path)).rows, second_split.rows)
    assert (
        second_split.rows.count() + Table(spark, f"{tmp_path}/invalid").read().count()
        == ratings_df.count()
    )
    headers = {path.read_text().partition("\n")[0] for path in tmp_path.rglob("*.csv")}
    assert headers == {"user_id,movie_id,rating,rated_at,title,genres"}


def test_tuning_saves_error_curves_and_best_model(spark, inputs, tmp_path):
    [summary] = training.tune_and_save(
        Holdout.drawn(inputs), str(tmp_path), [0.5, 20.0]
    ).collect()
    curves = [
        Table(spark, f"{tmp_path}/curves/{effect}").read().orderBy("rmse").collect()
        for effect in ("uf", "gf")
    ]
    assert [len(curve) for curve in curves] == [2, 2]
    assert summary[:2] == tuple(curve[0].reg_param for curve in curves)
    assert AdditiveModel.load(spark, f"{tmp_path}/model").lambdas == Lambdas(
        *summary[:2]
    )


def test_saved_cluster_centers_match_member_counts_and_mean_ratings(
    spark, inputs, tmp_path
):
    members_df = save_clusters(
        fit_movie_clusters(inputs.valid_ratings(), inputs.movies(), k=3), str(tmp_path)
    )
    centers_df = Table(spark, f"{tmp_path}/centers").read()
    rating_index = (
        Table(spark, f"{tmp_path}/dimensions")
        .read()
        .filter(col("name") == RATING_DIMENSION)
        .first()["index"]
    )
    center_rating = col("center")[rating_index]
    expected_df = members_df.groupBy("cluster_id").agg(count("*"), avg("mean_rating"))
    assert_same_rows(
        centers_df.select("cluster_id", "size", center_rating), expected_df
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_failed_save_preserves_previous_split_for_downstream_jobs(
    spark, inputs, tmp_path, file_format
):
    ratings_df = inputs.table("ratings")
    movies_df = inputs.movies()
    split_dir = f"{tmp_path}/saved"
    original_rows = collect_rows(
        save_holdout(ratings_df, movies_df, split_dir, file_format=file_format).rows
    )
    with fail_before_commit("/splits"), pytest.raises(Stopped):
        save_holdout(ratings_df, movies_df, split_dir, seed=2, file_format=file_format)
    assert_same_rows(load_holdout(spark, split_dir).rows, original_rows)
    metrics_df = report.write_report(
        Holdout.saved(spark, split_dir), f"{tmp_path}/report"
    )
    assert_matches_sql(metrics_df, inputs.folder, accuracy_sql.ANALYSIS_REPORT)


def test_exports_are_unioned_and_invalid_rows_quarantined(spark, tmp_path):
    files = {
        "a/train.csv": '"","userId"\n"1",1,2,3,4,"T","Epic"\n"2",1,2,9,4,"T","Epic"\n',
        "b/validation.csv": '"1",5,2,3,4,"T",NA\n"2",cut off',
        "b/notes.csv": '"1",6,2,3,4,"T","Epic"',
    }
    for name, text in files.items():
        (tmp_path / "exports" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "exports" / name).write_text(text)
    split = Holdout.saved(
        spark, f"{tmp_path}/exports", f"{tmp_path}/quarantine"
    ).split()
    assert_same_rows(
        split.rows,
        [("train", 1, 2, 3.0, 4, "Epic"), ("validation", 5, 2, 3.0, 4, None)],
    )
    assert reasons(Table(spark, f"{tmp_path}/quarantine")) == {
        "invalid_rating": 1,
        "field_count": 1,
    }


def test_incremental_ingest_writes_only_new_batch(spark, inputs, tmp_path):
    model_store = RefreshableModel(spark, str(tmp_path))
    model_store.start_from(inputs.valid_ratings(), inputs.movies())
    existing_files = set(tmp_path.rglob("*.parquet"))
    model_store.take_in(inputs.table("rating_feed"), "all")
    written_df = spark.read.parquet(
        *map(str, set(tmp_path.rglob("*.parquet")) - existing_files)
    )
    assert written_df.count() == inputs.feed_ratings().count()


@pytest.mark.parametrize(
    ("trial_rating", "winner", "served_mean"),
    [(5.0, "candidate", 4.0), (2.5, "serving", 1.0)],
)
def test_retrained_model_is_promoted_only_if_rmse_improves(
    spark, tmp_path, trial_rating, winner, served_mean
):
    feed = [
        (1, "rate", 1, 1, 4.0, 5, make_timestamp(0)),
        (2, "rate", 2, 1, trial_rating, 6, make_timestamp(86_400)),
    ]
    inputs = Inputs(
        spark, write_tables(tmp_path, ratings=[(1, 1, 1.0, 0)], rating_feed=feed)
    )
    serving_dir = f"{tmp_path}/live"
    with fail_before_commit("/comparison"), pytest.raises(Stopped):
        retrain_and_publish(inputs, serving_dir, datetime(2025, 1, 2))
    assert AdditiveModel.load(spark, serving_dir).mean == 1.0
    expected = [
        (name, 1, 1, abs(trial_rating - mean), name == winner)
        for name, mean in (("serving", 1), ("candidate", 4))
    ]
    for _ in range(2):
        assert_same_rows(
            retrain_and_publish(inputs, serving_dir, datetime(2025, 1, 2)), expected
        )
        assert AdditiveModel.load(spark, serving_dir).mean == served_mean
