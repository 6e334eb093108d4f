"""Tests for the reads that retraining performs when saving models. All ratings are synthetic."""

import json
from datetime import datetime

from starcast.jobs.publishing import retrain_and_publish
from starcast.plans import fitting_sql
from starcast.sources import buckets
from starcast.sources.inputs import Inputs
from tests.datasets import make_timestamp, write_tables
from tests.helpers import assert_matches_sql


def test_models_are_saved_without_count_action_and_copies_preserve_bucketing(
    spark, tmp_path, no_broadcast, monkeypatch
):
    ratings = [(user, user % 3, 1.0, 0) for user in range(12)] * 2 + [
        (None, 1, 3.0, 0),
        (1, 1, None, 0),
    ]
    feed = [
        (user, "rate", user, user % 3, 4.0, 5, make_timestamp(0)) for user in range(12)
    ] * 2
    feed += [
        (20, None, 1, 1, 2.0, 9, make_timestamp(0)),
        (21, "rate", 2, 1, 5.0, 6, make_timestamp(30 * 86_400)),
    ]
    data_dir = write_tables(
        tmp_path,
        ratings=ratings,
        rating_feed=feed,
        movies=[(0, "Title", None), (1, None, "Epic")],
    )
    inputs, count_calls = Inputs(spark, data_dir), []
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 5)
    monkeypatch.setattr(
        type(inputs.movies()),
        "count",
        lambda df: count_calls.append(df) or len(df.collect()),
    )
    comparison_df = retrain_and_publish(
        inputs, f"{tmp_path}/live", datetime(2025, 1, 22)
    )
    assert_matches_sql(comparison_df, data_dir, fitting_sql.RETRAIN_AND_PUBLISH)
    assert not count_calls
    saved_metadata = [
        json.loads(path.read_text()) for path in tmp_path.rglob("model.json")
    ]
    sizes = sorted(
        (metadata["n"], metadata["effects"][-1]["layout"]["n_buckets"])
        for metadata in saved_metadata
    )
    assert sizes == [(12, 3), (12, 3), (24, 5), (24, 5)]
