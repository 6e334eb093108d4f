"""Tests that a saved model's bucketed user tables are joined without being shuffled."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, when

from starcast.jobs.splitting import Holdout
from starcast.jobs.training import tune_and_save
from starcast.models.additive import AdditiveModel, fit_standard_model
from starcast.plans import steps, streams, streams_sql, tuning_sql
from starcast.sources import buckets
from starcast.sources.buckets import read_bucketed, write_bucketed
from starcast.sources.inputs import Inputs
from starcast.toolkit.joins import BucketedLookupJoiner
from starcast.toolkit.scratch import materialize
from tests.helpers import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.test_building_blocks import largest_partition_share


def get_nodes_above_bucketed_scans(df):
    """For each bucketed scan, return the names of its ancestor plan nodes up to the nearest left outer join."""

    def walk(node, ancestors):
        children = node.children()
        description = node.simpleString(1_000)
        if "Bucketed: true" in description:
            yield ancestors
        for i in range(children.size()):
            yield from walk(
                children.apply(i),
                [node.nodeName(), *([] if "LeftOuter" in description else ancestors)],
            )

    return list(walk(df._jdf.queryExecution().executedPlan().initialPlan(), []))


def saved(spark, df, path, n_buckets):
    assert write_bucketed(df, str(path), ["key"], n_buckets) == n_buckets
    return read_bucketed(spark, str(path), ["key"], n_buckets, df.schema.toDDL())


@pytest.mark.parametrize("query", [steps.join_left_coefficients, steps.score_ratings])
def test_scoring_does_not_shuffle_bucketed_tables(
    spark, awkward_dir, no_broadcast, query
):
    paths = get_nodes_above_bucketed_scans(query(spark, awkward_dir))
    assert len(paths) == 2 and all(
        path[-1].endswith("Join") and "Exchange" not in path for path in paths
    )


def test_model_loaded_in_new_session_gives_same_forecasts_and_leaves_catalog_empty(
    spark, awkward_dir, tmp_path
):
    new_session = spark.newSession()
    model_dir = f"{tmp_path}/it's 100% saved"
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = Inputs(spark, awkward_dir)
    new_inputs = Inputs(new_session, awkward_dir)
    model = fit_standard_model(inputs.valid_ratings(), inputs.movies())
    model.save(model_dir, n_buckets=3)
    loaded = AdditiveModel.load(new_session, model_dir)
    assert (
        loaded.bucketed == {"uf", "gf"} and len(loaded.tables["gf"].inputFiles()) == 3
    )
    assert_same_rows(
        loaded.forecast(new_inputs.requests(), new_inputs.movies()),
        model.forecast(inputs.requests(), inputs.movies()),
    )
    assert spark.catalog.listTables() == []


def test_hot_and_null_keys_are_spread_across_buckets(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20000"})
    lookup_df = saved(
        spark,
        spark.range(10, 50_000).selectExpr("id AS key", "-id AS value"),
        tmp_path / "table",
        8,
    )
    key = when(col("id") % 3 == 0, 77).when(col("id") % 3 == 1, col("id") % 1_000)
    df = spark.range(0, 30_000, numPartitions=64).select(key.cast("int").alias("key"))
    joined_df = BucketedLookupJoiner(df, "key")(df, lookup_df)
    baseline_df = df.join(lookup_df, "key", "left")
    assert_same_rows(joined_df, baseline_df)
    assert (
        largest_partition_share(baseline_df) > 1 / 3
        and largest_partition_share(joined_df) < 1 / 4
    )


def test_hot_key_with_contiguous_rows_is_spread_across_buckets(
    spark, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20000"})
    lookup_df = saved(
        spark,
        spark.range(50_000).selectExpr("id AS key", "1 - id AS value"),
        tmp_path / "table",
        8,
    )
    df = spark.range(-10_000, 10_000, numPartitions=2).selectExpr(
        "greatest(id, 0) AS key", "id"
    )
    joined_df = BucketedLookupJoiner(df, "key")(df, lookup_df)
    baseline_df = df.join(lookup_df, "key", "left")
    assert_same_rows(joined_df, baseline_df)
    assert (
        largest_partition_share(baseline_df) > 1 / 2
        and largest_partition_share(joined_df) < 1 / 4
    )


def test_key_filter_prunes_buckets_and_empty_table_can_be_saved(
    spark, settings, tmp_path
):
    settings({"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"})
    filtered_df = saved(
        spark, spark.range(99).toDF("key"), tmp_path / "full", 5
    ).filter("key = 42")
    assert (
        "SelectedBucketsCount: 1 out of 5" in get_physical_plan(filtered_df)
        and filtered_df.count() == 1
    )
    assert saved(spark, spark.range(0).toDF("key"), tmp_path / "empty", 5).isEmpty()


def count_rows_in_largest_bucket(df):
    return df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]


def test_bucket_count_scales_with_row_count_for_highly_compressible_table(
    spark, no_broadcast, tmp_path
):
    df = materialize(
        spark.range(0, 1_200_000, numPartitions=1).selectExpr("id DIV 1000 AS key")
    )
    loaded_df = read_bucketed(
        spark,
        f"{tmp_path}/t",
        ["key"],
        write_bucketed(df, f"{tmp_path}/t", ["key"]),
        "key long",
    )
    assert (
        count_rows_in_largest_bucket(loaded_df) < 500_000
        and loaded_df.count() == 1_200_000
    )


@pytest.fixture
def small_buckets(monkeypatch, no_broadcast):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 200)


def test_streaming_forecasts_match_sql_with_small_buckets(
    spark, sample_dir, small_buckets, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        streams, "scratch_folder", lambda _, purpose: f"{tmp_path}/{purpose}"
    )
    forecasts_df = streams.stream_forecast_requests(spark, sample_dir)
    assert_matches_sql(forecasts_df, sample_dir, streams_sql.STREAM_FORECAST_REQUESTS)
    assert (
        count_rows_in_largest_bucket(
            AdditiveModel.load(spark, f"{tmp_path}/model").tables["gf"]
        )
        < 300
    )


def test_tuned_model_is_saved_in_small_buckets(
    spark, sample_dir, small_buckets, tmp_path
):
    summary_df = tune_and_save(Holdout.drawn(Inputs(spark, sample_dir)), str(tmp_path))
    assert_matches_sql(summary_df, sample_dir, tuning_sql.TUNE_AND_REFIT)
    assert (
        count_rows_in_largest_bucket(
            AdditiveModel.load(spark, f"{tmp_path}/model").tables["gf"]
        )
        < 300
    )
