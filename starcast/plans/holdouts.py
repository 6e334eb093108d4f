"""Queries that split the ratings into training and holdout sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starcast.functions.ratings import RATING_COLUMNS
from starcast.jobs.splitting import audit_splits, parse_exported_ratings, save_holdout
from starcast.operators import splits
from starcast.operators.splits import (
    HOLDOUT_FRACTION,
    HOLDOUT_SEED,
    TUNING_FRACTION,
    TUNING_SEED,
)
from starcast.sources.inputs import Inputs
from starcast.toolkit.scratch import leaves_only_result, scratch_folder


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = HOLDOUT_SEED,
) -> DataFrame:
    """Label each valid rating as `train` or `validation` and add its title, genres and `guk`."""
    inputs = Inputs(spark, data_dir)
    return save_holdout(
        inputs.table("ratings"),
        inputs.movies(),
        scratch_folder(spark, "holdout"),
        fraction,
        seed,
    ).rows


def save_and_reload_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training and validation sets to CSV and read them back."""
    inputs = Inputs(spark, data_dir)
    output_dir = scratch_folder(spark, "csv")
    return save_holdout(
        inputs.table("ratings"), inputs.movies(), output_dir, file_format="csv"
    ).rows


def audit_saved_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the holdout fraction, unseen keys and leaked ratings of each split saved by the legacy tool."""
    return audit_splits(
        parse_exported_ratings(Inputs(spark, data_dir).table("saved_split_lines"))
    )


@leaves_only_result
def holdout_repair_audit(
    spark: SparkSession,
    data_dir: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = HOLDOUT_SEED,
) -> DataFrame:
    """Return the sampled ratings moved back to training, and whether the user, movie or both were unseen."""
    sample_df = splits.stratified_sample(
        Inputs(spark, data_dir).valid_ratings(), "rating", fraction, seed
    )
    user_unseen = col("user_unseen")
    movie_unseen = col("movie_unseen")
    reason = (
        when(user_unseen & movie_unseen, "both")
        .when(user_unseen, "user")
        .otherwise("movie")
    )
    return (
        splits.flag_unseen_keys(sample_df)
        .filter(user_unseen | movie_unseen)
        .select(*RATING_COLUMNS, reason.alias("reason"))
    )


def tuning_split(
    spark: SparkSession,
    data_dir: str,
    by: str = "movie_id",
    fraction: float = TUNING_FRACTION,
    seed: int = TUNING_SEED,
) -> DataFrame:
    """Label each training rating as `inner_train` or `inner_test` for diagnostics and tuning."""
    train_df = splits.holdout_split(Inputs(spark, data_dir).valid_ratings()).train
    return splits.tuning_split(train_df, by, fraction, seed).rows


def approx_stratified_split(
    spark: SparkSession,
    data_dir: str,
    by: str = "rated_at",
    fraction: float = HOLDOUT_FRACTION,
    seed: int = HOLDOUT_SEED,
) -> DataFrame:
    """Label each valid rating as `train` or `test`, stratified by approximate quartiles of a continuous column."""
    sample_df = splits.approx_stratified_sample(
        Inputs(spark, data_dir).valid_ratings(), by, fraction, seed
    )
    return sample_df.select(
        *RATING_COLUMNS,
        "stratum",
        when(col("drawn"), "test").otherwise("train").alias("dataset"),
    )
