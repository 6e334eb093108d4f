"""Save and load train/validation splits so that later runs can reuse them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    grouping,
    left,
    length,
    substring_index,
    when,
)

from starcast.functions.metrics import null_to_zero
from starcast.functions.ratings import RATING_COLUMNS, is_valid_rating, user_genre_key
from starcast.jobs.workspace import read_split, write_split
from starcast.operators.enrich import with_catalog
from starcast.operators.splits import (
    HOLDOUT_FRACTION,
    HOLDOUT_SEED,
    Split,
    holdout_split,
)
from starcast.sources.csv_files import SPLIT_COLUMNS, parse_labelled_csv
from starcast.sources.delimited import STATUS_OK, ParsedLines, read_lines
from starcast.sources.inputs import Inputs
from starcast.sources.tables import Table, VersionStore
from starcast.toolkit.scratch import scratch_scope
from starcast.toolkit.sizing import repartition_if_small

# File names of the legacy tool's train and validation exports.
_EXPORT_FILE_NAMES = ("train.csv", "validation.csv")


@scratch_scope()
def save_holdout(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = HOLDOUT_SEED,
    file_format: str = "parquet",
) -> Split:
    """Quarantine bad ratings in `invalid`, write `train` and `validation` under `splits`, and return the saved split.

    Both sets are enriched with movie titles and genres, and atomically replace any previously saved split.
    """
    Table(ratings.sparkSession, f"{output}/invalid").replace(
        ratings.filter(~is_valid_rating())
    )
    split = holdout_split(ratings.filter(is_valid_rating()), fraction, seed)
    enriched_split = split.with_rows(
        with_catalog(split.rows, movies).select("dataset", *SPLIT_COLUMNS)
    )
    return _add_user_genre_key(
        write_split(enriched_split, f"{output}/splits", file_format)
    )


def load_holdout(spark: SparkSession, folder: str) -> Split:
    """Load the split written by `save_holdout` and add the user-genre key column `guk`."""
    return _add_user_genre_key(read_split(spark, f"{folder}/splits"))


def _add_user_genre_key(split: Split) -> Split:
    return split.with_rows(split.rows.withColumn("guk", user_genre_key()))


@dataclass(frozen=True)
class Holdout:
    """Lazy source of a job's train/validation split. If `movies` is None, the rows already include genres.

    `origin` identifies the source. No rows are read until `split` is called.
    """

    spark: SparkSession
    origin: dict[str, Any]
    split: Callable[[], Split]
    movies: DataFrame | None = None

    @classmethod
    def drawn(cls, inputs: Inputs, seed: int = HOLDOUT_SEED) -> Holdout:
        """Create a source that samples a new split from the stored ratings."""
        origin = {"data": inputs.folder, "seed": seed}
        return cls(
            inputs.spark,
            origin,
            lambda: holdout_split(inputs.valid_ratings(), seed=seed),
            inputs.movies(),
        )

    @classmethod
    def saved(
        cls, spark: SparkSession, folder: str, quarantine_path: str | None = None
    ) -> Holdout:
        """Create a source from a folder containing either `save_holdout` output or legacy exports."""
        split_store = VersionStore(spark, f"{folder}/splits")
        if split_store.folder.names():
            return cls(
                spark,
                {"splits": split_store.newest().path},
                lambda: read_split(spark, split_store.folder.path),
            )
        return cls.exported(read_lines(spark, folder), folder, quarantine_path)

    @classmethod
    def exported(
        cls, lines: DataFrame, origin: str, quarantine_path: str | None = None
    ) -> Holdout:
        """Create a source from the valid ratings in legacy exports, combining all folders without resplitting."""

        def load_split() -> Split:
            return Split(
                parse_exported_ratings(lines, quarantine_path).drop("folder", "title")
            )

        return cls(lines.sparkSession, {"exports": origin}, load_split)


def parse_exported_ratings(
    lines: DataFrame, quarantine_path: str | None = None
) -> DataFrame:
    """Parse the legacy train and validation files into valid ratings with `folder` and `dataset` columns.

    Other files are ignored. Rejected lines and invalid ratings are written to the table at `quarantine_path`, if set.
    """
    basename = substring_index("file_name", "/", -1)
    records = parse_labelled_csv(
        repartition_if_small(lines).filter(basename.isin(*_EXPORT_FILE_NAMES))
    ).rows
    status = when(
        (col("status") == STATUS_OK) & ~is_valid_rating(), "invalid_rating"
    ).otherwise(col("status"))
    parsed = ParsedLines(records.withColumn("status", status), SPLIT_COLUMNS)
    if quarantine_path:
        parsed = parsed.once()
        Table(lines.sparkSession, quarantine_path).replace(parsed.rejected)
    folder = left("file_name", length("file_name") - length(basename) - 1)
    dataset = substring_index(basename, ".", 1)
    return parsed.accepted.select(
        folder.alias("folder"), dataset.alias("dataset"), *SPLIT_COLUMNS
    )


def audit_splits(ratings: DataFrame) -> DataFrame:
    """Report split sizes per `folder`, and count validation rows that have an unseen user or movie or leak into train.

    Grouping sets count both datasets per user, per movie and per rating in a single scan, which avoids joins.
    """
    levels = {"user": ["user_id"], "movie": ["movie_id"], "rating": RATING_COLUMNS}
    level = (
        when(grouping("movie_id") == 1, "user")
        .when(grouping("user_id") == 1, "movie")
        .otherwise("rating")
    )
    counts = ratings.groupingSets(
        [["folder", *keys] for keys in levels.values()], "folder", *RATING_COLUMNS
    ).agg(
        level.alias("level"),
        *(
            count_if(col("dataset") == name).alias(name)
            for name in ("train", "validation")
        ),
    )
    in_train = col("train") > 0
    metrics = {
        "n_train": ("rating", col("train")),
        "n_validation": ("rating", col("validation")),
        "n_unseen_user": ("user", when(~in_train, col("validation"))),
        "n_unseen_movie": ("movie", when(~in_train, col("validation"))),
        "n_leaked": ("rating", when(in_train, col("validation"))),
    }
    sums = [
        null_to_zero(F.sum(when(col("level") == grain, n))).alias(name)
        for name, (grain, n) in metrics.items()
    ]
    validation_share = (
        col("n_validation") / (col("n_train") + col("n_validation"))
    ).alias("validation_share")
    return (
        counts.groupBy("folder")
        .agg(*sums)
        .select("folder", *[*metrics][:2], validation_share, *[*metrics][2:])
    )
