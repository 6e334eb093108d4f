"""Checkpointed output folder for multi-stage jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starcast.models.additive import AdditiveModel
from starcast.operators.splits import Split
from starcast.session import run_concurrently
from starcast.sources.csv_files import read_csv, write_csv
from starcast.sources.tables import Table, VersionStore
from starcast.toolkit.files import Folder

SPLIT_WRITERS = {"parquet": lambda df, path: df.write.parquet(path), "csv": write_csv}


class Workspace:
    """Checkpoints each stage's output by name, so that a restarted job skips completed stages.

    The folder is tied to the settings of its first run, so that output produced with a different
    seed or input is never reused as a checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Mapping[str, Any]):
        self.spark, self.folder = spark, folder
        settings_store = VersionStore(spark, self.path("settings"))
        if not settings_store.exist():
            with settings_store.add() as target:
                target.write_json("settings.json", settings)
        elif (
            saved_settings := Folder(spark, settings_store.newest().path).read_json(
                "settings.json"
            )
        ) != settings:
            raise ValueError(
                f"{folder} holds a run with the settings {saved_settings}; use a new folder for {settings}"
            )

    def path(self, stage: str) -> str:
        """Return the output path of a stage."""
        return f"{self.folder}/{stage}"

    def table(self, stage: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the stage's table, building and saving it first if it does not exist."""
        return Table(self.spark, self.path(stage)).read_or_build(build)

    def split(self, stage: str, build: Callable[[], Split]) -> Split:
        """Read the stage's split, building and saving it first if it does not exist."""
        if VersionStore(self.spark, self.path(stage)).exist():
            return read_split(self.spark, self.path(stage))
        split = build()
        return replace(
            write_split(split, self.path(stage)), movie_totals=split.movie_totals
        )

    def model(self, stage: str, fit: Callable[[], AdditiveModel]) -> AdditiveModel:
        """Load the stage's model, fitting and saving it first if it does not exist."""
        if not VersionStore(self.spark, self.path(stage)).exist():
            fit().save(self.path(stage))
        return AdditiveModel.load(self.spark, self.path(stage))


def write_split(split: Split, folder: str, file_format: str = "parquet") -> Split:
    """Write a split as a new version with one subfolder per dataset, and return the saved split.

    Both datasets are committed atomically, so a reader never gets the training rows of one version
    with the holdout rows of another, which would overlap.
    """
    spark = split.rows.sparkSession
    datasets = {split.train_name: split.train, split.test_name: split.test}
    write = SPLIT_WRITERS[file_format]
    with VersionStore(spark, folder).add() as target:
        run_concurrently(
            spark, lambda name: write(datasets[name], f"{target.path}/{name}"), datasets
        )
        target.write_json(
            "split.json",
            {
                "sets": [*datasets],
                "format": file_format,
                "schema": split.train.schema.toDDL(),
            },
        )
    return read_split(spark, folder)


def read_split(spark: SparkSession, folder: str) -> Split:
    """Read the latest split that `write_split` saved in a folder."""
    source = Folder(spark, VersionStore(spark, folder).newest().path)
    metadata = source.read_json("split.json")

    def read_dataset(path: str) -> DataFrame:
        is_csv = metadata["format"] == "csv"
        return (
            read_csv(spark, [path], metadata["schema"])
            if is_csv
            else spark.read.schema(metadata["schema"]).parquet(path)
        )

    return Split.of(
        *(read_dataset(f"{source.path}/{name}") for name in metadata["sets"]),
        *metadata["sets"],
    )
