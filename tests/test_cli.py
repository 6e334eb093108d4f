"""Tests for the command-line interface."""

import re

import pytest

from starcast.cli import main
from starcast.models.additive import AdditiveModel, Lambdas
from starcast.plans.directory import named_queries
from starcast.sources.tables import Table
from tests.datasets import make_zip


@pytest.fixture
def run(spark, sample_dir, tmp_path, capsys):
    """Return a function that runs a CLI command and returns its stdout.

    In the command, {data} expands to the sample data directory and {here} to a directory of synthetic input files.
    """
    lines = "".join(f"{i % 5}::{i % 3}::{1 + i % 4}::{i}\n" for i in range(60))
    (tmp_path / "ratings.dat").write_text(lines)
    (tmp_path / "movies.dat").write_text("1::Alpha (1990)::Epic\n")
    (tmp_path / "old.csv").write_text('"","userId"\n"1",7,2e+09,3,4,NA,"Epic"\n')
    (tmp_path / "drop.zip").write_bytes(make_zip([("ratings.dat", lines)]))

    def run_command(command):
        main([arg.format(data=sample_dir, here=tmp_path) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_list_shows_every_query_with_its_docstring(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("list").splitlines())
    assert descriptions == {
        name: query.__doc__ for name, query in named_queries().items()
    }


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("train --archives {here} --seed 3 --lambdas 1,2", "validation"),
        (
            "ingest --rating-files {here}/ratings.dat --movie-files {here}/movies.dat",
            "Alpha (1990)",
        ),
        ("unzip --archives {here} --members ratings.dat", "0::0::1::0"),
        ("import-csv --csv-files {here}/old.csv", "2000000000"),
        ("validate --data {data}", "repeated_pair"),
        (
            "append --data {data} --rating-files {here}/ratings.dat --batch one",
            "delivery",
        ),
        (
            "upsert --data {data} --movie-files {here}/movies.dat --batch one",
            "inserted",
        ),
        (
            "merge --data {data} --feed {data}/rating_feed.parquet --batch one",
            "replaced_rating",
        ),
        (
            "refresh --data {data} --feed {data}/rating_feed.parquet --batch one",
            "old_coefficient",
        ),
        ("split --data {data} --fraction 0.2 --file-format csv", "validation"),
        ("tune --data {data} --grid 2.5 40", "2.5"),
        ("report --data {data}", "sweep_gf"),
        ("stream route-holdout --data {data} --follow {data}/rating_feed.*", "train"),
    ],
    ids=lambda value: value.split()[0],
)
def test_jobs_commit_their_output(run, tmp_path, command, shown):
    assert shown in run(command + " --output {here}/output")
    assert list((tmp_path / "output").rglob("_COMMITTED"))


def test_forecast_scores_requests_with_fitted_model(spark, run, tmp_path):
    run("fit --data {data} --model {here}/model --lambdas 2,8 --buckets 3")
    assert AdditiveModel.load(spark, f"{tmp_path}/model").lambdas == Lambdas(2, 8)
    run(
        "forecast --data {data} --model {here}/model --requests {data}/score_requests.parquet --output {here}"
    )
    assert not Table(spark, f"{tmp_path}/forecasts").read().isEmpty()


def test_evaluate_and_tune_accept_saved_split(run):
    run("split --data {data} --output {here}/saved")
    assert run("evaluate --saved --data {here}/saved").count("validation") == 1
    fresh_split_output, saved_split_output = (
        run(f"tune {data_args} --output {{here}}/{len(data_args)}")
        for data_args in ("--data {data}", "--saved --data {here}/saved")
    )
    assert (
        re.findall(r"\d\.\d{1,9}", fresh_split_output)
        == re.findall(r"\d\.\d{1,9}", saved_split_output)
        != []
    )


def test_retrain_saves_loadable_model(spark, run, tmp_path):
    assert "candidate" in run(
        "retrain --data {data} --model {here}/model --cutoff 2025-01-22T01:00+01:00"
    )
    assert AdditiveModel.load(spark, f"{tmp_path}/model").n


def test_query_accepts_parameters_and_saves_results(spark, run, tmp_path):
    run(
        "query top_movies_per_genre --data {data} --parameter k=2 --save-to {here}/best"
    )
    assert {row.place for row in Table(spark, f"{tmp_path}/best").read().collect()} == {
        1,
        2,
    }
    evaluate_output = run("evaluate --data {data} --lambdas 0,1")
    assert evaluate_output == run(
        "query final_model_rmse --data {data} --parameter lambdas=0,1"
    )
