"""Shared fixtures for the Spark session and test data directories."""

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pytest

from tests.datasets import write_edge_case_tables, write_tables
from tests.sessions import compare_with_sql, get_local_session


@pytest.fixture(scope="session")
def spark():
    session = get_local_session()
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def sql_comparisons(request):
    """Run the selected SQL comparisons in the background, since the other tests leave most cores idle."""
    pool = ProcessPoolExecutor(2, multiprocessing.get_context("spawn"))
    futures = {}
    for item in request.session.items:
        if item.get_closest_marker("sql_comparison"):
            name, data_fixture, overrides = (
                item.callspec.params[key] for key in ("name", "tables", "overrides")
            )
            futures[name, data_fixture] = pool.submit(
                compare_with_sql, name, request.getfixturevalue(data_fixture), overrides
            )
    yield futures
    pool.shutdown(cancel_futures=True)


def _get_generated_dir(dataset_name):
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return str(Path(data_root, dataset_name))


@pytest.fixture(scope="session")
def sample_dir():
    """The smallest generated dataset."""
    return _get_generated_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """A dataset large enough for statistical assertions."""
    return _get_generated_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case tables with hot keys, many duplicates, extreme values and every known data quality issue."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(settings):
    """Disable automatic broadcast joins to exercise the code path for large inputs."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
