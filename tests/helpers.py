"""Test helpers for collecting and comparing query results."""

import math
from pathlib import Path
from unittest import mock

import duckdb
import hypothesis

from starcast.session import create_small_df
from starcast.sources.inputs import SCHEMAS
from starcast.toolkit.files import Folder

TOLERANCE = 1e-7
# Keep the example count low because each example runs a Spark job.
HYPOTHESIS_SETTINGS = hypothesis.settings(
    max_examples=25, deadline=None, derandomize=True, database=None
)


class Stopped(Exception):
    """Raised to simulate a job crash."""


def fail_before_commit(table, label=""):
    """Return a patch that crashes the job after it writes a version or batch of `table`, just before the commit."""
    original_touch = Folder.touch

    def touch_or_fail(folder, name):
        parent, _, version = folder.path.replace("/_batches/", "/").rpartition("/")
        if parent.endswith(table) and version.endswith(label):
            raise Stopped(folder.path)
        original_touch(folder, name)

    return mock.patch.object(Folder, "touch", touch_or_fail)


def make_input_df(spark, table, rows):
    """Create a DataFrame from `rows` with the schema of the given input table."""
    return create_small_df(spark, rows, SCHEMAS[table])


def run_sql(data_dir, query):
    """Run a DuckDB query against the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def collect_rows(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    if hasattr(table, "to_pylist"):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected):
    """Assert that two results contain the same rows in any order, comparing doubles within TOLERANCE."""
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def assert_matches_sql(df, data_dir, query):
    """Assert that a DataFrame has the same column names, types and rows as the result of a DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(actual, expected)


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{round(value + 3e-7, 5) + 0.0:.5f}"
        for value in row
        if isinstance(value, float)
    ]


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=0, abs_tol=TOLERANCE) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
