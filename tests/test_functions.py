"""Tests for column expressions."""

import math
from datetime import date
from fractions import Fraction

from hypothesis import given, strategies
from pyspark.sql.functions import array, col

from starcast.functions import dates, metrics, ratings, text
from starcast.session import create_small_df
from tests.datasets import LARGEST, SMALLEST, make_timestamp
from tests.helpers import HYPOTHESIS_SETTINGS, collect_rows


def assert_maps(spark, schema, expression, expected):
    """Assert that an expression over one input column maps each key of `expected` to its value."""
    rows = (
        create_small_df(spark, [(value,) for value in expected], schema)
        .select(expression)
        .collect()
    )
    assert [row[0] for row in rows] == list(expected.values())


def test_rating_scale_accepts_only_half_stars_up_to_five(spark):
    expected = {
        0.5: True,
        5.0: True,
        0.0: False,
        5.5: False,
        3.25: False,
        math.nan: False,
        None: False,
    }
    assert_maps(
        spark, "rating double", ratings.is_on_rating_scale(col("rating")), expected
    )


def test_user_genre_key_preserves_values_and_renders_nulls_as_na(spark):
    df = create_small_df(
        spark, [(6, "B|a "), (6, None), (None, "")], "user_id bigint, genres string"
    )
    assert collect_rows(df.select(ratings.user_genre_key())) == [
        ("6 B|a ",),
        ("6 NA",),
        ("NA ",),
    ]


def test_utc_dates_ignore_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/Los_Angeles"})
    expected = {
        0: date(1970, 1, 1),
        253_402_300_799: date(9999, 12, 31),
        -1: None,
        LARGEST: None,
        SMALLEST: None,
    }
    assert_maps(spark, "rated_at bigint", dates.utc_date(), expected)
    timestamps = [make_timestamp(0), make_timestamp(-0.000001), make_timestamp(-2e9)]
    assert_maps(
        spark,
        "at timestamp",
        dates.utc_date_of_timestamp("at"),
        {ts: ts.date() for ts in timestamps},
    )


def test_rmse_is_null_if_any_error_is_null_or_nan(spark):
    errors = [(1, 3.0), (1, -4.0), (2, 3.0), (2, None), (3, 1.0), (3, math.nan)]
    rmse_df = (
        create_small_df(spark, errors, "key int, error double")
        .groupBy("key")
        .agg(metrics.rmse(col("error")))
    )
    assert dict(rmse_df.collect()) == {1: math.sqrt(12.5), 2: None, 3: None}


def test_split_fixed_pads_missing_fields_and_keeps_extra_separators(spark):
    expected = {
        "3::A::B::C": ["3", "A", "B::C"],
        "2::A": ["2", "A", ""],
        "1:::x": ["1", ":x", ""],
        "": [""] * 3,
    }
    assert_maps(
        spark, "line string", array(*text.split_fixed(col("line"), "::", 3)), expected
    )


def test_plain_integer_accepts_only_ascii_digits(spark):
    rejected = ["", "+1", "-1", "1.0", "1e3", "４", "1\n", "\t1", "1 2", "1" * 19]
    expected = {" 007 ": 7, "9" * 18: 10**18 - 1, **dict.fromkeys(rejected)}
    assert_maps(spark, "field string", text.plain_integer(col("field")), expected)


def test_scientific_integer_is_exact_at_boundary_values(spark):
    accepted = {
        "2e+09": 2 * 10**9,
        "9.223372036854775807E18": LARGEST,
        str(SMALLEST): SMALLEST,
        "0e99999999999": 0,
    }
    rejected = [
        "",
        ".",
        "e1",
        "1e",
        " 1",
        "1.0000000000000000000001",
        "9223372036854775808",
        "1e99999999999",
        "NaN",
    ]
    assert_maps(
        spark,
        "field string",
        text.scientific_integer(col("field")),
        accepted | dict.fromkeys(rejected),
    )


@HYPOTHESIS_SETTINGS
@given(
    strategies.lists(
        strategies.from_regex(
            r"[+-]?[019]{1,19}(\.[015]{0,4})?([eE][+-]?1?[0-9])?", fullmatch=True
        )
    )
)
def test_scientific_integer_matches_exact_arithmetic(spark, fields):
    values = {field: Fraction(field) for field in fields}
    expected = {
        field: x if x % 1 == 0 and SMALLEST <= x <= LARGEST else None
        for field, x in values.items()
    }
    assert_maps(spark, "field string", text.scientific_integer(col("field")), expected)
