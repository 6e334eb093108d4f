"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from starcast.evaluation.errors import cross_validate, compute_final_errors
from starcast.evaluation.trials import SplitCells
from starcast.models.additive import aggregate_ratings
from starcast.operators.enrich import filter_by_guk
from starcast.operators.splits import Split
from starcast.sources.delimited import parse_ratings
from starcast.sources.inputs import Inputs
from tests.helpers import get_physical_plan


@pytest.fixture
def inputs(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    return Inputs(spark, sample_dir)


def test_validity_filters_are_pushed_down_to_scan(inputs):
    plan = get_physical_plan(aggregate_ratings(inputs.valid_ratings(), "movie_id"))
    assert re.search(r"PushedFilters: \[.*IsNotNull\(user_id\).*In\(rating", plan)
    assert "partial_sum" in plan


def test_guk_filter_pushes_user_id_predicate_down_to_scan(inputs):
    plan = get_physical_plan(
        filter_by_guk(inputs.valid_ratings(), inputs.movies(), "42 Epic|Song")
    )
    assert re.search(r"PushedFilters: \[.*Equal\w+\(user_id,42\)", plan)


def test_evaluation_shuffles_only_cells_and_prunes_title_column(inputs):
    ratings_df = inputs.valid_ratings()
    plan = get_physical_plan(
        compute_final_errors(
            SplitCells.of(Split.of(ratings_df, ratings_df), inputs.movies())
        )
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "user_id",
        "user_id",
    ]
    assert not re.search("title|Python|Arrow|NestedLoop|Cartesian", plan)


def test_more_folds_add_no_scans_joins_or_shuffles(inputs):
    plans = [
        get_physical_plan(
            cross_validate(inputs.valid_ratings(), inputs.movies(), n_folds)
        )
        for n_folds in (2, 6)
    ]
    two_fold_operators, six_fold_operators = (
        re.findall("Scan|Join|Exchange", plan) for plan in plans
    )
    assert two_fold_operators == six_fold_operators


def test_status_filter_does_not_reparse_lines(inputs):
    assert (
        get_physical_plan(parse_ratings(inputs.table("rating_lines")).accepted).count(
            "split("
        )
        == 1
    )
