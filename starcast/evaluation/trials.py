"""Compute the standard model's errors from sufficient statistics, without scoring individual rows.

A cell is a (user, genre string) group, and all of its ratings share the same `uf + gf`. The
count, sum and sum of squares of each cell's deviations from the movie means therefore determine
both the coefficients and the errors, for any regularization strength. The ratings are joined once,
to a per-movie lookup, and the large user and cell coefficient tables are never joined back.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    find_in_set,
    lit,
    sqrt,
    try_divide,
    when,
)

from starcast.functions.metrics import null_to_zero, shrunk_mean
from starcast.functions.ratings import CELL_KEY, MISSING_TEXT, genre_key
from starcast.models.additive import (
    AdditiveModel,
    Lambdas,
    fit_from_movie_totals,
    with_cell_effects,
)
from starcast.operators.splits import Split
from starcast.toolkit.joins import KeyedAggregator, lookup_join
from starcast.toolkit.scratch import materialize

STAGES = ("br", "mf", "uf", "gf")
TRAIN, TEST = "train", "test"


@dataclass(frozen=True, eq=False)
class Trial:
    """A holdout predicate and a movie-effect regularization strength. `label` must be unique within a run.

    The methods build column expressions over the cells returned by `build_trial_cells`.
    """

    held_out: Column
    label: int = 0
    lambda_movie: float = 0.0

    def name(self, stat: str) -> str:
        """Return this trial's column name for `stat`."""
        return f"{stat}_{self.label}"

    def __getitem__(self, stat: str) -> Column:
        return col(self.name(stat))

    def n(self, subset: str) -> Column:
        """Return an aggregate expression for the number of ratings in the TRAIN or TEST subset."""
        return null_to_zero(F.sum(self[f"{subset}_n"]))

    def mean_rating(self, subset: str) -> Column:
        """Return an aggregate expression for the mean rating of `subset`."""
        return try_divide(F.sum(self[f"{subset}_ratings"]), self.n(subset))

    def rmse(self, subset: str, lambdas: Lambdas, stage: str = "gf") -> Column:
        """Return an aggregate expression for the RMSE of `subset`, using the model terms up to `stage`.

        The result is null if the subset is empty or there is no training data.
        """
        return sqrt(
            try_divide(
                F.sum(self.squared_error(subset, lambdas, stage)), self.n(subset)
            )
        )

    def effects(self, lambdas: Lambdas) -> tuple[Column, Column]:
        """Return a cell's user effect `uf` and user-genre effect `gf`."""
        uf = shrunk_mean(self["user_sum"], self["user_n"], lambdas.user)
        return uf, shrunk_mean(
            self["train_sum"] - self["train_n"] * uf, self["train_n"], lambdas.guk
        )

    def largest_residual(self, lambdas: Lambdas) -> Column:
        """Return the maximum residual of a cell's held-out ratings, or null if it has none."""
        uf, gf = self.effects(lambdas)
        return self["test_highest"] - uf - gf

    def squared_error(self, subset: str, lambdas: Lambdas, stage: str = "gf") -> Column:
        """Return the sum of squared errors of a cell's ratings in `subset`, or null if it has none."""
        if stage == "br":
            return self[f"{subset}_baseline"]
        uf, gf = self.effects(lambdas)
        cell_effect = {"mf": lit(0.0), "uf": uf, "gf": uf + gf}[stage]
        n = self[f"{subset}_n"]
        total = self[f"{subset}_sum"]
        mean = try_divide(total, n)
        return F.abs(self[f"{subset}_squares"] - total * mean) + n * (
            mean - cell_effect
        ) * (mean - cell_effect)


@dataclass(frozen=True)
class SplitCells:
    """A split's cell aggregates, with one trial per draw, the train and test dataset names, and per-movie sums."""

    rows: DataFrame
    trials: Sequence[Trial]
    datasets: Mapping[str, str]
    per_movie: DataFrame

    @classmethod
    def of(cls, split: Split, movies: DataFrame | None) -> SplitCells:
        """Aggregate a split into cells; see `build_trial_cells`."""
        (ratings, trials), datasets = _split_to_trials(split), {
            TRAIN: split.train_name,
            TEST: split.test_name,
        }
        if split.movie_totals is None:
            per_movie = _aggregate_movie_sums(ratings, trials)
        else:
            column_names = [
                trial.name(stat)
                for trial in trials
                for stat in ("movie_n", "movie_total")
            ]
            per_movie = materialize(split.movie_totals.toDF("movie_id", *column_names))
        return cls(
            _cells(ratings, movies, trials, per_movie), trials, datasets, per_movie
        )

    @property
    def trial(self) -> Trial:
        """The trial for the first draw. Most splits have only one."""
        return self.trials[0]

    def once(self) -> SplitCells:
        """Materialize the cells so that multiple metrics can reuse them."""
        return replace(self, rows=materialize(self.rows))

    def movie_model(self) -> AdditiveModel:
        """Fit the `br + mf` model on the training set."""
        sums = self.per_movie.select(
            "movie_id", self.trial["movie_n"], self.trial["movie_total"]
        )
        return fit_from_movie_totals(
            sums.toDF("movie_id", "n", "total").filter(col("n") > 0)
        )

    def model(self, lambdas: Lambdas) -> AdditiveModel:
        """Fit the standard model on the training set, from the same aggregates used to compute its errors."""
        sums = self.rows.select(
            *CELL_KEY,
            self.trial["train_n"].alias("n"),
            self.trial["train_sum"].alias("total"),
        )
        train_cells = sums.filter(col("n") > 0)
        return with_cell_effects(
            self.movie_model(),
            KeyedAggregator(train_cells, "user_id").dealt(train_cells),
            lambdas,
        )


def build_trial_cells(
    ratings: DataFrame, movies: DataFrame | None, trials: Sequence[Trial]
) -> DataFrame:
    """Aggregate valid ratings into cells. Additional trials add columns, but no scans, joins or shuffles.

    If `movies` is None, the `genres` column of `ratings` is used. If that is also missing, each user
    has a single cell, which is sufficient for the stages before `gf`.
    """
    return _cells(ratings, movies, trials, _aggregate_movie_sums(ratings, trials))


def _split_to_trials(split: Split) -> tuple[DataFrame, list[Trial]]:
    """Return a split's rows and one trial per draw.

    Each row is held out by few draws, so a list of draw ids is cheaper to shuffle and sort than one column per draw.
    """
    if len(split.draws) == 1:
        return split.rows, [Trial(split.held_out)]
    draw_ids = {draw: lit(str(draw.number)) for draw in split.draws}
    held_out_by = concat_ws(
        ",",
        *(
            when(draw["dataset"] == split.test_name, draw_id)
            for draw, draw_id in draw_ids.items()
        ),
    )
    trials = [
        Trial(find_in_set(draw_id, "held_out_by") > 0, draw.number)
        for draw, draw_id in draw_ids.items()
    ]
    return split.rows.withColumn("held_out_by", held_out_by), trials


def _find_trial_with_same_holdout(trial: Trial, trials: Sequence[Trial]) -> Trial:
    """Return the first trial with the same holdout predicate, so that its movie sums can be reused."""
    return next(other for other in trials if other.held_out is trial.held_out)


def _aggregate_movie_sums(ratings: DataFrame, trials: Sequence[Trial]) -> DataFrame:
    agg_exprs = {}
    for trial in (_find_trial_with_same_holdout(trial, trials) for trial in trials):
        agg_exprs[trial.name("movie_n")] = count_if(~trial.held_out)
        agg_exprs[trial.name("movie_total")] = F.sum(
            when(~trial.held_out, col("rating"))
        )
    return materialize(ratings.groupBy("movie_id").agg(*_alias_columns(agg_exprs)))


def _cells(
    ratings: DataFrame,
    movies: DataFrame | None,
    trials: Sequence[Trial],
    per_movie: DataFrame,
) -> DataFrame:
    global_totals = per_movie.agg(
        *(F.sum(name).alias(name) for name in per_movie.columns[1:])
    ).first()
    baselines = {}
    for trial in trials:
        source_trial = _find_trial_with_same_holdout(trial, trials)
        n = global_totals[source_trial.name("movie_n")]
        total = global_totals[source_trial.name("movie_total")]
        br = baselines[trial.name("br")] = lit(total / n if n else None).cast("double")
        residual_sum = source_trial["movie_total"] - source_trial["movie_n"] * br
        baselines[trial.name("level")] = br + shrunk_mean(
            residual_sum, source_trial["movie_n"], trial.lambda_movie
        )
    lookup_tables = [per_movie]
    if movies is not None:
        lookup_tables.append(movies.select("movie_id", "genres"))
    cell_genres = (
        lit(MISSING_TEXT)
        if movies is None and "genres" not in ratings.columns
        else genre_key()
    )
    enriched = lookup_join(ratings, "movie_id", *lookup_tables).withColumn(
        "genre_key", cell_genres
    )
    return aggregate_cells(
        ratings, enriched, lambda df: df.withColumns(baselines), trials
    )


def aggregate_cells(
    ratings: DataFrame,
    enriched: DataFrame,
    add_baselines: Callable[[DataFrame], DataFrame],
    trials: Sequence[Trial],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate `enriched`, which is derived from `ratings`, into cells within each `by` group.

    `add_baselines` must add each trial's `br` and `level` (br + mf) columns. It is applied after
    the rows are partitioned by user, so the columns it adds are not shuffled.
    """
    cell_aggs, user_aggs = {}, {}
    user_window = Window.partitionBy(*by, "user_id")
    for trial in trials:
        rating = col("rating")
        deviation = rating - trial["level"]
        global_deviation = rating - trial["br"]
        values_to_sum = {
            "sum": deviation,
            "squares": deviation * deviation,
            "baseline": global_deviation * global_deviation,
            "ratings": rating,
        }
        for subset, in_subset in ((TRAIN, ~trial.held_out), (TEST, trial.held_out)):
            cell_aggs[trial.name(f"{subset}_n")] = count_if(in_subset)
            for stat, value in values_to_sum.items():
                cell_aggs[trial.name(f"{subset}_{stat}")] = F.sum(
                    when(in_subset, value)
                )
        cell_aggs[trial.name("test_highest")] = F.max(when(trial.held_out, deviation))
        user_aggs[trial.name("user_n")] = F.sum(trial["train_n"]).over(user_window)
        user_aggs[trial.name("user_sum")] = F.sum(trial["train_sum"]).over(user_window)

    def aggregate_by_cell(df: DataFrame) -> DataFrame:
        return add_baselines(df).groupBy(*by, *CELL_KEY).agg(*_alias_columns(cell_aggs))

    # A cell's key takes about as much memory as the aggregates of one trial.
    memory_factor = (1 + len(trials)) / 2 * (1 + len(by))
    return KeyedAggregator(ratings, "user_id")(
        enriched, aggregate_by_cell, memory_factor
    ).withColumns(user_aggs)


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
