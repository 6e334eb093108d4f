"""Error metrics for the standard model on a split, and their stability across splits."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lead,
    lit,
    map_from_entries,
    percentile,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from starcast.evaluation.trials import (
    STAGES,
    TEST,
    TRAIN,
    SplitCells,
    Trial,
    aggregate_cells,
    build_trial_cells,
)
from starcast.functions.dates import is_valid_epoch, utc_date
from starcast.functions.metrics import TARGET_RMSE
from starcast.functions.ratings import genre_key, hashed_uniform, assign_fold
from starcast.models.additive import (
    DEFAULT_LAMBDAS,
    ZERO_LAMBDAS,
    Lambdas,
    sum_totals,
    aggregate_ratings,
)
from starcast.operators.splits import HOLDOUT_FRACTION, holdout_split
from starcast.session import run_concurrently
from starcast.toolkit.joins import LookupJoiner, lookup_join
from starcast.toolkit.reshape import union_all, build_summary_table
from starcast.toolkit.scratch import leaves_only_result, materialize
from starcast.toolkit.sizing import repartition_if_small

# Each seed adds aggregate columns, and Spark disables whole-stage codegen above 100 columns.
SEEDS_PER_PASS = 8
_BOOTSTRAP_GROUPS = 4_096
_LARGEST_BOOTSTRAP_WEIGHT = 12


def compute_final_errors(
    cells: SplitCells, lambdas: Lambdas = DEFAULT_LAMBDAS
) -> DataFrame:
    """Return `n` and `rmse` for each non-empty `dataset`, using the model fitted on the training set."""
    return compute_errors_by_stage(cells, lambdas, stages=["gf"]).drop("stage")


def compute_errors_by_stage(
    cells: SplitCells, lambdas: Lambdas = ZERO_LAMBDAS, stages: Sequence[str] = STAGES
) -> DataFrame:
    """Return `n` and `rmse` for each non-empty `dataset`, using the model terms up to each `stage`."""
    metrics = [
        {
            "stage": stage,
            "dataset": dataset,
            "n": cells.trial.n(subset),
            "rmse": cells.trial.rmse(subset, lambdas, stage),
        }
        for stage in stages
        for subset, dataset in cells.datasets.items()
    ]
    return build_summary_table(cells.rows, metrics).filter(col("n") > 0)


def compute_overfit_gaps(
    cells: SplitCells, lambdas: Lambdas = ZERO_LAMBDAS, stages: Sequence[str] = STAGES
) -> DataFrame:
    """Return `train_rmse`, `test_rmse` and their `gap` per `stage`. A stage that widens the gap is overfitting."""
    metrics = [
        {"stage": stage}
        | {
            f"{subset}_rmse": cells.trial.rmse(subset, lambdas, stage)
            for subset in (TRAIN, TEST)
        }
        for stage in stages
    ]
    return build_summary_table(cells.rows, metrics).withColumn(
        "gap", col("test_rmse") - col("train_rmse")
    )


def evaluate_against_target(
    cells: SplitCells, lambdas: Lambdas = DEFAULT_LAMBDAS, target: float = TARGET_RMSE
) -> DataFrame:
    """Return the test RMSE, its error band (2 * RMSE), its ratio to the mean rating, and whether it is below `target`."""
    rmse = cells.trial.rmse(TEST, lambdas)
    metrics = {
        "rmse": rmse,
        "error_band": 2 * rmse,
        "cv": rmse / cells.trial.mean_rating(TEST),
        "target": target,
        "meets_target": rmse < target,
    }
    return build_summary_table(cells.rows, [metrics]).filter(col("rmse").isNotNull())


def cross_validate(
    ratings: DataFrame,
    movies: DataFrame,
    num_folds: int = 5,
    lambdas: Lambdas = DEFAULT_LAMBDAS,
) -> DataFrame:
    """Run k-fold cross-validation. All folds share the same scans and shuffles."""
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {num_folds}")
    trials = [Trial(col("fold") == fold, label=fold) for fold in range(num_folds)]
    cells = build_trial_cells(
        ratings.withColumn("fold", assign_fold(num_folds)), movies, trials
    )
    metrics = [
        {
            "fold": trial.label,
            "n_train": trial.n(TRAIN),
            "n_test": trial.n(TEST),
            "train_rmse": trial.rmse(TRAIN, lambdas),
            "test_rmse": trial.rmse(TEST, lambdas),
        }
        for trial in trials
    ]
    return build_summary_table(cells, metrics).filter(
        (col("n_train") > 0) & (col("n_test") > 0)
    )


def evaluate_seed_stability(
    ratings: DataFrame,
    movies: DataFrame,
    seeds: Sequence[int],
    fraction: float = HOLDOUT_FRACTION,
    lambdas: Lambdas = DEFAULT_LAMBDAS,
    target: float = TARGET_RMSE,
) -> DataFrame:
    """Repeat the holdout split and the fit for each seed, to measure the sampling variability of the RMSE.

    Seeds are evaluated in batches of up to SEEDS_PER_PASS that share scans and shuffles.
    """

    @leaves_only_result
    def evaluate_batch(seed_batch: tuple[int, ...]) -> DataFrame:
        cells = SplitCells.of(holdout_split(ratings, fraction, seed_batch), movies)
        metrics = [
            {
                "seed": seed,
                "n_train": trial.n(TRAIN),
                "n_validation": trial.n(TEST),
                "rmse": trial.rmse(TEST, lambdas),
            }
            for seed, trial in zip(seed_batch, cells.trials)
        ]
        return build_summary_table(cells.rows, metrics)

    batches = [
        tuple(seeds)[start : start + SEEDS_PER_PASS]
        for start in range(0, len(seeds), SEEDS_PER_PASS)
    ]
    return union_all(
        run_concurrently(ratings.sparkSession, evaluate_batch, batches)
    ).withColumn("meets_target", col("rmse") < target)


def backtest_by_year(
    ratings: DataFrame, movies: DataFrame, lambdas: Lambdas = DEFAULT_LAMBDAS
) -> DataFrame:
    """Run an expanding-window backtest, evaluating each UTC year with a model fitted on all earlier years.

    Movie means come from cumulative yearly sums. User-level effects are only needed for users active
    in the test year, so a rating is replicated for its user's later active years, not for every year.
    It is shuffled as one row with an array of movie means for those years, and exploded after the last shuffle.
    """
    year = col("year")
    test_year = col("test_year")
    dated_ratings = ratings.filter(is_valid_epoch()).select(
        "user_id", "movie_id", "rating", F.year(utc_date()).alias("year")
    )
    dated_ratings = materialize(repartition_if_small(dated_ratings))
    movie_years = materialize(aggregate_ratings(dated_ratings, "movie_id", "year"))
    # Valid dates span 8,030 years, which bounds the size of every list, window and broadcast of years here.
    years = [row.year for row in movie_years.select("year").distinct().collect()]
    global_means = broadcast(
        _aggregate_prior_years(sum_totals(movie_years, ["year"]), years).toDF(
            "test_year", "n_train", "br"
        )
    )
    means_by_year = map_from_entries(collect_list(struct("test_year", "mean"))).alias(
        "means"
    )
    per_movie = materialize(
        _aggregate_prior_years(movie_years, years, "movie_id")
        .groupBy("movie_id")
        .agg(means_by_year)
    )
    user_years = materialize(
        dated_ratings.groupBy("user_id").agg(
            sort_array(collect_set("year")).alias("years")
        )
    )

    enriched = lookup_join(dated_ratings, "user_id", user_years).withColumn(
        "years", F.filter("years", lambda y: y >= year)
    )
    enriched = LookupJoiner(dated_ratings, "movie_id")(
        enriched, movies.select("movie_id", "genres"), per_movie
    )
    enriched = enriched.withColumns(
        {
            "genre_key": genre_key(),
            "means": transform("years", lambda y: col("means")[y]),
        }
    )
    trial = Trial(year == test_year)

    def add_baselines(df: DataFrame) -> DataFrame:
        exploded = df.select(
            "*", inline(arrays_zip("years", "means")).alias("test_year", "mean")
        )
        baselines = {
            trial.name("br"): col("br"),
            trial.name("level"): coalesce("mean", "br"),
        }
        return exploded.join(global_means, "test_year").withColumns(baselines)

    errors = (
        aggregate_cells(
            dated_ratings, enriched, add_baselines, [trial], by=["test_year"]
        )
        .groupBy("test_year")
        .agg(
            trial.n(TEST).alias("n_test"),
            trial.rmse(TEST, lambdas).alias("rmse"),
            trial.rmse(TEST, lambdas, "br").alias("baseline_rmse"),
        )
    )
    return errors.join(global_means, "test_year").select(
        "test_year", "n_train", "n_test", "rmse", "baseline_rmse"
    )


def _aggregate_prior_years(
    yearly_totals: DataFrame, years: list[int], *keys: str
) -> DataFrame:
    """Return the count `n` and `mean` of all earlier ratings per key and `test_year`, where any exist."""
    window = Window.partitionBy(*keys).orderBy("year")
    n, total = (F.sum(name).over(window) for name in ("n", "total"))
    cumulative = yearly_totals.withColumns(
        {"n": n, "mean": total / n, "until": lead("year").over(window)}
    )
    test_years = F.filter(
        lit(years).cast("array<int>"),
        lambda y: (y > col("year")) & (y <= coalesce("until", y)),
    )
    return materialize(
        cumulative.select(*keys, explode(test_years).alias("test_year"), "n", "mean")
    )


def bootstrap_confidence_interval(
    cells: SplitCells,
    lambdas: Lambdas = DEFAULT_LAMBDAS,
    confidence: float = 0.95,
    replicates: int = 2_000,
    seed: int = 1,
) -> DataFrame:
    """Estimate a confidence interval for the test RMSE by resampling users, without refitting.

    Uses the bucketed Poisson bootstrap (Chamandy et al. 2012, Estimating Uncertainty for
    Massive Data Streams). Users are aggregated into random buckets whose totals preserve the
    user-level sampling variance, so the cost of the replicates does not grow with the data.
    """
    trial = cells.trial
    n = col("n")
    total = col("total")
    user_totals = (
        cells.rows.groupBy("user_id")
        .agg(
            trial.n(TEST).alias("n"),
            F.sum(trial.squared_error(TEST, lambdas)).alias("total"),
        )
        .filter(n > 0)
    )
    bucket = pmod(xxhash64(lit(seed), "user_id"), lit(_BOOTSTRAP_GROUPS)).alias("group")
    buckets = user_totals.groupBy(bucket).agg(
        count("*").alias("users"), F.sum(n).alias("n"), F.sum(total).alias("total")
    )

    is_original = col("replicate") == 0
    resampled = (
        buckets.repartition(
            buckets.sparkSession.sparkContext.defaultParallelism, "group"
        )
        .withColumn("replicate", explode(sequence(lit(0), lit(replicates))))
        .withColumn("chance", hashed_uniform(lit(seed), "group", "replicate"))
        .withColumn(
            "weight",
            when(is_original, 1).otherwise(_poisson_inverse_cdf(col("chance"))),
        )
    )
    rmse = sqrt(try_divide(F.sum(col("weight") * total), F.sum(col("weight") * n)))
    replicate_errors = resampled.groupBy("replicate").agg(
        F.sum("users").alias("users"), rmse.alias("rmse")
    )
    tail_prob = (1 - confidence) / 2
    return replicate_errors.agg(
        coalesce(F.max("users"), lit(0)).alias("n_users"),
        F.max(when(is_original, col("rmse"))).alias("rmse"),
        percentile(when(~is_original, col("rmse")), tail_prob).alias("rmse_low"),
        percentile(when(~is_original, col("rmse")), 1 - tail_prob).alias("rmse_high"),
    )


def _poisson_inverse_cdf(uniform: Column) -> Column:
    """Convert a uniform sample to a Poisson(1) count by inverse transform sampling."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(k) for k in range(_LARGEST_BOOTSTRAP_WEIGHT)
    )
    return sum((uniform >= threshold).cast("int") for threshold in cdf)
