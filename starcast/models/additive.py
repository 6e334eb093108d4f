"""Additive rating model: a global mean plus sequentially fitted effects.

Each effect is a table with one coefficient per key: the regularized mean of the residuals from
the preceding terms. The standard model is

    forecast = br + mf[movie] + uf[user] + gf[user, genre string]

Keys not seen during fitting contribute 0, and forecasts are not clamped to the rating scale.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    raise_error,
    row_number,
    when,
)

from starcast.functions.metrics import is_missing, null_to_zero, residual, shrunk_mean
from starcast.functions.ratings import CELL_KEY, genre_key
from starcast.session import run_concurrently, create_small_df
from starcast.sources.buckets import read_bucketed, write_bucketed
from starcast.sources.tables import VersionStore
from starcast.toolkit.files import Folder
from starcast.toolkit.joins import (
    BucketedLookupJoiner,
    LookupJoiner,
    KeyedAggregator,
    lookup_join,
)
from starcast.toolkit.reshape import union_all
from starcast.toolkit.scratch import materialize


@dataclass(frozen=True)
class Effect:
    """A model term, defined by its output column name, non-null key columns and shrinkage (lambda)."""

    name: str
    keys: tuple[str, ...]
    shrinkage: float = 0.0

    def __post_init__(self):
        if not self.shrinkage >= 0:
            raise ValueError(
                f"The shrinkage of {self.name} must be 0 or more, not {self.shrinkage}"
            )

    def fit(self, residuals: DataFrame) -> DataFrame:
        """Fit the coefficient table from residual counts `n` and sums `total` at any finer granularity."""
        coefficient = shrunk_mean(col("total"), col("n"), self.shrinkage).alias(
            self.name
        )
        return materialize(
            sum_totals(residuals, self.keys).select(*self.keys, "n", coefficient)
        )


@dataclass(frozen=True)
class Lambdas:
    """Shrinkage parameters for the standard model's user and user-genre effects."""

    user: float = 5.0
    guk: float = 5.0

    def __post_init__(self):
        if not (self.user >= 0 and self.guk >= 0):
            raise ValueError(
                f"The shrinkage of uf and gf must be 0 or more, not {self.user} and {self.guk}"
            )

    def effects(self) -> tuple[Effect, Effect, Effect]:
        """Return the standard model's effects in fitting order. The movie effect is never regularized."""
        return (
            Effect("mf", ("movie_id",)),
            Effect("uf", ("user_id",), self.user),
            Effect("gf", CELL_KEY, self.guk),
        )


DEFAULT_LAMBDAS = Lambdas()
ZERO_LAMBDAS = Lambdas(0.0, 0.0)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model. Each effect's table holds its keys, the row count `n` and its coefficient.

    In a loaded model, the effect tables listed in `bucketed` use bucketed joins and are not shuffled.
    """

    spark: SparkSession
    n: int
    mean: float | None
    effects: tuple[Effect, ...] = ()
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    bucketed: frozenset[str] = frozenset()

    @classmethod
    def of_totals(cls, totals: DataFrame) -> AdditiveModel:
        """Build a mean-only model from rating counts `n` and sums `total` at any granularity."""
        n, total = totals.agg(F.sum("n"), F.sum("total")).first()
        return cls(totals.sparkSession, n or 0, total / n if n else None)

    @property
    def br(self) -> Column:
        """The global mean, or null if the training data was empty."""
        return lit(self.mean).cast("double")

    @property
    def lambdas(self) -> Lambdas:
        """The shrinkage parameters used to fit a standard model."""
        shrinkage = {effect.name: effect.shrinkage for effect in self.effects}
        return Lambdas(shrinkage["uf"], shrinkage["gf"])

    def with_effect(self, effect: Effect, table: DataFrame) -> AdditiveModel:
        """Return a copy of the model with a fitted effect appended."""
        return replace(
            self,
            effects=(*self.effects, effect),
            tables={**self.tables, effect.name: table},
        )

    def up_to(self, name: str) -> AdditiveModel:
        """Return the model truncated after the named term. Later effects never change earlier ones."""
        names = ["br", *(effect.name for effect in self.effects)]
        return replace(self, effects=self.effects[: names.index(name)])

    def forecast_column(self) -> Column:
        """Return an expression that sums the term columns added by `forecast`."""
        return sum((null_to_zero(effect.name) for effect in self.effects), col("br"))

    def forecast(self, df: DataFrame, movies: DataFrame | None = None) -> DataFrame:
        """Add `br`, each effect (null for an unseen key) and `fcast_rating`.

        If `movies` is given, `genre_key` is looked up too. Otherwise `df` must contain every key column.
        """
        tables_by_keys: dict[tuple[str, ...], list[DataFrame]] = {}
        for effect in self.effects:
            table = self.tables[effect.name].select(*effect.keys, effect.name)
            tables_by_keys.setdefault(effect.keys, []).append(table)
        joined = df
        if movies is not None:
            movie_lookups = [
                movies.select("movie_id", "genres"),
                *tables_by_keys.pop(("movie_id",), []),
            ]
            joined = lookup_join(df, "movie_id", *movie_lookups).withColumn(
                "genre_key", genre_key()
            )
        for keys, tables in tables_by_keys.items():
            joiner_cls = (
                BucketedLookupJoiner
                if all(table.columns[-1] in self.bucketed for table in tables)
                else LookupJoiner
            )
            joined = joiner_cls(df if set(keys) & set(df.columns) else joined, keys)(
                joined, *tables
            )
        effect_cols = [effect.name for effect in self.effects]
        base_cols = [*df.columns, *(["genre_key"] if movies is not None else [])]
        return joined.select(*base_cols, self.br.alias("br"), *effect_cols).withColumn(
            "fcast_rating", self.forecast_column()
        )

    def score(self, ratings: DataFrame, movies: DataFrame | None = None) -> DataFrame:
        """Run `forecast`, fill the effects of unseen keys with 0 and add `resid` (rating minus forecast)."""
        filled_effects = {
            effect.name: null_to_zero(effect.name) for effect in self.effects
        }
        return self.forecast(ratings, movies).withColumns(
            {**filled_effects, "resid": residual()}
        )

    def extend(self, ratings: DataFrame, effects: Sequence[Effect]) -> AdditiveModel:
        """Fit additional effects, in order, on this model's residuals. `ratings` must contain all key columns.

        After each effect the residuals are aggregated by the keys that are still needed, so later
        effects process fewer rows.
        """
        model, n, total = self, col("n"), col("total")
        residuals = self.score(ratings).withColumns(
            {"n": lit(1), "total": col("resid")}
        )
        for index, effect in enumerate(effects[:-1]):
            required_keys = list(
                dict.fromkeys(
                    key
                    for pending_effect in effects[index:]
                    for key in pending_effect.keys
                )
            )
            totals = materialize(sum_totals(residuals, required_keys))
            model = model.with_effect(effect, effect.fit(totals))
            residuals = lookup_join(
                totals, effect.keys, model.tables[effect.name].drop("n")
            )
            residuals = residuals.withColumn(
                "total", total - n * null_to_zero(effect.name)
            )
        return (
            model.with_effect(effects[-1], effects[-1].fit(residuals))
            if effects
            else model
        )

    def coefficients(self) -> DataFrame:
        """Return all coefficients as one table with columns `effect`, `effect_key`, `n` and `coefficient`."""
        schema = "effect string, effect_key string, n bigint, coefficient double"
        mean_df = create_small_df(
            self.spark, [("br", "", self.n, self.mean)] if self.n else [], schema
        )
        effect_dfs = [
            self.tables[effect.name].select(
                lit(effect.name), concat_ws(" ", *effect.keys), "n", effect.name
            )
            for effect in self.effects
        ]
        return union_all(
            [mean_df, *(table.toDF(*mean_df.columns) for table in effect_dfs)]
        )

    def save(
        self, folder: str, label: str = "fitted", n_buckets: int | None = None
    ) -> None:
        """Save the model as a new version in `folder`. Readers see the previous version until the write completes.

        User-level effect tables grow with the ratings, so they are bucketed by their keys.
        """

        def write_effect(effect: Effect) -> dict:
            table = self.tables[effect.name]
            path = f"{target.path}/{effect.name}"
            if "user_id" not in effect.keys:
                table.write.parquet(path)
                return asdict(effect)
            layout = {
                "n_buckets": write_bucketed(table, path, effect.keys, n_buckets),
                "schema": table.schema.toDDL(),
            }
            return {**asdict(effect), "layout": layout}

        with VersionStore(self.spark, folder).add(label) as target:
            effect_specs = run_concurrently(self.spark, write_effect, self.effects)
            target.write_json(
                "model.json", {"n": self.n, "mean": self.mean, "effects": effect_specs}
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> AdditiveModel:
        """Load the latest model version from `folder`."""
        source = Folder(spark, VersionStore(spark, folder).newest().path)
        metadata = source.read_json("model.json")
        bucketed = frozenset(
            spec["name"] for spec in metadata["effects"] if "layout" in spec
        )
        model = cls(spark, metadata["n"], metadata["mean"], bucketed=bucketed)
        for spec in metadata["effects"]:
            effect = Effect(spec["name"], tuple(spec["keys"]), spec["shrinkage"])
            path = f"{source.path}/{spec['name']}"
            layout = spec.get("layout")
            table = (
                read_bucketed(spark, path, effect.keys, **layout)
                if layout
                else spark.read.parquet(path)
            )
            model = model.with_effect(effect, table)
        return model


def fit_effects(ratings: DataFrame, effects: Sequence[Effect]) -> AdditiveModel:
    """Fit the global mean and an ordered list of effects. `ratings` must contain all their key columns."""
    return AdditiveModel.of_totals(aggregate_ratings(ratings)).extend(ratings, effects)


def fit_movie_effects(ratings: DataFrame) -> AdditiveModel:
    """Fit `br + mf`."""
    return fit_from_movie_totals(materialize(aggregate_ratings(ratings, "movie_id")))


def fit_user_effects(
    ratings: DataFrame, shrinkage: float = DEFAULT_LAMBDAS.user
) -> AdditiveModel:
    """Fit `br + mf + uf`, which needs no movie catalog. The user table also keeps the residual sum `total`."""
    model = fit_movie_effects(ratings)
    users = sum_totals(compute_movie_residuals(ratings, model), ["user_id"])
    users = users.withColumn("uf", shrunk_mean(col("total"), col("n"), shrinkage))
    return model.with_effect(Effect("uf", ("user_id",), shrinkage), materialize(users))


def fit_standard_model(
    ratings: DataFrame, movies: DataFrame, lambdas: Lambdas = DEFAULT_LAMBDAS
) -> AdditiveModel:
    """Fit `br + mf + uf + gf`. Equivalent to `fit_effects`, but joins the ratings only once.

    A cell is one user's ratings for one genre string. Cells nest within users, so both user-level
    effects can be derived from the per-cell sums. The movie and cell tables keep their sums as
    `total` to support incremental updates.
    """
    model = fit_movie_effects(ratings)
    return with_cell_effects(
        model, aggregate_cell_residuals(ratings, model, movies), lambdas
    )


def fit_from_movie_totals(totals: DataFrame) -> AdditiveModel:
    """Fit `br + mf` from per-movie rating counts `n` and sums `total`."""
    model = AdditiveModel.of_totals(totals)
    table = totals.select(
        "movie_id", "n", "total", (col("total") / col("n") - model.br).alias("mf")
    )
    return model.with_effect(Effect("mf", ("movie_id",)), table)


def with_cell_effects(
    model: AdditiveModel, cells: DataFrame, lambdas: Lambdas
) -> AdditiveModel:
    """Add `uf` and `gf` to a model, fitted from per-cell residual counts `n` and sums `total`.

    Each task sorts all of its cells, so `cells` should be partitioned by user with `KeyedAggregator`.
    """
    _, user_effect, cell_effect = lambdas.effects()
    is_first = (
        row_number().over(Window.partitionBy("user_id").orderBy("genre_key")) == 1
    )
    fitted = materialize(
        compute_user_and_genre_effects(cells.withColumn("is_first", is_first), lambdas)
    )
    users = fitted.filter("is_first").select("user_id", col("user_n").alias("n"), "uf")
    return model.with_effect(user_effect, users).with_effect(
        cell_effect, fitted.select(*CELL_KEY, "n", "total", "gf")
    )


def compute_user_and_genre_effects(cells: DataFrame, lambdas: Lambdas) -> DataFrame:
    """Add `user_n`, `uf` and `gf` to cells that have a residual count `n` and sum `total`."""
    n, total = col("n"), col("total")
    return cells.withColumns(
        {
            "user_n": sum_over_user(n),
            "uf": shrunk_mean(sum_over_user(total), sum_over_user(n), lambdas.user),
        }
    ).withColumn("gf", shrunk_mean(total - n * col("uf"), n, lambdas.guk))


def sum_over_user(value: Column) -> Column:
    """Sum `value` over a user's cells. The window has one row per genre string, regardless of rating count."""
    return F.sum(value).over(Window.partitionBy("user_id"))


def compute_movie_residuals(
    ratings: DataFrame, model: AdditiveModel, movies: DataFrame | None = None
) -> DataFrame:
    """Add `n` = 1 and `total` = rating - br - mf to each rating, plus genre columns if `movies` is given."""
    lookups = [model.tables["mf"].select("movie_id", "mf")]
    new_cols = {"n": lit(1), "total": col("rating") - model.br - null_to_zero("mf")}
    if movies is not None:
        lookups.append(movies.select("movie_id", "genres"))
        new_cols["genre_key"] = genre_key()
    return lookup_join(ratings, "movie_id", *lookups).withColumns(new_cols)


def aggregate_cell_residuals(
    ratings: DataFrame, model: AdditiveModel, movies: DataFrame
) -> DataFrame:
    """Sum the output of `compute_movie_residuals` per cell."""
    return KeyedAggregator(ratings, "user_id")(
        compute_movie_residuals(ratings, model, movies),
        lambda df: sum_totals(df, CELL_KEY),
    )


def aggregate_ratings(ratings: DataFrame, *keys: str) -> DataFrame:
    """The count `n` and sum `total` of ratings per key. A missing rating stops the job."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("n"), F.sum(require_rating()).alias("total")
    )


def require_rating() -> Column:
    """Return the `rating` column, guarded so that a missing value fails the job."""
    rating = col("rating")
    error = raise_error(
        "Cannot fit on a missing rating; set invalid ratings aside first."
    )
    return when(is_missing(rating), error).otherwise(rating)


def sum_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the columns `n` and `total` per key."""
    return totals.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
