"""Data profiling for the rating log: size, data quality and key distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    sqrt,
    when,
    xxhash64,
    year,
)

from starcast.functions.catalog import release_year
from starcast.functions.dates import is_valid_epoch, utc_date
from starcast.functions.metrics import null_to_zero
from starcast.functions.ratings import (
    CELL_KEY,
    RATING_COLUMNS,
    genre_key,
    is_valid_rating,
    is_on_rating_scale,
    user_genre_key,
)
from starcast.operators.enrich import with_genre_key
from starcast.toolkit.joins import KeyedAggregator, lookup_join
from starcast.toolkit.reshape import union_all, build_summary_table
from starcast.toolkit.scratch import materialize

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_columns(ratings: DataFrame, movies: DataFrame | None) -> DataFrame:
    """Return the data type, null count and exact distinct count of each ratings and catalog column.

    Null counts as a distinct value. Catalog columns have one value per movie, so they are aggregated
    over movies weighted by rating count, which avoids joining long strings onto the ratings.
    """
    weight = col("weight")
    source_by_column = dict.fromkeys(
        ratings.columns, ratings.withColumn("weight", lit(1))
    )
    if movies is not None:
        rated_movies = (
            ratings.groupBy("movie_id")
            .agg(count("*").alias("weight"))
            .join(movies, "movie_id", "left")
        )
        source_by_column |= dict.fromkeys(movies.columns, materialize(rated_movies))
    profiles = [
        source.groupBy(name)
        .agg(F.sum(weight).alias("weight"))
        .agg(
            lit(name).alias("column_name"),
            lit(source.schema[name].dataType.simpleString()).alias("data_type"),
            null_to_zero(F.sum(weight)).alias("n_rows"),
            lit(len(source_by_column)).alias("n_columns"),
            null_to_zero(F.sum(when(col(name).isNull(), weight))).alias("n_null"),
            count("*").alias("n_distinct"),
        )
        for name, source in source_by_column.items()
    ]
    return union_all(profiles)


def invalid_rating_conditions() -> dict[str, Column]:
    """Return the conditions that make a rating row invalid, keyed by check name."""
    null_checks = {f"null_{name}": col(name).isNull() for name in RATING_COLUMNS}
    return {
        **null_checks,
        "off_scale": col("rating").isNotNull() & ~is_on_rating_scale(col("rating")),
    }


def run_quality_checks(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count rows per `check_name`, covering each validation error and three warnings on valid rows."""
    is_valid, n = is_valid_rating(), col("n")
    row_checks = {
        "total": lit(True),
        **invalid_rating_conditions(),
        "invalid": ~is_valid,
        "valid": is_valid,
    }
    movie_counts = (
        ratings.filter(is_valid)
        .groupBy(*RATING_COLUMNS)
        .agg(count("*").alias("n"))
        .groupBy("user_id", "movie_id")
        .agg(F.sum(n).alias("n"), count("*").alias("distinct_rows"))
        .groupBy("movie_id")
        .agg(
            F.sum(n).alias("n"),
            F.sum("distinct_rows").alias("distinct_rows"),
            count("*").alias("pairs"),
        )
        .join(
            movies.select("movie_id", lit(True).alias("catalogued")), "movie_id", "left"
        )
    )
    warnings = {
        "uncatalogued": when(col("catalogued").isNull(), n),
        "repeated_row": n - col("distinct_rows"),
        "repeated_pair": n - col("pairs"),
    }
    check_counts = [
        {"check_name": name, "n": count_if(condition)}
        for name, condition in row_checks.items()
    ]
    warning_counts = [
        {"check_name": name, "n": null_to_zero(F.sum(n_rows))}
        for name, n_rows in warnings.items()
    ]
    return union_all(
        [
            build_summary_table(ratings, check_counts),
            build_summary_table(movie_counts, warning_counts),
        ]
    )


def coverage_by_movie(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Reconcile ratings with the catalog, labeling each movie `rated`, `unrated` or `uncatalogued`."""
    movie_stats = ratings.groupBy("movie_id").agg(
        count("*").alias("n"),
        count_distinct("user_id").alias("n_users"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    status = (
        when(col("n").isNull(), "unrated")
        .when(col("catalogued"), "rated")
        .otherwise("uncatalogued")
    )
    return movie_stats.join(
        movies.select("movie_id", lit(True).alias("catalogued")), "movie_id", "full"
    ).select(
        "movie_id",
        status.alias("status"),
        null_to_zero("n").alias("n"),
        null_to_zero("n_users").alias("n_users"),
        "first_rated_at",
        "last_rated_at",
    )


def support_histogram(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return a histogram of rating counts per movie, user and user-genre key, in power-of-two buckets."""
    groupings = {
        "movie": ratings.groupBy("movie_id"),
        "user": ratings.groupBy("user_id"),
        "guk": with_genre_key(ratings, movies).groupBy(*CELL_KEY),
    }
    key_counts = union_all(
        [
            grouped.count().select(lit(name).alias("key_type"), "count")
            for name, grouped in groupings.items()
        ]
    )
    bucket_start = call_function(
        "shiftleft", lit(1).cast("long"), length(F.bin("count")) - 1
    )
    return (
        key_counts.groupBy("key_type", bucket_start.alias("support_from"))
        .agg(count("*").alias("n_keys"), F.sum("count").alias("n_ratings"))
        .withColumn(
            "rating_share",
            col("n_ratings") / F.sum("n_ratings").over(Window.partitionBy("key_type")),
        )
    )


def find_most_frequent_guk(ratings: DataFrame, movies: DataFrame) -> str | None:
    """Return the user-genre key with the most ratings, breaking ties by ascending code point order."""
    key_counts = KeyedAggregator(ratings, "user_id")(
        with_genre_key(ratings, movies), lambda df: df.groupBy(*CELL_KEY).count()
    )
    top_row = (
        key_counts.withColumn("guk", user_genre_key("genre_key"))
        .orderBy(desc("count"), "guk")
        .first()
    )
    return top_row and top_row.guk


def release_year_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating mean and standard deviation by release year (-1 if unknown) and UTC rating year."""
    rating = col("rating")
    movie_year_totals = (
        ratings.filter(is_valid_epoch())
        .groupBy("movie_id", year(utc_date()).alias("rating_year"))
        .agg(
            count("*").alias("n"),
            F.sum(rating).alias("total"),
            F.sum(rating * rating).alias("squares"),
        )
    )
    mean = F.sum("total") / F.sum("n")
    return (
        movie_year_totals.join(
            movies.select("movie_id", release_year().alias("released")),
            "movie_id",
            "left",
        )
        .groupBy(coalesce("released", lit(-1)).alias("release_year"), "rating_year")
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_movies"),
            mean.alias("mean_rating"),
            sqrt(F.abs(F.sum("squares") / F.sum("n") - mean * mean)).alias("sd_rating"),
        )
    )


def estimate_distinct_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate distinct key counts per UTC year, and for `all` by merging the yearly HyperLogLog sketches."""
    keys = {
        "n_users": col("user_id"),
        "n_movies": col("movie_id"),
        "n_genres": xxhash64(col("genres").isNull(), "genres"),
        "n_guks": xxhash64("user_id", genre_key()),
    }
    yearly_sketches = (
        lookup_join(
            ratings.filter(is_valid_epoch()),
            "movie_id",
            movies.select("movie_id", "genres"),
        )
        .groupBy(year(utc_date()).alias("year"))
        .agg(
            count("*").alias("n"),
            *(
                hll_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in keys.items()
            ),
        )
    )
    return (
        yearly_sketches.withColumn(
            "time_span", explode(array(col("year").cast("string"), lit("all")))
        )
        .groupBy("time_span")
        .agg(
            F.sum("n").alias("n"),
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in keys),
        )
    )


def find_heavy_hitter_movies(ratings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the movies with at least `min_share` of all ratings, without shuffling the long tail.

    A frequent-items sketch yields at most 2 / `min_share` candidates with no false negatives, and a
    second scan counts only those. All other movies form one group, so they still count toward the total.
    """
    [candidate_ids] = ratings.freqItems(["movie_id"], min_share / 2).first()
    candidate_id = when(col("movie_id").isin(candidate_ids), col("movie_id"))
    return (
        ratings.groupBy(candidate_id.alias("movie_id"))
        .agg(count("*").alias("n_estimate"))
        .withColumn("n_total", F.sum("n_estimate").over(Window.partitionBy()))
        .filter(
            col("movie_id").isNotNull()
            & (col("n_estimate") / col("n_total") >= min_share)
        )
    )
