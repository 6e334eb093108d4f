"""Brute-force reference implementations, in pandas and plain Python, of logic that SQL cannot express."""

import io
import re
import zipfile
import zlib

import numpy as np
import pandas as pd

from starcast.plans import common_sql
from tests.helpers import run_sql


def load_valid_ratings(data_dir):
    """Load the valid ratings with their genres."""
    return run_sql(
        data_dir,
        common_sql.build_statement(common_sql.STORED_CTE, "SELECT * FROM stored"),
    ).to_pandas()


def load_scored_feed(data_dir):
    """Load the feed's ratings with the terms of the standard model."""
    return run_sql(
        data_dir,
        common_sql.build_statement(common_sql.SCORED_FEED_CTES, "SELECT * FROM scored"),
    ).to_pandas()


def rmse(errors):
    """Return the root mean squared error."""
    return float(np.sqrt(np.mean(np.square(errors))))


def single_genres(genres):
    """Return the sorted, distinct genres in a pipe-delimited string."""
    return sorted(set((genres or "").split("|")) - {""})


def build_user_genre_matrix(ratings):
    """Build a matrix of regularized mean residuals with one row per user and one column per genre."""

    def regularized_mean(groups):
        return groups.sum() / (5 + groups.size())

    deviation = ratings.rating - ratings.groupby("movie_id").rating.transform("mean")
    residual = deviation - ratings.user_id.map(
        regularized_mean(deviation.groupby(ratings.user_id))
    )
    exploded_df = ratings.assign(
        left=residual, genre=ratings.genres.map(single_genres)
    ).explode("genre")
    return (
        regularized_mean(exploded_df.groupby(["user_id", "genre"]).left)
        .unstack()
        .reindex(ratings.user_id.unique())
        .fillna(0.0)
    )


def build_movie_feature_matrix(ratings):
    """Build a matrix with one row per movie, holding its mean rating and multi-hot encoded genres."""
    movies = ratings.groupby("movie_id").agg(
        level=("rating", "mean"), genres=("genres", "first")
    )
    genre_flags = pd.DataFrame(
        [dict.fromkeys(single_genres(genres), 1.0) for genres in movies.genres],
        movies.index,
    )
    return movies[["level"]].join(genre_flags.fillna(0.0))


def components(ratings):
    """Find connected components by breadth-first search.

    Return rows of (node type, id, component's lowest movie id, component's rating count).
    """
    neighbors = _find_partners(ratings)
    rows = []
    visited = set()
    rating_counts = ratings.movie_id.value_counts()
    for start in neighbors:
        if start in visited:
            continue
        component, frontier = set(), {start}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - component
        visited |= component
        movie_ids = [
            node_id for node_type, node_id in component if node_type == "movie"
        ]
        summary = min(movie_ids), int(rating_counts[movie_ids].sum())
        rows += [(*node, *summary) for node in component]
    return rows


def core(ratings, min_degree):
    """Find the k-core by iterative pruning. Return rows of (node type, id, degree in the core, total degree)."""
    neighbors = _find_partners(ratings)
    core_nodes = set(neighbors)
    while low_degree_nodes := {
        node for node in core_nodes if len(neighbors[node] & core_nodes) < min_degree
    }:
        core_nodes -= low_degree_nodes
    return [
        (*node, len(neighbors[node] & core_nodes), len(neighbors[node]))
        for node in core_nodes
    ]


def extract_archive_lines(archives):
    """Return rows of (archive id, member name, line number, line) from (id, ZIP content) pairs."""
    rows = []
    for archive_id, content in archives:
        try:
            archive = zipfile.ZipFile(io.BytesIO(content or b""))
            member_names = [
                name
                for name in archive.namelist()
                if name.split("/")[-1] in ("ratings.dat", "movies.dat")
            ]
            texts = {
                name: archive.read(name).decode(errors="replace")
                for name in member_names
            }
        except (zipfile.BadZipFile, zlib.error):
            continue
        for name, text in texts.items():
            lines = re.split(r"\r\n|\r|\n", text)
            rows += [
                (archive_id, name, *line)
                for line in enumerate(lines if lines[-1] else lines[:-1], start=1)
            ]
    return rows


def _find_partners(ratings):
    neighbors = {}
    for user_id, movie_id in zip(ratings.user_id.tolist(), ratings.movie_id.tolist()):
        neighbors.setdefault(("user", user_id), set()).add(("movie", movie_id))
        neighbors.setdefault(("movie", movie_id), set()).add(("user", user_id))
    return neighbors
