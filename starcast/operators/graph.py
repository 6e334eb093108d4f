"""Graph algorithms on the bipartite user-movie graph, where each rating is an edge."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from starcast.toolkit.joins import LookupJoiner, lookup_join
from starcast.toolkit.reshape import union_all
from starcast.toolkit.scratch import materialize, release
from starcast.toolkit.sizing import with_reliable_size

LINKS_PER_TASK = 2_000_000
_FRAGILE_BELOW = 3
_NODE_KEYS = {"user": "user_id", "movie": "movie_id"}
_NODE = ["node_type", "node_id"]
_STEPS_PER_PRIORITY = 4


def connected_components(ratings: DataFrame) -> DataFrame:
    """Return the `component_id` (its lowest movie id) and `component_ratings` for each user and movie.

    Each user is first contracted into their lowest movie id, which leaves a much smaller movie-only graph.
    """
    users = materialize(
        ratings.groupBy("user_id").agg(
            F.min("movie_id").alias("node"), F.count("*").alias("n")
        )
    )
    links = lookup_join(ratings, "user_id", users.drop("n")).select(
        col("node").alias("a"), col("movie_id").alias("b")
    )
    movies = ratings.groupBy(col("movie_id").alias("node")).agg(F.count("*").alias("n"))
    movie_roots = materialize(
        _remap_roots(
            movies.withColumn("root", col("node")), _find_component_roots(links)
        )
    )

    components = materialize(
        movie_roots.groupBy("root").agg(
            F.min("node").alias("component_id"), F.sum("n").alias("component_ratings")
        )
    )
    nodes_by_type = {
        "user": lookup_join(users, "node", movie_roots.drop("n")).select(
            col("user_id").alias("node_id"), "root"
        ),
        "movie": movie_roots.select(col("node").alias("node_id"), "root"),
    }
    all_nodes = union_all(
        [
            df.withColumn("node_type", lit(node_type))
            for node_type, df in nodes_by_type.items()
        ]
    )
    return lookup_join(all_nodes, "root", components).select(
        *_NODE, "component_id", "component_ratings"
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Map each `node` that has an edge to the `root` of its component, using randomized contraction.

    Each iteration relabels every node with the highest-priority node among itself and its neighbors.
    This shrinks any graph, including long chains, by a constant factor in expectation (Bögeholz, Brand
    and Todor 2020, In-database connected component analysis). Priorities stay fixed for a few iterations,
    so a hub can acquire a high-priority label and then absorb all of its neighbors at once.
    """
    edges = _deduplicate_edges(links)
    label_mappings = []
    for step in count():
        endpoints = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
        candidates = endpoints.select("node", explode(array("a", "b")).alias("offer"))
        priority = xxhash64(lit(step // _STEPS_PER_PRIORITY), "offer")
        label_mappings.append(
            materialize(
                candidates.groupBy("node").agg(max_by("offer", priority).alias("root"))
            )
        )
        relabeled = edges
        for endpoint in ("a", "b"):
            relabeled = LookupJoiner(edges, endpoint)(
                relabeled, label_mappings[-1].toDF(endpoint, f"new_{endpoint}")
            )
        previous_edges = edges
        edges = _deduplicate_edges(
            relabeled.select(col("new_a").alias("a"), col("new_b").alias("b"))
        )
        release(previous_edges)
        if edges.isEmpty():
            break
    roots = label_mappings.pop()
    for mapping in reversed(label_mappings):
        roots = materialize(_remap_roots(mapping, roots))
    return roots


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    normalized = links.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(normalized.filter(col("a") != col("b")).distinct())


def _remap_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each row's `root` with its mapping in `roots`, leaving unmatched rows unchanged."""
    joined = lookup_join(rows, "root", roots.toDF("root", "further"))
    return joined.withColumn("root", coalesce("further", "root")).select(rows.columns)


def k_core(ratings: DataFrame, min_partners: int = 10) -> DataFrame:
    """Return the nodes of the k-core: the largest subgraph in which every degree is at least `min_partners`.

    Nodes below the minimum degree are removed with their edges until none remain. Each iteration
    processes only the edges of low-degree nodes, which are near or below that minimum. Each task peels
    its partition of those edges to a fixed point, so cascading removals rarely need an extra iteration.
    """
    links = materialize(ratings.select(*_NODE_KEYS.values()).distinct())
    all_nodes = nodes = materialize(_compute_degrees(links))
    degree = col("n_partners")
    while True:
        low_degree_nodes = nodes.filter(degree < _FRAGILE_BELOW * min_partners)
        n_below_min, n_candidate_links = low_degree_nodes.agg(
            count_if(degree < min_partners), F.sum(degree)
        ).first()
        if not n_below_min:
            return nodes.join(
                all_nodes.withColumnRenamed("n_partners", "n_partners_all"), _NODE
            )
        remaining_links = _peel(
            links,
            with_reliable_size(low_degree_nodes),
            n_candidate_links // LINKS_PER_TASK + 1,
            min_partners,
        )
        stale_dfs = [links] if nodes is all_nodes else [links, nodes]
        links = materialize(remaining_links)
        nodes = materialize(_compute_degrees(links))
        release(*stale_dfs)


def _compute_degrees(links: DataFrame) -> DataFrame:
    endpoints = [
        struct(lit(node_type).alias("node_type"), col(key).alias("node_id"))
        for node_type, key in _NODE_KEYS.items()
    ]
    return (
        links.select(inline(array(*endpoints)))
        .groupBy(_NODE)
        .agg(F.count("*").alias("n_partners"))
    )


def _peel(
    links: DataFrame, fragile: DataFrame, n_shares: int, min_partners: int
) -> DataFrame:
    """Return the edges left after peeling the low-degree (`fragile`) nodes in `n_shares` partitions.

    Each task sees only its own removals, so it never underestimates a degree or removes too many edges.
    """
    with_degrees = links
    for node_type, key in _NODE_KEYS.items():
        degrees = (
            fragile.filter(col("node_type") == node_type)
            .select("node_id", "n_partners")
            .toDF(key, node_type)
        )
        with_degrees = LookupJoiner(links, key)(with_degrees, degrees)

    def peel_partition(partition: pa.Table) -> pa.Table:
        return partition.select(list(_NODE_KEYS.values())).filter(
            _k_core_edge_mask(partition, min_partners)
        )

    low_degree_id = coalesce(
        *(
            when(col(node_type).isNotNull(), col(key))
            for node_type, key in _NODE_KEYS.items()
        )
    )
    partitions = with_degrees.filter(low_degree_id.isNotNull()).groupBy(
        pmod(xxhash64(low_degree_id), lit(n_shares))
    )
    remaining_links = partitions.applyInArrow(peel_partition, links.schema)
    return (
        with_degrees.filter(low_degree_id.isNull())
        .select(links.columns)
        .unionByName(remaining_links)
    )


def _k_core_edge_mask(links: pa.Table, min_partners: int) -> np.ndarray:
    """Return a boolean mask of the edges left after peeling.

    Each iteration visits only the edges of nodes whose degree has just dropped below `min_partners`.
    """
    user_idx, movie_idx = (
        np.unique(links[key].to_numpy(), return_inverse=True)[1]
        for key in _NODE_KEYS.values()
    )
    endpoints = np.column_stack([user_idx, user_idx.max() + 1 + movie_idx])
    degrees = np.zeros(endpoints.max() + 1, np.int64)
    degrees[endpoints] = np.column_stack(
        [links[node_type].fill_null(np.iinfo(np.int64).max) for node_type in _NODE_KEYS]
    )
    link_counts = np.bincount(endpoints.ravel())
    links_by_node = np.argsort(endpoints.ravel()) // 2
    end_offsets = np.cumsum(link_counts)
    keep_mask = np.ones(len(links), bool)
    frontier = np.flatnonzero(degrees < min_partners)
    while len(frontier):
        positions = np.arange(link_counts[frontier].sum()) + np.repeat(
            end_offsets[frontier] - np.cumsum(link_counts[frontier]),
            link_counts[frontier],
        )
        removed_links = np.unique(links_by_node[positions])
        affected, decrements = np.unique(
            endpoints[removed_links[keep_mask[removed_links]]], return_counts=True
        )
        keep_mask[removed_links] = False
        frontier = affected[
            (degrees[affected] >= min_partners)
            & (degrees[affected] - decrements < min_partners)
        ]
        degrees[affected] -= decrements
    return keep_mask
