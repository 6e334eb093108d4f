"""Connected components of a graph whose edges have already been contracted to stars within each task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from starcast.llm.staging import stage
from starcast.llm.words import mix64
from starcast.toolkit.joins import lookup_join


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's connected component, given edges between zero-based node IDs."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def merge_stars(stars: DataFrame) -> DataFrame:
    """Merge overlapping stars and return each `node` with the `root` of its connected component.

    `stars` should be materialized. A star is a set of nodes that share a `root`, and a node in several
    stars creates edges between their roots. Each iteration contracts those edges to stars again, shrinking
    the graph by a constant factor in expectation, until every node has a single root.
    """
    levels = []
    while True:
        node_roots = stage(
            stars.groupBy("node").agg(
                F.min("root").alias("root"), F.max("root").alias("last")
            )
        )
        levels.append(node_roots.drop("last"))
        conflicts = node_roots.filter(col("root") != col("last")).select(
            "node", col("root").alias("first")
        )
        if conflicts.isEmpty():
            break
        edges = lookup_join(stars, "node", conflicts, how="inner").filter(
            col("root") != col("first")
        )
        stars = stage(
            _contract_to_stars(
                edges.select("first", "root").distinct().sortWithinPartitions("first"),
                len(levels),
            )
        )
    roots = levels.pop()
    for level in reversed(levels):
        joined = lookup_join(level, "root", roots.toDF("root", "further"))
        roots = stage(joined.select("node", coalesce("further", "root").alias("root")))
    return roots


def _contract_to_stars(edges: DataFrame, seed: int) -> DataFrame:
    def contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.concatenate(batch.columns)
            priorities = mix64(endpoints.view(np.uint64) + np.uint64(seed))
            _, first_indices, local_ids = np.unique(
                priorities, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes[
                        find_local_roots(len(nodes), *np.split(local_ids, 2))
                    ],
                }
            )

    return edges.mapInArrow(contract_batches, "node long, root long")
