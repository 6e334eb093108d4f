"""Exact Jaccard set similarity join using recursive Voronoi partitioning.

Each member of a region is a `node` with its `shingles`, duplicate count (`copies`) and `marks`. Two
members that share a mark are compared elsewhere or already known to match, so each pair is evaluated once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from starcast.llm.components import find_local_roots
from starcast.llm.crowds import split_dense_regions, estimate_tiled_shuffle_cost
from starcast.llm.shingles import Similarity, sets_from_arrow, compute_pairwise_overlaps
from starcast.llm.staging import group_in_tasks, stage, total
from starcast.llm.voronoi import (
    MAX_CELL_FRACTION,
    PIVOT_CANDIDATES,
    FLOAT_TOLERANCE,
    cells,
    join_region,
)
from starcast.toolkit.joins import lookup_join
from starcast.toolkit.ordering import top_k_per_group
from starcast.toolkit.reshape import union_all

# In-memory join budget per task. A member's weight is its shingle count plus MEMBER_WEIGHT, which also caps the row count.
TASK_WEIGHT = 3 << 19
MEMBER_WEIGHT = 1_024
# A dense region is tiled directly if its shuffle replication factor is at most this.
FEW_TILES = 4
_MEMBER = ["region", "node", "copies", "weight", "marks", "shingles"]


def metric_join(
    members: DataFrame,
    similarity: Similarity,
    count_links: bool,
    task_weight: int = TASK_WEIGHT,
) -> DataFrame:
    """Self-join each region. Output rows map a `node` to a `root` in its component, with a partial `n_links` count.

    Regions too large for one task are split recursively by pivots. A region that does not shrink, such
    as a dense cluster of near-duplicates, is split into tiles. Members close to the pivot are `inner`:
    the triangle inequality guarantees they are connected, so they are only compared with outer members.
    Without `count_links`, `n_links` is incomplete: more members are inner, and large dense regions are
    split by their members' differences instead of being tiled.
    """
    weighted_df = members.withColumn(
        "weight", (size("shingles") + MEMBER_WEIGHT).cast("long")
    )
    level = weighted_df.select(
        *_MEMBER,
        lit(False).alias("inner"),
        lit(None).cast("long").alias("parent_weight"),
    )
    level, ready_dfs, link_dfs = stage(level), [], []
    while not (oversized_df := _find_oversized_regions(level, task_weight)).isEmpty():
        sized_df = lookup_join(level, "region", oversized_df)
        needs_dense_split = (
            ~col("can_split") & lit(not count_links) & col("has_many_tiles")
        )
        to_tile_df = sized_df.filter(~col("can_split") & ~needs_dense_split)
        next_level_dfs = []
        if not count_links and not oversized_df.filter(needs_dense_split).isEmpty():
            dense_df = sized_df.filter(needs_dense_split).select(level.columns)
            star_edges_df, subregions_df, unsplit_df = split_dense_regions(
                dense_df, similarity, task_weight
            )
            link_dfs.append(star_edges_df.withColumn("n_links", lit(0).cast("long")))
            next_level_dfs.append(_to_dense_regions(subregions_df))
            unsplit_df = _to_dense_regions(unsplit_df)
            to_tile_df = to_tile_df.unionByName(
                lookup_join(
                    unsplit_df,
                    "region",
                    _find_oversized_regions(unsplit_df, task_weight),
                )
            )
        ready_dfs += [
            sized_df.filter(col("region_weight").isNull()),
            _split_into_tiles(to_tile_df, task_weight),
        ]
        if (
            estimated_tasks := total(oversized_df.filter("can_split"), "region_weight")
            / task_weight
        ):
            assigned_df = stage(
                _split(
                    sized_df.filter("can_split"),
                    similarity,
                    count_links,
                    task_weight,
                    estimated_tasks,
                )
            )
            link_dfs.append(_link_inner_members(assigned_df))
            next_level_dfs.append(assigned_df.drop("pivot"))
        if not next_level_dfs:
            break
        level = union_all(next_level_dfs)
    else:
        ready_dfs.append(level)

    partitioned_df = union_all([df.select(_MEMBER) for df in ready_dfs])
    regions = group_in_tasks(
        partitioned_df, ["region"], total(partitioned_df, "weight") / task_weight
    )
    joined_df = regions.applyInArrow(
        lambda region: _join(region, similarity), "node long, root long, n_links long"
    )
    return union_all([joined_df, *link_dfs])


def _find_oversized_regions(level: DataFrame, task_weight: int) -> DataFrame:
    weight = F.sum("weight")
    inner_weight = F.sum(col("weight") * col("inner").cast("int"))
    has_shrunk = coalesce(
        weight <= MAX_CELL_FRACTION * F.max("parent_weight"), lit(True)
    )
    regions_df = level.groupBy("region").agg(
        weight.alias("region_weight"),
        inner_weight.alias("inner_weight"),
        (has_shrunk & (2 * inner_weight < weight)).alias("can_split"),
        (
            estimate_tiled_shuffle_cost(weight, inner_weight, task_weight)
            > FEW_TILES * weight
        ).alias("has_many_tiles"),
    )
    return stage(regions_df.filter(col("region_weight") > task_weight))


def _append_mark(name: Column, condition: Column) -> Column:
    return when(condition, array_append("marks", xxhash64("region", name))).otherwise(
        col("marks")
    )


def _to_dense_regions(members: DataFrame) -> DataFrame:
    """Mark the inner members and set `parent_weight` to 0 so the region is not split by pivots again."""
    updated_cols = {
        "marks": _append_mark(lit("inner"), col("inner")),
        "parent_weight": lit(0).cast("long"),
    }
    return stage(members.withColumns(updated_cols))


def _split(
    members: DataFrame,
    similarity: Similarity,
    count_links: bool,
    task_weight: int,
    estimated_tasks: float,
) -> DataFrame:
    """Split oversized regions into Voronoi cells. A region's hash buckets share candidates, so they pick the same pivots."""
    n_buckets = ceil(col("region_weight") / task_weight)
    members_df = members.select(*_MEMBER, "region_weight")
    bucketed_df = members_df.withColumn("strip", pmod(xxhash64("node"), n_buckets))
    sample_df = top_k_per_group(
        members_df, ["region"], [xxhash64("region", "node"), "node"], PIVOT_CANDIDATES
    )
    replicated_df = sample_df.select(
        "region", explode(sequence(lit(0), n_buckets - 1)), "node", "shingles"
    )
    candidates_df = replicated_df.toDF("region", "strip", "node", "shingles")

    def assign_cells(bucket: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("node")
        cell_tables = []
        for cell in cells(
            sets_from_arrow(bucket["shingles"]),
            sets_from_arrow(candidates["shingles"]),
            similarity,
        ):
            # Sets within half the radius of the pivot match each other. Within the full radius, they match the pivot.
            is_close = (
                1 - cell.common / cell.union <= similarity.radius / 2 - FLOAT_TOLERANCE
            )
            cell_cols = {
                "pivot": candidates["node"].take(
                    pa.array([cell.pivot] * len(cell.members), pa.int64())
                ),
                "guest": cell.is_guest,
                "near": (
                    is_close
                    if count_links
                    else similarity.links(cell.common, cell.union)
                ),
            }
            cell_tables.append(
                pa.table(
                    {
                        **dict(
                            zip(bucket.column_names, bucket.take(cell.members).columns)
                        ),
                        **cell_cols,
                    }
                )
            )
        return pa.concat_tables(cell_tables)

    schema = f"{bucketed_df.schema.toDDL()}, pivot long, guest boolean, near boolean"
    grouped_members, grouped_candidates = (
        group_in_tasks(df, ["region", "strip"], estimated_tasks)
        for df in (bucketed_df, candidates_df)
    )
    assigned_df = grouped_members.cogroup(grouped_candidates).applyInArrow(
        assign_cells, schema
    )
    is_unmarked = (size("marks") == 0) & ~col("guest")
    return (
        assigned_df.withColumn(
            "inner", col("near") & (is_unmarked if count_links else lit(True))
        )
        .withColumn("region", xxhash64("region", "pivot"))
        .withColumn("marks", _append_mark(lit("guest"), col("guest")))
        .withColumn("marks", _append_mark(lit("inner"), col("inner")))
        .select(*_MEMBER, "inner", "pivot", col("region_weight").alias("parent_weight"))
    )


def _link_inner_members(level: DataFrame) -> DataFrame:
    inner_df = level.filter("inner").select("region", "node", "pivot", "copies")
    totals_df = inner_df.groupBy("region").agg(F.sum("copies").alias("total"))
    n_links = (col("total") - col("copies")).alias("n_links")
    return lookup_join(inner_df, "region", totals_df).select(
        "node", col("pivot").alias("root"), n_links
    )


def _split_into_tiles(members: DataFrame, task_weight: int) -> DataFrame:
    """Hash members into buckets of half a task, inner buckets last, and create a region per bucket pair to compare."""
    n_inner = ceil(2 * col("inner_weight") / task_weight)
    n_outer = ceil(2 * (col("region_weight") - col("inner_weight")) / task_weight)
    node_hash = xxhash64("node")
    is_inner = col("inner")
    n_replicas = when(is_inner, n_outer).otherwise(n_outer + n_inner)
    return (
        members.filter(n_outer > 0)
        .withColumn(
            "strip",
            when(is_inner, n_outer + pmod(node_hash, n_inner)).otherwise(
                pmod(node_hash, n_outer)
            ),
        )
        .withColumn("other", explode(sequence(lit(0), n_replicas - 1)))
        .withColumn("marks", _append_mark(col("strip"), col("strip") != col("other")))
        .withColumn(
            "region",
            xxhash64("region", least("strip", "other"), greatest("strip", "other")),
        )
    )


def _join(region: pa.Table, similarity: Similarity) -> pa.Table:
    """Self-join one region in memory and return a single row for each member with at least one match."""
    region = region.sort_by("node")
    candidate_mask = compute_pairwise_overlaps(sets_from_arrow(region["marks"]))[0] == 0
    np.fill_diagonal(candidate_mask, False)
    adjacency = (
        join_region(sets_from_arrow(region["shingles"]), candidate_mask, similarity)
        if candidate_mask.any()
        else candidate_mask
    )
    nodes = region["node"].to_numpy()
    n_links = adjacency @ region["copies"].to_numpy()
    roots = nodes[find_local_roots(len(nodes), *np.nonzero(np.triu(adjacency)))]
    return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )
