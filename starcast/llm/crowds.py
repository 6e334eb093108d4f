"""Exact secondary partitioning for dense regions (many edited copies of one text) that pivots cannot shrink.

Members of a dense region are roughly equidistant, but each differs by only a few shingles from the core,
the set of shingles that most members contain. Let D(x) be that symmetric difference. At a Jaccard
threshold of p percent, x and y match if and only if

    2 (100 + p) |D(x) & D(y)| >= need(x) + need(y),  where  need(x) = (100 + p) |D(x)| - (100 - p) |x|.

Two members whose `need` values sum to 0 or less match regardless of their overlap. Both then also match
the hub, the member with the lowest `need`, so a single star covers all such pairs. Any other match requires
a shingle common to both differences, so it can be found among the few members that differ in that shingle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starcast.llm.shingles import Similarity
from starcast.llm.staging import stage
from starcast.toolkit.joins import LookupJoiner, lookup_join

_MEMBER = ["region", "node"]
_PART = ["region", "shingle"]


class DenseRegionSplit(NamedTuple):
    """The hub-centered `stars`, members of the new subregions (`parts`), and members of unsplit regions (`whole`)."""

    stars: DataFrame
    parts: DataFrame
    whole: DataFrame


def estimate_tiled_shuffle_cost(
    weight: Column, inner_weight: Column, task_weight: int
) -> Column:
    """Estimate the shuffle volume of a tiled join, which shuffles the whole region once per strip of outer members."""
    return weight * when(weight <= task_weight, 1).otherwise(
        ceil(2 * (weight - inner_weight) / task_weight)
    )


def split_dense_regions(
    members: DataFrame, similarity: Similarity, task_weight: int
) -> DenseRegionSplit:
    """Split each region by its members' differences from the core, unless a tiled join would shuffle less.

    Connected components are preserved. In both the input and the output, members flagged `inner` are
    known to be connected to each other. A subregion contains at most half of its parent region, and
    subregions with only inner members are skipped.
    """
    differences, member_needs = _diff_against_core(members, similarity)
    need, hub_need = col("need"), col("hub.need")
    region_aggs = F.min(struct("need", "node")).alias("hub"), F.min(
        when(col("inner"), need)
    ).alias("inner_need")
    in_star = need + hub_need <= 0
    # Star members become inner only if the star already contains an inner member or the region has none.
    is_inner = col("inner") | in_star & coalesce(
        col("inner_need") + hub_need <= 0, lit(True)
    )
    min_overlap = greatest(
        ceil((need + hub_need) / (2 * (100 + similarity.percent))), lit(1)
    )
    derived_cols = {
        "inner": is_inner,
        "root": when(in_star, col("hub.node")),
        "overlap": min_overlap,
    }
    annotated = lookup_join(
        member_needs, "region", stage(member_needs.groupBy("region").agg(*region_aggs))
    ).withColumns(derived_cols)
    annotated = stage(annotated.select(*_MEMBER, "weight", *derived_cols))

    # Prefix filter: members sharing at least `overlap` differences still share one without the overlap - 1 most frequent.
    frequency_rank = row_number().over(
        Window.partitionBy(*_MEMBER).orderBy(desc("n_differing"), "shingle")
    )
    ranked = (
        differences.withColumn("place", frequency_rank)
        .join(annotated, _MEMBER)
        .filter(col("place") >= col("overlap"))
    )
    signatures = stage(ranked.select(*_PART, "node", "weight", "inner"))
    cost = estimate_tiled_shuffle_cost(
        F.sum("weight"), F.sum(col("weight") * col("inner").cast("int")), task_weight
    ).alias("cost")
    needs_join = ((count("*") > 1) & ~bool_and("inner")).alias("is_open")
    subregions = stage(
        signatures.groupBy(*_PART).agg(cost, needs_join).filter("is_open")
    )
    costs = (
        annotated.groupBy("region")
        .agg(cost)
        .join(subregions.groupBy("region").sum("cost"), "region", "left")
    )
    regions_to_split = stage(
        costs.filter(zeroifnull("sum(cost)") <= col("cost")).select("region")
    )

    updated_members = members.drop("inner").join(
        annotated.select(*_MEMBER, "inner"), _MEMBER
    )
    assignments = lookup_join(
        signatures,
        _PART,
        lookup_join(subregions, "region", regions_to_split, how="left_semi"),
        how="left_semi",
    )
    split_members = updated_members.join(
        assignments.select(*_PART, "node"), _MEMBER
    ).withColumn("region", xxhash64(*_PART))
    return DenseRegionSplit(
        annotated.select("node", "root").dropna(),
        split_members.select(members.columns),
        lookup_join(
            updated_members, "region", regions_to_split, how="left_anti"
        ).select(members.columns),
    )


def _diff_against_core(
    members: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return each member's `shingle` differences from the core that another member shares, and each member's `need`."""
    region_sizes = stage(members.groupBy("region").agg(count("*").alias("n_members")))
    shingle_counts = (
        members.select("region", explode("shingles").alias("shingle"))
        .groupBy(*_PART)
        .count()
    )
    n_present = col("count")
    n_absent = col("n_members") - col("count")
    stat_cols = (n_present > n_absent).alias("in_core"), least(
        n_present, n_absent
    ).alias("n_differing")
    shared_shingles = stage(
        LookupJoiner(members, "region")(
            shingle_counts.filter(n_present > 1), region_sizes
        ).select(*_PART, *stat_cols)
    )
    # The collected list is bounded: a core has fewer than twice as many shingles as the average member.
    cores = stage(
        shared_shingles.filter("in_core")
        .groupBy("region")
        .agg(collect_list("shingle").alias("core"))
    )

    core = coalesce("core", array())
    percent = similarity.percent
    symmetric_diff = concat(
        array_except("shingles", core), array_except(core, "shingles")
    ).alias("difference")
    size = F.size("shingles").cast("long").alias("size")
    member_diffs = stage(
        lookup_join(members, "region", cores).select(
            *_MEMBER, "weight", "inner", size, symmetric_diff
        )
    )
    need = (100 + percent) * F.size("difference").cast("long") - (100 - percent) * col(
        "size"
    )
    postings = member_diffs.select(*_MEMBER, explode("difference").alias("shingle"))
    differences = lookup_join(
        postings, _PART, shared_shingles.filter(col("n_differing") > 1), how="inner"
    )
    return differences, member_diffs.select(
        *_MEMBER, "weight", "inner", need.alias("need")
    )
