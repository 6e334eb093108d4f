"""Lossless candidate filters that build the initial regions for the metric join.

Unrelated texts are all at distance 1 from each other, so the triangle inequality cannot prune them.
These filters eliminate such pairs in linear time, with no false negatives.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    posexplode,
    row_number,
    size,
    sort_array,
)

from starcast.llm.shingles import Similarity
from starcast.llm.staging import stage
from starcast.toolkit.joins import LookupJoiner, lookup_join
from starcast.toolkit.scratch import release

# Sample more probes than a set's slack, since other texts will share some of them by chance.
_PROBES_PER_SLACK = 1.6


def probes(shingles: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Sample the shingles in a fixed hash range, so that all texts containing a shingle sample it consistently."""
    return shingles[
        shingles
        <= min(int((_PROBES_PER_SLACK * similarity.radius - 0.5) * 2**64), 2**63 - 1)
    ]


def count_unique_probes(shingle_sets: DataFrame) -> DataFrame:
    """Count, per `digest`, the `probes` that occur in no other set, as `n_private`.

    A set with more unique probes than its slack cannot match any other set.
    """
    digest_ranges = (
        shingle_sets.select("digest", explode("probes").alias("probe"))
        .groupBy("probe")
        .agg(F.min("digest").alias("digest"), F.max("digest").alias("last"))
    )
    return (
        digest_ranges.filter(col("digest") == col("last"))
        .groupBy("digest")
        .agg(count("*").alias("n_private"))
    )


def build_candidate_regions(
    shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return `node`, `region` and `marks` rows such that every pair of linked nodes shares a region.

    Expects `shingle_sets` to be materialized. Uses prefix filtering: linked sets share one of their
    slack + 1 rarest shingles (Chaudhuri, Ganti and Kaushik 2006). Each such shingle's leader is the
    minimum node containing it, and all its nodes are assigned to the region of that leader's minimum
    neighbor, so near duplicates are compared about once. `marks` lists a node's preceding regions.
    """
    prefix_shingles = stage(_select_shared_prefix_shingles(shingle_sets, similarity))
    shingle_leaders = (
        prefix_shingles.groupBy("shingle")
        .agg(F.min("node").alias("leader"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    node_leaders = stage(
        lookup_join(prefix_shingles, "shingle", shingle_leaders, how="inner")
        .select("node", "leader")
        .distinct()
    )
    leader_regions = (
        node_leaders.groupBy("node")
        .agg(F.min("leader").alias("region"))
        .withColumnRenamed("node", "leader")
    )
    node_regions = (
        lookup_join(node_leaders, "leader", leader_regions)
        .groupBy("node")
        .agg(sort_array(collect_set("region")).alias("regions"))
    )
    release(prefix_shingles)
    exploded = node_regions.select(
        "node", "regions", posexplode("regions").alias("place", "region")
    )
    return exploded.select(
        "node", "region", F.slice("regions", 1, col("place")).alias("marks")
    )


def _select_shared_prefix_shingles(
    shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the shingles in each node's prefix (its slack + 1 rarest) that also occur in another node."""
    set_size = size("shingles").cast("long")
    suffix_length = (set_size - similarity.slack(set_size) - 1).alias("n_commonest")
    postings = shingle_sets.select(
        "node", suffix_length, explode("shingles").alias("shingle")
    )
    shared_shingles = stage(
        postings.groupBy("shingle").count().filter(col("count") > 1)
    )
    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    ranked = LookupJoiner(postings, "shingle")(
        postings, shared_shingles, how="inner"
    ).withColumn("place", frequency_rank)
    return ranked.filter(col("place") > col("n_commonest")).select("node", "shingle")
