"""Near-duplicate document clustering based on the Jaccard similarity of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from starcast.llm.batches import map_slices, make_struct_array
from starcast.llm.bloom import BlockedBloomFilter, bloom_left_join
from starcast.llm.components import merge_stars
from starcast.llm.metric_join import TASK_WEIGHT, metric_join
from starcast.llm.neighborhoods import (
    build_candidate_regions,
    count_unique_probes,
    probes,
)
from starcast.llm.shingles import Similarity, sets_to_arrow, build_shingle_sets
from starcast.llm.staging import stage
from starcast.toolkit.joins import lookup_join
from starcast.toolkit.scratch import leaves_only_result, release

# The two 64-bit halves of a shingle set's 128-bit digest.
_SET_KEY_COLUMNS = ["digest", "check"]


def similarity_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    count_links: bool = True,
    task_weight: int = TASK_WEIGHT,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign each row to a connected component of the similarity graph.

    Returns the key, `n_shingles`, `component_id` (the minimum key in the component) and, if
    `count_links` is set, `n_links`.

    Rows with identical shingle sets collapse into one node. Lossless filters prune nodes that cannot
    match, and the metric join finds all links among the rest without materializing pairs as rows.
    Shingles are compared as 64-bit hashes. Counting links is quadratic in the size of a loose
    cluster of near duplicates; finding only the components is not.

    Null texts and texts without words have no shingles and match nothing. Long texts are not
    truncated. Duplicate rows link to each other and are all returned. Keys need not be unique. A null
    key is used as the component ID only if the component has no other key. Empty input returns no rows.
    """
    components = _assign_row_components(
        docs, similarity, count_links, task_weight, key, text
    )
    link_columns = ["n_links"] if count_links else []
    return components.select(
        col("row.id").alias(key),
        "n_shingles",
        col("first.id").alias("component_id"),
        *link_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    task_weight: int = TASK_WEIGHT,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, the one with the minimum key, per component of `similarity_components`.

    Rows without words are always kept. Only rows in a duplicate cluster may be shuffled.
    """
    clustered = _assign_row_components(
        docs, similarity, False, task_weight, key, text
    ).filter("in_group")
    keep_flags = stage(
        clustered.select("row", (col("row") == col("first")).alias("stays")).distinct()
    )
    flagged = bloom_left_join(
        docs.select(struct("*").alias("doc"), _row_identity(key, text)),
        ["row"],
        keep_flags,
    )
    representatives = flagged.filter("stays").dropDuplicates(["row"])
    return (
        flagged.filter(col("stays").isNull())
        .unionByName(representatives)
        .select("doc.*")
    )


def _row_identity(key: str, text: str) -> Column:
    """Build a struct that identifies a row by key and text hash, and sorts by key with nulls last."""
    return struct(
        isnull(key).alias("no_id"), col(key).alias("id"), xxhash64(text).alias("text")
    ).alias("row")


@leaves_only_result
def _assign_row_components(
    docs: DataFrame,
    similarity: Similarity,
    count_links: bool,
    task_weight: int,
    key: str,
    text: str,
) -> DataFrame:
    """Return each `row` with `n_shingles`, `n_links`, an `in_group` flag and the `first` row of its component."""
    texts = docs.select(_row_identity(key, text), col(text).alias("text"))
    row_digests, nodes = _deduplicate_shingle_sets(texts, similarity)
    shingle_sets = _recompute_shingles(nodes.filter("may_link"), texts, similarity)
    region_members = build_candidate_regions(shingle_sets, similarity).join(
        shingle_sets, "node"
    )
    star_edges = stage(
        metric_join(region_members, similarity, count_links, task_weight)
    )
    release(shingle_sets)

    linked_nodes = (
        star_edges.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(merge_stars(star_edges), "node")
    )
    clustered = nodes.join(linked_nodes, "node", "left").filter(
        col("root").isNotNull() | (col("copies") > 1)
    )
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    clustered = stage(
        clustered.select(
            *_SET_KEY_COLUMNS,
            "row",
            coalesce("root", "node").alias("root"),
            n_links.alias("n_links"),
        )
    )
    first_rows = clustered.groupBy("root").agg(F.min("row").alias("first"))
    assigned = lookup_join(
        row_digests,
        _SET_KEY_COLUMNS,
        lookup_join(clustered, "root", first_rows).select(
            *_SET_KEY_COLUMNS, "first", "n_links"
        ),
    )
    return assigned.select(
        "row",
        "n_shingles",
        coalesce("n_links", lit(0)).alias("n_links"),
        col("first").isNotNull().alias("in_group"),
        coalesce("first", "row").alias("first"),
    )


def _deduplicate_shingle_sets(
    texts: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle set digest, and one `node` per distinct set with its first row and number of `copies`."""

    def summarize_shingles(values: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(values, similarity.words)
        digest, check = (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64)
            .reshape(-1, 2)
            .T
        )
        probe_sets = sets_to_arrow(
            [probes(shingles, similarity) for shingles in shingle_sets]
        )
        return make_struct_array(
            digest=digest,
            check=check,
            n_shingles=[len(shingles) for shingles in shingle_sets],
            probes=probe_sets,
        )

    summary = map_slices(
        "text",
        summarize_shingles,
        "digest long, check long, n_shingles long, probes array<long>",
    )
    summaries = texts.select("row", summary.alias("set")).select("row", "set.*")
    staged_summaries = stage(
        summaries.withColumn("node", monotonically_increasing_id())
    )
    grouped_by_set = staged_summaries.filter(col("n_shingles") > 0).groupBy(
        *_SET_KEY_COLUMNS, "n_shingles"
    )
    nodes = grouped_by_set.agg(
        F.min("node").alias("node"),
        F.min("row").alias("row"),
        count("*").alias("copies"),
    )
    may_link = coalesce("n_private", lit(0)) <= similarity.slack(col("n_shingles"))
    flagged_nodes = nodes.join(
        count_unique_probes(staged_summaries), "digest", "left"
    ).withColumn("may_link", may_link)
    results = stage(staged_summaries.drop("probes", "node")), stage(flagged_nodes)
    release(staged_summaries)
    return results


def _recompute_shingles(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Recompute each node's full shingle set from its first row, prefiltering the texts with a Bloom filter."""

    def compute_shingles(values: pa.Array) -> pa.Array:
        return sets_to_arrow(build_shingle_sets(values, similarity.words))

    candidate_texts, _ = BlockedBloomFilter.of(nodes, ["row"]).split(texts, ["row"])
    node_texts = candidate_texts.dropDuplicates(["row"]).join(nodes, "row")
    return stage(
        node_texts.select(
            "node",
            "copies",
            map_slices("text", compute_shingles, "array<long>").alias("shingles"),
        )
    )
