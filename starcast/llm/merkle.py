"""Merkle manifests for datasets: one root for all rows, one subroot per group, and an inclusion proof per row.

Nodes store no pointers. Each stores the half-open interval of leaf ranks it covers, from `first` to
`end`. A node's ancestors are the nodes whose intervals contain its own, and its siblings cover the
rest of its parent's interval. Intervals on a level have the same width, so dividing a rank by that
width gives a bucket, which turns each containment join into an equi-join.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from starcast.llm.staging import stage
from starcast.sources.tables import VersionStore
from starcast.toolkit.files import Folder
from starcast.toolkit.joins import LookupJoiner, lookup_join, null_safe_anti_join
from starcast.toolkit.ordering import with_global_row_number
from starcast.toolkit.reshape import union_all
from starcast.toolkit.scratch import release

# Tree levels are built and searched in batches ("bands"). This caps the nodes per aggregation group or join key.
BAND_NODES = 64
_BUCKET = ["tree", "level", "bucket"]
_ROOT_FILE = "root.json"
_TABLES = ("subroots", "entries")
_PROOF = "array<struct<before string, after string>>"


def leaf_hash(fields: Iterable[Column | str]) -> Column:
    """Return the hex SHA-256 of the fields, each encoded as `<byte length>:<text>`, or `-` if null."""
    texts = (
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    return _hash(
        *(
            coalesce(concat(octet_length(text), lit(":"), text), lit("-"))
            for text in texts
        )
    )


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Recompute the root from a leaf and the sibling hashes in its proof. No other manifest data is needed."""
    return aggregate(
        proof, leaf, lambda node, siblings: _hash(siblings.before, node, siblings.after)
    )


@dataclass(frozen=True)
class Manifest:
    """A Merkle manifest with a `root` (None for empty input), per-group `subroots` and per-row `entries`.

    An entry is an input row with its group's `subroot` and its `proof`. For each level up to the
    root, the proof holds the concatenated sibling hashes `before` and `after` the row's node.
    """

    root: str | None
    subroots: DataFrame
    entries: DataFrame

    @classmethod
    def of(
        cls,
        leaves: DataFrame,
        key: str,
        group: str,
        fanout: int = 2,
        leaf: str = "leaf",
    ) -> Manifest:
        """Build a manifest from rows with a `leaf_hash`. All columns are shuffled, so drop large text columns first.

        Each group's leaves are sorted by key. Every `fanout` consecutive nodes (possibly fewer at the
        end) are concatenated and hashed into a parent until one node remains. The subroots, sorted by
        group, are combined into the root in the same way.

        Null keys and the null group sort first, and a null leaf is treated as an empty string. Rows with
        the same key are sorted by leaf hash, and duplicate rows each get a leaf. Empty input yields no
        entries. Neither a group nor the list of groups has to fit in a single task.
        """
        if fanout < 2:
            raise ValueError("A node needs room for two children.")
        sort_cols = {
            "group": struct(col(group).alias("value")),
            "key": col(key),
            "hash": coalesce(leaf, lit("")),
        }
        hashed_df = stage(
            leaves.select(
                struct("*").alias("row"),
                *(column.alias(name) for name, column in sort_cols.items()),
            )
        )
        ranked_df = with_global_row_number(hashed_df, list(sort_cols))
        release(hashed_df)

        # Use the position of a tree's first leaf as its id, so tree ids sort in group order.
        trees_df = stage(
            ranked_df.groupBy("group").agg(
                F.min("position").alias("tree"), F.count("*").alias("size")
            )
        )
        indexed_df = lookup_join(ranked_df, "group", trees_df).withColumn(
            "first", col("position") - col("tree")
        )
        n_trees, max_tree_size = trees_df.agg(F.count("*"), F.max("size")).first()
        group_forest = _MerkleForest(
            stage(indexed_df.select("row", "tree", "size", "first", "hash")),
            max_tree_size or 0,
            fanout,
        )

        group_roots_df = with_global_row_number(
            group_forest.roots().withColumnRenamed("tree", "subtree"), ["subtree"]
        )
        position_cols = {
            "tree": _long_literal(0),
            "size": _long_literal(n_trees),
            "first": col("position") - 1,
        }
        top_tree = _MerkleForest(
            group_roots_df.withColumns(position_cols), n_trees, fanout
        )
        subroot_proofs_df = stage(
            top_tree.proved()
            .select("subtree", "hash", "proof")
            .toDF("tree", "subroot", "above")
        )
        entry = (
            col("row")
            .withField("subroot", col("subroot"))
            .withField("proof", concat("proof", "above"))
        )
        entries = (
            LookupJoiner(group_forest.leaves, "tree")(
                group_forest.proved(), subroot_proofs_df
            )
            .select(entry.alias("row"))
            .select("row.*")
        )
        subroots = (
            trees_df.join(subroot_proofs_df, "tree")
            .select("group.value", "size", "subroot")
            .toDF("group", "size", "subroot")
        )
        return cls(
            top_tree.roots().first().hash if n_trees else None, subroots, entries
        )

    def verify(
        self, rows: DataFrame, leaf: Column, stored_leaf: str = "leaf"
    ) -> DataFrame:
        """Add a `verified` column that is true if the stored proof for the row's `leaf` reproduces the root."""
        valid_leaves_df = self.entries.filter(
            compute_root_from_proof(stored_leaf) == self.root
        ).select(col(stored_leaf).alias("leaf"))
        hashed_df = rows.select(struct("*").alias("row"), leaf.alias("leaf"))
        joined_df = lookup_join(
            hashed_df,
            "leaf",
            stage(valid_leaves_df.distinct().withColumn("hit", lit(True))),
        )
        return joined_df.select(
            col("row").withField("verified", isnotnull("hit")).alias("row")
        ).select("row.*")

    def changes_since(
        self, earlier: Manifest, key: str, group: str, leaf: str = "leaf"
    ) -> DataFrame:
        """Return each `group` and `key` whose leaves differ from `earlier`, with `n_added` and `n_removed`.

        An updated row counts as both added and removed; a change in a row's number of duplicates counts
        as one or the other. Comparisons are null-safe. Groups with an unchanged subroot are skipped.
        """

        def get_changed_group_entries(
            manifest: Manifest, other: Manifest, sign: int
        ) -> DataFrame:
            rows = manifest.entries.select(group, "subroot", key, leaf).toDF(
                "group", "subroot", "key", "leaf"
            )
            return null_safe_anti_join(
                rows, other.subroots.select("group", "subroot")
            ).withColumn("sign", lit(sign))

        signed_df = union_all(
            [
                get_changed_group_entries(self, earlier, 1),
                get_changed_group_entries(earlier, self, -1),
            ]
        ).fillna("", "leaf")
        net = col("net")
        diff_df = (
            signed_df.groupBy("group", "key", "leaf")
            .agg(F.sum("sign").alias("net"))
            .filter(net != 0)
        )
        added, removed = (
            F.sum(greatest(delta, _long_literal(0))) for delta in (net, -net)
        )
        return diff_df.groupBy("group", "key").agg(
            added.alias("n_added"), removed.alias("n_removed")
        )

    def save(self, folder: str) -> None:
        """Save a new manifest version in `folder`. Readers see the previous version until the write completes."""
        with VersionStore(self.entries.sparkSession, folder).add("manifest") as version:
            for name in _TABLES:
                getattr(self, name).write.parquet(f"{version.path}/{name}")
            version.write_json(_ROOT_FILE, self.root)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, trusted_root: str | None = None
    ) -> Manifest:
        """Load the latest manifest in `folder`. Raise ValueError if `trusted_root` is given and does not match.

        Anyone who can tamper with the rows can often modify this folder too. Given a root published
        elsewhere, `verify` need not trust the folder, since every stored proof must reproduce that root.
        """
        source = Folder(spark, VersionStore(spark, folder).newest().path)
        if trusted_root not in (None, root := source.read_json(_ROOT_FILE)):
            raise ValueError(
                f"The manifest in {folder} has the root {root}, not {trusted_root}."
            )
        return cls(
            root, *(spark.read.parquet(f"{source.path}/{name}") for name in _TABLES)
        )


class _MerkleForest:
    """Merkle trees built from `leaves` with columns `tree`, `size` (leaf count), `first` (rank in the tree) and `hash`."""

    def __init__(self, leaves: DataFrame, max_tree_size: int, fanout: int):
        self.leaves, self._fanout = leaves, fanout
        self._height = next(
            level for level in count() if fanout**level >= max_tree_size
        )
        self._band = next(
            n_levels for n_levels in count(1) if fanout ** (n_levels + 1) > BAND_NODES
        )
        self._floors = range(0, self._height, self._band)
        interval_cols = lit(0).alias("level"), "first", (col("first") + 1).alias("end")
        bands = [leaves.select("tree", "size", *interval_cols, "hash")]
        for base_level in self._floors:
            bands.append(
                stage(
                    self._band_above(
                        bands[-1].filter(col("level") == base_level), base_level
                    )
                )
            )
        self._nodes = union_all(bands)

    def roots(self) -> DataFrame:
        """Return the root `hash` of each `tree`."""
        return self._nodes.filter(_is_root()).select("tree", "hash")

    def proved(self) -> DataFrame:
        """Return the leaves with their `proof`. Proofs are built top-down to limit join fan-out on upper nodes."""
        segments_df, proofs = stage(self._pieces()), None
        for base_level in reversed(self._floors or [0]):
            level_df = segments_df.filter(col("level") == base_level).drop("level")
            proofs = (
                level_df
                if proofs is None
                else self._continued(level_df, proofs, base_level + self._band)
            )
        return self._continued(
            self.leaves.withColumn("proof", array().cast(_PROOF)), proofs, 0
        )

    def _bucket(self, level: Column | int) -> Column:
        widths = array(
            *(
                _long_literal(self._fanout**exponent)
                for exponent in range(self._height + 1)
            )
        )
        return call_function(
            "div", col("first"), get(widths, least(lit(level), lit(self._height)))
        )

    def _band_above(self, nodes: DataFrame, base_level: int) -> DataFrame:
        """Build the next band of levels in one shuffle, since each bucket at its top level is a complete subtree."""

        def build_parent(children: Column) -> Column:
            level = (children[0].level + 1).alias("level")
            end = element_at(children, -1).end.alias("end")
            return struct(
                level,
                children[0].first.alias("first"),
                end,
                _hash(array_join(children.hash, "")).alias("hash"),
            )

        def append_parent_level(levels: Column, _: Column) -> Column:
            top_level = element_at(levels, -1)
            starts = sequence(lit(1), size(top_level), lit(self._fanout))
            sibling_groups = transform(
                starts, lambda start: F.slice(top_level, start, self._fanout)
            )
            return array_append(levels, transform(sibling_groups, build_parent))

        members = sort_array(
            collect_list(struct("level", "first", "end", "hash"))
        ).alias("members")
        subtrees_df = (
            nodes.filter(~_is_root())
            .groupBy("tree", "size", self._bucket(base_level + self._band))
            .agg(members)
        )
        initial_levels = array("members").cast(
            "array<array<struct<level int, first long, end long, hash string>>>"
        )
        # Add a parent level only while the level below has more than one node.
        widths = array(
            *(
                _long_literal(self._fanout**level)
                for level in range(base_level, base_level + self._band)
            )
        )
        levels = aggregate(
            F.filter(widths, lambda width: width < col("size")),
            initial_levels,
            append_parent_level,
        )
        return subtrees_df.select(
            "tree", "size", inline(flatten(F.slice(levels, 2, self._band)))
        )

    def _pieces(self) -> DataFrame:
        """Return the proof segment within each band for every node at that band's base level."""
        children_df = self._nodes.filter(~_is_root())
        parents_df = (
            children_df.withColumn("level", col("level") + 1)
            .groupBy("tree", "level", self._bucket(col("level")).alias("bucket"))
            .agg(
                sort_array(collect_list(struct("first", "end", "hash"))).alias(
                    "children"
                )
            )
        )
        base_nodes_df = children_df.filter(
            col("level").isin(list(self._floors))
        ).select("tree", "level", "first")
        ancestor_keys_df = (
            base_nodes_df.withColumnRenamed("level", "floor")
            .withColumn(
                "level", explode(sequence(col("floor") + 1, col("floor") + self._band))
            )
            .withColumn("bucket", self._bucket(col("level")))
        )
        rank, children = col("first"), col("children")
        ancestors_df = ancestor_keys_df.join(parents_df, _BUCKET).filter(
            (children[0].first <= rank) & (rank < element_at(children, -1).end)
        )
        # Excluding the child that contains the rank leaves the siblings before and after it.
        before = array_join(
            F.filter(children, lambda child: child.end <= rank).hash, ""
        ).alias("before")
        after = array_join(
            F.filter(children, lambda child: child.first > rank).hash, ""
        ).alias("after")
        steps_df = ancestors_df.select(
            "tree",
            "floor",
            "first",
            struct("level", struct(before, after).alias("siblings")),
        )
        proof = sort_array(collect_list("step")).siblings.alias("proof")
        return (
            steps_df.toDF("tree", "level", "first", "step")
            .groupBy("tree", "level", "first")
            .agg(proof)
        )

    def _continued(self, rows: DataFrame, proofs: DataFrame, level: int) -> DataFrame:
        """Extend each row's proof with the proof of the node containing it at `level`. Root nodes have no proof."""
        bucket = self._bucket(level).alias("bucket")
        ancestor_proofs_df = proofs.select("tree", bucket, col("proof").alias("rest"))
        joined_df = rows.select("*", bucket).join(
            ancestor_proofs_df, ["tree", "bucket"], "left"
        )
        return joined_df.withColumn(
            "proof", coalesce(concat("proof", "rest"), "proof")
        ).select(rows.columns)


def _is_root() -> Column:
    return col("end") - col("first") == col("size")


def _hash(*texts: Column) -> Column:
    return sha2(concat(*texts), 256)


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")
