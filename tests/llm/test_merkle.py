"""Tests for the Merkle manifest, checked against reference trees built node by node. Tampering is simulated."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, when

from starcast.llm import merkle
from starcast.llm.merkle import Manifest, leaf_hash
from starcast.llm.queries import corpus_table, manifest_audit
from tests.helpers import Stopped, fail_before_commit
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_preserved,
    to_multiset,
    frame,
    make_edge_case_rows,
    with_clashing_columns,
)

LEAVES_SCHEMA = "key long, group string, leaf string"


def test_audit_flags_tampered_rows_in_generated_and_edge_case_documents(
    spark, sample_documents
):
    rows = [tuple(doc.values()) for doc in sample_documents] + make_edge_case_rows()
    tampered_leaf = leaf_hash(["doc_id", "source", "lang", col("n_chars") + 1, "text"])
    audit = manifest_audit(
        frame(spark, rows, DOCUMENTS_SCHEMA),
        when(col("doc_id") % 7 == 0, tampered_leaf),
    ).collect()
    assert to_multiset(audit) == to_multiset(
        brute_force.audit_manifest(rows, lambda key: key is not None and key % 7 == 0)
    )
    assert {row.doc_id % 7 for row in audit if not row.verified} == {0}


@pytest.mark.parametrize(("fanout", "band_nodes"), [(2, 4), (3, 9)])
def test_proofs_match_reference_across_bands_and_group_sizes(
    spark, no_broadcast, monkeypatch, fanout, band_nodes
):
    monkeypatch.setattr(merkle, "BAND_NODES", band_nodes)
    # The last two group names sort in a different order under UTF-16.
    group_sizes = {
        None: 1,
        "": 2,
        "Z": 3,
        "a": 4,
        "b": 5,
        "c": 9,
        "d": 16,
        "é": 17,
        "\uffff": 28,
        "😀": 1,
    }
    leaves = [
        (i // 2, name, brute_force.hash_leaf(name, i % 9))
        for name, n in group_sizes.items()
        for i in range(n)
    ]
    manifest = Manifest.of(
        with_clashing_columns(frame(spark, leaves, LEAVES_SCHEMA)),
        "key",
        "group",
        fanout,
    )
    (root, expected), entries = (
        brute_force.manifest(leaves, fanout),
        manifest.entries.collect(),
    )
    assert manifest.root == root
    assert to_multiset(
        (*row[:3], row.subroot, tuple(map(tuple, row.proof))) for row in entries
    ) == to_multiset(expected)
    assert to_multiset(manifest.subroots.collect()) == to_multiset(
        {(row[1], group_sizes[row[1]], row[3]) for row in expected}
    )
    assert_clashing_columns_preserved(entries)


def test_single_leaf_is_root_and_only_matching_rows_verify(spark):
    df = frame(
        spark,
        [(1, "a"), (1, "a"), (1, "b"), (1, None), (None, "1a")],
        "key long, text string",
    )
    leaf = leaf_hash(["key", "text"])
    manifest = Manifest.of(
        df.filter("text = 'a'").distinct().withColumn("leaf", leaf), "key", "key"
    )
    assert manifest.root == brute_force.sha256("1:11:a")
    assert to_multiset(manifest.verify(df, leaf).collect()) == to_multiset(
        (*row, row.text == "a") for row in df.collect()
    )


def build_reference_manifest(spark, leaves):
    """Build a manifest node by node with the brute-force reference implementation."""
    root, entries = brute_force.manifest(leaves)
    subroots = [
        (name, n, subroot)
        for (name, subroot), n in to_multiset(row[1::2] for row in entries).items()
    ]
    schema = f"{LEAVES_SCHEMA}, subroot string, proof array<struct<before string, after string>>"
    entries_df = frame(spark, [(*row[:4], list(row[4])) for row in entries], schema)
    return Manifest(
        root,
        frame(spark, subroots, "group string, size long, subroot string"),
        entries_df,
    )


def test_changes_since_reports_added_removed_edited_moved_and_duplicated_rows(spark):
    unchanged = [(1, "same", "a"), (2, "same", "b"), (3, None, "c"), (4, None, "twice")]
    before = build_reference_manifest(
        spark,
        [*unchanged, (None, None, "old"), (5, None, "gone"), (6, "from", "moved")],
    )
    after = build_reference_manifest(
        spark, [*unchanged, (None, None, "new"), (4, None, "twice"), (6, "to", "moved")]
    )
    expected = [
        (None, None, 1, 1),
        (None, 5, 0, 1),
        (None, 4, 1, 0),
        ("from", 6, 0, 1),
        ("to", 6, 1, 0),
    ]
    assert to_multiset(
        after.changes_since(before, "key", "group").collect()
    ) == to_multiset(expected)
    # Groups with equal subroots are skipped, so even missing entries are not detected.
    assert after.changes_since(
        replace(after, entries=after.entries.limit(0)), "key", "group"
    ).isEmpty()


def test_saved_manifest_verifies_rows_against_published_root(spark, tmp_path):
    leaves = [(1, "g", "a"), (2, "g", "b")]
    manifest_dir = f"{tmp_path}/manifest"
    original = Manifest.of(
        with_clashing_columns(frame(spark, leaves, LEAVES_SCHEMA)), "key", "group"
    )
    forged = build_reference_manifest(spark, [leaves[0], (2, "g", "forged")])
    original.save(manifest_dir)
    with fail_before_commit("manifest"), pytest.raises(Stopped):
        forged.save(manifest_dir)
    loaded = Manifest.load(spark, manifest_dir, original.root)
    leaves_df = forged.entries.select("leaf")
    assert dict(loaded.verify(leaves_df, col("leaf")).collect()) == {
        "a": True,
        "forged": False,
    }
    assert forged.changes_since(loaded, "key", "group").collect() == [("g", 2, 1, 1)]
    assert_clashing_columns_preserved(loaded.entries.collect())

    forged.save(manifest_dir)
    with pytest.raises(ValueError, match="has the root"):
        Manifest.load(spark, manifest_dir, original.root)
    replace(forged, root=original.root).save(manifest_dir)
    assert (
        Manifest.load(spark, manifest_dir, original.root)
        .verify(leaves_df, col("leaf"))
        .filter("verified")
        .isEmpty()
    )


def test_empty_corpus_yields_no_entries_and_invalid_fanout_raises(
    spark, empty_corpus_dir
):
    assert (
        manifest_audit(
            corpus_table(spark, empty_corpus_dir, "documents"), lit("")
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="two children"):
        Manifest.of(frame(spark, [], LEAVES_SCHEMA), "key", "group", fanout=1)
