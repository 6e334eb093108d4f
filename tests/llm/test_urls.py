"""Tests for URL rules, canonicalization and the Bloom filter applied before the exact join."""

from urllib.parse import urlsplit

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from starcast.llm.bloom import BlockedBloomFilter
from starcast.llm.queries import corpus_table, url_report
from starcast.llm.urls import UrlRule, canonicalize_url, classify_urls
from tests.helpers import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    to_multiset,
    frame,
    with_clashing_columns,
)

RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "example.org", "/en/1"),
]


def make_urls_df(spark, urls):
    return frame(spark, [(url,) for url in urls], "url string")


def test_rules_override_blocklist_and_longest_match_wins(spark):
    expected = [
        (
            "https://A.Example.ORG/en/12?x#y",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://badexample.org/en/12", "badexample.org", "/en/12", "org/", "allow"),
        ("https://example.org/listed", "example.org", "/listed", "org/", "allow"),
        ("https://example.org?next=a://b/c", "example.org", "", None, "allow"),
        (
            "http://www.example.net/listed/?utm_source=a#top",
            "www.example.net",
            "/listed/",
            None,
            "block",
        ),
        ("http://example.net/Listed", "example.net", "/Listed", None, "allow"),
        ("x://É.example.net\n/a\nb", "É.example.net\n", "/a\nb", None, "allow"),
        ("example.org/en/1", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (
            "https://example.net/" + "a" * 100_000,
            "example.net",
            "/" + "a" * 100_000,
            None,
            "allow",
        ),
    ] * 2
    blocklist_df = make_urls_df(
        spark,
        ["https://example.org/listed", "https://example.net/listed", None, "", "no url"]
        * 2,
    )
    rows = classify_urls(
        with_clashing_columns(make_urls_df(spark, [case[0] for case in expected])),
        blocklist_df,
        RULES,
    ).collect()
    assert to_multiset(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    ) == to_multiset(expected)
    assert_clashing_columns_preserved(rows)


def test_url_report_matches_brute_force_with_non_canonical_blocklist(spark, larger_dir):
    rules = [
        ("allow", "org", "/"),
        ("block", "example.org", "/es/"),
        ("block", "example.org", "/en/1"),
        ("allow", "com", "/fr/"),
        ("block", "com", "/de/"),
    ]

    def get_canonical_key(url):
        parts = urlsplit(url)
        query = "&".join(
            param
            for param in parts.query.split("&")
            if not param.startswith(("utm_", "ref="))
        )
        return parts.hostname.removeprefix("www."), parts.path.rstrip("/"), query

    urls = pq.read_table(f"{larger_dir}/pages.parquet")["url"].to_pylist()
    blocked_keys = set(map(get_canonical_key, urls[::3]))
    blocklist = [
        f"http://WWW.{host.upper()}:80/{path}/?utm_medium=list&{query}#top"
        for host, path, query in blocked_keys
    ]
    rows = url_report(
        corpus_table(spark, larger_dir, "pages"), make_urls_df(spark, blocklist)
    ).collect()
    expected = [
        brute_force.url_verdict(url, rules, get_canonical_key(url) in blocked_keys)
        for url in urls
    ]
    assert to_multiset(
        (row.host, row.path, row.rule, row.verdict) for row in rows
    ) == to_multiset(expected)


def test_equivalent_urls_have_same_canonical_form(spark):
    variants = [
        "https://example.com/a?b=1&c=2",
        "http://user@WWW.Example.com.:80//a/?c=2&utm_medium=x&b=1#part",
        "https://example.com:443/a/index.html?b=1&&c=2&fbclid",
    ]
    assert {
        row[0]
        for row in make_urls_df(spark, variants)
        .select(canonicalize_url("url"))
        .collect()
    } == {"example.com/a?b=1&c=2"}


def test_classify_urls_handles_empty_inputs(spark):
    assert (
        classify_urls(
            make_urls_df(spark, []), make_urls_df(spark, ["https://example.net/"])
        ).count()
        == 0
    )
    assert (
        classify_urls(
            make_urls_df(spark, ["https://example.net/"]), make_urls_df(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, absent_df = BlockedBloomFilter.of(spark.range(5_000), ["id"]).split(
        spark.range(105_000), ["id"]
    )
    assert absent_df.agg(F.min("id")).first()[0] >= 5_000
    assert (
        5_000 <= candidates_df.count() < 5_500
        and candidates_df.count() + absent_df.count() == 105_000
    )


def test_exact_join_removes_false_positives_of_saturated_bloom_filter(
    spark, no_broadcast
):
    ids_df = spark.range(3_000).select(
        when(col("id") % 3 == 0, 7).otherwise(col("id")).alias("id")
    )
    pages_df = ids_df.withColumn("url", concat(lit("https://example.net/"), "id"))
    classified_df = classify_urls(
        pages_df, pages_df.filter("id < 1000"), max_filter_bytes=64
    )
    assert "ShuffledHashJoin" in get_physical_plan(
        classified_df
    ) and "Python" not in get_physical_plan(classified_df)
    rows = classified_df.collect()
    assert len(rows) == 3_000 and all(row.listed == (row.id < 1_000) for row in rows)
