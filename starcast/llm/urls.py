"""URL classification using a small set of host and path rules and a block list of any size."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from starcast.llm.bloom import MAX_FILTER_BYTES, bloom_left_join
from starcast.toolkit.scratch import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|\z)"


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        """The rule name used in reports, such as `example.org/en/`."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, with A-Z lowercased; empty if missing."""
    return translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`; empty if missing."""
    return _part(url, 2)


def canonicalize_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, default port, `www.`, fragment, tracking parameters, repeated and
    trailing slashes and index files, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(
        regexp_replace(url_path(url), "//+", "/"), r"/(index\.(html?|php))?\z", ""
    )
    query_params = F.filter(
        split(_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return concat(nullif(host, lit("")), concat_ws("?", path, query))


def classify_urls(
    df: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    url: str = "url",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `listed` to every row. Both inputs need the column named by `url`.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, a
    URL is blocked when its canonical form is on the block list. A blocked Bloom filter of the list
    rules out most URLs without a shuffle; an exact hash join checks the rest.

    A null URL, or one without `://`, has an empty host and path and is allowed; on the block list it
    is ignored. Duplicate rows are each classified, and duplicate block list entries count once. An
    empty block list blocks nothing, and an empty input returns no rows.
    """
    blocked_urls_df = (
        block_list.select(canonicalize_url(url).alias("canonical")).dropna().distinct()
    )
    keyed_df = df.select(
        struct("*").alias("row"),
        coalesce(canonicalize_url(url), lit("")).alias("canonical"),
    )
    joined_df = bloom_left_join(
        keyed_df,
        ["canonical"],
        materialize(blocked_urls_df.withColumn("hit", lit(True))),
        max_filter_bytes,
    )
    flagged_df = joined_df.select(
        col("row").withField("listed", col("hit").isNotNull()).alias("row")
    ).select("row.*")

    rule_name = lit(None).cast("string")
    verdict = when(col("listed"), "block").otherwise("allow")
    for rule in sorted(reversed(rules), key=lambda rule: len(rule.name)):
        is_match = rule.fits(col("host"), col("path"))
        rule_name = when(is_match, rule.name).otherwise(rule_name)
        verdict = when(is_match, rule.verdict).otherwise(verdict)
    url_parts = {"host": url_host(url), "path": url_path(url)}
    return flagged_df.withColumns(url_parts).withColumns(
        {"rule": rule_name, "verdict": verdict}
    )


def _part(url: Column | str, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))
