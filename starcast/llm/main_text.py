"""Extract the main text of web pages by removing the template content repeated across a host's pages."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64
from pyspark.sql.types import StructType

from starcast.llm.batches import (
    SLICE_BYTES,
    sizes_to_bounds,
    compressed,
    decompress_bytes,
    expanded_size,
    map_slices,
    to_python_objects,
    bounds_to_range_ids,
    sum_ranges,
    raw,
    make_struct_array,
    iter_slice_ranges,
)
from starcast.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    NO_SECTION,
    WEAK,
    WHOLE,
    Block,
    BoilerplateHint,
    parse_page_blocks,
)
from starcast.llm.repeats import (
    COMMON,
    FIXED,
    PAGE_KEY,
    REPEATED,
    SHARD_BYTES,
    UNIQUE,
    TemplateRules,
    repeated_runs,
)
from starcast.llm.urls import url_host
from starcast.toolkit.joins import LookupJoiner

_COVERED_SHARE = 0.8
_SCRAP_SHARE = 0.25
_DECLARED_SHARE = 0.1
# Per-token weight by repeat level, used to score page sections. Repeated text may be a duplicated article.
_REPEAT_LEVEL_WEIGHTS = {UNIQUE: 1, REPEATED: 0.25, COMMON: 0.25, FIXED: 0.001}


def extract_main_text(
    pages: DataFrame,
    rules: TemplateRules = TemplateRules(),
    shard_bytes: int = SHARD_BYTES,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Replace each page's `html` column with `text`, `n_blocks` and `n_template_blocks`.

    A suffix array over each host's pages finds repeated token runs, and `main_text` removes the blocks
    they cover. Tasks process about `shard_bytes` of a host at a time; this does not affect the result.

    Null or empty HTML yields empty text, and pages are never truncated. Pages without a host are grouped
    as one host. Duplicate pages are counted once, but all their rows are kept. Sections that are
    equally likely to be the body are both kept. Empty input returns no rows.
    """
    key_cols = xxhash64(url_host(url)).alias("host"), xxhash64(html).alias("digest")
    keyed_df = pages.select(
        struct("*").dropFields(html).alias("row"), *key_cols, col(html).alias("html")
    )
    # Compression cuts the shuffled page size by more than half if the repeats are too large to broadcast.
    compressed_df = keyed_df.withColumn(
        "html", map_slices("html", _compress_pages, "binary")
    )
    joined_df = LookupJoiner(keyed_df, PAGE_KEY)(
        compressed_df, repeated_runs(keyed_df.drop("row"), rules, shard_bytes)
    )

    def extract(htmls: pa.Array, repeats: pa.Array) -> pa.Array:
        slices = (
            slice(*span)
            for span in iter_slice_ranges(
                sizes_to_bounds(list(map(expanded_size, to_python_objects(htmls)))),
                SLICE_BYTES,
            )
        )
        return pa.concat_arrays(
            [
                _extract_text_batch(htmls[chunk], repeats[chunk], rules.run_tokens)
                for chunk in slices
            ]
        )

    result_schema = StructType.fromDDL(
        "text string, n_blocks long, n_template_blocks long"
    )
    row = col("row")
    result = arrow_udf(extract, result_schema).asNondeterministic()("html", "repeats")
    for name in result_schema.names:
        row = row.withField(name, col("result")[name])
    return (
        joined_df.select("row", result.alias("result"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _compress_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        map(compressed, to_python_objects(pages.cast(pa.large_binary()))), pa.binary()
    )


def _extract_text_batch(
    compressed_pages: pa.Array, repeats: pa.Array, run_tokens: int
) -> pa.Array:
    pages = [
        parse_page_blocks(decompress_bytes(payload).decode())
        for payload in to_python_objects(compressed_pages)
    ]
    page_bounds = sizes_to_bounds([len(blocks) for blocks in pages])
    block_bounds = sizes_to_bounds(
        [block.n_tokens for blocks in pages for block in blocks]
    )
    levels = _compute_block_repeat_levels(
        block_bounds, page_bounds, repeats, run_tokens
    )
    texts = [
        main_text(blocks, page_levels.tolist())
        for blocks, page_levels in zip(pages, np.split(levels, page_bounds[1:]))
    ]
    counts = {
        "n_blocks": np.diff(page_bounds),
        "n_template_blocks": sum_ranges(levels > UNIQUE, page_bounds),
    }
    return make_struct_array(text=pa.array(texts, pa.string()), **counts)


def _compute_block_repeat_levels(
    block_bounds: np.ndarray,
    page_bounds: np.ndarray,
    repeats: pa.Array,
    run_tokens: int,
) -> np.ndarray:
    """Return the highest repeat level whose runs cover most of each block. `page_bounds` holds block offsets."""
    runs = pc.list_flatten(repeats)
    token_levels = np.zeros(block_bounds[-1], np.uint8)
    digits, offsets = raw(runs.field("levels"))
    page_start = block_bounds[page_bounds[pc.list_parent_indices(repeats).to_numpy()]]
    starts = (page_start + runs.field("start").to_numpy() - offsets[:-1])[
        bounds_to_range_ids(offsets)
    ] + np.arange(len(digits))
    # Cap runs that span two blocks at COMMON: they are no evidence that either block has a fixed template slot.
    is_within_block = (
        starts + run_tokens
        <= block_bounds[np.searchsorted(block_bounds, starts, "right")]
    )
    levels = np.minimum(digits - ord("0"), np.where(is_within_block, FIXED, COMMON))
    for step in range(run_tokens):
        token_levels[starts + step] = np.maximum(token_levels[starts + step], levels)
    min_covered_tokens = _COVERED_SHARE * np.diff(block_bounds)
    return sum(
        sum_ranges(token_levels >= level, block_bounds) >= min_covered_tokens
        for level in (REPEATED, COMMON, FIXED)
    )


class _ScoredBlock(NamedTuple):
    block: Block
    level: int
    weight: float


def main_text(blocks: list[Block], levels: list[int]) -> str:
    """Return the main text of one page, given the repeat level of each block.

    The body is the section with the most unique text. Outside it, all repeated blocks are dropped. Inside
    it only FIXED blocks are, because articles quote and copy each other. Unless the body is marked up as
    an article, its leading and trailing repeated blocks are also trimmed. Elements marked up as menus,
    ads, forms or comments are dropped too, since they may differ on every page.
    """
    scored_blocks = [
        _ScoredBlock(block, level, _REPEAT_LEVEL_WEIGHTS[level] * block.n_tokens)
        for block, level in zip(blocks, levels)
        if block.zone == ARTICLE or not (block.zone == FURNITURE or block.mostly_links)
    ]
    scored_blocks, is_article = _select_content_zone(
        _drop_hinted_boilerplate(scored_blocks)
    )
    content_blocks = (
        []
        if not scored_blocks
        else (
            _select_article_blocks(scored_blocks)
            if is_article
            else _select_body_blocks(scored_blocks)
        )
    )
    return "\n".join(scored.block.text for scored in content_blocks)


def _drop_hinted_boilerplate(scored_blocks: list[_ScoredBlock]) -> list[_ScoredBlock]:
    """Drop blocks that the markup flags as boilerplate, unless their unique text contradicts the hint.

    A weak hint applies only to an element that is mostly repeats or links. A whole-name match is ignored
    only if the element holds the title and most of the page's weight. A partial match never removes an
    element that holds most of the remaining weight.
    """
    weights = defaultdict(float)
    prose_surplus = defaultdict(int)
    title_hints = set(_find_hints_enclosing_title(scored_blocks))
    for block, level, weight in scored_blocks:
        if hint := block.hint:
            weights[hint] += weight
            prose_surplus[hint] += (
                block.n_tokens
                if level == UNIQUE and not block.mostly_links
                else -block.n_tokens
            )
            while (hint := hint.outer) and hint not in weights:
                weights[hint] = 0
    outer_first = sorted(weights, key=lambda hint: hint.position)
    removed = set()
    remaining_weight = _total_weight(scored_blocks)
    for hint in reversed(outer_first):
        if hint.strength == WHOLE and hint not in title_hints:
            removed.add(hint)
            remaining_weight -= weights[hint]
        else:
            weights[hint.outer] += weights[hint]
            prose_surplus[hint.outer] += prose_surplus[hint]
    for hint in outer_first:
        should_keep = 2 * weights[hint] > remaining_weight or (
            hint.strength == WEAK and prose_surplus[hint] > 0
        )
        if hint.outer in removed or not should_keep:
            removed.add(hint)
    return [scored for scored in scored_blocks if scored.block.hint not in removed]


def _find_hints_enclosing_title(
    scored_blocks: list[_ScoredBlock],
) -> Iterator[BoilerplateHint]:
    """Yield the hints enclosing the first title, falling back to the first block of an article or main element."""
    title_hints = (
        scored.block.hint for scored in scored_blocks if scored.block.tag == "h1"
    )
    hint = next(
        chain(
            title_hints,
            (scored.block.hint for scored in scored_blocks if scored.block.is_declared),
        ),
        None,
    )
    while hint:
        yield hint
        hint = hint.outer


def _select_content_zone(
    scored_blocks: list[_ScoredBlock],
) -> tuple[list[_ScoredBlock], bool]:
    """Narrow a page to its main element and then to its articles, if they hold enough of its weight."""
    main_blocks = [scored for scored in scored_blocks if scored.block.in_main]
    if is_main := bool(main_blocks) and _total_weight(
        main_blocks
    ) >= _DECLARED_SHARE * _total_weight(scored_blocks):
        scored_blocks = main_blocks
    article_blocks, other_blocks = (
        [scored for scored in scored_blocks if (scored.block.zone == ARTICLE) == flag]
        for flag in (True, False)
    )
    only_article_has_title = _has_title(article_blocks) and not _has_title(other_blocks)
    article_share = (
        _total_weight(article_blocks) / _total_weight(scored_blocks)
        if article_blocks
        else 0
    )
    if article_share >= (
        _DECLARED_SHARE
        if only_article_has_title
        else 1 - _SCRAP_SHARE if is_main else _SCRAP_SHARE
    ):
        return article_blocks, True
    return (
        other_blocks
        if article_share < _SCRAP_SHARE and not only_article_has_title
        else scored_blocks
    ), False


def _select_article_blocks(scored_blocks: list[_ScoredBlock]) -> list[_ScoredBlock]:
    """Select the titled (or highest-weight) article and other substantial ones. Nested articles count as comments."""
    groups = _group_by_container(scored_blocks)
    body = max(
        groups.values(), key=lambda group: (_has_title(group), _total_weight(group))
    )
    min_weight = _SCRAP_SHARE * _total_weight(body)
    selected = [
        group
        for group in groups.values()
        if group is body
        or not group[0].block.is_nested
        and _total_weight(group) >= min_weight
    ]
    # Titles and articles duplicated across many of a host's pages are content, not template.
    is_duplicate = {
        group[0].block.container: 2 * _size(group, below=COMMON) < _size(group)
        for group in selected
    }
    candidates = (
        scored for scored in scored_blocks if scored.block.container in is_duplicate
    )
    return [
        scored
        for scored in candidates
        if scored.level < FIXED
        or scored.block.tag == "h1"
        or is_duplicate[scored.block.container]
    ]


def _select_body_blocks(scored_blocks: list[_ScoredBlock]) -> list[_ScoredBlock]:
    """Select the non-template blocks of the highest-weight container and the unique blocks around it."""
    groups = _group_by_container(scored_blocks)
    weights = Counter(
        {container: _total_weight(group) for container, group in groups.items()}
    )
    body = max(weights, key=weights.get)
    n_content_tokens = _size(groups[body], below=FIXED)
    # Once the body is selected, its retained tokens get full weight when compared with surrounding fragments.
    weights[body] = n_content_tokens or _size(groups[body])

    def should_keep(scored: _ScoredBlock) -> bool:
        return (
            scored.level < FIXED or not n_content_tokens
            if scored.block.container == body
            else scored.level == UNIQUE
        )

    indices = range(len(scored_blocks))
    margins = {
        *_find_template_margin(scored_blocks, indices, body),
        *_find_template_margin(scored_blocks, indices[::-1], body),
    }
    trimmed_indices = indices[
        _trim_to_body([scored.block for scored in scored_blocks], body, weights)
    ]
    return [
        scored_blocks[i]
        for i in trimmed_indices
        if i not in margins and should_keep(scored_blocks[i])
    ]


def _find_template_margin(
    scored_blocks: list[_ScoredBlock], indices: range, body: int
) -> list[int]:
    """Return the indices of the body's leading template blocks, scanning in the order of `indices`.

    If the body does not reach that edge of the page, the blocks must be at least COMMON. If they are at
    least as long as the body's unique text, they are treated as a duplicated article and kept.
    """
    body_indices = [i for i in indices if scored_blocks[i].block.container == body]
    min_level = COMMON if body_indices[0] != indices[0] else REPEATED
    margin = list(
        takewhile(lambda i: scored_blocks[i].level >= min_level, body_indices)
    )
    n_unique_tokens = _size((scored_blocks[i] for i in body_indices), below=REPEATED)
    return (
        margin
        if _size((scored_blocks[i] for i in margin), below=FIXED) < n_unique_tokens
        else []
    )


def _trim_to_body(blocks: list[Block], body: int, weights: Counter) -> slice:
    """Return a slice that trims minor fragments around the body if it holds most of the unique text.

    The body's headings are kept, as are blocks tied to it by the markup: the main element and sibling sections.
    """
    if (
        2 * weights[body] <= weights.total()
        or sum(block.container == body for block in blocks) < 2
    ):
        return slice(None)
    sections = {block.section_of for block in blocks if block.container == body} - {
        NO_SECTION
    }
    content_indices = [
        i
        for i, block in enumerate(blocks)
        if block.is_declared
        or block.section_of in sections
        or weights[block.container] >= _SCRAP_SHARE * weights[body]
    ]
    first = content_indices[0]
    while first and blocks[first - 1].tag in ("h1", "h2"):
        first -= 1
    return slice(first, content_indices[-1] + 1)


def _group_by_container(
    scored_blocks: list[_ScoredBlock],
) -> dict[int, list[_ScoredBlock]]:
    groups: dict[int, list[_ScoredBlock]] = {}
    for scored in scored_blocks:
        groups.setdefault(scored.block.container, []).append(scored)
    return groups


def _total_weight(scored_blocks: Iterable[_ScoredBlock]) -> float:
    return sum([scored.weight for scored in scored_blocks])


def _size(scored_blocks: Iterable[_ScoredBlock], below: int = FIXED + 1) -> int:
    return sum(
        scored.block.n_tokens for scored in scored_blocks if scored.level < below
    )


def _has_title(scored_blocks: Iterable[_ScoredBlock]) -> bool:
    return any(scored.block.tag == "h1" for scored in scored_blocks)
