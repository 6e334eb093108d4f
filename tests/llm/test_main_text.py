"""Tests for main-text extraction, using synthetic pages."""

import html
import re
from collections import defaultdict
from os.path import commonprefix
from urllib.parse import urlsplit

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.batches import sizes_to_bounds
from starcast.llm.html_blocks import parse_page_blocks
from starcast.llm.main_text import extract_main_text, main_text
from starcast.llm.queries import page_texts
from starcast.llm.suffix_array import find_repeat_intervals, build_suffix_array
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    to_multiset,
    frame,
    generate_text,
    with_clashing_columns,
)


def extract_texts(spark, pages, **options):
    """Return the main text of each (url, html) pair, in input order."""
    pages_df = frame(
        spark,
        [(i, *page) for i, page in enumerate(pages)],
        "page_id long, url string, html string",
    )
    rows = extract_main_text(with_clashing_columns(pages_df), **options).collect()
    assert_clashing_columns_preserved(rows)
    return [row.text for row in sorted(rows)]


def make_non_semantic_page(host, body):
    """Build a (url, html) pair with no semantic markup to distinguish the menu, body and footer."""
    menu = "".join(f"<li>{word}" for word in generate_text(host, 6).split())
    return (
        f"https://{host}/",
        f"<div><ul>{menu}</ul></div><div>{body}</div><div>{generate_text(host + 'foot', 30)}</div>",
    )


def test_extracts_article_text_from_generated_pages(
    spark, larger_dir, empty_corpus_dir
):
    expected = []
    for page in pq.read_table(f"{larger_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page["html"], re.S)[1].replace(
                "<b>", ""
            ),
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    result = page_texts(spark, larger_dir)
    assert to_multiset(row[:4] for row in result.collect()) == to_multiset(expected)
    assert page_texts(spark, empty_corpus_dir).count() == 0


def test_detects_template_per_host_from_repetition_alone(spark):
    quote = generate_text("quote", 20)
    bodies = [generate_text(n, 40) for n in range(8)]
    bodies[:2] = [f"{bodies[0]}\n{quote}", f"{quote}\n{bodies[1]}"]
    pages = [
        make_non_semantic_page("a.example", "<p>" + body.replace("\n", "<p>"))
        for body in bodies
    ]
    footer_text = generate_text("a.examplefoot", 30)
    assert extract_texts(
        spark, [*pages, ("https://b.example/", f"<p>{footer_text}")]
    ) == [*bodies, footer_text]


def test_keeps_non_semantic_article_duplicated_within_host(spark):
    article = f"{generate_text(0, 60)}\n{generate_text(1, 60)}"
    pages = [
        make_non_semantic_page(
            "a.example", f"{article}</div><div>seen {n} times".replace("\n", "<br>")
        )
        for n in range(2)
    ]
    other_pages = [
        make_non_semantic_page("a.example", generate_text(n, 40)) for n in range(5, 9)
    ]
    assert extract_texts(spark, pages + other_pages)[:2] == [article] * 2


def test_removes_teasers_from_both_duplicated_and_unique_articles(spark):
    articles = [
        f"{generate_text(n, 60)}\n{generate_text(n + 1, 60)}"
        for n in (0, 0, 2, 4, 6, 8)
    ]
    bodies = [
        f"{article}</div><div>{generate_text(f'teaser {i}', 12)}"
        for i, article in enumerate(articles)
    ]
    assert (
        extract_texts(
            spark,
            [
                make_non_semantic_page("a.example", body.replace("\n", "<br>"))
                for body in bodies
            ],
        )
        == articles
    )


def test_removes_site_wide_notice_inside_articles_but_keeps_duplicated_articles(spark):
    notice = generate_text("notice", 15)
    article = generate_text("story", 60)
    pages = [
        (
            "https://a.example/",
            f"<article><p>{generate_text(n, 60)}<p>{notice}</article>",
        )
        for n in range(6)
    ]
    duplicate_pages = [
        ("https://b.example/", f"<article><p>{article}<p>view {n}</article>")
        for n in range(6)
    ]
    assert extract_texts(spark, pages + duplicate_pages) == [
        generate_text(n, 60) for n in range(6)
    ] + [f"{article}\nview {n}" for n in range(6)]


def test_sharding_host_with_duplicate_pages_does_not_change_output(spark, no_broadcast):
    advert = generate_text("advert", 12)
    rarer_advert = generate_text("rarer", 12)
    extras = [advert] * 10 + [rarer_advert] * 9 + [""] * 181
    pages = [
        make_non_semantic_page("a.example", f"{generate_text(n, 30)}</div><div>{extra}")
        for n, extra in enumerate(extras)
    ]
    expected = [generate_text(n, 30) for n in range(len(extras))]
    for shard_bytes in (5_000, 10**9):
        assert (
            extract_texts(spark, pages + pages[:1] * 100, shard_bytes=shard_bytes)
            == expected + expected[:1] * 100
        )


@pytest.mark.parametrize("shard_bytes", [2_000, 10**9])
def test_removes_block_shared_by_two_pages_regardless_of_unrelated_pages(
    spark, shard_bytes
):
    bodies = [
        f"{generate_text(n, 30)}</div><div>{generate_text(f'advert {n // 2}', 12)}"
        for n in range(10)
    ]
    pages = [
        make_non_semantic_page("a.example", body)
        for body in [*bodies, *(generate_text(n, 30) for n in range(10, 200))]
    ]
    for n_pages in (10, 200):
        assert extract_texts(spark, pages[:n_pages], shard_bytes=shard_bytes) == [
            generate_text(n, 30) for n in range(n_pages)
        ]


def test_trims_repeated_leading_and_trailing_blocks_but_keeps_quotes_and_duplicated_articles(
    spark,
):
    header = generate_text("top", 10)
    quote = generate_text("quote", 12)
    article = generate_text("story", 80)
    cases = []
    for n in range(12):
        footer, text = (
            generate_text(f"foot {n % 4}", 15),
            f"{generate_text(n, 30)}\n{quote if n < 3 else n}\n{generate_text(n + 50, 30)}",
        )
        cases.append((("https://flat.example/", f"<p>{text}<p>{footer}"), text))
        cases.append(
            (make_non_semantic_page("wrapped.example", f"<p>{text}<p>{footer}"), text)
        )
    for n in range(2):
        cases.append(
            (
                (
                    "https://small.example/",
                    f"<p>{header}<p>{generate_text(n, 40)}<p>{quote}",
                ),
                generate_text(n, 40),
            )
        )
        cases.append(
            (
                ("https://copies.example/", f"<p>{article}<p>{n} views"),
                f"{article}\n{n} views",
            )
        )
    pages = [(url, page.replace("\n", "<p>")) for (url, page), _ in cases]
    assert extract_texts(spark, pages) == [text for _, text in cases]


def test_removes_unique_snippets_only_outside_article_container(spark):
    first = generate_text(1, 50)
    second = generate_text(2, 50)
    snippet = generate_text(3, 8)
    cases = {
        f"<div>{snippet}</div><h1>Title</h1><div><p>{first}<div>quote</div><p>{second}</div><div>{snippet}</div>": (
            f"Title\n{first}\nquote\n{second}"
        ),
        f"<div>{snippet}</div><div>{first}</div>": f"{snippet}\n{first}",
        f"<article><h1>Title</h1><p>{snippet}<article>{first}</article></article>": f"Title\n{snippet}",
        f"<div class=site-header>Site</div><div class=post-header>Title</div><p>{first}": f"Title\n{first}",
    }
    assert extract_texts(
        spark, [(f"https://{i}.example/", page) for i, page in enumerate(cases)]
    ) == [*cases.values()]


def test_keeps_short_lead_and_conclusion_in_main_element_and_sibling_sections(spark):
    lead, first, second, conclusion = parts = (
        generate_text(1, 40),
        generate_text(2, 200),
        generate_text(3, 200),
        generate_text(4, 60),
    )
    sections = f"<section><p>{lead}</section><section><p>{first}<p>{second}</section><section><p>{conclusion}</section>"
    pages = [
        f"<main>{sections}</main>",
        f"<main>{sections.replace('section>', 'div>')}</main>",
        f"<div>{generate_text(5, 8)}</div><div>{sections}</div><div><section>{generate_text(6, 8)}</section></div>",
        sections.replace("<section>", "<section><div>"),
    ]
    texts = extract_texts(
        spark, [(f"https://{i}.example/", page) for i, page in enumerate(pages)]
    )
    assert texts == ["\n".join(parts)] * len(pages)


def test_keeps_unique_article_despite_misleading_attributes_and_teasers(spark):
    first = generate_text(1, 200)
    second = generate_text(2, 200)
    comments = generate_text(3, 2_000)
    body = f"<p>{first}<p>{second}"
    full_text = f"{first}\n{second}"
    cases = {
        f'<article class="post comments-open">{body}</article>': full_text,
        f'<div class="content-sidebar-wrap"><article>{body}</article><div class=sidebar>Links</div></div>': full_text,
        f"<div class=content-sidebar-wrap>{body}</div><div id=comments>{comments}</div>": full_text,
        f"<main>{body}</main><article>Read this next</article>": full_text,
        f"<main>{body}<article>Read this next</article></main>": full_text,
        f"<main><article>{first}</article><article>{second}</article></main>": full_text,
        f'<article><p>{first}<section id="related-work"><p>{second}</section></article>': full_text,
        f'<article><h2 id="market-share">Share</h2>{body}</article>': f"Share\n{full_text}",
        f"<div>{first}</div><div>{second}</div>": full_text,
        f"<form><div class=widget><h1>Title</h1>{body}</div></form>": f"Title\n{full_text}",
        f"<article>{body}<section id=comments>{comments}</section></article>": full_text,
        f"<div class=sidebar-left>{generate_text(4, 150)}</div><div>{body}</div>": full_text,
    }
    assert extract_texts(
        spark, [(f"https://{i}.example/", page) for i, page in enumerate(cases)]
    ) == [*cases.values()]


def test_removes_fixed_position_notice_for_any_host_size_but_keeps_common_sentence(
    spark,
):
    notice = generate_text("notice", 15)
    common_sentence = generate_text("stock", 15)
    cases = []
    for host, n_pages in (("small", 60), ("larger", 90), ("huge", 900)):
        for n in range(n_pages):
            blocks = [generate_text(f"{n} {i}", 25) for i in range(2 + n % 3)]
            blocks.insert(1 + n % 4, common_sentence)
            page_blocks = [blocks[0], notice, *blocks[1:]] if n < 60 else blocks
            cases.append(
                (
                    (
                        f"https://{host}.example/",
                        f"<article><p>{'<p>'.join(page_blocks)}",
                    ),
                    "\n".join(blocks),
                )
            )
    assert extract_texts(spark, [page for page, _ in cases], shard_bytes=20_000) == [
        text for _, text in cases
    ]


def test_template_removal_matches_brute_force_without_markup_hints(spark, larger_dir):
    pages_by_host = defaultdict(list)
    for page in pq.read_table(f"{larger_dir}/pages.parquet").to_pylist():
        flat_html = re.sub(
            "</?(article|nav|footer|div|ul)[^>]*>",
            "<p>",
            re.sub("</?a( [^>]*)?>", "", page["html"]),
        )
        # Use only two hosts so that each has enough pages for the menus, adverts and footers to repeat.
        host = f"{page['page_id'] % 2}.example"
        pages_by_host[host].append(
            (f"https://{host}/", flat_html.replace(urlsplit(page["url"]).netloc, host))
        )
    expected, unfiltered = [], []
    for pages in pages_by_host.values():
        blocks = [parse_page_blocks(page) for _, page in pages]
        expected += map(main_text, blocks, brute_force.template_levels(blocks))
        unfiltered += [
            main_text(page_blocks, [0] * len(page_blocks)) for page_blocks in blocks
        ]
    assert sum(map(str.__ne__, expected, unfiltered)) > 0.7 * len(expected)
    for shard_bytes in (5_000, 10**9):
        assert (
            extract_texts(
                spark, sum(pages_by_host.values(), []), shard_bytes=shard_bytes
            )
            == expected
        )


def test_handles_edge_case_pages(spark):
    long_text = generate_text(0, 60_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>only a menu</nav>", ""),
        ("no markup,  1 < 2 &amp;&#x41;&nbsp;&lt;b&gt;", "no markup, 1 < 2 &A <b>"),
        (f"<p>{long_text}", long_text),
        (
            "<P>un<b>bro</b>ken<BR>line</i></p><script>'<p>'</script><!-- <p>no --><style>p{}",
            "unbroken\nline",
        ),
        (
            '<title>t</title><header>top</header><p title="a>b">kept<div hidden>no</div><form>no</form>',
            "kept",
        ),
        (
            "<form><div class='has-sidebar'><article><header><h1>Title</h1></header><p>One <span class=ad>buy</span>"
            "two<div id='reader-comments'><article>me too</article></div>"
            "<ul><li>a<li>b</ul></article>more</div></form>",
            "Title\nOne two\na\nb",
        ),
    ] * 2
    assert extract_texts(spark, [(None, page) for page, _ in cases]) == [
        text for _, text in cases
    ]


@pytest.mark.parametrize(
    "unit",
    ["<div>", "</b>", "<a x='", "<!--", "<script", "<", "&#9", "<p><b>", "=", "9"],
)
def test_parses_pathological_markup_in_linear_time(unit):
    assert parse_page_blocks(f"first<p>&#{unit * 50_000}")[0].text == "first"


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_and_lcp_array_match_naive_sort(symbols):
    suffix_order, lcp = build_suffix_array(np.array(symbols, np.uint64))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_order] == suffixes
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=25), max_size=6), st.integers(1, 7)
)
def test_suffix_array_intervals_map_one_to_one_to_distinct_ngrams(pages, length):
    ngrams = [
        tuple(page[start : start + length])
        for page in pages
        for start in range(len(page) - length + 1)
    ]
    tokens = np.array([token for page in pages for token in page], np.uint64)
    intervals = find_repeat_intervals(
        tokens, sizes_to_bounds([len(page) for page in pages]), length
    ).tolist()
    assert (
        len(set(ngrams))
        == len(set(intervals))
        == len(set(zip(ngrams, intervals, strict=True)))
    )
