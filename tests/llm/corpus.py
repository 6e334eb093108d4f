"""Synthetic documents and helpers for building test DataFrames from them."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from starcast.session import create_small_df as frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' temporary columns, and names that need quoting.
CLASHING_COLUMNS = [
    "row",
    "doc",
    "_salt",
    "_block",
    "canonical",
    "serial",
    "pool",
    "node",
    "digest",
    "guess",
    "shard",
    "a.b c",
]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()


def generate_text(seed, n_words):
    """Generate `n_words` random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows():
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "1234 !!",
        "One",
        "one",
        "trailing  ",
        "next\u00a0word \u2003em \x1c\x85 nul\x00 <|endoftext|> it's 'LL 😀 é\u0301 漢字 \n\n x",
        generate_text(1, 40_000),
        "x" * 30_000,
        generate_text(2, 80),
        generate_text(2, 80).upper(),
        "same line\n\nsame line\n \n \nsame line \n" * 30,
    ]
    rows = [
        (doc_id, text, "xx", "test", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[10],
        rows[10],
        (10, generate_text(3, 90), None, None, None),
        (None, generate_text(4, 70), "xx", None, 1),
        (None,) * 5,
    ]


def documents(spark, texts):
    """Create a DataFrame of `doc_id` and `text`, with ids starting at 0."""
    return frame(spark, list(enumerate(texts)), "doc_id long, text string")


def with_clashing_columns(df):
    return df.withColumns({name: lit(f"mine {name}") for name in CLASHING_COLUMNS})


def assert_clashing_columns_preserved(rows):
    assert {tuple(row[name] for name in CLASHING_COLUMNS) for row in rows} == {
        tuple(f"mine {name}" for name in CLASHING_COLUMNS)
    }


def to_multiset(rows):
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows))
