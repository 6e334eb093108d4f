"""Tests for the memory that corpus operators retain in Python workers, which Spark reuses across jobs."""

import tracemalloc

import pyarrow as pa

from starcast.llm.credentials import SecretScanner
from starcast.llm.starter_labels import secret_labels
from starcast.llm.tokens import WordTokenCache
from tests.helpers import get_physical_plan


def test_word_token_cache_has_low_memory_overhead():
    batch_sizes = []

    def encode(words):
        batch_sizes.append(len(words))
        return [word[::-1] for word in words]

    words = [b"", *(b"%d" % number for number in range(100_000))]
    baseline_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    cache = WordTokenCache()
    cache.ids([bytes(bytearray(word)) for word in words], encode)
    retained_bytes = (
        tracemalloc.get_traced_memory()[0]
        + pa.total_allocated_bytes()
        - baseline_arrow_bytes
    )
    tracemalloc.stop()
    assert retained_bytes < 8e6
    assert (
        cache.ids(words, encode).to_pylist() == [word[::-1] for word in words]
        and batch_sizes[-1] < len(words) / 10
    )


def test_scanner_training_uses_one_python_worker_per_task(spark, monkeypatch):
    labels_df, plans = secret_labels(spark), []
    original_to_arrow = type(labels_df).toArrow
    monkeypatch.setattr(
        type(labels_df),
        "toArrow",
        lambda df: plans.append(get_physical_plan(df)) or original_to_arrow(df),
    )
    SecretScanner.fit(labels_df)
    assert "Exchange" in plans[0].split("MapInArrow")[1]
