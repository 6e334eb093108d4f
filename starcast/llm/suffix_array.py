"""Suffix array and LCP array construction for finding repeats in concatenated token streams."""

from __future__ import annotations

import numpy as np

from starcast.llm.batches import bounds_to_range_ids
from starcast.llm.words import find_window_starts


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) length with its predecessor.

    Prefix doubling (Manber and Myers 1993) doubles the ranked prefix length in each pass until all
    ranks are distinct. Walking the saved ranks in reverse then gives each LCP length bit by bit.
    """
    suffix_array, ranks = _sort_and_dense_rank(symbols)
    ranks_by_pass = []
    while ranks.max() < len(symbols):
        keys = ranks[:-1] * np.int64(len(ranks))
        step = 1 << len(ranks_by_pass)
        keys[:-step] += ranks[step:-1]
        ranks_by_pass.append(ranks)
        suffix_array, ranks = _sort_and_dense_rank(keys)
    lcp = np.zeros(len(symbols), np.int64)
    for power, ranks in reversed(list(enumerate(ranks_by_pass))):
        lcp[1:] += (
            ranks[suffix_array[1:] + lcp[1:]] == ranks[suffix_array[:-1] + lcp[1:]]
        ) << power
    return suffix_array, lcp


def _sort_and_dense_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the keys and their 1-based dense ranks, with a trailing 0 as the end sentinel."""
    order = np.argsort(keys)
    is_new_key = np.ones(len(keys), bool)
    ranks = np.zeros(len(keys) + 1, np.int32)
    is_new_key[1:] = np.diff(keys[order]) != 0
    ranks[order] = np.cumsum(is_new_key)
    return order, ranks


def find_repeat_intervals(
    tokens: np.ndarray, bounds: np.ndarray, length: int
) -> np.ndarray:
    """Return the suffix array interval id of every window of `length` tokens within a stream, in input order.

    An interval ends where the LCP drops below `length`, so it holds every occurrence of one window.
    A longer repeat is fully covered by the repeated windows it contains.
    """
    # A unique separator after each stream bounds the LCP, and so the number of passes, by the longest stream.
    suffix_array, lcp = build_suffix_array(
        np.insert(tokens, bounds[1:], ~np.arange(len(bounds) - 1, dtype=np.uint64))
    )
    interval_ids, (starts, window_bounds) = np.empty(
        len(suffix_array), np.int64
    ), find_window_starts(bounds, length)
    interval_ids[suffix_array] = np.cumsum(lcp < length)
    return interval_ids[starts + bounds_to_range_ids(window_bounds)]
