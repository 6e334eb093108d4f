"""Find token runs (n-grams) repeated across a host's pages. Results are exact and independent of host size.

Most text is unique, so it is not worth sorting. A fingerprint pass that uses a few bits per run finds
candidate passages with no false negatives. The candidates are deduplicated, and each host's suffix array
is built over them. The suffix array is partitioned by the leading tokens of each suffix, which keeps all
occurrences of a run in one partition.

Both passes are a request/response exchange within a host: each shard sends one message per partition,
each partition responds to the shards that contacted it, and the shards compute their results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    octet_length,
    pmod,
    struct,
    when,
)

from starcast.llm.batches import (
    sizes_to_bounds,
    compressed,
    decompress_bytes,
    binary_array_from_buffers,
    map_slices,
    to_python_objects,
    bounds_to_range_ids,
    sum_ranges,
    raw,
    iter_slice_ranges,
)
from starcast.llm.html_blocks import N_ZONES, Block, parse_page_blocks
from starcast.llm.staging import LOADS_PER_TASK, group_in_tasks, stage, total
from starcast.llm.suffix_array import find_repeat_intervals
from starcast.llm.words import (
    hash_windows,
    find_window_starts,
    hash_words,
    find_word_spans,
)
from starcast.toolkit.joins import LookupJoiner, lookup_join
from starcast.toolkit.scratch import leaves_only_result

SHARD_BYTES = 4 << 20
UNIQUE, REPEATED, COMMON, FIXED = range(4)
PAGE_KEY = ["host", "digest"]
_PASSAGE_KEY = ["host", "passage"]
_ROW_BYTES = 100
# Compressed bytes per token stream, chosen so that its arrays fit in the CPU cache.
_STREAM_BYTES = 128 << 10
# A run's fingerprint is the minimum hash of this many shorter runs within it. Adjacent runs usually share it.
_CHOICES = 4
_MESSAGE_SCHEMA = "host long, sender long, receiver long, content binary"


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying a run of `run_tokens` tokens (words and block-opening tags) as template text.

    A run is REPEATED if it appears on at least `repeated_pages` of the host's distinct pages, and COMMON
    at `common_pages`, which rules out one page merely quoting another. Articles repeat stock sentences
    too, but only template text stays in one slot. A run is therefore FIXED where at least `fixed_pages`
    pages, and `fixed_share` of all its occurrences, have it at the same block offset from the start or
    end of their container. Pages without the run do not affect its level, however many there are.
    """

    run_tokens: int = 8
    repeated_pages: int = 2
    common_pages: int = 3
    fixed_pages: int = 5
    fixed_share: float = 0.95


@leaves_only_result
def repeated_runs(
    pages: DataFrame, rules: TemplateRules, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the `repeats` of each distinct page that has any. Requires `html` and numeric `host` and `digest` columns.

    Each repeat has `start`, the token offset of its first run in the page, and `levels`, one digit per run.
    """
    occurrences = _run_sharded_step(
        *_add_outlines(pages, shard_bytes), _FingerprintPass, rules, shard_bytes
    )
    attribute_aggs = (F.max(name).alias(name) for name in ("text", "head", "tail"))
    count_aggs = count_if("is_first").alias("n_pages"), count("*").alias("n_places")
    passages = stage(
        occurrences.groupBy(*_PASSAGE_KEY).agg(*attribute_aggs, *count_aggs)
    )
    host_sizes = stage(
        passages.groupBy("host").agg(F.sum(octet_length("text")).alias("n_bytes"))
    )
    levels = _run_sharded_step(
        lookup_join(passages, "host", host_sizes),
        host_sizes,
        _SuffixArrayPass,
        rules,
        shard_bytes,
    )
    repeats = lookup_join(
        occurrences.select(*PAGE_KEY, "start", "passage"),
        _PASSAGE_KEY,
        levels,
        how="inner",
    )
    return repeats.groupBy(*PAGE_KEY).agg(
        collect_list(struct("start", "levels")).alias("repeats")
    )


def _run_sharded_step(
    df: DataFrame,
    host_sizes: DataFrame,
    step: type[_FingerprintPass | _SuffixArrayPass],
    rules: TemplateRules,
    shard_bytes: int,
) -> DataFrame:
    """Run one request/response pass. Both `df` and `host_sizes` must have each host's `n_bytes`."""

    def build_messages(
        group: pa.Table, sender_col: str, payloads: Mapping[int, bytes]
    ) -> pa.Table:
        sender_columns = (
            group.select(["host", sender_col])
            .take(np.zeros(len(payloads), int))
            .columns
        )
        columns = [
            *sender_columns,
            pa.array(payloads.keys(), pa.int64()),
            pa.array(payloads.values(), pa.binary()),
        ]
        return pa.table(columns, ["host", "sender", "receiver", "content"])

    def read_payloads(messages: pa.Table) -> dict[int, bytes]:
        return dict(
            sorted(
                zip(
                    to_python_objects(messages["sender"]),
                    to_python_objects(messages["content"]),
                )
            )
        )

    def handle_requests(messages: pa.Table) -> pa.Table:
        payloads = read_payloads(messages)
        return build_messages(
            messages,
            "receiver",
            dict(zip(payloads, step.answer(list(payloads.values()), rules))),
        )

    # Assign two full shards per task, since shards are compute-heavy relative to their size.
    n_loads = LOADS_PER_TASK * total(host_sizes, "n_bytes") / (2 * shard_bytes)
    size_in_shards = col("n_bytes") / shard_bytes
    shard_columns = {
        "shard": pmod(step.key, ceil(size_in_shards)),
        "n_parts": step.n_parts(ceil(size_in_shards), rules),
    }
    shards = group_in_tasks(
        df.withColumns(shard_columns).drop("n_bytes"), ["host", "shard"], n_loads
    )
    requests = shards.applyInArrow(
        lambda shard: build_messages(shard, "shard", step(shard, rules).ask()),
        _MESSAGE_SCHEMA,
    )
    responses = group_in_tasks(requests, ["host", "receiver"], n_loads).applyInArrow(
        handle_requests, _MESSAGE_SCHEMA
    )
    cogrouped = shards.cogroup(group_in_tasks(responses, ["host", "receiver"], n_loads))
    return stage(
        cogrouped.applyInArrow(
            lambda shard, messages: step(shard, rules).conclude(
                read_payloads(messages)
            ),
            step.columns,
        )
    )


def _add_outlines(pages: DataFrame, shard_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Return the pages with their `outline`, and the host sizes. Deduplicate pages whose copies would fill a shard."""
    row_size = coalesce(octet_length("html"), lit(0)) + _ROW_BYTES
    page_sizes = stage(
        pages.groupBy(*PAGE_KEY).agg(
            F.max(row_size).alias("size"), F.sum(row_size).alias("total")
        )
    )
    is_hot_key = col("total") - col("size") > shard_bytes
    n_bytes = F.sum(when(is_hot_key, col("size")).otherwise(col("total"))).alias(
        "n_bytes"
    )
    host_sizes = stage(page_sizes.groupBy("host").agg(n_bytes))
    retained_pages = pages
    if not (
        hot_keys := stage(page_sizes.filter(is_hot_key).select(*PAGE_KEY))
    ).isEmpty():
        page_joiner = LookupJoiner(pages, PAGE_KEY)
        deduplicated = page_joiner(pages, hot_keys, how="left_semi").dropDuplicates(
            PAGE_KEY
        )
        retained_pages = page_joiner(pages, hot_keys, how="left_anti").unionByName(
            deduplicated
        )
    # Look up only the hosts that span multiple shards, which are few enough to broadcast on most crawls.
    large_hosts = stage(host_sizes.filter(col("n_bytes") > shard_bytes))
    outlines = retained_pages.select(
        *PAGE_KEY, map_slices("html", _build_outlines, "binary").alias("outline")
    )
    return (
        LookupJoiner(pages, "host")(outlines, large_hosts).fillna(1, "n_bytes"),
        host_sizes,
    )


def _build_outlines(pages: pa.Array) -> pa.Array:
    """Serialize each page's tokens and each block's size and slots (zone plus offset from either end of its container)."""

    def build_outline(blocks: list[Block]) -> bytes:
        blocks_by_container = defaultdict(list)
        layout = [()] * len(blocks)
        for idx, block in enumerate(blocks):
            blocks_by_container[block.container, block.hint].append((idx, block))
        for siblings in blocks_by_container.values():
            for head_offset, (idx, block) in enumerate(siblings):
                tail_offset = len(siblings) - head_offset
                layout[idx] = (
                    block.n_tokens,
                    head_offset * N_ZONES + block.zone,
                    tail_offset * N_ZONES + block.zone,
                )
        return _serialize(
            [" ".join([block.tokens for block in blocks]).encode()],
            np.array(layout, np.int64),
        )

    return pa.array(
        [build_outline(parse_page_blocks(page)) for page in to_python_objects(pages)],
        pa.binary(),
    )


class _TokenStream:
    """A small batch of pages as one token stream. Consecutive runs with the same fingerprint store it once."""

    def __init__(self, pages: pa.Table, length: int):
        self._digests = pages["digest"].to_numpy()
        self._length = length
        self._texts, self._layout, _ = _deserialize(
            to_python_objects(pages["outline"]), width=3
        )
        self._tokens, self._bounds = hash_words(self._texts)
        self._starts, run_bounds = find_window_starts(self._bounds, length)
        self._page = bounds_to_range_ids(run_bounds)

        width = max(length - _CHOICES + 1, 1)
        min_hashes = hash_windows(
            self._tokens, slice(max(len(self._tokens) - width + 1, 0)), width
        )
        for _ in range(length - width):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        min_hashes = min_hashes[self._starts]
        self._changes = _changes(min_hashes, self._page)
        # Only the low 32 bits are sent; the higher bits are the partition ID.
        self.fingerprints = min_hashes[self._changes] % (
            pages["n_parts"][0].as_py() << 32
        )
        self.holders = self._digests[self._page[self._changes]]

    def passages(self, repeated_fingerprints: np.ndarray) -> pa.Table:
        """Return one row per sequence of consecutive runs that have a repeated fingerprint and start in the same slot.

        `is_first` marks the first occurrence of a passage's runs in its page, so counting it counts distinct pages.
        """
        is_candidate = np.repeat(
            _is_in(self.fingerprints, repeated_fingerprints),
            np.diff(self._changes, append=len(self._starts)),
        )
        starts = self._starts[is_candidate]
        page_ids = self._page[is_candidate]
        block_sizes = self._layout[:, :1]
        is_first = _is_first_in_group(
            hash_windows(self._tokens, starts, self._length) + page_ids
        )
        # Blocks shorter than a run need no slot, so a menu becomes a single passage.
        slots = (self._layout[:, 1:] * (block_sizes >= self._length))[
            np.searchsorted(np.cumsum(block_sizes), starts, "right")
        ]
        first_runs, texts = _merge_consecutive_runs(
            self._texts, starts, self._length, is_first, *slots.T
        )
        keys = (
            xxhash.xxh3_64_digest(text + slot.tobytes())
            for text, slot in zip(texts, slots[first_runs])
        )
        columns = {
            "digest": self._digests[page_ids[first_runs]],
            "start": starts[first_runs] - self._bounds[page_ids[first_runs]],
            "passage": np.frombuffer(b"".join(keys), "<i8"),
            "is_first": is_first[first_runs],
            "head": slots[first_runs, 0],
            "tail": slots[first_runs, 1],
        }
        return pa.table({**columns, "text": pa.array(texts, pa.string())})


class _FingerprintPass:
    """First pass, over a shard of pages. A run is a repeat candidate if another page has its fingerprint."""

    key = "digest"
    columns = "digest long, start long, passage long, is_first boolean, head long, tail long, text string, host long"

    def __init__(self, pages: pa.Table, rules: TemplateRules):
        self._pages = pages.filter(_is_first_in_group(pages["digest"].to_numpy()))
        self._length = rules.run_tokens

    @staticmethod
    def n_parts(n_shards: Column, rules: TemplateRules) -> Column:
        """Return the partition count. Fingerprints are small enough for one partition per eight shards."""
        return ceil(n_shards / 8)

    def ask(self) -> dict[int, bytes]:
        """Return the fingerprints for each partition: twice if on multiple pages of this shard, otherwise once."""
        fingerprints, digests = np.hstack(
            [(stream.fingerprints, stream.holders) for stream in self._streams()]
        )
        order = np.argsort(fingerprints)
        starts, sorted_digests = (
            _changes(sorted_fingerprints := fingerprints[order]),
            digests[order],
        )
        outgoing = np.repeat(
            sorted_fingerprints[starts],
            1
            + (
                np.minimum.reduceat(sorted_digests, starts)
                < np.maximum.reduceat(sorted_digests, starts)
            ),
        )
        return {
            partition: outgoing[indices].astype("<u4").tobytes()
            for partition, indices in _positions_by_label(outgoing >> 32).items()
        }

    @staticmethod
    def answer(requests: list[bytes], rules: TemplateRules) -> list[bytes]:
        """Return, for each shard, its fingerprints that occur more than once across all requests."""
        fingerprints = np.frombuffer(b"".join(requests), "<u4")
        sorted_fingerprints = np.sort(fingerprints)
        splits = sizes_to_bounds([len(request) // 4 for request in requests])[1:-1]
        is_repeated = _is_in(
            fingerprints,
            sorted_fingerprints[1:][
                sorted_fingerprints[1:] == sorted_fingerprints[:-1]
            ],
        )
        return [
            chunk[mask].tobytes()
            for chunk, mask in zip(
                np.split(fingerprints, splits), np.split(is_repeated, splits)
            )
        ]

    def conclude(self, responses: Mapping[int, bytes]) -> pa.Table:
        """Return the candidate passages. Among duplicates, only the first carries the text."""
        chunks = [
            partition << 32 | np.frombuffer(payload, "<u4").astype(np.int64)
            for partition, payload in responses.items()
        ]
        repeated_fingerprints = np.concatenate([np.zeros(0, np.int64), *chunks])
        candidates = pa.concat_tables(
            [stream.passages(repeated_fingerprints) for stream in self._streams()]
        )
        texts = pc.if_else(
            _is_first_in_group(candidates["passage"].to_numpy()),
            candidates["text"],
            None,
        )
        host = self._pages["host"].take(np.zeros(len(candidates), int))
        return (
            candidates.drop_columns("text")
            .append_column("text", texts)
            .append_column("host", host)
            .combine_chunks()
        )

    def _streams(self) -> Iterator[_TokenStream]:
        for start, stop in iter_slice_ranges(
            sizes_to_bounds(pc.binary_length(self._pages["outline"]).to_numpy()),
            _STREAM_BYTES,
        ):
            yield _TokenStream(self._pages[start:stop], self._length)


class _SuffixArrayPass:
    """Exact pass, over a shard of distinct passages. Each suffix array partition classifies its own runs."""

    key = "passage"
    columns = "host long, passage long, levels string"
    _FACTS = "n_pages", "n_places", "head", "tail"

    def __init__(self, passages: pa.Table, rules: TemplateRules):
        self._passages = passages
        self._texts = passages["text"].combine_chunks()
        self._length = rules.run_tokens
        tokens, bounds = hash_words(self._texts)
        self._starts, self._run_bounds = find_window_starts(bounds, self._length)
        self._part = (
            hash_windows(tokens, self._starts, self._length)
            % passages["n_parts"][0].as_py()
        )

    @staticmethod
    def n_parts(n_shards: Column, rules: TemplateRules) -> Column:
        """Return the partition count. Adjacent runs may go to different partitions, each with a copy of all its tokens."""
        return (n_shards - 1) * rules.run_tokens + 1

    def ask(self) -> dict[int, bytes]:
        """Return, for each partition, the passage excerpts in which its suffixes start."""
        first_runs, texts = _merge_consecutive_runs(
            self._texts, self._starts, self._length, self._part
        )
        metadata = np.column_stack([self._passages[name] for name in self._FACTS])[
            bounds_to_range_ids(self._run_bounds)[first_runs]
        ]
        partitions = _positions_by_label(self._part[first_runs]).items()
        return {
            partition: _serialize(
                [texts[idx] for idx in indices.tolist()], metadata[indices]
            )
            for partition, indices in partitions
        }

    @classmethod
    def answer(cls, requests: list[bytes], rules: TemplateRules) -> list[bytes]:
        """Return the level of each requested run, based on the pages and slots in its suffix array interval."""
        texts, metadata, request_bounds = _deserialize(requests, len(cls._FACTS))
        tokens, bounds = hash_words(texts)
        _, run_bounds = find_window_starts(bounds, rules.run_tokens)
        interval_ids = find_repeat_intervals(tokens, bounds, rules.run_tokens)
        page_counts, occurrence_counts, *slots = metadata[
            bounds_to_range_ids(run_bounds)
        ].T
        n_pages, n_occurrences = (
            np.bincount(interval_ids, counts)[interval_ids]
            for counts in (page_counts, occurrence_counts)
        )
        levels = np.select(
            [n_pages >= rules.common_pages, n_pages >= rules.repeated_pages],
            [COMMON, REPEATED],
            UNIQUE,
        )
        for slot in slots:
            _, group_ids = np.unique(interval_ids << 32 | slot, return_inverse=True)
            slot_pages, slot_occurrences = (
                np.bincount(group_ids, counts)[group_ids]
                for counts in (page_counts, occurrence_counts)
            )
            levels[
                (slot_pages >= rules.fixed_pages)
                & (slot_occurrences >= rules.fixed_share * n_occurrences)
            ] = FIXED
        return [
            chunk.tobytes()
            for chunk in np.split(
                levels.astype(np.uint8), run_bounds[request_bounds[1:-1]]
            )
        ]

    def conclude(self, responses: Mapping[int, bytes]) -> pa.Table:
        """Return the run levels, as a string of digits, for each passage with a confirmed repeat."""
        levels = np.empty(len(self._part), np.uint8)
        levels[np.argsort(self._part, kind="stable")] = np.frombuffer(
            b"".join(responses.values()), np.uint8
        )
        digits = binary_array_from_buffers(levels + ord("0"), self._run_bounds).cast(
            pa.string()
        )
        classified = self._passages.select(_PASSAGE_KEY).append_column("levels", digits)
        return classified.filter(sum_ranges(levels, self._run_bounds) > UNIQUE)


def _serialize(lines: list[bytes], matrix: np.ndarray) -> bytes:
    """Compress token lines and an integer matrix. The matrix is stored as byte planes, which are mostly zero."""
    return compressed(
        b"\n".join(lines)
        + b"\t"
        + matrix.astype("<i8", order="C").view(np.uint8).T.tobytes()
    )


def _deserialize(
    payloads: list[bytes], width: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the concatenated lines and matrices of all payloads, and each payload's bounds within the lines."""
    texts, byte_planes = zip(
        *(decompress_bytes(payload).split(b"\t", 1) for payload in payloads)
    )
    lines = pc.split_pattern(pa.array(texts), "\n")
    matrix_bytes = np.hstack(
        [
            np.frombuffer(buffer, np.uint8).reshape(8 * width, -1)
            for buffer in byte_planes
        ]
    )
    return lines.values, matrix_bytes.T.copy().view("<i8"), lines.offsets.to_numpy()


def _merge_consecutive_runs(
    texts: pa.Array, starts: np.ndarray, length: int, *labels: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Merge consecutive runs with equal labels. Return each segment's first run index and its text."""
    data, offsets = raw(texts)
    word_starts, word_ends, _ = find_word_spans(data, offsets)
    first_runs = _changes(starts - np.arange(len(starts)), *labels)
    buffer = data.tobytes()
    last_tokens = starts[np.roll(first_runs, -1) - 1] + length - 1
    return first_runs, [
        buffer[start:end]
        for start, end in zip(
            word_starts[starts[first_runs]].tolist(), word_ends[last_tokens].tolist()
        )
    ]


def _changes(*labels: np.ndarray) -> np.ndarray:
    """Return the first index and every index where any label differs from the previous one."""
    is_new = np.ones(len(labels[0]), bool)
    is_new[1:] = np.any([values[1:] != values[:-1] for values in labels], axis=0)
    return np.flatnonzero(is_new)


def _positions_by_label(labels: np.ndarray) -> dict[int, np.ndarray]:
    """Map each label to the indices where it occurs, in ascending order."""
    order = np.argsort(labels, kind="stable")
    group_starts = _changes(labels[order])
    return dict(
        zip(labels[order[group_starts]].tolist(), np.split(order, group_starts[1:]))
    )


def _is_first_in_group(values: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(values), bool)
    mask[np.unique(values, return_index=True)[1]] = True
    return mask


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)
