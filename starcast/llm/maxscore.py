"""Exact top-k inner product search over a sharded inverted index, using MaxScore (Turtle and Flood 1995)."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    transform,
    xxhash64,
)

from starcast.llm.batches import sizes_to_bounds, bounds_to_range_ids
from starcast.llm.staging import group_in_tasks, stage, total
from starcast.toolkit.ordering import top_k_per_group
from starcast.toolkit.scratch import leaves_only_result, materialize, release

POSTINGS_PER_SHARD = 1 << 19
MAX_LANES = 64
LARGEST_SCORE = (1 << 63) - 1
# Sums below this magnitude, and their differences, cannot overflow int64.
_SAFE_SCORE = 1 << 62
_NO_FLOOR = -_SAFE_SCORE
_HIT_COLUMNS = ["query", "query_id", "id", "score"]


def quantize_vectors(
    rows: DataFrame, key: str, vector: str, scale: int = 256
) -> DataFrame:
    """Convert dense vectors to `id`, `terms` and `weights`, where position i is a term of weight floor(scale * x).

    Null vectors and vectors with a null or non-finite component are dropped. Weights are clamped to
    the int64 range.
    """
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return rows.filter(is_finite).select(
        col(key).alias("id"),
        transform(vector, lambda _, position: position).alias("terms"),
        transform(vector, lambda x: floor(x.cast("double") * scale)).alias("weights"),
    )


@leaves_only_result
def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    shard_postings: int = POSTINGS_PER_SHARD,
) -> DataFrame:
    """Return up to `k` highest inner products per query as `query_id`, 1-based `rank`, `id` and `score`.

    Both inputs hold sparse vectors of any length: an `id`, distinct integer `terms` and signed integer
    `weights`. To search the same corpus repeatedly, reuse a `ShardedIndex`.

    A query never matches its own id. Ties are broken by the smaller id, and rows with no shared term
    score 0. Rows with a null in these columns are ignored. Duplicate queries and corpus rows are not
    deduplicated, and empty input returns no rows. Scores are exact even if intermediate products exceed
    int64; final scores are clamped to +/-LARGEST_SCORE before ranking.
    """
    return ShardedIndex.of(corpus, shard_postings).search(queries, k, shard_postings)


@dataclass(frozen=True)
class ShardedIndex:
    """A materialized table with one row per corpus shard, holding that shard's serialized inverted index."""

    shards: DataFrame

    @classmethod
    def of(
        cls, corpus: DataFrame, shard_postings: int = POSTINGS_PER_SHARD
    ) -> ShardedIndex:
        """Build the index. This is the only time the corpus is shuffled."""
        return cls(
            _pack_shards(
                corpus, shard_postings, lambda shard: InvertedIndex.of(shard).arrays
            ).select("packed")
        )

    def search(
        self, queries: DataFrame, k: int, block_postings: int = POSTINGS_PER_SHARD
    ) -> DataFrame:
        """Run `top_k_search` against this index, in a single job regardless of the number of queries.

        Each task holds one block of queries and streams one partition of shards. Every query keeps a
        running top-k list, whose lowest score is used to prune later shards. Only the top-k lists from
        the (at most MAX_LANES) shard partitions are shuffled.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        query_blocks = _pack_shards(
            queries,
            block_postings,
            lambda block: (block["serial"], block["id"], *_flatten_vectors(block)),
        )
        query_blocks = query_blocks.repartitionById(
            (query_blocks.agg(F.max("part")).first()[0] or 0) + 1, "part"
        )
        shards_df = self.shards.toDF("shard").coalesce(MAX_LANES)
        pairs_df = shards_df.join(query_blocks.hint("shuffle_replicate_nl")).select(
            "shard", "packed"
        )
        hits_df = pairs_df.mapInArrow(
            lambda batches: _search_partition(batches, k),
            " long, ".join(_HIT_COLUMNS) + " long",
        )
        top_k_df = top_k_per_group(hits_df, ["query"], [desc("score"), "id"], k)
        return top_k_df.select("query_id", col("place").alias("rank"), "id", "score")


def _pack_shards(
    vectors: DataFrame, shard_postings: int, to_arrays: Callable[[pa.Table], Iterable]
) -> DataFrame:
    """Hash-partition vectors into shards of about `shard_postings` terms and serialize each as one binary value."""

    def serialize_shard(shard: pa.Table) -> pa.Table:
        np.savez_compressed(buffer := io.BytesIO(), *to_arrays(shard))
        return pa.table({"part": shard["part"][:1], "packed": [buffer.getvalue()]})

    array_cols = (col(name).cast("array<long>") for name in ("terms", "weights"))
    typed_df = vectors.select(col("id").cast("long"), *array_cols)
    # A unique row id lets duplicate rows hash to different shards.
    rows = materialize(
        typed_df.dropna().withColumn("serial", monotonically_increasing_id())
    )
    n_shards = max(1, math.ceil(total(rows, size("terms") + 1) / shard_postings))
    partitioned_df = rows.withColumn(
        "part", pmod(xxhash64("serial"), lit(n_shards)).cast("int")
    )
    shards_df = stage(
        group_in_tasks(partitioned_df, ["part"], n_shards).applyInArrow(
            serialize_shard, "part int, packed binary"
        )
    )
    release(rows)
    return shards_df


def _unpack_arrays(packed: pa.Scalar) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(packed.as_py())).values())


def _search_partition(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k hits over the shards paired with its block in this partition."""
    hits_by_query: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for shard, block in (
        row for batch in batches for row in zip(batch["shard"], batch["packed"])
    ):
        index, (serials, ids, terms, weights, bounds) = InvertedIndex(
            *_unpack_arrays(shard)
        ), _unpack_arrays(block)
        for serial, query_id, start, end in zip(
            serials.tolist(), ids.tolist(), bounds, bounds[1:]
        ):
            top_hits = hits_by_query.get((serial, query_id), [])
            min_score = -top_hits[-1][0] if len(top_hits) == k else _NO_FLOOR
            hit_ids, scores = index.search(
                terms[start:end], weights[start:end], k, query_id, min_score
            )
            hits_by_query[serial, query_id] = sorted(
                [*top_hits, *zip((-scores).tolist(), hit_ids.tolist())]
            )[:k]
    hits = [
        (*query, hit_id, -neg_score)
        for query, top_hits in hits_by_query.items()
        for neg_score, hit_id in top_hits
    ]
    yield pa.record_batch(
        list(np.array(hits, np.int64).reshape(-1, len(_HIT_COLUMNS)).T), _HIT_COLUMNS
    )


def _flatten_vectors(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, weights = (
        pc.list_flatten(vectors[name]).fill_null(0).to_numpy()
        for name in ("terms", "weights")
    )
    return (
        terms,
        weights,
        sizes_to_bounds(pc.list_value_length(vectors["terms"]).to_numpy()),
    )


class InvertedIndex:
    """The inverted index of one shard, with a posting list per term sorted by id."""

    def __init__(
        self,
        ids: np.ndarray,
        terms: np.ndarray,
        bounds: np.ndarray,
        gaps: np.ndarray,
        weights: np.ndarray,
    ):
        self.arrays = ids, terms, bounds, gaps, weights
        self._ids = ids
        self._terms = terms
        self._bounds = bounds
        self._rows = np.cumsum(gaps)
        self._weights = weights
        self._keys = bounds_to_range_ids(self._bounds) * len(self._ids) + self._rows
        self._lowest = np.minimum.reduceat(self._weights, self._bounds[:-1]).clip(max=0)
        self._highest = np.maximum.reduceat(self._weights, self._bounds[:-1]).clip(
            min=0
        )
        self.postings_read = 0

    @classmethod
    def of(cls, shard: pa.Table) -> InvertedIndex:
        """Build an index from `id`, `terms` and `weights`. Postings are delta-encoded so they compress well."""
        shard = shard.sort_by("id")
        terms, weights, bounds = _flatten_vectors(shard)
        order, (distinct_terms, sizes) = np.argsort(terms, kind="stable"), np.unique(
            terms, return_counts=True
        )
        gaps = np.diff(bounds_to_range_ids(bounds)[order], prepend=0)
        return cls(
            shard["id"].to_numpy(),
            distinct_terms,
            sizes_to_bounds(sizes),
            gaps,
            weights[order],
        )

    def search(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        k: int,
        exclude_id: int,
        min_score: int = _NO_FLOOR,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` ids and scores, skipping `exclude_id`. Rows scoring below `min_score` may be omitted.

        Terms are sorted by the upper bound of their score contribution. Those making up the first half
        of the total bound are traversed, and their top rows are fully scored to set a threshold. Trailing
        terms whose combined bound is below the threshold are non-essential: they are only probed, and
        only for rows that can still reach it.
        """
        can_contribute = np.isin(terms, self._terms, assume_unique=True) & (
            weights != 0
        )
        list_ids = np.searchsorted(self._terms, terms[can_contribute])
        weights = weights[can_contribute]
        scores = np.zeros(len(self._ids), np.int64)
        rows = np.flatnonzero(self._ids != exclude_id)
        if (
            np.abs(weights.astype(float))
            @ (self._highest[list_ids].astype(float) - self._lowest[list_ids])
            >= _SAFE_SCORE
        ):
            return self._best(rows, self._wide_scores(list_ids, weights), k)
        list_ids, weights, suffix_bounds = self._plan(list_ids, weights)
        n_initial = (
            np.count_nonzero(2 * suffix_bounds > suffix_bounds[:1])
            if len(rows) > k
            else len(list_ids)
        )
        self._traverse(list_ids[:n_initial], weights[:n_initial], scores)
        if n_initial < len(list_ids):
            top_rows = rows[
                np.argpartition(scores[rows], -(n_top := min(2 * k, len(rows))))[
                    -n_top:
                ]
            ]
            remaining_scores = weights[n_initial:] @ self._probe(
                list_ids[n_initial:, None], top_rows, 0, len(self._keys)
            )
            threshold = max(np.sort(scores[top_rows] + remaining_scores)[-k], min_score)
            n_essential = max(n_initial, np.count_nonzero(suffix_bounds >= threshold))
            self._traverse(
                list_ids[n_initial:n_essential], weights[n_initial:n_essential], scores
            )
            for list_id, weight, max_gain in zip(
                list_ids[n_essential:],
                weights[n_essential:],
                suffix_bounds[n_essential:],
            ):
                rows = rows[scores[rows] >= threshold - max_gain]
                scores[rows] += weight * self._probe(
                    list_id, rows, self._bounds[list_id], self._bounds[list_id + 1]
                )
            rows = rows[scores[rows] >= threshold]
        return self._best(rows, scores, k)

    def _best(
        self, rows: np.ndarray, scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        top_rows = rows[np.argsort(-scores[rows], kind="stable")[:k]]
        return self._ids[top_rows], scores[top_rows]

    def _wide_scores(self, list_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Score all rows when the bounds are too large for pruning. Only rows that may overflow use Python integers."""
        term_weights = np.zeros(len(self._terms), np.int64)
        scores = np.zeros(len(self._ids), np.int64)
        term_weights[list_ids] = weights
        factors = np.repeat(term_weights, np.diff(self._bounds))
        may_overflow = (
            np.bincount(self._rows, np.abs(factors.astype(float) * self._weights))[
                self._rows
            ]
            >= _SAFE_SCORE
        )
        np.add.at(
            scores,
            self._rows[~may_overflow],
            factors[~may_overflow] * self._weights[~may_overflow],
        )
        exact_scores = scores.astype(object)
        np.add.at(
            exact_scores,
            self._rows[may_overflow],
            factors[may_overflow].astype(object)
            * self._weights[may_overflow].astype(object),
        )
        self.postings_read += len(factors)
        return exact_scores.clip(-LARGEST_SCORE, LARGEST_SCORE).astype(np.int64)

    def _plan(
        self, list_ids: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a query's posting lists and weights by descending upper bound, with the suffix sums of the bounds."""
        upper_bounds = np.maximum(
            weights * self._lowest[list_ids], weights * self._highest[list_ids]
        )
        order = np.argsort(-upper_bounds, kind="stable")
        return (
            list_ids[order],
            weights[order],
            np.cumsum(upper_bounds[order][::-1])[::-1],
        )

    def _traverse(
        self, list_ids: np.ndarray, weights: np.ndarray, scores: np.ndarray
    ) -> None:
        for start, end, weight in zip(
            self._bounds[list_ids].tolist(),
            self._bounds[list_ids + 1].tolist(),
            weights,
        ):
            posting_rows = (
                slice(None) if end - start == len(scores) else self._rows[start:end]
            )
            scores[posting_rows] += weight * self._weights[start:end]
            self.postings_read += end - start

    def _probe(
        self, list_ids: np.ndarray, rows: np.ndarray, start: int, end: int
    ) -> np.ndarray:
        """Look up the weights of `rows` in the posting lists stored from `start` to `end`, returning 0 if absent."""
        keys = list_ids * len(self._ids) + rows
        self.postings_read += keys.size
        if keys.ndim == 1 and end - start == len(self._ids):
            return self._weights[start:end][rows]
        positions = start + np.searchsorted(self._keys[start : end - 1], keys)
        return np.where(self._keys[positions] == keys, self._weights[positions], 0)
