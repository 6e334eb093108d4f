"""Sequence packing of training examples under multiple limits, using vector bin packing."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from starcast.llm.batches import sizes_to_bounds
from starcast.llm.staging import group_in_tasks
from starcast.llm.tokens import ID_BYTES, token_count
from starcast.toolkit.scratch import materialize

PIECES_PER_POOL = 2_048

Encoder = Callable[[str], Column]


@dataclass(frozen=True)
class Limits:
    """Per-sequence limits on tokens, segments (pieces of examples) and tokens that contribute to the loss."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"Every limit must be at least 1: {self}")


def build_document_examples(
    docs: DataFrame, encode: Encoder, end_id: int, text_col: str = "text"
) -> DataFrame:
    """Add token `ids` terminated by `end_id`, and `prompt_tokens` = 0 so that every token contributes to the loss.

    Null text is treated as empty.
    """
    return docs.withColumns(
        {
            "ids": concat(encode(text_col), _id(end_id)),
            "prompt_tokens": lit(0).cast("long"),
        }
    )


def build_instruction_examples(
    df: DataFrame,
    encode: Encoder,
    end_id: int,
    prompt_col: str = "prompt",
    response_col: str = "response",
) -> DataFrame:
    """Add the token `ids` of the prompt, response and `end_id`; the first `prompt_tokens` are masked from the loss."""
    encoded = df.withColumn(
        "ids",
        struct(
            encode(prompt_col).alias("asked"), encode(response_col).alias("answered")
        ),
    )
    ids = concat("ids.asked", "ids.answered", _id(end_id))
    return encoded.withColumn("prompt_tokens", token_count("ids.asked")).withColumn(
        "ids", ids
    )


def cut(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Split examples that do not fit in a sequence into full-length pieces, returning one row per piece.

    Replaces `ids` with the piece's slice and adds `example_tokens`, `start`, `length` and `loss_tokens`.
    """
    total_tokens = col("example_tokens")
    prompt_tokens = col("prompt_tokens")
    start = col("start")
    safe_length = min(limits.tokens, limits.loss_tokens)
    step = when(
        total_tokens - prompt_tokens <= limits.loss_tokens, limits.tokens
    ).otherwise(safe_length)
    piece_ids = substring(
        "ids",
        (start * ID_BYTES + 1).cast("int"),
        (col("length") * ID_BYTES).cast("int"),
    )
    return (
        examples.withColumn("example_tokens", token_count("ids"))
        .withColumn(
            "start",
            explode(when(total_tokens > 0, sequence(lit(0), total_tokens - 1, step))),
        )
        .withColumn("length", least(step, total_tokens - start))
        .withColumn(
            "loss_tokens",
            greatest(start + col("length") - greatest(start, prompt_tokens), lit(0)),
        )
        .withColumn("ids", piece_ids)
    )


def pack_pieces(
    pieces: DataFrame, limits: Limits = Limits(), pool_size: int = PIECES_PER_POOL
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, based on its `length` and `loss_tokens`.

    Pieces are hash-partitioned by position rather than content into pools of about `pool_size`, so
    duplicate rows are all packed and cause no skew. Each pool is packed with the dot-product
    heuristic. A piece that fills a whole sequence is not shuffled. Sequence IDs are unique and
    stable across task retries, but not consecutive.

    Equal-sized pieces are placed in input order. Null sizes are treated as 0, a piece that exceeds
    the limits raises an error, and empty input returns no rows.
    """
    size_columns = [
        coalesce(name, lit(0)).cast("long").alias(name)
        for name in ("length", "loss_tokens")
    ]
    row_id = monotonically_increasing_id().alias("serial")
    indexed_pieces = materialize(
        pieces.select(struct("*").alias("row"), row_id, *size_columns)
    )
    is_full = (col("length") == limits.tokens) & (
        col("loss_tokens") <= limits.loss_tokens
    )
    full_pieces = (
        indexed_pieces.filter(is_full)
        .select("row", "serial", lit(0).cast("long"))
        .toDF("row", "sequence_id", "offset")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("serial")
        demands = np.column_stack(
            [pool["length"], np.ones(len(pool), np.int64), pool["loss_tokens"]]
        )
        bin_ids, offsets = dot_product_packing(demands, np.array(astuple(limits)))
        return pa.table(
            {
                "row": pool["row"],
                "sequence_id": pc.take(pool["serial"], bin_ids),
                "offset": offsets,
            }
        )

    partial_pieces = indexed_pieces.filter(~is_full)
    n_pools = max(1, math.ceil(partial_pieces.count() / pool_size))
    pools = group_in_tasks(
        partial_pieces.withColumn("pool", pmod(xxhash64("serial"), lit(n_pools))),
        ["pool"],
        n_pools,
    )
    packed = full_pieces.unionByName(pools.applyInArrow(pack_pool, full_pieces.schema))
    row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return packed.select(row.alias("row")).select("row.*")


def dot_product_packing(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin ID (the index of the bin's first item) and its offset along the first dimension.

    Bins are filled one at a time. Each step picks, among the items that still fit, the one whose
    demand has the largest dot product with the remaining capacity, weighting each dimension by its
    mean demand (Panigrahy et al. 2011, Heuristics for vector bin packing).
    """
    if (demands > capacity).any():
        raise ValueError(
            f"A piece exceeds the limits {capacity.tolist()}; cut the examples first."
        )
    unique_demands, item_groups, unpacked_counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    sorted_items = np.argsort(item_groups, kind="stable")
    group_ends = sizes_to_bounds(unpacked_counts)[1:]
    weighted_demands = (
        unique_demands * demands.mean(axis=0) / capacity.astype(float) ** 3
    )
    demands_by_dim = unique_demands.T.copy()
    bin_ids, offsets = np.zeros((2, len(demands)), np.int64)
    while unpacked_counts.any():
        free_capacity, bin_id = capacity.copy(), None
        while (
            fits := (unpacked_counts > 0)
            & (demands_by_dim <= free_capacity[:, None]).all(axis=0)
        ).any():
            best_group = np.where(
                fits, weighted_demands @ free_capacity, -np.inf
            ).argmax()
            item = sorted_items[group_ends[best_group] - unpacked_counts[best_group]]
            bin_id = item if bin_id is None else bin_id
            bin_ids[item], offsets[item] = bin_id, capacity[0] - free_capacity[0]
            free_capacity -= unique_demands[best_group]
            unpacked_counts[best_group] -= 1
    return bin_ids, offsets


def assemble_sequences(
    packed: DataFrame, pad_id: int, limits: Limits = Limits()
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with its `ids` and the layout of its `segments`.

    The last `loss_tokens` tokens of each segment contribute to the loss. A sequence is padded to the
    token limit unless its length is a power of two.
    """
    piece = struct(struct("offset", "length", "loss_tokens").alias("segment"), "ids")
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = when(bit_count("n_tokens") == 1, ids).otherwise(
        rpad(ids, limits.tokens * ID_BYTES, _id(pad_id))
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        col("pieces.segment").alias("segments"),
    )


def _id(token_id: int) -> Column:
    return lit(token_id.to_bytes(ID_BYTES, "little"))
