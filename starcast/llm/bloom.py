"""A blocked Bloom filter built and probed in Spark, and an exact join that uses it as a prefilter."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from starcast.toolkit.joins import lookup_join
from starcast.toolkit.scratch import materialize

BITS_PER_KEY = 16
MAX_FILTER_BYTES = 64 << 20
_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """Each key sets one bit in each of the eight words of one 64-byte block (Putze, Sanders and Singler 2007).

    A probe reads a single block, so it takes only one broadcast join. The filter size is capped
    at `max_bytes`: beyond that, additional keys only raise the false positive rate.
    """

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], max_bytes: int = MAX_FILTER_BYTES
    ) -> BlockedBloomFilter:
        """Build a filter over the `keys` columns of `df`. Blocks are aggregated map-side before the shuffle."""
        required_blocks = math.ceil(df.count() * BITS_PER_KEY / (8 * _BLOCK_BYTES))
        n_blocks = max(1, min(required_blocks, max_bytes // _BLOCK_BYTES))
        words = [
            bit_or(_bit_mask(i)).alias(word) for i, word in enumerate(_WORD_COLUMNS)
        ]
        return cls(
            materialize(
                _hash_keys(df.select(*keys), keys, n_blocks)
                .groupBy("_block")
                .agg(*words)
            ),
            n_blocks,
        )

    def split(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose keys may be in the filter and rows whose keys are definitely absent."""
        probed_df = _hash_keys(df, keys, self.n_blocks).join(
            broadcast(self.blocks), "_block", "left"
        )
        all_bits_set = reduce(
            and_,
            (
                col(word).bitwiseAND(_bit_mask(i)) != 0
                for i, word in enumerate(_WORD_COLUMNS)
            ),
        )
        might_contain = coalesce(all_bits_set, lit(False))
        return probed_df.filter(might_contain).select("row.*"), probed_df.filter(
            ~might_contain
        ).select("row.*")


def bloom_left_join(
    df: DataFrame,
    keys: Sequence[str],
    lookup_df: DataFrame,
    max_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Left join a materialized lookup table with unique join keys, shuffling only rows that pass its Bloom filter.

    The exact hash join eliminates the filter's false positives and salts skewed keys.
    """
    candidates_df, unmatched_df = BlockedBloomFilter.of(
        lookup_df, keys, max_bytes
    ).split(df, keys)
    return lookup_join(candidates_df, keys, lookup_df.hint("shuffle_hash")).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _hash_keys(df: DataFrame, keys: Sequence[str], n_blocks: int) -> DataFrame:
    block = pmod(xxhash64(*keys), lit(n_blocks))
    bits = xxhash64(lit("bits"), *keys)
    return df.select(
        struct("*").alias("row"), block.alias("_block"), bits.alias("_bits")
    )


def _bit_mask(word_index: int) -> Column:
    return expr(f"shiftleft(1L, int(shiftrightunsigned(_bits, {6 * word_index}) & 63))")
