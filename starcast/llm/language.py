"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva 2016).

Each letter is assigned a random vector of +1 and -1. An n-gram vector is the element-wise product
(binding) of its letter vectors, each rotated by its position. A text profile is the sum (bundling)
of its n-gram vectors, and a language prototype is the weighted sum of its text profiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log2,
    percentile,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from starcast.llm.batches import (
    sizes_to_bounds,
    map_slices,
    to_python_objects,
    bounds_to_range_ids,
    sum_ranges,
    raw,
    make_struct_array,
    iter_slice_ranges,
    limit_arrow_batch_size,
)
from starcast.toolkit.joins import lookup_join
from starcast.toolkit.ordering import with_global_row_number
from starcast.toolkit.scratch import materialize, release

UNDETERMINED = "und"
# Number of prototypes collected to the driver and sent to the tasks at a time.
LANGUAGES_PER_BLOCK = 1_024
_SLICE_BYTES, _SLICE_TEXTS = 256 << 10, 256
_GRAMS_PER_STEP, _VECTORS_PER_STEP = 1 << 19, 256
_TEXT_WEIGHT = 1 << 16
_SPACE = 0x20
# The letter count doubles with each length band. A band's texts count toward adjacent bands with this weight.
_BANDS, _NEIGHBOR_SHARE = 32, 1 / 8
_LEAST_SHARE_OF_MEDIAN, _FAR_OUT_SPREADS = 0.5, 3


@dataclass(frozen=True)
class ProfileSpace:
    """The vector space for text profiles, defined by its dimensions, n-gram length and letter vector seed."""

    dimensions: int = 2_048
    gram_length: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.gram_length <= 3:
            raise ValueError(
                "An n-gram has 1 to 3 letters, so that it fits one 64-bit number in any script."
            )

    def bundle(
        self, texts: list[str], rows: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Sum the weighted text profiles into the output rows given by `rows`. The result has the dtype of `weights`.

        Letters are lowercased, and each run of non-letter characters is treated as one space.
        """
        symbols, bounds, alphabet = _encode_symbols(texts)
        text_ids = bounds_to_range_ids(bounds)
        max_offset = self.gram_length - 1
        sums = np.zeros((rows.max() + 1, self.dimensions), weights.dtype)
        letter_vectors = self._letter_vectors(alphabet)
        rotated = [
            np.roll(letter_vectors, max_offset - offset, axis=1)
            for offset in range(self.gram_length)
        ]
        shape = [len(alphabet)] * self.gram_length
        for start in range(0, len(symbols) - max_offset, _GRAMS_PER_STEP):
            end = min(start + _GRAMS_PER_STEP, len(symbols) - max_offset)
            in_same_text = (
                text_ids[start:end] == text_ids[start + max_offset : end + max_offset]
            )
            codes = np.ravel_multi_index(
                [
                    symbols[start + offset : end + offset]
                    for offset in range(max_offset + 1)
                ],
                shape,
            )
            ngrams = pa.array(codes[in_same_text]).dictionary_encode()
            ngram_text_ids = text_ids[start:end][in_same_text]
            flat_indices = (
                ngrams.indices.to_numpy() * np.int64(len(sums)) + rows[ngram_text_ids]
            )
            counts = np.bincount(
                flat_indices,
                weights[ngram_text_ids],
                len(ngrams.dictionary) * len(sums),
            ).reshape(-1, len(sums))
            ngram_symbols = np.unravel_index(ngrams.dictionary.to_numpy(), shape)
            for chunk_start in range(0, len(counts), _VECTORS_PER_STEP):
                chunk = slice(chunk_start, chunk_start + _VECTORS_PER_STEP)
                ngram_vectors = rotated[0][ngram_symbols[0][chunk]]
                for vectors, symbol_ids in zip(rotated[1:], ngram_symbols[1:]):
                    ngram_vectors *= vectors[symbol_ids[chunk]]
                sums += counts[chunk].T.astype(sums.dtype) @ ngram_vectors.astype(
                    sums.dtype
                )
        return sums

    def _letter_vectors(self, alphabet: np.ndarray) -> np.ndarray:
        n_bytes = self.dimensions // 8 + 1
        random_bytes = b"".join(
            shake_128(f"{self.seed}:{letter}".encode()).digest(n_bytes)
            for letter in alphabet.tolist()
        )
        bits = np.unpackbits(
            np.frombuffer(random_bytes, np.uint8).reshape(-1, n_bytes),
            axis=1,
            count=self.dimensions,
        )
        return 2 * bits.view(np.int8) - 1


def _encode_symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts as alphabet indices, their bounds and the alphabet. A text without letters has no symbols."""
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), "<u4"
    )
    bounds = sizes_to_bounds([len(text) + 2 for text in texts])
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(char.lower()[0]) if char.isalpha() else _SPACE
        for char in map(chr, unique_code_points.tolist())
    ]
    alphabet, symbol_ids = np.unique(normalized, return_inverse=True)
    symbol_lookup = np.zeros(unique_code_points[-1] + 1, np.int32)
    symbol_lookup[unique_code_points] = symbol_ids
    symbols = symbol_lookup[code_points]
    is_letter = symbols > 0
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[bounds[:-1]] = sum_ranges(is_letter, bounds) > 0
    return symbols[keep_mask], sizes_to_bounds(sum_ranges(keep_mask, bounds)), alphabet


def _iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that limit both the number of n-grams and the number of texts in a count matrix."""
    offsets = raw(texts)[1] + np.arange(len(texts) + 1) * (_SLICE_BYTES // _SLICE_TEXTS)
    return (slice(*bounds) for bounds in iter_slice_ranges(offsets, _SLICE_BYTES))


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-prototype language classifier. `prototypes` holds each `lang`, its `vector` and alphabetical `position`."""

    space: ProfileSpace
    prototypes: DataFrame
    n_languages: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        space: ProfileSpace = ProfileSpace(),
        text: str = "text",
        lang: str = "lang",
    ) -> LanguageModel:
        """Fit prototypes for any number of languages from all rows with a label and at least one letter.

        Duplicate rows are each counted, and long and short texts get roughly equal weight. Each task
        pre-aggregates its texts before the shuffle. The sums are integer-valued, so they do not depend
        on row order.
        """

        def aggregate_by_language(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals: dict[str, np.ndarray] = {}
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in _iter_text_slices(batch["text"])
            ):
                languages = chunk["lang"].dictionary_encode()
                weights = np.ceil(
                    _TEXT_WEIGHT / (pc.utf8_length(chunk["text"]).to_numpy() + 1)
                )
                sums = space.bundle(
                    to_python_objects(chunk["text"]),
                    languages.indices.to_numpy(),
                    weights,
                )
                for language, vector in zip(
                    to_python_objects(languages.dictionary), sums
                ):
                    totals[language] = totals.get(language, 0) + vector
                if len(totals) >= LANGUAGES_PER_BLOCK:
                    yield from _learned(totals)
                    totals = {}
            yield from _learned(totals)

        limit_arrow_batch_size(docs.sparkSession)
        labelled_df = docs.select(
            col(text).alias("text"), col(lang).alias("lang")
        ).dropna()
        language_vectors = materialize(
            labelled_df.mapInArrow(
                aggregate_by_language, "lang string, vector array<double>"
            )
            .select("lang", posexplode("vector"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("total"))
            .groupBy("lang")
            .agg(
                sort_array(collect_list(struct("pos", "total")))["total"].alias(
                    "vector"
                )
            )
        )
        prototypes = materialize(with_global_row_number(language_vectors, ["lang"]))
        release(language_vectors)
        return cls(space, prototypes, prototypes.count())

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a `guess` struct with the `lang` of the prototype nearest to the full text, and its `score`.

        The score is the cosine similarity, clipped to [0, 1]. Ties go to the language that sorts first.
        Null texts and texts without letters get `und` and 0, as do all texts if the model has no languages.
        Duplicate rows get the same result, and empty input returns no rows.
        """
        row_with_prediction = col("row").withField("guess", col("guess")).alias("row")
        return self._guessed(docs, text).select(row_with_prediction).select("row.*")

    def _guessed(self, docs: DataFrame, text: str) -> DataFrame:
        """Return each `row` with its `guess`, scoring one prototype block at a time and materializing between blocks."""
        initial_best = struct(
            lit(UNDETERMINED).alias("lang"), lit(-math.inf).alias("cosine")
        )
        updated_best = when(
            col("new.cosine") > col("best.cosine"), col("new")
        ).otherwise(col("best"))
        best_df = current_df = docs.select(
            struct("*").alias("row"), initial_best.alias("best")
        )
        for block_start in range(0, self.n_languages, LANGUAGES_PER_BLOCK):
            if block_start:
                previous_df = current_df
                current_df = materialize(best_df)
                release(previous_df)
            scored_df = current_df.withColumn(
                "new", self._nearest_in_block(col("row")[text], block_start)
            )
            best_df = scored_df.select("row", updated_best.alias("best"))
        score = greatest("best.cosine", lit(0.0)).alias("score")
        return best_df.select("row", struct("best.lang", score).alias("guess"))

    def _nearest_in_block(self, text: Column, first: int) -> Column:
        block = self.prototypes.filter(
            col("position").between(first + 1, first + LANGUAGES_PER_BLOCK)
        )
        block = block.toArrow().sort_by("position")
        space = self.space
        languages = block["lang"].combine_chunks()
        prototypes = _normalize_vectors(
            pc.list_flatten(block["vector"]).to_numpy().reshape(-1, space.dimensions)
        )

        def find_nearest(texts: pa.Array) -> pa.Array:
            profiles = space.bundle(
                to_python_objects(texts),
                np.arange(len(texts)),
                np.ones(len(texts), np.float32),
            )
            similarities = (
                _normalize_vectors(profiles.astype(float)) @ prototypes.T
            ).round(12)
            max_similarities = np.where(
                profiles.any(axis=1), similarities.max(axis=1), -np.inf
            )
            return make_struct_array(
                lang=languages.take(similarities.argmax(axis=1)),
                cosine=max_similarities,
            )

        return map_slices(
            text,
            lambda texts: pa.concat_arrays(
                [
                    find_nearest(texts[row_slice])
                    for row_slice in _iter_text_slices(texts)
                ]
            ),
            "lang string, cosine double",
        )

    @property
    def chance_score(self) -> float:
        """The cosine similarity that unrelated profiles rarely reach by chance: four standard deviations."""
        return 4 / self.space.dimensions**0.5


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Iterable[str] | None = None,
    text: str = "text",
    labels: str | None = None,
) -> DataFrame:
    """Keep rows that match one of the `wanted` languages (default: any in the model) better than chance.

    Languages with the same script share many n-grams, so even an unseen language scores well above
    chance. If a `labels` column is given, a row must also meet the threshold derived from the labelled
    rows for its language and length. Each text is scored only once in either case.

    Null texts and texts without letters are dropped. If the model has no languages, only those are
    dropped. Duplicate rows get the same result, and empty input returns no rows.
    """
    if not model.n_languages:
        return docs.filter(col(text).rlike(r"\p{L}"))
    scored_df = model._guessed(docs, text).select("row", "guess.*")
    keep_condition = col("score") >= model.chance_score
    if wanted is not None:
        keep_condition &= col("lang").isin(list(wanted))
    if labels:
        scored_df = materialize(scored_df.withColumn("band", _band(col("row")[text])))
        labelled_df = scored_df.select(
            col("row")[labels].alias("lang"), "band", "score"
        ).dropna()
        scored_df = lookup_join(
            scored_df, ["lang", "band"], materialize(_cuts(labelled_df))
        )
        keep_condition &= col("score") >= zeroifnull("cut")
    return scored_df.filter(keep_condition).select("row.*")


def _cuts(labelled_df: DataFrame) -> DataFrame:
    """Compute the score threshold (`cut`) for each `lang` and length `band`.

    A band's raw threshold is min(median / 2, median - 3 * IQR). The result averages the raw thresholds
    of all the language's bands, weighted by text count and proximity, plus one pseudo-observation of 0.
    Sparse bands therefore rely on their neighbors, and languages with few examples are barely filtered.
    Thresholds from longer bands are scaled down by the square root of the length ratio.
    """
    # Rounding limits the number of distinct values the exact percentile must hold in memory.
    quartiles = percentile(F.round("score", 3), [0.25, 0.5, 0.75]).alias("quartiles")
    by_band = labelled_df.filter(col("score") > 0).groupBy(
        "lang", col("band").alias("known")
    )
    band_stats = by_band.agg(quartiles, count("*").alias("n")).withColumn(
        "band", explode(lit(list(range(_BANDS))))
    )
    (q1, median, q3), distance = (col("quartiles")[i] for i in range(3)), col(
        "band"
    ) - col("known")
    raw_threshold = least(
        _LEAST_SHARE_OF_MEDIAN * median, median - _FAR_OUT_SPREADS * (q3 - q1)
    )
    weight = col("n") * F.pow(_NEIGHBOR_SHARE, F.abs(distance))
    length_scale = F.pow(2, least(distance, lit(0)) / 2)
    return band_stats.groupBy("lang", "band").agg(
        F.round(
            F.sum(weight * raw_threshold * length_scale) / (F.sum(weight) + 1), 9
        ).alias("cut")
    )


def _learned(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if nonzero_totals := {
        language: vector for language, vector in totals.items() if vector.any()
    }:
        yield pa.record_batch(
            {"lang": list(nonzero_totals), "vector": list(nonzero_totals.values())}
        )


def _band(text: Column | str) -> Column:
    return floor(log2(length(regexp_replace(text, r"\P{L}+", "")) + 1)).cast("int")


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
