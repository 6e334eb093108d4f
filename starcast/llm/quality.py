"""Quality rules as a short-circuit cascade: the rules that reject most per second of work run first."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from starcast.llm import text_measures as m
from starcast.llm.batches import (
    SLICE_BYTES,
    map_slices,
    raw,
    make_struct_array,
    iter_slice_ranges,
)
from starcast.llm.text_measures import Measure

SAMPLE_DOCUMENTS = 2_000
_SAMPLE_TASKS = 4


@dataclass(frozen=True)
class Texts:
    """A batch of texts. Indexing it by a measure computes that on first use only."""

    values: pa.Array
    known: dict[Measure, np.ndarray] = field(default_factory=dict)

    def __getitem__(self, measure: Measure) -> np.ndarray:
        if measure not in self.known:
            self.known[measure] = measure(self.values)
        return self.known[measure]

    def where(self, kept: np.ndarray) -> Texts:
        """The flagged texts, with what is known about them."""
        return Texts(
            self.values.filter(kept),
            {measure: counts[kept] for measure, counts in self.known.items()},
        )


@dataclass(frozen=True)
class Rule:
    """A named test that flags the texts of a batch that it rejects."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
# After the rules of Rae and others (2021), with limits that hold for any language that is written with spaces.
STANDARD_RULES = (
    Rule("too_short", lambda texts: texts[m.n_words] < MIN_WORDS),
    Rule(
        "repetitive",
        lambda texts: 100 * texts[m.n_repeat_words]
        > MAX_REPEAT_PERCENT * texts[m.n_words],
    ),
    Rule("stuttering", lambda texts: texts[m.n_echo_words] > 0.2 * texts[m.n_words]),
    Rule("many_symbols", lambda texts: texts[m.n_symbols] > 0.1 * texts[m.n_words]),
    Rule("repeated_lines", lambda texts: texts[m.n_dup_lines] > 0.5 * texts[m.n_lines]),
    Rule("short_words", lambda texts: texts[m.word_chars] < 2 * texts[m.n_words]),
    Rule("long_words", lambda texts: texts[m.word_chars] > 12 * texts[m.n_words]),
    Rule("few_letters", lambda texts: texts[m.n_letter_words] < 0.7 * texts[m.n_words]),
    Rule("shouting", lambda texts: texts[m.n_capitals] > 0.4 * texts[m.word_chars]),
)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    sample_size: int = SAMPLE_DOCUMENTS,
    text: str = "text",
    report: Sequence[Measure] = (),
) -> DataFrame:
    """Per `rule`, the `n_rejected` of the `n_texts` of a random sample, and the `seconds` that it adds to `report`."""

    def try_rules(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in (batch[0].fill_null("") for batch in batches):
            for start, stop in iter_slice_ranges(raw(values)[1], SLICE_BYTES):
                known = {measure: measure(values[start:stop]) for measure in report}
                for rule in rules:
                    began = time.thread_time()
                    n_rejected = int(
                        rule.rejects(Texts(values[start:stop], dict(known))).sum()
                    )
                    trial = {
                        "seconds": time.thread_time() - began,
                        "n_rejected": n_rejected,
                        "n_texts": stop - start,
                    }
                    yield pa.RecordBatch.from_pylist([{"rule": rule.name, **trial}])

    sample = (
        docs.select(text)
        .sample(min(1.0, sample_size / max(docs.count(), 1)), seed=0)
        .repartition(_SAMPLE_TASKS)
    )
    trials = sample.mapInArrow(
        try_rules, "rule string, seconds double, n_rejected long, n_texts long"
    )
    return trials.groupBy("rule").agg(
        *(F.sum(name).alias(name) for name in trials.columns[1:])
    )


@dataclass(frozen=True)
class Cascade:
    """Rules in the order in which they run. The order changes the work, never which texts are kept."""

    rules: tuple[Rule, ...]

    @classmethod
    def tuned(
        cls,
        docs: DataFrame,
        rules: Sequence[Rule] = STANDARD_RULES,
        sample_size: int = SAMPLE_DOCUMENTS,
        text: str = "text",
        report: Sequence[Measure] = (),
    ) -> Cascade:
        """Order rules by rejections per second on a sample, cheapest first on a tie; as given if it is empty.

        The measures that `judge` will `report` are computed anyway, so no rule is charged for them.
        """
        profile = profile_rules(docs, rules, sample_size, text, report).collect()
        places = {
            row.rule: (-row.n_rejected / max(row.seconds, 1e-9), row.seconds)
            for row in profile
        }
        return cls(tuple(sorted(rules, key=lambda rule: places.get(rule.name, ()))))

    def judge(self, text: Column | str, report: Sequence[Measure] = ()) -> Column:
        """Whether each whole text is `kept`, the first rule that it was `rejected_by`, and the measures to `report`.

        A rule sees only the texts that all rules before it have passed. Null counts as empty, which
        the standard rules reject. Each row is judged alone, so repeated rows fare alike.
        """

        def run(values: pa.Array) -> pa.Array:
            texts, places, rejected_by = (
                Texts(values),
                np.arange(len(values)),
                np.full(len(values), None),
            )
            reported = {measure.__name__: texts[measure] for measure in report}
            for rule in self.rules:
                if len(places) and (rejected := rule.rejects(texts)).any():
                    rejected_by[places[rejected]] = rule.name
                    texts, places = texts.where(~rejected), places[~rejected]
            names = pa.array(rejected_by, pa.string())
            return make_struct_array(
                kept=names.is_null(), rejected_by=names, **reported
            )

        counts = "".join(f", {measure.__name__} long" for measure in report)
        return map_slices(text, run, f"kept boolean, rejected_by string{counts}")

    def keep(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """The rows that no rule rejects, unchanged."""
        judged = docs.select(
            struct("*").alias("row"), self.judge(text).alias("verdict")
        )
        return judged.filter("verdict.kept").select("row.*")
