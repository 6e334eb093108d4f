"""Text spans and the shared base class for the PII and secret scanners."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from starcast.llm.batches import map_slices, to_python_objects
from starcast.llm.saving import Saveable

MAX_TRAINING_CANDIDATES = 20_000
HELD_OUT_ONE_IN = 4
_CANDIDATES_PER_STEP = 2_048
_FINDING_SCHEMA = (
    "kind string, start long, end long, by_rule boolean, probability double"
)
_EXAMPLE_SCHEMA = "key long, held_out boolean, kind string, start long, end long, features array<double>, is_true boolean"


class Span(NamedTuple):
    """A range of code points in a text. `end` is exclusive."""

    kind: str
    start: int
    end: int


class SpanScanner(Saveable):
    """Detect spans with fixed rules, then add the candidates that a trained model accepts.

    Subclasses provide the rules, the candidates and the model. `trigger` is a prefilter regex that must
    match every text containing a rule span or a candidate, so all other texts cost only one fast scan.
    """

    kinds: Sequence[str]
    trigger: str

    @staticmethod
    def rule_spans(text: str) -> Iterable[Span]:
        """Return the spans that are reported regardless of the model's prediction."""
        raise NotImplementedError

    @staticmethod
    def candidates(text: str) -> Iterable[Span]:
        """Return candidate spans, which may overlap and should include nearly every true span."""
        raise NotImplementedError

    @staticmethod
    def is_true(span: Span, true_spans: set[Span]) -> bool:
        """Return whether a candidate matches one of a labelled text's ground-truth spans."""
        return span in true_spans

    @staticmethod
    def describe(text: str, span: Span) -> Sequence[float]:
        """Extract the model features for a candidate and its context."""
        raise NotImplementedError

    def probabilities(self, features: list[Sequence[float]]) -> np.ndarray:
        """Return the calibrated probability that each candidate is a true finding, given its features."""
        raise NotImplementedError

    def threshold(self, kind: str) -> float:
        """Return the minimum probability at which a candidate of this kind is reported."""
        raise NotImplementedError

    def find(self, text: Column | str) -> Column:
        """Return each text's findings sorted by start, then kind: `kind`, `start`, `end`, `by_rule` and `probability`.

        Texts are scanned in full; null or empty ones have no findings. Rule spans are always kept. Other
        candidates that meet their threshold are considered by descending probability, with ties going to
        the earliest and then the longest. Each is added unless it overlaps one already added or is fully
        covered by rule spans. Rows are scanned independently, so duplicate rows get identical results and
        empty input returns no rows.
        """
        findings_type = ArrayType(StructType.fromDDL(_FINDING_SCHEMA))
        return map_slices(
            text,
            lambda texts: pa.array(self._scan(texts), to_arrow_type(findings_type)),
            findings_type,
        )

    def redact(self, text: Column | str, placeholder: str = "[{kind}]") -> Column:
        """Replace each group of overlapping findings with `placeholder`. Nulls are preserved."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            indexed_findings = enumerate(self._scan(texts))
            redacted = [
                (
                    _redact_text(texts[idx].as_py(), findings, placeholder)
                    if findings
                    else None
                )
                for idx, findings in indexed_findings
            ]
            return pa.array(redacted, pa.string())

        return coalesce(map_slices(text, redact_batch, "string"), text)

    def _scan(self, texts: pa.Array) -> list[list[tuple]]:
        matched_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, self.trigger)
        )
        matched_texts = dict(
            zip(
                to_python_objects(matched_indices),
                to_python_objects(texts.take(matched_indices)),
            )
        )
        rule_spans = {
            idx: set(self.rule_spans(text)) for idx, text in matched_texts.items()
        }
        candidates = (
            (idx, span)
            for idx in matched_texts
            for span in chain(
                sorted(rule_spans[idx]), self.candidates(matched_texts[idx])
            )
        )
        accepted: dict[int, dict[Span, float]] = {idx: {} for idx in matched_texts}
        while batch := list(islice(candidates, _CANDIDATES_PER_STEP)):
            probabilities = self.probabilities(
                [self.describe(matched_texts[idx], span) for idx, span in batch]
            )
            for (idx, span), probability in zip(batch, probabilities.tolist()):
                if span in rule_spans[idx] or probability >= self.threshold(span.kind):
                    accepted[idx][span] = probability
        return [
            self._select(rule_spans[idx], accepted[idx]) if accepted.get(idx) else []
            for idx in range(len(texts))
        ]

    def _select(
        self, rule_spans: set[Span], probabilities: dict[Span, float]
    ) -> list[tuple]:
        uncovered, by_rule, by_model = b"\0", b"\1", b"\2"
        coverage = bytearray(max(span.end for span in probabilities))
        selected = list(rule_spans)
        for _, start, end in rule_spans:
            coverage[start:end] = by_rule * (end - start)
        for span in sorted(
            probabilities.keys() - rule_spans,
            key=lambda span: (-probabilities[span], span.start, -span.end, span.kind),
        ):
            if (
                uncovered in (span_coverage := coverage[span.start : span.end])
                and by_model not in span_coverage
            ):
                coverage[span.start : span.end] = by_model * len(span_coverage)
                selected.append(span)
        selected.sort(
            key=lambda span: (span.start, self.kinds.index(span.kind), span.end)
        )
        return [(*span, span in rule_spans, probabilities[span]) for span in selected]

    @classmethod
    def training_sample(
        cls, labelled_df: DataFrame, max_candidates: int = MAX_TRAINING_CANDIDATES
    ) -> pa.Table:
        """Sample up to `max_candidates` training examples, by hash, from texts with ground-truth `spans`.

        Each example has a `kind`, its `features` and an `is_true` label. The candidates of one in every
        HELD_OUT_ONE_IN texts are marked `held_out` for calibration.
        """

        def generate_examples(row: dict) -> Iterator[dict]:
            text = row.pop("text")
            true_spans = {
                Span(*map(label.get, Span._fields)) for label in row.pop("spans") or []
            }
            for span in {*cls.rule_spans(text), *cls.candidates(text)}:
                features = [float(value) for value in cls.describe(text, span)]
                yield {
                    **row,
                    **span._asdict(),
                    "features": features,
                    "is_true": cls.is_true(span, true_spans),
                }

        def generate_example_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            examples = (
                example
                for batch in batches
                for row in batch.to_pylist()
                for example in generate_examples(row)
            )
            while chunk := list(islice(examples, _CANDIDATES_PER_STEP)):
                yield pa.RecordBatch.from_pylist(chunk)

        key = xxhash64("text")
        texts = labelled_df.dropna(subset="text").select(
            "text",
            "spans",
            key.alias("key"),
            (key % HELD_OUT_ONE_IN == 0).alias("held_out"),
        )
        sample_hash = xxhash64("key", *Span._fields)
        # Without this shuffle, input produced in Python would start a second worker per core, which Spark keeps alive.
        texts = texts.repartition(texts.sparkSession.sparkContext.defaultParallelism)
        sample = (
            texts.mapInArrow(generate_example_batches, _EXAMPLE_SCHEMA)
            .orderBy(sample_hash)
            .limit(max_candidates)
            .toArrow()
        )
        if len(sample.group_by(["held_out", "is_true"]).aggregate([])) < 4:
            raise ValueError(
                "Too few labelled texts: training and calibration each need true and false candidates."
            )
        return sample


def _redact_text(text: str, findings: list[tuple], placeholder: str) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in findings:
        if start >= cursor:
            parts += [text[cursor:start], placeholder.format(kind=kind.upper())]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
