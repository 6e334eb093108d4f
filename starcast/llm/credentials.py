"""Secret detection with a character-level network that scores each candidate in its surrounding context."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from starcast.llm.calibration import Calibration, find_recall_threshold
from starcast.llm.char_network import CharNetwork, encode_with_context
from starcast.llm.spans import MAX_TRAINING_CANDIDATES, Span, SpanScanner

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "password", "token", "private_key")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_LENGTH = 8
_KEY_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{12,}"),
    "hex": re.compile("[0-9a-f]{32,}"),
}
_SECRET_NAME_PATTERN = r"(?i:key|pass|pwd|secret|token|auth|credential)\w{0,24}"
# The first capture group of each pattern is the candidate.
_CANDIDATE_PATTERNS = [
    (
        "password",
        re.compile(
            _SECRET_NAME_PATTERN + r"""["']? {0,4}[:=]>? {0,4}["']?([^\s"']{6,})"""
        ),
    ),
    ("password", re.compile(r"://[^\s:/@]*+:([^\s/@]++)@")),
    (
        "token",
        re.compile(r"(?<![\w+/-])([\w+/-]{16,}+(?:\.[\w+/-]{6,}+)*+={0,2})", re.A),
    ),
    (
        "private_key",
        re.compile(
            r"(-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----[\w+/=\s]++-----END [A-Z ]{0,40}-----)"
        ),
    ),
]
_NON_WORD_PATTERN = re.compile("[0-9]|[a-z][A-Z]")


@dataclass(frozen=True)
class SecretScanner(SpanScanner):
    """Detects and redacts passwords, access keys, tokens and private keys.

    Regex rules match assignments to secret-like names, access key IDs and long hexadecimal strings.
    The network classifies ambiguous candidates: random tokens, and passwords that contain special
    characters or appear in URLs. Each text is scanned independently, without a shuffle; see
    `SpanScanner.find` for the output format.
    """

    network: CharNetwork
    calibration: Calibration
    cutoff: float

    kinds = KINDS
    trigger = "[:=0-9]|[a-z][A-Z]|AKIA|[a-f]{32}|-----BEGIN"

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        min_recall: float = 0.98,
        max_candidates: int = MAX_TRAINING_CANDIDATES,
    ) -> SecretScanner:
        """Train on up to `max_candidates` candidates from rows with `text` and ground-truth `spans`.

        Held-out texts are used to calibrate the scores and choose a threshold that achieves `min_recall` on them.
        """
        sample = cls.training_sample(labelled_df, max_candidates)
        labels = sample["is_true"].to_numpy()
        is_held_out = sample["held_out"].to_numpy()
        examples = np.array(
            [
                features.astype(np.uint8).tobytes()
                for features in sample["features"].to_numpy()
            ],
            object,
        )
        network = CharNetwork.fit(examples[~is_held_out], labels[~is_held_out])
        scores = network.scores(examples[is_held_out])
        calibration = Calibration.fit(scores, labels[is_held_out])
        return cls(
            network,
            calibration,
            find_recall_threshold(calibration(scores[labels[is_held_out]]), min_recall),
        )

    @staticmethod
    def rule_spans(text: str) -> Iterator[Span]:
        for match in _ASSIGNMENT_PATTERN.finditer(text):
            if len(match[1]) >= _MIN_ASSIGNED_LENGTH:
                yield Span("assign", *match.span())
        for kind, pattern in _KEY_PATTERNS.items():
            yield from (
                Span(kind, *key_match.span()) for key_match in pattern.finditer(text)
            )

    @staticmethod
    def candidates(text: str) -> Iterator[Span]:
        for kind, pattern in _CANDIDATE_PATTERNS:
            for match in pattern.finditer(text):
                if kind != "token" or _NON_WORD_PATTERN.search(match[1]):
                    yield Span(kind, *match.span(1))

    @staticmethod
    def is_true(span: Span, true_spans: set[Span]) -> bool:
        return any(
            span.start <= secret.start and secret.end <= span.end
            for secret in true_spans
        )

    @staticmethod
    def describe(text: str, span: Span) -> bytes:
        return encode_with_context(text, span.start, span.end)

    def probabilities(self, features: list[bytes]) -> np.ndarray:
        return self.calibration(self.network.scores(features))

    def threshold(self, kind: str) -> float:
        return self.cutoff
