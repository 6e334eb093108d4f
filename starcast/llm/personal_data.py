"""PII detection: patterns generate overlapping candidate spans, and boosted trees score their format and context."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame

from starcast.llm.boosting import BoostedTrees
from starcast.llm.calibration import Calibration, find_recall_threshold
from starcast.llm.spans import MAX_TRAINING_CANDIDATES, Span, SpanScanner

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "iban", "national_id", "birth_date")

_DIGIT_GROUPS = re.compile("[0-9]+")
# The lookbehinds in the first two patterns do not affect matches. They avoid rescanning a long run from every character.
_RULE_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_AT = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_EMAIL_OBFUSCATION_PATTERN = r"(?i:[\[(](?:at|dot)[\])]| dot | @ | at [^\s.]+\.[^\s.])"
# Entries are (kind, prefilter, pattern). The full pattern runs only if the cheap prefilter matches.
_CANDIDATE_PATTERNS = [
    (
        "email",
        re.compile(_EMAIL_OBFUSCATION_PATTERN),
        re.compile(rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++", re.I),
    ),
    (
        "ip",
        re.compile(":[0-9A-Fa-f]{0,4}:"),
        re.compile(r"(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}\b", re.I),
    ),
]
_NUMBER_RUN = re.compile(r"[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+")
_IBAN_RUN = re.compile(r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]){11,30}")
_MAX_DIGIT_GROUPS = 6
_NUMBER_FORMATS = {
    "ip": re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
    "card": re.compile(r"[0-9](?:[ .-]?[0-9]){12,18}"),
    "phone": re.compile(r"[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){8,14}"),
    "national_id": re.compile(r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}"),
    "birth_date": re.compile(
        r"[0-9]{1,2}([./-])[0-9]{1,2}\1[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}"
    ),
}
_CUE_WINDOW_CHARS = 28
# Context keywords for each kind of PII in English, French, German and Spanish.
_CUES = {
    "email": "e-?mail|contact|write|correo|courriel",
    "ip": r"ip\b|address|host|client|server|login",
    "card": "card|visa|amex|carte|karte|tarjeta",
    "phone": r"phone|t[eé]l\b|t[eé]l[eé](?:ph|f)on|call|mobile?\b|fax|m[oó]vil",
    "iban": "iban|account|konto|compte|cuenta",
    "national_id": "ssn|social security|tax id",
    "birth_date": r"born|birth|dob\b|geboren|née? le|nacid",
}
# Context keywords indicating that the number that follows is not PII.
_NEGATIVE_CUES = r"order|invoice|isbn|serial|tracking|version|release|build|section|ref\b|sku|total|price|part no"
_CUE_PATTERNS = {
    kind: re.compile(rf"\b(?:{keywords})", re.I)
    for kind, keywords in {**_CUES, None: _NEGATIVE_CUES}.items()
}
_AT_SIGN = re.compile(f"{_AT}|@", re.I)
_DOT_SIGN = re.compile(_DOT, re.I)
# Words after which "at" introduces a location, so they are not the local part of an email address.
_WORD_BEFORE_LOCATION_PATTERN = re.compile(
    r"[a-z]{3,}(?:ed|ing|able)|us|me|him|her|them|it|is|are|or|and|out|up|here|more|online|live|found|looks?|works?"
    r"|(?:web)?site|page|form|details|information",
    re.I,
)


def passes_luhn(digits: str) -> bool:
    """Return whether a card number passes the Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_valid(kind: str, value: str) -> bool:
    """Return whether a value passes the length, range or checksum validation for its kind."""
    groups = _DIGIT_GROUPS.findall(value)
    digits = "".join(groups)
    match kind:
        case "ip" if ":" in value:
            return _is_ipv6(value)
        case "ip":
            return all(
                len(octet) <= 3 and int(octet or 0) <= 255
                for octet in (group.lstrip("0") for group in groups)
            )
        case "card":
            return 14 <= len(digits) <= 19 and passes_luhn(digits)
        case "phone":
            return 10 <= len(digits) <= 15
        case "iban":
            return iban_remainder(value) == 1
        case "national_id":
            return (
                "000" < digits[:3] < "900"
                and digits[:3] != "666"
                and digits[3:5] != "00"
                and digits[5:] != "0000"
            )
    return True


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _find_number_candidates(text: str) -> Iterator[Span]:
    """Yield every span of whole digit groups that matches a known format, so adjacent numbers are found separately."""
    for run in _NUMBER_RUN.finditer(text):
        group_spans = [
            group.span() for group in _DIGIT_GROUPS.finditer(text, *run.span())
        ]
        for index, (start, _) in enumerate(group_spans):
            phone_start = start - (text[start - 1 : start] in ("+", "("))
            for _, end in group_spans[index : index + _MAX_DIGIT_GROUPS]:
                for kind, pattern in _NUMBER_FORMATS.items():
                    if match := pattern.fullmatch(
                        text, phone_start if kind == "phone" else start, end
                    ):
                        yield Span(kind, *match.span())


def _character_class(text: str, index: int) -> int:
    """Score how likely a character is to continue a number, from 0 (whitespace or out of bounds) to 4 (digit)."""
    character = text[index] if 0 <= index < len(text) else " "
    if character.isalnum():
        return 4 if character.isdigit() else 2
    return 3 if character in "-./+()_" else int(not character.isspace())


def _cue_distance(kind: str | None, text: str, start: int) -> int:
    cues = _CUE_PATTERNS[kind].finditer(text, max(0, start - _CUE_WINDOW_CHARS), start)
    return min((start - cue.end() for cue in cues), default=_CUE_WINDOW_CHARS)


def _email_features(value: str) -> list[bool]:
    """Return features that distinguish an email address from a phrase like "hosted at example.org" or "lunch at 12.30"."""
    local_part, domain = _AT_SIGN.split(value, maxsplit=1)
    tld = _DOT_SIGN.split(domain)[-1]
    is_plain_phrase = " at " in value.lower() and set(_DOT_SIGN.findall(domain)) == {
        "."
    }
    has_plausible_tld = tld.isalpha() and not tld.istitle()
    return [
        is_plain_phrase,
        has_plausible_tld,
        local_part.isalpha(),
        any(map(str.isalpha, local_part)),
        bool(_WORD_BEFORE_LOCATION_PATTERN.fullmatch(local_part)),
    ]


@dataclass(frozen=True)
class PersonalDataScanner(SpanScanner):
    """Detects and redacts email and IP addresses, card, phone and social security numbers, IBANs and birth dates.

    Rules match well-formed addresses, card numbers and international phone numbers. The boosted trees
    handle ambiguous cases: obfuscated addresses, national formats and adjacent numbers.
    Each text is scanned independently, without a shuffle; see `SpanScanner.find` for the output format.
    """

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    kinds = KINDS
    trigger = rf"[0-9@]|:[A-Fa-f]*:|{_EMAIL_OBFUSCATION_PATTERN}"

    @classmethod
    def fit(
        cls,
        labeled_docs: DataFrame,
        min_recall: float = 0.95,
        max_candidates: int = MAX_TRAINING_CANDIDATES,
    ) -> PersonalDataScanner:
        """Train on at most `max_candidates` candidates from rows with a `text` and its ground-truth `spans`.

        Held-out texts are used to calibrate the scores and choose a threshold per kind that meets `min_recall`.
        """
        sample = cls.training_sample(labeled_docs, max_candidates)
        kinds, labels, held_out = (
            sample[name].to_numpy() for name in ("kind", "is_true", "held_out")
        )
        features = np.stack(sample["features"].to_numpy())
        trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
        scores = trees.scores(features)
        calibration = Calibration.fit(scores[held_out], labels[held_out])
        positive_probs = {
            kind: calibration(scores[held_out & labels & (kinds == kind)])
            for kind in KINDS
        }
        return cls(
            trees,
            calibration,
            {
                kind: find_recall_threshold(probs, min_recall)
                for kind, probs in positive_probs.items()
            },
        )

    @staticmethod
    def rule_spans(text: str) -> Iterator[Span]:
        for kind, pattern in _RULE_PATTERNS.items():
            if kind != "email" or "@" in text:
                yield from (
                    Span(kind, *match.span())
                    for match in pattern.finditer(text)
                    if _is_valid(kind, match[0])
                )

    @staticmethod
    def candidates(text: str) -> Iterator[Span]:
        yield from _find_number_candidates(text)
        for kind, prefilter, pattern in _CANDIDATE_PATTERNS:
            if prefilter.search(text):
                yield from (
                    Span(kind, *match.span()) for match in pattern.finditer(text)
                )
        for run in _IBAN_RUN.finditer(text):
            ends = (
                end
                for end in range(run.start() + 15, run.end() + 1)
                if not text[end : end + 1].isalnum()
            )
            yield from (Span("iban", run.start(), end) for end in ends)

    @staticmethod
    def describe(text: str, span: Span) -> list[float]:
        kind, start, end = span
        value = text[start:end]
        group_lengths = [len(group) for group in _DIGIT_GROUPS.findall(value)] or [0]
        kind_one_hot = [kind == known_kind for known_kind in KINDS]
        lengths = [
            len(value),
            sum(group_lengths),
            len(group_lengths),
            group_lengths[0],
            group_lengths[-1],
            min(group_lengths),
            max(group_lengths),
        ]
        punctuation = [
            *map(value.count, " -./:+@("),
            value.count("(") - value.count(")"),
            len(set(value) & set(" -./")),
        ]
        content = [_is_valid(kind, value), "0123456789".find(value.lstrip("+(")[:1])]
        neighbor_classes = [
            _character_class(text, index)
            for index in (start - 2, start - 1, end, end + 1)
        ]
        cue_distances = [
            _cue_distance(kind, text, start),
            _cue_distance(None, text, start),
        ]
        email_flags = _email_features(value) if kind == "email" else [False] * 5
        return [
            float(feature)
            for feature in (
                *kind_one_hot,
                *lengths,
                *punctuation,
                *content,
                *neighbor_classes,
                *cue_distances,
                *email_flags,
            )
        ]

    def probabilities(self, features: list[Sequence[float]]) -> np.ndarray:
        return self.calibration(self.trees.scores(np.array(features)))

    def threshold(self, kind: str) -> float:
        return self.thresholds[kind]
