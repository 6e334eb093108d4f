"""Chat template that formats a conversation as training text with a loss mask and parses it back into turns."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import permutations, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, size
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starcast.llm.reply_trees import select_best_branches

LOSS_ROLE = "assistant"
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.S)


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that mark the start of a conversation and delimit each role's turns.

    A turn with a custom role is written as `other[0] + role + other[1] + text + other[2]`. Turn text
    and role names are escaped to prevent turn injection: backslashes are doubled, and a backslash is
    inserted after the first character of any control string.
    """

    start: str = "<s>"
    system: tuple[str, str] = ("<<SYS>>", "<</SYS>>")
    user: tuple[str, str] = ("[INST]", "[/INST]")
    assistant: tuple[str, str] = ("[REPLY]", "</s>")
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")

    def __post_init__(self) -> None:
        controls = self.controls
        is_nested = any(a in b for a, b in permutations(controls, 2))
        overlaps = any(
            b.startswith(a[i:])
            for a, b in product(controls, repeat=2)
            for i in range(1, len(a))
        )
        if (
            is_nested
            or overlaps
            or any(len(control) < 2 or "\\" in control for control in controls)
        ):
            raise ValueError(
                "Control strings need two characters and no backslash, and must not overlap."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings in the template."""
        return self.start, *self.system, *self.user, *self.assistant, *self.other

    def format(self, turns: Column | str) -> Column:
        """Format an array of turns as `text`, with `loss_spans` giving the code point offsets of assistant content."""
        return _apply_row_udf(
            self._format,
            "struct<text string, loss_spans array<struct<start long, end long>>>",
            turns,
        )

    def turns_of(self, text: Column | str) -> Column:
        """Parse formatted text into an array of turns with `role` and `text`. Null input returns null."""
        return _apply_row_udf(
            self._parse, "array<struct<role string, text string>>", text
        )

    def learned_text(self, text: Column | str, loss_spans: Column | str) -> Column:
        """Return the unescaped, concatenated text covered by the loss spans. Null input returns null."""

        def extract_spans(formatted_text: str, spans: list[dict]) -> str:
            return "".join(
                _unescape(formatted_text[span["start"] : span["end"]]) for span in spans
            )

        return _apply_row_udf(extract_spans, "string", text, loss_spans)

    @cached_property
    def _marks(self) -> dict[str, tuple[str, str]]:
        return {"system": self.system, "user": self.user, LOSS_ROLE: self.assistant}

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self.controls))})")

    def _escape(self, text: str | None) -> str:
        return self._control.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}",
            (text or "").replace("\\", "\\\\"),
        )

    def _format(self, turns: Iterable[dict]) -> dict:
        parts = [self.start]
        spans = []
        offset = len(self.start)
        for turn in turns:
            role = turn["role"]
            text = self._escape(turn["text"])
            prefix, suffix = self._marks.get(role) or (
                self._escape(role).join(self.other[:2]),
                self.other[2],
            )
            if role == LOSS_ROLE:
                spans.append(
                    {
                        "start": offset + len(prefix),
                        "end": offset + len(prefix) + len(text),
                    }
                )
            parts.append(prefix + text + suffix)
            offset += len(parts[-1])
        return {"text": "".join(parts), "loss_spans": spans}

    def _parse(self, text: str) -> list[dict]:
        parts = self._control.split(text)
        role_by_prefix = {markers[0]: role for role, markers in self._marks.items()}
        return [
            {
                "role": role_by_prefix.get(control) or _unescape(before),
                "text": _unescape(after),
            }
            for before, control, after in zip(parts[::2], parts[1::2], parts[2::2])
            if control in role_by_prefix or control == self.other[1]
        ]


def format_reply_trees(
    messages: DataFrame,
    max_branches: int = 1,
    template: ChatTemplate = ChatTemplate(),
    learn_once: bool = False,
) -> DataFrame:
    """Format each branch returned by `select_best_branches` as one conversation.

    Returns `tree_id`, `branch`, `score`, `text` and `loss_spans`. Turn order is preserved regardless
    of role. Empty turns are kept, and long turns are not truncated.

    Branches of a tree share a prefix, so a reply near the root would be trained on once per branch.
    With `learn_once`, it contributes to the loss only in the best branch that contains it, and serves
    as context in the others.
    """
    branches_df = select_best_branches(messages, max_branches).withColumn(
        "formatted", template.format("turns")
    )
    spans = col("formatted.loss_spans")
    if learn_once:
        n_shared_spans = size(
            F.filter(
                F.slice("turns", 1, col("n_shared")),
                lambda turn: turn.role == LOSS_ROLE,
            )
        )
        spans = F.slice(spans, n_shared_spans + 1, size(spans))
    return branches_df.select(
        "tree_id", "branch", "score", "formatted.text", spans.alias("loss_spans")
    )


def _unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def _apply_row_udf(func: Callable, return_type: str, *columns: Column | str) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        rows = zip(*(array.to_pylist() for array in arrays))
        return pa.array(
            [None if None in row else func(*row) for row in rows], arrow_type
        )

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for every reference to its result.
    return arrow_udf(apply_to_batch, return_type).asNondeterministic()(*columns)
