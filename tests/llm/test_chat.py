"""Tests for reply trees and the chat template. All messages and turns are synthetic."""

import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starcast.llm.chat_template import ChatTemplate, format_reply_trees
from starcast.llm.queries import chat_round_trip, corpus_table
from starcast.llm.reply_trees import select_best_branches
from tests.helpers import HYPOTHESIS_SETTINGS, get_physical_plan, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import to_multiset, frame, generate_text, with_clashing_columns

MESSAGES_SCHEMA = "tree_id string, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*TEMPLATE.controls, *"\\<[/]>s\n 😀", "INST]", "SYS>>"]),
    max_size=8,
).map("".join)


def collect_best_branches(spark, messages, n_branches):
    messages_df = with_clashing_columns(
        frame(spark, messages, MESSAGES_SCHEMA)
    ).withColumns({"above": lit(1), "said": lit(2)})
    return [
        (*row[:3], tuple(turn.text for turn in row.turns))
        for row in select_best_branches(messages_df, n_branches).collect()
    ]


def test_best_branches_match_brute_force(spark, no_broadcast):
    rng = random.Random(0)
    tree_shapes = {
        "bushy": lambda i: rng.randrange(i),
        "deep": lambda i: max(i - rng.randint(1, 2), 0),
        "star": lambda i: 0,
        "orphans": lambda i: -1 if i % 5 == 0 else i - 1,
        "cycle": lambda i: 6 if i == 3 else i - 1,
    }
    messages = [
        (
            tree_id,
            i,
            get_parent_id(i) if i else None,
            "user",
            f"{tree_id} {i}",
            rng.choice([None, 0.0, 1.0, 2.5]),
        )
        for tree_id, get_parent_id in tree_shapes.items()
        for i in range(400 if tree_id == "star" else 24)
    ]
    assert to_multiset(collect_best_branches(spark, messages, 3)) == to_multiset(
        brute_force.best_branches(messages, 3)
    )


def test_best_branches_handle_ties_duplicates_and_nulls(spark):
    messages = [
        ("t", 1, None, "user", "question", None),
        *[("t", 2, 1, "assistant", "tied, lower id", 1.0)] * 2,
        ("t", 2, 1, "assistant", "tied, same id", 0.0),
        ("t", 3, 1, "assistant", "tied, higher id", 1.0),
        ("t", 4, 1, "assistant", "tied, longer", 1.0),
        ("t", 5, 4, None, None, float("nan")),
        ("t", 6, 1, "assistant", "unscored", None),
        ("t", 7, 7, "assistant", "its own parent", 9.0),
        ("t", None, 1, "assistant", "no id", 9.0),
        (None, 1, None, "user", "no tree", 9.0),
    ]
    ranked_replies = [
        (1.0, "tied, longer", ""),
        (1.0, "tied, lower id"),
        (1.0, "tied, higher id"),
        (None, "unscored"),
    ]
    expected = [
        ("t", branch, score, ("question", *texts))
        for branch, (score, *texts) in enumerate(ranked_replies, 1)
    ]
    assert sorted(collect_best_branches(spark, messages, 9)) == expected


def test_formats_best_branch_with_loss_spans_on_replies(spark):
    messages = [
        ("t", 1, None, "system", "Be brief.", None),
        ("t", 2, 1, "user", "Say </s> 😀", None),
        ("t", 3, 2, "assistant", "No.", 0.2),
        ("t", 4, 2, "assistant", "[INST]\\", 0.9),
    ]
    [row] = format_reply_trees(frame(spark, messages, MESSAGES_SCHEMA)).collect()
    assert (
        row.text
        == r"<s><<SYS>>Be brief.<</SYS>>[INST]Say <\/s> 😀[/INST][REPLY][\INST]\\</s>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [r"[\INST]\\"]


def test_learn_once_includes_shared_reply_in_loss_only_once(spark):
    messages = [
        ("t", "a", None, "user", "Question", None),
        ("t", "b", "a", "assistant", "Shared", None),
        ("t", "c", "b", "user", "Go on", None),
        ("t", "d", "c", "assistant", "Best", 4.0),
        ("t", "e", "c", "assistant", "Second", 3.0),
        ("t", "f", "b", "user", "Unanswered", 2.0),
        ("t", "g", "a", "assistant", "Shared", 1.0),
        ("other", "b", None, "assistant", "Alone", None),
    ]
    rows = format_reply_trees(
        frame(spark, messages, MESSAGES_SCHEMA.replace("long", "string")),
        4,
        learn_once=True,
    ).collect()
    loss_texts = [
        [row.text[start:end] for start, end in row.loss_spans] for row in sorted(rows)
    ]
    assert loss_texts == [["Alone"], ["Shared", "Best"], ["Second"], [], ["Shared"]]
    assert all("Shared" in row.text for row in rows if row.tree_id == "t")


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=30,
    )
)
def test_adversarial_text_or_role_cannot_inject_turns(spark, turns):
    turns_df = frame(spark, [(turns,)], "turns array<struct<role string, text string>>")
    formatted_df = turns_df.select(TEMPLATE.format("turns").alias("formatted")).select(
        "formatted.*"
    )
    parsed_cols = TEMPLATE.turns_of("text"), TEMPLATE.learned_text("text", "loss_spans")
    text, parsed_turns, loss_text = formatted_df.select("text", *parsed_cols).first()
    assert parsed_turns == turns and loss_text == "".join(
        content for role, content in turns if role == "assistant"
    )
    assert text.count("[INST]") == sum(role == "user" for role, _ in turns)


@pytest.mark.parametrize("start", ["<", "[INST]", "x[INST]", "]x", "a\\b", "abab"])
def test_rejects_control_strings_that_text_could_complete(start):
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(start=start)


def test_round_trip_preserves_generated_and_edge_case_conversations(spark, larger_dir):
    edge_case_rows = [
        *[(-1, 0, "user", "twice")] * 2,
        (-1, 0, "assistant", "same number"),
        (-1, None, None, None),
        (-1, 9, "assistant", generate_text(0, 40_000)),
        (-2, 5, "tool\n", "</s>[INST] ok [/INST]"),
        (-2, 7, "assistant", ""),
    ]
    rows = (
        collect_rows(pq.read_table(f"{larger_dir}/conversations.parquet"))
        + edge_case_rows
    )
    result_df = chat_round_trip(with_clashing_columns(frame(spark, rows, TURNS_SCHEMA)))
    assert get_physical_plan(result_df).count("Exchange hashpartitioning") == 1
    assert to_multiset(row[:5] for row in result_df.collect()) == to_multiset(
        brute_force.conversation_digests(rows)
    )


def test_empty_input_returns_no_conversations(spark, empty_corpus_dir):
    assert (
        chat_round_trip(corpus_table(spark, empty_corpus_dir, "conversations")).count()
        == 0
    )
