"""Tests for text measures and the quality rule cascade."""

import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import text_measures as m
from starcast.llm.quality import STANDARD_RULES, Cascade, Rule
from starcast.llm.queries import quality_verdicts
from starcast.llm.words import hash_words
from tests.llm.brute_force import WORD_PATTERN, text_counts
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

TEXTS = st.lists(
    st.text("ab \n\t\r\x0b\x00\x1c\u00a0é#|", max_size=60), min_size=1, max_size=5
)


def expected_rows(rows):
    keyed_counts = ((key, text_counts(text)) for key, text in rows)
    return to_multiset(
        (key, *counts, counts[0] < 50 or 2 * counts[4] > counts[0])
        for key, counts in keyed_counts
    )


def test_counts_are_exact_and_verdicts_agree_with_labels(
    spark, larger_dir, sample_documents
):
    rows = quality_verdicts(spark, larger_dir).collect()
    assert to_multiset(row[:-1] for row in rows) == expected_rows(
        (doc["doc_id"], doc["text"]) for doc in sample_documents
    )
    assert not any(row.kept and row.base_failed for row in rows)
    labels = {
        record["doc_id"]: record["quality"]
        for record in pq.read_table(f"{larger_dir}/labels.parquet").to_pylist()
    }
    low_quality_kept, high_quality_kept = (
        [
            row.kept
            for row in rows
            if labels.get(row.doc_id) == label and not row.base_failed
        ]
        for label in (0, 1)
    )
    assert np.mean(high_quality_kept) > 0.99 and np.mean(low_quality_kept) < 0.05


def test_handles_edge_case_rows_and_empty_table(
    spark, odd_corpus_dir, empty_corpus_dir
):
    rows = quality_verdicts(spark, odd_corpus_dir).collect()
    assert to_multiset(row[:-1] for row in rows) == expected_rows(
        row[:2] for row in make_edge_case_rows()
    )
    assert quality_verdicts(spark, empty_corpus_dir).count() == 0


@settings(deadline=None)
@given(TEXTS)
def test_measures_match_brute_force_for_any_batch(texts):
    measures = m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words
    assert list(
        zip(*(measure(pa.array(["skipped", *texts])[1:]) for measure in measures))
    ) == list(map(text_counts, texts))
    assert (m.n_letter_words(pa.array(texts)) <= m.n_words(pa.array(texts))).all()


def test_word_hash_depends_on_every_byte():
    text = " ".join(
        "a" * prefix_len + middle + "a" * suffix_len
        for prefix_len in range(70)
        for middle in "b\0"
        for suffix_len in (0, 1, 9)
    )
    hashes, _ = hash_words(pa.array([text, text]))
    assert len(set(hashes)) == len(WORD_PATTERN.findall(text))


def test_each_rule_rejects_its_target_text_regardless_of_rule_order(spark):
    words = generate_text(0, 100).split()
    texts_by_rule = {
        None: " ".join(words),
        "too_short": " ".join(words[:49]),
        "repetitive": " ".join(words[:30] * 2),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "many_symbols": " ".join(f"{word}#" for word in words),
        "repeated_lines": " ".join(words)
        + "".join(f"\n{a}\n{b}" for a in "abc" for b in "defg"),
        "short_words": " ".join(word[0] for word in words),
        "long_words": " ".join(word * 4 for word in words),
        "few_letters": " ".join(f"{word} {i}" for i, word in enumerate(words)),
        "shouting": " ".join(words).upper(),
    }
    for rules in (STANDARD_RULES, STANDARD_RULES[::-1]):
        rows = (
            documents(spark, texts_by_rule.values())
            .select("doc_id", Cascade(rules).judge("text"))
            .collect()
        )
        assert [verdict.rejected_by for _, verdict in sorted(rows)] == list(
            texts_by_rule
        )


def test_rules_are_ordered_by_rejections_per_second(spark):
    def slow_predicate(texts):
        start_time = time.thread_time()
        while time.thread_time() < start_time + 0.1:
            pass
        return texts[m.n_words] < 150

    rules = [
        Rule("useless", lambda texts: texts[m.n_words] < 0),
        Rule("slow", slow_predicate),
        Rule("quick", lambda texts: texts[m.n_words] < 100),
    ]
    cascade = Cascade.tuned(
        documents(spark, [generate_text(n, n) for n in range(200)]), rules
    )
    assert [rule.name for rule in cascade.rules] == ["quick", "slow", "useless"]


def test_tie_break_prefers_rule_whose_measure_is_already_reported(spark):
    def count_words_with_delay(seconds, values):
        start_time = time.thread_time()
        while time.thread_time() < start_time + seconds:
            pass
        return m.n_words(values)

    def expensive_measure(values):
        return count_words_with_delay(0.2, values)

    rules = [
        Rule("own work", lambda texts: count_words_with_delay(0.05, texts.values) < 2),
        Rule("reported", lambda texts: texts[expensive_measure] < 2),
    ]
    docs = documents(spark, ["one", "one two"])
    first_rule_names = [
        Cascade.tuned(docs, rules, report=report).rules[0].name
        for report in ([], [expensive_measure])
    ]
    assert first_rule_names == ["own work", "reported"]


def test_cascade_short_circuits_on_rejection(spark):
    def has_multiple_words(texts):
        assert texts[m.n_words].all()
        return texts[m.n_words] > 1

    cascade = Cascade(
        (
            Rule("empty", lambda texts: texts[m.n_words] == 0),
            Rule("wordy", has_multiple_words),
        )
    )
    accepted_rows = cascade.keep(
        with_clashing_columns(
            documents(spark, [None, "", "one", "one", "one two"]).coalesce(1)
        )
    ).collect()
    assert sorted(row.doc_id for row in accepted_rows) == [2, 3]
    assert_clashing_columns_preserved(accepted_rows)
