"""Tests for the PII and secret scanners. All addresses, numbers and credentials are synthetic."""

import hashlib
from base64 import b64encode

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import char_network
from starcast.llm.boosting import BoostedTrees
from starcast.llm.calibration import Calibration, find_recall_threshold, sigmoid
from starcast.llm.char_network import CharNetwork, encode_with_context
from starcast.llm.credentials import SecretScanner
from starcast.llm.personal_data import PersonalDataScanner
from starcast.llm.queries import (
    findings_report,
    personal_data_findings,
    secret_findings,
)
from starcast.llm.starter_labels import personal_data_labels, secret_labels
from tests.llm.brute_force import (
    PII_RULES,
    SECRET_RULES,
    build_findings_row,
    rule_spans,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

FAKE_TOKEN = b64encode(hashlib.sha256(b"made up").digest()).decode()[:36]


@pytest.fixture(scope="module")
def personal(spark):
    return PersonalDataScanner.fit(personal_data_labels(spark))


@pytest.fixture(scope="module")
def secret(spark):
    return SecretScanner.fit(secret_labels(spark))


def redact_texts(spark, scanner, texts):
    rows = (
        with_clashing_columns(documents(spark, texts))
        .withColumn("text", scanner.redact("text"))
        .collect()
    )
    assert_clashing_columns_preserved(rows)
    return [row.text for row in sorted(rows)]


@pytest.mark.parametrize(
    ("query", "rules"),
    [(personal_data_findings, PII_RULES), (secret_findings, SECRET_RULES)],
)
def test_findings_include_all_rule_spans_and_ignore_plain_prose(
    spark, larger_dir, sample_documents, query, rules
):
    texts = {doc["doc_id"]: doc["text"] for doc in sample_documents}
    rows = query(spark, larger_dir).collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        build_findings_row(*item, rules) for item in texts.items()
    )
    for row in rows:
        expected_spans = {
            ":".join(map(str, span)) for span in rule_spans(texts[row.doc_id], rules)
        }
        assert expected_spans <= set(row.spans.split(",")) and bool(
            expected_spans
        ) == bool(row.spans)


@pytest.mark.parametrize(
    ("name", "rules"), [("personal", PII_RULES), ("secret", SECRET_RULES)]
)
def test_findings_report_handles_edge_cases_and_empty_input(
    request, odd_documents, name, rules
):
    scanner = request.getfixturevalue(name)
    rows = findings_report(
        with_clashing_columns(odd_documents), scanner, list(rules)
    ).collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        build_findings_row(*row[:2], rules) for row in make_edge_case_rows()
    )
    assert findings_report(odd_documents.limit(0), scanner, list(rules)).count() == 0


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.-+( 0",
                "b.c",
                "1.",
                "255.",
                "256",
                "4111 1111 ",
                "11111111",
                "٣",
                "+1 202 555 0100",
            ]
        )
    )
)
def test_pii_rules_match_brute_force(parts):
    text = "".join(parts)
    assert sorted(PersonalDataScanner.rule_spans(text)) == sorted(
        rule_spans(text, PII_RULES)
    )
    assert all(
        PersonalDataScanner.describe(text, span)
        for span in PersonalDataScanner.candidates(text)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"=: \"'é\n",
                "toKen",
                "to\u212aen",
                "API_key",
                "AKIA",
                "ABCD1234",
                "0123456789abcdef",
            ]
        )
    )
)
def test_secret_rules_match_brute_force(parts):
    assert sorted(SecretScanner.rule_spans("".join(parts))) == sorted(
        rule_spans("".join(parts), SECRET_RULES)
    )


def test_pii_classifier_uses_format_and_context(spark, personal):
    cases = {
        "write to jane.doe [at] example [dot] org today": "write to [EMAIL] today",
        "our office (202) 555-0142 opens late": "our office [PHONE] opens late",
        "please call 2025550142 soon": "please call [PHONE] soon",
        "she was born on 04/17/1984 in spring": "she was born on [BIRTH_DATE] in spring",
        "pay to DE89 3704 0044 0532 0130 00 now": "pay to [IBAN] now",
        "seen 192.0.2.254 4111111111111111 there": "seen [IP] [CARD] there",
        "😀 +1 (202) 555-0142 4111111111111111 both": "😀 [PHONE] [CARD] both",
    }
    negatives = [
        "your order 2025550142 shipped",
        "updated 04/17/1984 again",
        "lot 4111111111111112 sold",
        "",
        None,
    ]
    assert redact_texts(spark, personal, [*cases, *negatives]) == [
        *cases.values(),
        *negatives,
    ]


def test_pii_classifier_distinguishes_emails_with_spelled_out_at_from_prose(
    spark, personal
):
    cases = {
        "jane.doe at example.org": "[EMAIL]",
        "ask jane_doe AT müller.example.org today": "ask [EMAIL] today",
        "write to jane at example.org today": "write to [EMAIL] today",
    }
    negatives = [
        "it is available at example.org now",
        "contact us at example.org",
        "we have lunch at 12.30 today",
    ]
    assert redact_texts(spark, personal, [*cases, *negatives]) == [
        *cases.values(),
        *negatives,
    ]


@pytest.mark.parametrize("at", [" at ", " AT ", " @ ", "[at]", " (at) "])
@pytest.mark.parametrize("dot", [".", " dot ", "[dot]", " (DOT) "])
def test_obfuscated_emails_match_trigger_and_become_candidates(at, dot):
    text = f"jane.doe{at}example{dot}org"
    assert pc.match_substring_regex(text, PersonalDataScanner.trigger).as_py()
    assert ("email", 0, len(text)) in PersonalDataScanner.candidates(text)


def test_secret_classifier_uses_candidate_and_context(spark, secret):
    cases = {
        f"send Bearer {FAKE_TOKEN} with it": "send Bearer [TOKEN] with it",
        "use postgres://app:Xk7!pq2$Lm9@db.example.com/ here": "use postgres://app:[PASSWORD]@db.example.com/ here",
        "then db_pass = 'Tr0ub4dor&3x' follows": "then db_pass = '[PASSWORD]' follows",
        f"token = {hashlib.sha1(b'made up').hexdigest()} ends": "[ASSIGN] ends",
    }
    negatives = [
        "set password: ${DB_PASSWORD} first",
        "call getDefaultRequestHandler2() next",
        "the author: Somebody",
        "",
        None,
    ]
    assert redact_texts(spark, secret, [*cases, *negatives]) == [
        *cases.values(),
        *negatives,
    ]


def test_redacts_findings_at_end_of_long_adversarial_text(spark, personal, secret):
    prefix = f"{generate_text(0, 50_000)} {'z' * 300_000} {'1' * 9_000}.1.1.1 {'x.' * 50_000} "
    assert redact_texts(spark, personal, [prefix + "a@example.com"]) == [
        prefix + "[EMAIL]"
    ]
    assert redact_texts(spark, secret, [f"{prefix} {FAKE_TOKEN * 3_000} end"])[
        0
    ].endswith("x.  [TOKEN] end")


@pytest.mark.parametrize(
    ("name", "labels"), [("personal", personal_data_labels), ("secret", secret_labels)]
)
def test_precision_and_recall_on_held_out_texts(request, spark, name, labels):
    rows = (
        labels(spark, 1_000, seed=1)
        .select("spans", request.getfixturevalue(name).find("text"))
        .collect()
    )

    def covers(span, label):
        return span.start <= label.start and label.end <= span.end

    recall = np.mean(
        [
            any(covers(span, label) for span in predicted)
            for labeled, predicted in rows
            for label in labeled
        ]
    )
    model_correct = [
        any(covers(span, label) for label in labeled)
        for labeled, predicted in rows
        for span in predicted
        if not span.by_rule
    ]
    assert recall > 0.95 and np.mean(model_correct) > 0.95 and len(model_correct) > 300


def test_training_sample_is_capped_and_fit_requires_both_classes(spark):
    assert (
        len(
            SecretScanner.training_sample(secret_labels(spark, 500), max_candidates=100)
        )
        == 100
    )
    with pytest.raises(ValueError, match="Too few"):
        SecretScanner.fit(secret_labels(spark, 0))


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 10, (600, 4)).astype(float)
    labels = (features[:, 0] > 3) ^ (features[:, 2] > 6)
    assert (
        (BoostedTrees.fit(features[:400], labels[:400]).scores(features[400:]) > 0)
        == labels[400:]
    ).all()


def test_calibration_recovers_parameters_and_threshold_meets_target_recall():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 4, 20_000)
    calibration = Calibration.fit(
        scores, rng.random(len(scores)) < sigmoid(scores / 2 - 1)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (0.5, -1), abs=0.05
    )
    assert [
        find_recall_threshold(np.array([0.1, 0.3, 0.8, 0.9]), recall)
        for recall in (1, 0.7, 0.5)
    ] == [0.1, 0.3, 0.5]


def test_char_network_gradients_match_finite_differences(monkeypatch):
    monkeypatch.setattr(char_network, "_POSITIONS_PER_STEP", 7)
    rng = np.random.default_rng(0)
    network = CharNetwork(
        *(weights.astype(float) for weights in CharNetwork.untrained(rng))
    )
    examples = [
        encode_with_context(f"key = {FAKE_TOKEN} é", 6, 42),
        encode_with_context("plain words", 0, 5),
    ]
    labels = np.array([True, False])

    def loss(model):
        return np.logaddexp(0, np.where(labels, -1, 1) * model.scores(examples)).mean()

    for name, gradient in network.gradients(examples, labels)._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + step})
        assert loss(perturbed) - loss(network) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


@pytest.mark.parametrize(
    ("name", "query"),
    [("personal", personal_data_findings), ("secret", secret_findings)],
)
def test_loaded_scanner_returns_same_findings_without_retraining(
    spark, request, monkeypatch, tmp_path, name, query
):
    fitted = request.getfixturevalue(name)
    model_dir = f"{tmp_path}/model"
    docs_df = documents(
        spark,
        [
            f"Write to jane.doe@example.org or call (555) 010-0199, password={FAKE_TOKEN}",
            None,
        ],
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    fitted.save(spark, model_dir)
    monkeypatch.delattr(type(fitted), "fit")
    before, after = docs_df.select(
        fitted.find("text"), type(fitted).load(spark, model_dir).find("text")
    ).first()
    assert before and before == after
    expected_spans = ",".join(f"{span.kind}:{span.start}:{span.end}" for span in before)
    assert [
        row.spans for row in sorted(query(spark, str(tmp_path), model_dir).collect())
    ] == [expected_spans, ""]
    with pytest.raises(ValueError, match="holds a"):
        (SecretScanner if name == "personal" else PersonalDataScanner).load(
            spark, model_dir
        )
