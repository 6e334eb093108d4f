"""Tests for language identification with hyperdimensional profiles."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from corpus_pipeline import identify_languages
from starcast.llm import language
from starcast.llm.language import LanguageModel, ProfileSpace, filter_by_language
from starcast.llm.queries import corpus_table, predicted_languages
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    frame,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return LanguageModel.fit(corpus_table(spark, sample_dir, "documents"))


def profile(text):
    return ProfileSpace().bundle([text], np.zeros(1, int), np.ones(1))[0]


def test_predicts_language_of_held_out_documents(spark, larger_dir, sample_documents):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in sample_documents}
    rows = predicted_languages(spark, larger_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert len(rows) == len(true_labels)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir, tmp_path
):
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs_df = corpus_table(spark, sample_dir, "documents").withColumn(
        "lang", when(is_held_out, "zz").otherwise(col("lang"))
    )
    docs_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(predicted_languages(spark, str(tmp_path)).collect()) == sorted(
        predicted_languages(spark, sample_dir).collect()
    )


def test_profile_is_sum_of_bound_and_rotated_letter_vectors(monkeypatch):
    normalized_text = " añb ba c "
    vectors = dict(
        zip(
            normalized_text,
            ProfileSpace()._letter_vectors(
                np.array([ord(char) for char in normalized_text])
            ),
        )
    )
    trigrams = zip(normalized_text, normalized_text[1:], normalized_text[2:])
    expected = sum(
        np.roll(vectors[a], 2) * np.roll(vectors[b], 1) * vectors[c]
        for a, b, c in trigrams
    )
    assert (profile("AÑb, 12 ba\nc") == expected).all()
    monkeypatch.setattr(language, "_GRAMS_PER_STEP", 3)
    assert (profile("AÑb, 12 ba\nc") == expected).all()


def test_predictions_match_brute_force_with_ten_thousand_labels(spark):
    space = ProfileSpace(dimensions=32)
    texts = [generate_text(i % 9_000, 3) for i in range(10_500)]
    rows = [(text, f"{i % 10_000:04d}") for i, text in enumerate(texts)]
    letter_vectors = dict(
        zip(map(chr, range(128)), space._letter_vectors(np.arange(128)).astype(int))
    )
    rotated_twice, rotated_once = (
        {letter: np.roll(vector, shift) for letter, vector in letter_vectors.items()}
        for shift in (2, 1)
    )

    def compute_reference_profile(text):
        return sum(
            rotated_twice[a] * rotated_once[b] * letter_vectors[c]
            for a, b, c in zip(f" {text}", text, f"{text[1:]} ")
        )

    prototypes = np.zeros((10_000, space.dimensions))
    for text, label in rows:
        prototypes[int(label)] += np.ceil(
            2**16 / (len(text) + 1)
        ) * compute_reference_profile(text)
    query_texts = texts[::70] + [generate_text(f"new {i}", 5) for i in range(20)]
    profiles = np.array([compute_reference_profile(text) for text in query_texts])
    cosines = (
        profiles
        @ prototypes.T
        / np.outer(np.linalg.norm(profiles, axis=1), np.linalg.norm(prototypes, axis=1))
    )

    model = LanguageModel.fit(frame(spark, rows, "text string, lang string"), space)
    predictions = [
        row.guess
        for row in sorted(model.identify(documents(spark, query_texts)).collect())
    ]
    assert model.n_languages == 10_000 > language.LANGUAGES_PER_BLOCK
    assert [int(prediction.lang) for prediction in predictions] == cosines.round(
        12
    ).argmax(axis=1).tolist()
    assert [prediction.score for prediction in predictions] == pytest.approx(
        cosines.max(axis=1)
    )


def test_handles_edge_case_rows_and_empty_table(
    spark, odd_corpus_dir, empty_corpus_dir
):
    rows = predicted_languages(spark, odd_corpus_dir).collect()
    rows_without_letters = [
        row for row in make_edge_case_rows() if not any(map(str.isalpha, row[1] or ""))
    ]
    assert len(rows) == len(make_edge_case_rows()) and {
        row.lang_pred for row in rows
    } == {"und", "xx"}
    assert [row.score for row in rows if row.lang_pred == "und"] == [0] * len(
        rows_without_letters
    )
    assert predicted_languages(spark, empty_corpus_dir).count() == 0


def test_ties_resolve_to_first_language_alphabetically(spark):
    tied_df = frame(
        spark,
        [("same words", "bb"), ("same words", "aa"), ("123", "00")],
        "text string, lang string",
    )
    model = LanguageModel.fit(tied_df)
    assert sorted(model.prototypes.select("position", "lang").collect()) == [
        (1, "aa"),
        (2, "bb"),
    ]
    assert model.identify(tied_df).filter("lang = 'bb'").first().guess == ("aa", 1.0)


def test_filter_keeps_only_requested_and_recognized_languages(
    spark, model, sample_documents
):
    english, german = (
        next(doc["text"] for doc in sample_documents if doc["lang"] == lang)
        for lang in ("en", "de")
    )
    docs_df = with_clashing_columns(
        documents(
            spark,
            [english, german, "съешь ещё этих мягких булок", "12 34", None, english],
        )
    )
    filtered_rows = filter_by_language(docs_df, model).collect()
    assert sorted(row.doc_id for row in filtered_rows) == [0, 1, 5]
    assert_clashing_columns_preserved(filtered_rows)
    assert [
        row.doc_id
        for row in filter_by_language(docs_df, model, wanted=["de"]).collect()
    ] == [1]


def test_drops_unseen_languages_in_same_script_and_keeps_clean_documents(
    spark, larger_dir
):
    # Both paragraphs are synthetic.
    italian = (
        "La mattina presto il mercato del paese si riempie di gente che viene dalle colline per vendere frutta, "
        "verdura e formaggi. I bambini corrono tra le bancarelle mentre gli anziani parlano del tempo e della "
        "prossima vendemmia. Verso mezzogiorno la piazza si svuota lentamente e nelle case si sente il profumo "
        "del pranzo che qualcuno ha preparato con molta pazienza."
    )
    dutch = (
        "Vroeg in de ochtend loopt de markt van het dorp vol met mensen die uit de polder komen om groente, fruit "
        "en kaas te verkopen. De kinderen rennen tussen de kramen terwijl de ouderen over het weer en de volgende "
        "oogst praten. Tegen de middag wordt het plein langzaam leeg en ruikt het in de huizen naar soep die "
        "iemand met veel geduld heeft gekookt."
    )
    unseen_lang_df = frame(
        spark,
        [(-1, italian, "fr"), (-2, dutch, None)],
        "doc_id long, text string, lang string",
    )
    docs_df = (
        corpus_table(spark, larger_dir, "documents")
        .select(unseen_lang_df.columns)
        .union(unseen_lang_df)
    )
    clean_ids = {
        row.doc_id
        for row in corpus_table(spark, larger_dir, "labels")
        .filter("quality = 1")
        .collect()
    }
    above_chance_ids = {
        row.doc_id
        for row in filter_by_language(docs_df, LanguageModel.fit(docs_df)).collect()
    }
    retained_ids = {
        row.doc_id for row in identify_languages(spark, docs_df, larger_dir).collect()
    }
    assert {-1, -2} <= above_chance_ids - retained_ids
    assert clean_ids and clean_ids & above_chance_ids <= retained_ids


def test_unlabeled_corpus_drops_only_texts_without_letters(spark):
    docs_df = documents(spark, ["words", "12", None]).withColumn(
        "lang", lit(None).cast("string")
    )
    model = LanguageModel.fit(docs_df)
    assert {tuple(row.guess) for row in model.identify(docs_df).collect()} == {
        ("und", 0)
    }
    assert [row.doc_id for row in filter_by_language(docs_df, model).collect()] == [0]
