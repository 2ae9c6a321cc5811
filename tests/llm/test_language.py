"""Tests for language identification against exact kernel ridge regression and on held-out documents."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from shelfwatch.llm import language, queries
from shelfwatch.llm.language import (
    UNDETERMINED,
    SpectrumKernel,
    fit_language_identifier,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    to_sorted_tuples,
    generate_text,
)


def extract_ngrams(text: str) -> set[str]:
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return {
        normalized[start : start + n]
        for n in (1, 2, 3, 4)
        for start in range(len(normalized) - n + 1)
    }


def generate_labelled_rows(seed: int, rows_per_language: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = list(SYLLABLES) * rows_per_language
    return [
        (doc_id, generate_text(rng, rng.randint(3, 60), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    return fit_language_identifier(
        create_documents_df(spark, generate_labelled_rows(0, 100)),
        examples_per_language=40,
        landmarks=24,
    )


def test_presence_marks_each_ngram_once_regardless_of_chunk_size(monkeypatch):
    text = "Ça va, ça VA...   12 bien; да да"
    kernel = SpectrumKernel(bits=22)
    unchunked = kernel.presence(text)
    assert unchunked.sum() == len(extract_ngrams(text))
    monkeypatch.setattr(language, "_CHARACTERS_PER_STEP", 3)
    assert (kernel.presence(text) == unchunked).all()


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    train_rows = generate_labelled_rows(1, 6)
    test_texts = [text for _, text, _ in generate_labelled_rows(2, 3)]
    model = fit_language_identifier(
        create_documents_df(spark, train_rows), landmarks=18, ridge=0.3
    )

    def extract_features(texts: list[str]) -> np.ndarray:
        presence = np.array(list(map(SpectrumKernel().presence, texts)), float)
        return presence / np.sqrt(presence.sum(axis=1, keepdims=True))

    x_train = extract_features([text for _, text, _ in train_rows])
    y_train = np.array(
        [[lang == name for name in model.languages] for *_, lang in train_rows], float
    )
    expected = (
        extract_features(test_texts)
        @ x_train.T
        @ np.linalg.solve(x_train @ x_train.T + 0.3 * np.eye(18), y_train)
    )
    predicted = model.predict(pa.array(test_texts))
    assert predicted.field("lang_pred").to_pylist() == [
        model.languages[i] for i in expected.argmax(axis=1)
    ]
    np.testing.assert_allclose(
        predicted.field("score"), expected.max(axis=1).clip(0, 1), atol=2e-4
    )


def test_classifies_unseen_texts_and_scores_unknown_script_low(model):
    _, texts, languages = zip(*generate_labelled_rows(3, 30), strict=True)
    assert model.predict(pa.array(texts)).field("lang_pred").to_pylist() == list(
        languages
    )
    assert model.predict(pa.array(["これは知らない言葉です"]))[0]["score"].as_py() < 0.1


def test_long_text_is_not_truncated(model):
    text = "12345 " * 100_000 + generate_text(random.Random(0), 30, "east")
    assert model.predict(pa.array([text]))[0]["lang_pred"].as_py() == "east"


def test_score_does_not_degrade_with_text_length(model):
    rng = random.Random(0)
    short_score, long_score = (
        model.predict(pa.array([generate_text(rng, 3000), generate_text(rng, 200_000)]))
        .field("score")
        .to_pylist()
    )
    assert long_score == pytest.approx(short_score, abs=0.03) and long_score > 0.6


def test_filter_keeps_clean_texts_and_drops_unknown_script_with_many_languages(spark):
    # Each synthetic language samples 12 syllables from the same small pool.
    rng = random.Random(0)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    languages = {f"l{i}": rng.sample(syllables, 12) for i in range(150)}

    def sample_text(lang: str) -> str:
        return " ".join(
            "".join(rng.choices(languages[lang], k=rng.randint(1, 4)))
            for _ in range(rng.randint(20, 200))
        )

    rows = [
        (doc_id, sample_text(lang), lang)
        for doc_id, lang in enumerate(list(languages) * 12)
    ]
    unknown_rows = [
        (-1, "これは知らない言葉です。" * 9),
        (-2, generate_text(rng, 3000, "east")),
    ]
    docs_df = create_documents_df(spark, rows + unknown_rows).repartition(4)
    model = fit_language_identifier(docs_df.where("doc_id < 1200"))
    test_df = docs_df.where("doc_id >= 1200 OR doc_id < 0")
    filtered_rows = identify_languages(
        filter_by_language(test_df, model), model
    ).collect()
    assert (
        sum(row.lang_pred == row.lang for row in filtered_rows) >= 0.99 * 600
        and min(row.doc_id for row in filtered_rows) > 0
    )


def test_handles_edge_case_rows(odd_docs):
    rows = identify_languages(odd_docs, fit_language_identifier(odd_docs)).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert (
                row.lang_pred in ([row.lang] if row.lang else SYLLABLES)
                and 0 <= row.score <= 1
            )
        else:
            assert (row.lang_pred, row.score) == (UNDETERMINED, 0)


def test_filter_returns_rows_in_requested_languages_unchanged(odd_docs, model):
    filtered_df = filter_by_language(odd_docs, model, wanted=["south", "east"])
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        odd_docs.where("lang IN ('south', 'east') AND length(text) > 10")
    )


def test_predicts_undetermined_without_training_examples(odd_docs, no_docs):
    model = fit_language_identifier(no_docs)
    assert to_sorted_tuples(
        identify_languages(odd_docs, model).select("lang_pred", "score").distinct()
    ) == [(UNDETERMINED, 0)]
    assert identify_languages(no_docs, model).collect() == []


def test_filter_on_unlabelled_corpus_drops_only_texts_without_letters(odd_docs):
    unlabelled_df = odd_docs.withColumn("lang", lit(None).cast("string"))
    model = fit_language_identifier(unlabelled_df)
    rows_with_letters = [
        row for row in unlabelled_df.collect() if any(map(str.isalpha, row.text or ""))
    ]
    assert to_sorted_tuples(
        filter_by_language(unlabelled_df, model)
    ) == to_sorted_tuples(rows_with_letters)
    assert filter_by_language(unlabelled_df, model, wanted=["north"]).isEmpty()


def test_held_out_labels_do_not_leak_into_training(spark, medium_folder, tmp_path):
    docs_df = spark.read.parquet(f"{medium_folder}/documents.parquet")
    mislabelled_df = docs_df.withColumn(
        "lang", when(queries.is_held_out(), "xx").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    held_out_pdf = (
        queries.document_languages(spark, str(tmp_path))
        .where("held_out")
        .join(docs_df, "doc_id")
        .toPandas()
    )
    assert len(held_out_pdf) > 200
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() >= 0.98
