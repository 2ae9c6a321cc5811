"""Test the line CRF against brute force, quality metrics against plain Python, and filtering against labels."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwatch.llm import queries
from shelfwatch.llm.chain_crf import ABSENT, OPEN, ChainCrf
from shelfwatch.llm.quality import (
    PRIOR,
    QualityRules,
    fit_line_model,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.corpora import (
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    words_of,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def plain_measures(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def count_features_and_transitions(
    features: np.ndarray, labels: tuple[int, ...]
) -> np.ndarray:
    transitions = Counter(pairwise(labels))
    return np.array(
        [
            *(np.array(labels) @ features),
            *(transitions[pair] for pair in product((0, 1), repeat=2)),
        ]
    )


def verdict(text: str, model: ChainCrf) -> dict:
    return QualityRules().judge(pa.array([text]), model)[0].as_py()


@pytest.fixture(scope="module", params=["prior", "fitted"])
def model(request, spark, medium_folder) -> ChainCrf:
    docs = spark.read.parquet(f"{medium_folder}/documents.parquet")
    return PRIOR if request.param == "prior" else fit_line_model(docs)


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_and_expected_counts_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = [6, 1, 4]
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(3, 6, 3))
    best_labels, expected_counts = [], 0
    for chain, length in zip(features, lengths, strict=True):
        label_sequences = list(product((0, 1), repeat=length))
        counts = np.array(
            [
                count_features_and_transitions(chain[:length], labels)
                for labels in label_sequences
            ]
        )
        potentials = np.exp(counts @ [*crf.weights, *crf.transitions.ravel()])
        best_labels += label_sequences[potentials.argmax()]
        expected_counts += potentials @ counts / potentials.sum()
    mask = np.arange(6) < np.array(lengths)[:, None]
    assert (
        crf.decode(features[mask], np.repeat([0, 1, 5], lengths)).tolist()
        == best_labels
    )
    np.testing.assert_allclose(crf.expected_counts(features, mask), expected_counts)


def test_crf_learns_transitions_from_partial_labels():
    rng = np.random.default_rng(0)
    true_labels = np.cumsum(rng.random((300, 16)) < [0.5] + [0.06] * 15, axis=1) % 2
    features = np.stack(
        [
            np.ones(true_labels.shape),
            2 * true_labels - 1 + rng.normal(0, 1.2, true_labels.shape),
        ],
        axis=-1,
    )
    partial_labels = np.where(rng.random(true_labels.shape) < 0.4, OPEN, true_labels)
    partial_labels[::2, 12:] = ABSENT
    crf = ChainCrf(np.zeros(2), np.zeros((2, 2))).fit(
        features[:200], partial_labels[:200]
    )
    decoded = crf.decode(features[200:].reshape(-1, 2), np.repeat(np.arange(100), 16))
    assert (
        (decoded == true_labels[200:].ravel()).mean()
        > 0.9
        > 0.85
        > ((features[..., 1] > 0) == true_labels).mean()
    )


@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "a\n", "é\t", "#|", "\n", " ", "\xa0", "\r"])
        ).map("".join)
    )
)
def test_metrics_match_python_reference(texts):
    texts = [text * repeats for text in texts for repeats in (1, 5)]
    results = QualityRules().judge(pa.array(texts, pa.string()), PRIOR).to_pylist()
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in results] == list(
        map(plain_measures, texts)
    )


@pytest.mark.parametrize(
    ("n_words", "repeated", "fails"),
    [(19, 0, True), (20, 0, False), (60, 9, False), (59, 9, True)],
)
def test_base_rules_at_threshold_boundaries(n_words, repeated, fails):
    words = [f"w{i}" for i in range(n_words - repeated)]
    assert verdict(" ".join(words + words[:repeated]), PRIOR)["base_failed"] == fails


def test_labels_menus_and_notices_as_boilerplate_and_filters_by_ratio(model):
    rng = random.Random(0)
    menu = [f"Section {i}" for i in range(40)]
    article = [generate_text(rng, 25), "A heading in between", generate_text(rng, 25)]
    mostly_content = verdict(
        "\n".join([*menu[:4], "Copyright 2020, all rights reserved.", *article]), model
    )
    assert (mostly_content["is_content"], mostly_content["kept"]) == (
        [False] * 5 + [True] * 3,
        True,
    )
    mostly_boilerplate = verdict("\n".join([*menu, article[0]]), model)
    assert (mostly_boilerplate["base_failed"], mostly_boilerplate["kept"]) == (
        False,
        False,
    )


def test_distinguishes_notices_from_prose_with_same_keywords(model):
    sentences = [
        "Copyright protects original works from the moment they are written down.",
        "Courts have long argued about how far copyright should reach.",
        "Few scholars subscribe to the view that it should last for ever.",
        "Most software is licensed under terms that nobody reads.",
        "A privacy policy has to explain why a shop uses cookies.",
        "Children who read more tend to sign up for the library.",
    ]
    notices = [
        "Copyright © 2021 Example Press and its partners.",
        "We use cookies to improve your visit.",
        "Subscribe to our newsletter for weekly updates.",
        "This work is licensed under a public licence.",
    ]
    assert verdict("\n".join(sentences), model)["content_share"] == 1
    for notice in notices:
        result = verdict("\n".join([*sentences, notice]), model)
        assert (result["is_content"], result["kept"]) == ([True] * 6 + [False], True)


@pytest.mark.parametrize(
    "spoil", ["{}###".format, "{} |".format, lambda word: word.upper() + "!"]
)
def test_keeps_clean_text_and_rejects_noisy_copy(model, spoil):
    # The text is corrupted on purpose.
    text = generate_text(random.Random(0), 75)
    noisy_text = "\n".join(
        " ".join(map(spoil, line.split())) for line in text.split("\n")
    )
    assert (verdict(text, model)["kept"], verdict(noisy_text, model)["kept"]) == (
        True,
        False,
    )


def test_edge_case_rows(odd_docs):
    model = fit_line_model(odd_docs)
    expected = [
        (doc_id, *plain_measures(text)) for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert to_sorted_tuples(
        evaluate_quality(odd_docs, model).select("doc_id", *METRIC_COLUMNS)
    ) == to_sorted_tuples(expected)
    assert to_sorted_tuples(filter_by_quality(odd_docs, model)) == to_sorted_tuples(
        odd_docs.where("endswith(text, '.')")
    )


def test_empty_input(no_docs):
    assert fit_line_model(no_docs) is PRIOR
    assert evaluate_quality(no_docs, PRIOR).collect() == []


def test_filter_decisions_match_held_out_labels(spark, medium_folder):
    labels_df = spark.read.parquet(f"{medium_folder}/labels.parquet")
    results = (
        queries.document_quality(spark, medium_folder)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    pass_rate = results.groupby("quality").kept.mean()
    assert pass_rate[1] >= 0.99 and pass_rate[0] <= 0.05
