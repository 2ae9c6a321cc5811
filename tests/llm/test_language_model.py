"""Tests for the attention and unigram models against reference implementations and on held-out texts."""

import math
import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from shelfwatch.llm import language_model
from shelfwatch.llm.attention import PADDING, Network
from shelfwatch.llm.language_model import LanguageModel, TrainingConfig
from shelfwatch.llm.queries import WORD_TOKENIZER
from shelfwatch.llm.support.tokens import TextTokenizer, get_tokenizer_path
from shelfwatch.llm.support.words import Words
from shelfwatch.llm.word_counts import WordCounts
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    words_of,
)

N_TOKENS, WINDOW = 12, 6


@pytest.fixture(scope="module")
def network() -> Network:
    """A network with random float64 weights and both single-token and multi-token classes."""
    untrained = Network.untrained(
        1000 / np.arange(1, N_TOKENS + 1) ** 2, width=5, window=WINDOW, n_classes=4
    )
    return replace(
        untrained, vector=np.random.default_rng(0).normal(0, 0.5, len(untrained.vector))
    )


def compute_next_token_probs(network: Network, context: list[int]) -> np.ndarray:
    def softmax(logits: np.ndarray) -> np.ndarray:
        return np.exp2(logits) / np.exp2(logits).sum()

    embeddings, w_query, w_value, position_bias, w_output = network.matrices
    last_emb = embeddings[context[-1]]
    context_embs = embeddings[context[::-1]]
    hidden = np.tanh(
        last_emb
        + softmax(
            context_embs @ (last_emb @ w_query) + position_bias[: len(context_embs), 0]
        )
        @ context_embs
        @ w_value
    )
    class_logits, logits = np.split(
        w_output @ [*hidden[:-1], 1], [len(network.class_borders) - 1]
    )
    logits_by_class = np.split(logits, network.class_borders[1:-1])
    return np.concatenate(
        [
            class_prob * softmax(token_logits)
            for class_prob, token_logits in zip(
                softmax(class_logits), logits_by_class, strict=True
            )
        ]
    )


def compute_unigram_scores(texts: list, train_texts: list) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*(word.encode().lower() for word in words_of(text)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            len(tokens),
            sum(word in counts for word in tokens),
            sum(math.log10((counts[word] + 0.5) / total) for word in tokens),
        )
        for tokens in map(tokenize, texts)
    ]


def test_predictions_sum_to_one_and_are_causal(network):
    inputs = np.tile([3, 0, 11, 5, 5, 1], (N_TOKENS, 1))
    targets = np.repeat(np.arange(N_TOKENS)[:, None], WINDOW, axis=1)
    log_probs = network.log_probabilities(inputs, targets)
    assert np.exp2(log_probs).sum(axis=0) == pytest.approx(1)
    inputs[:, 3] = 7
    assert np.isclose(network.log_probabilities(inputs, targets), log_probs).all(
        axis=0
    ).tolist() == [1, 1, 1, 0, 0, 0]


def test_gradient_matches_finite_differences(network):
    inputs, targets = np.random.default_rng(1).integers(
        PADDING, N_TOKENS, (2, 9, WINDOW)
    )

    def loss(weights: np.ndarray) -> float:
        return (
            -replace(network, vector=weights).log_probabilities(inputs, targets).sum()
        )

    steps = 1e-6 * np.eye(len(network.vector))
    expected = [
        (loss(network.vector + step) - loss(network.vector - step)) / 2e-6
        for step in steps
    ]
    assert network.gradient(inputs, targets).vector == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("offset", [-300, 300])
def test_extreme_logits_are_numerically_stable_in_float32(network, offset):
    inputs, targets = np.random.default_rng(2).integers(
        PADDING, N_TOKENS, (2, 9, WINDOW)
    )
    expected = (
        network.log_probabilities(inputs, targets),
        network.gradient(inputs, targets).vector,
    )
    for matrix_index in (-2, -1):
        shifted = replace(network, vector=network.vector.astype(np.float32))
        shifted.matrices[matrix_index][:, -1] += offset
        assert shifted.log_probabilities(inputs, targets) == pytest.approx(
            expected[0], abs=1e-3
        )
        assert shifted.gradient(inputs, targets).vector == pytest.approx(
            expected[1], abs=1e-3
        )


def test_large_batch_gradient_equals_sum_of_minibatch_gradients(network):
    inputs, targets = np.random.default_rng(3).integers(
        PADDING, N_TOKENS, (2, 20_000, WINDOW)
    )
    gradients = map(network.gradient, np.split(inputs, 100), np.split(targets, 100))
    assert network.gradient(inputs, targets).vector == pytest.approx(
        sum(gradient.vector for gradient in gradients)
    )


def test_words_split_by_tokenizer_keep_correct_token_ids():
    path = get_tokenizer_path(WORD_TOKENIZER)
    words = [" abc", " İstanbul", " it's", " Éclair", " 漢字", " x1", " zebra"]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            words, add_special_tokens=False
        )
    ]
    for start in (0, 2):
        assert (
            TextTokenizer(Path(path).read_bytes())
            .encode(pa.array(words[start:]))
            .to_pylist()
            == expected[start:]
        )


@pytest.mark.parametrize("stride", [1, 4, WINDOW])
def test_sliding_windows_score_each_token_and_eos_once(network, stride):
    # IDs 10 to 12 are unseen and all map to the last model token. Model token 10 is end-of-sequence (EOS).
    model = LanguageModel(np.int32([*range(10), 11, 11, 11, 10]), network)
    rng = random.Random(0)
    sequences = [
        rng.choices(range(13), k=length)
        for length in (0, 1, 3, 4, 5, 6, 0, 7, 8, 9000, 12)
    ]
    expected = []
    for ids in sequences:
        tokens = [PADDING] * WINDOW + model.numbers[[*ids, -1]].tolist()
        total = 0.0
        for position, token in enumerate(tokens[WINDOW:]):
            context = tokens[
                position // stride * stride + stride - 1 : WINDOW + position
            ]
            total += math.log10(
                compute_next_token_probs(network, context)[token]
                / (3 if token == 11 else 1)
            )
        expected.append(total)
    packed = pa.array([np.array(ids, "<u2").tobytes() for ids in sequences])
    assert model.log10_probabilities(packed, stride) == pytest.approx(expected)


def test_distributed_training_learns_dependency_that_requires_attention(spark):
    """Each synthetic line ends with its first word from two tokens earlier; corrupted lines end with a random one."""
    rng = random.Random(0)
    colours = "red green blue black white".split()
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)

    def generate_lines(is_corrupted: bool) -> str:
        first_words = rng.choices(colours, k=100)
        return " ".join(
            f"{word} and {rng.choice(colours) if is_corrupted else word} ."
            for word in first_words
        )

    rows = [(n, generate_lines(False)) for n in range(1010)] + [
        (n, generate_lines(True)) for n in range(1010, 1020)
    ]
    encoded_df = language_model.with_subword_ids(
        create_documents_df(spark, rows).repartition(3), tokenizer_path
    ).checkpoint()
    model = language_model.fit_language_model(
        encoded_df.where("doc_id < 1000"), language_model.get_vocab_size(tokenizer_path)
    )
    scored_rows = (
        language_model.with_scores(encoded_df.where("doc_id >= 1000"), model)
        .orderBy("doc_id")
        .collect()
    )
    # In units of the entropy of one random colour, per-line loss is 1 at best, and over 2 given only the last token.
    losses = np.array([row.score for row in scored_rows]) / (
        100 * math.log10(1 / len(colours))
    )
    assert 1 < losses[:10].min() and losses[:10].max() < 1.6 and losses[10:].min() > 2


def test_held_out_texts_do_not_affect_training_and_prose_outscores_scrambled_text(
    spark,
):
    rng = random.Random(1)
    train_rows = [(n, generate_text(rng, 100)) for n in range(100)]
    prose = generate_text(rng, 100)
    # Build a synthetic scrambled text by shuffling the characters.
    test_rows = [(-1, prose), (-2, "".join(rng.sample(prose, len(prose))))]

    def compute_scores(rows: list[tuple]) -> list[tuple]:
        docs_df = create_documents_df(spark, rows).coalesce(1)
        scored_df = language_model.score_corpus(
            docs_df, col("doc_id") < 0, get_tokenizer_path(WORD_TOKENIZER)
        )
        return [
            (row.score, row.base_score)
            for row in sorted(scored_df.collect(), reverse=True)[100:102]
        ]

    baseline = compute_scores(train_rows + test_rows)
    assert np.allclose(
        compute_scores(train_rows + test_rows + [(-3, test_rows[1][1] * 50)]),
        baseline,
        rtol=1e-5,
    )
    assert baseline[1][0] < 2 * baseline[0][0] < 0


@pytest.mark.parametrize("n_common", [0, 30])
def test_word_scores_are_independent_of_broadcast_vocabulary(spark, n_common):
    rng = random.Random(2)
    texts = (
        [generate_text(rng, 80, "south").title() for _ in range(40)]
        + ["É é A a " + "x" * 99] * 9
        + [None]
    )
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    counts = WordCounts.of(docs_df.where("doc_id % 2 = 0"), n_common)
    assert bool(n_common) <= len(counts.common) <= n_common
    actual = [row[1:] for row in sorted(counts.score(docs_df, "doc_id").collect())]
    assert np.allclose(actual, compute_unigram_scores(texts, texts[::2]), rtol=1e-12)


def test_common_long_word_is_not_shuffled_and_rare_long_words_do_not_collide(spark):
    texts = [f"{'é' * 5000} {'x' * 100}{i // 3}" for i in range(60)]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    counts = WordCounts.of(docs_df.where("doc_id < 40"), n_common=1)
    shuffled_words = (
        counts.tallier()(Words.split(pa.array(texts))).field("other_words").to_pylist()
    )
    assert [[len(word) for word in words] for words in shuffled_words] == [[65]] * len(
        texts
    )
    actual = [row[1:] for row in sorted(counts.score(docs_df, "doc_id").collect())]
    assert np.allclose(actual, compute_unigram_scores(texts, texts[:40]), rtol=1e-12)


def test_scores_each_edge_case_row_exactly_once(odd_docs):
    rows = make_edge_case_rows()
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    scored_df = language_model.score_corpus(
        odd_docs,
        col("doc_id") % 2 == 0,
        tokenizer_path,
        TrainingConfig(round_ends=(0.5, 1)),
    )
    is_held_out = [doc_id is not None and doc_id % 2 == 0 for doc_id, *_ in rows]
    train_texts = [
        row[1] for row, held_out in zip(rows, is_held_out, strict=True) if not held_out
    ]
    rows_with_baselines = zip(
        rows,
        is_held_out,
        compute_unigram_scores([row[1] for row in rows], train_texts),
        strict=True,
    )
    expected = sorted(
        (row[0] or 0, held_out, *baseline)
        for row, held_out, baseline in rows_with_baselines
    )
    actual = scored_df.fillna(0, "doc_id").collect()
    assert np.allclose(
        sorted((*row[:4], row.base_score) for row in actual), expected, rtol=1e-10
    )
    assert {row.train_tokens for row in actual} == {
        sum(len(words_of(text)) + 1 for text in train_texts)
    }
    assert all(-math.inf < row.score < 0 for row in actual)
    for duplicate_rows in (
        [row for row in actual if row.n_tokens == length] for length in (1, 61)
    ):
        assert np.allclose(
            [row.score for row in duplicate_rows], duplicate_rows[2].score, rtol=1e-5
        )


def test_handles_empty_training_set_and_empty_input(spark, no_docs):
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    single_round_config = TrainingConfig(round_ends=(1,))
    (row,) = language_model.score_corpus(
        create_documents_df(spark, [(1, "one two")]),
        lit(True),
        tokenizer_path,
        single_round_config,
    ).collect()
    assert row[2:] == pytest.approx(
        (3, 0, 0, 0, -3 * math.log10(language_model.get_vocab_size(tokenizer_path) + 1))
    )
    assert (
        language_model.score_corpus(
            no_docs, lit(False), tokenizer_path, single_round_config
        ).collect()
        == []
    )
