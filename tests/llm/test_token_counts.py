"""Test the length histogram against statistics computed directly from per-document token counts."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwatch.llm.queries import WORD_TOKENIZER
from shelfwatch.llm.support.tokens import get_tokenizer_path
from shelfwatch.llm.token_counts import LengthHistogram
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    return [
        (doc_id, generate_text(rng, int(rng.expovariate(1 / 80))))
        for doc_id in range(87)
    ] + make_edge_case_rows()


@pytest.fixture(scope="module")
def lengths(rows) -> np.ndarray:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    return np.sort(
        [len(tokenizer.encode(row[1] or "", add_special_tokens=False)) for row in rows]
    )


@pytest.fixture(scope="module")
def histogram(spark, rows) -> LengthHistogram:
    return LengthHistogram.of(
        with_conflicting_columns(create_documents_df(spark, rows)),
        get_tokenizer_path(WORD_TOKENIZER),
    )


def test_report_has_aggregates_for_every_length(histogram, lengths):
    def build_expected_row(n: int) -> tuple:
        tail_lengths = lengths[lengths >= n]
        truncated_total = np.minimum(lengths, n).sum()
        return (
            n,
            sum(lengths == n),
            len(tail_lengths),
            sum(tail_lengths),
            np.mean(lengths <= n),
            truncated_total,
            100,
            sum(lengths),
        )

    assert sorted(map(tuple, histogram.report().collect())) == list(
        map(build_expected_row, np.unique(lengths))
    )


def test_quantiles_are_exact_including_at_rank_boundaries(histogram, lengths):
    assert histogram.quantiles([0, 0.07, 0.5, 0.55, 0.551, 1]) == list(
        lengths[[0, 6, 49, 54, 55, 99]]
    )


def test_truncated_totals_for_limits_at_between_and_above_observed_lengths(
    histogram, lengths
):
    limits = [0, 1, 100, int(lengths[60]), 1024, int(lengths[-1]), 10**12]
    assert histogram.truncated_totals(limits) == [
        np.minimum(lengths, limit).sum() for limit in limits
    ]


def test_rejects_out_of_range_quantiles_and_negative_limits(histogram):
    with pytest.raises(ValueError, match="from 0 to 1"):
        histogram.quantiles([50])
    with pytest.raises(ValueError, match="negative"):
        histogram.truncated_totals([-1])


def test_empty_input(no_docs):
    histogram = LengthHistogram.of(no_docs, get_tokenizer_path(WORD_TOKENIZER))
    assert (
        histogram.total_docs,
        histogram.total_tokens,
        histogram.report().collect(),
    ) == (0, 0, [])
    assert (histogram.quantiles([0.5]), histogram.truncated_totals([8])) == (
        [None],
        [0],
    )
