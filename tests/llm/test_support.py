"""Test the shared helpers against plain Python reference implementations."""

import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, sqrt
from tokenizers import Tokenizer, pre_tokenizers

from shelfwatch.llm.support.order import (
    QuantileSearch,
    find_weighted_quantiles,
    with_running_totals,
)
from shelfwatch.llm.support.tasks import map_groups, iter_slices, make_text_udf
from shelfwatch.llm.support.tokens import (
    TextTokenizer,
    WordTokenCache,
    get_tokenizer_path,
)
from shelfwatch.llm.support.words import Words
from tests.llm.corpora import words_of

TEXTS = st.lists(st.text("ab é\n\t\x0b\xa0\x1c", max_size=30), max_size=6)


@given(TEXTS, st.integers(1, 40))
def test_slices_cover_each_text_once_with_bounded_size(texts, max_bytes):
    chunks = [
        chunk.to_pylist()
        for chunk in iter_slices(pa.array(texts, pa.string()), max_bytes)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1]).encode()) < max_bytes for chunk in chunks)


@given(TEXTS, st.integers(1, 8))
def test_window_ids_are_equal_iff_words_are_equal(texts, width):
    column = pa.array(["skipped", *texts])[1:]
    word_lists = list(map(words_of, texts))
    expected = [
        tuple(words[i : i + width])
        for words in word_lists
        for i in range(len(words) - width + 1)
    ]
    window_ids = Words.split(column).windows(width)[1].tolist()
    assert (
        len(set(zip(window_ids, expected, strict=True)))
        == len(set(window_ids))
        == len(set(expected))
    )
    assert np.diff(Words.split(column).borders()).tolist() == list(map(len, word_lists))


def test_cache_encodes_each_word_once_and_evicts_least_frequent_when_full():
    calls = []

    def encode_as_lengths(words: Iterable[str]) -> list[list[int]]:
        calls.append(list(words))
        return [[len(word)] for word in calls[-1]]

    cache = WordTokenCache(encode_as_lengths, max_bytes=70)
    for text in ("bb a bb", "a ccc", "dddd eeeee", "a bb"):
        assert cache.encode(Words.split(pa.array([text]))).to_pylist() == [
            list(map(len, text.split()))
        ]
    assert calls == [["a", "bb"], ["ccc"], ["dddd", "eeeee"], ["bb"]]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_tokenization_matches_full_text_tokenization(name):
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer = TextTokenizer(reference.to_str().encode())
    fragments = st.sampled_from(
        [*"aZσΣé1.,!' \n\t\r\xa0 ́\x1c\x85😀", "'s", "  ", "the", "<|endoftext|>"]
    )

    @given(
        st.lists(st.lists(fragments, max_size=40).map("".join) | st.text(), max_size=8)
    )
    def assert_matches_reference(texts):
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_matches_reference()


def test_rejects_position_dependent_tokenizer():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    with pytest.raises(ValueError, match="independently"):
        TextTokenizer(tokenizer.to_str().encode())


def test_text_udf_sanitizes_nulls_and_invalid_utf8(spark):
    # The first value is deliberately invalid UTF-8.
    df = spark.sql("VALUES (CAST(X'61FF62' AS STRING)), (NULL) AS texts(text)")
    sanitized_df = df.select(
        make_text_udf(spark, lambda texts: texts, pa.string())("text")
    )
    assert [text for (text,) in sanitized_df.collect()] == ["a�b", ""]


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    df = session.range(100).select(floor(sqrt("id")).alias("key"))
    schema = pa.schema({"key": pa.int64(), "n_rows": pa.int64()})
    sizes_df = map_groups(
        df,
        ["key"],
        lambda group: pa.record_batch([group["key"][:1], [len(group)]], schema),
        schema,
    )
    assert sorted(map(tuple, sizes_df.collect())) == [
        (key, 2 * key + 1) for key in range(10)
    ]


def test_weighted_quantiles_minimize_error_with_clustered_keys(spark):
    rng = random.Random(0)
    keys = [
        [rng.choice([0.0, 1e-9, 2e-9, 5.0, rng.random()]), float(rng.randrange(20))]
        for _ in range(400)
    ]
    rows = [(i % 4, key, rng.randint(1, 50)) for i, key in enumerate(keys)]
    targets = {0: 0, 1: 1234.5, 2: 2500, 3: 10**6, 4: 5}
    df = spark.createDataFrame(rows, "group int, key array<double>, weight int")
    bounds = find_weighted_quantiles(
        df,
        {
            group: QuantileSearch(target, [0.0, 0.0], [5.0, 20.0])
            for group, target in targets.items()
        },
    )
    assert bounds.keys() == {0, 1, 2, 3}
    for group, bound in bounds.items():
        candidates = [bound, [9.0], *keys]
        errors = [
            abs(
                sum(w for g, key, w in rows if g == group and key < cutoff)
                - targets[group]
            )
            for cutoff in candidates
        ]
        assert errors[0] == min(errors)


def test_running_totals_continue_across_buckets(spark):
    df = spark.range(30).withColumn("key", col("id") % 2)
    totals_df = with_running_totals(
        df, ["key"], floor(col("id") / 7), ["id"], total=col("id")
    )
    assert dict(totals_df.select("id", "total").collect()) == {
        n: sum(range(n % 2, n + 1, 2)) for n in range(30)
    }
