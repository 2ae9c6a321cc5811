"""Tests for the entropy coder and token store, using lossless round trips and the tokenizers library as a reference."""

import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from shelfwatch.llm import rans
from shelfwatch.llm.__main__ import main
from shelfwatch.llm.queries import WORD_TOKENIZER
from shelfwatch.llm.support.tokens import get_tokenizer_path
from shelfwatch.llm.token_store import TokenStore
from tests.llm.corpora import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)

SKEWED_IDS = np.random.default_rng(0).zipf(1.3, 200_000) % 3_000


def encode_with_reference_tokenizer(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@given(
    st.lists(st.integers(0, 3) | st.integers(0, 200_000), min_size=1, max_size=500),
    st.integers(1, 300),
)
def test_arbitrary_ids_round_trip(ids, block_size):
    assert rans.Segment(rans.compress(np.array(ids), block_size)).read().tolist() == ids


def test_single_repeated_id_compresses_to_minimal_size():
    data = rans.compress(np.full(30_000, 7))
    assert len(data) < 400
    assert rans.Segment(data).read().tolist() == [7] * 30_000


def test_compressed_size_is_close_to_entropy():
    probs = np.unique(SKEWED_IDS, return_counts=True)[1] / len(SKEWED_IDS)
    entropy_bytes = -len(SKEWED_IDS) * (probs @ np.log2(probs)) / 8
    table_bytes = 8 * len(probs)
    data = rans.compress(SKEWED_IDS)
    assert entropy_bytes < len(data) - table_bytes < 1.02 * entropy_bytes
    assert (rans.Segment(data).read() == SKEWED_IDS).all()


def test_corruption_is_detected_and_isolated_to_one_block():
    # Flip a bit to corrupt the last block.
    data = bytearray(rans.compress(SKEWED_IDS))
    data[-100] ^= 1
    segment = rans.Segment(bytes(data))
    assert (segment.read(30_000, 150_001) == SKEWED_IDS[30_000:150_001]).all()
    with pytest.raises(rans.CorruptSegment):
        segment.read(199_999)


@given(st.integers(0, 10**6), st.booleans())
def test_detects_any_bit_flip_or_truncation(offset, is_truncated):
    data = bytearray(rans.compress(SKEWED_IDS[:700], 300))
    data[offset % len(data)] ^= 1 << offset % 7
    with pytest.raises(rans.CorruptSegment):
        rans.Segment(bytes(data[: offset % len(data)] if is_truncated else data)).read()


def test_documents_are_contiguous_and_ordered_by_id_across_parts_and_segments(
    spark, output
):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (3 * i, generate_text(rng, rng.randint(0, 80), "south")) for i in range(200)
    ]
    docs_df = create_documents_df(session, rng.sample(rows, len(rows)))
    store = TokenStore(session, output).write(
        docs_df, get_tokenizer_path(WORD_TOKENIZER), end_id=1, segment_bytes=2000
    )

    encoded_docs = encode_with_reference_tokenizer([text for _, text in rows])
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (
            doc_id,
            offset,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            token_ids,
        )
        for (doc_id, _), token_ids, offset in zip(
            rows, encoded_docs, offsets, strict=False
        )
    ]
    assert sorted(map(tuple, store.read().collect())) == expected
    assert (
        sorted(map(tuple, store.read(id_range=(100, 150)).collect())) == expected[34:51]
    )
    assert store.read(id_range=(100, 101)).collect() == []
    assert (
        session.read.parquet(f"{output}/segments").count()
        > session.read.parquet(f"{output}/parts").count()
        > 1
    )
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(docs_df, get_tokenizer_path(WORD_TOKENIZER), end_id=1)


def test_edge_case_documents_round_trip(spark, odd_docs, output):
    store = TokenStore(spark, output).write(
        odd_docs, get_tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    rows = sorted(store.read().collect(), key=lambda row: row.start)
    doc_ids, texts, *_ = zip(*make_edge_case_rows(), strict=True)
    expected = zip(doc_ids, encode_with_reference_tokenizer(texts), strict=True)
    assert to_sorted_tuples(
        (row.doc_id, row.token_ids) for row in rows
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in rows] == [
        -9,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        6,
        7,
        8,
        None,
        None,
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )


def test_empty_input_writes_empty_store(spark, no_docs, output):
    assert (
        TokenStore(spark, output)
        .write(no_docs, get_tokenizer_path(WORD_TOKENIZER), end_id=1)
        .read()
        .collect()
        == []
    )


def test_cli_writes_store_and_listing(spark, small_folder, output):
    main(["token_files", "--input", small_folder, "--output", output])
    listing = to_sorted_tuples(spark.read.parquet(f"{output}/result"))
    assert (
        listing
        == to_sorted_tuples(TokenStore(spark, f"{output}/store").read(with_ids=False))
        != []
    )
