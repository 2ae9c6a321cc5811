"""End-to-end pipeline tests on a synthetic corpus with a targeted case for each stage."""

import random
from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shelfwatch.llm.queries import PIECE_MODEL
from shelfwatch.llm.support.tokens import get_tokenizer_path
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [
        (100 + n, generate_text(rng, 200, lang), lang, "abc"[n % 4 % 3])
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    bad_rows = [
        (200, "これ は 知らない 言葉 です。 " * 3, None, "a"),
        (201, generate_text(rng, 100).replace(" ", "### "), "north", "a"),
        (202, clean_rows[0][1], "north", "b"),
        (203, replace_random_words(rng, clean_rows[1][1], 2), "south", "c"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, clean_rows + bad_rows + make_edge_case_rows())
    )
    schema = docs.schema.simpleString()
    snapshots = [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema.simpleString() == schema
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        snapshots.append(docs.collect())

    raw, lang_filtered, quality_filtered, deduplicated, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in snapshots
    )
    assert raw - lang_filtered == Counter([200, 1, 2, 3, 4, None, 8, -9])
    assert lang_filtered - quality_filtered == Counter([201])
    assert quality_filtered - deduplicated == Counter([202, 203, 5, 6])
    assert set(snapshots[4]) <= set(snapshots[3]) <= set(snapshots[0]) and set(
        mixed.values()
    ) == {1, 2}
    n_words = [
        sum(len(words_of(row.text)) for row in rows if row.source != "é")
        for rows in snapshots[3:5]
    ]
    assert n_words[1] == 2 * n_words[0]
    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL)
    )
    assert encoded == mixed
    texts = {row.doc_id: row.text for row in snapshots[4]}
    assert all(
        row.token_ids == reference_tokenizer.encode(texts[row.doc_id])
        for row in snapshots[5]
    )


def test_handles_edge_case_rows(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {(row.doc_id, row.lang) for row in result} == {
        (5, "north"),
        (6, "south"),
        (None, "east"),
        (7, "north"),
    }
    assert all(
        row.n_tokens == len(row.token_ids) > 0 and row.size == "mine" for row in result
    )


def test_handles_empty_corpus(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and "token_ids" in result.columns
