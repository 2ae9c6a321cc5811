"""Queries that run the corpus operators with standard settings, given a SparkSession and a Parquet table directory.

The inputs are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html), ``embeddings``
(vec_id, embedding) and ``benchmark`` (item_id, text). Vocabulary files are loaded from ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    log1p,
    octet_length,
    replace,
    try_divide,
)

from shelfwatch.llm import (
    html_text,
    jaccard_join,
    language,
    language_model,
    mixing,
    pieces,
    quality,
    search,
    sharding,
)
from shelfwatch.llm.lexical_index import LexicalIndex
from shelfwatch.llm.manifest import Manifest
from shelfwatch.llm.support.tokens import get_tokenizer_path
from shelfwatch.llm.token_counts import LengthHistogram
from shelfwatch.llm.token_store import TokenStore
from shelfwatch.sources.workspace import new_folder_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.weights, other.weights)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

BENCHMARK_MATCHES_SQL = r"""
WITH terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM (
        SELECT FALSE AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT TRUE, item_id, text FROM benchmark
    )
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
           sum(count(*)) OVER (PARTITION BY id) AS length
    FROM terms
    WHERE NOT is_item
    GROUP BY id, term
), totals AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings
), scored AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * length * n_docs // n_terms)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item) JOIN postings USING (term), totals
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 10
"""


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate language identification."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix with cyclic source weights 5, 2, 1, targeting 1.5x the corpus size and at most 2 epochs per source."""
    return mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, [5, 2, 1]), total_share=1.5, max_epochs=2
    )


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = pieces.encode_pieces(
        _table(spark, sf_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = _table(spark, sf_dir, "documents")
    predictions = language.identify_languages(
        docs, language.fit_language_identifier(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_files(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to a token store and read back each document's position, length and checksum."""
    store = TokenStore(spark, output or new_folder_path(spark))
    store.write(
        _table(spark, sf_dir, "documents"),
        get_tokenizer_path(WORD_TOKENIZER),
        END_OF_DOCUMENT,
    )
    return store.read(with_ids=False)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word allocation under the standard mix."""
    docs = _table(spark, sf_dir, "documents")
    return plan_standard_mix(docs).allocate(docs)


def token_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a histogram of document token lengths, with the quantile and truncated total at each length."""
    return LengthHistogram.of(
        _table(spark, sf_dir, "documents"), get_tokenizer_path(WORD_TOKENIZER)
    ).report()


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, line labels and pass/fail flags."""
    docs = _table(spark, sf_dir, "documents")
    return quality.evaluate_quality(docs, quality.fit_line_model(docs)).select(
        "doc_id", *quality.QUALITY_RESULT_TYPE.names
    )


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join.jaccard_join(_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each HTML page."""
    pages = html_text.extract_main_text(_table(spark, sf_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 byte-balanced shards by length, line count and bytes per character.

    All three depend only on the text, so duplicates are co-located. Byte balancing makes no guarantees about
    assignments if a 17th shard is added.
    """
    docs = _table(spark, sf_dir, "documents")
    n_bytes = octet_length("text")
    line_breaks = n_bytes - octet_length(replace("text", lit("\n")))
    dimensions = [
        log1p(n_bytes),
        log1p(line_breaks),
        try_divide(n_bytes, length("text")),
    ]
    manifest = sharding.fit_shards(docs, dimensions, n_shards=16).manifest()
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th vector id, quantizing in steps of 1/256."""
    vectors = search.quantize(_table(spark, sf_dir, "embeddings"), scale=256)
    return search.top_k(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood under attention and unigram models, both trained on an 80% split."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return language_model.score_corpus(
        _table(spark, sf_dir, "documents"), held_out, get_tokenizer_path(WORD_TOKENIZER)
    )


def benchmark_matches(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Index the documents and return the top 10 matches for each benchmark item."""
    index = LexicalIndex(spark, output or new_folder_path(spark))
    items = _table(spark, sf_dir, "benchmark")
    index.write(_table(spark, sf_dir, "documents"), k1=0.8, b=0.9).write_pairs(items)
    return index.search(items, k=10, id_column="item_id")


def document_proofs(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus manifest and return each document's Merkle inclusion proof."""
    return (
        Manifest(spark, output or new_folder_path(spark))
        .write(_table(spark, sf_dir, "documents"))
        .proofs()
    )


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
