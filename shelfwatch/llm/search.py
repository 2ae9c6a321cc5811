"""Exact top-k inner product search over integer vectors.

Each vector has a ``vec_id`` and an array of integer-valued ``weights`` of any magnitude. Sparse vectors also have
distinct ``terms``; dense vectors use array positions as terms. The corpus is hash-partitioned into shards and the
queries into blocks, both of bounded size, so neither side is broadcast. Each task indexes one shard and runs one query
block with MaxScore, and the per-shard results are merged for each query. The corpus is shuffled once per block, so
blocks are as large as shards unless that would leave partitions idle.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    explode,
    forall,
    format_string,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    rint,
    row_number,
    sequence,
    size,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwatch.llm.max_score import ShardIndex
from shelfwatch.llm.support.tasks import ship_library
from shelfwatch.llm.support.words import lengths_to_offsets
from shelfwatch.sources.workspace import materialize

# If both squared norms are below this limit, every partial sum of the inner product fits in int64. Other pairs fall
# back to Python's arbitrary-precision integers, which are slower but still exact.
_MAX_SAFE_SQUARED_NORM = 9.2e18
_INT64_INFO = np.iinfo(np.int64)
_OVERFLOW_MESSAGE = (
    "The score of query %d and vector %d is among the best, but does not fit 64 bits"
)

# Limits how far a block is split for parallelism. Smaller splits would not amortize the cost of indexing a shard.
_MAX_SPLITS_PER_BLOCK = 32

_TILE_KEYS = ["block", "shard"]
_HITS_SCHEMA = pa.schema(
    dict.fromkeys(["query_row", "query_id", "vec_id", "score"], pa.int64())
)


def quantize(
    df: DataFrame, scale: float, embedding_col: str = "embedding"
) -> DataFrame:
    """Quantize embeddings to dense ``weights`` of ``floor(scale * x)``, stored as doubles to avoid integer overflow.

    Vectors are dropped only if they are null or have a null or non-finite component. Shorter vectors are treated as
    zero-padded. ``vec_id`` is the only input column passed through.
    """

    def quantize_component(component: Column) -> Column:
        rounded = rint(component * scale)
        return rounded - (rounded > component * scale).cast("double")

    values = F.col(embedding_col).cast("array<double>")
    finite_df = df.where(forall(values, lambda component: F.abs(component) < math.inf))
    return finite_df.select(
        "vec_id", transform(values, quantize_component).alias("weights")
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    shard_postings: int = 1 << 20,
    block_postings: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` top-scoring corpus rows per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by ascending ``vec_id``, and zero or negative scores are included. Rows with a null id, terms or
    weights are dropped. Duplicate rows count as separate candidates or queries, but ``exclude_own_id`` excludes all
    rows with the query's id. The result is empty if either input is empty. ``shard_postings`` and ``block_postings``
    affect only partitioning.

    Scores are exact. The job fails if a score in the result overflows int64 or if a weight is infinite.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (queries, n_query_postings), (corpus, n_corpus_postings) = _numbered(
        queries
    ), _numbered(corpus)
    partitions = int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = math.ceil(n_corpus_postings / shard_postings)
    n_blocks = count_blocks(n_query_postings / block_postings, n_shards, partitions)
    blocks = queries.withColumns(
        {
            "block": _hash_partition_id(n_blocks),
            "shard": _explode_partition_ids(n_shards),
        }
    )
    shards = corpus.withColumns(
        {
            "block": _explode_partition_ids(n_blocks),
            "shard": _hash_partition_id(n_shards),
        }
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return _HITS_SCHEMA.empty_table()
        (safe_queries, large_queries), (safe_rows, large_rows) = _split_by_norm(
            block
        ), _split_by_norm(shard)
        batches = (
            (safe_queries, safe_rows, np.int64),
            (safe_queries, large_rows, object),
            (large_queries, shard, object),
        )
        return pa.concat_tables(
            _search_rows(*batch, k, exclude_own_id) for batch in batches
        )

    ship_library(corpus.sparkSession)
    # An explicit partition count stops AQE from coalescing partitions that are small but compute-heavy.
    left, right = (
        df.repartition(partitions, *_TILE_KEYS).groupBy(*_TILE_KEYS)
        for df in (blocks, shards)
    )
    hits = left.cogroup(right).applyInArrow(search, from_arrow_schema(_HITS_SCHEMA))
    rank = row_number().over(
        Window.partitionBy("query_row").orderBy(desc("score"), "vec_id")
    )
    top_hits = hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
    overflow_message = format_string(_OVERFLOW_MESSAGE, "query_id", "vec_id")
    return top_hits.withColumn(
        "score", coalesce("score", raise_error(overflow_message))
    )


def count_blocks(full_blocks: float, n_shards: int, partitions: int) -> int:
    """Return the number of query blocks to use, given the total query size measured in full blocks."""
    return max(
        math.ceil(full_blocks),
        math.ceil(min(partitions / n_shards, full_blocks * _MAX_SPLITS_PER_BLOCK)),
    )


def _numbered(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Return the non-null vectors with a unique ``row`` id, and their total size in postings (at least 1)."""
    # Aliasing creates new attributes. If both sides of a cogroup share an attribute, Spark prunes it from one side.
    columns = {
        "vec_id": F.col("vec_id").cast("long"),
        "terms": F.col("terms"),
        "weights": F.col("weights"),
    }
    valid_df = vectors.select(
        *[col.alias(name) for name, col in columns.items() if name in vectors.columns]
    ).dropna()
    numbered_df = materialize(valid_df.withColumn("row", monotonically_increasing_id()))
    return numbered_df, numbered_df.agg(F.sum(size("weights") + 1)).first()[0] or 1


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(F.hash("row"), n_partitions)


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _split_by_norm(vectors: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split vectors into those whose norm is safe for int64 arithmetic and those whose norm is too large."""
    weights = vectors["weights"].combine_chunks()
    squares = weights.flatten().to_numpy().astype(float).clip(-(2.0**32), 2.0**32) ** 2
    is_safe = (
        np.bincount(weights.value_parent_indices(), squares, len(vectors))
        < _MAX_SAFE_SQUARED_NORM
    )
    return vectors.filter(is_safe), vectors.filter(~is_safe)


def _search_rows(
    queries: pa.Table, candidates: pa.Table, dtype: type, k: int, exclude_own_id: bool
) -> pa.Table:
    """Return the top ``k`` candidates for each query.

    Scores below the int64 range become null and rank last. Scores above it would rank first, so they raise an error.
    """
    if not len(queries) or not len(candidates):
        return _HITS_SCHEMA.empty_table()
    index = ShardIndex(*_to_csr_arrays(candidates, dtype))
    query_ids, offsets, terms, weights = _to_csr_arrays(queries, dtype)
    results = [
        index.search(
            terms[start:end].tolist(),
            weights[start:end].tolist(),
            k,
            query_id if exclude_own_id else None,
        )
        for query_id, start, end in zip(
            query_ids, offsets[:-1], offsets[1:], strict=True
        )
    ]
    query_idx = np.repeat(np.arange(len(results)), [len(ids) for ids, _ in results])
    ids, scores = map(np.concatenate, zip(*results, strict=True))
    if len(scores) and scores.max() > _INT64_INFO.max:
        raise OverflowError(
            _OVERFLOW_MESSAGE
            % (query_ids[query_idx[scores.argmax()]], ids[scores.argmax()])
        )
    int64_scores = pa.array(
        np.maximum(scores, _INT64_INFO.min).astype(np.int64),
        mask=scores < _INT64_INFO.min,
    )
    return pa.table(
        [queries["row"].to_numpy()[query_idx], query_ids[query_idx], ids, int64_scores],
        _HITS_SCHEMA,
    )


def _to_csr_arrays(
    vectors: pa.Table, dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Convert vectors to CSR format, returning their ids, row offsets, and flattened terms and weights."""
    weight_lists = vectors["weights"].combine_chunks()
    lengths = weight_lists.value_lengths().to_numpy()
    weights = weight_lists.flatten().to_numpy()
    offsets = lengths_to_offsets(lengths)
    if "terms" in vectors.column_names:
        terms = vectors["terms"].combine_chunks().flatten().to_numpy()
    else:
        terms = np.arange(len(weights)) - np.repeat(offsets[:-1], lengths)
    int_weights = (
        np.array(list(map(int, weights)), object)
        if dtype is object
        else weights.astype(dtype)
    )
    return vectors["vec_id"].to_numpy(), offsets, terms, int_weights
