"""BM25 ranked search over a persisted inverted index.

The index is sharded by document. Each task indexes the texts it reads, so building it requires no shuffle::

    <path>/postings/       one row per term per shard
    <path>/shards/         each shard's document ids and lengths
    <path>/scoring.json    BM25 parameters and corpus statistics; written last to mark the index as complete
    <path>/pairs/          optional: posting list intersections for term pairs that are common in queries

A search hash-partitions its queries into blocks of bounded size. The task that evaluates a block against a shard (see
``pair_bounds``) receives only the postings for that block's terms. The per-shard top results are merged per query.
"""

import json
import math
from dataclasses import asdict, dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    floor,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwatch.llm import lexical_shards
from shelfwatch.llm.lexical_shards import (
    HITS_SCHEMA,
    PAIRS_SCHEMA,
    POSTINGS_SCHEMA,
    Bm25,
)
from shelfwatch.llm.support.tasks import (
    map_batches,
    map_groups,
    make_text_udf,
    sanitize_text,
)
from shelfwatch.operators.joins import lookup_join
from shelfwatch.sources.files import Folder
from shelfwatch.sources.stored import SnapshotTable
from shelfwatch.sources.workspace import materialize

_SCORING_FILE = "scoring.json"
_TILE_KEYS = ["block", "shard"]
# When sizing a block or a broadcast, a term counts as one extra row per this many bytes of its length.
_TERM_BYTES = 16


@dataclass(frozen=True)
class _QueryTerms:
    """One row per ``query`` and ``term`` that can contribute to a score, with ``block``, ``weight`` and ``partner``.

    ``partner`` is the query's next term in descending weight order. ``size`` is an upper bound on the row count, with
    long terms counted as several rows.
    """

    terms: DataFrame
    size: int
    n_blocks: int


class LexicalIndex:
    """Inverted index stored in a directory. ``block_terms`` sets the query block size and does not affect results."""

    def __init__(
        self, spark: SparkSession, path: str, block_terms: int = 200_000
    ) -> None:
        self._spark = spark
        self._path = path
        self._block_terms = block_terms
        self._pairs = SnapshotTable(spark, f"{path}/pairs")

    def write(
        self,
        docs_df: DataFrame,
        k1: float = 0.8,
        b: float = 0.9,
        shard_bytes: int = 16 << 20,
    ) -> "LexicalIndex":
        """Index the full ``text`` of every row in ``docs_df``. The directory must not already contain an index.

        Terms are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased. Rows with a null
        ``doc_id``, null text or no terms do not affect results. Rows are not deduplicated. Other columns are ignored
        regardless of name, and empty input produces an empty index. ``k1`` is rounded to one decimal place and ``b``
        to two.
        """
        if k1 < 0 or not 0 <= b <= 1:
            raise ValueError("k1 must not be negative, and b must be from 0 to 1")
        valid_df = docs_df.select(
            col("doc_id").cast("long"), sanitize_text("text").alias("text")
        ).dropna(subset="doc_id")
        numbered_df = valid_df.withColumn("number", monotonically_increasing_id())
        postings_df = map_batches(
            numbered_df, partial(lexical_shards.invert, shard_bytes), POSTINGS_SCHEMA
        )
        postings_df.write.parquet(f"{self._path}/postings")
        shards_df = (
            self._read("postings")
            .select("shard", "doc_ids", "lengths")
            .where(col("doc_ids").isNotNull())
        )
        shards_df.write.parquet(f"{self._path}/shards")
        lengths_df = self._read("shards").select(explode("lengths").alias("length"))
        n_docs, n_terms = lengths_df.agg(
            count_if(col("length") > 0), F.sum("length")
        ).first()
        scoring = Bm25(round(10 * k1), round(100 * b), n_docs, n_terms or 1)
        Folder(self._spark, self._path).create_text(
            _SCORING_FILE, json.dumps(asdict(scoring), indent=1)
        )
        return self

    def write_pairs(
        self, query_log_df: DataFrame, head_length: int = 10
    ) -> "LexicalIndex":
        """Precompute posting list intersections for terms that are adjacent by weight in any query's ``text``.

        Each intersection stores its size, its maximum combined score and its top ``head_length`` documents. Existing
        intersections are overwritten. They improve pruning for searches with these pairs and never change results.
        """
        query_terms = self._asked(self._numbered(query_log_df))
        tiles_df = self._tiles(query_terms, collect_set("partner").alias("partners"))
        intersect = partial(lexical_shards.intersect_tile, self._scoring, head_length)
        self._pairs.replace(map_groups(tiles_df, _TILE_KEYS, intersect, PAIRS_SCHEMA))
        return self

    def search(
        self, queries_df: DataFrame, k: int, id_column: str = "query_id"
    ) -> DataFrame:
        """Return the top ``k`` documents for each query's full ``text`` as query id, ``rank``, ``doc_id`` and ``score``.

        Terms are deduplicated per query, only positive scores are returned, and ties are broken by lowest ``doc_id``.
        Queries with null text or no indexed terms therefore return no rows. Each input row is a separate query, even
        if its id is null or duplicated. Other columns are ignored regardless of name.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        tokenized_df = self._numbered(queries_df, col(id_column).alias("id"))
        query_terms = self._asked(tokenized_df)
        pair_key = struct("term", "partner")
        stored_pairs_df = (
            self._pairs.read()
            if self._pairs.exists()
            else self._spark.createDataFrame(PAIRS_SCHEMA.empty_table())
        )
        query_pairs_df = query_terms.terms.select(
            pair_key.alias("pair"), "block"
        ).distinct()
        pairs_df = lookup_join(
            stored_pairs_df.withColumn("pair", pair_key),
            query_pairs_df,
            "pair",
            2 * query_terms.size,
        ).drop("pair")
        postings_df = self._tiles(query_terms, collect_list("query").alias("queries"))
        tiles_df = postings_df.unionByName(pairs_df, allowMissingColumns=True)
        hits_df = map_groups(
            tiles_df,
            _TILE_KEYS,
            partial(lexical_shards.search_tile, self._scoring, k),
            HITS_SCHEMA,
        )
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "doc_id")
        )
        top_k_df = hits_df.withColumn("rank", rank).where(col("rank") <= k)
        return top_k_df.join(tokenized_df, "query").select(
            col("id").alias(id_column), "rank", "doc_id", "score"
        )

    def _numbered(self, queries_df: DataFrame, *passthrough_cols: Column) -> DataFrame:
        """Tokenize each row into distinct ``terms`` and assign it a unique surrogate key, ``query``."""
        terms = make_text_udf(
            self._spark, lexical_shards.distinct_terms, pa.list_(pa.string())
        )("text")
        tokenized_df = queries_df.select(*passthrough_cols, terms.alias("terms"))
        return materialize(
            tokenized_df.withColumn("query", monotonically_increasing_id())
        )

    def _asked(self, tokenized_df: DataFrame) -> _QueryTerms:
        terms_df = tokenized_df.select("query", explode("terms").alias("term"))
        size = (
            terms_df.agg(F.sum(1 + floor(octet_length("term") / _TERM_BYTES))).first()[
                0
            ]
            or 1
        )
        n_blocks = math.ceil(size / self._block_terms)
        weights_df = (
            lookup_join(
                self._read("postings"), terms_df.select("term").distinct(), "term", size
            )
            .groupBy("term")
            .agg(self._scoring.weight(F.sum("n_docs")).alias("weight"))
            .where(col("weight") > 0)
        )
        next_term = lead("term").over(
            Window.partitionBy("query").orderBy(desc("weight"), "term")
        )
        derived_cols = {
            "partner": next_term,
            "block": pmod(xxhash64("query"), n_blocks),
        }
        return _QueryTerms(
            materialize(
                lookup_join(terms_df, weights_df, "term", size).withColumns(
                    derived_cols
                )
            ),
            size,
            n_blocks,
        )

    def _tiles(self, query_terms: _QueryTerms, agg_expr: Column) -> DataFrame:
        """Return, per block, every shard's document metadata and the postings and ``agg_expr`` of the block's terms."""
        block_terms_df = query_terms.terms.groupBy("block", "term", "weight").agg(
            agg_expr
        )
        postings_df = self._read("postings").select("shard", "term", "occurrences")
        all_blocks = explode(sequence(lit(0), lit(query_terms.n_blocks - 1))).alias(
            "block"
        )
        shard_docs_df = self._read("shards").select(
            "shard", "doc_ids", "lengths", all_blocks
        )
        return lookup_join(
            postings_df, block_terms_df, "term", query_terms.size
        ).unionByName(shard_docs_df, allowMissingColumns=True)

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.schema(from_arrow_schema(POSTINGS_SCHEMA)).parquet(
            f"{self._path}/{name}"
        )

    @cached_property
    def _scoring(self) -> Bm25:
        return Bm25(
            **json.loads(Folder(self._spark, self._path).read_text(_SCORING_FILE))
        )
