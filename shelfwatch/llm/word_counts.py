"""Exact word counts for a corpus, and the smoothed unigram model built from them.

Words are ASCII-lowercased, and every text also has one end token. The most common words make up nearly all of any
text and would be hot keys in a join, so their counts are broadcast. The remaining counts stay in a table, and only
the uncommon words of a text are shuffled to join with it. Long words, such as addresses or lines in a script without
spaces, are replaced by their SHA-256 digest, so they can be common words while the broadcast size stays bounded.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from shelfwatch.functions.columns import fill_null
from shelfwatch.llm.support.tasks import (
    map_batches,
    iter_slices,
    make_text_udf,
    sanitize_text,
)
from shelfwatch.llm.support.words import Words
from shelfwatch.sources.workspace import materialize

# Additive smoothing: the pseudocount added to every token, including the unknown token.
SMOOTHING = 0.5
WORD_STATS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "common_logs": pa.float64(),
        "other_words": pa.list_(pa.string()),
    }
)

_SLICE_BYTES = 16 << 20
_MAX_WORD_LENGTH = 64
_COUNTS_SCHEMA = pa.schema({"word": pa.string(), "count": pa.int64()})


def compute_from_words(
    spark: SparkSession, compute: Callable[[Words], pa.Array], return_type: pa.DataType
) -> Column:
    """Return a column that applies ``compute`` to the lowercased words of each full ``text``."""
    text_udf = make_text_udf(
        spark,
        lambda texts: compute(Words.split(pc.ascii_lower(texts))),
        return_type,
        _SLICE_BYTES,
    )
    return text_udf("text")


@dataclass(frozen=True)
class WordCounts:
    """The ``count`` of every ``word``, a local copy of the ``common`` words, and corpus totals including end tokens."""

    table: DataFrame
    common: pa.Table
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(cls, docs: DataFrame, n_common: int = 1 << 18) -> "WordCounts":
        """Count the words in each full ``text``, treating null as empty. ``n_common`` affects only performance."""
        partial_counts = map_batches(
            docs.select(sanitize_text("text")), _count_words, _COUNTS_SCHEMA
        )
        # Each slice is already aggregated, so another map-side aggregation would cost more than it saves.
        table = materialize(
            partial_counts.repartition("word")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        is_end_token = col("word").isNull()
        totals = table.agg(
            F.sum(when(is_end_token, col("count"))), F.sum("count"), count("*")
        ).first()
        n_texts, n_tokens, n_distinct = (total or 0 for total in totals)
        words = table.where(~is_end_token)
        common = (
            words.where(col("count") >= _get_common_word_threshold(words, n_common))
            .toArrow()
            .combine_chunks()
        )
        return cls(table, common, n_texts, n_tokens, n_distinct)

    def score(self, docs: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols``, ``n_tokens``, ``n_known`` and the log10 probability ``base_score`` for each row.

        ``n_known`` counts in-vocabulary tokens. A null or empty ``text`` has only its end token. Each input row
        produces exactly one output row, regardless of length or duplicates.
        """
        return self.score_tallies(
            docs.withColumn(
                "tally",
                compute_from_words(docs.sparkSession, self.tallier(), WORD_STATS_TYPE),
            ),
            *passthrough_cols,
        )

    def tallier(self) -> Callable[[Words], pa.StructArray]:
        """Return an executor-side function that computes a ``WORD_STATS_TYPE`` struct for each text.

        The struct holds the word count, the summed log factors of the common words, and the remaining words.
        """
        common_broadcast = self.table.sparkSession.sparkContext.broadcast(self.common)
        return lambda words: _compute_word_stats(words, common_broadcast.value)

    def score_tallies(self, stats_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Like ``score``, for rows that already have their word statistics in the ``tally`` column."""
        row_id = monotonically_increasing_id().alias("row")
        indexed_df = materialize(
            stats_df.select(struct(*passthrough_cols).alias("kept"), "tally.*", row_id)
        )
        uncommon_stats = (
            indexed_df.select("row", explode("other_words").alias("word"))
            .join(self.table, "word")
            .groupBy("row")
            .agg(
                count("*").alias("n_found"),
                F.sum(log10(1 + col("count") / SMOOTHING)).alias("other_logs"),
            )
        )
        # A token's probability is the unknown-token probability times a factor that depends on its count.
        unknown_log_prob = math.log10(
            SMOOTHING / (self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        )
        log_factors = (
            col("common_logs")
            + fill_null("other_logs", 0)
            + math.log10(1 + self.n_texts / SMOOTHING)
        )
        n_tokens = col("n_words") + 1
        n_known = (
            col("n_words")
            - size("other_words")
            + fill_null("n_found", 0)
            + min(self.n_texts, 1)
        )
        scores = {
            "n_tokens": n_tokens,
            "n_known": n_known,
            "base_score": n_tokens * unknown_log_prob + log_factors,
        }
        return (
            indexed_df.join(uncommon_stats, "row", "left")
            .withColumns(scores)
            .select("kept.*", *scores)
        )


def _get_common_word_threshold(counts: DataFrame, n_common: int) -> int:
    """Return the smallest power-of-two count threshold that at most ``n_common`` words reach."""
    bit_length_histogram = counts.groupBy(F.length(F.bin("count"))).count().collect()
    return next(
        1 << bits
        for bits in range(64)
        if sum(n for length, n in bit_length_histogram if length > bits) <= n_common
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for each slice of texts. A null word represents the end token."""
    for batch in batches:
        yield pa.record_batch([[None], [len(batch)]], _COUNTS_SCHEMA)
        for texts in iter_slices(batch[0], _SLICE_BYTES):
            words, counts = (
                pc.ascii_split_whitespace(pc.ascii_lower(texts))
                .flatten()
                .value_counts()
                .flatten()
            )
            yield pa.record_batch(
                [_hash_long_words(words), counts], _COUNTS_SCHEMA
            ).filter(pc.not_equal(words, ""))


def _hash_long_words(words: pa.Array) -> pa.Array:
    """Replace each long word with its digest, prefixed with a space so it cannot collide with a real word."""
    is_long = pc.greater(pc.binary_length(words), _MAX_WORD_LENGTH)
    digests = [
        f" {hashlib.sha256(word.as_buffer()).hexdigest()}"
        for word in words.filter(is_long)
    ]
    return (
        pc.replace_with_mask(words, is_long, pa.array(digests, words.type))
        if digests
        else words
    )


def _compute_word_stats(words: Words, common: pa.Table) -> pa.StructArray:
    vocabulary = _hash_long_words(words.distinct)
    common_indices = pc.index_in(vocabulary, value_set=common["word"])
    counts = common["count"].take(common_indices).fill_null(0).to_numpy()
    log_factors = np.log10(1 + counts / SMOOTHING)[words.ids]
    uncommon_indices = np.flatnonzero(log_factors == 0)
    offsets = words.borders()
    uncommon_offsets = pa.array(np.searchsorted(uncommon_indices, offsets), pa.int32())
    uncommon_words = pa.ListArray.from_arrays(
        uncommon_offsets, vocabulary.take(words.ids[uncommon_indices])
    )
    columns = [
        np.diff(offsets),
        np.bincount(words.owners, log_factors, words.n_texts).astype(float),
        uncommon_words,
    ]
    return pa.StructArray.from_arrays(columns, fields=list(WORD_STATS_TYPE))
