"""Token statistics from an exact histogram of document lengths in tokens.

The corpus is tokenized once, and only per-length counts are shuffled. A corpus of ``T`` tokens has at most about
``sqrt(2 * T)`` distinct lengths. All statistics come from suffix sums over those, without rereading the text.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, least, lit, min_by, when

from shelfwatch.llm.support.order import with_running_totals
from shelfwatch.llm.support.tasks import make_text_udf
from shelfwatch.llm.support.tokens import (
    TOKENIZER_SLICE_BYTES,
    broadcast_file,
    worker_tokenizer,
)
from shelfwatch.sources.workspace import materialize

_LENGTHS_PER_BUCKET = 256


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of each full text. Null text counts as 0."""
    definition = broadcast_file(docs.sparkSession, tokenizer_path)

    def count(texts: pa.Array) -> pa.Array:
        return (
            worker_tokenizer(definition.value)
            .encode(texts)
            .value_lengths()
            .cast(pa.int64())
        )

    return docs.withColumn(
        "n_tokens",
        make_text_udf(docs.sparkSession, count, pa.int64(), TOKENIZER_SLICE_BYTES)(
            text_col
        ),
    )


@dataclass(frozen=True)
class LengthHistogram:
    """A histogram of ``n_docs`` by ``n_tokens``, with the suffix sums ``docs_at_least`` and ``tokens_at_least``."""

    rows: DataFrame
    total_docs: int
    total_tokens: int

    @classmethod
    def of(
        cls, docs: DataFrame, tokenizer_path: str, text_col: str = "text"
    ) -> "LengthHistogram":
        """Build the histogram from the full text of every row, including duplicates.

        Other columns are ignored, regardless of name. Null and empty texts have length 0. Empty input produces an
        empty histogram with totals of 0.
        """
        lengths_df = count_tokens(docs.select(text_col), tokenizer_path, text_col)
        counts_df = materialize(
            lengths_df.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
        )
        length = col("n_tokens")
        n_docs = col("n_docs")
        total_docs, total_tokens = counts_df.agg(
            F.sum(n_docs), F.sum(n_docs * length)
        ).first()
        bucket = -floor(length / _LENGTHS_PER_BUCKET)
        histogram_df = with_running_totals(
            counts_df,
            [],
            bucket,
            [length.desc()],
            docs_at_least=n_docs,
            tokens_at_least=n_docs * length,
        )
        return cls(materialize(histogram_df), total_docs or 0, total_tokens or 0)

    def report(self) -> DataFrame:
        """Return the histogram with corpus totals and two extra statistics for each observed length.

        ``quantile`` is the fraction of documents at or below that length. ``truncated_tokens`` is the total token
        count after truncating all documents to that length. It decreases by ``docs_at_least`` for each token the
        limit is lowered, down to the next shorter observed length.
        """
        n_longer_docs = col("docs_at_least") - col("n_docs")
        return self.rows.withColumns(
            {
                "quantile": (self.total_docs - n_longer_docs) / max(self.total_docs, 1),
                "truncated_tokens": self._truncated(col("n_tokens")),
                "total_docs": lit(self.total_docs).cast("long"),
                "total_tokens": lit(self.total_tokens).cast("long"),
            }
        )

    def quantiles(self, probabilities: Sequence[float]) -> list[int | None]:
        """Return the nearest-rank length quantile for each probability. Each is None if there are no documents."""
        if not all(0 <= probability <= 1 for probability in probabilities):
            raise ValueError("Shares must be from 0 to 1")
        cumulative_docs = self.total_docs - col("docs_at_least") + col("n_docs")
        ranks = [
            math.ceil(Fraction(str(probability)) * self.total_docs)
            for probability in probabilities
        ]
        return self._answers(
            [F.min(when(cumulative_docs >= rank, col("n_tokens"))) for rank in ranks]
        )

    def truncated_totals(self, limits: Sequence[int]) -> list[int]:
        """For each context limit, return the total token count after truncating every document to it."""
        if any(limit < 0 for limit in limits):
            raise ValueError("Limits must not be negative")
        length = col("n_tokens")
        totals = [
            min_by(self._truncated(lit(limit)), when(length >= limit, length))
            for limit in limits
        ]
        return self._answers(
            [coalesce(total, lit(self.total_tokens)) for total in totals]
        )

    def _truncated(self, limit: Column) -> Column:
        """Build the truncated token total, valid on the row with the smallest length >= ``limit``."""
        return (
            self.total_tokens
            - col("tokens_at_least")
            + least(limit, "n_tokens") * col("docs_at_least")
        )

    def _answers(self, aggregates: list[Column]) -> list:
        return list(self.rows.agg(*aggregates).first()) if aggregates else []
