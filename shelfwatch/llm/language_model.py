"""Text scoring with a causal self-attention model trained on the corpus's own subword ids.

Texts are lowercased (A to Z only) and tokenized once, word by word, so whitespace does not affect the score.

Training runs for one epoch, split into a few rounds of increasing size. In each round, every task starts from the
broadcast weights and trains on its own partition, and Spark averages the results (McDonald, Hall and Mann,
"Distributed training strategies for the structured perceptron", 2010). Early rounds are short so that tasks converge
on a common representation before training independently for longer. Only weights are collected, and training is
deterministic, so a retried task produces the same weights.

Scoring uses a sliding window over each full text. Windows overlap and each scores only its new tokens, so every token
is scored exactly once and has context.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit
from tokenizers import Tokenizer

from shelfwatch.functions.columns import is_true
from shelfwatch.llm.attention import PADDING, Network
from shelfwatch.llm.support.tasks import (
    map_batches,
    ship_library,
    iter_slices,
    uniform,
    with_struct_fields,
)
from shelfwatch.llm.support.tokens import broadcast_file, worker_tokenizer
from shelfwatch.llm.support.words import (
    Words,
    from_bytes,
    lengths_to_offsets,
    get_utf8_buffers,
)
from shelfwatch.llm.word_counts import WORD_STATS_TYPE, WordCounts, compute_from_words
from shelfwatch.sources.workspace import materialize

IDS = "subword_ids"

_SLICE_BYTES = 4 << 20
_SCORED_PER_BATCH = 64_000
# Reduce the batch size until each chunk of texts yields this many steps, so that small corpora get enough updates.
_MIN_STEPS = 32
# Approximate number of partial vectors that each task sums in the tree aggregation.
_FAN_IN = 16
_VECTOR_SCHEMA = pa.schema({"vector": pa.binary()})
_PREPARED_TYPE = pa.struct({"tally": WORD_STATS_TYPE, IDS: pa.binary()})


@dataclass(frozen=True)
class TrainingConfig:
    """Network and training hyperparameters. ``round_ends`` is the cumulative fraction of texts seen after each round."""

    width: int = 12
    window: int = 24
    n_classes: int = 24
    rate: float = 0.3
    batch_tokens: int = 8192
    round_ends: tuple[float, ...] = (1 / 64, 1 / 16, 1 / 4, 1.0)


@dataclass(frozen=True)
class LanguageModel:
    """A network and its vocabulary. ``numbers`` maps subword ids, followed by end-of-text, to network token ids.

    All ids unseen in training map to the network's last (unknown) token and split its probability evenly.
    """

    numbers: np.ndarray
    network: Network

    def log10_probabilities(self, sequences: pa.Array, stride: int) -> np.ndarray:
        """Return the log10 probability of each packed id sequence, including its end-of-text token."""
        spans, starts, text_indices = self.windows(sequences, stride)
        unk_id = self.network.class_borders[-1] - 1
        batch_size = max(_SCORED_PER_BATCH // stride, 1)
        unk_penalty = math.log2(max(np.count_nonzero(self.numbers == unk_id), 1))
        window_scores = np.zeros(len(starts))
        for offset in range(0, len(starts), batch_size):
            batch = spans[starts[offset : offset + batch_size]]
            log_probs = self.network.log_probabilities(
                batch[:, :-1], batch[:, -stride:]
            )
            log_probs[batch[:, -stride:] == unk_id] -= unk_penalty
            window_scores[offset : offset + batch_size] = log_probs @ np.ones(stride)
        return np.bincount(text_indices, window_scores, len(sequences)) / math.log2(10)

    def windows(
        self, sequences: pa.Array, stride: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all spans of ``window + 1`` tokens, the start offsets of the selected spans, and their text indices.

        The last ``stride`` tokens of the selected spans cover every token, including end-of-text, exactly once. Texts
        are separated by padding.
        """
        data, byte_offsets = get_utf8_buffers(sequences)
        dtype = _id_type(len(self.numbers) - 1)
        left_pad = self.network.window + 1 - stride
        lengths = np.diff(byte_offsets) // dtype.itemsize
        n_windows = lengths // stride + 1
        offsets = lengths_to_offsets(left_pad + n_windows * stride)
        segment_lengths = np.column_stack(
            [np.full(len(sequences), left_pad), lengths, n_windows * stride - lengths]
        )
        tokens = np.full(offsets[-1], PADDING, np.int32)
        tokens[
            np.repeat(
                np.tile([False, True, False], len(sequences)), segment_lengths.ravel()
            )
        ] = self.numbers.take(data.view(dtype))
        tokens[offsets[:-1] + left_pad + lengths] = self.numbers[-1]
        text_indices = np.repeat(np.arange(len(sequences)), n_windows)
        return (
            sliding_window_view(tokens, left_pad + stride),
            np.arange(len(text_indices)) * stride + text_indices * left_pad,
            text_indices,
        )


def score_corpus(
    docs_df: DataFrame,
    held_out: Column,
    tokenizer_path: str,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on all rows where ``held_out`` is not true, then score the full ``text`` of every row.

    Returns ``doc_id``, ``held_out``, the model's ``score``, and the columns of a word-level unigram baseline:
    ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``. Both scores are log10 probabilities.

    Null text is treated as empty and scored on the end-of-text token alone. Each input row produces one output row
    regardless of its id, and training rows are not deduplicated; identical texts get the same score up to rounding.
    With no training data, all subwords are equally likely. Other columns are ignored regardless of name, and empty
    input gives empty output.
    """
    spark = docs_df.sparkSession
    input_df = docs_df.select("doc_id", is_true(held_out).alias("held_out"), "text")
    counts = WordCounts.of(input_df.where("NOT held_out"))
    compute_word_stats = counts.tallier()
    encode = _subword_encoder(spark, tokenizer_path)

    def prepare(words: Words) -> pa.Array:
        return pa.StructArray.from_arrays(
            [compute_word_stats(words), encode(words)], fields=list(_PREPARED_TYPE)
        )

    prepared_df = materialize(
        with_struct_fields(
            input_df, compute_from_words(spark, prepare, _PREPARED_TYPE), _PREPARED_TYPE
        ).drop("text")
    )
    model = fit_language_model(
        prepared_df.where("NOT held_out"), get_vocab_size(tokenizer_path), config
    )
    return (
        counts.score_tallies(
            with_scores(prepared_df, model), "doc_id", "held_out", "score"
        )
        .withColumn("train_tokens", lit(counts.n_tokens).cast("long"))
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
        )
    )


def get_vocab_size(tokenizer_path: str) -> int:
    """Return the vocabulary size (highest id plus one) of a tokenizer file."""
    return max(Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 1


def with_subword_ids(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each full ``text`` into a packed binary ``subword_ids`` column, overwriting any existing one."""
    encode = _subword_encoder(docs_df.sparkSession, tokenizer_path)
    return docs_df.withColumn(
        IDS, compute_from_words(docs_df.sparkSession, encode, pa.binary())
    )


def fit_language_model(
    encoded_df: DataFrame, vocab_size: int, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the ``subword_ids`` of all rows. The input is scanned once per round, so it should be materialized."""
    sequences_df = encoded_df.select(IDS)
    spark = encoded_df.sparkSession

    def count_tokens(chunks: Iterator[pa.Array]) -> np.ndarray:
        counts = np.zeros(vocab_size + 1)
        for chunk in chunks:
            counts += np.append(
                np.bincount(
                    get_utf8_buffers(chunk)[0].view(_id_type(vocab_size)),
                    minlength=vocab_size,
                ),
                len(chunk),
            )
        return counts

    model = _init_model(_tree_sum(sequences_df, count_tokens), config)
    squared_grads = model.network.initial_squares()
    for round_start, round_end in pairwise([0, *config.round_ends]):
        broadcast_state = spark.sparkContext.broadcast((model, squared_grads))
        round_df = sequences_df.where(
            (uniform(IDS) > round_start) & (uniform(IDS) <= round_end)
        )
        totals = _tree_sum(
            round_df,
            lambda chunks, broadcast_state=broadcast_state: _train_partition(
                *broadcast_state.value, config, chunks
            ),
        )
        if n_windows := totals[-1]:
            weights, squared_grads = np.split(
                (totals[:-1] / n_windows).astype(np.float32),
                [len(model.network.vector)],
            )
            model = replace(model, network=replace(model.network, vector=weights))
    return model


def with_scores(
    encoded_df: DataFrame, model: LanguageModel, stride: int | None = None
) -> DataFrame:
    """Add a ``score`` column with the log10 probability of each row's ``subword_ids``, without a shuffle.

    The window advances by ``stride`` tokens, which defaults to two thirds of the window length.
    """
    stride = math.ceil(2 * model.network.window / 3) if stride is None else stride
    if not 1 <= stride <= model.network.window:
        raise ValueError("The stride must be from 1 to the length of a window")
    ship_library(encoded_df.sparkSession)
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sequences in batches:
            for chunk in iter_slices(sequences, _SLICE_BYTES):
                yield pa.array(broadcast_model.value.log10_probabilities(chunk, stride))

    return encoded_df.withColumn("score", arrow_udf(score, "double")(IDS))


def _subword_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[Words], pa.Array]:
    """Build an executor-side function that tokenizes each word with a leading space and packs the ids per text."""
    broadcast_tokenizer = broadcast_file(spark, tokenizer_path)
    dtype = _id_type(get_vocab_size(tokenizer_path))

    def encode(words: Words) -> pa.Array:
        ids = worker_tokenizer(broadcast_tokenizer.value).encode(
            pc.binary_replace_slice(words.distinct, 0, 0, " ")
        )
        packed = from_bytes(
            pa.binary(),
            ids.flatten().to_numpy().astype(dtype),
            ids.offsets.to_numpy() * dtype.itemsize,
        )
        data, offsets = get_utf8_buffers(packed.take(words.ids))
        return from_bytes(pa.binary(), data, offsets[words.borders()])

    return encode


def _id_type(vocab_size: int) -> np.dtype:
    return np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")


def _init_model(counts: np.ndarray, config: TrainingConfig) -> LanguageModel:
    """Initialize a model from token counts alone. Unseen ids share a pseudocount of 0.5."""
    seen_ids = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_map = np.full(len(counts), len(seen_ids), np.int32)
    id_map[seen_ids] = np.arange(len(seen_ids))
    network = Network.untrained(
        np.append(counts[seen_ids], 0.5), config.width, config.window, config.n_classes
    )
    return LanguageModel(id_map, network)


def _train_partition(
    model: LanguageModel,
    squared_grads: np.ndarray,
    config: TrainingConfig,
    chunks: Iterator[pa.Array],
) -> np.ndarray:
    """Train on one partition and return its weights, accumulated squared gradients and a 1, scaled by window count."""
    network = replace(model.network, vector=model.network.vector.copy())
    squared_grads = squared_grads.copy()
    rng, n_windows = np.random.default_rng(0), 0
    for sequences in chunks:
        spans, starts, _ = model.windows(sequences, stride=network.window)
        n_steps = max(
            math.ceil(len(starts) * network.window / config.batch_tokens), _MIN_STEPS
        )
        for batch_starts in np.array_split(
            rng.permutation(starts), min(n_steps, len(starts))
        ):
            batch = spans[batch_starts]
            network.descend(
                network.gradient(batch[:, :-1], batch[:, 1:]),
                squared_grads,
                config.rate,
            )
        n_windows += len(starts)
    return np.concatenate([network.vector, squared_grads, [1.0]]) * n_windows


def _tree_sum(
    sequences_df: DataFrame, aggregate_fn: Callable[[Iterator[pa.Array]], np.ndarray]
) -> np.ndarray:
    """Compute a float64 vector from each partition's chunks and sum the vectors with a tree aggregation."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            if len(batch)
            for chunk in iter_slices(batch[0], _SLICE_BYTES)
        )
        yield pa.record_batch([[aggregate_fn(chunks).tobytes()]], _VECTOR_SCHEMA)

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = (
            np.frombuffer(vector.as_buffer())
            for batch in batches
            for vector in batch[0]
        )
        if (first := next(vectors, None)) is not None:
            yield pa.record_batch([[sum(vectors, first).tobytes()]], _VECTOR_SCHEMA)

    partial_sums_df, n_partitions = (
        map_batches(sequences_df, aggregate_partition, _VECTOR_SCHEMA),
        sequences_df.rdd.getNumPartitions(),
    )
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        partial_sums_df = map_batches(
            partial_sums_df.repartition(n_partitions), sum_vectors, _VECTOR_SCHEMA
        )
    return sum(
        (np.frombuffer(row.vector) for row in partial_sums_df.collect()),
        aggregate_fn(iter(())),
    )
