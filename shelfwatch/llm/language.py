"""Language identification by kernel ridge regression on a string kernel.

The kernel of two texts is the number of distinct character n-grams (of several lengths) they share, divided by the
geometric mean of their distinct n-gram counts (Ionescu, Popescu and Cahill, "Can characters reveal your native
language?", 2014). N-grams are hashed into a fixed number of buckets. Using the Nystrom approximation, each language's
one-vs-rest decision function is a weighted sum of kernel values against a few landmark texts, so fitting only requires
solving a small linear system whose terms are aggregated in Spark.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    map_from_arrays,
    row_number,
    try_element_at,
)

from shelfwatch.llm.support.tasks import (
    map_batches,
    iter_slices,
    create_broadcast_table,
    make_text_udf,
    uniform,
    with_struct_fields,
)
from shelfwatch.sources.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

# Minimum landmarks per language. The minimum is lowered if the total would exceed the budget.
_LEAST_LANDMARKS, _LANDMARK_BUDGET = 4, 1024
# In longer passages, rare n-grams would saturate the hash buckets and the text would match no language.
_PASSAGE_CHARACTERS = 1 << 15
_PASSAGES_PER_MATMUL = 32
_CHARACTERS_PER_STEP = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SpectrumKernel:
    """String kernel over n-grams of 1 to ``longest`` characters, hashed into ``2 ** bits`` buckets.

    Letters are lowercased, and each run of other characters is collapsed to a single space.
    """

    longest: int = 4
    bits: int = 16

    def presence(self, text: str) -> np.ndarray:
        """Return a boolean mask of the buckets hit by the full text's n-grams, all false if it has no letters."""
        bucket_mask = np.zeros(1 << self.bits, bool)
        if not any(map(str.isalpha, text)):
            return bucket_mask
        padded = f" {text} "
        code_points = np.empty(0, np.uint32)
        for start in range(0, len(padded), _CHARACTERS_PER_STEP):
            chunk = np.frombuffer(
                padded[start : start + _CHARACTERS_PER_STEP].encode("utf-32-le"),
                np.uint32,
            )
            code_points = np.concatenate(
                [code_points[-self.longest :], _case_fold_table().take(chunk)]
            )
            is_letter = code_points != ord(" ")
            code_points = code_points[np.append(True, is_letter[1:] | is_letter[:-1])]
            hashes = np.zeros(len(code_points) + 1, np.uint32)
            for offset in range(self.longest):
                hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
                bucket_mask[(hashes >> (32 - self.bits)).astype(np.intp)] = True
        return bucket_mask


@cache
def _case_fold_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and combining marks and maps the rest to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0] if unicodedata.category(c)[0] in "LM" else " ")
            for c in characters
        ),
        "u4",
    )


def _normalize_rows(presence: Sequence[np.ndarray]) -> np.ndarray:
    """L2-normalize presence vectors so that their inner products equal the kernel values."""
    rows = np.array(presence, np.float32)
    rows *= np.float32([[max(np.count_nonzero(row), 1) ** -0.5] for row in presence])
    return rows


def _landmark_kernels(
    packed_vectors: Sequence[bytes], landmarks: Sequence[bytes]
) -> np.ndarray:
    """Compute the kernel matrix between bit-packed presence vectors and landmarks."""
    rows, columns = (
        np.array([np.frombuffer(bits, np.uint64) for bits in vectors])
        for vectors in (packed_vectors, landmarks)
    )
    overlap = np.array(
        [np.bitwise_count(row & columns).sum(axis=1, dtype=np.uint32) for row in rows]
    )
    return overlap / np.sqrt(
        np.outer(
            np.bitwise_count(rows).sum(axis=1), np.bitwise_count(columns).sum(axis=1)
        )
    )


@dataclass(frozen=True)
class LanguageModel:
    """Fitted one-vs-rest language classifier, with one column of ``weights`` per language.

    A batch is scored as ``presence @ landmarks.T @ coefficients``; ``weights`` is the product of the last two.
    Languages that are similar to each other all score lower, so ``usual_scores`` stores each language's mean score on
    its own training examples as a baseline.
    """

    spectrum: SpectrumKernel
    languages: tuple[str, ...]
    weights: np.ndarray
    usual_scores: tuple[float, ...]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the top-scoring language for each text and its score, clipped to [0, 1].

        Scores for a long text are averaged over all its passages, weighted by n-gram count.
        """
        passages = (
            (text_index, text[start : start + _PASSAGE_CHARACTERS])
            for text_index, text in enumerate(
                texts.to_pylist() if self.languages else ()
            )
            for start in range(0, len(text), _PASSAGE_CHARACTERS)
        )
        score_sums = np.zeros((len(texts), len(self.languages) or 1), np.float32)
        ngram_totals = np.zeros(len(texts))
        for batch in batched(passages, _PASSAGES_PER_MATMUL):
            text_indices = [i for i, _ in batch]
            presence = [self.spectrum.presence(passage) for _, passage in batch]
            ngram_counts = np.float32(list(map(np.count_nonzero, presence)))
            np.add.at(
                score_sums,
                text_indices,
                (_normalize_rows(presence) @ self.weights) * ngram_counts[:, None],
            )
            np.add.at(ngram_totals, text_indices, ngram_counts)
        label_indices = np.where(
            ngram_totals > 0, score_sums.argmax(axis=1), len(self.languages)
        )
        scores = (score_sums.max(axis=1) / np.maximum(ngram_totals, 1)).clip(0, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores.round(4))], fields=list(PREDICTION_TYPE)
        )


def fit_language_identifier(
    labelled_df: DataFrame,
    examples_per_language: int = 1500,
    landmarks: int = 256,
    ridge: float = 0.05,
    kernel: SpectrumKernel = SpectrumKernel(),
) -> LanguageModel:
    """Fit a classifier on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters.

    Up to ``examples_per_language`` distinct texts per language are sampled by hash. The ``landmarks`` are split evenly
    across languages, with at least four each for up to 256 languages and never fewer than one.
    With no training examples, the model predicts ``und`` for every text.
    """
    examples_df = materialize(
        _sample_examples(labelled_df, examples_per_language, kernel)
    )
    counts = dict(sorted(examples_df.groupBy("lang").count().collect()))
    if not (languages := tuple(counts)):
        return LanguageModel(
            kernel, (), np.zeros((1 << kernel.bits, 0), np.float32), ()
        )
    min_landmarks = min(_LEAST_LANDMARKS, _LANDMARK_BUDGET // len(languages))
    landmarks_df = examples_df.where(
        col("place") <= max(landmarks // len(languages), min_landmarks)
    ).select("presence")
    packed_landmarks = sorted(bytes(row.presence) for row in landmarks_df.collect())
    gram, moments = _normal_equations(examples_df, packed_landmarks, languages)

    eigenvalues, eigenvectors = np.linalg.eigh(
        _landmark_kernels(packed_landmarks, packed_landmarks)
    )
    is_independent = eigenvalues > 1e-5 * eigenvalues[-1]
    whitening = eigenvectors[:, is_independent] / np.sqrt(eigenvalues[is_independent])
    regularized_gram = whitening.T @ gram @ whitening + ridge * np.eye(
        whitening.shape[1]
    )
    coefficients = whitening @ np.linalg.solve(regularized_gram, whitening.T @ moments)
    weights = np.zeros((1 << kernel.bits, len(languages)), np.float32)
    for batch_indices in batched(
        range(len(packed_landmarks)), 4 * _PASSAGES_PER_MATMUL
    ):
        basis = _normalize_rows(
            [
                np.unpackbits(np.frombuffer(packed_landmarks[i], np.uint8))
                for i in batch_indices
            ]
        )
        weights += basis.T @ coefficients[list(batch_indices)].astype(np.float32)
    mean_scores = ((moments * coefficients).sum(axis=0) / list(counts.values())).clip(
        0, 1
    )
    return LanguageModel(kernel, languages, weights, tuple(mean_scores.tolist()))


def _sample_examples(
    labelled_df: DataFrame, max_per_language: int, kernel: SpectrumKernel
) -> DataFrame:
    """Sample examples with their ``lang``, 1-based rank within the language (``place``) and bit-packed ``presence``."""
    spark = labelled_df.sparkSession
    valid_df = labelled_df.select(col("lang").cast("string"), "text").where(
        col("lang").isNotNull() & _has_letter()
    )
    hashed_df = valid_df.withColumn("draw", uniform("text"))
    counts = (
        hashed_df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    # Downsample map-side so that each language's window partition gets only slightly more rows than it keeps.
    rates = [
        (lang, (1.25 * max_per_language + 30) / max(count, 1)) for lang, count in counts
    ]
    with_rates_df = hashed_df.join(
        create_broadcast_table(
            spark, rates, pa.schema({"lang": pa.string(), "rate": pa.float64()})
        ),
        "lang",
    )

    def pack_presence(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.packbits(kernel.presence(text)).tobytes()
                for text in texts.to_pylist()
            ],
            pa.binary(),
        )

    return (
        with_rates_df.where(col("draw") < col("rate"))
        .select(
            "lang",
            "draw",
            make_text_udf(spark, pack_presence, pa.binary())("text").alias("presence"),
        )
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(col("place") <= max_per_language)
    )


def _normal_equations(
    examples_df: DataFrame, landmarks: list[bytes], languages: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``K.T @ K`` and ``K.T @ Y`` for the example-landmark kernel matrix ``K`` and one-hot targets ``Y``."""
    broadcast_landmarks = examples_df.sparkSession.sparkContext.broadcast(landmarks)
    shape = (len(landmarks), len(landmarks) + len(languages))
    schema = pa.schema({"cell": pa.int64(), "value": pa.float64()})

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kernels = np.vstack(
                [
                    _landmark_kernels(chunk.to_pylist(), broadcast_landmarks.value)
                    for chunk in iter_slices(batch["presence"])
                ]
            )
            targets = [
                [lang == language for language in languages]
                for lang in batch["lang"].to_pylist()
            ]
            sums = kernels.T @ np.hstack([kernels, targets])
            yield pa.record_batch([np.arange(sums.size), sums.ravel()], schema)

    cell_sums_df = (
        map_batches(
            examples_df.select("lang", "presence"), compute_partial_sums, schema
        )
        .groupBy("cell")
        .sum("value")
    )
    totals = cell_sums_df.toArrow().sort_by("cell").column(1).to_numpy().reshape(shape)
    return totals[:, : len(landmarks)], totals[:, len(landmarks) :]


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and a ``score`` in [0, 1] for each full text, without a shuffle.

    Null texts and texts with no letters get ``und`` and 0. Ties are broken by language name. Each input row produces
    one output row, with no truncation or deduplication, so empty input gives empty output. Existing columns with the
    same names are overwritten.
    """
    return with_struct_fields(
        docs_df, _prediction(docs_df, model, text), PREDICTION_TYPE
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.25,
) -> DataFrame:
    """Return the unmodified rows whose ``text`` is in a ``wanted`` language (by default, any the model was fitted on).

    A text must score at least ``min_score`` times its language's mean training score. A model with no languages has no
    basis for rejecting any, so by default it keeps every text that contains a letter.
    """
    if wanted is None and not model.languages:
        return docs_df.where(_has_letter())
    prediction = _prediction(docs_df, model, "text")
    mean_scores = zip(model.languages, model.usual_scores, strict=True)
    thresholds = {
        lang: min_score * mean_score
        for lang, mean_score in mean_scores
        if wanted is None or lang in wanted
    }
    threshold_map = map_from_arrays(
        lit(list(thresholds)).cast("array<string>"), lit(list(thresholds.values()))
    )
    return docs_df.where(
        prediction["score"] >= try_element_at(threshold_map, prediction["lang_pred"])
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _prediction(docs_df: DataFrame, model: LanguageModel, text: str) -> Column:
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    return make_text_udf(
        docs_df.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        PREDICTION_TYPE,
    )(text)
