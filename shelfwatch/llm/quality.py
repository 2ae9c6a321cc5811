"""Quality filtering by labelling each line of a document as content or boilerplate.

A linear-chain conditional random field (CRF) labels the lines, and a document is kept if enough of its characters are
in content lines. The CRF is trained on the corpus itself with weak supervision: seed rules label obvious prose and
obvious boilerplate, and leave the rest unlabelled. From these labels the CRF learns its feature weights and how
strongly neighbouring labels should influence ambiguous lines such as headings and list items.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode_outer, xxhash64

from shelfwatch.llm.chain_crf import ABSENT, OPEN, ChainCrf
from shelfwatch.llm.line_features import Lines
from shelfwatch.llm.support.tasks import make_text_udf, uniform, with_struct_fields
from shelfwatch.llm.support.words import lengths_to_offsets

BOILERPLATE, CONTENT = 0, 1
LINES_PER_CHAIN = 16

# Prior feature weights; positive values favour content. A weight is retained if the sample has no evidence for it.
PRIOR_WEIGHTS = {
    "bias": -0.5,
    "length": 3.0,
    "ends_sentence": 2.0,
    "symbols": -25.0,
    "capitals": -6.0,
    "non_words": -8.0,
    "stutter": -8.0,
    "repeated": -1.0,
    "duplicate": -5.0,
    "notice": -6.0,
}
PRIOR = ChainCrf(np.array(list(PRIOR_WEIGHTS.values())), 0.5 * np.eye(2))

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
QUALITY_RESULT_TYPE = pa.struct(
    dict.fromkeys(_COUNT_COLUMNS, pa.int64())
    | {
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "content_share": pa.float64(),
        "is_content": pa.list_(pa.bool_()),
    }
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents that are too short, too repetitive or too low in content share."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_content_share: float = 0.5

    def judge(self, texts: pa.Array, model: ChainCrf) -> pa.StructArray:
        """Evaluate each text and return a ``QUALITY_RESULT_TYPE`` struct for it."""
        lines = Lines.of(texts)
        metrics = (
            lines.n_words,
            lines.word_chars,
            lines.n_symbols,
            lines.is_duplicate,
            lines.n_repeat_words,
        )
        n_words, word_chars, _, _, n_repeat_words = counts = list(
            map(lines.per_text, metrics)
        )
        base_failed = (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )
        is_content = model.decode(_feature_matrix(lines.features()), lines.owners)
        content_share = lines.per_text(lines.word_chars * is_content) / np.maximum(
            word_chars, 1
        )
        labels = pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(lines.per_text()), pa.int32()), is_content
        )
        arrays = [
            *counts,
            base_failed,
            ~base_failed & (content_share >= self.min_content_share),
            content_share,
            labels,
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(QUALITY_RESULT_TYPE))


def fit_line_model(
    docs: DataFrame, max_chains: int = 3000, text_col: str = "text"
) -> ChainCrf:
    """Train the CRF on at most ``max_chains`` sequences of up to 16 lines, from a hash-based sample of the texts.

    Duplicate texts count once. Returns the prior if the sample contains no lines.
    """
    sample = docs.select(text_col).where(
        uniform(text_col) < max_chains / max(docs.count(), 1)
    )
    chains_udf = make_text_udf(
        docs.sparkSession, _training_chains, pa.list_(pa.binary())
    )
    chains = (
        sample.select(explode_outer(chains_udf(text_col)).alias("chain"))
        .dropna()
        .distinct()
    )
    sampled_chains = chains.orderBy(xxhash64("chain")).limit(max_chains).collect()
    if not sampled_chains:
        return PRIOR
    batch = np.zeros((len(sampled_chains), LINES_PER_CHAIN, 1 + len(PRIOR_WEIGHTS)))
    batch[..., 0] = ABSENT
    for padded_chain, (chain,) in zip(batch, sampled_chains, strict=True):
        lines = np.frombuffer(chain, np.float32).reshape(-1, batch.shape[-1])
        padded_chain[: len(lines)] = lines
    return PRIOR.fit(np.ascontiguousarray(batch[..., 1:]), batch[..., 0])


def evaluate_quality(
    docs: DataFrame,
    model: ChainCrf,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each document, without a shuffle.

    * ``n_words``, ``word_chars`` and ``n_symbols``: counts of words, their code points, and ``#*$%&|<>`` characters
    * ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line
    * ``n_repeat_words``: number of words covered by an 8-gram that occurs more than once in the text
    * ``base_failed`` and ``kept``: the results of applying ``rules``
    * ``is_content`` for each line containing a word, and ``content_share``: fraction of ``word_chars`` in content lines

    Null or empty text scores 0 on every metric and fails. Tied lines are labelled as content, and the content share
    threshold is inclusive. Each input row yields one output row, with no truncation or deduplication, so empty input
    gives empty output. Existing columns with the same names are overwritten.
    """
    return with_struct_fields(
        docs, _quality_result(docs, model, rules, text_col), QUALITY_RESULT_TYPE
    )


def filter_by_quality(
    docs: DataFrame, model: ChainCrf, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows whose ``text`` passes the quality rules, leaving their columns unchanged."""
    return docs.where(_quality_result(docs, model, rules, "text")["kept"])


def seed_labels(features: Mapping[str, np.ndarray]) -> np.ndarray:
    """Label unambiguous lines heuristically and leave the rest unlabelled (``OPEN``)."""
    noise = np.max(
        [
            4 * features["symbols"],
            features["capitals"],
            features["non_words"],
            features["stutter"],
        ],
        axis=0,
    )
    is_fragment = (features["length"] <= 0.15) & ~features["ends_sentence"]
    is_template = features["duplicate"] | features["notice"]
    is_prose = (features["length"] >= 1) | features["ends_sentence"] & (
        features["length"] >= 0.25
    )
    # An isolated fragment may be a heading, but a fragment between two others is treated as a menu item.
    in_menu = (
        is_fragment
        & np.append(False, is_fragment)[:-1]
        & np.append(is_fragment, False)[1:]
    )
    return np.select(
        [is_template | in_menu | (noise >= 0.4), is_prose & (noise <= 0.2)],
        [BOILERPLATE, CONTENT],
        OPEN,
    )


def _feature_matrix(features: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack([features[name] for name in PRIOR_WEIGHTS])


def _training_chains(texts: pa.Array) -> pa.ListArray:
    """Split each text into line sequences, each serialized as a matrix with one row of label and features per line."""
    lines = Lines.of(texts)
    features = lines.features()
    rows = np.column_stack([seed_labels(features), _feature_matrix(features)]).astype(
        np.float32
    )
    chains = [
        [
            doc_rows[start : start + LINES_PER_CHAIN].tobytes()
            for start in range(0, len(doc_rows), LINES_PER_CHAIN)
        ]
        for doc_rows in np.split(rows, lengths_to_offsets(lines.per_text()))[1:-1]
    ]
    return pa.array(chains, pa.list_(pa.binary()))


def _quality_result(
    docs: DataFrame, model: ChainCrf, rules: QualityRules, text_col: str
) -> Column:
    return make_text_udf(
        docs.sparkSession, lambda texts: rules.judge(texts, model), QUALITY_RESULT_TYPE
    )(text_col)
