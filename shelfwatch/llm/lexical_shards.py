"""Executor-side shard operations for the lexical index: building postings, intersecting them and evaluating queries.

A shard's documents are its *rows*, numbered from 0. A term's ``occurrences`` are ascending 16-bit row indices, one
per occurrence. A *tile* holds the data that one block of queries needs from one shard: one row with the shard's
``doc_ids`` and ``lengths``, one row per term, and one row per precomputed term pair.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import floor, log

from shelfwatch.llm.pair_bounds import PairPostings, TermPostings
from shelfwatch.llm.support.tasks import iter_slices
from shelfwatch.llm.support.words import (
    Words,
    from_bytes,
    lengths_to_offsets,
    get_utf8_buffers,
)

_INT64_LIST = pa.list_(pa.int64())
POSTINGS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "n_docs": pa.int64(),
        "occurrences": pa.binary(),
        "doc_ids": _INT64_LIST,
        "lengths": _INT64_LIST,
    }
)
PAIRS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "partner": pa.string(),
        "n_docs": pa.int64(),
        "joint_maximum": pa.int64(),
        "head": _INT64_LIST,
    }
)
HITS_SCHEMA = pa.schema(dict.fromkeys(["query", "doc_id", "score"], pa.int64()))

_ROW_DTYPE = np.dtype("<u2")
_MAX_ROWS = 1 << 16
# Lowercase ASCII letters, keep digits and non-ASCII bytes, and treat everything else as a term delimiter.
_FOLDED_BYTES = np.uint8(
    [
        b if b > 0x7F else ord(chr(b).lower() if chr(b).isalnum() else " ")
        for b in range(256)
    ]
)


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores do not depend on the order in which terms are summed.

    ``k1`` is scaled by 10 and ``b`` by 100. ``n_docs`` is the number of documents with at least one term, and
    ``n_terms`` is their total length in terms.
    """

    k1: int
    b: int
    n_docs: int
    n_terms: int

    def weight(self, doc_freq: Column) -> Column:
        """Return a term's inverse document frequency, scaled by 1,000."""
        return floor(1000 * log((2 * self.n_docs + 2) / (2 * doc_freq + 1)))

    def saturation(
        self, term_freqs: np.ndarray, row_indices: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the length-normalized term frequency saturation for each posting, scaled by 1,000,000."""
        norms = (
            100
            - self.b
            + doc_lengths.astype(object) * (self.b * self.n_docs) // self.n_terms
        ).astype(np.int64)
        return (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + self.k1 * norms[row_indices])
        )


def split_terms(texts: pa.Array) -> Words:
    """Tokenize texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A to Z."""
    data, offsets = get_utf8_buffers(texts)
    return Words.split(from_bytes(pa.string(), _FOLDED_BYTES[data], offsets))


def distinct_terms(texts: pa.Array) -> pa.ListArray:
    """Return the distinct terms of each text."""
    words = split_terms(texts)
    text_indices, term_ids = np.divmod(
        np.unique(words.owners << 32 | words.ids), 1 << 32
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), words.distinct.take(term_ids)
    )


def invert(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Shard documents and yield ``POSTINGS_SCHEMA`` batches. A shard's id is its first document's ``number``."""
    for batch in batches:
        offset = 0
        for chunk_start in range(0, len(batch), _MAX_ROWS):
            for texts in iter_slices(
                batch["text"][chunk_start : chunk_start + _MAX_ROWS], shard_bytes
            ):
                shard_id = batch["number"][offset].as_py()
                words = split_terms(texts)
                doc_metadata = {
                    "doc_ids": batch["doc_id"][offset : offset + len(texts)],
                    "lengths": np.diff(words.borders()),
                }
                yield pa.RecordBatch.from_pylist(
                    [{"shard": shard_id, **doc_metadata}], POSTINGS_SCHEMA
                )
                yield _build_postings(shard_id, words)
                offset += len(texts)


def intersect_tile(
    scoring: Bm25, head_length: int, tile: pa.RecordBatch
) -> pa.RecordBatch | None:
    """Intersect each term's postings with those of its ``partners`` in the shard, returning ``PAIRS_SCHEMA`` rows."""
    terms, postings = _open(scoring, tile)
    term_to_index = _slots(terms)
    shard_id = tile["shard"][0].as_py()
    rows = [
        (
            shard_id,
            term,
            partner,
            *postings.intersect(
                term_to_index[term], term_to_index[partner], head_length
            ),
        )
        for term, partners in zip(
            term_to_index, terms["partners"].to_pylist(), strict=True
        )
        for partner in partners
        if partner in term_to_index
    ]
    return (
        pa.record_batch(list(map(list, zip(*rows, strict=True))), PAIRS_SCHEMA)
        if rows
        else None
    )


def search_tile(scoring: Bm25, k: int, tile: pa.RecordBatch) -> pa.RecordBatch | None:
    """Return the shard's top hits as ``HITS_SCHEMA`` rows for each query in the tile's ``queries`` column."""
    terms, postings = _open(scoring, tile)
    term_to_index = _slots(terms)
    stored_pairs = (
        tile.filter(tile["partner"].is_valid())
        .select(PAIRS_SCHEMA.names[1:])
        .to_pydict()
    )
    pairs = {
        (term_to_index[a], term_to_index[b]): PairPostings(*pair)
        for a, b, *pair in zip(*stored_pairs.values(), strict=True)
    }
    terms_by_query = defaultdict(list)
    for term_index, query_ids in enumerate(terms["queries"].to_pylist()):
        for query_id in query_ids:
            terms_by_query[query_id].append(term_index)
    if not terms_by_query:
        return None
    doc_ids, scores = zip(
        *(
            postings.search(query_terms, pairs, k)
            for query_terms in terms_by_query.values()
        ),
        strict=True,
    )
    hit_query_ids = np.repeat(list(terms_by_query), list(map(len, doc_ids)))
    return pa.record_batch(
        [hit_query_ids, np.concatenate(doc_ids), np.concatenate(scores)], HITS_SCHEMA
    )


def _build_postings(shard_id: int, words: Words) -> pa.RecordBatch:
    term_row_keys = words.ids.astype(np.int64) * _MAX_ROWS + words.owners
    n_terms = len(words.distinct)
    term_row_keys.sort()
    doc_freqs = np.bincount(
        term_row_keys[np.diff(term_row_keys, prepend=-1) != 0] // _MAX_ROWS,
        minlength=n_terms,
    )
    offsets = (
        lengths_to_offsets(np.bincount(words.ids, minlength=n_terms))
        * _ROW_DTYPE.itemsize
    )
    occurrences = from_bytes(pa.binary(), term_row_keys.astype(_ROW_DTYPE), offsets)
    null_lists = pa.nulls(n_terms, _INT64_LIST)
    columns = [
        np.full(n_terms, shard_id),
        words.distinct,
        doc_freqs,
        occurrences,
        null_lists,
        null_lists,
    ]
    return pa.record_batch(columns, POSTINGS_SCHEMA).filter(doc_freqs > 0)


def _open(scoring: Bm25, tile: pa.RecordBatch) -> tuple[pa.RecordBatch, TermPostings]:
    """Decode a tile into its terms, sorted rarest first, and their scored postings."""
    doc_metadata = tile.filter(tile["doc_ids"].is_valid())
    doc_ids, doc_lengths = (
        doc_metadata[name].flatten().to_numpy() for name in ("doc_ids", "lengths")
    )
    terms = tile.filter(tile["occurrences"].is_valid()).sort_by(
        [("weight", "descending"), ("term", "ascending")]
    )
    counts = pc.binary_length(terms["occurrences"]).to_numpy() // _ROW_DTYPE.itemsize
    term_row_keys = np.repeat(
        np.arange(len(terms)) * _MAX_ROWS, counts
    ) + get_utf8_buffers(terms["occurrences"])[0].view(_ROW_DTYPE)
    run_starts = np.flatnonzero(np.diff(term_row_keys, prepend=-1))
    term_indices, row_indices = np.divmod(term_row_keys[run_starts], _MAX_ROWS)
    saturation = scoring.saturation(
        np.diff(run_starts, append=len(term_row_keys)), row_indices, doc_lengths
    )
    return terms, TermPostings(
        doc_ids,
        term_indices,
        row_indices,
        terms["weight"].to_numpy()[term_indices] * saturation,
    )


def _slots(terms: pa.RecordBatch) -> dict[str, int]:
    return {term: index for index, term in enumerate(terms["term"].to_pylist())}
