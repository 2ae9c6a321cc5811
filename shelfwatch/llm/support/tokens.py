"""Tokenization with a word-level cache, so that each worker encodes a distinct word only once."""

import os
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, batched, chain, compress, count, groupby, pairwise
from operator import not_
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfwatch.llm.support.words import Words, lengths_to_offsets, get_utf8_buffers

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Each slice requires a full scan of the cache, so these slices are larger than the default.
TOKENIZER_SLICE_BYTES = 6 << 20
CACHE_BYTES = 48 << 20

_WORDS_PER_ARRAY = 4096
_WORDS_PER_ROW = 64
_PROBE_TEXT = "It's 12 o'clock, e.g. now.\n\n  Café,\tthé\xa0  (x) y!\n"
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenCache:
    """A cache of token ids by word. Evicts the least frequently used half when it exceeds ``max_bytes``."""

    def __init__(
        self,
        encode_sorted: Callable[[Iterable[str]], Iterable[list[int]]],
        max_bytes: int = CACHE_BYTES,
    ) -> None:
        self._encode_sorted = encode_sorted
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)
        self._uses = np.zeros(0, np.int32)

    def encode(self, words: Words) -> pa.ListArray:
        """Return the concatenated token ids of each text's words."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            keep = np.argsort(self._uses, kind="stable")[len(self._uses) // 2 :]
            self._words, self._ids, self._uses = (
                self._words.take(keep),
                self._ids.take(keep),
                self._uses[keep] - 1,
            )
        cache_indices = self._places(words.distinct.cast(pa.string()))
        self._uses[cache_indices] += 1
        ids_per_word = self._ids.take(cache_indices).take(words.ids)
        offsets = lengths_to_offsets(ids_per_word.value_lengths().to_numpy())[
            words.borders()
        ]
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids_per_word.flatten()
        )

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and inserting any cache misses."""
        cache_indices = np.full(len(distinct_words), -1)
        matches = pc.index_in(self._words, value_set=distinct_words)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(distinct_words.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        chunks = (
            new_words.slice(start, _WORDS_PER_ARRAY)
            for start in range(0, len(misses), _WORDS_PER_ARRAY)
        )
        encoded = batched(
            self._encode_sorted(chain.from_iterable(map(np.asarray, chunks))),
            _WORDS_PER_ARRAY,
        )
        ids = pa.concat_arrays(
            [self._ids, *(pa.array(batch, TOKEN_IDS_TYPE) for batch in encoded)]
        )
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        self._uses = np.pad(self._uses, (0, len(misses)))
        return cache_indices


class TextTokenizer:
    """A wrapper around a ``tokenizers`` tokenizer that encodes full texts without adding special tokens.

    The tokenizer must never merge a word with trailing whitespace, or a letter with a following comma or period.
    This holds for common byte-level and end-of-word-suffix vocabularies. A tokenizer that violates it on a probe
    text is rejected.
    """

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._word_ends = {
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        }
        self._memo = WordTokenCache(self._encode_words)
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].as_py()
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                "The tokenizer does not encode words independently of each other"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = get_utf8_buffers(texts)
        left, right = data[:-1], data[1:]
        is_space_boundary = ((right == ord(" ")) | (right == ord("\n"))) & (
            left > ord(" ")
        )
        is_punct_boundary = (
            ((right == ord(".")) | (right == ord(",")))
            & (left >= ord("a"))
            & (left <= ord("z"))
        )
        splits = np.flatnonzero(is_space_boundary | is_punct_boundary) + 1
        follows_space = np.isin(
            data[splits - 2].astype(np.int32) << 8 | data[splits - 1],
            _UNICODE_SPACE_SUFFIXES,
        )
        return self._memo.encode(Words.cut(data, offsets, splits[~follows_space]))

    def _encode_words(self, words: Iterable[str]) -> Iterable[list[int]]:
        for batch in batched(words, _WORDS_PER_ARRAY):
            use_fast = [
                bool(self._word_ends) and word[0] == " " and word[1:].isalpha()
                for word in batch
            ]
            fast = chain.from_iterable(
                map(
                    self._cut_at_word_ends,
                    batched(compress(batch, use_fast), _WORDS_PER_ROW),
                )
            )
            fallback = self._cut_at_offsets(compress(batch, map(not_, use_fast)))
            yield from [next(fast if flag else fallback) for flag in use_fast]

    def _cut_at_word_ends(self, words: Sequence[str]) -> Iterable[list[int]]:
        """Encode words and split at end-of-word tokens. Avoids offset tracking when each word has exactly one."""
        ids = self._tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )[0].ids
        ends = list(compress(count(1), map(self._word_ends.__contains__, ids)))
        if len(ends) != len(words):
            return self._cut_at_offsets(words)
        return [ids[start:end] for start, end in pairwise([0, *ends])]

    def _cut_at_offsets(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Encode words and split the token ids by character offset.

        Words whose boundaries survive concatenation are encoded in one call, which halves the tokenizer's work.
        """
        for can_concat, group in groupby(
            words, lambda word: word[0] in " \n" and not word[-1].isspace()
        ):
            for batch in batched(group, _WORDS_PER_ROW if can_concat else 1):
                encoding = self._tokenizer.encode(
                    "".join(batch), add_special_tokens=False
                )
                ids, spans = encoding.ids, encoding.offsets
                splits = [
                    bisect_left(spans, (offset,))
                    for offset in accumulate(map(len, batch[:-1]))
                ]
                yield from (
                    ids[start:end] for start, end in pairwise([0, *splits, len(ids)])
                )


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file's contents, so the file only needs to exist on the driver."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


@lru_cache(maxsize=1)
def worker_tokenizer(definition: bytes) -> TextTokenizer:
    """Return this worker process's tokenizer, whose word cache is reused across tasks."""
    return TextTokenizer(definition)
