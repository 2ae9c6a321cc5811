"""Dictionary-encoded words for batches of texts, so that only distinct words are processed individually."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their offsets, including the final end offset."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build a string or binary array from ``data`` and byte ``offsets`` into it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode pairs of non-negative 32-bit values as zero-based codes, in order of first appearance."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. ``ids`` indexes into ``distinct``; ``owners`` holds text indices."""

    distinct: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, discarding the whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = words.indices.to_numpy()
        text_indices = pc.list_parent_indices(word_lists).to_numpy()
        is_word = pc.binary_length(words.dictionary).to_numpy()[ids] > 0
        return cls(words.dictionary, ids[is_word], text_indices[is_word], len(texts))

    @classmethod
    def cut(
        cls, data: np.ndarray, text_offsets: np.ndarray, split_offsets: np.ndarray
    ) -> "Words":
        """Split the output of ``get_utf8_buffers`` at additional offsets, preserving every byte."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[split_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        counts = np.diff(np.searchsorted(word_offsets, text_offsets))
        text_indices = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        return cls(
            words.dictionary, words.indices.to_numpy(), text_indices, len(counts)
        )

    def borders(self) -> np.ndarray:
        """Return the offset of each text's first word, followed by the total word count."""
        return np.searchsorted(
            self.owners, np.arange(self.n_texts + 1, dtype=self.owners.dtype)
        )

    def padded(self, width: int) -> "Words":
        """Right-pad texts to at least ``width`` words with the id ``len(distinct)``, skipping texts with no words."""
        offsets = self.borders()
        counts = np.diff(offsets)
        text_indices = np.repeat(
            np.arange(self.n_texts),
            np.where(counts > 0, np.maximum(width - counts, 0), 0),
        )
        pad_positions = offsets[text_indices + 1]
        ids = np.insert(self.ids, pad_positions, len(self.distinct))
        return Words(
            self.distinct,
            ids,
            np.insert(self.owners, pad_positions, text_indices),
            self.n_texts,
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of all ``width``-word windows that lie within a single text."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``window_starts`` and an n-gram id per window. Ids are equal if and only if the words match."""
        ngram_ids, ngram_size = self.ids, 1
        while ngram_size < width:
            step = min(ngram_size, width - ngram_size)
            ngram_ids = factorize_pairs(ngram_ids[:-step], ngram_ids[step:])
            ngram_size = ngram_size + step
        starts = self.window_starts(width)
        return starts, ngram_ids[starts]
