"""MinHash signatures of word shingles, with Bayesian candidate pruning and exact verification of the remaining pairs.

Pruning uses BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from shelfwatch.llm.support.words import Words

# Signatures keep 16 bits of each minimum. Collisions only make pruning slightly more conservative.
VALUE = np.dtype("<u2")

_VALUES_PER_COMPARISON = 16
_SHINGLES_PER_STEP = 1024
_COLUMNS_PER_MATMUL = 4096
_PAIRS_PER_STEP = 1 << 14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    A pair is a candidate if its signatures agree on all ``rows`` values in any of the LSH ``bands``. A candidate is
    pruned once its posterior probability of meeting the threshold falls below ``tolerance``. With the defaults, the
    false negative rate is about 4e-6 for a pair exactly at the threshold and 1e-8 for a pair at 0.85.
    """

    width: int = 5
    threshold: float = 0.8
    rows: int = 5
    tolerance: float = 1e-7
    band_miss: float = 4e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and min(self.width, self.rows) >= 1
        ):
            raise ValueError(f"{self} is not a possible similarity")

    @cached_property
    def bands(self) -> int:
        """The number of bands needed to keep the miss probability for a pair at the threshold within ``band_miss``."""
        if self.threshold == 1:
            return 1
        return math.ceil(
            math.log(self.band_miss) / math.log1p(-self.threshold**self.rows)
        )

    def least_matches(self, n_compared: int) -> int:
        """Return the minimum number of matches among ``n_compared`` values for a pair to remain a candidate.

        Under a uniform prior, ``m`` matches of ``n`` give the posterior Beta(m + 1, n - m + 1). Its mass above the
        threshold equals the CDF of Binomial(n + 1, threshold) at ``m``.
        """
        p = Fraction(str(self.threshold))
        trials = n_compared + 1
        pmf = (
            math.comb(trials, m) * p**m * (1 - p) ** (trials - m) for m in range(trials)
        )
        return next(
            (
                m
                for m, posterior in enumerate(accumulate(pmf))
                if posterior >= self.tolerance
            ),
            n_compared,
        )

    def shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of 64-bit shingle hashes, and each text's start offset plus the final end offset."""
        words = Words.split(texts).padded(self.width)
        vocabulary = [
            *words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False),
            b" ",
        ]
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.ids
        ]
        starts = words.window_starts(self.width)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.width):
            hashes = (
                hashes ^ hashes >> 29 ^ word_hashes[starts + offset]
            ) * _HASH_MULTIPLIER
        return hashes, np.searchsorted(starts, words.borders())

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return the MinHash signature of each full text as bytes, or null if the text has no words."""
        hashes, offsets = self.shingle_hashes(texts)
        shingles = (hashes >> 32).astype(np.uint32)
        return pa.array(
            [self._signature(shingles[start:end]) for start, end in pairwise(offsets)],
            pa.binary(),
        )

    def plausible(
        self, signatures: np.ndarray, candidates: np.ndarray, band: int
    ) -> np.ndarray:
        """Filter a boolean matrix of pairs colliding in ``band`` to those with no earlier collision that pass pruning.

        Matrix rows correspond to the leading signatures and columns to the trailing ones.
        """
        keep_mask = np.zeros_like(candidates)
        left_sigs = signatures[: candidates.shape[0]]
        right_sigs = signatures[-candidates.shape[1] :]
        pairs = np.argwhere(candidates)
        for start in range(0, len(pairs), _PAIRS_PER_STEP):
            left, right = self._new_in_band(
                left_sigs, right_sigs, *pairs[start : start + _PAIRS_PER_STEP].T, band
            )
            matches = np.zeros(len(left), np.int64)
            for chunk, min_matches in self._looks:
                matches += np.count_nonzero(
                    left_sigs[left, chunk] == right_sigs[right, chunk], axis=1
                )
                is_candidate = matches >= min_matches
                left = left[is_candidate]
                right = right[is_candidate]
                matches = matches[is_candidate]
                if not len(left):
                    break
            keep_mask[left, right] = True
        return keep_mask

    def linked(self, texts: pa.Array, shape: tuple[int, int]) -> np.ndarray:
        """Return a mask of pairs meeting the threshold between the first ``shape[0]`` and last ``shape[1]`` texts.

        The comparison is exact: it uses the words rather than their hashes.
        """
        shingles, text_ids = self._shingle_sets(texts)
        sizes = np.bincount(text_ids, minlength=len(texts))
        overlap = _intersection_sizes(shingles, text_ids, len(texts), shape)
        return (
            overlap / (sizes[: shape[0], None] + sizes[-shape[1] :] - overlap)
            >= self.threshold
        )

    def linked_variants(
        self, differences: pa.ListArray, sizes: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Compute ``linked`` from each text's shingle count and its symmetric difference from a shared consensus set.

        Two texts differ in a shingle if and only if exactly one of them differs from the consensus in that shingle.
        """
        shingles = differences.flatten().dictionary_encode().indices.to_numpy()
        order = np.argsort(shingles)
        lengths = differences.value_lengths().to_numpy()
        text_ids = np.repeat(np.arange(len(sizes)), lengths)[order]
        overlap = _intersection_sizes(shingles[order], text_ids, len(sizes), shape)
        total_size, diff_size = (
            np.add.outer(counts[: shape[0]], counts[-shape[1] :])
            for counts in (sizes, lengths)
        )
        diff_size = diff_size - 2 * overlap
        return (total_size - diff_size) / (total_size + diff_size) >= self.threshold

    def near_consensus(self, texts: pa.Array, votes: np.ndarray) -> np.ndarray:
        """Flag texts close enough to the majority-vote shingle set that any two of them are guaranteed to match.

        Two texts with ``a`` and ``b`` of the ``n`` consensus shingles share at least ``a + b - n``. This meets the
        threshold if each text independently accounts for its half of the overlap required by their sizes.
        """
        shingles, text_ids = self._shingle_sets(texts)
        in_consensus = 2 * np.bincount(shingles, votes[text_ids]) > np.count_nonzero(
            votes
        )
        sizes, overlap = (
            np.bincount(text_ids, weights, len(texts))
            for weights in (None, in_consensus[shingles])
        )
        return (1 + self.threshold) * (
            2 * overlap - np.count_nonzero(in_consensus)
        ) > 2 * self.threshold * sizes + 1e-3

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (shingle ID, text index) pairs as parallel arrays, sorted by shingle ID."""
        words = Words.split(texts).padded(self.width)
        starts, shingle_ids = words.windows(self.width)
        packed_keys = np.sort(
            shingle_ids.astype(np.int64) * len(texts) + words.owners[starts]
        )
        return np.divmod(packed_keys[np.diff(packed_keys, prepend=-1) != 0], len(texts))

    def _new_in_band(
        self,
        left_sigs: np.ndarray,
        right_sigs: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        band: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that do not collide in any earlier band."""
        if band == 0:
            return left, right
        earlier = slice(band * self.rows)
        is_equal = (left_sigs[left, earlier] == right_sigs[right, earlier]).reshape(
            len(left), band, self.rows
        )
        is_new = ~np.logical_and.reduce(
            [is_equal[..., row] for row in range(self.rows)]
        ).any(axis=1)
        return left[is_new], right[is_new]

    @cached_property
    def _looks(self) -> list[tuple[slice, int]]:
        """The signature slices to compare in order, each with the minimum cumulative match count at its end."""
        offsets = [
            *range(0, self.bands * self.rows, _VALUES_PER_COMPARISON),
            self.bands * self.rows,
        ]
        return [
            (slice(start, end), self.least_matches(end))
            for start, end in pairwise(offsets)
        ]

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Odd multipliers, each defining a permutation of the 32-bit hashes."""
        return np.uint32(
            [
                [xxhash.xxh32_intdigest(b"", seed) | 1]
                for seed in range(self.bands * self.rows)
            ]
        )

    def _signature(self, shingles: np.ndarray) -> bytes | None:
        starts = range(0, len(shingles), _SHINGLES_PER_STEP)
        minima = [
            (self._multipliers * shingles[start : start + _SHINGLES_PER_STEP]).min(
                axis=1
            )
            for start in starts
        ]
        return np.minimum.reduce(minima).astype(VALUE).tobytes() if minima else None


def _intersection_sizes(
    shingles: np.ndarray, set_ids: np.ndarray, n_sets: int, shape: tuple[int, int]
) -> np.ndarray:
    """Count the sorted ``shingles`` shared by each leading and trailing set, using incidence matrix products."""
    is_shared = np.bincount(shingles) > 1
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    set_ids = set_ids[is_shared[shingles]]
    n_columns = np.count_nonzero(is_shared)
    overlap = np.zeros(shape, np.int64)
    for start in range(0, n_columns, _COLUMNS_PER_MATMUL):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_MATMUL]))
        incidence = np.zeros(
            (n_sets, min(n_columns - start, _COLUMNS_PER_MATMUL)), np.float32
        )
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        overlap += (incidence[: shape[0]] @ incidence[-shape[1] :].T).astype(np.int64)
    return overlap
