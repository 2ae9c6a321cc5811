"""MaxScore over one shard's postings, using term-pair upper bounds.

MaxScore prunes a document once its partial score plus the upper bound of the remaining terms is below the k-th best
score. Summing per-term maxima gives a loose bound, since the top document for one term is rarely the top for the next
and often does not contain it. The intersection of two posting lists gives the pair's maximum combined contribution.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Number of top candidates to score fully per requested result when estimating the threshold.
_PROBES_PER_RESULT = 3
# Re-estimate the threshold each time the total length of the processed posting lists grows by this factor.
_SCAN_GROWTH_FACTOR = 8


class PairPostings(NamedTuple):
    """Summary of the documents containing both terms: count, maximum combined impact and top rows by that impact."""

    n_docs: int
    joint_maximum: int
    head: Sequence[int]


class TermPostings:
    """Postings with positive ``impacts``, sorted by ``terms`` and then ``rows``. Both use contiguous zero-based IDs."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        terms: np.ndarray,
        rows: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        self._doc_ids = doc_ids
        self._cells = terms * len(doc_ids) + rows
        self._impacts = impacts
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        self._lists = [
            (rows[start:end], impacts[start:end])
            for start, end in pairwise([*starts, len(terms)])
        ]
        self._maxima = np.maximum.reduceat(impacts, starts).tolist()

    def intersect(
        self, first_term: int, second_term: int, head_length: int
    ) -> PairPostings:
        """Intersect the posting lists of two terms. The rarer term should come first."""
        rows, first_impacts = self._lists[first_term]
        second_impacts = self.probe(second_term, rows)
        rows = rows[second_impacts > 0]
        joint_impacts = (first_impacts + second_impacts)[second_impacts > 0]
        top_indices = (-joint_impacts).argsort(kind="stable")[:head_length]
        return PairPostings(
            len(rows), int(joint_impacts.max(initial=0)), rows[top_indices].tolist()
        )

    def headroom(
        self, terms: Sequence[int], pairs: Mapping[tuple[int, int], PairPostings]
    ) -> list[int]:
        """Return a score upper bound for each suffix of the query, including the empty suffix.

        Each bound is the minimum-cost cover of the suffix by single terms and adjacent pairs found in ``pairs``.
        """
        bounds = [0, 0]
        for term, next_term in reversed(list(pairwise([*terms, None]))):
            bound = self._maxima[term] + bounds[-1]
            if pair := pairs.get((term, next_term)):
                bound = min(
                    bound,
                    max(pair.joint_maximum, self._maxima[term], self._maxima[next_term])
                    + bounds[-2],
                )
            bounds.append(bound)
        return bounds[:0:-1]

    def search(
        self,
        terms: Sequence[int],
        pairs: Mapping[tuple[int, int], PairPostings],
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` documents matching any of ``terms``, given rarest first."""
        suffix_bounds = self.headroom(terms, pairs)
        n_probes = _PROBES_PER_RESULT * k
        seed_rows = dict.fromkeys(
            row for pair in pairwise(terms) if pair in pairs for row in pairs[pair].head
        )
        threshold = self._threshold(
            terms, np.array(list(seed_rows)[:n_probes], np.int64), k
        )

        scores = np.zeros(len(self._doc_ids), np.int64)
        rows = np.arange(len(self._doc_ids))
        n_postings, next_refresh = 0, k
        for term, remaining_bound in zip(terms, suffix_bounds[1:], strict=True):
            # Fully scan essential lists, as well as any list no longer than the candidate set.
            if (length := len(self._lists[term][0])) <= len(rows):
                self.traverse(term, scores)
            else:
                scores[rows] += self.probe(term, rows)
            n_postings += length
            if n_postings >= next_refresh and len(rows) > n_probes:
                probe_rows = rows[scores[rows].argpartition(-n_probes)[-n_probes:]]
                threshold = max(threshold, self._threshold(terms, probe_rows, k))
                next_refresh = _SCAN_GROWTH_FACTOR * n_postings
            # The remaining terms are non-essential once their combined upper bound falls below the threshold.
            if remaining_bound < threshold:
                rows = rows[scores[rows] >= threshold - remaining_bound]
        top_k = rows[np.lexsort([self._doc_ids[rows], -scores[rows]])[:k]]
        return self._doc_ids[top_k], scores[top_k]

    def traverse(self, term: int, scores: np.ndarray) -> None:
        """Add all of a term's impacts to ``scores``, in place."""
        rows, impacts = self._lists[term]
        scores[rows] += impacts

    def probe(self, term: int, rows: np.ndarray) -> np.ndarray:
        """Return a term's impacts for the given rows, or 0 where it is absent."""
        return _look_up(*self._lists[term], rows)

    def _threshold(self, terms: Sequence[int], rows: np.ndarray, k: int) -> int:
        """Return a lower bound on result scores: the k-th best score of the given distinct rows, and at least 1."""
        if len(rows) < k:
            return 1
        packed_keys = np.array(terms)[:, None] * len(self._doc_ids) + np.sort(rows)
        return max(
            int(
                np.sort(_look_up(self._cells, self._impacts, packed_keys).sum(axis=0))[
                    -k
                ]
            ),
            1,
        )


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return the values for ``query_keys``, or 0 for missing keys. ``keys`` must be sorted."""
    positions = keys.searchsorted(query_keys)
    return values.take(positions, mode="clip") * (
        keys.take(positions, mode="clip") == query_keys
    )
