"""MaxScore over one shard's inverted index (Turtle and Flood, "Query evaluation: strategies and optimizations", 1995).

Weights may be negative. Scores have the same type as the weights: 64-bit or Python integers. A term's upper bound is
its maximum contribution to any row's score. It is never negative, since the term contributes 0 to rows that lack it.
"""

from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

# Fraction of query terms, highest upper bound first, used to select the rows whose full scores seed the threshold.
_PROBE_SHARE = 0.3
_PROBES_PER_RESULT = 4


@dataclass(frozen=True)
class Postings:
    """A term's weights by row. Terms found in at least half the rows are stored densely, with ``rows`` set to None."""

    rows: np.ndarray | None
    weights: np.ndarray
    lowest: int
    highest: int

    @classmethod
    def of(cls, rows: np.ndarray, weights: np.ndarray, n_rows: int) -> "Postings":
        """Build a posting list. ``rows`` must be sorted in ascending order."""
        weight_range = int(weights.min(initial=0)), int(weights.max(initial=0))
        if 2 * len(rows) < n_rows:
            return cls(rows, weights, *weight_range)
        dense_weights = np.zeros(n_rows, weights.dtype)
        dense_weights[rows] = weights
        return cls(None, dense_weights, *weight_range)

    def traverse(self, scores: np.ndarray, query_weight: int) -> None:
        """Add the term's contribution to every row's score, in place."""
        scores[... if self.rows is None else self.rows] += query_weight * self.weights

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Return the term's weights for the given rows, or 0 where it is absent."""
        if self.rows is None:
            return self.weights[rows]
        positions = np.searchsorted(self.rows, rows).clip(max=len(self.rows) - 1)
        return self.weights[positions] * (self.rows[positions] == rows)


class ShardIndex:
    """Inverted index of sparse vectors with the given ``ids``. ``borders`` holds CSR offsets into terms and weights."""

    def __init__(
        self,
        ids: np.ndarray,
        borders: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        self._ids = ids
        self._borders = borders
        self._weights = weights
        order = np.argsort(terms, kind="stable")
        rows = np.repeat(np.arange(len(ids)), np.diff(borders))[order]
        vocabulary, starts = np.unique(terms[order], return_index=True)
        self._slots = {term: slot for slot, term in enumerate(vocabulary.tolist())}
        self._term_slots = np.searchsorted(vocabulary, terms)
        spans = pairwise([*starts, len(terms)])
        self._postings = [
            Postings.of(rows[start:end], weights[order[start:end]], len(ids))
            for start, end in spans
        ]

    def search(
        self, terms: list[int], weights: list[int], k: int, own_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` rows, excluding ``own_id`` and breaking ties by smallest ID."""
        query = {
            self._slots[term]: weight
            for term, weight in zip(terms, weights, strict=True)
            if term in self._slots
        }
        posting_lists = [
            (self._postings[slot], weight) for slot, weight in query.items()
        ]
        posting_lists.sort(key=_term_upper_bound, reverse=True)
        # Upper bound on the total contribution of the terms from each position onward.
        suffix_bounds = list(
            accumulate(map(_term_upper_bound, reversed(posting_lists)), initial=0)
        )[::-1]
        rows = np.flatnonzero(self._ids != own_id)
        scores = np.zeros(len(self._ids), self._weights.dtype)

        n_essential = round(_PROBE_SHARE * len(posting_lists))
        for postings, weight in posting_lists[:n_essential]:
            postings.traverse(scores, weight)
        threshold = self._threshold(query, rows, scores[rows], k)
        # The remaining terms are non-essential once their combined upper bound falls below the threshold.
        while (
            n_essential < len(posting_lists) and suffix_bounds[n_essential] >= threshold
        ):
            posting_lists[n_essential][0].traverse(
                scores, posting_lists[n_essential][1]
            )
            n_essential += 1

        scores = scores[rows]
        for position in range(n_essential, len(posting_lists) + 1):
            is_competitive = scores >= threshold - suffix_bounds[position]
            rows = rows[is_competitive]
            scores = scores[is_competitive]
            if position < len(posting_lists):
                scores += posting_lists[position][1] * posting_lists[position][0].probe(
                    rows
                )
        top_k = np.lexsort([self._ids[rows], -scores])[:k]
        return self._ids[rows[top_k]], scores[top_k]

    def _threshold(
        self,
        query: dict[int, int],
        rows: np.ndarray,
        partial_scores: np.ndarray,
        k: int,
    ) -> int:
        """Return the k-th best full score among the top rows by partial score, or the lowest if fewer than ``k``."""
        n_probes = min(_PROBES_PER_RESULT * k, len(rows))
        if not n_probes:
            return 0
        probe_rows = rows[np.argpartition(partial_scores, -n_probes)[-n_probes:]]
        lengths = self._borders[probe_rows + 1] - self._borders[probe_rows]
        entries = np.repeat(
            self._borders[probe_rows + 1] - np.cumsum(lengths), lengths
        ) + np.arange(lengths.sum())
        query_weights, full_scores = (
            np.zeros(size, self._weights.dtype)
            for size in (len(self._postings), n_probes)
        )
        query_weights[list(query)] = list(query.values())
        products = query_weights[self._term_slots[entries]] * self._weights[entries]
        np.add.at(full_scores, np.repeat(np.arange(n_probes), lengths), products)
        return int(np.sort(full_scores)[-k:][0])


def _term_upper_bound(term: tuple[Postings, int]) -> int:
    postings, weight = term
    return weight * (postings.highest if weight > 0 else postings.lowest)
