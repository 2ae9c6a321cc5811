"""Viterbi segmentation of sorted words, reusing forward scores across common prefixes.

The best segmentation of a prefix does not depend on what follows it. Sorted order is a depth-first traversal of the
words' trie, so all words can share one stack of forward entries. For each word, the stack is truncated to the prefix
shared with the previous word and then extended with the remaining characters.

A unigram model scores a path by the sum of its pieces' log probabilities. Byte-pair encoding (BPE) scores are merge
priorities, which cannot meaningfully be summed. However, the BPE segmentation is the only path on which every pair
of adjacent pieces is also the encoding of its own concatenation. The BPE lattice therefore scores transitions
instead: 0 for such a pair and negative infinity otherwise.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

# Subtracted from a unigram model's lowest piece score to score an unknown character.
UNKNOWN_PENALTY = 10.0

_TRANSITION_CACHE_SIZE = 1 << 17

# The score and last piece of the best path for a prefix.
Entry = tuple[float, str]


class Lattice(ABC):
    """Base class for segmenting words into vocabulary pieces. Any single character is also a valid piece."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._endings = {
            piece[start:] for piece in scores for start in range(len(piece))
        }

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the best segmentation of each word. Unsorted input gives the same result but is slower."""
        forward: list[Entry] = [(0.0, "")]
        previous = ""
        for word in sorted_words:
            prefix_length = 0
            min_length = min(len(word), len(previous))
            while (
                prefix_length < min_length
                and word[prefix_length] == previous[prefix_length]
            ):
                prefix_length += 1
            del forward[prefix_length + 1 :]
            for end in range(prefix_length + 1, len(word) + 1):
                forward.append(self._extend(forward, self._pieces_ending(word, end)))
            pieces, end = [], len(word)
            while end:
                pieces.append(forward[end][1])
                end -= len(pieces[-1])
            yield pieces[::-1]
            previous = word

    def _pieces_ending(self, word: str, end: int) -> list[str]:
        """Return the pieces that are suffixes of ``word[:end]``, longest first."""
        pieces = [word[end - 1]]
        for start in range(end - 2, -1, -1):
            suffix = word[start:end]
            if suffix in self._scores:
                pieces.append(suffix)
            elif suffix not in self._endings:
                break
        return pieces[::-1]

    @abstractmethod
    def _extend(self, forward: list[Entry], pieces: list[str]) -> Entry:
        """Compute the forward entry for the next prefix, which ends with one of ``pieces``."""


class UnigramLattice(Lattice):
    """Finds the most probable segmentation, breaking ties in favour of the longer last piece."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        super().__init__(scores)
        self._unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY

    def _extend(self, forward: list[Entry], pieces: list[str]) -> Entry:
        paths = (
            (forward[-len(piece)][0] + self._scores.get(piece, self._unknown), piece)
            for piece in pieces
        )
        return max(paths, key=lambda path: path[0])


class MergeLattice(Lattice):
    """Finds the segmentation produced by applying BPE merges in priority order, leftmost first."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        super().__init__(scores)
        self._may_follow = lru_cache(_TRANSITION_CACHE_SIZE)(self._stay_apart)

    def _extend(self, forward: list[Entry], pieces: list[str]) -> Entry:
        # Exactly one transition is valid, so the last candidate does not need to be checked.
        for piece in pieces[:-1]:
            if self._may_follow(forward[-len(piece)][1], piece):
                return 0.0, piece
        return 0.0, pieces[-1]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE encodes ``left + right`` as exactly these pieces. ``left`` is empty at a word's start."""
        symbols = list(left + right)
        while len(symbols) > 1:
            priorities = [
                self._scores.get(first + second, -math.inf)
                for first, second in pairwise(symbols)
            ]
            if (max_priority := max(priorities)) == -math.inf:
                break
            position = priorities.index(max_priority)
            symbols[position : position + 2] = [
                symbols[position] + symbols[position + 1]
            ]
        return symbols == ([left, right] if left else [right])
