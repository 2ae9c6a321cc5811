"""Line-level features for the quality rules. Texts are split on U+000A, and lines with no words are ignored."""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwatch.llm.support.words import (
    Words,
    factorize_pairs,
    lengths_to_offsets,
    get_utf8_buffers,
)

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

# Word count of a full sentence. The length feature is capped here because extra words add no signal.
_SENTENCE_WORDS = 20
# Sentence-ending punctuation in Latin, Chinese, Japanese, Arabic and Devanagari scripts, plus optional closing quotes.
_SENTENCE_END = r"[.!?…。！？؟।][\"'”’»)\]]*\s*$"
# Match legal and website boilerplate as it appears in notices, but not mentions of the same phrases in prose.
_CLAUSE_START = r"(^\W*|[.!|·•] *)"
_CLAUSE_END = r" *($|[.!|·•»→])"
_NOTICE_PATTERN = "|".join(
    [
        r"^\W*©|(©|\(c\)|copyright) *(©|\(c\)|(19|20)\d\d)|(^\W*|\W )all rights reserved",
        rf"{_CLAUSE_START}(this \w+ is )?licensed under|license-identifier:|^\W*lorem ipsum dolor",
        rf"{_CLAUSE_START}((we|(this|our) (web)?site) uses? cookies|accept (all )?cookies)",
        rf"{_CLAUSE_START}(please )?(sign (in|up)|log in|subscribe|click here|read more)\b",
        rf"{_CLAUSE_START}(privacy policy|terms of (use|service)){_CLAUSE_END}",
    ]
)


@dataclass(frozen=True)
class Lines:
    """The lines of a batch of texts, in order. Each metric is an array with one value per line."""

    texts: pa.Array
    owners: np.ndarray
    words: Words
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Split full texts into non-blank lines."""
        line_lists = pc.split_pattern(texts, "\n")
        lines = line_lists.flatten()
        has_word = pc.and_(pc.not_equal(lines, ""), pc.invert(pc.ascii_is_space(lines)))
        lines = lines.filter(has_word)
        text_indices = pc.list_parent_indices(line_lists).filter(has_word)
        return cls(lines, text_indices.to_numpy(), Words.split(lines), len(texts))

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum an integer line metric per text, or count the lines per text if ``values`` is omitted."""
        return np.bincount(self.owners, values, self.n_texts).astype(np.int64)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.words.borders())

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self._sum_over_words(pc.utf8_length(self.words.distinct))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        data, offsets = get_utf8_buffers(self.words.distinct)
        return self._sum_over_words(
            np.diff(lengths_to_offsets(np.isin(data, list(SYMBOLS)))[offsets])
        )

    @cached_property
    def is_duplicate(self) -> np.ndarray:
        """Whether each line duplicates an earlier line in the same text."""
        line_ids = factorize_pairs(
            self.owners, self.texts.dictionary_encode().indices.to_numpy()
        )
        return np.diff(np.maximum.accumulate(line_ids), prepend=-1) == 0

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words per line covered by an n-gram that repeats within the text. N-grams may span lines."""
        text_indices = self.owners[self.words.owners]
        words_by_text = replace(
            self.words,
            ids=factorize_pairs(text_indices, self.words.ids),
            owners=text_indices,
        )
        starts, ngram_ids = words_by_text.windows(REPEAT_WINDOW)
        repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        is_covered = np.zeros(len(text_indices), bool)
        for offset in range(REPEAT_WINDOW):
            is_covered[repeated_starts + offset] = True
        return np.bincount(self.words.owners[is_covered], minlength=len(self.owners))

    def features(self) -> dict[str, np.ndarray]:
        """Compute the per-line features, each in the range [0, 1]."""
        vocab, words = self.words.distinct, self.words
        is_adjacent_repeat = (np.diff(words.ids) == 0) & (np.diff(words.owners) == 0)
        is_all_caps = pc.and_(
            pc.utf8_is_upper(vocab), pc.greater(pc.utf8_length(vocab), 1)
        )
        is_notice = pc.match_substring_regex(
            self.texts, _NOTICE_PATTERN, ignore_case=True
        )
        return {
            "bias": np.ones(len(self.owners)),
            "length": np.minimum(self.n_words / _SENTENCE_WORDS, 1),
            "ends_sentence": np.asarray(
                pc.match_substring_regex(self.texts, _SENTENCE_END)
            ),
            "symbols": self.n_symbols / self.word_chars,
            "capitals": self._sum_over_words(is_all_caps) / self.n_words,
            "non_words": 1
            - self._sum_over_words(pc.match_substring_regex(vocab, r"\pL"))
            / self.n_words,
            "stutter": np.bincount(
                words.owners[1:][is_adjacent_repeat], minlength=len(self.owners)
            )
            / self.n_words,
            "repeated": self.n_repeat_words / self.n_words,
            "duplicate": self.is_duplicate,
            "notice": np.asarray(is_notice) & (self.n_words <= _SENTENCE_WORDS),
        }

    def _sum_over_words(self, values_by_word_id: pa.Array | np.ndarray) -> np.ndarray:
        return np.bincount(
            self.words.owners,
            np.asarray(values_by_word_id)[self.words.ids],
            len(self.owners),
        )
