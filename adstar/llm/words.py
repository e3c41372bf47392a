"""Words and word shingles of whole texts, as 64-bit hashes in numpy arrays.

A corpus repeats its words, so anything that depends on a word alone is computed
once per worker and kept in a :class:`WordTable` of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash

#: Words in each of the two generations that a worker remembers (some tens of megabytes).
WORD_TABLE_SIZE = 200_000
#: Longer words are computed each time they occur instead of being remembered.
LONGEST_KEPT = 100
#: Characters of text handled at a time; a longer text is handled on its own.
SLICE_CHARS = 4_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLY = np.uint64(0xD6E8FEB86659FD93)


class WordTable(dict):
    """``table[word]`` computes ``value(word)`` once.

    A full table becomes the older generation, from which words that occur again are
    taken back, so frequent words stay and the memory has a bound.
    """

    def __init__(self, value: Callable, size: int = WORD_TABLE_SIZE):
        super().__init__()
        self.value, self.size = value, size
        self.older: dict = {}

    def __missing__(self, word):
        found = self.older.get(word)
        if found is None:
            found = self.value(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found


def slices(texts: list[str | None], most_chars: int = SLICE_CHARS) -> Iterator[slice]:
    """Consecutive slices of ``texts`` with about ``most_chars`` characters each."""
    start = chars = 0
    for i, text in enumerate(texts):
        if chars and chars + len(text or "") > most_chars:
            yield slice(start, i)
            start, chars = i, 0
        chars += len(text or "")
    if start < len(texts):
        yield slice(start, len(texts))


def in_slices(batches: Iterator[pd.DataFrame], column: str = "text") -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in frames of bounded text size, missing texts as ''."""
    for batch in batches:
        batch = batch.assign(**{column: batch[column].fillna("").astype(object)})
        for part in slices(batch[column].tolist()):
            yield batch.iloc[part].reset_index(drop=True)


def ascii_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


def plain_word_hash(word: bytes) -> int:
    """Hash of a word without case and punctuation; 0 for a token that has neither letter nor digit."""
    plain = "".join(c for c in word.decode("utf-8", "surrogatepass").lower() if c.isalnum())
    return (xxhash.xxh3_64_intdigest(plain.encode("utf-8", "surrogatepass")) or 1) if plain else 0


def hashes(words: list[bytes], table: WordTable) -> np.ndarray:
    return np.fromiter(map(table.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLY
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLY
    return values ^ (values >> np.uint64(32))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words; fewer words make one shingle of them all."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    found = words[:count].copy()
    for k in range(1, size):
        found = mixed(found * _MIX + words[k:k + count])
    return found
