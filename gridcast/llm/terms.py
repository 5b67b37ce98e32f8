"""Hashed terms of texts: words and the first letters of longer words.

A word here is a run of letters and digits, in any script, with A-Z lower-cased.
The first four and five bytes of a longer word are terms too, so inflected and
compounded forms share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gridcast.llm.words import WordHasher, mix

NOT_IN_WORDS = bytes(c for c in range(128) if not chr(c).isalnum())
PREFIXES = (4, 5)


def document_terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the hashes of its terms, repeats included."""
    hasher = WordHasher(lower=True, cut=NOT_IN_WORDS)
    for words in hasher.of(texts):
        kinds = [words.hashes]
        for n in PREFIXES:
            heads = hasher.spans(words.data, words.starts, np.minimum(words.starts + n, words.ends))
            kinds.append(np.where(words.ends - words.starts > n, mix(heads + np.uint64(n)), np.uint64(0)))
        terms = np.stack(kinds, axis=1)
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            found = terms[a:b].reshape(-1)
            yield found[found != 0]


class Vocabulary:
    """Numbers of known terms, for many lookups of mostly unknown ones."""

    def __init__(self, terms: np.ndarray):
        self.terms, self.maybe = np.sort(terms), np.zeros(1 << 20, bool)
        self.maybe[self.terms & np.uint64(len(self.maybe) - 1)] = True

    def numbers(self, found: np.ndarray) -> np.ndarray:
        """The distinct numbers of the known terms among ``found``."""
        found = found[self.maybe[found & np.uint64(len(self.maybe) - 1)]]
        if not len(self.terms) or not len(found):
            return np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)
        return np.unique(at[self.terms[at] == found])
