"""Words and word shingles of whole texts as arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

from statlake.llm.batches import Remembered, worker_cache

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_HALF = np.uint64(32)


class WordHashes(Remembered):
    """Word -> 64-bit hash, remembered for the words a worker has met."""

    def __missing__(self, word: bytes) -> int:
        return self.remember(word, xxhash.xxh3_64_intdigest(word))


def hash_words(words: list[bytes]) -> np.ndarray:
    """The hash of each word."""
    hashes = worker_cache("word hashes", WordHashes)
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words between ASCII white space, A-Z lower-cased."""
    return hash_words(text.encode().lower().split())


def combine(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of equally long arrays, depending on their order."""
    total = np.full(len(parts[0]), len(parts), np.uint64)
    for part in parts:
        total = (total ^ part) * _ODD
        total ^= total >> _HALF
    total *= _MIX
    return total ^ (total >> _HALF)


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``size`` words.

    A shorter text has its whole sequence as its only shingle; one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    return np.unique(combine([words[i:len(words) - size + 1 + i] for i in range(size)]))
