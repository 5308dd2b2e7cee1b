"""Hashes of words and word runs as numpy arrays, equal in every process."""

from __future__ import annotations

import numpy as np
import xxhash

REMEMBERED_WORDS = 200_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hash of each word, remembered while a task process sees the same words again."""

    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[str]) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


WORDS = WordHashes()


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that close inputs get unrelated outputs."""
    values = (values ^ (values >> np.uint64(32))) * FACTOR
    values = (values ^ (values >> np.uint64(29))) * FACTOR
    return values ^ (values >> np.uint64(32))


CHAR_HASHES = mix(np.arange(1, 257, dtype=np.uint64))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, for words without spaces, computed for all their characters at once.

    It differs from `WordHashes` and suits texts with many rare words.
    """
    chars = np.frombuffer(b" ".join([*words, b""]), dtype=np.uint8)
    ends = np.flatnonzero(chars == 32)
    # Every character counts by a power of FACTOR for its place; dividing by that of a word's start leaves the word.
    powers = np.cumprod(np.full(len(chars), FACTOR))
    sums = np.cumsum(CHAR_HASHES[chars] * powers)[ends]
    sums[1:] -= sums[:-1].copy()
    inverse = np.cumprod(np.full(len(chars), pow(int(FACTOR), -1, 1 << 64), dtype=np.uint64))
    return sums * inverse[np.append(0, ends[:-1] + 1)]


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` words; a shorter text is one run, an empty one has none."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        total = total * FACTOR + words[i:len(words) - size + 1 + i]
    return mix(total)
