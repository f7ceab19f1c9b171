"""Words of a text: runs of characters other than ASCII white space.

The same rule is offered as native column expressions and, for Arrow tasks,
as 64-bit word hashes that agree between executors.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = r"[ \t-\r]"


def words(text: Column) -> Column:
    """Array of the words of ``text``; empty for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE + "+"), "")


def word_count(text: Column) -> Column:
    """Number of words as long; 0 for null."""
    return F.size(words(text)).cast("long")


class WordHashes(dict):
    """Maps word bytes to 64-bit hashes, computing each distinct word once."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive word hashes, in text order."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for i in range(1, width):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total ^= total >> np.uint64(32)
        total += hashes[i : i + count]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0x9E3779B97F4A7C15)
    total ^= total >> np.uint64(29)
    return total


def windows_of(texts: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Window hashes of several texts in one array, and how many each text has."""
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = np.maximum(sizes - width + 1, 0)
    if not counts.sum():
        return np.empty(0, np.uint64), counts
    every = window_hashes(np.concatenate(texts), width)
    starts = np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts), counts)
    return every[starts + np.arange(counts.sum())], counts
