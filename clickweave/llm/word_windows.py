"""Word positions and window hashes for batches of texts, vectorised with numpy.

Words are runs of characters other than ASCII white space (blank, tab, line feed,
vertical tab, form feed, carriage return). A window is a run of consecutive words of
one text, read as those words joined by one blank.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

STEP = 0x9E3779B97F4A7C15  # odd, so every power has an inverse modulo 2**64
CHUNK_BYTES = 4 << 20


class Words(NamedTuple):
    """The words of several texts, one after the other."""

    data: np.ndarray  # bytes of all words, each followed by one blank
    start: np.ndarray  # byte offset of each word
    end: np.ndarray  # byte offset just after each word
    first: np.ndarray  # index of each text's first word, and at last the number of words

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def word_table(texts: Iterable[str | None]) -> Words:
    """Words of each text; a missing text has none."""
    parts = [b" ".join((t or "").encode("utf-8", "surrogatepass").split()) for t in texts]
    counts = [p.count(b" ") + 1 if p else 0 for p in parts]
    data = np.frombuffer(b"".join(p + b" " for p in parts if p), dtype=np.uint8)
    end = np.flatnonzero(data == 32)
    start = np.concatenate([[0], end[:-1] + 1]) if len(end) else end
    return Words(data, start, end, np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]))


@lru_cache(maxsize=4)
def _byte_values(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, STEP, dtype=np.uint64)
    down = np.full(size, pow(STEP, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class WindowHasher:
    """Hashes of any byte span of a word table from one running sum over its bytes."""

    def __init__(self, words: Words, seed: int = 1):
        self.words = words
        room = 1 << max(16, int(len(words.data)).bit_length())
        up, self._down = _powers(room)
        self._sum = np.zeros(len(words.data) + 1, dtype=np.uint64)
        np.cumsum(_byte_values(seed)[words.data] * up[: len(words.data)], out=self._sum[1:])

    def windows(self, length: int, at: np.ndarray | None = None) -> np.ndarray:
        """Hash of the window of `length` words at each word, or at the words `at`.

        Windows that would leave the table are left out; a caller masks those that
        cross from one text to the next (see `window_starts`).
        """
        w = self.words
        if at is None:
            at = np.arange(max(0, len(w.start) - length + 1))
        start, end = w.start[at], w.end[at + length - 1]
        return mix((self._sum[end] - self._sum[start]) * self._down[start])


def window_starts(words: Words, length: int) -> np.ndarray:
    """Indexes of the words at which a whole window of one text begins."""
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.start))
    return np.flatnonzero(left >= length)


def chunks(sizes: Iterable[int], limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of rows whose sizes sum to about `limit`; a larger row stands alone."""
    begin = total = stop = 0
    for at, size in enumerate(sizes):
        if at > begin and total + size > limit:
            yield slice(begin, at)
            begin, total = at, 0
        total, stop = total + size, at + 1
    if stop > begin:
        yield slice(begin, stop)
