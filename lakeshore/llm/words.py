"""Words and word n-grams of Arrow text columns, hashed with numpy.

A word is a maximal run of ASCII letters, digits and non-ASCII characters,
after lower-casing A-Z.  All texts of a batch are hashed together: a word's
hash is a difference of two running polynomial sums, so no Python code runs
per word.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18  # text bytes hashed together; one longer text is a chunk of its own

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IN_WORD = np.zeros(256, dtype=bool)  # over lower-cased bytes
IN_WORD[ord("0"):ord("9") + 1] = IN_WORD[ord("a"):ord("z") + 1] = IN_WORD[128:] = True

BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(20240101).integers(1, 2**64, 256, dtype=np.uint64)


class _Powers:
    """Powers of BASE and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            for name, step in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                table = np.full(size, step, dtype=np.uint64)
                table[0] = 1
                setattr(self, name, np.cumprod(table, dtype=np.uint64))


_POWERS = _Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHasher:
    """Hashes of any spans of one sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray) -> None:
        _POWERS.reach(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * _POWERS.up[:len(codes)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _POWERS.down[starts])


@dataclass
class Words:
    """The words of a chunk of texts; ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray      # lower-cased UTF-8 bytes of all texts
    offsets: np.ndarray   # where each text starts in data, and its end
    starts: np.ndarray    # byte positions of words in data
    ends: np.ndarray
    first: np.ndarray
    hash_bytes: SpanHasher
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of n words, and the first n-gram of each text (one more at the end).

        A text with fewer words, but at least one, has its whole word run as its only n-gram.
        """
        counts = np.where(self.counts == 0, 0, np.maximum(self.counts - n + 1, 1))
        first = np.concatenate(([0], np.cumsum(counts)))
        starts = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], counts)
        ends = np.minimum(starts + n, np.repeat(self.first[1:], counts))
        return SpanHasher(self.hashes)(starts, ends), first


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Split a column into (first row, slice) parts of about ``limit`` bytes of text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    row = 0
    while row < len(texts):
        done = sizes[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        yield row, texts.slice(row, end - row)
        row = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, and where each text starts (and the last ends)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, places, values = texts.buffers()
    offsets = np.frombuffer(places, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array) -> Words:
    """Find and hash the words of a chunk of texts."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = IN_WORD[data]
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    hasher = SpanHasher(BYTE_CODES[data])
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hasher, hasher(starts, ends))
