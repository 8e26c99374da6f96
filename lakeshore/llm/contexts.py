"""Values in running text and the words around them.

A value is a given span or a run of characters without spaces, quotes, commas
or semicolons.  A context is a few words before it, after it or on both
sides, as a text that starts with MARK.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lakeshore.llm.words import SpanHasher, mix, words_of

SHAPES = ((3, 0), (2, 0), (1, 1), (0, 2), (0, 3))  # words before and after a value
MARK = "~"
BREAK = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r\"',;", dtype=np.uint8))


@dataclass
class Values:
    """Values of a chunk of texts in order; positions count characters of their text."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    digits: np.ndarray
    known: np.ndarray
    contexts: np.ndarray  # hashes, one column per shape; 0 where the text ends before


def context_name(value: int) -> str:
    return f"{MARK}{value:x}"


def values_of(texts: pa.Array, spans: list[list[tuple[int, int, bool]]]) -> Values:
    """Values of texts without nulls, given (start, end, known) spans that are one value each."""
    words = words_of(texts)
    n = len(words.starts)
    chars = np.append(np.flatnonzero((words.data & 0xC0) != 0x80), len(words.data))
    origin = np.searchsorted(chars, words.offsets)
    breaks = np.concatenate(([0], np.cumsum(BREAK[words.data])))
    opens = np.ones(n + 1, dtype=bool)
    opens[1:n] = breaks[words.starts[1:]] > breaks[words.ends[:-1]]
    opens[words.first] = True

    given = np.array([(i, *x) for i, found in enumerate(spans) for x in found], dtype=np.int64).reshape(-1, 4)
    low, high = (chars[origin[given[:, 0]] + given[:, side]] for side in (1, 2))
    a, b = np.searchsorted(words.ends, low, side="right"), np.searchsorted(words.starts, high)
    given, low, high, a, b = (x[a < b] for x in (given, low, high, a, b))
    opens[a] = opens[b] = True
    for first, last in zip(a, b, strict=True):
        opens[first + 1:last] = False

    heads = np.flatnonzero(opens[:n])
    tails = np.append(heads[1:], n)[:len(heads)]
    starts, ends, known = words.starts[heads], words.ends[tails - 1], np.zeros(len(heads), dtype=bool)
    at = np.searchsorted(heads, a, side="right") - 1
    starts[at], ends[at] = low, high
    np.logical_or.at(known, at, given[:, 3] == 1)

    text = np.searchsorted(words.first, heads, side="right") - 1
    around = SpanHasher(words.hashes)
    contexts = np.zeros((len(heads), len(SHAPES)), dtype=np.uint64)
    for i, (before, after) in enumerate(SHAPES):
        some = (heads - before >= words.first[text]) & (tails + after <= words.first[text + 1])
        head, tail = heads[some], tails[some]
        contexts[some, i] = mix(around(head - before, head) * np.uint64(31) + around(tail, tail + after) + np.uint64(i))
    digits = np.concatenate(([0], np.cumsum((words.data >= ord("0")) & (words.data <= ord("9")))))
    start, end = (np.searchsorted(chars, x) - origin[text] for x in (starts, ends))
    return Values(text, start, end, digits[ends] - digits[starts], known, contexts)
