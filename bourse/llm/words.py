"""Words of a flat text buffer as numpy arrays: where they are, and a 64-bit hash of each."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from bourse.llm.common import flat_bytes

#: The bytes that part words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Each byte with A to Z as small letters.
LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], np.uint8)
#: Bytes hashed at once.
BLOCK = 1 << 20

_rng = np.random.default_rng(20)
_BYTE = _rng.integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = int(_rng.integers(0, 1 << 62)) * 2 + 1
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; different inputs stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64, at least n of them."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        row = np.full(max(n, BLOCK + 1), base % (1 << 64), np.uint64)
        row[0] = 1
        have = _powers[base] = np.cumprod(row, dtype=np.uint64)
    return have


def window_sums(x: np.ndarray, begin: np.ndarray, end: np.ndarray, base: int = _BASE) -> np.ndarray:
    """A hash of x[begin:end] for each range: the same for the same values, wherever they stand."""
    n = len(x)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(x * powers(base, n)[:n], out=total[1:])
    return mix((total[end] - total[begin]) * powers(pow(base, -1, 1 << 64), n + 1)[begin])


def word_spans(b: np.ndarray, starts: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word, and the first word of each text (with the end)."""
    ink = ~space[b]
    first, last = ink.copy(), ink.copy()
    first[1:] &= ~ink[:-1]
    last[:-1] &= ~ink[1:]
    edge = starts[(starts > 0) & (starts < len(b))]
    first[edge], last[edge - 1] = ink[edge], ink[edge - 1]
    begin = np.flatnonzero(first)
    return begin, np.flatnonzero(last) + 1, np.searchsorted(begin, starts)


def word_hashes(b: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes."""
    out, i = np.empty(len(begin), np.uint64), 0
    while i < len(begin):
        j = max(i + 1, int(np.searchsorted(end, begin[i] + BLOCK, "right")))
        at = begin[i]
        out[i:j] = window_sums(_BYTE[b[at : end[j - 1]]], begin[i:j] - at, end[i:j] - at)
        i = j
    return out


def compact_words(b: np.ndarray, begin: np.ndarray, end: np.ndarray, space: np.ndarray = SPACE) -> pa.Array:
    """The words of a buffer, found by :func:`word_spans` with the same ``space``, as an Arrow array."""
    edges = np.concatenate([[0], np.cumsum(end - begin)])
    return pa.Array.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(edges), pa.py_buffer(b[~space[b]])])


def hashes_of(words: pa.Array) -> np.ndarray:
    """A hash of each word of an Arrow array; that of the empty word is 0."""
    b, starts = flat_bytes(words)
    return word_hashes(b, starts[:-1], starts[1:])
