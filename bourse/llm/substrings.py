"""Passages that occur more than once, found by recompression and removed.

A window is ``window`` consecutive words of one text.  Every word is removed that lies in a window
whose words also stand somewhere else, in another text or the same; windows are judged on the
texts as they came.

Recompression gives equal passages equal names.  First runs of one word, then, round after round,
pairs of neighbouring names get a name of their own, by rules that look at nothing but the names
themselves and their neighbours.  Names are hashes, so every task gives the same ones without
asking the others.  Inside a repeated passage all names are the same as in its other places; only
those near its ends may differ.  Each name therefore carries the stretch of words that decides it.

Two aggregations follow, and both return only what occurs once, which is one row for each, never a
group.  A name that occurs once clears all windows around the words that decide it.  That settles
nearly all windows of the text that is not repeated.  The windows left over are compared by a hash
of all their words; those that occur once are cleared too, and the rest are repeats.

A null or empty text has no words.  Repeated rows are repeats of each other.  A text shorter
than a window keeps all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.common import flat_bytes, id_and_text, text_slices
from bourse.llm.words import mix, window_sums, word_hashes, word_spans

#: Rounds of pairing; names then stand for six words in the mean, and are decided by ten or so.
ROUNDS = 6
#: Beyond the end of a text.
FAR = 1 << 40


class Symbols(NamedTuple):
    """Names of consecutive stretches of words.  A stretch goes from word ``begin`` to before ``end``, and
    gets this name wherever the words from ``low`` to before ``high`` stand."""

    name: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _beside(s: Symbols, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What the left and the right neighbour of each symbol depend on; past the end of a text, on all."""
    n = len(s.name)
    starts, ends = np.zeros(n, bool), np.zeros(n, bool)
    edge = np.searchsorted(s.begin, first)
    starts[edge[edge < n]] = True
    ends[edge[edge > 0] - 1] = True
    left_low, left_high = np.roll(s.low, 1), np.roll(s.high, 1)
    right_low, right_high = np.roll(s.low, -1), np.roll(s.high, -1)
    left_low[starts], left_high[starts], right_low[ends], right_high[ends] = -FAR, 0, FAR, FAR
    return left_low, left_high, right_low, right_high


def name_runs(s: Symbols, first: np.ndarray) -> Symbols:
    """Each run of equal names becomes one symbol, named by the name and the length of the run."""
    if not len(s.name):
        return s
    left_low, left_high, right_low, right_high = _beside(s, first)
    new = np.ones(len(s.name), bool)
    new[1:] = (s.name[1:] != s.name[:-1]) | (left_low[1:] == -FAR)
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(new)) - 1
    size = (last - at + 1).astype(np.uint64)
    name = np.where(size > 1, mix(s.name[at] + size * np.uint64(0xA0761D6478BD642F)), s.name[at])
    low = np.minimum(np.minimum(left_low[at], s.low[at]), right_low[last])
    high = np.maximum(np.maximum(right_high[last], s.high[last]), left_high[at])
    return Symbols(name, s.begin[at], s.end[last], low, high)


def name_pairs(s: Symbols, first: np.ndarray, turn: int) -> Symbols:
    """Names are dealt into two halves by one of their bits; wherever a name of the first half stands
    before one of the second, both become one symbol."""
    if not len(s.name):
        return s
    left_low, left_high, right_low, right_high = _beside(s, first)
    second = (mix(s.name + np.uint64(turn)) & np.uint64(1)).astype(bool)
    joins = np.zeros(len(second), bool)  # with the next
    joins[:-1] = ~second[:-1] & second[1:] & (right_low[:-1] != FAR)
    joined = np.roll(joins, 1)
    # A name that stays alone depends on the neighbour that it might have joined.
    low = np.where(joins, s.low, np.where(second, np.minimum(s.low, left_low), np.minimum(s.low, right_low)))
    high = np.where(joins, np.roll(s.high, -1), np.where(second, np.maximum(s.high, left_high), np.maximum(s.high, right_high)))
    low = np.where(joins, np.minimum(s.low, np.roll(s.low, -1)), low)
    high = np.where(joins, np.maximum(s.high, high), high)
    both = mix(s.name * np.uint64(0x9E3779B97F4A7C15) + np.roll(s.name, -1))
    keep = ~joined
    return Symbols(np.where(joins, both, s.name)[keep], s.begin[keep], np.where(joins, np.roll(s.end, -1), s.end)[keep], low[keep], high[keep])


def recompressed(words: np.ndarray, first: np.ndarray) -> Symbols:
    """The names of all texts after the last round; ``first`` is each text's first word (with the end)."""
    at = np.arange(len(words))
    s = name_runs(Symbols(words, at, at + 1, at, at + 1), first)
    for turn in range(ROUNDS):
        s = name_pairs(s, first, turn)
    return s


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    b, starts = flat_bytes(texts)
    begin, end, first = word_spans(b, starts)
    return word_hashes(b, begin, end), first


def _flat(lists: pa.Array, first: np.ndarray) -> np.ndarray:
    """The numbers in all lists, each moved by its text's first word."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(first[:-1], sizes)


def open_windows(first: np.ndarray, low: np.ndarray, high: np.ndarray, window: int) -> np.ndarray:
    """Whether a window starts at each word that holds none of the stretches from ``low`` to before ``high``."""
    n = int(first[-1])
    cleared = np.bincount(np.maximum(high - window, 0), minlength=n + 1) - np.bincount(low + 1, minlength=n + 2)[: n + 1]
    left = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    return (np.cumsum(cleared)[:n] <= 0) & (left >= window)


def _once(rows: DataFrame, *places: str) -> DataFrame:
    """For each text ``k``, the places of what occurs once in all rows."""
    single = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("k").alias("k"), *(F.min(p).alias(p) for p in places)).where("n = 1")
    return single.groupBy("k").agg(*(F.collect_list(p).alias(p) for p in places))


def repeated_words(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` of each row; ``kept`` is the words left, joined by blanks."""
    texts = id_and_text(docs, id_col, text_col).select(F.xxhash64("doc_id", "text").alias("k"), "doc_id", "text")

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, some, _ in _slices(batches):
            words, first = _words(some)
            s = recompressed(words, first)
            use = s.high - s.low <= window
            text = np.searchsorted(first, s.begin[use], "right") - 1
            yield _batch(key=s.name[use].view(np.int64), k=k[text], low=(s.low[use] - first[text]).astype(np.int32), high=(s.high[use] - first[text]).astype(np.int32))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, some, (low, high) in _slices(batches, "low", "high"):
            words, first = _words(some)
            at = np.flatnonzero(open_windows(first, _flat(low, first), _flat(high, first), window))
            text = np.searchsorted(first, at, "right") - 1
            yield _batch(key=window_sums(words, at, at + window).view(np.int64), k=k[text], at=(at - first[text]).astype(np.int32))

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            rows = []
            for text, low, high, at in zip(*(c.to_pylist() for c in columns)):
                words = text.encode().split()  # of bytes: at ASCII white space only
                first = np.array([0, len(words)])
                repeats = open_windows(first, np.array(low or [], np.int64), np.array(high or [], np.int64), window)
                repeats[at or []] = False
                spread = np.zeros(len(words) + window + 1, np.int64)
                spread[np.flatnonzero(repeats)] += 1
                spread[np.flatnonzero(repeats) + window] -= 1
                keep = np.cumsum(spread)[: len(words)] == 0
                rows.append((len(words), int((~keep).sum()), b" ".join(compress(words, keep.tolist())).decode()))
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))], ["n_words", "n_removed", "kept"])

    single = _once(texts.select("k", "text").mapInArrow(names, "key long, k long, low int, high int"), "low", "high")
    known = texts.join(single.hint("shuffle_hash"), "k", "left")
    alone = _once(known.mapInArrow(windows, "key long, k long, at int"), "at")
    out = known.join(alone.hint("shuffle_hash"), "k", "left")
    return out.select("doc_id", cut("text", "low", "high", "at").alias("cut")).select("doc_id", "cut.*")


def _slices(batches: Iterator[pa.RecordBatch], *others: str) -> Iterator[tuple[np.ndarray, pa.Array, list[pa.Array]]]:
    """The keys, texts and other columns of a few texts at a time."""
    for batch in batches:
        at = 0
        for some in text_slices(batch.column("text")):
            part = batch.slice(at, len(some))
            at += len(some)
            yield part.column("k").to_numpy(zero_copy_only=False), some, [part.column(c) for c in others]


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))
