"""Benchmark items that leaked into a corpus, also with words changed, added or left out.

Texts are compared by their words, without regard to capitals and punctuation.  Where a script writes
no blanks between words, such as Chinese, Japanese or Thai, each character counts as a word.  An item
is found in a text when at most a fifth of its words must be edited to make it a part of the text.

To find where to look for an item of fewer than 25 words, it is cut into one piece more than words may
be edited: at least one piece is then left whole, so that every copy is found.  For longer items words are read by a random walk: at each step it puts out the word it is
at, and a random bit of that word decides whether it moves on.  Two readings that started alike
and meet an edit soon fall into step again, so that few edits change few places of the output:
the edit distance becomes a Hamming distance.  Walks start at every fourth word of a text and at
every word of an item, so some start of the text meets each stretch of a copied item.  Each walk is
sampled at a few random places, many times over; an item and a text that agree in one sample are
compared over the whole item by exact edit distance.

No word of an item of fewer than five may be edited: such an item is found wherever its words stand in a row,
so a benchmark of very common phrases marks every text that has one.  A null or
empty text holds nothing.  Equal rows give equal results; items with equal texts are all named.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.common import flat_bytes, id_and_text, text_slices
from bourse.llm.words import mix, word_hashes, word_spans

#: Share of an item's words that may be edited.
EDITS = 0.2
#: Words of a text between the starts of two walks.
STRIDE = 4
#: Items of fewer words are looked for by their pieces, longer ones by walks.
LONG = 25
#: Steps of a walk; a walk moves at about every second step.
STEPS = 20
#: Independent walks, samples of each, and places in a sample: with a fifth of the words edited, these find 98 of 100 items.
WALKS, SAMPLES, PLACES = 3, 8, 7
#: Bytes of benchmark text that one pass over the corpus looks for.
ITEM_BYTES = 8 << 20

_PART = np.array([not chr(i).isalnum() for i in range(128)] + [False] * 128)
_LOWER = np.array([ord(chr(i).lower()) if i < 128 else i for i in range(256)], np.uint8)


def _kinds() -> np.ndarray:
    """For each character of up to three bytes: 1 if it is a word of its own, 2 if it parts words."""
    kinds = np.zeros(1 << 16, np.uint8)
    # Thai to Tibetan, Burmese, Khmer, and Chinese and Japanese with their wide and narrow forms
    for first, last in [(0xE00, 0xFFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x312F), (0x31A0, 0x9FFF), (0xA000, 0xA4CF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F)]:
        kinds[first : last + 1] = 1
    for i in [*range(0xE00, 0x1100), *range(0x1780, 0x1800), *range(0x2000, 0x2070), *range(0x3000, 0x3100), *range(0xFF00, 0xFF66)]:
        if unicodedata.category(chr(i))[0] in "PZ":
            kinds[i] = 2
    return kinds


_KIND = _kinds()


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and each text's first word (with the end)."""
    b, starts = flat_bytes(texts)
    b = _LOWER[b]
    wide = np.flatnonzero(b >= 0xE0)  # where characters of three and four bytes begin
    if not len(wide):
        begin, end, first = word_spans(b, starts, _PART)
        return word_hashes(b, begin, end), first
    long = b[wide] >= 0xF0
    code = (b[wide].astype(np.int32) & 15) << 12 | (b[wide + 1].astype(np.int32) & 63) << 6 | (b[wide + 2] & 63)
    kind = np.where(long, (b[wide] == 0xF0) & (b[wide + 1] >= 0xA0), _KIND[code])  # the rarer Chinese characters have four bytes
    ink, edge = ~_PART[b], np.zeros(len(b) + 1, bool)
    for i in range(3):
        ink[wide[kind == 2] + i] = False
    edge[starts] = edge[wide[kind == 1]] = edge[(wide + 3 + long)[kind == 1]] = True
    before, after = np.append(False, ink[:-1]), np.append(ink[1:], False)
    begin, end = np.flatnonzero(ink & (edge[:-1] | ~before)), np.flatnonzero(ink & (edge[1:] | ~after)) + 1
    return word_hashes(b, begin, end), np.searchsorted(begin, starts)


def walk_samples(words: np.ndarray, at: np.ndarray, steps: int) -> Iterator[np.ndarray]:
    """A key for each start in ``at``, for one sample after the other."""
    rng = np.random.default_rng(steps)
    for walk in range(WALKS):
        bits = np.append(mix(words + np.uint64(walk)), np.zeros(steps, np.uint64))
        places = [rng.choice(steps, min(PLACES, steps), replace=False) for _ in range(SAMPLES)]
        keys, i = np.zeros((SAMPLES, len(at)), np.uint64), at.copy()
        for step in range(steps):
            now = bits[i]
            for sample, chosen in enumerate(places):
                if step in chosen:
                    keys[sample] = (keys[sample] + now) * np.uint64(0x9E3779B97F4A7C15 + 2 * walk)
            i += (now >> np.uint64(step)).astype(np.int64) & 1
        for sample in range(SAMPLES):
            yield mix(keys[sample] + np.uint64(walk * SAMPLES + sample))


def runs(words: np.ndarray, n: int) -> np.ndarray:
    """A key for the ``n`` words from each word on."""
    padded, keys = np.append(words, np.zeros(n, np.uint64)), np.zeros(len(words), np.uint64)
    for i in range(n):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + padded[i : i + len(words)]
    return mix(keys)


class Item(NamedTuple):
    item_id: int
    words: int
    places: dict[int, int]  # of each word's hash, as bits


class Items:
    """Benchmark items prepared for the search."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        words, first = words_of(pa.array([t or "" for t in texts], pa.string()))
        self.items: list[Item] = []
        for i, a, b in zip(ids, first, first[1:]):
            places: dict[int, int] = {}
            for place, word in enumerate(words[a:b].tolist()):
                places[word] = places.get(word, 0) | 1 << place
            self.items.append(Item(i, int(b - a), places))
        self.tables = []
        of = np.repeat(np.arange(len(ids)), np.diff(first))
        offset, size = np.arange(len(words)) - first[of], np.diff(first)[of]
        at = np.flatnonzero((size >= LONG) & ((offset < STRIDE) | (offset + STEPS * 2 // 3 <= size)))
        if len(at):
            self.tables = [self._table(k, of[at], offset[at]) for k in walk_samples(words, at, STEPS)]
        pieces: dict[int, list[tuple[int, int]]] = {}  # by their number of words: item, and where in it
        for k, item in enumerate(self.items):
            if 0 < item.words < LONG:
                n = int(EDITS * item.words) + 1
                edges = [item.words * i // n for i in range(n + 1)]
                for a, b in zip(edges, edges[1:]):
                    pieces.setdefault(b - a, []).append((k, a))
        self.pieces = {}
        for n, some in pieces.items():
            owner, place = np.array(some).T
            self.pieces[n] = self._table(runs(words, n)[first[owner] + place], owner, place)

    @staticmethod
    def _table(keys: np.ndarray, of: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, ...]:
        seen = np.zeros(1 << 20, bool)
        seen[keys >> np.uint64(44)] = True
        order = np.argsort(keys, kind="stable")
        return seen, keys[order], of[order], offset[order]

    def candidates(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rows of: item, and the word of the texts where its copy would begin."""
        found = [np.zeros((0, 2), np.int64)]
        walks = ((keys, at, table) for keys, table in zip(walk_samples(words, at, STEPS), self.tables)) if self.tables else ()
        everywhere = np.arange(len(words))
        for keys, places, (seen, known, of, offset) in chain(walks, ((runs(words, n), everywhere, table) for n, table in self.pieces.items())):
            maybe = np.flatnonzero(seen[keys >> np.uint64(44)])
            low, high = (np.searchsorted(known, keys[maybe], side) for side in ("left", "right"))
            while (some := low < high).any():
                found.append(np.stack([of[low[some]], places[maybe[some]] - offset[low[some]]], 1))
                low = low + some
        return np.unique(np.concatenate(found), axis=0)

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """For each text the items in it, each with its fewest edits."""
        words, first = words_of(texts)
        of = np.repeat(np.arange(len(texts)), np.diff(first))
        at = np.flatnonzero((np.arange(len(words)) - first[of]) % STRIDE == 0)
        out: list[dict[int, int]] = [{} for _ in range(len(texts))]
        for k, begin in self.candidates(words, at).tolist():
            item = self.items[k]
            most = int(EDITS * item.words)
            doc = of[min(max(begin + item.words // 2, 0), len(of) - 1)]
            for d in {int(doc), int(of[max(begin, 0)]), int(of[min(begin + item.words - 1, len(of) - 1)])}:
                if out[d].get(k, 1) == 0:
                    continue
                part = words[max(first[d], begin - most) : max(0, min(first[d + 1], begin + item.words + most))].tolist()
                there = reduce(or_, (item.places.get(word, 0) for word in set(part)), 0)
                if there.bit_count() < item.words - most:  # too many of its words are nowhere near
                    continue
                edits = fewest_edits(item, part)
                if edits <= min(most, out[d].get(k, most)):
                    out[d][k] = edits
        return [[{"item_id": self.items[k].item_id, "words": self.items[k].words, "edits": e} for k, e in sorted(x.items())] for x in out]


def fewest_edits(item: Item, words: list[int]) -> int:
    """The least edit distance of the item to any stretch of ``words``, by bits of one integer
    for all places of the item at once."""
    mask, last = (1 << item.words) - 1, 1 << (item.words - 1)
    up, down, score = mask, 0, item.words
    best = score
    for word in words:
        equal = item.places.get(word, 0)
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | (~(across | up) & mask), up & across
        score += bool(more & last) - bool(less & last)
        more, less, either = more << 1 & mask, less << 1 & mask, equal | down
        up, down = less | (~(either | more) & mask), more & either
        best = min(best, score)
    return best


def _search_function(items: Broadcast):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("words", pa.int32()), ("edits", pa.int32())]))

    @F.arrow_udf("array<struct<item_id:long,words:int,edits:int>>")
    def of_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([x for some in text_slices(texts) for x in items.value.search(some)], kind)

    return of_text


def leak_functions(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> list:
    """Functions from a text column to the items in the text: an array of ``item_id, words, edits``.
    Each looks for a part of the items small enough to hold in memory; one is enough for up to
    ITEM_BYTES of items."""
    spark = items.sparkSession
    rows = id_and_text(items, id_col, text_col).where("doc_id is not null")
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts, out = size // ITEM_BYTES + 1, []
    for part in range(parts):
        some = rows.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)) == part).distinct().orderBy("doc_id", "text").collect()
        out.append(_search_function(spark.sparkContext.broadcast(Items([r.doc_id for r in some], [r.text for r in some]))))
    return out


def leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, item_id, words, edits``: the items found in each row, and of how many words how many differ."""
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    found = F.flatten(F.array(*(f(text) for f in leak_functions(items))))
    return docs.select(docs[id_col].alias("doc_id"), found.alias("found")).select("doc_id", F.inline("found"))


def without_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold an item."""
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    for f in leak_functions(items):
        docs = docs.where(F.size(f(text)) == 0)
    return docs
