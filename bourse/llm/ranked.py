"""Lexical search: the best documents of a corpus for each item of a query set, exactly.

A document's *impact* for a term grows with how often it holds the term, falls with its length
and is weighted by how rare the term is.  Its score for an item sums the impacts of the item's terms,
repeats included; all arithmetic is on integers.

Each document folds its impacts into a sketch, a short row of numbers: a term belongs to one
coordinate by its hash, and a coordinate keeps the greatest impact.  Looking an item's terms up in the
sketch therefore never gives less than the score.  One matrix product looks up all items
for many documents, then documents are scored exactly in the order of their bounds until the next
bound is below the score of the last place.  No document is passed over that could take a place.

The items are taken in blocks of bounded size.  A block's terms travel to the tasks, each task
returns its best documents, and these are ranked.  Every block reads the corpus twice: once to
count, once to score.

Terms are runs of ASCII letters, digits and any other character outside ASCII; A to Z count as
small letters.  A null text has no terms; neither do items without terms get any result.  Rows of
items with the same id are one item with the terms of all their different texts.  Equal scores are
ranked by id, null ids last.  Documents repeated under one id are ranked one by one.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from bourse.llm.common import flat_bytes, id_and_text, ranges, text_slices
from bourse.llm.words import LOWER, compact_words, word_spans
from bourse.storage import new_work_dir

#: Bytes that part terms: ASCII characters other than letters and digits.
BETWEEN = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
#: Coordinates of a sketch.
WIDTH = 512
#: Items that are looked up together.
BLOCK = 1000
#: Documents that are scored exactly in one step.
STEP = 64
NO_ID = np.iinfo(np.int64).max


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts in order, and the first term of each text (with the end)."""
    b, starts = flat_bytes(texts)
    b = LOWER[b]
    begin, end, first = word_spans(b, starts, BETWEEN)
    return compact_words(b, begin, end, BETWEEN), first


def _found(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How many terms each text has; then a document, a wanted term and its number there for each pair that occurs."""
    words, first = terms_of(texts)
    which = pc.index_in(words, value_set=terms)
    at = np.flatnonzero(which.is_valid().to_numpy(zero_copy_only=False))
    doc = np.searchsorted(first, at, "right") - 1
    key, times = np.unique(doc * len(terms) + which.drop_null().to_numpy(), return_counts=True)
    return np.diff(first), *np.divmod(key, max(1, len(terms))), times


def _counts(docs: DataFrame, terms) -> dict[int, Row]:
    """For each wanted term, in how many documents it occurs; under -1 the documents with terms and all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df, n, total = np.zeros(len(terms.value), np.int64), 0, 0
        for batch in batches:
            for some in text_slices(batch.column("text")):
                sizes, _, term, _ = _found(some, terms.value)
                df += np.bincount(term, minlength=len(df))
                n, total = n + int((sizes > 0).sum()), total + int(sizes.sum())
        held = np.flatnonzero(df)
        columns = [np.append(held, -1), np.append(df[held], n), np.append(0 * held, total)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["term", "docs", "words"])

    # As many rows as the block has terms.
    rows = docs.select("text").mapInArrow(count, "term long, docs long, words long").groupBy("term")
    return {r.term: r for r in rows.agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")).collect()}


class Searcher:
    """The items of a block, prepared for scoring documents."""

    def __init__(self, items: list[tuple[np.ndarray, np.ndarray]], terms: pa.Array, counts: dict[int, Row], k: int):
        self.terms, self.items, self.k = terms, items, k
        self.n, self.words = (counts[-1].docs, counts[-1].words) if -1 in counts else (0, 0)
        df = [counts[t].docs if t in counts else 0 for t in range(len(terms))]
        self.weight = np.array([math.floor(1000 * math.log((2 * self.n + 2) / (2 * d + 1))) for d in df], np.int64)
        self.coordinate = np.array([zlib.crc32(t) % WIDTH for t in terms.to_pylist()], np.int64)
        self.lookup = np.zeros((WIDTH, len(items)))
        for q, (term, times) in enumerate(items):
            np.add.at(self.lookup[:, q], self.coordinate[term], times)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]

    def add(self, texts: pa.Array, ids: np.ndarray) -> None:
        """Let these documents compete for the items' places."""
        sizes, doc, term, tf = _found(texts, self.terms)
        m = 75 + 25 * sizes * self.n // max(1, self.words)
        impact = self.weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[doc]))
        sketch = np.zeros((len(texts), WIDTH))
        np.maximum.at(sketch, (doc, self.coordinate[term]), impact)
        bounds = sketch @ self.lookup  # whole numbers below 2 ** 53, so exact
        first = np.searchsorted(doc, np.arange(len(texts) + 1))
        times = np.zeros(len(self.terms), np.int64)
        for q, (wanted, repeats) in enumerate(self.items):
            bound = bounds[:, q]
            open_ = np.flatnonzero(bound >= max(1, self._last(q)))
            times[wanted] = repeats
            for step in np.array_split(open_[np.argsort(-bound[open_])], range(STEP, len(open_), STEP)):
                if not len(step) or bound[step[0]] < self._last(q):
                    break
                count = first[step + 1] - first[step]
                entry = ranges(first[step], count)
                total = np.concatenate([[0], np.cumsum(impact[entry] * times[term[entry]])])
                ends = np.cumsum(count)
                self._offer(q, total[ends] - total[ends - count], ids[step])
            times[wanted] = 0

    def _last(self, q: int) -> int:
        """The score of the item's last place, 0 while places are free."""
        scores = self.best[q][0]
        return int(scores[-1]) if len(scores) == self.k else 0

    def _offer(self, q: int, scores: np.ndarray, ids: np.ndarray) -> None:
        s, i = (np.concatenate(x) for x in zip(self.best[q], (scores[scores > 0], ids[scores > 0])))
        order = np.lexsort((i, -s))[: self.k]
        self.best[q] = s[order], i[order]


def search(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of each item with a score above 0.

    ``block`` bounds how many items the driver and the tasks hold at once.
    """
    spark, docs = docs.sparkSession, id_and_text(docs, id_col, text_col)
    kind = items.schema[item_col].dataType.simpleString()
    schema = f"item_id {kind}, doc_id long, score long"
    path = new_work_dir(spark, "ranked")
    spark.createDataFrame([], schema).write.parquet(path)
    texts = F.concat_ws(" ", F.sort_array(F.collect_set(items[item_text_col])))
    rows = items.groupBy(items[item_col].alias("item_id")).agg(texts.alias("text")).toLocalIterator()
    while part := [r for _, r in zip(range(block), rows)]:
        _search_block(docs, part, k, schema).write.mode("append").parquet(path)
    places = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = spark.read.schema(schema).parquet(path).withColumn("rank", F.row_number().over(places))
    return found.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, part: list[Row], k: int, schema: str) -> DataFrame:
    """The best documents of each task for some items."""
    sc = docs.sparkSession.sparkContext
    words, first = terms_of(pa.array([r.text for r in part], pa.string()))
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    items = [np.unique(codes[a:b], return_counts=True) for a, b in zip(first, first[1:])]
    terms = sc.broadcast(coded.dictionary)
    shared = sc.broadcast((items, _counts(docs, terms), [r.item_id for r in part]))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, counts, names = shared.value
        searcher = Searcher(wanted, terms.value, counts, k)
        for batch in batches:
            ids, at = pc.fill_null(batch.column("doc_id").cast(pa.int64()), int(NO_ID)).to_numpy(), 0
            for some in text_slices(batch.column("text")):
                searcher.add(some, ids[at : at + len(some)])
                at += len(some)
        scores, ids = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*searcher.best))
        item = [name for name, (s, _) in zip(names, searcher.best) for _ in s]
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["item_id", "doc_id", "score"])

    return docs.mapInArrow(best, schema)
