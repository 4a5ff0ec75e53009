"""Phrases whose words occur together far more often than chance: collocations of each language.

Every place of a text starts a suffix.  Cut off after ``longest`` words, the suffixes of a corpus form a
shallow tree, and a phrase occurs as often as there are suffixes below its node.  The tree is far
too large for one machine, so it is built in parts that never meet:

* words are counted first; they are the prefixes of one word, and their counts say how large
  each subtree can get;
* prefixes are grouped so that a group's suffixes fit a memory budget.  A word with more suffixes than
  that is no single prefix: its subtree is divided by the second word;
* each group's subtrees are built by one task from the suffixes that the tasks reading the corpus have already
  counted, and the count of a node is the total of its leaves.

Texts are lower-cased (A to Z), parted into pieces at punctuation and line ends, and no phrase runs
over the end of a piece.  A phrase is scored by the ratio of its count, squared, to the counts of two
parts, at the cut where that is lowest.  It is dropped if a longer phrase accounts for enough of it.

A null text has no words; a null language is ``und``.  Repeated rows count as often as they occur.
Equal scores are ranked by count, then by phrase.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.common import distinct_steps, flat_bytes, packed, text_slices, unpacked
from bourse.llm.words import LOWER, compact_words, hashes_of, mix, word_spans
from bourse.storage import stored_copy

#: Bytes that end a piece of text, and those that part words (the same and blanks).
BREAK = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
GAP = BREAK | np.isin(np.arange(256), list(b" \t"))
#: Suffixes that a task may hold at once.
BUDGET = 1_000_000
#: Bytes of text whose suffixes are counted together before they are sent.
READ = 8 << 20


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of all texts with their hashes, the number of the word at each place (from 0)
    and the piece it stands in."""
    b, starts = flat_bytes(texts)
    b = LOWER[b]
    begin, end, first = word_spans(b, starts, GAP)
    coded = compact_words(b, begin, end, GAP).dictionary_encode()
    piece = np.cumsum(BREAK[b], dtype=np.int64)[begin] + np.repeat(np.arange(len(texts)), np.diff(first))
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), piece


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """Large slices of texts of one language."""
    for batch in batches:
        langs = batch.column("lang")
        for lang in langs.unique():
            for texts in text_slices(batch.column("text").filter(pc.equal(langs, lang)), READ):
                yield lang.as_py(), texts


def _word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, f, hash``: the number of times each word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            words, at, _ = _pieces(texts)
            columns = [pa.array([lang] * len(words), pa.string()), words.cast(pa.string()), pa.array(np.bincount(at, minlength=len(words)))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "f"])

    return docs.mapInArrow(count, "lang string, word string, f long").groupBy("lang", "word").agg(F.sum("f").alias("f"))


def _suffixes(docs: DataFrame, longest: int, groups: int, large) -> DataFrame:
    """``lang, part, block``: the distinct suffixes of a slice of texts that belong to one group, with their counts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            words, at, piece = _pieces(texts)
            steps, path = [at], at
            for k in range(1, longest):  # the k-th word after each place, -1 beyond the end of its piece
                ahead = np.full(len(at), -1, np.int64)
                same = piece[k:] == piece[:-k]
                ahead[:-k][same] = at[k:][same]
                steps.append(ahead)
                path, first = distinct_steps(path, ahead)
            if not len(at):
                continue
            count, steps = np.bincount(path), [s[first] for s in steps]
            hashed = np.append(hashes_of(words), np.uint64(0))
            prefix = hashed[steps[0]]
            divided = np.isin(prefix, large.value.get(lang, []))
            prefix[divided] ^= mix(hashed[steps[1][divided]])
            part = (mix(prefix) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            words = pa.concat_arrays([words.cast(pa.string()), pa.array([None], pa.string())])
            rows = pa.RecordBatch.from_arrays(
                [*(words.take(pa.array(np.where(s < 0, len(words) - 1, s)[order])) for s in steps), pa.array(count[order])],
                [*(f"w{k}" for k in range(longest)), "n"],
            )
            ids, edge = np.unique(part[order], return_index=True)
            blocks = [packed(rows.slice(a, b - a)) for a, b in zip(edge, [*edge[1:], len(order)])]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(ids), pa.string()), pa.array(ids), pa.array(blocks, pa.binary())], ["lang", "part", "block"])

    return docs.mapInArrow(cut, "lang string, part long, block binary")


def _subtrees(longest: int, least: int):
    """A function that builds the subtrees of a group and returns its phrases that occur ``least`` times or more."""

    def build(key: tuple, blocks: pa.Table) -> pa.Table:
        leaves = pa.concat_tables(unpacked(b.as_buffer()) for b in blocks["block"])
        coded = [leaves[f"w{k}"].combine_chunks().dictionary_encode() for k in range(longest)]
        steps = [c.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64) for c in coded]
        n, path, found = leaves["n"].to_numpy(), steps[0], []
        for k in range(1, longest):
            path, first = distinct_steps(path, steps[k])
            total = np.bincount(path, n).astype(np.int64)
            held = (total >= least) & (steps[k][first] >= 0)
            words = [c.dictionary.take(pa.array(s[first[held]])) for c, s in zip(coded[: k + 1], steps)]
            found.append((pc.binary_join_element_wise(*words, " "), total[held]))
        phrase = pa.chunked_array([p for p, _ in found], pa.string())
        return pa.table({"lang": pa.array([key[0].as_py()] * len(phrase), pa.string()), "phrase": phrase, "f": np.concatenate([f for _, f in found])})

    return build


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, budget: int = BUDGET) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, f`` of every phrase of up to ``longest`` words (2 or more) that occurs ``least`` times or more,
    and ``lang, n`` with the number of all words.  ``docs`` has the columns ``lang`` and ``text``."""
    words = stored_copy(_word_counts(docs))
    totals = stored_copy(words.groupBy("lang").agg(F.sum("f").alias("n")))
    suffixes = totals.agg(F.sum("n")).first()[0] or 0
    # Fewer words than the corpus has groups can be this frequent.
    large: dict[str, list[int]] = {}
    for r in words.where(F.col("f") > budget // 4).collect():
        large.setdefault(r.lang, []).append(int(hashes_of(pa.array([r.word], pa.binary()))[0]))
    shared = docs.sparkSession.sparkContext.broadcast({k: np.array(v, np.uint64) for k, v in large.items()})
    blocks = _suffixes(docs, longest, max(1, -(-2 * suffixes // budget)), shared)
    phrases = blocks.groupBy("lang", "part").applyInArrow(_subtrees(longest, least), "lang string, phrase string, f long")
    frequent = words.where(F.col("f") >= least).select("lang", F.col("word").alias("phrase"), "f")
    return stored_copy(frequent.union(phrases)), totals


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, most: int = 2000,
                 lang_col: str = "lang", text_col: str = "text", budget: int = BUDGET) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``most`` best phrases of each language.

    ``a`` is the phrase's count, ``l`` and ``r`` those of the parts at its weakest cut, ``n`` the language's number of
    words.  A phrase goes if a longer one that holds it occurs at least ``covered`` percent as often.
    ``budget`` is the number of suffixes that one task may hold.
    """
    texts = docs.select(
        F.coalesce(docs[lang_col].cast("string"), F.lit("und")).alias("lang"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text")
    )
    counts, totals = phrase_counts(texts, longest, least, budget)
    words = F.split("phrase", " ")
    several = counts.where(F.size(words) > 1).select("lang", "phrase", words.alias("words"), F.col("f").alias("a"))
    scored = _weakest_cut(several, counts)
    inner = F.filter(_runs(F.col("words"), longest), lambda run: run != F.col("phrase"))
    longer = several.select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _runs(words: Column, longest: int) -> Column:
    """All phrases of two or more words inside an array of words."""

    def of_length(n: int) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.array_join(F.slice(words, i, F.lit(n)), " "))
        return F.when(F.size(words) >= n, runs).otherwise(F.array())

    return F.concat(*(of_length(n) for n in range(2, longest + 1)))


def _weakest_cut(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its lowest score over all cuts, ``1000000 * a * a / (l * r)`` rounded down, in exact arithmetic."""
    part = lambda i, n: F.array_join(F.slice("words", i, n), " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    whole = lambda c: F.col(c).cast("decimal(15,0)")
    score = F.call_function("div", whole("a") * whole("a") * F.lit(1_000_000).cast("decimal(7,0)"), whole("l") * whole("r"))
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("c")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "c.l", "c.r", "c.score")
