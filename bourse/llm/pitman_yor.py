"""Language model scores by a hierarchical Pitman-Yor process over pairs of words.

Every word is the context of a Chinese restaurant.  A training token that follows the word is a customer
there and sits at a table that serves this token; each table is in turn a customer of the one parent
restaurant that all contexts share, whose tables draw from a uniform distribution.  So a pair that was never
seen still has a probability: the share that its context leaves to the parent, times the
parent's probability of the token.

Tables are sampled by Gibbs steps.  A customer joins a table in proportion to its size less a discount, or opens a new one in
proportion to the parent's probability.  Each step seats all customers of all dishes again: it draws the number of tables of a dish,
which is all that the probabilities need, from its distribution over all ways to seat the dish's customers.  The
probabilities use averages over the later half of the steps.

The contexts are dealt to parts that are sampled at the same time.  During the steps a part
looks at its own copy of the parent restaurant; afterwards the customers that all parts sent there are seated
together.  Frequent contexts hold many different tokens, so they are divided between parts by token.

The corpus is read once.  Slices of texts are stored as numbers of words; each distinct pair and each distinct word
of a slice asks its part once, however often it occurs, and the answers meet the slice again.  Nothing about the
vocabulary or the pairs is gathered in one place, except words that make up a thousandth of a slice.

Texts are lower-cased (A to Z) and parted at white space; the end of a text is a token as well, and the first
word follows it.  A null text is its end only.  Repeated rows are scored, and learned from, one by one.  Where no
text is for training, all tokens are equally likely.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.common import distinct_steps, flat_bytes, packed, text_slices, unpacked
from bourse.llm.words import LOWER, compact_words, hashes_of, mix, word_spans
from bourse.storage import new_work_dir, stored_copy

#: Bytes of text in a slice, and tokens for each part.
READ = 8 << 20
PART = 2_000_000
#: A word is divided between parts if it makes up this share of a slice.
FREQUENT = 1 / 1000
#: Weight of the parent in a restaurant without customers.
STRENGTH = 1.0
STEPS = 20
#: For a dish with more customers than this, the number of tables follows its limit for many customers.
MANY = 100

ROW = "slice long, part long, kind int, block binary, known double, customers double, left double"


def seatings(most: int, discount: float) -> np.ndarray:
    """The logarithm of the weight of all ways to seat c customers of a dish at t tables, for each c up to ``most`` and t up to c.

    Those for c begin at ``c * (c - 1) / 2``.
    """
    rows = [np.zeros(1)]
    for c in range(1, most):
        joins = rows[-1] + np.log(c - discount * np.arange(1, c + 1))
        rows.append(np.logaddexp(np.append(joins, -np.inf), np.append(-np.inf, rows[-1])))
    return np.concatenate(rows)


def _tables_of_many(customers: np.ndarray, rate: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Numbers of tables for dishes with many customers: one, and a Poisson number of others.

    ``rate`` would be its mean without end of customers; it falls to the value at which the expected customers are those there are.
    """
    low, high = np.full(len(rate), -700.0), np.zeros(len(rate))
    for _ in range(50):
        middle = (low + high) / 2
        more = np.log(rate * discount) + np.log1p(-np.exp(middle)) + (discount - 1) * middle > np.log(customers)
        low, high = np.where(more, middle, low), np.where(more, high, middle)
    return np.minimum(customers, 1 + rng.poisson(-rate * np.expm1(discount * low)))


def seat(customers: np.ndarray, context: np.ndarray, dish: np.ndarray, discount: float, steps: int = STEPS, root: bool = False,
         seed: int = 0) -> np.ndarray:
    """The mean number of tables that serve each dish of each context.

    ``customers`` holds their number, at least 1, for each pair of a context and a dish.  With ``root``, new tables draw from
    a uniform distribution over the dishes instead of a parent restaurant.
    """
    rng, n = np.random.default_rng(seed), len(customers)
    several = np.flatnonzero(customers > 1)
    tables, total, kept = np.ones(n), np.zeros(n), 0
    if not len(several):
        return tables
    several = several[np.argsort(customers[several] > MANY, kind="stable")]
    few = several[customers[several] <= MANY]
    many = several[len(few) :]
    dishes = int(dish.max()) + 1

    # Every number of tables that each dish with few customers can have, one dish after the other.
    sizes = customers[few].astype(np.int64)
    begin = np.cumsum(sizes) - sizes
    number = np.arange(int(sizes.sum())) - np.repeat(begin, sizes) + 1
    ways = seatings(int(sizes.max(initial=1)), discount)[np.repeat(sizes * (sizes - 1) // 2, sizes) + number - 1]
    for step in range(steps):
        # Given this draw for each context, the numbers of tables of its dishes do not depend on each other.
        rate = rng.standard_gamma(STRENGTH / discount + np.bincount(context, tables))[context[several]]
        if root:
            rate /= dishes
        else:
            served = np.bincount(dish, tables)
            others = served[dish[several]] - tables[several] + 1
            rate *= (others - discount + (STRENGTH + discount * dishes) / (dishes + 1)) / (STRENGTH + served.sum())
        if len(few):
            weight = ways + number * np.repeat(np.log(discount * rate[: len(few)]), sizes)
            weight = np.cumsum(np.exp(weight - np.repeat(np.maximum.reduceat(weight, begin), sizes)))
            before, after = np.append(0, weight)[begin], weight[begin + sizes - 1]
            drawn = np.searchsorted(weight, before + rng.random(len(few)) * (after - before), "right")
            tables[few] = np.clip(drawn - begin, 0, sizes - 1) + 1
        tables[many] = _tables_of_many(customers[many], rate[len(few) :], discount, rng)
        if step >= steps // 2:
            total, kept = total + tables, kept + 1
    return total / kept


def discount_of(customers: np.ndarray) -> float:
    """The usual estimate of a discount from how many counts are 1 and 2."""
    once, twice = int((customers == 1).sum()), int((customers == 2).sum())
    return min(0.95, max(0.1, once / max(1, once + 2 * twice)))


def _short(x: np.ndarray) -> pa.Array:
    """The lower 48 bits of hashes."""
    return pa.Array.from_buffers(pa.binary(6), len(x), [None, pa.py_buffer(np.ascontiguousarray(x.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]))])


def _long(column: pa.ChunkedArray) -> np.ndarray:
    """Hashes that :func:`_short` cut."""
    parts = [np.frombuffer(c.buffers()[1], np.uint8)[6 * c.offset : 6 * (c.offset + len(c))] for c in column.chunks]
    out = np.zeros((len(column), 8), np.uint8)
    out[:, :6] = np.concatenate([np.zeros(0, np.uint8), *parts]).reshape(-1, 6)
    return out.view("<u8").ravel().astype(np.uint64)


_LOW = np.uint64((1 << 48) - 1)


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def _planes(x: np.ndarray) -> pa.RecordBatch:
    """Numbers below 2 ** 32 as a column for each of their bytes, which compresses better."""
    b = x.astype("<u4").view(np.uint8).reshape(-1, 4)
    return _batch(**{f"b{k}": np.ascontiguousarray(b[:, k]) for k in range(4)})


def _numbers(planes: pa.Table) -> np.ndarray:
    """The numbers that :func:`_planes` parted."""
    return sum(planes[f"b{k}"].to_numpy().astype(np.int64) << 8 * k for k in range(4))


def _slices(docs: DataFrame) -> DataFrame:
    """Slices of texts: ``words`` with their numbers of training tokens, ``tokens`` as numbers of words, ``docs``, and ``common`` words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column("text"), READ):
                ids, train = (batch.column(c).slice(at, len(texts)) for c in ("doc_id", "train"))
                at += len(texts)
                b, starts = flat_bytes(texts)
                b = LOWER[b]
                begin, end, first = word_spans(b, starts)
                coded = compact_words(b, begin, end).dictionary_encode()
                words = pa.concat_arrays([coded.dictionary.cast(pa.binary()), pa.array([b""])])
                n = np.diff(first) + 1
                tokens = np.full(int(n.sum()), len(words) - 1, np.int32)
                inside = np.ones(len(tokens), bool)
                inside[np.cumsum(n) - 1] = False
                tokens[inside] = coded.indices.to_numpy(zero_copy_only=False)
                learned = np.bincount(tokens, np.repeat(train.to_numpy(zero_copy_only=False), n), len(words)).astype(np.int64)
                frequent = np.argsort(-np.bincount(tokens), kind="stable")  # small numbers for frequent words take less space
                words, learned, tokens = words.take(pa.array(frequent)), learned[frequent], np.argsort(frequent)[tokens]
                common = np.flatnonzero(learned > FREQUENT * len(tokens))
                row = {
                    "slice": number,
                    "words": packed(_batch(word=words, n=learned)),
                    "tokens": packed(_planes(tokens)),
                    "docs": packed(_batch(doc_id=ids, train=train, n=n)),
                    "n": int(learned.sum()),
                    "size": len(tokens),
                    "common": [{"hash": int(h), "n": int(k)} for h, k in zip(hashes_of(words)[common].view(np.int64), learned[common])],
                }
                number += 1
                yield pa.RecordBatch.from_pylist([row], SLICE)

    return docs.mapInArrow(read, "slice long, words binary, tokens binary, docs binary, n long, size long, common array<struct<hash: long, n: long>>")


SLICE = pa.schema([("slice", pa.int64()), ("words", pa.binary()), ("tokens", pa.binary()), ("docs", pa.binary()), ("n", pa.int64()), ("size", pa.int64()),
                   ("common", pa.list_(pa.struct([("hash", pa.int64()), ("n", pa.int64())])))])


class Pairs:
    """The distinct pairs of a slice, in the order in which their parts are asked."""

    def __init__(self, words: pa.Table, tokens: np.ndarray, parts: int, rooms: tuple[np.ndarray, np.ndarray]):
        hashed = hashes_of(words["word"].combine_chunks()) & _LOW
        before = np.append(tokens[-1], tokens[:-1])  # the first word follows an end
        self.of_token, self.first = distinct_steps(before.astype(np.int64), tokens.astype(np.int64))
        self.context, self.word = before[self.first], tokens[self.first]
        u, w = hashed[self.context], hashed[self.word]
        divided, count = rooms
        room = np.zeros(len(u), np.uint64)
        if len(divided):
            k = np.minimum(np.searchsorted(divided, u), len(divided) - 1)
            room = np.where(divided[k] == u, mix(w) % count[k], np.uint64(0))
        self.part = ((mix(u) % np.uint64(parts) + room) % np.uint64(parts)).astype(np.int64)
        self.order = np.lexsort((u, self.part))
        self.u, self.w = u[self.order], w[self.order]
        self.parts, self.edges = np.unique(self.part[self.order], return_index=True)
        self.edges = np.append(self.edges, len(u))


def _ask_pairs(slices: DataFrame, parts: int, rooms) -> DataFrame:
    """``slice, part, block``: each pair of a slice and how often it occurs in training texts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                docs = unpacked(row["docs"])
                pairs = Pairs(unpacked(row["words"]), _numbers(unpacked(row["tokens"])), parts, rooms.value)
                train = np.repeat(docs["train"].to_numpy(), docs["n"].to_numpy())
                n = np.bincount(pairs.of_token, train, len(pairs.order)).astype(np.int64)[pairs.order]
                for part, a, b in zip(pairs.parts.tolist(), pairs.edges, pairs.edges[1:]):
                    u = pairs.u[a:b].copy()  # in ascending order, so that a repeated one can be left out
                    u[1:][u[1:] == u[:-1]] = 0
                    block = packed(_batch(u=_short(u), w=_short(pairs.w[a:b]), n=n[a:b]))
                    yield _batch(slice=[row["slice"]], part=[part], block=pa.array([block], pa.binary()))

    return slices.select("slice", "words", "tokens", "docs").mapInArrow(ask, "slice long, part long, block binary")


def _rows(slices, parts, kind: int, blocks: list[bytes], known=0.0, customers=0.0, left=0.0) -> pa.Table:
    n = len(blocks)
    return pa.table({"slice": pa.array(slices, pa.int64()), "part": pa.array(parts, pa.int64()), "kind": pa.array([kind] * n, pa.int32()),
                     "block": pa.array(blocks, pa.binary()), "known": pa.array([float(known)] * n), "customers": pa.array([float(customers)] * n), "left": pa.array([float(left)] * n)})


def _seat_part(words_parts: int):
    """A function that seats the customers of one part.  It answers each slice with what its pairs keep after the discount
    (kind 0), and tells the parts of the words how many tables serve a word and what it leaves as a context (kind 1)."""

    def run(key: tuple, asked: pa.Table) -> pa.Table:
        asked = asked.sort_by("slice")
        blocks = [unpacked(b.as_buffer()) for b in asked["block"]]
        u = np.concatenate([np.maximum.accumulate(_long(b["u"])) for b in blocks])
        w = np.concatenate([_long(b["w"]) for b in blocks])
        n = np.concatenate([b["n"].to_numpy() for b in blocks])
        context, contexts = pd.factorize(u)
        dish, dishes = pd.factorize(w)
        pair, first = distinct_steps(context, dish)
        customers = np.bincount(pair, n).astype(np.int64)
        held = np.flatnonzero(customers)
        keep = np.zeros(len(customers))
        out = []
        if len(held):
            of, dish_of = context[first[held]], np.unique(dish[first[held]], return_inverse=True)
            discount = discount_of(customers[held])
            tables = seat(customers[held], of, dish_of[1], discount, seed=key[0].as_py())
            keep[held] = customers[held] - discount * tables
            names = np.concatenate([dishes[dish_of[0]], contexts])
            served = np.concatenate([np.bincount(dish_of[1], tables), np.zeros(len(contexts))])
            left = np.concatenate([np.zeros(len(dish_of[0])), np.bincount(of, discount * tables, len(contexts))])
            to = (mix(names) % np.uint64(words_parts)).astype(np.int64)
            order = np.lexsort((names, to))
            ids, edge = np.unique(to[order], return_index=True)
            cut = [order[a:b] for a, b in zip(edge, [*edge[1:], len(order)])]
            out.append(_rows([-1] * len(ids), ids, 1, [packed(_batch(step=np.diff(names[i], prepend=np.uint64(0)), served=served[i].astype(np.float32), left=left[i].astype(np.float32))) for i in cut]))
        ends = np.cumsum([len(b) for b in blocks])
        answers = [packed(_batch(keep=keep[pair[e - len(b) : e]].astype(np.float32))) for b, e in zip(blocks, ends)]
        return pa.concat_tables([*out, _rows(asked["slice"], asked["part"], 0, answers)])

    return run


def _word_order(words: pa.Table, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order in which a slice's words ask their parts, these parts, and where each begins (with the end)."""
    part = (mix(hashes_of(words["word"].combine_chunks()) & _LOW) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    ids, edges = np.unique(part[order], return_index=True)
    return order, ids, np.append(edges, len(order))


def _ask_words(slices: DataFrame, parts: int) -> DataFrame:
    """Each word of a slice and how often it occurs in training texts (kind 2)."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = unpacked(row["words"])
                order, ids, edges = _word_order(words, parts)
                words = words.take(order).combine_chunks()
                blocks = [packed(words.slice(a, b - a).to_batches()[0]) for a, b in zip(edges, edges[1:])]
                yield from _rows([row["slice"]] * len(ids), ids, 2, blocks).to_batches()

    return slices.select("slice", "words").mapInArrow(ask, ROW)


def _seat_words(key: tuple, rows: pa.Table) -> pa.Table:
    """Seat the parent restaurant's customers for the words of one part.  Answers each slice with its words' training tokens, what
    they keep in the parent restaurant and what they leave to it as contexts (kind 3)."""
    rows = rows.sort_by([("kind", "ascending"), ("slice", "ascending")])
    kind = rows["kind"].to_numpy()
    sent = [unpacked(b.as_buffer()) for b in rows["block"].filter(pa.array(kind == 1))]
    asked = rows.filter(pa.array(kind == 2))
    if not len(asked):
        return _rows([], [], 3, [])
    blocks = [unpacked(b.as_buffer()) for b in asked["block"]]
    coded = pa.concat_tables(blocks)["word"].combine_chunks().dictionary_encode()
    of, words = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    tokens = np.bincount(of, np.concatenate([b["n"].to_numpy() for b in blocks]), len(words))
    hashed = hashes_of(words) & _LOW
    served, left = np.zeros(len(words)), np.zeros(len(words))
    order = np.argsort(hashed)
    for b in sent:
        at = order[np.searchsorted(hashed[order], np.cumsum(b["step"].to_numpy()))]
        np.add.at(served, at, b["served"].to_numpy())
        np.add.at(left, at, b["left"].to_numpy())
    customers = np.rint(served).astype(np.int64)
    held, keep, gone = np.flatnonzero(customers), np.zeros(len(words)), 0.0
    if len(held):
        discount = discount_of(customers[held])
        tables = seat(customers[held], np.zeros(len(held), np.int64), np.arange(len(held)), discount, root=True, seed=key[0].as_py())
        keep[held], gone = customers[held] - discount * tables, float((discount * tables).sum())
    ends = np.cumsum([len(b) for b in blocks])
    cut = [of[e - len(b) : e] for b, e in zip(blocks, ends)]
    answers = [packed(_batch(n=tokens[i].astype(np.int64), keep=keep[i].astype(np.float32), left=left[i].astype(np.float32))) for i in cut]
    totals = _rows([-1], [-1], 4, [b""], (tokens > 0).sum(), customers.sum(), gone)
    return pa.concat_tables([_rows(asked["slice"], asked["part"], 3, answers), totals])


def _score_slice(parts: int, word_parts: int, rooms, totals: tuple[int, float, float, float]):
    """A function that scores the texts of one slice from the answers to its pairs and words."""
    n, known, customers, left = totals

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        by_kind = {k: rows.filter(pa.array(rows["kind"].to_numpy() == k)).sort_by("part") for k in (0, 3, 5, 6, 7)}
        words, tokens, docs = (unpacked(by_kind[k]["block"][0].as_buffer()) for k in (5, 6, 7))
        tokens = _numbers(tokens)
        pairs = Pairs(words, tokens, parts, rooms.value)
        keep = np.empty(len(pairs.order))
        keep[pairs.order] = np.concatenate([unpacked(b.as_buffer())["keep"].to_numpy() for b in by_kind[0]["block"]])
        order, _, _ = _word_order(words, word_parts)
        answers = pa.concat_tables(unpacked(b.as_buffer()) for b in by_kind[3]["block"])
        count, parent, gone = (np.empty(len(order)) for _ in range(3))
        for column, name in ((count, "n"), (parent, "keep"), (gone, "left")):
            column[order] = answers[name].to_numpy()
        parent = (parent + (STRENGTH + left) / (known + 1)) / (STRENGTH + customers)
        u, w = pairs.context, pairs.word
        pair = np.log10((keep + (STRENGTH + gone[u]) * parent[w]) / (STRENGTH + count[u]))
        base = np.log10((count + 1) / (n + known + 1))
        sizes = docs["n"].to_numpy()
        begin = np.cumsum(sizes) - sizes
        each = lambda values: np.add.reduceat(values, begin)
        return pa.table({"doc_id": docs["doc_id"], "train": docs["train"], "n_tokens": pa.array(sizes, pa.int64()), "n_known": each((count > 0)[tokens].astype(np.int64)),
                         "base_score": each(base[tokens]), "score": each(pair[pairs.of_token])})

    return run


def scores(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, train, n_tokens, n_known, train_tokens, base_score, score`` of each document.

    The model learns from the rows for which ``train`` holds.  ``score`` is its base-10 logarithm of the text's probability,
    ``base_score`` that of single words with add-one smoothing; ``n_known`` counts the tokens that occur in
    training texts, ``train_tokens`` all tokens of these.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    path = new_work_dir(spark, "language-model")
    _slices(texts).write.parquet(path)
    slices = spark.read.parquet(path)
    n, size = slices.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("size"), F.lit(0))).first()
    parts = word_parts = max(1, -(-size // PART))
    # At most a thousand words of a slice are this common.
    common = slices.select(F.explode("common").alias("c")).groupBy("c.hash").agg(F.sum("c.n").alias("n")).where(F.col("n") > FREQUENT * n).orderBy("hash").collect()
    common = sorted((r.hash & int(_LOW), min(parts, -(-4 * parts * r.n // n))) for r in common)
    rooms = spark.sparkContext.broadcast((np.array([h for h, _ in common], np.uint64), np.array([k for _, k in common], np.uint64)))
    seated = stored_copy(_ask_pairs(slices, parts, rooms).groupBy("part").applyInArrow(_seat_part(word_parts), ROW))
    words = seated.where("kind = 1").union(_ask_words(slices, word_parts))
    answers = stored_copy(words.groupBy("part").applyInArrow(_seat_words, ROW))
    total = answers.where("kind = 4").agg(*(F.coalesce(F.sum(c), F.lit(0.0)) for c in ("known", "customers", "left"))).first()
    own = slices.select("slice", F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(c).alias("block")) for k, c in ((5, "words"), (6, "tokens"), (7, "docs"))))).alias("b"))
    rows = own.select("slice", F.lit(0).cast("long").alias("part"), "b.kind", "b.block")
    for more in (seated.where("kind = 0"), answers.where("kind = 3")):
        rows = rows.union(more.select("slice", "part", "kind", "block"))
    score = _score_slice(parts, word_parts, rooms, (n, *total))
    found = rows.groupBy("slice").applyInArrow(score, "doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double")
    return found.select("doc_id", "train", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")
