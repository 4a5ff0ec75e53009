"""Token ids of a corpus in fixed-width binary blocks.

Every id takes the fewest bits that hold the vocabulary, so the place of an id follows from its
index and any range unpacks with a few numpy operations.  The files are Parquet, which Spark
can write and commit on any file system.  A row is a block:

* ``shard``, ``offset``, ``until`` - the block's shard, and how many ids of that shard come before it and before the next;
* ``doc_id``, ``n_tokens`` - the documents of the block and their numbers of ids, end id included;
* ``bits``, ``packed`` - the width of an id, and the ids, highest bit first.

Documents lie in ascending order of their ids, null first, equal ids by their text.  Shards are
numbered in that order, and ``shards`` beside the blocks says how many ids come before each.

A null or empty text holds the end id only.  An empty table gives files without rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.llm.common import flat_bytes, id_and_text, text_slices
from bourse.llm.fragments import FragmentEncoder, cut_special
from bourse.llm.words import word_spans

#: ASCII letters, and ASCII characters that are neither letters nor white space.
LETTER = np.array([chr(i).isalpha() for i in range(128)] + [False] * 128)
SIGN = np.array([33 <= i < 127 and not chr(i).isalpha() for i in range(256)])

BLOCK = "shard int, offset long, until long, doc_id array<long>, n_tokens array<int>, bits int, packed binary"


def _places(bits: int) -> Iterator[tuple[int, int, int]]:
    """Eight ids fill ``bits`` bytes: id k, byte j, and how far the id is shifted right to meet the byte."""
    for k in range(8):
        for j in range(k * bits // 8, ((k + 1) * bits + 7) // 8):
            yield k, j, (k + 1) * bits - 8 * (j + 1)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2 ** bits, one after the other without gaps, the last byte filled up with zeros."""
    x = np.zeros(-(-len(ids) // 8) * 8, np.uint32)
    x[: len(ids)] = ids
    x, out = x.reshape(-1, 8), np.zeros((len(x) // 8, bits), np.uint8)
    for k, j, shift in _places(bits):
        out[:, j] |= (x[:, k] >> shift if shift >= 0 else x[:, k] << -shift).astype(np.uint8)
    return out.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """The ids from index ``start`` to before ``end``, reading only the bytes around them."""
    first = start // 8
    some = np.frombuffer(packed, np.uint8)[first * bits : -(-end // 8) * bits]
    b = np.zeros(-(-len(some) // bits) * bits, np.uint32)
    b[: len(some)] = some
    b, x = b.reshape(-1, bits), np.zeros((len(b) // bits, 8), np.uint32)
    for k, j, shift in _places(bits):
        x[:, k] |= b[:, j] << shift if shift >= 0 else b[:, j] >> -shift
    return x.ravel()[start - 8 * first : end - 8 * first] & np.uint32((1 << bits) - 1)


class WordLevelEncoder:
    """Ids of texts by a tokenizer that drops white space and parts letters from signs, so that
    a text may be cut before each word and between an ASCII letter and a sign after it."""

    def __init__(self, spec: str):
        self.encoder = FragmentEncoder(spec, most=1_000_000)
        self.special = [x["content"].encode() for x in json.loads(spec)["added_tokens"]]
        ids = lambda t: self.encoder.tokenizer.encode(t, add_special_tokens=False).ids
        if ids(" of\n the ") != ids("of") + ids("the") or ids("of, it's") != ids("of") + ids(",") + ids("it") + ids("'s"):
            raise ValueError("this tokenizer keeps white space, or signs with letters")
        self.bits = max(1, (self.encoder.tokenizer.get_vocab_size() - 1).bit_length())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by ``end_id``, and how many each text has."""
        b, starts = flat_bytes(texts)
        cut = np.zeros(len(b) + 1, bool)
        cut[1:-1] = LETTER[b[:-1]] & SIGN[b[1:]]
        cut[word_spans(b, starts)[0]] = True
        cut_special(cut, b, starts, self.special)
        cut[starts] = True
        edges = np.flatnonzero(cut) if len(b) else starts[:1]
        words = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(b)])
        ids, counts = self.encoder.encode(words)
        counts = np.diff(np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(edges, starts)]) + 1
        out, last = np.empty(len(ids) + len(texts), np.uint32), np.zeros(len(ids) + len(texts), bool)
        last[np.cumsum(counts) - 1] = True
        out[last], out[~last] = end_id, ids
        return out, counts


_encoders: dict[int, WordLevelEncoder] = {}


def write_tokens(docs: DataFrame, path: str, spec: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text with the tokenizer whose JSON is ``spec`` and write the blocks under ``path``."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((hash(spec), spec))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, text = shared.value
        encoder = _encoders.get(key) or _encoders.setdefault(key, WordLevelEncoder(text))
        shard, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for some in text_slices(batch.column("text")):
                ids, counts = encoder.encode(some, end_id)
                row = {"shard": shard, "offset": offset, "until": offset + len(ids), "doc_id": batch.column("doc_id").slice(at, len(some)).to_pylist(), "n_tokens": counts.tolist()}
                yield pa.RecordBatch.from_pylist([row | {"bits": encoder.bits, "packed": pack(ids, encoder.bits)}], SCHEMA)
                at, offset = at + len(some), offset + len(ids)

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCK).write.option("compression", "zstd").parquet(f"{path}/blocks")
    totals = spark.read.parquet(f"{path}/blocks").groupBy("shard").agg(F.max("until").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row for each shard
    totals.select("shard", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")).write.parquet(f"{path}/shards")


SCHEMA = pa.schema([("shard", pa.int32()), ("offset", pa.int64()), ("until", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int32())), ("bits", pa.int32()), ("packed", pa.binary())])


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start``: how many ids of the whole corpus come before each."""
    shards = spark.read.parquet(f"{path}/shards").select("shard", "start")
    return spark.read.parquet(f"{path}/blocks").join(F.broadcast(shards), "shard").withColumn("start", F.col("start") + F.col("offset"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each document; ``ids`` are little-endian 32-bit integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["n_tokens"], np.int64)
                edges = np.concatenate([[0], np.cumsum(counts)])
                ids = unpack(row["packed"], row["bits"], 0, int(edges[-1])).astype("<u4")
                each = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer((4 * edges).astype(np.int32)), pa.py_buffer(ids)])
                columns = [pa.array(row["doc_id"], pa.int64()), pa.array(row["start"] + edges[:-1]), pa.array(counts), each]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return read_blocks(spark, path).select("start", "doc_id", "n_tokens", "bits", "packed").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def read_range(spark: SparkSession, path: str, start: int, end: int) -> np.ndarray:
    """The ids from index ``start`` to before ``end`` of the whole corpus, from the blocks that hold them.

    The shards of the range are looked up first, so that Spark can skip all files and row groups without a block of it.
    """
    shards = spark.read.parquet(f"{path}/shards").where((F.col("start") < end) & (F.col("start") + F.col("n") > start)).orderBy("start").collect()
    blocks, parts = spark.read.parquet(f"{path}/blocks").select("shard", "offset", "until", "bits", "packed"), []
    for shard in shards:
        first, last = start - shard.start, end - shard.start
        near = blocks.where((F.col("shard") == shard.shard) & (F.col("offset") < last) & (F.col("until") > first)).orderBy("offset")
        parts += [unpack(r.packed, r.bits, max(0, first - r.offset), min(r.until, last) - r.offset) for r in near.collect()]
    return np.concatenate([np.zeros(0, np.uint32), *parts])
