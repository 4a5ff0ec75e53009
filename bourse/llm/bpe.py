"""Byte-level BPE encoding and decoding with forced boundaries.

A merge only ever builds a token of the vocabulary.  So where two neighbouring bytes
occur inside no token, no merge can cross, and the text may be cut there before it is
encoded.  The cuts fall between words and around punctuation; the resulting fragments
repeat far more than texts do, each distinct one is encoded once, and the ids are
concatenated.

Some of these places also matter to the split pattern that runs before the merges (white
space looks ahead, an apostrophe looks at what follows), so a cut is made only where the
pattern matches the same on both sides: before white space, or after an ASCII character
that is not white space if no apostrophe follows.  Special tokens in a text are fragments
of their own.

A null or empty text has no ids and decodes to the empty text.  Repeated rows and ties need
no care: each row is encoded by itself.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.common import flat_bytes, text_slices
from bourse.llm.fragments import FragmentEncoder, cut_special


def byte_of_char() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters stand for themselves, the other bytes take the characters from 256 on, in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ForcedBoundaryCodec:
    def __init__(self, spec: str):
        tokens, of = json.loads(spec), byte_of_char()
        self.special = {x["content"].encode(): x["id"] for x in tokens["added_tokens"]}
        self.bytes_of = {i: bytes(of[c] for c in t) for t, i in tokens["model"]["vocab"].items()}
        self.bytes_of |= {i: t for t, i in self.special.items()}
        inside = np.zeros(1 << 16, bool)
        for t in self.bytes_of.values():
            b = np.frombuffer(t, np.uint8).astype(np.uint16)
            inside[b[:-1] << 8 | b[1:]] = True
        before, after = np.divmod(np.arange(1 << 16), 256)
        space = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
        plain = (before < 128) & ~space[before] & (after != ord("'"))
        continues = (after & 0xC0) == 0x80
        #: Whether a text is cut between two bytes, by both bytes.
        self.cut = ~inside & ~continues & (space[after] | plain)
        self.encoder = FragmentEncoder(spec, separator=next(iter(self.special)).decode())

    def fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The fragments of all texts in order, and the first fragment of each text (with the end)."""
        b, starts = flat_bytes(texts)
        cut = np.zeros(len(b) + 1, bool)
        if len(b):
            cut[1:-1] = self.cut[b[:-1].astype(np.uint16) << 8 | b[1:]]
            cut_special(cut, b, starts, self.special)
        cut[starts] = True
        edges = np.flatnonzero(cut)
        edges = edges if len(b) else edges[:1]
        pieces = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(b)])
        return pieces, np.searchsorted(edges, starts)

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text."""
        parts = []
        for some in text_slices(texts):
            pieces, first = self.fragments(some)
            ids, counts = self.encoder.encode(pieces)
            ends = np.concatenate([[0], np.cumsum(counts)])[first]
            parts.append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; bytes that are no valid UTF-8 become U+FFFD."""
        of = self.bytes_of.__getitem__
        texts = (b"".join(map(of, x.values.to_numpy(zero_copy_only=False).tolist())) if x.is_valid else b"" for x in ids)
        return pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())


_codecs: dict[int, ForcedBoundaryCodec] = {}


def _codec(spec) -> ForcedBoundaryCodec:
    """The codec of a broadcast specification, kept while the Python worker lives."""
    if spec.value[0] not in _codecs:
        _codecs.clear()
        _codecs[spec.value[0]] = ForcedBoundaryCodec(spec.value[1])
    return _codecs[spec.value[0]]


def round_trip_function(spark: SparkSession, spec: str):
    """A function from a text column to a struct of its ``ids`` and of the text ``decoded`` from them.
    ``spec`` is the JSON of a byte-level BPE tokenizer."""
    shared = spark.sparkContext.broadcast((hash(spec), spec))

    @F.arrow_udf("ids array<int>, decoded string")
    def of_text(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared)
        for x in texts:
            ids = codec.encode(x)
            yield pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    return lambda text: of_text(F.coalesce(text.cast("string"), F.lit("")))


def encoded(docs: DataFrame, spec: str, text_col: str = "text", ids_col: str = "ids", decoded_col: str = "decoded") -> DataFrame:
    """``docs`` with the ids of its texts and what these ids decode to; columns of those names are replaced."""
    both = round_trip_function(docs.sparkSession, spec)(docs[text_col])
    others = [c for c in docs.columns if c not in (ids_col, decoded_col)]
    done = docs.select(F.struct(*others).alias("row"), both.alias("both")) if others else docs.select(both.alias("both"))
    return done.select(*(F.col("row")[c].alias(c) for c in others), F.col("both.ids").alias(ids_col), F.col("both.decoded").alias(decoded_col))
