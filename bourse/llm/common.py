"""Helpers shared by the corpus operators: inputs and flat text buffers."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.storage import stored_copy

#: Bytes of text that one step of numpy work takes at once; bounds a task's memory.
SLICE_BYTES = 4 << 20


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, named ``doc_id`` and ``text``; a null text is empty."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))


def join_each(rows: DataFrame, answers: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``answers``, which has one short row for each value of the column ``key``.

    A value that very many rows share would keep one task busy.  Fewer than a thousand values can hold more than a
    thousandth of the rows each: their answers are broadcast, and only the other rows move to where their answers are.  A null
    value has no answer.  Both tables are read several times, so costly ones should be stored before.
    """
    most = rows.count() / 1000
    shared = stored_copy(rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > most))
    marked = rows.join(F.broadcast(shared), key, "left")
    stay = F.col("_n").isNotNull() | F.col(key).isNull()
    near = F.broadcast(answers.join(F.broadcast(shared.select(key)), key, "left_semi"))
    return marked.where(stay).join(near, key, how).unionByName(marked.where(~stay).join(answers, key, how)).drop("_n")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The JSON of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of an array of texts, each of about ``most`` bytes or one longer text."""
    if not len(texts):
        return
    texts = pc.fill_null(texts, "")
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(edges, edges[1:]):
        yield texts.slice(a, b - a)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (with the end)."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def distinct_steps(path: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for the distinct pairs of two non-negative integers (``step`` may be -1), in order of appearance,
    and where each pair first occurs."""
    number, pairs = pd.factorize(path * (int(step.max(initial=0)) + 2) + step + 1)
    first = np.zeros(len(pairs), np.int64)
    first[number[::-1]] = np.arange(len(number))[::-1]
    return number, first


def packed(rows: pa.RecordBatch) -> bytes:
    """Rows as compressed bytes, to be sent as one value."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as f:
        f.write_batch(rows)
    return out.getvalue().to_pybytes()


def unpacked(block: pa.Buffer | bytes) -> pa.Table:
    """The rows of a value that :func:`packed` made."""
    return pa.ipc.open_stream(block).read_all()
