"""Fitting a small model on a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.common import id_and_text


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text, label`` of at most ``most`` labelled documents, half of them from each class where
    there are enough.  Which ones is decided by a hash of the id, so it is the same in every run.
    ``labels`` holds doc_id and 0 or 1 in the column ``label``; rows with a null count as unlabelled."""
    known = labels.where(f"doc_id is not null and {label} is not null").groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    each = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2) for k in (0, 1)]
    chosen = reduce(DataFrame.union, each)  # at most ``most`` pairs of integers
    return id_and_text(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def fit_once(sample: DataFrame, fit: Callable[[pa.Array, pa.Array], bytes]) -> bytes:
    """What ``fit`` makes of the sample's texts and labels, computed by one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "label": pa.int32()})
        rows = pa.Table.from_batches([b.cast(schema) for b in batches], schema).sort_by([("doc_id", "ascending"), ("label", "ascending")])
        rows = rows.combine_chunks()
        text, label = (pa.concat_arrays(rows[c].chunks or [pa.array([], schema.field(c).type)]) for c in ("text", "label"))
        yield pa.RecordBatch.from_pydict({"model": pa.array([fit(text, label)], pa.binary())})

    found = sample.repartition(1).mapInArrow(run, "model binary").first()
    return bytes(found["model"]) if found else fit(pa.array([], pa.string()), pa.array([], pa.int32()))  # an empty plan runs no task
