"""Exact nearest vectors by inner product, term at a time.

Vectors are read as sparse rows of integers: a dimension is a term, and its postings are the
rows that have a weight there.  Queries and candidates are cut into blocks of bounded size, and
every query block meets every candidate block once.  There, term by term, each query scatters
its weight times the postings into a dense row of scores.  The best of each row are selected by
partitioning it, and the best over all blocks are merged.

Vectors that are null or hold a null, NaN or infinite component take no part.  Equal rows count
once.  Shorter vectors have zeros at the end.  Among equal scores the smaller id comes first.  An
empty table, or one without queries, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a block of candidates and of queries, about.
CANDIDATES, QUERIES = 8192, 1024
#: Queries scored at once, so that their scores stay in the processor's cache.
TOGETHER = 32


def quantised(vectors: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, x``: the floor of ``scale`` times each component, of the vectors that are all numbers."""
    x = vectors[vector_col].cast("array<double>")
    number = lambda v: F.coalesce((v > float("-inf")) & (v < float("inf")), F.lit(False))  # NaN is above infinity
    rows = vectors.where(vectors[id_col].isNotNull() & F.coalesce(F.forall(x, number), F.lit(False)))
    return rows.select(vectors[id_col].cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("x")).distinct()


def matrix(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors, from a list of ``id, x``."""
    ids, x = rows.field("id").to_numpy(zero_copy_only=False), rows.field("x")
    lengths = x.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(ids), max(lengths, default=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = x.flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    return ids[order], out[order]


def best(queries: tuple[np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray], k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ids and scores of its k best rows other than itself."""
    (query_ids, q), (ids, w) = queries, rows
    terms = min(q.shape[1], w.shape[1])
    small = terms * int(np.abs(q).max(initial=0)) * int(np.abs(w).max(initial=0)) < 2**31
    kind = np.int32 if small else np.int64
    postings = []
    for t in range(terms):
        at = np.flatnonzero(w[:, t])
        if len(at):  # a term that most rows have is kept with its zeros
            at = slice(None) if 2 * len(at) > len(w) else at
            postings.append((t, at, np.ascontiguousarray(w[at, t], kind)))
    for i in range(0, len(q), TOGETHER):
        some = q[i : i + TOGETHER].astype(kind)
        scores = np.zeros((len(some), len(w)), kind)
        for t, at, weights in postings:
            scores[:, at] += some[:, t, None] * weights
        for query, row in zip(query_ids[i : i + TOGETHER], scores):
            others = np.flatnonzero(ids != query)
            row = row[others]
            if len(row) > k:
                least = np.partition(row, len(row) - k)[len(row) - k]
                above = np.flatnonzero(row > least)
                keep = np.concatenate([above, np.flatnonzero(row == least)[: k - len(above)]])
                others, row = others[keep], row[keep]
            yield query, ids[others], row.astype(np.int64)


def _blocks(rows: DataFrame, n: int, name: str) -> DataFrame:
    block = F.pmod(F.xxhash64("id", "x"), F.lit(n)).alias(name)
    return rows.groupBy(block).agg(F.collect_list(F.struct("id", "x")).alias(f"{name}_rows"))


def top_k(rows: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row ``id, x`` that is a query, its k best others."""
    n, queries = rows.agg(F.count("*"), F.count_if(is_query)).first()
    targets = F.explode(F.sequence(F.lit(0), F.lit(n // CANDIDATES))).alias("c")
    asking = _blocks(rows.where(is_query), queries // QUERIES + 1, "q").select("q_rows", targets)
    met = asking.join(_blocks(rows, n // CANDIDATES + 1, "c"), "c").select("q_rows", "c_rows")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pair = [matrix(batch.column(c)[i].values) for c in ("q_rows", "c_rows")]
                found = list(best(*pair, k))
                columns = [np.repeat([x[0] for x in found], [len(x[1]) for x in found]), *(np.concatenate([x[j] for x in found]) for j in (1, 2))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = met.mapInArrow(score, "query_id long, vec_id long, score long").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
