"""Near-duplicate documents by SimHash fingerprints.

Each text becomes a 64-bit fingerprint of its word shingles, and fingerprints that differ in
few bits are linked.  To find the links without comparing all pairs, the 64 bits are grouped
into partitions, correlated bits together, and each partition gets a threshold of its own.  By
the generalised pigeonhole principle, when the thresholds of m partitions add up to
``max_bits - m + 1``, two linked fingerprints agree within the threshold in at least one of
them.  A dynamic program picks the thresholds with the fewest expected candidates, from bit
statistics of all fingerprints.

Fingerprints that meet in a partition are then verified.  Where only two meet, their bits are
compared.  Where more do, listing all pairs could take the square of their number; but two
fingerprints differ in at most 2r bits exactly if flipping at most r bits in each can make
them equal, so each is filed under all fingerprints within r bits, and those filed together
are linked.  That costs the same for a fingerprint however many others are near it.

Rows with a null or empty text, or one without words, have fingerprint zero and are linked like
any other.  Repeated rows share a fingerprint and a component.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.common import id_and_text, join_each
from bourse.llm.components import components
from bourse.storage import stored_copy

BITS = 64


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The majority of the XXH64 hashes (seed 42) of a text's shingles, bit by bit."""
    words = text.lower().split()  # of bytes: A-Z only, and ASCII white space only
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(b" ".join(x), 42) for x in rows]), np.uint8).reshape(-1, 8)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[i : i + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fp``: the fingerprint of each text as a signed long."""

    @F.arrow_udf("long")
    def of_text(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for x in texts:
            yield pa.array((fingerprint(t.as_buffer().to_pybytes(), shingle) for t in x), pa.int64())

    return id_and_text(docs, id_col, text_col).select("doc_id", of_text("text").alias("fp"))


def bit_products(fps: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for each two bits the number with both set."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((BITS, BITS)), 0
        for b in batches:
            x = b.column(0).to_numpy(zero_copy_only=False).astype(">i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(x, axis=1).astype(np.float32)
            total, n = total + bits.T @ bits, n + len(bits)
        yield pa.RecordBatch.from_pydict({"pair": np.arange(BITS * BITS + 1, dtype=np.int32), "n": np.append(total.ravel(), n).astype(np.int64)})

    counts = np.zeros(BITS * BITS + 1, np.int64)
    for pair, n in fps.select("fp").mapInArrow(sums, "pair int, n long").groupBy("pair").sum("n").collect():
        counts[pair] = n  # one number for each two bits, whatever the size of the input
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def grouped_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in groups of about equal size, each grown by the bit most correlated with it."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        group = [min(left)]
        left -= {group[0]}
        while len(group) < (BITS * (k + 1)) // parts - (BITS * k) // parts:
            group.append(max(left, key=lambda i: (related[i, group].sum(), -i)))
            left -= {group[-1]}
        groups.append(sorted(group))
    return groups


def expected_candidates(n: int, p: np.ndarray, group: list[int], threshold: int) -> float:
    """Cost of a threshold in a group of bits: keys to file, and pairs of n fingerprints expected
    to differ there in at most that many bits.  A threshold of -1 leaves the group out."""
    if threshold < 0:
        return 0.0
    within = np.zeros(threshold + 2)
    within[0] = 1.0
    for q in 2 * p[group] * (1 - p[group]):
        within[1:] = within[1:] * (1 - q) + within[:-1] * q
        within[0] *= 1 - q
        within[-1] = 0.0
    return n * comb(len(group), threshold) + n * n / 2 * within.sum()


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds from -1 up that add up to ``total`` at the least cost; costs[i][t + 1] is that of
    threshold t in group i."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for so_far, (cost, chosen) in best.items():
            for t, more in enumerate(row, start=-1):
                if so_far + t not in step or cost + more < step[so_far + t][0]:
                    step[so_far + t] = (cost + more, [*chosen, t])
        best = step
    return best[total]


def partition_plan(n: int, both: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """Groups of bits with their thresholds, of all numbers of groups the cheapest."""
    p, plans = np.diag(both) / max(n, 1), []
    for parts in range(1, max_bits + 4):
        groups = grouped_bits(n, both, parts)
        costs = [[expected_candidates(n, p, g, t) for t in range(-1, max_bits + 1)] for g in groups]
        cost, chosen = allocate(costs, max_bits - parts + 1)
        plans.append((cost, [(g, t) for g, t in zip(groups, chosen) if t >= 0]))
    return min(plans, key=lambda x: x[0])[1]


def _mask(bits) -> int:
    """The long with these bits set, bit 0 being the highest."""
    m = sum(1 << (BITS - 1 - i) for i in bits)
    return m - (1 << BITS) if m >> (BITS - 1) else m


def _keys(plan: list[tuple[list[int], int]]) -> Column:
    """What a fingerprint is filed under: each group's bits less any ``threshold`` of them."""
    masks = [_mask(set(g) - set(out)) for g, t in plan for out in combinations(g, t)]
    each = F.array(*(F.lit(m).cast("long") for m in masks))
    return F.explode(F.transform(each, lambda m: F.struct(m.alias("mask"), F.col("fp").bitwiseAND(m).alias("value"))))


def near_links(fps: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` that join the distinct fingerprints ``fp`` which differ in at most ``max_bits``
    bits (an even number): not every such pair, but enough to reach each from the other."""
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    plan = partition_plan(*bit_products(fps), max_bits)
    filed = fps.select("fp", _keys(plan).alias("key"))
    shared = filed.groupBy("key").agg(F.min("fp").alias("a"), F.max("fp").alias("b"), F.count("*").alias("n")).where("n > 1")
    pairs = shared.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")
    candidates = filed.join(shared.where("n > 2"), "key", "left_semi").select("fp").distinct()
    flips = [_mask(x) for r in range(max_bits // 2 + 1) for x in combinations(range(BITS), r)]
    near = F.explode(F.transform(F.array(*(F.lit(m).cast("long") for m in flips)), lambda m: F.col("fp").bitwiseXOR(m)))
    # At most as many fingerprints as there are flips are within reach of one place.
    met = candidates.select("fp", near.alias("place")).groupBy("place").agg(F.collect_list("fp").alias("fps"))
    stars = met.where(F.size("fps") > 1).select(F.explode("fps").alias("a"), F.array_min("fps").alias("b")).where("a <> b")
    return stars.union(pairs).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fp, component_id`` for each row: its fingerprint, and the smallest id among all
    rows that it reaches through links."""
    prints = stored_copy(fingerprints(docs, shingle, id_col, text_col))
    groups = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = components(near_links(groups.select("fp"), max_bits)).select(F.col("node").alias("fp"), "root")
    rooted = stored_copy(groups.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    answers = stored_copy(join_each(rooted, least, "root").select("fp", "component_id"))
    return join_each(prints, answers, "fp").select("doc_id", "fp", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest id;
    among rows with the same id, one of each text within the group's first id."""
    text = F.xxhash64(F.coalesce(docs[text_col].cast("string"), F.lit("")))
    found = near_duplicates(docs, shingle, max_bits, id_col, text_col)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), docs[id_col].alias("id"), text.alias("text"))
    stay = rows.join(kept, rows["id"].eqNullSafe(kept["_kept"]), "left_semi")
    once = Window.partitionBy("id", "text").orderBy("text")
    return stay.withColumn("n", F.row_number().over(once)).where("n = 1").select("row.*")
