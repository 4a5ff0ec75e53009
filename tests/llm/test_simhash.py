"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
import xxhash

from bourse.llm import simhash
from bourse.llm.components import components


def plain_fingerprint(text: str, k: int = 3) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    if not words:
        return 0
    rows = [words[i : i + k] for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), seed=42) for r in rows]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_groups_equal_all_pairs_on_texts(spark):
    pick = random.Random(3)
    base = [" ".join(pick.choice("ABCDEFGHIJKLMNOP") * 2 for _ in range(120)) for _ in range(12)]
    texts = ["", None, " \t", "One", "one two", *base]
    for t in base:
        for _ in range(5):
            words = t.split()
            words[pick.randrange(len(words))] = "zz"
            texts.append(" ".join(words))
    texts += base[:3]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    prints = {i: plain_fingerprint(t or "") for i, t, _ in rows}
    assert {r.doc_id: r.fp % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == plain_groups(prints, 2)


def test_links_of_random_fingerprints_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    seeds = rng.integers(-(2**63), 2**63, 60)
    near = [int(s) ^ int(sum(1 << int(b) for b in rng.choice(62, 2, replace=False))) for s in seeds for _ in range(4)]
    values = sorted({0, 3, 7, *map(int, seeds), *near})
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fp long"), 2)
    pairs = links.collect()
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 2 for a, b in pairs)
    roots = {r.node: r.root for r in components(links).collect()}
    want = plain_groups({v: v % (1 << 64) for v in values}, 2)
    assert {v: roots.get(v, v) for v in values} == want


def test_thresholds_add_up():
    costs = [[0.0, 5.0, 50.0, 500.0], [0.0, 1.0, 20.0, 300.0], [0.0, 2.0, 30.0, 400.0]]
    assert simhash.allocate(costs, 0) == (8.0, [0, 0, 0])
    assert sum(simhash.allocate(costs, 1)[1]) == 1


def test_one_row_of_each_group_stays(spark):
    text = "the quick brown fox jumps over the lazy dog again and again"
    rows = [(3, text, 1), (1, text, 2), (2, "something else entirely, quite different", 3), (1, text, 4), (None, None, 5)]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string, _n int"))
    assert sorted((r.doc_id for r in kept.select("doc_id").collect()), key=str) == [1, 2, None]


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    assert {(r.node, r.root) for r in components(links).collect()} == {(i, 0) for i in range(1, 41)}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
