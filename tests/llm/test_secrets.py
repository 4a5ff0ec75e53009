"""Secret spans against Python's regular expressions, and the verdicts by ownership.

All credentials here are made up for the test.
"""

import random
import re
import time

from pyspark.sql import functions as F

from bourse.llm import secrets

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain(text: str) -> list[tuple]:
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def scanned(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, spans int")
    return docs, secrets.scan(docs, "source", "doc_id")


def test_spans_equal_plain_patterns(spark):
    pick = random.Random(8)
    parts = ["password", "Token", "api_key", "APIKEY", "=", ": ", '"', " ", "abc", "0123456789abcdef", "deadbeef", "AKIA", "ABCDEFGH12345678", "é", "🎉", "\n", "-", "secret"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 25))) for _ in range(400)] + ["", "token=" + "a" * 50_000]
    rows = [(i, t, "one", 0) for i, t in enumerate([*texts, None])]
    got = {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans if s.kind < 3] for r in scanned(spark, rows)[1].collect()}
    assert got == {i: plain(t or "") for i, t, _, _ in rows}


def test_owners_tell_examples_from_live_keys(spark):
    example, live, opaque = "password=changeme123", "AKIA" + "Q7" * 8, "Zk9" * 8
    rows = [(i, f"see {example} ok", f"owner{i}", 0) for i in range(5)]
    rows += [(10 + i, f"key {live} and {opaque} end", "owner1", 0) for i in range(3)] + [(10, f"key {live} and {opaque} end", "owner1", 0), (None, None, None, 0)]
    docs, found = scanned(spark, rows)
    spans = {r.doc_id: r.spans for r in found.collect()}
    assert [(s.kind, s.owners, s.example) for s in spans[0]] == [(0, 5, True)]
    assert [(s.kind, s.owners, s.repositories, s.example) for s in spans[11]] == [(1, 1, 3, False), (3, 1, 3, False)]
    clean = secrets.redacted(docs, "source", "doc_id")
    assert clean.columns == docs.columns
    texts = sorted((r.doc_id or -1, r.text) for r in clean.collect() if r.text)
    assert texts[:5] == [(-1 if i == 0 else i, f"see {example} ok") for i in range(5)]
    assert [t for _, t in texts[5:]] == ["key [secret] and [secret] end"] * 4
    assert clean.where(F.col("text").isNull()).count() == 1


def test_empty_table(spark):
    assert scanned(spark, [])[1].count() == 0


def test_long_lists_of_checksums_and_clashing_names(spark):
    """Time grows with the length of a text, not with its square; a column named like one of the scan's own stays."""
    def lines(n):
        return "é\U0001f600 start\n" + "".join(f"{i:040x}  file-{i}\n" for i in range(n)) + "end"

    schema, took = "doc_id long, text string, source string, kept string", []
    for n in (2_000, 30_000):
        docs, t = spark.createDataFrame([(1, lines(n), "made-up", "x"), (2, "none", "made-up", "y")], schema), time.perf_counter()
        rows = {r.doc_id: r for r in secrets.redacted(docs, "source", "doc_id").collect()}
        took.append(time.perf_counter() - t)
        assert rows[1].text == re.sub("[0-9a-f]{24,}", "[secret]", lines(n)) and (rows[1].kept, rows[2].text) == ("x", "none")
    assert took[1] < 30 + took[0]
