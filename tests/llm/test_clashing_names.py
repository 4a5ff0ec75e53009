"""Operators that return a table's own columns leave them as they are, whatever their names."""

from bourse.llm import bpe, simhash
from bourse.llm.common import tokenizer_file

NAMES = ["_n", "_text", "_kept", "_both", "row", "both", "id", "n", "fp", "component_id"]


def test_columns_of_any_name_stay(spark):
    rows = [(i, text, *(f"{name} {i}" for name in NAMES)) for i, text in enumerate(["one two three four", "quite another text here", None])]
    docs = spark.createDataFrame(rows, ", ".join(f"`{c}` {t}" for c, t in [("doc_id", "long"), ("text", "string"), *((c, "string") for c in NAMES)]))
    kept = simhash.one_of_each(docs.union(docs))
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == sorted(rows)
    coded = bpe.encoded(docs, tokenizer_file("byte_bpe_50k.json"))
    assert coded.columns == [*docs.columns, "ids", "decoded"]
    assert sorted(tuple(r)[:-2] for r in coded.collect()) == sorted(rows)
