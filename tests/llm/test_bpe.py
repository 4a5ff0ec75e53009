"""The BPE codec against the tokenizers library, and its round trip."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bourse.llm.bpe import ForcedBoundaryCodec, encoded
from bourse.llm.common import tokenizer_file

#: Texts made up for the test, around white space, apostrophes, special tokens and long runs.
ODD = [
    "", "a", "it's  fine", "  x", "    x", "　　  x", "!'s \"'ll", "<|endoftext|>", "a  <|endoftext|> b<|endoftext|>",
    "don't!'re", "\x0b x \t y\r\n\r\n z  ", "x" * 5000, "café, ñ. 12abc '12", "<|endof", "text|>", "\x01 \x02  \x03", "a\u0085b   c",
]


@pytest.fixture(scope="module")
def spec():
    return tokenizer_file("byte_bpe_50k.json")


def test_ids_equal_the_library_on_random_texts(spec):
    pick = random.Random(1)
    parts = [*"ab cd'st  \n\t.,!?12 　é中\x01\x85", "'s", "'ll", " '", "  ", "<|endoftext|>", "<|"]
    texts = ODD + ["".join(pick.choice(parts) for _ in range(pick.randint(0, 30))) for _ in range(5000)]
    got = ForcedBoundaryCodec(spec).encode(pa.array(texts)).to_pylist()
    assert got == [x.ids for x in Tokenizer.from_str(spec).encode_batch(texts, add_special_tokens=False)]


def test_rows_round_trip_with_nulls_repeats_and_clashing_columns(spark, spec):
    rows = [(i, t, "mine") for i, t in enumerate([*ODD, None, "a", "a"])]
    out = encoded(spark.createDataFrame(rows, "doc_id long, text string, ids string"), spec).collect()
    assert [r.decoded for r in out] == [t or "" for _, t, _ in rows]
    assert out[len(ODD)].ids == []


def test_empty_table(spark, spec):
    assert encoded(spark.createDataFrame([], "doc_id long, text string"), spec).count() == 0
