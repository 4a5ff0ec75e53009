"""Packed token files: round trip, order and random access."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from bourse.llm import token_files
from bourse.llm.common import tokenizer_file


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 31])
def test_packing_round_trips_from_any_index(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003, dtype=np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == (1003 * bits + 7) // 8
    for a, b in [(0, 1003), (5, 6), (8, 16), (999, 1003), (17, 17)]:
        assert token_files.unpack(packed, bits, a, b).tolist() == ids[a:b].tolist()


def test_files_hold_the_ids_of_the_library_in_order(spark, scratch):
    texts = ["Hello, world! It's  9 o'clock", None, "", " \n", "a<|endoftext|>b <|startoftext|>", "É ñ 中文 ok", "word " * 3000, "Hello, world! It's  9 o'clock"]
    ids = [5, 3, 9, 1, None, 7, 2, 5]
    spec = tokenizer_file("word_bpe_49k.json")
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts)], "doc_id long, text string, shard int")
    token_files.write_tokens(docs.repartition(3), f"{scratch}/t", spec, end_id=2)
    library, start, want = Tokenizer.from_str(spec), 0, []
    for i, t in sorted(zip(ids, texts), key=lambda x: -1 if x[0] is None else x[0]):
        each = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(each), each))
        start += len(each)
    got = token_files.read_documents(spark, f"{scratch}/t").orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == want
    flat = [x for w in want for x in w[3]]
    assert token_files.read_range(spark, f"{scratch}/t", 10, 2900).tolist() == flat[10:2900]


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, f"{scratch}/t", tokenizer_file("word_bpe_49k.json"), end_id=2)
    assert token_files.read_documents(spark, f"{scratch}/t").count() == 0


def test_a_tokenizer_that_keeps_white_space_is_refused():
    with pytest.raises(ValueError, match="white space"):
        token_files.WordLevelEncoder(tokenizer_file("byte_bpe_50k.json"))
