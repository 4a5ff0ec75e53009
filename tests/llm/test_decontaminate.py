"""Leaked benchmark items: recall on edited copies, exact distances, clean documents left alone."""

import random

import pyarrow as pa

from bourse.llm import decontaminate


def plain_edits(item, words):
    row = [0] * (len(words) + 1)  # the item may start anywhere
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(words, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def prose(pick, n):
    return [f"w{int(15 * pick.paretovariate(0.6)) % 3000}" for _ in range(n)]


def edited(pick, words, n):
    words = list(words)
    for _ in range(n):
        at = pick.randrange(len(words))
        how = pick.randrange(3)
        words[at : at + (how != 1)] = [] if how == 0 else [f"new{pick.randrange(99)}"]
    return words


def test_distances_equal_the_plain_recurrence():
    pick = random.Random(1)
    for _ in range(200):
        item, words = pick.choices("abcd", k=pick.randint(1, 80)), pick.choices("abcd", k=pick.randint(0, 90))
        known = decontaminate.Items([0], [" ".join(item)]).items[0]
        hashed, _ = decontaminate.words_of(pa.array([" ".join(words)]))
        assert decontaminate.fewest_edits(known, hashed.tolist()) == plain_edits(item, words)


def test_edited_copies_are_found_and_clean_texts_are_not(spark):
    pick = random.Random(2)
    items = [(i, " ".join(prose(pick, pick.randint(13, 60))), 0) for i in range(60)] + [(90, None, 0), (91, "too short", 0), (None, "no id at all here, so no item", 0)]
    docs, want = [], {}
    for i, text, _ in items[:60]:
        for share in (0, 0.1, 0.2):
            copy = edited(pick, text.split(), int(share * len(text.split())))
            before, after = prose(pick, pick.randint(0, 60)), prose(pick, pick.randint(0, 60))
            want[len(docs)] = i
            docs.append((len(docs), " ".join([*before, *copy, *after]).upper().replace(" ", ", "), "x"))
    clean = len(docs)
    docs += [(clean + i, " ".join(prose(pick, 300)), "x") for i in range(60)] + [(9000, None, "x"), (9001, "", "x"), (9002, "w15 " * 50_000, "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string, doc_id int")
    found = decontaminate.leaks(table, bench).collect()
    assert all(r.doc_id < clean and r.edits <= 0.2 * r.words for r in found)
    assert len({(r.doc_id, r.item_id) for r in found} & set(want.items())) >= 0.95 * len(want)
    kept = decontaminate.without_leaks(table, bench)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {d[0] for d in docs} - {r.doc_id for r in found}


def test_short_items_and_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "ITEM_BYTES", 30)
    bench = spark.createDataFrame([(1, "one two three four five"), (2, "six seven eight nine ten eleven")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "so: One two three four five."), (2, "six seven eight nine ten eleven"), (3, "one two")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, bench).collect()} == {(1, 1), (2, 2)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert decontaminate.leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert decontaminate.leaks(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_every_edited_copy_of_a_short_item_is_found():
    pick = random.Random(3)
    for words in range(5, 25):
        items = [[f"i{k}x{j}" for j in range(words)] for k in range(60)]
        copies = [edited(pick, x, words // 5) for x in items]
        texts = [" ".join([*prose(pick, pick.randint(0, 9)), *x, *prose(pick, pick.randint(0, 9))]) for x in copies]
        found = decontaminate.Items(list(range(60)), [" ".join(x) for x in items]).search(pa.array(texts))
        assert [[x["item_id"] for x in some] for some in found] == [[k] for k in range(60)]


def test_scripts_without_blanks_and_items_of_few_words():
    items = ["床前明月光，疑是地上霜。举头望明月，低头思故乡。", "สวัสดีครับยินดีต้อนรับ", "吾輩は猫である。名前はまだ無い。", "Two words", "𠀀𠀁𠀂𠀃𠀄𠀅"]
    texts = ["他说：床前明月光疑是地上霜，举头看明月，低头思故乡！很好", "ก่อนสวัสดีครับยินดีต้อนรับหลัง", "「吾輩は猫である。名前はまだ無い。」と", "two, words!", "these two words", "x𠀀𠀁𠀂𠀃𠀄𠀅y", "", None]
    found = decontaminate.Items(list(range(5)), items).search(pa.array(texts))
    assert [[(x["item_id"], x["edits"]) for x in some] for some in found] == [[(0, 1)], [(1, 0)], [(2, 0)], [(3, 0)], [(3, 0)], [(4, 0)], [], []]


def test_items_of_few_words_are_found_as_often_as_a_plain_search_finds_them():
    pick = random.Random(4)
    items = [pick.choices("abcdef", k=n) for n in (1, 2, 3, 4) for _ in range(5)]
    texts = [pick.choices("abcdefgh", k=pick.randint(0, 12)) for _ in range(200)]
    found = decontaminate.Items(list(range(20)), [" ".join(x) for x in items]).search(pa.array([" ".join(t) for t in texts]))
    for text, some in zip(texts, found):
        within = [k for k, x in enumerate(items) if any(text[i : i + len(x)] == x for i in range(len(text)))]
        assert [x["item_id"] for x in some] == within
