"""The corpus pipeline on documents made up for the test."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(pick, n):
    return " ".join("".join(pick.choices(["ta", "ren", "mo", "sil", "ka", "dor"], k=pick.randint(1, 3))) for _ in range(n))


def tables(spark, path, rows, labels, bench):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(bench, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")


def test_each_decision_takes_effect(spark, scratch):
    pick = random.Random(9)
    item, key = prose(pick, 30), "password=" + "q1W2e3R4" * 3  # an invented credential
    good = [prose(pick, 80) for _ in range(200)]
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate(good)]
    rows += [(300 + i, t.replace(" ", " || "), "en", "a", 0) for i, t in enumerate(good[:60])]
    rows += [(400, good[5], "en", "b", 0), (401, f"{good[6]} {item} {good[7]}", "en", "b", 0), (402, f"{prose(pick, 60)} {key}", None, None, None)]
    rows += [(403, None, None, None, None), (404, "", "en", "a", 0), rows[3]]
    labels = [(i, 1, 0) for i in range(200)] + [(300 + i, 0, 0) for i in range(60)]
    tables(spark, scratch, rows, labels, [(1, item)])
    docs, seen = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/out{i}")
        before, docs = docs, spark.read.parquet(f"{scratch}/out{i}")
        seen.append({r.doc_id: r for r in docs.collect()})
        if i < 4:
            assert docs.columns == before.columns
    assert not set(seen[0]) & set(range(300, 360)) and set(range(200)) <= set(seen[0])
    assert 400 in seen[0] and 400 not in seen[1] and set(range(200)) <= set(seen[1])
    assert set(seen[1]) - set(seen[2]) == {401}
    assert seen[3].keys() == seen[2].keys() and seen[3][402].text.endswith("[secret]") and seen[3][402].n_chars == len(seen[3][402].text)
    assert all(r.exact and r.n_tokens == len(r.ids) for r in seen[4].values())
    assert docs.count() == len(seen[4])


def test_empty_tables(spark, scratch):
    tables(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
