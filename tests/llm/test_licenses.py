"""Licence notices and their inheritance on a small tree made up for the test."""

from pathlib import Path

from bourse.llm import licenses
from bourse.llm.licenses import TEMPLATES, file_licenses


def test_notices_and_nearest_ancestor(spark):
    prose = "the word of this work and under that source is in the public general use\n" * 3
    rows = [(f"t/{k}.txt", f"{prose}{v}\n{prose}") for k, v in TEMPLATES.items()]
    rows += [
        ("a/LICENSE", "Released under the\nMIT License."),
        ("a/x.py", prose),
        ("a/b/c/y.py", None),
        ("a/b/COPYING", "licensed under the apache license version 2.0"),
        ("a/b/c/z.py", "# This work is licensed under the GNU General Public License, version 3"),
        ("top.txt", ""),
        ("b/none.txt", "a driving license is no software license, said the public officer of all rights"),
        (None, "Released under the MIT License."),
        ("a/x.py", prose),
    ]
    files = spark.createDataFrame([(p, t, "mine") for p, t in rows], "path string, text string, license string")
    got = file_licenses(files).collect()
    assert len(got) == len(rows)
    by = {r.path: (r.license, r.stated_in) for r in got}
    assert {k: by[f"t/{k}.txt"][0] for k in TEMPLATES} == {k: k for k in TEMPLATES}
    assert by["a/x.py"] == ("MIT", "a/LICENSE") and by["a/b/c/y.py"] == ("Apache-2.0", "a/b/COPYING")
    assert by["a/b/c/z.py"] == ("GPL-3.0", "a/b/c/z.py")
    assert by["top.txt"] == by["b/none.txt"] == by[None] == (None, None)


def test_licence_file_at_the_root(spark):
    files = spark.createDataFrame([("LICENSE", "All rights reserved."), ("deep/er/file", "")], "path string, text string")
    assert {r.path: r.license for r in file_licenses(files).collect()} == dict.fromkeys(["LICENSE", "deep/er/file"], "all-rights-reserved")


def test_empty_table(spark):
    assert file_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_words_beside_a_notice_make_no_difference(spark):
    texts = {
        "This project is released under the MIT License.": "MIT",
        "Copyright 2021 Foo. Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.": "Apache-2.0",
        "# Zanzibar quokka xylophone; released\n# under the MIT\n# License; more unusual vocabulary follows": "MIT",
        "Released under the Zebra License.": None,
    }
    rows = [(f"{i}.py", t) for i, t in enumerate(texts)] + [(f"more/{i}", f"filler number {i}") for i in range(500)]
    got = {r.path: r.license for r in file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert [got[f"{i}.py"] for i in range(len(texts))] == list(texts.values())


def test_full_texts_titles_and_headers(spark):
    full = {p.stem: p.read_text() for p in (Path(licenses.__file__).parent / "license_texts").glob("*.txt")}
    rows = [(f"full/{k}/LICENSE", f"Copyright (c) 2020 Jo Doe. All rights reserved.\n\n{v}", k) for k, v in full.items()]
    rows += [(f"title/{k}/COPYING", v.replace("*", ""), k) for k, v in licenses.TITLES.items()]
    rows += [(f"line/{k}/{i}.c", f"/* {x.replace('*', '')} */ int main", k) for k, v in TEMPLATES.items() for i, x in enumerate(v.split("\n"))]
    rows += [("other/1.c", "// SPDX-License-Identifier: Zlib", None), ("other/2.txt", "they read about the MIT License", None)]
    rows += [(f"full/{k}/below/x", "", k) for k in full]
    got = {r.path: r.license for r in file_licenses(spark.createDataFrame([r[:2] for r in rows], "path string, text string")).collect()}
    assert got == {path: k for path, _, k in rows}
