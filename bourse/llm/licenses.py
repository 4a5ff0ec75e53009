"""The licence of every file in a tree, from its own words or from the directories above it.

A notice in a file is recognised by likeness to the templates below: words are weighted by how
often they stand in a notice and how rare they are among all files, and two texts are as alike
as the cosine of their weights.  A template is compared with as many words of the file as it has
itself, around each place of its first marked word; what stands before and after a notice, and
where its lines end, makes no difference.  All marked words must be there: they tell one licence from
another in the same phrase.

A licence file, one named LICENSE, LICENCE, COPYING or NOTICE, is also compared as a whole with the
full texts in ``license_texts``, and may state a licence by its title alone.  The AGPL and the
Creative Commons licences other than CC0 have no full text there and are known by title and notices.
A file without a notice of its own has the licence of the nearest licence file in its directory or one above.

A null or empty text has no notice.  A file with several notices has the likeliest, and among equal ones the
first by name; "all rights reserved" counts only beside no other.  Repeated rows get the same answer.
A null path inherits nothing.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from math import log, sqrt
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.common import join_each
from bourse.storage import stored_copy

_GNU = """Licensed under the GNU {0}*General Public License, version *{2}.
This work is licensed under the GNU {0}*General Public License, version *{2}.
under the terms of the GNU {0}*General Public License as published by the Free Software Foundation; either version *{2} of the License
under the terms of the GNU {0}*General Public License version *{2} as published by the Free Software Foundation
Licensed under the *{1}v{2}.
Licensed under the GNU *{1} v{2}.
SPDX-License-Identifier: *{1}-*{2}"""
_CC = """Licensed under *CC {0} 4.0.
This work is licensed under a Creative *Commons {1} 4.0 International License
SPDX-License-Identifier: *CC-{0}-4.0"""
#: Notices by SPDX identifier, as files state them, one on each line; a star marks a word that must be there.
TEMPLATES = {
    "AGPL-3.0": _GNU.format("*Affero ", "AGPL", "3"),
    "Apache-2.0": "Licensed under the *Apache License, Version *2.0.\nReleased under the *Apache *2.0 license.\nSPDX-License-Identifier: *Apache-*2.0",
    "BSD-2-Clause": """Use of this source code is governed by a *BSD *2-Clause license.
Licensed under the *BSD *2-Clause License.
SPDX-License-Identifier: *BSD-*2-Clause
other materials provided with the *distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS\"""",
    "BSD-3-Clause": """Use of this source code is governed by a *BSD *3-Clause license.
Licensed under the *BSD *3-Clause License.
SPDX-License-Identifier: *BSD-*3-Clause
Neither the name of the copyright holder nor the names of its contributors may be used to *endorse or promote products derived from this software""",
    "CC-BY-4.0": _CC.format("*BY", "*Attribution") + ", CC BY 4.0.",
    "CC-BY-NC-4.0": _CC.format("*BY-*NC", "*Attribution-*NonCommercial"),
    "CC-BY-NC-ND-4.0": _CC.format("*BY-*NC-*ND", "*Attribution-*NonCommercial-*NoDerivatives"),
    "CC-BY-NC-SA-4.0": _CC.format("*BY-*NC-*SA", "*Attribution-*NonCommercial-*ShareAlike"),
    "CC-BY-ND-4.0": _CC.format("*BY-*ND", "*Attribution-*NoDerivatives"),
    "CC-BY-SA-4.0": _CC.format("*BY-*SA", "*Attribution-*ShareAlike"),
    "CC0-1.0": "Dedicated to the public domain under *CC0 1.0 Universal.\nSPDX-License-Identifier: *CC0-1.0",
    "GPL-2.0": _GNU.format("", "GPL", "2"),
    "GPL-3.0": _GNU.format("", "GPL", "3"),
    "ISC": """Licensed under the *ISC License.
SPDX-License-Identifier: *ISC
Permission to use, copy, modify, and/or distribute this software for any purpose with or without *fee is hereby granted""",
    "LGPL-2.1": _GNU.format("*Lesser ", "LGPL", "2.*1"),
    "LGPL-3.0": _GNU.format("*Lesser ", "LGPL", "3") + "\nThis library is licensed under the GNU *Lesser General Public License, version *3.",
    "MIT": """Released under the *MIT License.
Licensed under the *MIT license.
Licensed under *MIT.
SPDX-License-Identifier: *MIT
Permission is hereby granted, free of charge, to any person *obtaining a copy of this software and associated documentation files""",
    "MPL-2.0": "This Source Code Form is subject to the terms of the *Mozilla Public License, v. *2.0.\nLicensed under the *Mozilla Public License *2.0.\nSPDX-License-Identifier: *MPL-*2.0",
    "all-rights-reserved": "All rights *reserved.",
}
#: Titles of licence files, marked in the same way.
TITLES = {
    "AGPL-3.0": "GNU *Affero General Public License Version *3",
    "Apache-2.0": "*Apache License Version *2.0",
    "BSD-2-Clause": "*BSD *2-Clause License",
    "BSD-3-Clause": "*BSD *3-Clause License",
    "CC-BY-4.0": "*Attribution 4.0 International",
    "CC-BY-NC-4.0": "*Attribution-*NonCommercial 4.0 International",
    "CC-BY-NC-ND-4.0": "*Attribution-*NonCommercial-*NoDerivatives 4.0 International",
    "CC-BY-NC-SA-4.0": "*Attribution-*NonCommercial-*ShareAlike 4.0 International",
    "CC-BY-ND-4.0": "*Attribution-*NoDerivatives 4.0 International",
    "CC-BY-SA-4.0": "*Attribution-*ShareAlike 4.0 International",
    "CC0-1.0": "*CC0 1.0 Universal",
    "GPL-2.0": "GNU *General Public License Version *2",
    "GPL-3.0": "GNU *General Public License Version *3",
    "ISC": "*ISC License",
    "LGPL-2.1": "GNU *Lesser General Public License Version *2.*1",
    "LGPL-3.0": "GNU *Lesser General Public License Version *3",
    "MIT": "*MIT License",
    "MPL-2.0": "*Mozilla Public License Version *2.0",
}
#: The least cosine of a notice.
ALIKE = 0.7
#: Titles begin a licence file; further on, its text names other licences.  Marked words stand among so many first ones.
TITLE_WITHIN = 30
_NOT_TERM = r"[^a-z0-9]+"
_LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)(\.[a-z]+)?$"
#: The number that stands for all full texts, among the templates.
_WHOLE = -1


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _NOT_TERM), lambda t: t != "")


def _words(text: str) -> list[str]:
    return [t for t in re.split(_NOT_TERM, text.lower()) if t]


def _full_texts() -> dict[str, Counter]:
    return {p.stem: Counter(_words(p.read_text(encoding="utf-8"))) for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}


def term_counts(texts: DataFrame) -> DataFrame:
    """``term, files``: in how many texts each word is; words of a single text are left out."""
    return texts.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).groupBy("term").agg(F.count("*").alias("files")).where("files > 1")


def _least(counts: Counter, weights: dict[str, float]) -> int:
    """How many of a template's words a text must hold at least to be alike enough."""
    squares = sorted(((n * weights[t]) ** 2 for t, n in counts.items()), reverse=True)
    enough, held = ALIKE**2 * sum(squares) * 0.999, 0.0
    for i, square in enumerate(squares, 1):
        held += square
        if held >= enough:
            return i
    return len(squares)


def _windows(text: Column, in_licence_file: Column, spans: dict[str, list[tuple]]) -> Column:
    """``of, terms`` of each place in the text that may be a notice; ``spans`` has the templates by their first marked word."""
    fields = ["of", "title", "before", "size", "least", "words", "marked"]
    kind = "map<string,array<struct<of:int,title:boolean,before:int,size:int,least:int,words:array<string>,marked:array<string>>>>"
    by_word = F.from_json(F.lit(json.dumps({word: [dict(zip(fields, s)) for s in some] for word, some in spans.items()})), kind)

    def around(t: Column, i: Column) -> Column:
        cut = lambda s: F.slice(t, F.greatest(i - s["before"], F.lit(0)) + 1, s["size"] + F.least(i - s["before"], F.lit(0)))
        found = F.transform(F.filter(by_word[F.get(t, i)], lambda s: ~s["title"] | (in_licence_file & (i < TITLE_WITHIN))), lambda s: F.struct(s.alias("s"), cut(s).alias("terms")))
        fits = lambda x: (F.size(F.array_intersect(x["terms"], x["s"]["words"])) >= x["s"]["least"]) & (F.size(F.array_except(x["s"]["marked"], x["terms"])) == 0)
        return F.transform(F.filter(found, fits), lambda x: F.struct(x["s"]["of"].alias("of"), x["terms"].alias("terms")))

    places = lambda t: F.filter(F.transform(t, lambda x, i: F.when(x.isin(*spans), i)), lambda i: i.isNotNull())
    # The words are bound to a variable, so that they are split once for each text.
    return F.flatten(F.flatten(F.transform(F.array(_terms(text)), lambda t: F.transform(places(t), lambda i: around(t, i)))))


def notices(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """``path, license, alike`` of each path that holds a notice; the likeliest of each."""
    texts = files.select(files[path_col].cast("string").alias("path"), F.coalesce(files[text_col].cast("string"), F.lit("")).alias("text"))
    spark, full = files.sparkSession, _full_texts()
    phrases = [(k, line, False) for k, v in TEMPLATES.items() for line in v.split("\n")] + [(k, v, True) for k, v in TITLES.items()]
    templates = [(i, k, Counter(_words(v))) for i, (k, v, _) in enumerate(phrases)] + [(_WHOLE, k, c) for k, c in full.items()]
    words = spark.createDataFrame([(t,) for t in sorted({t for _, _, c in templates for t in c})], "term string")
    everywhere, n = stored_copy(term_counts(texts)), texts.count()
    rarity = lambda held: F.log((n + 1) / (held + 1)) + 0.1
    known = {r.term: r.files for r in words.join(everywhere.join(F.broadcast(words), "term"), "term", "left").collect()}  # a row for each word of the templates
    weights = {t: log((n + 1) / ((k or 1) + 1)) + 0.1 if n else 1.0 for t, k in known.items()}

    spans: dict[str, list[tuple]] = {}
    for i, (_, phrase, title) in enumerate(phrases):
        marked, counts = [m.lower() for m in re.findall(r"\*([A-Za-z0-9]+)", phrase)], templates[i][2]
        spans.setdefault(marked[0], []).append((i, title, len(_words(phrase.split("*")[0])), counts.total(), _least(counts, weights), sorted(counts), marked))
    in_licence_file = F.coalesce(F.col("path").rlike(_LICENCE_FILE), F.lit(False))
    some = texts.where(F.lower("text").rlike(f"(?<![a-z0-9])({'|'.join(sorted(spans))})(?![a-z0-9])"))
    parts = some.select("path", F.inline(_windows(F.col("text"), in_licence_file, spans)))
    whole = texts.where(in_licence_file).select("path", F.lit(_WHOLE).alias("of"), _terms(F.col("text")).alias("terms"))
    compared = stored_copy(parts.union(whole).withColumn("id", F.xxhash64("of", "terms")))

    # Equal texts are counted together; that multiplies all their counts alike and leaves the cosine as it is.
    terms = compared.select("id", "of", F.explode("terms").alias("term")).groupBy("id", "of", "term").count()
    lengths = [sqrt(sum((m * weights[t]) ** 2 for t, m in c.items())) for _, _, c in templates]
    rows = [(i, k, t, float(m * weights[t] / length)) for (i, k, c), length in zip(templates, lengths) for t, m in c.items()]
    shares = F.broadcast(spark.createDataFrame(rows, "of int, license string, term string, share double"))
    weigh = F.broadcast(spark.createDataFrame(list(weights.items()), "term string, weight double"))
    weighed = terms.join(weigh, "term").withColumn("w", F.col("count") * F.col("weight"))
    dots = weighed.join(shares, ["of", "term"]).groupBy("id", "license").agg(F.sum(F.col("w") * F.col("share")).alias("dot"), F.sum(F.col("share") * F.col("share")).alias("held"))
    near = dots.where(F.col("held") >= ALIKE**2 * 0.999)  # with less of a template no text is alike enough
    ids = near.select("id").distinct()
    # Only words outside the templates are looked up among all words; the others are few, and frequent here.
    others = terms.join(ids, "id", "left_semi").join(weigh, "term", "left_anti").join(everywhere, "term", "left")
    others = others.select("id", (F.col("count") * rarity(F.coalesce("files", F.lit(1)))).alias("w"))
    length = weighed.join(ids, "id", "left_semi").select("id", "w").union(others).groupBy("id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    alike = near.join(length, "id").select("id", "license", F.round(F.col("dot") / F.col("length"), 6).alias("alike")).where(F.col("alike") >= ALIKE)
    rank = F.struct((F.col("license") == "all-rights-reserved").alias("last"), (-F.col("alike")).alias("unlike"), "license")
    best = stored_copy(alike.groupBy("id").agg(F.min(rank).alias("best")))
    found = join_each(compared.select("path", "id"), best, "id").groupBy("path").agg(F.min("best").alias("best"))
    return found.select("path", F.col("best.license").alias("license"), (-F.col("best.unlike")).alias("alike"))


def file_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """``path, license, alike, stated_in`` of every row; ``stated_in`` is the file that states the licence, the
    file itself or a licence file above it.  All three are null where there is none."""
    found = stored_copy(notices(files, path_col, text_col))  # small, and used twice
    directory = lambda path: F.regexp_replace(path, "[^/]*$", "")
    stated = found.where(F.col("path").rlike(_LICENCE_FILE)).withColumn("dir", directory(F.col("path")))
    one = Window.partitionBy("dir").orderBy("path")  # the licence files of one directory
    stated = stated.withColumn("n", F.row_number().over(one)).where("n = 1").select("dir", F.struct("license", "alike", F.col("path").alias("stated_in")).alias("above"))
    # Each directory looks upwards once, however many files it holds.
    paths = files.select(files[path_col].cast("string").alias("path"))
    dirs = paths.where("path is not null").select(directory(F.col("path")).alias("of")).distinct()
    names = F.split("of", "/")
    up = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.struct(i.alias("depth"), F.when(i == F.size(names), F.col("of")).otherwise(F.concat(F.array_join(F.slice(names, 1, i), "/"), F.lit("/"))).alias("dir")))
    root = F.array(F.struct(F.lit(0).alias("depth"), F.lit("").alias("dir")))
    # Most directories look at the few at the top.
    seen = join_each(dirs.select("of", F.inline(F.concat(root, up))), stated, "dir")
    nearest = stored_copy(seen.groupBy("of").agg(F.max_by("above", "depth").alias("above")))
    own = found.select("path", F.struct("license", "alike", F.col("path").alias("stated_in")).alias("own"))
    out = join_each(paths.withColumn("of", directory(F.col("path"))), nearest, "of", "left").join(own, "path", "left")
    return out.select("path", F.coalesce("own", "above").alias("x")).select("path", "x.license", "x.alike", "x.stated_in")
