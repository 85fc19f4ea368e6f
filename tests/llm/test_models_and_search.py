"""Learned operators, mixing, search and licences on small made-up tables."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from ratewise.llm.language_id import document_languages, identify_languages, keep_identified, learn_languages
from ratewise.llm.licence_scan import licence_texts, scan_licences
from ratewise.llm.page_text import extract_main_text, learn_page_model
from ratewise.llm.source_mixing import mix_sources, repeat_by_mix
from ratewise.llm.vector_search import integer_vectors, nearest_vectors

LANGUAGES = {"en": "the house and with that from", "de": "das haus und mit dem von für", "pl": "dom oraz się który przez źle"}


def test_languages_of_pure_mixed_and_odd_texts(spark):
    draw = random.Random(2)
    text = lambda lang, n: " ".join(draw.choice(LANGUAGES[lang].split()) for _ in range(n))
    labelled = [(text(lang, 40), lang) for lang in LANGUAGES for _ in range(10)] + [(None, "en"), ("text", None)]
    model = learn_languages(spark.createDataFrame(labelled, "text string, lang string"))
    assert list(model) == sorted(LANGUAGES)
    half = text("en", 150) + " " + text("de", 150)
    rows = [(1, text("pl", 9)), (2, half), (3, None), (4, "12 %"), (5, ""), (6, text("de", 5000))]
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x")), model)
    found = {r["doc_id"]: r for r in found.collect()}
    assert [found[i]["lang_pred"] for i in (1, 3, 4, 5, 6)] == ["pl", "und", "und", "und", "de"]
    assert set(found[2]["lang_mix"]) == {"en", "de"} and 0.3 < found[2]["score"] < 0.7
    assert [found[i]["score"] for i in (3, 4, 5)] == [0, 0, 0]


def test_language_accuracy_on_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    judged = document_languages(spark, tables).where("held_out").join(labels, "doc_id")
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_rejected_languages_leave_an_empty_table_empty(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, score int")
    assert keep_identified(empty).columns == empty.columns and keep_identified(empty).count() == 0


def test_only_texts_outside_all_known_languages_are_rejected(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    docs = docs.select("doc_id", "text", "lang")
    draw = random.Random(3)
    parts = [
        docs.where((F.col("lang") == lang) & (F.length("text") > 900)).orderBy("doc_id").first()["text"][:900]
        for lang in ("de", "en", "es")
    ]
    # The last text is made up of random letters for the test.
    texts = [
        " ".join(parts),
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
        "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心,并应以兄弟关系的精神相对待。",
        " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(100)),
    ]
    more = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(texts)], docs.schema)
    assert [r["doc_id"] for r in keep_identified(docs.union(more)).where("doc_id < 0").collect()] == [-1]


def test_mix_meets_its_targets(spark):
    draw = random.Random(4)
    sizes = {"a": 300, "b": 40, "c": 200, "ü": 30, None: 100}
    rows = [(s, " ".join(["w"] * draw.choice([1, 3, 50, 400]))) for s, n in sizes.items() for _ in range(n)]
    rows = [(i, *r) for i, r in enumerate(rows)] + [(9000, "a", None), (9001, None, " ")]
    rows += rows[:5]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("own"))
    found = mix_sources(docs).collect()
    assert len(found) == len(rows) and all(0 <= r["taken"] <= 2 * r["size"] for r in found)

    words = {s: sum(r["size"] for r in found if r["source"] == s) for s in sizes}
    weights = dict(zip(["a", "b", "c", "ü", None], [5, 2, 1, 5, 2]))
    targets, free, rest = {}, set(sizes), 1.5 * sum(words.values())
    while free:
        share = {s: rest * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 2 * words[s]}
        if not over:
            targets |= share
            break
        targets |= {s: 2 * words[s] for s in over}
        rest -= sum(2 * words[s] for s in over)
        free -= over
    for row in found:
        assert row["source_size"] == words[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
    for source, target in targets.items():
        assert abs(sum(r["taken"] for r in found if r["source"] == source) - target) <= max(3, 0.01 * target)
    key = lambda r: tuple(map(str, r))  # rows hold nulls
    assert sorted(mix_sources(docs).collect(), key=key) == sorted(found, key=key)


def test_mixed_corpus_repeats_rows(spark):
    docs = spark.createDataFrame([(i, f"s{i % 2}", "w " * (i % 7 + 1)) for i in range(80)], "doc_id long, source string, text string")
    taken = {r["doc_id"]: r["copies"] for r in mix_sources(docs).collect()}
    counts = {r["doc_id"]: r["count"] for r in repeat_by_mix(docs).groupBy("doc_id").count().collect()}
    assert counts == {i: n for i, n in taken.items() if n}
    assert repeat_by_mix(docs.limit(0)).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    draw = random.Random(8)
    rows = [(i, [draw.choice([0.5, -0.25, draw.gauss(0, 1)]) for _ in range(6)]) for i in range(400)]
    rows += [(i + 1000, rows[7][1]) for i in range(50)]  # ties
    rows += [(2000, None), (2001, [1.0, None, 0.0]), (2002, [math.nan] * 6), (None, rows[0][1]), (3, rows[4][1]), (4000, [2.0])]
    vectors = integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    known = [(r["vec_id"], list(r["parts"])) for r in vectors.collect()]
    assert len(known) == 452
    expected = []
    for query in {i for i, _ in known if i % 20 == 0 or i == 3}:
        own = min(v for i, v in known if i == query)
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in known if i != query)[:10]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    found = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0 or vec_id = 3"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    few = vectors.where("vec_id < 2").distinct()
    assert nearest_vectors(few, few).count() == 2
    assert nearest_vectors(vectors, vectors.limit(0)).count() == 0


LONG = "This made-up sentence is long enough to read like prose, and it goes on for a while. " * 3


@pytest.fixture(scope="module")
def page_model(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    return learn_page_model(pages.select("url", "html"))


def test_page_text_with_and_without_telling_names(spark):
    named = f"<html><head><title>t</title></head><body><nav><a>Home</a></nav><div class=ad>{LONG}</div><article><h1>T &amp;\n  x</h1><p>{LONG}<p>Short.</article><footer>&copy;</footer></body>"
    other = f"<body><div class=menu><a>A</a></div><div class=text><h2>Title</h2><p>{LONG}</p><div class=newsletter>Join</div></div><section id=comments><p>{LONG}</p></section><script>x='</p>'</script></body>"
    rows = [(i, f"u{i}", named) for i in range(30)] + [(50, "o", other), (51, "n", None), (52, None, ""), (53, "s", "<script>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("own"))
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages, learn_page_model(pages)).collect()}
    prose = LONG.strip()
    assert found[0] == f"T & x\n\n{prose}\n\nShort."
    assert found[50] == f"Title\n\n{prose}"
    assert [found[i] for i in (51, 52, 53)] == ["", "", ""]


@pytest.mark.parametrize(
    "page, kept",
    [
        ("<article><div class='post-header'><h1>Flood</h1></div>{0}</article>", True),
        ("<div class=header><b>The Daily</b></div><div class=post><div class='post-header'><h1>Flood</h1></div>{0}</div>", True),
        ("<table><tr><td><a href=/>Home</a></td><td><h1>Flood</h1>{0}</td></tr><tr><td><a href=/c>Contact</a></td></tr></table>", True),
        ("<div><a href=/>Home</a></div><div><h1>Flood</h1>{0}</div><div><a href=/c>Contact</a></div>", True),
        ("<ul><li><a href=/>Home</a><li><a href=/n>News</a></ul>{0}", False),
    ],
)
def test_headings_stay_and_menus_go_in_unlabelled_layouts(page_model, page, kept):
    body = f"<p>{LONG}</p><p>{LONG}</p>"
    prose = "\n\n".join([LONG.strip()] * 2)
    assert page_model.main_text(f"<body>{page.format(body)}</body>") == ("Flood\n\n" if kept else "") + prose


def test_licences_are_inherited_from_the_nearest_directory(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    rows = [
        ("a/LICENSE", mit), ("a/b/COPYING.txt", f"Preface\n{gpl}\nmore"), ("a/x.py", "code here"), ("a/b/c/y.py", None),
        ("a/b/z.py", f"# {mit}\ncode"), ("q/w.py", ""), (None, "text"), ("top.py", "the license of the house"), ("a/x.py", "code here"),
    ]
    files = spark.createDataFrame(rows, "path string, text string").withColumn("licence", F.lit("own"))
    found = sorted(((r["path"], r["licence"], r["from_directory"]) for r in scan_licences(files).collect()), key=str)
    assert found == sorted(
        [
            ("a/LICENSE", "MIT", None), ("a/b/COPYING.txt", "GPL-3.0", None), ("a/x.py", "MIT", "a"), ("a/x.py", "MIT", "a"),
            ("a/b/c/y.py", "GPL-3.0", "a/b"), ("a/b/z.py", "MIT", None), ("q/w.py", None, None), (None, None, None), ("top.py", None, None),
        ],
        key=str,
    )


GPL_HEADER = """#!/usr/bin/env python3
# frob - frobnicate the input
# Copyright (C) 2019  A. Writer
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {0}General Public License as published by
# the Free Software Foundation, either version {1} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU {0}General Public License for more details.
#
# You should have received a copy of the GNU {0}General Public License
# along with this program.  If not, see <https://www.gnu.org/licenses/>.

import sys
""" + "print(sys.argv)\n" * 300
APACHE_HEADER = """/*
 * Copyright 2020 The Authors
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     https://www.apache.org/licenses/LICENSE-2.0
 *
 * Unless required by applicable law or agreed to in writing, software
 * distributed under the License is distributed on an "AS IS" BASIS,
 * WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
 * See the License for the specific language governing permissions and
 * limitations under the License.
 */
package frob;
"""
MPL_HEADER = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */
int main() { return 0; }
"""


def test_standard_headers_and_full_licence_texts_are_known(spark):
    # File names and authors are made up for the test; the licence wordings are real.
    headers = {
        "gpl3.py": (GPL_HEADER.format("", 3), "GPL-3.0"), "gpl2.py": (GPL_HEADER.format("", 2), "GPL-2.0"),
        "agpl.py": (GPL_HEADER.format("Affero ", 3), "AGPL-3.0"), "lgpl.py": (GPL_HEADER.format("Lesser ", 3), "LGPL-3.0"),
        "a.java": (APACHE_HEADER, "Apache-2.0"), "m.c": (MPL_HEADER, "MPL-2.0"),
    }
    texts = {name: found[0] for name, found in licence_texts().items()}
    rows = [(name, text) for name, (text, _) in headers.items()]
    for name, text in texts.items():
        rows += [(f"{name}/LICENSE", f"Copyright (c) 2021, A. Writer <a@example.org>\nAll rights reserved.\n\n{text}")]
        rows += [(f"{name}/src/x.py", "print('the work of the house and of the license')")]
    # Common words alone are no licence, however close they are to a long text.
    rows += [("prose.txt", "the of and to\n\nor any of the\n\n" + "it is the work of a day and the end of the week\n" * 90)]
    found = {r["path"]: r["licence"] for r in scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    expected = {name: licence for name, (_, licence) in headers.items()} | {"prose.txt": None}
    expected |= {f"{name}/{file}": name for name in texts for file in ("LICENSE", "src/x.py")}
    assert found == expected
