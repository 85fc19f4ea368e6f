"""Licences of files: from their own notices, else from the nearest licence file above them.

Lines and paragraphs are compared with known notices by the cosine of their
sparse TF-IDF vectors. Whole files, leading comments and paragraphs are compared
with licence texts and standard file headers in the same way. A file without a
notice takes the licence of the nearest directory, going up, that holds a
licence file.
"""

from __future__ import annotations

import re
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.text_arrays import PLAIN_WORDS, row_blocks, words_of
from ratewise.sources.sinks import stage

#: Notices by SPDX identifier, in the wordings in which they commonly stand in files.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"],
    "BSD-3-Clause": ["Licensed under the 3-Clause BSD License.", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under the Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0."],
}
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.

You should have received a copy of the GNU {name} along with this program. If not, see
<https://www.gnu.org/licenses/>."""
_GNU_ONLY = """This program is free software; you can redistribute it and/or modify it under the terms of the
GNU {name} version {version} as published by the Free Software Foundation."""
_GNU = {
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}
#: Standard file headers by SPDX identifier. Their first paragraph alone names the licence as well.
HEADERS = {
    "Apache-2.0": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License.""",
        """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the
NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses this
file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License.""",
    ],
    "BSL-1.0": [
        """Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at
http://www.boost.org/LICENSE_1_0.txt)"""
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    ],
} | {
    key: [form.format(name=name, version=version) for form in (_GNU_HEADER, _GNU_ONLY)]
    for key, (name, version) in _GNU.items()
}
#: What the Affero licence says in place of section 13 of the GNU General Public License, version 3.
_AFFERO_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License.

Notwithstanding any other provision of this License, if you modify the Program, your modified version must
prominently offer all users interacting with it remotely through a computer network (if your version supports such
interaction) an opportunity to receive the Corresponding Source of your version by providing access to the
Corresponding Source from a network server at no charge, through some standard or customary means of facilitating
copying of software. This Corresponding Source shall include the Corresponding Source for any work covered by version
3 of the GNU General Public License that is incorporated pursuant to the following paragraph.

Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a
work licensed under version 3 of the GNU General Public License into a single combined work, and to convey the
resulting work. The terms of this License will continue to apply to the part which is the covered work, but the work
with which it is combined will remain governed by version 3 of the GNU General Public License.

"""
#: A comment, or several in a row, at the top of a file.
LEADING_COMMENT = re.compile(
    r"""\A(?:\s*(?:/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|'{3}.*?'{3}|\(\*.*?\*\)|\{-.*?-\}|(?:\#|//|--|;|%|\.\.|")[^\n]*))+""", re.DOTALL
)
#: Lines without letters or digits part the paragraphs of a comment.
COMMENT_GAP = re.compile(r"\n[^\w\n]*(?=\n)")
LICENCE_FILES = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"
LEAST_COSINE = 0.8
#: Texts whose vectors are held in memory together.
ROWS_AT_ONCE = 512


def licence_texts() -> dict[str, list[str]]:
    """Full licence texts and standard file headers by SPDX identifier."""
    folder = resources.files("ratewise.llm") / "licences"
    texts = {f.name.removesuffix(".txt"): [f.read_text("utf-8")] for f in folder.iterdir() if f.name.endswith(".txt")}
    gpl = texts["GPL-3.0"][0]
    start, end = gpl.index("13. Use with the GNU Affero"), gpl.index("14. Revised Versions")
    before, after = (re.sub(r"(?i)GNU\s+General", "GNU Affero General", part) for part in (gpl[:start], gpl[end:]))
    texts["AGPL-3.0"] = [before + _AFFERO_SECTION + after]
    for name in ("MIT", "MIT-0"):  # often cited by their first paragraph
        texts[name].append(texts[name][0].split("\n\n")[0])
    for name, headers in HEADERS.items():
        texts.setdefault(name, []).extend(part for h in headers for part in dict.fromkeys([h, h.split("\n\n")[0]]))
    return dict(sorted(texts.items()))


def places_in(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each word in the vocabulary; its length for other words."""
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[place] == hashes, place, len(vocabulary))


class Notices:
    """TF-IDF vectors of the known notices over their own vocabulary.

    With ``whole``, only texts with at least half of a notice's words can match it: a few common
    words are close to any long text. Repeated words then count by their logarithm.
    """

    def __init__(self, notices: dict[str, list[str]], whole: bool = False):
        self.whole = whole
        self.names = [name for name, texts in notices.items() for _ in texts]
        words = words_of(pa.array([t for texts in notices.values() for t in texts], pa.string()), PLAIN_WORDS)
        self.vocabulary = np.unique(words.hashes)
        self.counts = np.zeros((len(self.names), len(self.vocabulary)))
        rows = np.repeat(np.arange(len(self.names)), np.diff(words.rows))
        np.add.at(self.counts, (rows, np.searchsorted(self.vocabulary, words.hashes)), 1)
        self.least_words = self.counts.sum(axis=1) / 2 if whole else np.zeros(len(self.names))
        self.counts = self.damped(self.counts)
        self.weights = np.ones(len(self.vocabulary) + 1)

    def damped(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) if self.whole else counts

    def weigh(self, documents: int, frequency: dict[int, int]) -> None:
        """Set inverse document frequencies; words outside the vocabulary get the mean weight."""
        known = np.array([frequency.get(i, 0) for i in range(len(self.vocabulary))])
        self.weights[:-1] = np.log((1 + documents) / (1 + known)) + 1
        self.weights[-1] = self.weights[:-1].mean()

    def best(self, texts: pa.Array, least: float) -> list[tuple[int, str, float]]:
        """Texts with a cosine of ``least`` or more: their place, the closest notice's name, the cosine."""
        words = words_of(texts, PLAIN_WORDS)
        if len(words.hashes) == 0:
            return []
        row = np.repeat(np.arange(len(texts)), np.diff(words.rows))
        order = np.lexsort((words.hashes, row))
        row, hashes = row[order], words.hashes[order]
        edge = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])))
        count = np.diff(np.append(edge, len(row)))
        row, term = row[edge], places_in(self.vocabulary, hashes[edge])
        value = self.damped(count) * self.weights[term]
        whole = np.bincount(row, value**2, len(texts))
        notices = self.counts * self.weights[:-1]
        notices /= np.linalg.norm(notices, axis=1, keepdims=True)
        # No notice can be closer than one with the largest part of every word would be, or than
        # the share of a text's weight that lies in the vocabulary.
        most = np.bincount(row, value * np.append(notices.max(axis=0), 0)[term], len(texts))
        known = np.bincount(row, value**2 * (term < len(self.vocabulary)), len(texts))
        near = (most >= least * np.sqrt(whole) * (1 - 1e-9)) & (known >= least**2 * whole * (1 - 1e-9))
        length = np.diff(words.rows)
        places = np.flatnonzero((whole > 0) & near & (length >= self.least_words.min()))
        held = term < len(self.vocabulary)
        row, term, value = row[held], term[held], value[held]
        found = []
        for start in range(0, len(places), ROWS_AT_ONCE):
            place = places[start : start + ROWS_AT_ONCE]
            own = np.flatnonzero(np.isin(row, place))
            vectors = np.zeros((len(place), len(self.vocabulary)))
            vectors[np.searchsorted(place, row[own]), term[own]] = value[own]
            cosine = vectors @ notices.T / np.sqrt(whole[place])[:, None]
            cosine[length[place][:, None] < self.least_words] = 0
            top = cosine.argmax(axis=1)
            found += zip(place.tolist(), top.tolist(), cosine.max(axis=1).tolist())
        return [(i, self.names[t], min(1.0, c)) for i, t, c in found if c >= least]


def leading_comments(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Comments at the top of each text, whole and by paragraph, with the place of their text."""
    owner, parts = [], []
    for i, text in enumerate(texts.to_pylist()):
        comment = LEADING_COMMENT.match(text) if text else None
        if comment:
            own = dict.fromkeys([comment[0], *COMMENT_GAP.split(comment[0])])
            owner += [i] * len(own)
            parts += own
    return np.array(owner, np.int64), pa.array(parts, pa.string())


def own_licences(files: DataFrame, notices: dict[str, list[str]] = NOTICES, least: float = LEAST_COSINE) -> DataFrame:
    """Add ``own_licence`` and ``cosine`` to ``files``, from the closest notice in ``text``; null without one.

    ``notices`` are compared with lines and paragraphs. Licence texts and file headers
    always count too, and before notices: a single line may stand in several licences.
    """
    spark = files.sparkSession
    known, full = Notices(notices), Notices(licence_texts(), whole=True)
    vocabulary = np.union1d(known.vocabulary, full.vocabulary)

    def frequency(batches):
        totals, rows = np.zeros(len(vocabulary) + 1, np.int64), 0
        for batch in batches:
            for block in row_blocks(batch, "text"):
                words = words_of(block.column("text"), PLAIN_WORDS)
                row = np.repeat(np.arange(block.num_rows), np.diff(words.rows))
                seen = np.unique(row * len(totals) + places_in(vocabulary, words.hashes)) % len(totals)
                totals += np.bincount(seen, minlength=len(totals))
                rows += block.num_rows
        totals[-1] = rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], names=["term", "n"])

    counts = files.select("text").mapInArrow(frequency, "term long, n long").groupBy("term").agg(F.sum("n"))
    counts = dict(map(tuple, counts.collect()))  # one row per word of the notices
    documents = counts.pop(len(vocabulary), 0)
    for part in (known, full):
        part.weigh(documents, {i: counts.get(int(n), 0) for i, n in enumerate(places_in(vocabulary, part.vocabulary))})
    shared = spark.sparkContext.broadcast((known, full))
    kept = [c for c in files.columns if c not in ("own_licence", "cosine")]
    out = files.select(*kept, F.lit(None).cast("string").alias("own_licence"), F.lit(None).cast("double").alias("cosine"))

    def scan(batches):
        known, full = shared.value
        for batch in batches:
            for block in row_blocks(batch, "text"):
                best: dict[int, tuple[bool, float, str]] = {}
                texts = block.column("text").fill_null("")
                everything, comments = (np.arange(len(texts)), texts), leading_comments(texts)
                lines, paragraphs = (
                    (np.repeat(everything[0], parts.value_lengths().to_numpy()), parts.flatten())
                    for parts in (pc.split_pattern(texts, separator) for separator in ("\n", "\n\n"))
                )
                pairs = [(known, x) for x in (lines, paragraphs, comments)]
                pairs += [(full, x) for x in (paragraphs, comments, everything)]
                for model, (owner, parts) in pairs:
                    for place, name, cosine in model.best(parts, least):
                        row, match = int(owner[place]), (model is known, -cosine, name)
                        best[row] = min(best.get(row, match), match)
                found = [best.get(i) for i in range(block.num_rows)]
                new = [
                    pa.array([x and x[2] for x in found], pa.string()),
                    pa.array([x and -x[1] for x in found], pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays(
                    [*(block.column(c) for c in kept), *new], names=[*kept, "own_licence", "cosine"]
                )

    return out.mapInArrow(scan, out.schema)


def scan_licences(files: DataFrame, notices: dict[str, list[str]] = NOTICES, least: float = LEAST_COSINE) -> DataFrame:
    """The licence of every file: ``path, licence, cosine, from_directory``.

    ``files`` needs ``path`` (parts separated by ``/``) and ``text``; other columns are ignored.
    ``licence`` is that of the file's own notice, header or licence text if it has one. Otherwise it is that of the
    nearest ancestor directory with a licence file (``LICENSE``, ``COPYING``, ``NOTICE``), named in
    ``from_directory``; of several there, the closest match, then the first name. Both are
    null if there is none. A null text has no notice, a null path no directory, and repeated rows give repeated results.
    """
    judged = stage(own_licences(files.select("path", "text"), notices, least).drop("text"), "licences")
    parts = F.split("path", "/")
    judged = judged.withColumn("directory", F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/"))
    judged = judged.withColumn("file", F.element_at(parts, -1))
    best = F.struct((-F.col("cosine")).alias("far"), F.col("own_licence").alias("licence"))
    licensed = judged.where(F.col("file").rlike(LICENCE_FILES) & F.col("own_licence").isNotNull())
    licensed = licensed.groupBy(F.col("directory").alias("ancestor")).agg(F.min(best)["licence"].alias("licence"))

    # Directories, not files, look for their ancestors: each path is followed upwards once.
    levels = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(levels)), lambda n: F.array_join(F.slice(levels, 1, n), "/"))
    above = judged.where("directory is not null").select("directory").distinct()
    above = above.select("directory", F.explode(F.array_distinct(ancestors)).alias("ancestor")).join(licensed, "ancestor")
    nearest = above.groupBy("directory").agg(F.max_by(F.struct("ancestor", "licence"), F.length("ancestor")).alias("near"))
    inherited = F.col("own_licence").isNull()
    return judged.join(nearest, "directory", "left").select(
        "path",
        F.coalesce("own_licence", "near.licence").alias("licence"),
        "cosine",
        F.when(inherited, F.col("near.ancestor")).alias("from_directory"),
    )
