"""Classifiers, licences, mixing and the whole pipeline."""

from __future__ import annotations

import random
import textwrap

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crumbtrail.llm import languages, licences, mixing, quality


@pytest.mark.parametrize("name", ["quality", "language"])
def test_held_out_accuracy(spark, data_dir, name):
    tables = f"{data_dir}/sf0.01"
    if name == "quality":
        found = quality.document_quality(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
        right = F.col("predicted") == F.col("quality")
    else:
        found = languages.document_languages(spark, tables).join(spark.read.parquet(f"{tables}/documents.parquet"), "doc_id")
        right = F.col("lang_pred") == F.col("lang")
    assert found.filter("held_out").agg(F.avg(right.cast("int"))).first()[0] > 0.95


def test_classifiers_take_odd_rows(spark, docs, no_docs):
    filters = languages.learn_filters(docs)
    found = {row.doc_id: row for row in languages.identify_languages(docs, filters).collect()}
    blank = [row.doc_id for row in docs.collect() if not any(map(str.isalpha, row.text or ""))]
    assert {found[i].lang_pred for i in blank} == {"und"} and {row.lang_pred for row in found.values()} == {"en", "und"}
    assert languages.identify_languages(docs, languages.learn_filters(no_docs)).filter("lang_pred != 'und'").count() == 0
    labels = spark.createDataFrame([(0, 1), (7, None)], "doc_id long, quality int")
    model = quality.learn_quality(docs, labels)
    assert quality.score_quality(docs, model).filter("predicted = 1").count() == docs.count()
    assert quality.drop_poor(no_docs, model).count() == 0


def test_licences(spark):
    grant = next(text for name, text in licences.SENTENCES.items() if name == "mit-grant")
    notice = licences.SENTENCES["mit-notice"]
    texts = [
        f"Copyright someone\n\n{grant}:\n\n{notice}.\n",
        "Some words\nLicensed under the Apache License, Version 2.0.\nmore words",
        f"{licences.SENTENCES['bsd-source']}.",
        "Released under the MIT License. Licensed under CC BY-NC 4.0.",
        "nothing under here",
        None,
        "",
        "Released\nunder GPLv3.",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: (row.licences, row.unmatched) for row in licences.scan_licences(frame).collect()}
    assert [found[i][0] for i in range(7)] == [["MIT"], ["Apache-2.0"], [], ["CC-BY-NC-4.0", "MIT"], [], [], []]
    assert found[7][0] == ["GPL-3.0"]
    assert found[2][1] == ["bsd-source"]


def test_licence_tags(spark):
    tags = {
        "GPL-2.0-or-later": ["GPL-2.0-or-later"], "GPL-2.0-only */": ["GPL-2.0-only"], "MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "(MIT AND (ISC or GPL-3.0+))-->": ["GPL-3.0+", "ISC", "MIT"], "Unheard-Of-1.0": [], "MIT": ["MIT"],
        "GPL-2.0-only WITH Classpath-exception-2.0": ["GPL-2.0-only WITH Classpath-exception-2.0"],
    }
    texts = [(n, f"/* SPDX-License-Identifier: {tag}\n * more words") for n, tag in enumerate(tags)]
    found = licences.scan_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {row.doc_id: row.licences for row in found} == dict(enumerate(tags.values()))


def test_texts_made_of_notices(spark):
    """Made-up texts: notices of known licences in any order, wrapped anywhere, with a holder's name and other words."""
    draw = random.Random(4)
    names = "Neither the name of {} nor the names of its contributors" + licences.SENTENCES["bsd-names"].split("contributors")[1]
    holders = ["Example Inc.", "the University of Somewhere, its Regents", "Jane Doe", "the copyright holder", "<organization>"]
    texts, expected = [], []
    for _ in range(60):
        chosen = draw.sample(licences.RULES, draw.randint(0, 3))
        parts = ["Nothing of interest here."]
        for ids, _licence in chosen:
            sentences = [names.format(draw.choice(holders)) if i == "bsd-names" else licences.SENTENCES[i] for i in ids]
            parts.append(". ".join(sentences) + ".")
        wrapped = [textwrap.fill(part, draw.randint(40, 90), break_on_hyphens=False) for part in parts]
        texts.append("\n\n".join(wrapped).replace("\n", draw.choice(["\n", "\n# ", "\r\n", "\n * "])))
        expected.append(sorted({licence for _, licence in chosen}))
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [row.licences for row in sorted(found)] == expected


#: Notices as their publishers word and wrap them, with a made-up holder.
BSD_2 = """Copyright (c) 2019 Jane Doe

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
GNU = """Copyright (C) 2019 Jane Doe

This program is free software{} you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation{} either version {} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
MIT_GRANT = """Copyright (c) 2019 Jane Doe

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
NOTICES = [
    (MIT_GRANT, "MIT"),
    (
        f"""{MIT_GRANT}
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY.""",
        "MIT",
    ),
    (
        """Copyright (c) 2019 Jane Doe

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
        "ISC",
    ),
    (BSD_2, "BSD-2-Clause"),
    (
        f"""{BSD_2}
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""",
        "BSD-3-Clause",
    ),
    (
        """Copyright 2019 Jane Doe

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0""",
        "Apache-2.0",
    ),
    (
        """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
        "MPL-2.0",
    ),
    (
        """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/.""",
        "MPL-2.0",
    ),
    (GNU.format(";", "", ";", 2), "GPL-2.0-or-later"),
    (
        """Copyright (C) 2019 Jane Doe

This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License version 2 as
published by the Free Software Foundation.""",
        "GPL-2.0-only",
    ),
    (GNU.format(":", "", ",", 3), "GPL-3.0-or-later"),
    (GNU.format(";", "Lesser ", ";", "2.1"), "LGPL-2.1-or-later"),
    (GNU.format(":", "Lesser ", ",", 3), "LGPL-3.0-or-later"),
    (GNU.format(":", "Affero ", ",", 3), "AGPL-3.0-or-later"),
    (
        """                    GNU GENERAL PUBLIC LICENSE
                       Version 2, June 1991

 Copyright (C) 1989, 1991 Free Software Foundation, Inc.""",
        "GPL-2.0",
    ),
    (
        """                  GNU LESSER GENERAL PUBLIC LICENSE
                       Version 2.1, February 1999

 Copyright (C) 1991, 1999 Free Software Foundation, Inc.""",
        "LGPL-2.1",
    ),
    (
        """  0. Definitions.

  "This License" refers to version 3 of the GNU General Public License.

  "Copyright" also means copyright-like laws.""",
        "GPL-3.0",
    ),
    (
        """  As used herein, "this License" refers to version 3 of the GNU Lesser
General Public License, and the "GNU GPL" refers to version 3 of the GNU
General Public License.""",
        "LGPL-3.0",
    ),
    ('  "This License" refers to version 3 of the GNU Affero General Public License.', "AGPL-3.0"),
    (
        """                                 Apache License
                           Version 2.0, January 2004

      "License" shall mean the terms and conditions for use, reproduction,
      and distribution as defined by Sections 1 through 9 of this document.""",
        "Apache-2.0",
    ),
    ("Mozilla Public License Version 2.0\n==================================\n\n1. Definitions", "MPL-2.0"),
    (
        """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any
means.""",
        "Unlicense",
    ),
]


@pytest.mark.parametrize("mark", ["", "# ", "// ", " * ", "-- ", "dnl ", "REM ", "C     ", '.\\" '])
def test_published_notices(spark, mark):
    assert {licence for _, licence in NOTICES} == {licence for _, licence in licences.RULES}
    texts = ["\n".join(f"{mark}{line}".rstrip() for line in notice.split("\n")) for notice, _ in NOTICES]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: (row.licences, row.unmatched) for row in licences.scan_licences(frame).collect()}
    assert found == {i: ([licence], []) for i, (_, licence) in enumerate(NOTICES)}


def test_every_known_sentence_has_a_trigger():
    texts = [*licences.SENTENCES.values(), *(form.format("x") for form in licences.STATEMENTS), "SPDX-License-Identifier"]
    assert all(any(trigger in text.lower() for trigger in licences.TRIGGERS) for text in texts)


def test_mixing(spark, no_docs):
    sizes = {"big": 600, "small": 100, None: 300}
    rows = [(source, n) for source, size in sizes.items() for n in range(size)]
    frame = spark.createDataFrame([(i, "one two three", s) for i, (s, _) in enumerate(rows)], "doc_id long, text string, source string")
    order = mixing.mixed_order(frame, most_repeats=3.0, block_tokens=300).toPandas()
    assert set(order.doc_id) == set(range(1000))
    shown = order.groupby("source", dropna=False).size().to_dict()
    assert shown["big"] == 600 and 299 <= shown["small"] <= 301
    shares = order[order.source == "big"].groupby("block").size()
    assert shares.max() - shares.min() <= 2
    times = mixing.mixed_documents(frame, most_repeats=3.0).groupBy("doc_id").count().toPandas().set_index("doc_id")["count"]
    assert (times.sort_index() == order.groupby("doc_id").size()).all()
    assert mixing.mixed_order(no_docs).count() == mixing.mixed_documents(no_docs).count() == 0


def test_sources_without_spaces_weigh_as_much_as_others(spark):
    """Made-up texts of the same size in bytes: one source with words, one with a script that has no spaces."""
    rows = [(n, "a short line" * 50, "spaced") for n in range(30)] + [(n + 30, "数据清洗" * 50, "whole") for n in range(30)]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, source string, `a.b` int")
    shown = mixing.mixed_documents(frame)
    assert shown.columns == frame.columns
    assert {row.source: row["count"] for row in shown.groupBy("source").count().collect()} == {"spaced": 30, "whole": 30}


def test_more_languages_than_a_table_has_bits():
    """Made-up languages, each with n-grams of its own."""
    names = [f"l{n:03}" for n in range(150)]
    texts = {name: "".join(chr(0x4E00 + 40 * n + k) for k in range(40)) for n, name in enumerate(names)}
    counts = {}
    for name, text in texts.items():
        grams, _ = languages.ngrams(pa.array([text]))
        counts[name] = dict.fromkeys(grams.tolist(), 5)
    filters = languages.LanguageFilters.learn(counts)
    assert len(filters.tables) == 3
    assert filters.classify(pa.array(list(texts.values())))[0] == names


def test_rare_languages_are_learned(spark):
    """Made-up rows: one language holds all but a few."""
    rows = [(f"common words number {n}", "aa") for n in range(3000)] + [(f"żółć gęślą jaźń {n}", "bb") for n in range(8)]
    filters = languages.learn_filters(spark.createDataFrame(rows, "text string, lang string"), rows=200)
    assert filters.classify(pa.array(["words in common", "gęślą jaźń"]))[0] == ["aa", "bb"]


def test_pipeline(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    written = corpus_pipeline.run(spark, tables)
    assert written.columns == ["doc_id", "start", "n_tokens", "ids"]
    ids = [row.doc_id for row in written.orderBy("start").collect()]
    assert ids and ids != sorted(ids)
    assert sum(a == b for a, b in zip(ids, ids[1:])) < 0.1 * len(ids)
