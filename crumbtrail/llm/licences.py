"""Licence statements in texts, found sentence by sentence.

Sentences are normalised and looked up in a table of known licence sentences.
The identifiers found in a text, in order, are matched against ordered rules;
a rule takes what it matches, so later and weaker rules see only the rest.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbtrail.llm.tables import read

#: Names of licences as short statements write them.
NAMES = {
    "MIT": ["the MIT License", "MIT"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU General Public License v2.0", "GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU General Public License v3.0", "GPLv3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
}
#: Forms of short statements.
STATEMENTS = ["Licensed under {}", "Released under {}", "This work is licensed under {}", "Distributed under {}"]
#: Sentences of full licence texts and notices, as published.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the Software",
    "mit-as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
    "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-intro": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission",
    "apache-notice": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-use": "you may not use this file except in compliance with the License",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "gpl-2": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
    "the Free Software Foundation, either version 2 of the License, or (at your option) any later version",
    "gpl-2-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as "
    "published by the Free Software Foundation",
    "gpl-3": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
    "the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "lgpl-2.1": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
    "published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version",
    "lgpl-3": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl-3": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "apache-text": '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by '
    "Sections 1 through 9 of this document",
    "mpl-text": "Mozilla Public License Version 2.0",
    "gpl-2-text": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "lgpl-2.1-text": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "gpl-3-text": '"This License" refers to version 3 of the GNU General Public License',
    "lgpl-3-text": 'As used herein, "this License" refers to version 3 of the GNU Lesser General Public License, and '
    'the "GNU GPL" refers to version 3 of the GNU General Public License',
    "agpl-3-text": '"This License" refers to version 3 of the GNU Affero General Public License',
}
#: Sentence sequences and their licences; the first that matches takes its sentences.
RULES = [
    (["mit-grant", "mit-notice", "mit-as-is"], "MIT"),
    (["mit-grant", "mit-notice"], "MIT"),
    (["isc-grant"], "ISC"),
    (["bsd-intro", "bsd-source", "bsd-binary", "bsd-names"], "BSD-3-Clause"),
    (["bsd-intro", "bsd-source", "bsd-binary"], "BSD-2-Clause"),
    (["apache-notice", "apache-use"], "Apache-2.0"),
    (["apache-notice"], "Apache-2.0"),
    (["mpl-notice"], "MPL-2.0"),
    (["gpl-2"], "GPL-2.0-or-later"),
    (["gpl-2-only"], "GPL-2.0-only"),
    (["gpl-3"], "GPL-3.0-or-later"),
    (["lgpl-2.1"], "LGPL-2.1-or-later"),
    (["lgpl-3"], "LGPL-3.0-or-later"),
    (["agpl-3"], "AGPL-3.0-or-later"),
    (["unlicense"], "Unlicense"),
    (["apache-text"], "Apache-2.0"),
    (["mpl-text"], "MPL-2.0"),
    (["gpl-2-text"], "GPL-2.0"),
    (["lgpl-2.1-text"], "LGPL-2.1"),
    (["gpl-3-text"], "GPL-3.0"),
    (["lgpl-3-text"], "LGPL-3.0"),
    (["agpl-3-text"], "AGPL-3.0"),
]
#: White space after a sentence.  "v. 2.0" names a version, and notices of the GNU
#: licences go on after "Free Software Foundation;".
_SENTENCE_END = r"(?<=[.:;!?])(?<!\bFoundation;)(?!(?<=\b[vV]\.)\s[^\p{L}\p{N}]*\p{N})\s+"
#: Lines without letters and digits: blank ones, also in comments, and rulers.
_PARAGRAPH_END = r"\n[^\p{L}\p{N}]*\n"
#: Comment marks that are words; others vanish when sentences are normalised.
_WORD_MARKS = r"(?im)^[^\p{L}\p{N}\n]*(?:dnl|rem|c)(?![\p{L}\p{N}])"
#: The clause of a BSD licence that names its holder, in whose place any name can stand.
_GAP = r"[^\p{L}\p{N}]+"
_HOLDER = _GAP.join(["(?is)\\bneither", "the", "names?", "of", ".{1,300}?", "nor", "the", "names?", "of", "(?:its|their)", "contributors"])
_ANY_HOLDER = "Neither the name of the copyright holder nor the names of its contributors"
#: The expression of a licence tag, its terms, and what a term adds to a licence's name.
_TAG = r"(?i)SPDX-License-Identifier:[ \t]*([^\r\n]+)"
_TERM_END = r"(?i)[ \t()]+(?:OR|AND)[ \t(]+"
_TERM = r"^[( \t]*([\w.]+(?:-[\w.]+)*\+?(?:[ \t]+WITH[ \t]+[\w.]+(?:-[\w.]+)*)?)"
_ADDITION = r"(?:-only|-or-later|\+)?(?:[ \t]+WITH[ \t].*)?$"
#: Every known sentence has one of these, each in a single word, as words may have any white space between them.
TRIGGERS = ["licen", "permission", "distribut", "warrant", "released", "unencumbered"]


def normalised(sentence: Column) -> Column:
    """Lower case, with anything but letters and digits as single spaces."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def known_sentences() -> dict[str, str]:
    """Identifier of every known sentence, normalised; short statements name their licence."""
    known = {text: name for name, text in SENTENCES.items()}
    for licence, names in NAMES.items():
        known |= {form.format(name): f"is-{licence}" for form in STATEMENTS for name in names}
        known[f"SPDX-License-Identifier: {licence}"] = f"is-{licence}"
    return {" ".join(re.findall(r"[^\W_]+", text.lower())): name for text, name in known.items()}


def recognised(sentences: Column, table: Column) -> Column:
    """Identifiers of the known ones among ``sentences``, in order."""
    found = F.transform(sentences, lambda s: F.try_element_at(table, normalised(s)))
    return F.filter(found, lambda name: name.isNotNull())


def apply_rules(names: Column) -> Column:
    """Struct of ``licences`` and the identifiers in ``rest`` that no rule takes."""
    statements = [([f"is-{licence}"], licence) for licence in NAMES]
    rules = F.array(
        *[F.struct(F.lit(f",{',,'.join(ids)},").alias("ids"), F.lit(name).alias("licence")) for ids, name in RULES + statements]
    )
    start = F.struct(
        F.array_join(F.transform(names, lambda name: F.concat(F.lit(","), name, F.lit(","))), "").alias("rest"),
        F.expr("cast(array() as array<string>)").alias("licences"),
    )
    return F.aggregate(
        rules,
        start,
        lambda done, rule: F.when(
            F.contains(done["rest"], rule["ids"]),
            F.struct(
                F.replace(done["rest"], rule["ids"], F.lit("")).alias("rest"),
                F.array_union(done["licences"], F.array(rule["licence"])).alias("licences"),
            ),
        ).otherwise(done),
    )


def tagged(text: Column) -> Column:
    """Known licences in the licence tags of a text; those joined by OR or AND are listed one by one."""
    licences = {re.sub("-(only|or-later)$", "", name) for name in [*NAMES, *(licence for _, licence in RULES)]}
    terms = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_TAG), F.lit(1)), lambda tag: F.split(tag, _TERM_END)))
    named = F.transform(terms, lambda term: F.regexp_extract(term, _TERM, 1))
    return F.filter(named, lambda name: F.regexp_replace(name, _ADDITION, "").isin(sorted(licences)))


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, licences and unmatched.

    ``licences`` lists the licences found, sorted; ``unmatched`` the known
    sentences that complete no rule.  Texts are read twice: by sentences, which
    may run over lines, and line by line, for statements on a line of their
    own.  Comment marks at line starts do not matter.  Licence tags may hold
    expressions, whose licences keep ``-only``, ``-or-later`` and exceptions.  Null and empty texts have
    neither.  Other columns are ignored.
    """
    known = F.create_map(*[F.lit(x) for pair in known_sentences().items() for x in pair])
    lowered = F.lower("text")
    likely = F.lit(False)
    for trigger in TRIGGERS:
        likely = likely | F.contains(lowered, F.lit(trigger))
    plain = F.regexp_replace(F.regexp_replace("text", _WORD_MARKS, ""), _HOLDER, _ANY_HOLDER)
    by_sentence = F.split(plain, f"{_SENTENCE_END}|{_PARAGRAPH_END}")
    by_line = F.split(plain, r"\n")
    views = [apply_rules(recognised(view, known)) for view in (by_sentence, by_line)]
    tags = F.struct(F.lit("").alias("rest"), tagged(F.col("text")).alias("licences"))
    read_both = F.when(likely, F.array(*views, tags))
    licences = F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda one: one["licences"]))))
    rest = F.array_distinct(
        F.filter(F.split(F.array_join(F.transform("found", lambda one: one["rest"]), ""), ","), lambda name: name != "")
    )
    none = F.expr("cast(array() as array<string>)")
    return docs.select("doc_id", read_both.alias("found")).select(
        "doc_id", F.coalesce(licences, none).alias("licences"), F.coalesce(rest, none).alias("unmatched")
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in all documents."""
    return scan_licences(read(spark, tables_dir, "documents"))
