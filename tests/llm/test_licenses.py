"""License phrases against plain word lists, and how detections give way."""

import re

import pytest

from larkspur.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for label, _, phrase in licenses.PHRASES for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    return (len(words), len(places), min((i for i, _ in places), default=None), max((i for i, _ in places), default=None),
            ",".join(sorted({label for _, label in places})))


# Made-up license lines and texts that only look like them.
CASES = {
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
    "GNU General Public License, version 3 or later": "gpl,gpl-3.0-or-later",
    "the gnu general\npublic LICENSE": "gpl",
    "Released under the MIT License. MIT licence, permit license": "mit",
    "cc by cc, by! accby cc bye écc by cc byé": "cc-by",
    "Creative Commons Attribution 4.0": "cc-by-4.0",
    "This is in no way licensed": "", "": "", "?!": "", "K cc BY": "cc-by",
}


# Notices as projects print them, and the labels other than base phrases that they must give.
GNU_NOTICE = "under the terms of the GNU {} License as published by\n * the Free Software Foundation, either version {} of the License, or\n * (at your option) any later version."
NOTICES = {
    "SPDX-License-Identifier: MIT": "mit", "// SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "# SPDX-License-Identifier: MPL-2.0": "mpl-2.0", "SPDX-License-Identifier: MIT-0": "mit-0",
    "SPDX-License-Identifier: (MIT OR Apache-2.0)": "apache-2.0,mit", "SPDX-License-Identifier: Apache-2.0 OR MIT": "apache-2.0,mit",
    "SPDX-License-Identifier: GPL-2.0-only": "gpl-2.0", "SPDX-License-Identifier: GPL-2.0+": "gpl-2.0-or-later",
    "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1-or-later", "SPDX-License-Identifier: BSL-1.0": "boost-1.0",
    "Creative Commons Attribution-ShareAlike License": "cc-by-sa", "Creative Commons Attribution License": "cc-by",
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "cc-by-nc-nd-4.0",
    "http://creativecommons.org/licenses/by-sa/3.0/": "cc-by-sa-3.0",
    GNU_NOTICE.format("General Public", 3): "gpl,gpl-3.0-or-later", GNU_NOTICE.format("Affero General Public", 3): "agpl-3.0-or-later",
    GNU_NOTICE.format("Lesser General Public", 2.1): "lgpl-2.1-or-later",
    "Distributed under the Boost Software License, Version 1.0.": "boost-1.0",
    "subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": "bsd",
    "The origin of this software must not be misrepresented;": "zlib",
    "available under the Eclipse Public License 2.0": "epl-2.0", "The Universal Permissive License (UPL), Version 1.0": "upl-1.0",
    "Common Development and Distribution License (CDDL) Version 1.0": "cddl-1.0",
    "The Software shall be used for Good, not Evil.": "json",
}


def test_notices(spark):
    docs = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert {t: got[i] for i, t in enumerate(NOTICES)} == NOTICES


def test_every_declared_identifier_has_its_label(spark):
    names = licenses.SPDX.split()
    docs = spark.createDataFrame([(i, f"/* SPDX-License-Identifier: {n} */") for i, n in enumerate(names)], "doc_id long, text string")
    for r in licenses.scan_licenses(docs).collect():
        assert licenses.SPDX_LABELS.get(names[r.doc_id], names[r.doc_id]) in r.labels.split(",")


def test_labels_and_places(spark):
    texts = [None, *CASES, "word " * 30000 + "mit license " * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, label string")
    rows = licenses.scan_licenses(docs).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        assert tuple(r)[1:6] == expected(texts[r.doc_id]), texts[r.doc_id]
        assert r.labels == CASES.get(texts[r.doc_id], r.labels) and 0 <= r.score <= 1


def test_empty_table_and_null_id(spark):
    kind = "doc_id long, text string"
    assert licenses.scan_licenses(spark.createDataFrame([], kind)).collect() == []
    assert licenses.scan_licenses(spark.createDataFrame([(None, "MIT license")], kind)).first().base_labels == "mit"


def test_rules_compile():
    rules = licenses.signature_rules()
    assert len(rules) > 150
    for _, keyword, pattern, priority in rules:
        assert WORD.fullmatch(keyword) and keyword in pattern.replace(" ?", ""), pattern
        assert re.compile(licenses.word_pattern(pattern)) and priority in (1, 2, 3)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_documents_table(spark, request, folder):
    tables = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = licenses.run_license_scan(spark, tables).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:6] == expected(texts[r.doc_id])


def test_keywords_begin_words():
    keywords = sorted({rule[1] for rule in licenses.signature_rules()})
    text = "example account submits commons to common mit/gplv2, 0bsd beerware cc0"
    assert re.findall(licenses.keyword_pattern(keywords), text) == ["commons", "common", "mit", "gpl", "bsd", "beer", "cc0"]
