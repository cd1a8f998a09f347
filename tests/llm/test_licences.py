"""Licence notices against plain comparison of words, and licence expressions by example."""

from __future__ import annotations

import re

import pytest

from kassa.llm.licences import NOTICES, evaluate
from kassa.llm.queries import document_licences

# Texts made up for these tests.
TEXTS = [
    "Released under the MIT License.",
    "GNU General\nPublic -- License; the Apache License, (MIT) license cc-by, CC BY-NC 4.0",
    "mit licenses, mitlicense, ümit license, mit ü license",
    "// SPDX-License-Identifier: (MIT OR Apache-2.0) AND CC-BY-4.0\nint main;",
    "x\nSPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 */ code",
    "license-expression = 'BSD-3-Clause'; SPDX-License-Identifier:",
    "mit license " * 40_000,
    "apache license apache license apache", "apache", "", None, " \n ", "42 ÄÖ mit license",
]


def expected(doc, text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    places = [
        (k, label) for phrase, label in NOTICES.items() for k in range(len(words)) if words[k : k + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [k for k, _ in places]
    return doc, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_notices_equal_plain_comparison(spark, scratch):
    docs = [*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[1])]
    spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS notices").write.parquet(f"{scratch}/documents.parquet")
    rows = document_licences(spark, scratch).collect()
    assert sorted((tuple(row)[:6] for row in rows), key=str) == sorted((expected(*doc) for doc in docs), key=str)
    assert all(set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1 for row in rows)
    more = {row.doc_id: (row.labels, row.score) for row in rows}
    assert more[3] == ("apache,cc-by,mit", 0.2)
    assert more[4] == ("gpl", 0.3)
    assert more[5] == ("bsd", 0.1)
    assert "cc-by-nc" in more[1][0].split(",") and more[8] == ("", 0.0)


def test_an_empty_table_gives_an_empty_result(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert document_licences(spark, scratch).count() == 0


@pytest.mark.parametrize(
    "text, read, labels, burden",
    [
        ("MIT", "MIT", {"mit"}, 0.1),
        ("MIT OR GPL-3.0-or-later AND Apache-2.0", "MIT OR GPL-3.0-or-later AND Apache-2.0", {"mit", "gpl", "apache"}, 0.1),
        ("(MIT OR GPL-3.0) AND AGPL-3.0 */", "(MIT OR GPL-3.0) AND AGPL-3.0", {"mit", "gpl", "agpl"}, 0.8),
        ("gpl-2.0+ with Bison-exception-2.2 or ((LicenseRef-Own))", "gpl-2.0+ with Bison-exception-2.2 or ((LicenseRef-Own))", {"gpl", "licenseref-own"}, 0.3),
        ("MIT OR", "MIT", {"mit"}, 0.1),
        ("MIT AND (BSD-2-Clause", "MIT", {"mit"}, 0.1),
        ("MIT license text follows", "MIT", {"mit"}, 0.1),
        ("LGPL-2.1) rest", "LGPL-2.1", {"lgpl"}, 0.4),
    ],
)
def test_expressions(text, read, labels, burden):
    assert evaluate(text) == (read, frozenset(labels), pytest.approx(burden))


@pytest.mark.parametrize("text", ["", "OR MIT", "(MIT", "()", "*/", "( OR )"])
def test_no_expression(text):
    assert evaluate(text) is None
