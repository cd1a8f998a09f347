"""Licence scans: notice phrases and identifier tags, and the expressions that follow the tags.

One Aho-Corasick automaton over the terms of a text finds every phrase and every tag in a single
pass. The expression after a tag, such as ``MIT OR (Apache-2.0 AND BSD-3-Clause)``, is read with
operator precedence by two stacks (shunting yard), which gives its licences and its burden.

A burden says how much the terms restrict reuse, from 0 (none found) to 1 (all rights reserved).
Of licences joined by OR the lightest counts, since the user may choose; of those joined by AND
the heaviest; an exception added by WITH halves it. All notices of one text apply together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.llm.terms import spaced, term_ends

# Notice phrases that always count, and their labels.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further phrases: licence names, and sentences that only stand in the licence itself.
MORE_NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0 1 0 universal": "cc0",
    "dedicated to the public domain": "public-domain",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "all rights reserved": "all-rights-reserved",
}
# Tags after which a licence expression stands.
TAGS = ("spdx license identifier", "license expression")
# Burden by label. An identifier belongs to the longest label that it starts with.
BURDEN = {
    "0bsd": 0.05, "unlicense": 0.05, "public-domain": 0.05, "cc0": 0.05,
    "mit": 0.1, "bsd": 0.1, "isc": 0.1, "zlib": 0.1, "apache": 0.15, "cc-by": 0.2,
    "lgpl": 0.4, "mpl": 0.4, "epl": 0.4, "cc-by-sa": 0.5, "gpl": 0.6, "agpl": 0.8,
    "cc-by-nd": 0.8, "cc-by-nc": 0.9, "cc-by-nc-sa": 0.9, "cc-by-nc-nd": 0.95,
    "all-rights-reserved": 1.0,
}
UNKNOWN_BURDEN = 0.5
# Higher binds tighter.
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
# A longer expression is no licence line.
LONGEST_EXPRESSION = 2_000
_SYMBOL = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")

FOUND = "n_words bigint, notices array<struct<label:string, word:bigint, length:int, always:boolean>>, expressions array<struct<text:string, labels:array<string>, burden:double>>"


def licence_label(identifier: str) -> str:
    """The label that ``identifier`` (lower case) belongs to, or the identifier itself."""
    fits = [label for label in BURDEN if identifier == label or identifier.startswith(f"{label}-")]
    return max(fits, key=len, default=identifier)


def evaluate(text: str) -> tuple[str, frozenset[str], float] | None:
    """The licence expression that ``text`` begins with: its own text, its labels and its burden.

    Reading ends at the first symbol that cannot follow. None if no complete expression stands
    there.
    """
    values: list[tuple[frozenset[str], float]] = []
    operators: list[str] = []

    def reduce() -> None:
        operator = operators.pop()
        (right, heavy), (left, burden) = values.pop(), values.pop()
        if operator == "with":
            values.append((left, burden / 2))
        else:
            values.append((left | right, min(burden, heavy) if operator == "or" else max(burden, heavy)))

    at, end, wants_value, depth = 0, 0, True, 0
    while match := _SYMBOL.match(text, at):
        symbol = match[1].lower()
        if symbol == "(" and wants_value:
            operators.append(symbol)
            depth += 1
        elif symbol == ")" and not wants_value and depth:
            while operators[-1] != "(":
                reduce()
            operators.pop()
            depth -= 1
        elif symbol in PRECEDENCE and not wants_value:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[symbol]:
                reduce()
            operators.append(symbol)
            wants_value = True
        elif wants_value and symbol not in PRECEDENCE and symbol not in "()":
            label = licence_label(symbol.rstrip(".+:-"))
            values.append((frozenset([label]), BURDEN.get(label, UNKNOWN_BURDEN)))
            wants_value = False
        else:
            break
        at = match.end()
        end = at if not wants_value and not depth else end
    if not end:
        return None
    if end < at:
        return evaluate(text[:end])
    while operators:
        reduce()
    return text[:end].strip(), *values[0]


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase, label in (NOTICES | MORE_NOTICES | dict.fromkeys(TAGS)).items():
        automaton.add_word(f" {phrase} ", (label, phrase.count(" ") + 1, phrase in NOTICES))
    automaton.make_automaton()
    return automaton


def _scan(text: str) -> dict:
    # The automaton reads characters; Latin-1 gives one for every byte.
    terms = f" {re.sub(rb' +', b' ', spaced(text)).strip().decode('latin-1')} "
    notices, tags, seen, word = [], [], 0, 0
    for last, (label, length, always) in _automaton().iter(terms):
        word += terms.count(" ", seen, last)
        seen = last
        # ``word`` terms have ended here, and the phrase is the last of them.
        if label is None:
            tags.append(word)
        else:
            notices.append({"label": label, "word": word - length, "length": length, "always": always})
    expressions = []
    ends, passed = term_ends(text) if tags else iter(()), 0
    for tag in tags:
        end = next(islice(ends, tag - passed - 1, None))
        passed = tag
        line = text[end : end + LONGEST_EXPRESSION].split("\n", 1)[0].lstrip("\"'` \t:=")
        if read := evaluate(line):
            expressions.append({"text": read[0], "labels": sorted(read[1]), "burden": read[2]})
    return {"n_words": terms.count(" ") - 1 if terms.strip() else 0, "notices": notices, "expressions": expressions}


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_words`` (terms), ``notices`` (label, first term from 0,
    number of terms, and whether the phrase always counts), ``expressions`` (text, labels and
    burden of each expression after a tag) and ``burden``.

    Phrases may overlap, and each place counts. A null or empty text has no terms, no notices and
    burden 0. Repeated rows and null ids give a row each; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL(FOUND)])
    types = pa.schema(
        [
            pa.field("n_words", pa.int64()),
            pa.field("notices", pa.list_(pa.struct({"label": pa.string(), "word": pa.int64(), "length": pa.int32(), "always": pa.bool_()}))),
            pa.field("expressions", pa.list_(pa.struct({"text": pa.string(), "labels": pa.list_(pa.string()), "burden": pa.float64()}))),
        ]
    )

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scans = pa.RecordBatch.from_pylist([_scan(text.as_py() or "") for text in batch.column(1)], types)
            yield pa.RecordBatch.from_arrays([batch.column(0), *scans.columns], names=schema.names)

    burdens = F.create_map(*[F.lit(x) for pair in BURDEN.items() for x in pair])
    heaviest = F.greatest(
        F.array_max(F.transform("notices", lambda n: burdens[n["label"]])), F.array_max("expressions.burden")
    )
    return rows.mapInArrow(found, schema).withColumn("burden", F.coalesce(heaviest, F.lit(0.0))).withColumnRenamed("doc_id", id_col)
