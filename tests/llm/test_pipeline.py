"""The filtering stages of the corpus pipeline, on small tables made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string"


def texts(count):
    draw = random.Random(8)
    return [" ".join("".join(draw.choices("abcdefghijklmnop", k=8)) for _ in range(80)) for _ in range(count)]


def left(spark, stage, rows):
    docs = spark.createDataFrame([(*row, "en", "a") for row in rows], SCHEMA)
    kept = stage(spark, docs, "")
    assert kept.schema == docs.schema
    return Counter((r.doc_id, r.text) for r in kept.collect())


def test_quality_decides_on_every_row(spark):
    a, b, c = texts(3)
    # Id 1 is given to a good and to a short text; two texts have no id.
    rows = [(1, a), (1, "too short"), (None, b), (None, "short too"), (2, c), (2, c)]
    assert left(spark, corpus_pipeline.drop_low_quality, rows) == Counter([(1, a), (None, b), (2, c), (2, c)])


@pytest.mark.parametrize(
    ("stage", "best"), [(corpus_pipeline.drop_exact_copies, 5), (corpus_pipeline.drop_near_copies, 4)]
)
def test_one_row_of_repeated_rows_is_left(spark, stage, best):
    a, b, c, d, e = texts(5)
    rows = [(1, a), (1, a), (1, b), (None, c), (None, c), (None, d), (4, e), (5, e), (5, e), (None, e)]
    assert left(spark, stage, rows) == Counter([(1, a), (1, b), (None, c), (None, d), (best, e)])
