"""Queries over tables with repeated and missing ids, and without anything to learn from."""

from __future__ import annotations

import hashlib

from kassa.llm.queries import page_languages, sentencepiece_round_trip


def test_every_row_is_encoded_and_decoded_whatever_its_id(spark, scratch):
    docs = [(1, "one text"), (1, "one text"), (1, "another"), (None, "no id"), (2, None), (3, ""), (3, "long words " * 3000)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = sentencepiece_round_trip(spark, scratch).collect()
    expected = [(doc, hashlib.sha256((text or "").encode()).hexdigest(), True) for doc, text in docs]
    assert sorted(((row.doc_id, row.decoded_sha256, row.same_text) for row in found), key=str) == sorted(expected, key=str)


def test_pages_keep_their_rows_without_any_document(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    pages = [(1, "https://a.example/", "<p>text</p>"), (1, None, None), (None, "https://b.example/", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = sorted((tuple(row) for row in page_languages(spark, scratch).collect()), key=str)
    assert found == sorted(((page, None, None, None) for page, _, _ in pages), key=str)
