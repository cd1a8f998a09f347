"""Catalog extraction on hand-written listing pages, and a round trip from a catalog."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kassa.functions.html_cards import find_cards
from kassa.operators import catalog
from kassa.sources.pages import read_catalog_pages

# Invented listing markup shaped like the shop's saved pages.
PAGE_MONITORS = """<html><body>
<div class="catalog-product ui-button-widget">
  <a class="catalog-product__name ui-link ui-link_black"><span>24&quot; Panel A черный [IPS]</span></a><br>
  <div class="product-buy__price-wrap">from
    <div class="product-buy__price product-buy__price_active">12 499&nbsp;₽<span>13 999</span></div>
  </div>
</div>
<div class="catalog-product ui-button-widget promo">Not a card: it has an extra class</div>
<div class="catalog-product ui-button-widget">
  <a class="catalog-product__name ui-link ui-link_black">Panel B белый</a>
  <div class="product-buy__price">999&nbsp;₽</div>
</div>
</body></html>"""

PAGE_MEMORY = """<div class="catalog-product ui-button-widget">
  <a class="catalog-product__name ui-link ui-link_black">Stick X [SX16] 16 GB [DDR4, 3200]</a>
  <div class="product-buy__price">4&#8239;250&nbsp;₽</div>
</div>"""

PAGE_ODD = """<div class="catalog-product ui-button-widget">
  <a class="catalog-product__name ui-link ui-link_black">No price here</a>
</div>
<div class="catalog-product ui-button-widget">
  <a class="catalog-product__name ui-link ui-link_black">Sold out</a>
  <div class="product-buy__price">Нет в наличии</div>
</div>
<div class="catalog-product ui-button-widget">
  <a class="catalog-product__name ui-link ui-link_black">Split price</a>
  <div class="product-buy__price">12&nbsp;499&nbsp;₽</div>
</div>"""


def pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_no bigint, html string, category string, separator string")


def test_find_cards_skips_promo_and_wrap():
    cards = find_cards(PAGE_MONITORS)
    assert cards == [['24" Panel A черный [IPS]', "12 499 ₽13 999"], ["Panel B белый", "999 ₽"]]


def test_page_without_cards():
    assert find_cards("<html><body><div class='catalog-product__rating'>x</div></body></html>") == []


def test_catalog_from_pages(spark):
    pages = pages_df(
        spark,
        [(0, PAGE_MONITORS, "monitor", " черный"), (1, PAGE_MEMORY, "memory", " [DDR"), (2, "<p>empty</p>", "memory", " [DDR")],
    )
    products, skipped = catalog.build_product_catalog(pages, on_error="fail")
    got = [tuple(r) for r in products.orderBy("id").collect()]
    assert got == [
        (0, '24" Panel A', "monitor", 12499),
        (1, "Panel B белый", "monitor", 999),
        (2, "Stick X [SX16] 16 GB", "memory", 4250),
    ]
    assert skipped.count() == 0


def test_bad_cards_fail_or_drop(spark):
    pages = pages_df(spark, [(0, PAGE_ODD, "memory", " [DDR"), (1, PAGE_MEMORY, "memory", " [DDR")])
    with pytest.raises(catalog.CatalogExtractionError):
        catalog.build_product_catalog(pages, on_error="fail")
    products, skipped = catalog.build_product_catalog(pages, on_error="drop")
    # The split price parses as 12: the text is cut at the first no-break space.
    assert [tuple(r) for r in products.orderBy("id").collect()] == [
        (0, "Split price", "memory", 12),
        (1, "Stick X [SX16] 16 GB", "memory", 4250),
    ]
    assert sorted(tuple(r) for r in skipped.collect()) == [(0, 0, "no_price"), (0, 1, "bad_price")]


def test_price_parse_rules(spark):
    cards = spark.createDataFrame(
        [(0, 0, "1 234 ₽"), (0, 1, "4 250 ₽"), (0, 2, None), (0, 3, "abc"), (0, 4, " 7 ")],
        "page_no bigint, card_no bigint, raw_price string",
    )
    got = {r["card_no"]: r["price"] for r in catalog.parse_product_prices(cards, "drop").collect()}
    assert got == {0: 1234, 1: 4250, 4: 7}
    with pytest.raises(catalog.CatalogExtractionError):
        catalog.parse_product_prices(cards, "fail")


def test_name_separator_is_literal(spark):
    cards = spark.createDataFrame(
        [("A [DDR4]", " [DDR"), ("[DDR first", "[DDR"), ("no sep", " x"), (None, " x")],
        "raw_name string, separator string",
    )
    got = [r["name"] for r in catalog.clean_product_names(cards).collect()]
    assert got == ["A", "", "no sep", None]


def test_stored_pages_extract_every_card(spark, sf001):
    """Every card the plain reader finds is extracted once, numbered from 0 per page."""
    from kassa.sources.tables import scan_table

    pages = scan_table(spark, sf001, "catalog_pages")
    cards = catalog.extract_product_cards(pages)
    expected = sum(len(find_cards(r["html"])) for r in pages.select("html").toLocalIterator())
    assert cards.count() == expected
    bad = cards.groupBy("page_no").agg(F.max("card_no").alias("m"), F.count("*").alias("n"))
    assert bad.where(F.col("m") != F.col("n") - 1).count() == 0


def test_catalog_ids_dense_across_pages(spark, sf001):
    from kassa.sources.tables import scan_table

    pages = scan_table(spark, sf001, "catalog_pages")
    products, skipped = catalog.build_product_catalog(pages, on_error="drop")
    ids = [r["id"] for r in products.select("id").orderBy("id").collect()]
    assert ids == list(range(len(ids)))
    cards = catalog.extract_product_cards(pages).count()
    assert len(ids) + skipped.count() == cards


def test_card_in_a_card_counts_as_well():
    card = '<div class="catalog-product ui-button-widget">{}</div>'
    title = '<a class="catalog-product__name ui-link ui-link_black">{}</a>'
    price = '<div class="product-buy__price">{}</div>'
    inner = card.format(title.format("inner") + price.format("2"))
    page = card.format(title.format("outer") + inner + price.format("1"))
    assert find_cards(page) == [["outer", "2"], ["inner", "2"]]


def test_pages_are_found_by_any_file_name(spark, scratch):
    names = ["plain.html", "with space.html", "каталог.html", "a+b%20c.html"]
    for name in names:
        (Path(scratch) / name).write_text(f"<p>{name}</p>", encoding="utf-8")
    manifest = spark.createDataFrame(
        [(f"{scratch}/{name}", k, "Мониторы", " [") for k, name in enumerate(names + ["missing.html"])],
        "path string, page_no bigint, category string, separator string",
    )
    pages = read_catalog_pages(spark, manifest, scratch).orderBy("page_no").collect()
    assert [page.html for page in pages] == [f"<p>{name}</p>" for name in names]


def test_pages_are_parsed_a_few_at_a_time():
    pages = pa.RecordBatch.from_pydict(
        {"page_no": list(range(200)), "html": [PAGE_MONITORS] * 199 + [None], "category": ["c"] * 200, "separator": [" ["] * 200}
    )
    found = list(catalog._cards_of_pages(iter([pages])))
    assert max(len(set(part.column("page_no").to_pylist())) for part in found) <= catalog.PAGES_AT_ONCE
    numbers = [(r["page_no"], r["card_no"]) for part in found for r in part.to_pylist()]
    assert numbers == [(page, card) for page in range(199) for card in range(2)]


CARD_READERS = {
    "price changes": lambda pages: catalog.latest_listings(catalog.read_cards(pages).withColumn("saved_on", F.lit("2025-01-01"))),
    "catalog update": lambda pages: catalog.read_cards(pages),
    "prices": lambda pages: catalog.parse_product_prices(catalog.extract_product_cards(pages), on_error="drop"),
    "names": lambda pages: catalog.clean_product_names(catalog.extract_product_cards(pages)),
}


@pytest.mark.parametrize("reader", CARD_READERS)
def test_pages_reach_python_in_small_groups_and_once(spark, reader):
    pages = spark.range(3).selectExpr("id AS page_no", "'<html></html>' AS html", "'c' AS category", "' [' AS separator")
    plan = CARD_READERS[reader](pages)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BatchEvalPython") == 1 and "Arrow" not in plan
