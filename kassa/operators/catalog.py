"""Catalog jobs: extracting products from saved listing pages, and catalog quality reports.

Pages are parsed in Python tasks, one page at a time;
everything after the raw card text is built-in Spark expressions. Dense product ids are
assigned from per-page card counts and a distributed running total, so numbering never
routes the catalog through one task.
"""

from __future__ import annotations

from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from kassa.functions.html_cards import find_cards
from kassa.functions.ordering import number_rows
from kassa.functions.running import running_totals
from kassa.sources.tables import ShopTables

CARD_SCHEMA = (
    "page_no bigint, card_no bigint, category string, separator string, "
    "raw_name string, raw_price string"
)

NBSP = "\u00a0"

# Pages whose cards a task holds in Python at once.
PAGES_AT_ONCE = 64


class CatalogExtractionError(ValueError):
    """A card has no title or no parseable price and ``on_error='fail'`` was asked."""


def _cards_of_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            pages = batch.slice(start, PAGES_AT_ONCE)
            place, card_no, raw_name, raw_price = [], [], [], []
            for k, html in enumerate(pages.column("html")):
                for n, (name, price) in enumerate(find_cards(html.as_py() or "")):
                    place.append(k)
                    card_no.append(n)
                    raw_name.append(name)
                    raw_price.append(price)
            own = pages.select(["page_no", "category", "separator"]).take(pa.array(place, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [
                    own.column("page_no"),
                    pa.array(card_no, pa.int64()),
                    own.column("category"),
                    own.column("separator"),
                    pa.array(raw_name, pa.string()),
                    pa.array(raw_price, pa.string()),
                ],
                names=["page_no", "card_no", "category", "separator", "raw_name", "raw_price"],
            )


PAGE_SCHEMA = pa.schema({"page_no": pa.int64(), "html": pa.string(), "category": pa.string(), "separator": pa.string()})


def _cards_of_page(page: Row) -> list[dict]:
    batch = pa.RecordBatch.from_pylist([page.asDict()], schema=PAGE_SCHEMA)
    return [card for cards in _cards_of_pages(iter([batch])) for card in cards.to_pylist()]


def extract_product_cards(pages: DataFrame) -> DataFrame:
    """One row per product card of every page, numbered 0.. per page in document order,
    with the raw text of its title and price element (null where missing)."""
    # Plain rows reach Python a hundred at a time; Spark's Arrow batches would hold thousands of whole pages.
    # Not deterministic, so that no filter on the cards parses a page again.
    cards = F.udf(_cards_of_page, f"array<struct<{CARD_SCHEMA}>>", useArrow=False)
    page = F.struct("page_no", "html", "category", "separator")
    return pages.select(cards.asNondeterministic()(page).alias("cards")).select(F.inline("cards"))


def product_name(raw_name, separator) -> F.Column:
    """Title up to the first literal occurrence of the separator; all of it if absent."""
    return F.when(raw_name.isNull(), F.lit(None)).otherwise(
        F.split_part(raw_name, separator, F.lit(1))
    )


def clean_product_names(cards: DataFrame) -> DataFrame:
    """Adds ``name``: each card title cut at its page's separator, never trimmed."""
    return cards.withColumn("name", product_name(F.col("raw_name"), F.col("separator")))


def price_digits(raw_price) -> F.Column:
    """Price text before the first no-break space, with every Unicode white space removed."""
    head = F.substring_index(raw_price, NBSP, 1)
    return F.regexp_replace(head, r"(?U)\s", "")


def price_value(raw_price) -> F.Column:
    """Whole-rouble price of the text, null when it is not a decimal integer."""
    digits = price_digits(raw_price)
    return F.when(digits.rlike(r"^[+-]?[0-9]+$"), digits.try_cast("bigint"))


def parse_product_prices(cards: DataFrame, on_error: str = "fail") -> DataFrame:
    """Adds ``price``. ``on_error='fail'`` raises when any card lacks a parseable price;
    ``'drop'`` omits such cards."""
    priced = cards.withColumn("price", price_value(F.col("raw_price")))
    if on_error == "drop":
        return priced.where(F.col("price").isNotNull())
    if on_error != "fail":
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    bad = priced.where(F.col("price").isNull()).select("page_no", "card_no").limit(1).collect()
    if bad:
        raise CatalogExtractionError(
            f"card {bad[0]['card_no']} of page {bad[0]['page_no']} has no parseable price"
        )
    return priced


def read_cards(pages: DataFrame) -> DataFrame:
    """Every card of ``pages`` with its ``name``, ``price`` and, where it lacks a title or a
    parseable price, the ``reason`` to skip it."""
    cards = clean_product_names(extract_product_cards(pages)).withColumn("price", price_value(F.col("raw_price")))
    reason = (
        F.when(F.col("raw_name").isNull(), "no_title")
        .when(F.col("raw_price").isNull(), "no_price")
        .when(F.col("price").isNull(), "bad_price")
    )
    return cards.withColumn("reason", reason)


def build_product_catalog(pages: DataFrame, on_error: str = "fail") -> tuple[DataFrame, DataFrame]:
    """Products from listing pages, as ``catalog_of_cards`` returns them."""
    return catalog_of_cards(read_cards(pages), on_error)


def catalog_of_cards(cards: DataFrame, on_error: str = "fail") -> tuple[DataFrame, DataFrame]:
    """Products from the cards of listing pages: ``(products, skipped)``.

    ``products`` has ``id, name, category, price``; ids number the kept cards 0, 1, 2 ...
    by ascending page and card order. ``skipped`` lists cards without a title or a
    parseable price (``page_no, card_no, reason``); under ``on_error='fail'`` any such card
    raises before anything is returned.
    """
    skipped = cards.where(F.col("reason").isNotNull()).select("page_no", "card_no", "reason")
    if on_error == "fail":
        bad = skipped.limit(1).collect()
        if bad:
            raise CatalogExtractionError(
                f"card {bad[0]['card_no']} of page {bad[0]['page_no']}: {bad[0]['reason']}"
            )
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    kept = cards.where(F.col("reason").isNull())
    per_page = kept.groupBy("page_no").agg(F.count(F.lit(1)).alias("n"))
    # Cards on this page and on every earlier page; the offset excludes this page.
    offsets = running_totals(per_page, "page_no", ["n"], descending=False, suffix="_upto").select(
        "page_no", (F.col("n_upto") - F.col("n")).alias("_offset")
    )
    within = Window.partitionBy("page_no").orderBy("card_no")
    products = (
        kept.join(offsets, "page_no")
        .withColumn("id", F.col("_offset") + F.row_number().over(within) - 1)
        .select(F.col("id").cast("long"), "name", "category", "price")
    )
    return products, skipped


def read_snapshot_cards(snapshots: DataFrame) -> DataFrame:
    """The cards of dated listing pages, as ``read_cards`` returns them, with ``saved_on``."""
    cards = read_cards(snapshots.withColumnRenamed("page_id", "page_no"))
    return cards.join(snapshots.select(F.col("page_id").alias("page_no"), "saved_on"), "page_no")


def latest_listings(cards: DataFrame) -> DataFrame:
    """Per category and name on usable ``cards``: ``listed_price`` and ``saved_on`` of the latest card,
    and where the first one stands (``page_no``, ``card_no``).

    The latest card is on the page saved last, of several such pages the one with the greatest
    number, and the last on its page.
    """
    latest = F.max(F.struct("saved_on", "page_no", "card_no", "price"))
    first = F.min(F.struct("page_no", "card_no"))
    return (
        cards.where(F.col("reason").isNull())
        .groupBy("category", "name")
        .agg(latest.alias("latest"), first.alias("first"))
        .select("category", "name", F.col("latest.price").alias("listed_price"), "latest.saved_on", "first.page_no", "first.card_no")
    )


def listed_products(products: DataFrame, listings: DataFrame) -> DataFrame:
    """``listings`` of catalog products, with their ``id`` and stored ``price``.

    Products that share category and name are left out: a card cannot tell them apart.
    """
    alone = (
        products.groupBy("category", "name")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("id"), F.min("price").alias("price"))
        .where("_n = 1")
        .drop("_n")
    )
    return alone.join(listings, ["category", "name"])


def update_product_catalog(products: DataFrame, cards: DataFrame) -> DataFrame:
    """``products`` with the prices of their latest ``cards``, and new products for cards that show none.

    Stored products keep their ids. New ones are numbered on from the greatest id, in the order of
    their first cards. Applied to its own result with the same cards, it changes nothing.
    """
    listings = latest_listings(cards)
    listed = listed_products(products, listings).select("id", "listed_price")
    current = products.join(listed, "id", "left").select(
        "id", "name", "category", F.coalesce("listed_price", "price").alias("price")
    )
    unknown = listings.join(products.select("category", "name").distinct(), ["category", "name"], "left_anti")
    last = products.agg(F.max("id")).first()[0]
    new = number_rows(unknown, ["page_no", "card_no"], "id", first=0 if last is None else last + 1)
    return current.unionByName(new.select("id", "name", "category", F.col("listed_price").alias("price")))


def catalog_price_changes(products: DataFrame, cards: DataFrame) -> DataFrame:
    """Products whose latest card shows another price than the catalog stores; no stored price
    counts as another one."""
    return (
        listed_products(products, latest_listings(cards))
        .where(~F.col("price").eqNullSafe(F.col("listed_price")))
        .select(F.col("id").alias("product_id"), "name", F.col("price").alias("stored_price"), "listed_price", "saved_on")
        .orderBy("product_id")
    )


def unsold_products(db: ShopTables) -> DataFrame:
    """Catalog products that appear on no order line, whatever the line's order."""
    sold = db.lines.select(F.col("product_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return (
        db.products.join(sold, "id", "left_anti")
        .select(F.col("id").alias("product_id"), "name", "category", "price")
        .orderBy("product_id")
    )


def duplicate_product_names(db: ShopTables) -> DataFrame:
    """Names (compared exactly) held by two or more catalog ids, with their ids."""
    return (
        db.products.groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            F.count_distinct("category").alias("category_count"),
            F.sort_array(F.collect_list("id")).alias("product_ids"),
        )
        .where(F.col("product_count") >= 2)
        .orderBy(F.col("product_count").desc(), "name")
        .select("name", "product_count", "category_count", "product_ids")
    )
