"""Jobs that write tables, checked row by row against answers worked out in plain Python."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kassa import schemas
from kassa.functions.hot_keys import hot_values, spread_join
from kassa.functions.html_cards import find_cards
from kassa.functions.cleaning import clean_orders
from kassa.functions.ordering import number_rows, totals_from_greatest
from kassa.operators import generate, prices
from kassa.plans import pipelines, reports
from kassa.sources.tables import load_shop_tables_raw, preview_table, run_sql

SHOP = ("shop_customers", "catalog_products", "shop_orders", "order_lines")


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def read(spark, folder, name):
    return [row.asDict() for row in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


# ---------------------------------------------------------------- catalog


def usable_cards(spark, folder):
    """(saved_on, page_id, card_no, category, name, price) of all cards with a title and a price."""
    out = []
    for page in read(spark, folder, "listing_snapshots"):
        for card_no, (title, price) in enumerate(find_cards(page["html"])):
            digits = "".join((price or "").split(" ")[0].split())
            if title is not None and digits.isascii() and digits.isdigit():
                name = title.split(page["separator"])[0] if page["separator"] else title
                out.append((page["saved_on"], page["page_id"], card_no, page["category"], name, int(digits)))
    return out


def expected_catalog(products, cards):
    latest, first = {}, {}
    for card in sorted(cards):
        latest[card[3:5]] = card[5]
    for card in sorted(cards, key=lambda card: card[1:3]):
        first.setdefault(card[3:5], card[1:3])
    of_pair = Counter((p["category"], p["name"]) for p in products)
    out = []
    for p in products:
        pair = p["category"], p["name"]
        out.append((p["id"], p["name"], p["category"], latest[pair] if pair in latest and of_pair[pair] == 1 else p["price"]))
    new = sorted((place, pair) for pair, place in first.items() if pair not in of_pair)
    begin = max((p["id"] for p in products), default=-1) + 1
    return sorted([*out, *((begin + k, name, category, latest[category, name]) for k, (_, (category, name)) in enumerate(new))], key=str)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_catalog_update_equals_plain_python_and_a_rerun_changes_nothing(spark, folder, scratch, request):
    folder = request.getfixturevalue(folder)
    expected = expected_catalog(read(spark, folder, "catalog_products"), usable_cards(spark, folder))
    assert rows(pipelines.update_catalog_from_pages(spark, folder, scratch)) == expected
    skipped = rows(spark.read.parquet(f"{scratch}/skipped_cards"))
    assert skipped and {reason for _, _, reason in skipped} <= {"no_title", "no_price", "bad_price"}
    again = pipelines.update_catalog_from_pages(spark, folder, scratch, products_path=f"{scratch}/products")
    assert rows(again) == expected
    assert rows(spark.read.parquet(f"{scratch}/skipped_cards")) == skipped


def test_price_changes_of_the_catalog(spark, sf0001):
    products = read(spark, sf0001, "catalog_products")
    cards = sorted(usable_cards(spark, sf0001))
    latest = {card[3:5]: (card[5], card[0]) for card in cards}
    of_pair = Counter((p["category"], p["name"]) for p in products)
    expected = [
        (p["id"], p["name"], p["price"], *latest[pair])
        for p in products
        if of_pair[pair := (p["category"], p["name"])] == 1 and pair in latest and latest[pair][0] != p["price"]
    ]
    assert expected and rows(reports.catalog_price_changes(spark, sf0001)) == sorted(expected, key=str)


def test_built_catalog_is_written_with_its_skipped_cards(spark, sf0001, scratch):
    built = pipelines.build_catalog_from_pages(spark, sf0001, scratch)
    expected, skipped = [], 0
    for page in sorted(read(spark, sf0001, "catalog_pages"), key=lambda page: page["page_no"]):
        for title, price in find_cards(page["html"]):
            digits = "".join((price or "").split(" ")[0].split())
            if title is None or not digits.isdigit():
                skipped += 1
                continue
            expected.append((len(expected), title.split(page["separator"])[0], page["category"], int(digits)))
    assert rows(built) == sorted(expected, key=str)
    assert spark.read.parquet(f"{scratch}/skipped_cards").count() == skipped


# ---------------------------------------------------------------- generated orders


def test_generated_orders_do_not_depend_on_partitions(spark):
    # Sparse ids, a repeated one and a null.
    ids = spark.createDataFrame([(k * k + 5,) for k in range(200)] + [(5,), (None,)], "id bigint")
    made = [rows(generate.generate_orders_for(ids.repartition(n), 5, seed=1, as_of="2026-01-01")) for n in (1, 50)]
    assert made[0] == made[1] != rows(generate.generate_orders_for(ids, 5, seed=2, as_of="2026-01-01"))
    numbers, customers, dates, statuses = zip(*made[0])
    assert sorted(numbers) == list(range(1000))
    assert set(customers) <= {k * k + 5 for k in range(200)} and len(set(Counter(customers).values())) > 5
    assert min(dates) >= dt.date(2025, 1, 1) and max(dates) <= dt.date(2026, 1, 1) and len(set(dates)) > 300
    assert all(250 < count < 420 for count in Counter(statuses).values()) and len(set(statuses)) == 3


def test_no_customers_no_orders(spark):
    assert generate.generate_orders_for(spark.createDataFrame([], "id bigint")).count() == 0


def test_row_numbers_follow_the_order_across_ranges(spark):
    values = random.Random(3).sample(range(10**9), 5_000)
    df = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(7)
    assert rows(number_rows(df, ["v"], "n", first=10)) == sorted(((v, k) for k, v in enumerate(sorted(values), 10)), key=str)


# ---------------------------------------------------------------- prices of the order day


@pytest.fixture(scope="module")
def hot_shop(spark, tmp_path_factory):
    # Made-up tables: product 7 is on a third of all lines, order 1 has another third of them.
    folder, rng = str(tmp_path_factory.mktemp("hot-shop")), random.Random(9)
    day = lambda k: dt.date(2025, 1, 1) + dt.timedelta(days=k)
    orders = [(k, k % 50, day(rng.randrange(200)), "completed") for k in range(1, 2001)]
    lines = [(rng.randrange(1, 2001), 7, 1) for _ in range(3000)] + [(1, rng.randrange(40), 2) for _ in range(3000)]
    lines += [(rng.randrange(1, 2100), rng.choice([None, *range(60)]), rng.choice([None, 1, 2])) for _ in range(3000)]
    journal = [(k, rng.randrange(45), rng.choice([None, rng.randrange(100, 999)]), day(rng.randrange(-40, 230))) for k in range(900)]
    tables = {
        "shop_customers": ([(k, f"Buyer {k}", "Town", day(0)) for k in range(45)], schemas.CUSTOMERS),
        "catalog_products": ([(k, f"Thing {k}", "Things", 100 + k) for k in range(50)], schemas.PRODUCTS),
        "shop_orders": (orders, schemas.ORDERS),
        "order_lines": (lines, schemas.ORDER_LINES),
        "price_changes": (journal, schemas.PRICE_CHANGES),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def expected_sales(spark, folder):
    orders = {o["id"]: o for o in read(spark, folder, "shop_orders")}
    products = {p["id"] for p in read(spark, folder, "catalog_products")}
    history = defaultdict(dict)
    for entry in sorted(read(spark, folder, "price_changes"), key=lambda entry: entry["entry_id"]):
        if entry["price"] is not None:
            history[entry["product_id"]][entry["valid_from"]] = entry["price"]
    out = []
    for line in read(spark, folder, "order_lines"):
        order = orders.get(line["order_id"])
        if order is None or line["product_id"] not in products:
            continue
        valid = [(day, price) for day, price in history[line["product_id"]].items() if day <= order["order_date"]]
        price, quantity = max(valid)[1] if valid else None, line["quantity"]
        amount = None if price is None or quantity is None else price * quantity
        out.append((order["id"], order["customer_id"], order["order_date"], order["status"], line["product_id"], quantity, price, amount))
    return sorted(out, key=str)


def test_hot_orders_and_products_are_priced_and_a_rerun_replaces(spark, hot_shop, scratch):
    expected = expected_sales(spark, hot_shop)
    for _ in range(2):
        assert rows(pipelines.record_sale_prices(spark, hot_shop, scratch)) == expected
    assert rows(spark.read.parquet(f"{scratch}/sale_prices")) == expected


def test_prices_planned_for_later_change_nothing(spark, hot_shop):
    db = load_shop_tables_raw(spark, hot_shop, SHOP)
    journal = spark.read.parquet(f"{hot_shop}/price_changes.parquet")
    planned = journal.limit(50).select((F.col("entry_id") + 10_000).alias("entry_id"), "product_id", F.lit(1).cast("long").alias("price"), F.lit(dt.date(2026, 1, 1)).alias("valid_from"))
    assert rows(prices.sales_at_sale_price(db, journal.unionByName(planned))) == expected_sales(spark, hot_shop)


def test_rows_of_a_hot_value_are_dealt_over_many_tasks(spark, hot_shop, monkeypatch):
    lines = spark.read.parquet(f"{hot_shop}/order_lines.parquet")
    hot = hot_values(lines, ["order_id", "product_id"])
    assert 1 in hot["order_id"] and 7 in hot["product_id"] and len(hot["order_id"]) <= 100
    products = spark.read.parquet(f"{hot_shop}/catalog_products.parquet").select(F.col("id").alias("product_id"), "name")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert rows(spread_join(lines, products, ["product_id"], hot, ["order_id"], how)) == rows(lines.join(products, "product_id", how))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = spread_join(lines, products, ["product_id"], hot, ["order_id"])
        tasks = joined.where("product_id = 7").groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) > 3 and max(row["count"] for row in tasks) < 2000
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


# ---------------------------------------------------------------- loading and publishing


@pytest.mark.parametrize("folder", ["hot_shop", "odd_dir"])
def test_clean_load_keeps_exactly_the_rows_with_valid_keys(spark, folder, scratch, request):
    folder = request.getfixturevalue(folder)
    report = {row.table_name: tuple(row)[1:] for row in pipelines.load_shop_tables(spark, folder, scratch).collect()}
    raw = {name: [tuple(row) for row in spark.read.schema(schemas.SHOP_TABLES[name]).parquet(f"{folder}/{name}.parquet").collect()] for name in SHOP}

    def unique(name):
        ids = Counter(row[0] for row in set(raw[name]))
        return [row for row in set(raw[name]) if row[0] is not None and ids[row[0]] == 1]

    customers = unique("shop_customers")
    stored = Counter(row[0] for row in raw["catalog_products"])
    products = [row for row in raw["catalog_products"] if row[0] is not None and stored[row[0]] == 1]
    known = {row[0] for row in customers}
    orders = [row for row in unique("shop_orders") if row[1] is None or row[1] in known]
    order_ids, product_ids = {row[0] for row in orders}, {row[0] for row in products} | {None}
    lines = [row for row in raw["order_lines"] if row[0] in order_ids and row[1] in product_ids]
    for name, clean in zip(SHOP, (customers, products, orders, lines)):
        assert rows(spark.read.parquet(f"{scratch}/clean/{name}")) == sorted(clean, key=str), name
        assert report[name] == (len(raw[name]), len(clean), len(set(raw[name]) - set(clean))), name


def test_published_reports_equal_their_own_queries_and_share_one_read(spark, odd_dir, scratch):
    counts = dict(map(tuple, pipelines.publish_sales_reports(spark, odd_dir, scratch, as_of="2026-01-01").collect()))
    builders = pipelines.sales_report_builders("2026-01-01")
    assert list(counts) == sorted(builders)
    for name in builders:
        own = rows(getattr(reports, name)(spark, odd_dir))
        assert rows(spark.read.parquet(f"{scratch}/{name}")) == own, name
        assert counts[name] == len(own)
    shared = pipelines.summarised(load_shop_tables_raw(spark, odd_dir, SHOP))
    assert not any(odd_dir in file for build in builders.values() for file in build(shared).inputFiles())


def test_published_reports_over_time_read_no_single_orders(spark, odd_dir):
    shared = pipelines.summarised(load_shop_tables_raw(spark, odd_dir, SHOP))
    single = {*shared.summary.orders.inputFiles(), *shared.summary.totals.inputFiles()}
    builders = pipelines.sales_report_builders("2026-01-01")
    reading = {name for name, build in builders.items() if single & {*build(shared).inputFiles()}}
    assert reading == {"order_totals", "top_customers", "customer_recency"}


def test_reports_of_a_shop_without_rows_equal_their_own_queries(spark, scratch):
    for name in SHOP:
        spark.createDataFrame([], schemas.SHOP_TABLES[name]).write.parquet(f"{scratch}/{name}.parquet")
    counts = dict(map(tuple, pipelines.publish_sales_reports(spark, scratch, f"{scratch}/out").collect()))
    for name, count in counts.items():
        own = rows(getattr(reports, name)(spark, scratch))
        assert rows(spark.read.parquet(f"{scratch}/out/{name}")) == own and count == len(own), name


# ---------------------------------------------------------------- databases


@pytest.fixture()
def database():
    """An empty database in this process's memory."""
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


# ---------------------------------------------------------------- running totals, previews, generated databases


@pytest.mark.parametrize("group", [[], ["g"]])
def test_running_totals_with_ties_across_ranges(spark, group):
    # Half of all values are 0, so they reach over several ranges.
    rng = random.Random(4)
    data = [(k, rng.choice("abc"), rng.choice([0, 0, rng.randrange(50)]), rng.randrange(9)) for k in range(3000)]
    df = spark.createDataFrame(data, "id bigint, g string, v bigint, m bigint").repartition(6)
    summed = totals_from_greatest(df, "v", "m", "id", "upto", group)
    same = lambda a, b: not group or a[1] == b[1]
    totals = {(g, v): sum(x[3] for x in data if same(x, (0, g)) and x[2] >= v) for _, g, v, _ in data}
    assert rows(summed.select("id", "upto")) == sorted(((k, totals[g, v]) for k, g, v, _ in data), key=str)


def test_preview_shows_the_first_rows_in_order(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/shop_orders.parquet")
    every = sorted((tuple(row) for row in df.collect()), key=lambda row: [(x is not None, x) if x is not None else (False, 0) for x in row])
    assert [tuple(row) for row in preview_table(df, 25).collect()] == every[:25]
    by_date = [row.order_date for row in preview_table(df, 5, order_by=["order_date", "id"]).collect()]
    assert by_date == sorted(row[2] for row in every)[:5]


def test_sql_runs_over_the_tables_with_bound_arguments(spark, odd_dir):
    tables = {"shop_orders": spark.read.parquet(f"{odd_dir}/shop_orders.parquet")}
    text = "SELECT status, count(*) AS n FROM shop_orders WHERE status <> :status GROUP BY status"
    expected = Counter(row.status for row in tables["shop_orders"].collect())
    for status in ("completed", "x' OR 'a' = 'a"):
        assert dict(map(tuple, run_sql(spark, tables, text, {"status": status}).collect())) == {k: n for k, n in expected.items() if k != status}


def test_a_generated_database_is_complete_reproducible_and_has_valid_keys(spark, sf0001, scratch):
    pages = spark.read.parquet(f"{sf0001}/catalog_pages.parquet")
    build = lambda out, seed: pipelines.build_shop_database(spark, pages, f"{scratch}/{out}", n_customers=30, n_orders=80, seed=seed, as_of="2026-01-01")
    counts = dict(map(tuple, build("a", 3).collect()))
    build("b", 3), build("c", 4)
    stored = {name: [rows(spark.read.parquet(f"{scratch}/{out}/{name}")) for out in "abc"] for name in counts}
    assert counts == {name: len(copies[0]) for name, copies in stored.items()}
    assert all(copies[0] == copies[1] for copies in stored.values()) and stored["orders"][0] != stored["orders"][2]
    customers, products, orders, items = (stored[name][0] for name in ("customers", "products", "orders", "order_items"))
    assert sorted(row[0] for row in customers) == list(range(30)) and sorted(row[0] for row in orders) == list(range(80))
    assert {row[1] for row in orders} <= set(range(30)) and {row[3] for row in orders} == {"completed", "cancelled", "processing"}
    assert {row[0] for row in items} == set(range(80)) and {row[1] for row in items} <= {row[0] for row in products if row[0] < 50}
    assert {row[2] for row in items} == {1, 2, 3} and max(Counter(row[0] for row in items).values()) <= 5


def test_approximate_customers_by_month_are_close(spark, sf0001):
    buyers = defaultdict(set)
    for row in clean_orders(spark.read.parquet(f"{sf0001}/shop_orders.parquet")).collect():
        buyers[row.order_date.strftime("%Y-%m")].add(row.customer_id)
    found = {row[0]: row[1] for row in reports.approx_distinct_customers_by_month(spark, sf0001).collect()}
    assert found.keys() == buyers.keys()
    assert all(abs(found[month] - len(ids - {None})) <= 0.06 * len(ids) + 1 for month, ids in buyers.items())
