"""Jobs that write tables: catalog build, clean load with quarantine, status merge,
report publishing and a generated database.

Each writes with ``mode('overwrite')`` into folders it is given (or a fresh folder under
``spark.checkpoint.dir``), so a rerun replaces earlier output instead of appending, and
returns a small DataFrame describing what it wrote.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kassa import schemas
from kassa.functions.cleaning import clean_customers, clean_orders, collapse_unique
from kassa.functions.hot_keys import hot_values, spread_join
from kassa.operators import catalog, constraints, prices, sales, status_feed
from kassa.operators.orders import first_and_last_date, orders_per_day
from kassa.session import ensure_checkpoint_dir, fresh_output_dir
from kassa.sources import tables as src
from kassa.sources.staging import stage


class KeyViolation(RuntimeError):
    """A key check found violations, so nothing was written."""


def _inventory(spark: SparkSession, counts: list[tuple[str, int]], name_col: str = "table_name") -> DataFrame:
    return spark.createDataFrame(counts, f"{name_col} string, row_count bigint").orderBy(name_col)


# ---------------------------------------------------------------- catalog from pages


def build_catalog_from_pages(
    spark: SparkSession, location: str, output: str | None = None, on_error: str = "drop"
) -> DataFrame:
    """Extract the product catalog from ``catalog_pages`` and write it as ``products``.

    Writes ``<output>/products`` (replacing any earlier one) and, under ``'drop'``,
    ``<output>/skipped_cards`` with page, position and reason of every skipped card.
    Under ``'fail'`` a bad card raises before anything is written. Returns the written
    products table.
    """
    output = output or fresh_output_dir(spark, "catalog")
    pages = src.scan_table(spark, location, "catalog_pages")
    cards = stage(catalog.read_cards(pages), "catalog-cards")
    products, skipped = catalog.catalog_of_cards(cards, on_error=on_error)
    products.write.mode("overwrite").parquet(os.path.join(output, "products"))
    skipped.write.mode("overwrite").parquet(os.path.join(output, "skipped_cards"))
    return spark.read.schema(schemas.PRODUCTS).parquet(os.path.join(output, "products"))


def update_catalog_from_pages(
    spark: SparkSession, location: str, output: str | None = None, products_path: str | None = None
) -> DataFrame:
    """Bring the product catalog up to date from the dated pages in ``listing_snapshots``.

    Starts from the products at ``products_path`` when given (a previous output) or from the stored
    ``catalog_products``. Replaces ``<output>/products``, which may be the table at
    ``products_path``, and ``<output>/skipped_cards`` (page, position and reason of every card
    without a title or a price). A rerun with the same pages changes nothing. Returns the written
    products.
    """
    output = output or fresh_output_dir(spark, "catalog-update")
    if products_path:
        products = src.read_table(spark, products_path, schemas.PRODUCTS)
    else:
        products = src.scan_table(spark, location, "catalog_products")
    snapshots = src.read_table(spark, src.table_path(location, "listing_snapshots"), schemas.SNAPSHOTS)
    cards = stage(catalog.read_snapshot_cards(snapshots), "snapshot-cards")
    skipped = cards.where(F.col("reason").isNotNull()).select(F.col("page_no").alias("page_id"), "card_no", "reason")
    _replace(spark, {"products": catalog.update_product_catalog(products, cards), "skipped_cards": skipped}, output)
    return spark.read.schema(schemas.PRODUCTS).parquet(os.path.join(output, "products"))


def _replace(spark: SparkSession, results: dict[str, DataFrame], output: str) -> None:
    """Write ``results`` over the tables of these names under ``output``, which they may be read from.

    All are complete in the shared folder before anything is replaced, and stay there, so an
    interrupted replacement loses nothing.
    """
    complete = {name: stage(rows, f"{name}-version") for name, rows in results.items()}
    for name, rows in complete.items():
        rows.write.mode("overwrite").parquet(os.path.join(output, name))


# ---------------------------------------------------------------- priced sales


def record_sale_prices(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Store every sales line with the price of its order day in ``<output>/sale_prices``, so that
    later price changes never rewrite past revenue. Replaces any earlier table and returns it."""
    output = output or fresh_output_dir(spark, "sale-prices")
    db = src.load_shop_tables_raw(spark, location, ("catalog_products", "shop_orders", "order_lines"))
    journal = src.read_table(spark, src.table_path(location, "price_changes"), schemas.PRICE_CHANGES)
    path = os.path.join(output, "sale_prices")
    rows = prices.sales_at_sale_price(db, journal)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


# ---------------------------------------------------------------- clean load


def _quarantine_unique(df: DataFrame, key: str, reason: str) -> tuple[DataFrame, DataFrame]:
    """Split into clean rows (exact repeats collapsed, key held once) and the distinct
    rows of keys that are null or still held by differing rows."""
    clean = collapse_unique(df, key)
    bad = df.distinct().join(clean.select(key), key, "left_anti").withColumn("violation", F.lit(reason))
    return clean, bad


def load_shop_tables(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Load the four raw shop tables with declared schemas, enforce keys, write clean
    tables and quarantined rows.

    * customers and orders: exact copies collapse; ids still on differing rows, or null,
      are quarantined with all their rows;
    * products: rows whose id is non-null and held once are kept;
    * foreign keys cascade: orders of unknown customers, then lines of unknown orders or
      unknown products; null foreign keys pass; repeated identical lines are all kept.

    Writes ``<output>/clean/<table>`` and ``<output>/quarantine/<table>`` (each
    quarantined row with its violated key) with overwrite. Returns per table
    ``rows_read, rows_written, rows_quarantined``.
    """
    output = output or fresh_output_dir(spark, "load")
    db = src.load_shop_tables_raw(
        spark, location, ("shop_customers", "catalog_products", "shop_orders", "order_lines")
    )
    customers, bad_customers = _quarantine_unique(db.customers, "id", "shop_customers.id")

    per_id = db.products.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    once = per_id.where(F.col("id").isNotNull() & (F.col("_n") == 1)).select("id")
    products = db.products.join(once, "id")
    bad_products = (
        db.products.join(once, "id", "left_anti").distinct().withColumn("violation", F.lit("catalog_products.id"))
    )

    orders0, bad_orders0 = _quarantine_unique(db.orders, "id", "shop_orders.id")
    cust_ids = customers.select(F.col("id").alias("customer_id"))
    hot = hot_values(db.orders, ["customer_id"]) | hot_values(db.lines, ["order_id", "product_id"])
    placed = orders0.where(F.col("customer_id").isNotNull())
    orphan = spread_join(placed, cust_ids, ["customer_id"], hot, ["id"], "left_anti")
    orders = orders0.join(orphan.select("id"), "id", "left_anti")
    bad_orders = bad_orders0.unionByName(
        orphan.select(*db.orders.columns).withColumn("violation", F.lit("shop_orders.customer_id"))
    )

    order_ids = orders.select(F.col("id").alias("order_id"))
    product_ids = products.select(F.col("id").alias("product_id"))
    # Lines of a hot order are dealt by their product, lines of a hot product by their order.
    of_orders = lambda how: spread_join(db.lines, order_ids, ["order_id"], hot, ["product_id", "quantity"], how)
    known_order = of_orders("left_semi")
    of_products = lambda how: spread_join(known_order, product_ids, ["product_id"], hot, ["order_id"], how)
    bad_line_order = of_orders("left_anti").withColumn("violation", F.lit("order_lines.order_id"))
    lines = known_order.where(F.col("product_id").isNull()).unionByName(of_products("left_semi"))
    bad_line_product = (
        of_products("left_anti").where(F.col("product_id").isNotNull()).withColumn("violation", F.lit("order_lines.product_id"))
    )
    bad_lines = bad_line_order.unionByName(bad_line_product)

    plan = [
        ("shop_customers", db.customers, customers, bad_customers),
        ("catalog_products", db.products, products, bad_products),
        ("shop_orders", db.orders, orders, bad_orders),
        ("order_lines", db.lines, lines, bad_lines),
    ]
    counts = []
    for name, raw, clean, bad in plan:
        clean_path = os.path.join(output, "clean", name)
        bad_path = os.path.join(output, "quarantine", name)
        clean.select(*raw.columns).write.mode("overwrite").parquet(clean_path)
        bad.write.mode("overwrite").parquet(bad_path)
        written = spark.read.parquet(clean_path).count()
        quarantined = spark.read.parquet(bad_path).select(*raw.columns).distinct().count()
        counts.append((name, raw.count(), written, quarantined))
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint"
    ).orderBy("table_name")


# ---------------------------------------------------------------- status merge


def apply_order_status_changes(
    spark: SparkSession, location: str, output: str | None = None, orders_path: str | None = None
) -> DataFrame:
    """Merge the status feed into the order table and write it.

    Reads the order table from ``orders_path`` when given (a previous output, so the
    merge can be re-applied) or the stored ``shop_orders``. Each order takes the status of
    its latest change; orders without changes keep theirs. Re-delivered ``change_id``s
    count once; changes naming unknown orders go to ``<output>/quarantine``. The result
    replaces ``<output>/orders``, which may be the table at ``orders_path``: both results are
    complete in the shared folder before anything is replaced, and stay there, so an
    interrupted replacement loses nothing. A rerun with the same feed gives the same table.
    Returns the written table.
    """
    output = output or fresh_output_dir(spark, "status-merge")
    if orders_path:
        base = src.read_table(spark, orders_path, schemas.ORDERS)
    else:
        base = src.scan_table(spark, location, "shop_orders")
    changes = src.scan_table(spark, location, "order_status_changes")
    orders = clean_orders(base)
    merged = status_feed.current_orders(orders, changes)
    unknown = status_feed.unknown_order_changes(orders, changes).dropDuplicates(["change_id"])
    _replace(spark, {"orders": merged, "quarantine": unknown}, output)
    target = os.path.join(output, "orders")
    return spark.read.schema(schemas.ORDERS).parquet(target)


# ---------------------------------------------------------------- report publishing

def sales_report_builders(as_of):
    """Report name -> function of the loaded tables, all with the same ``as_of``."""
    from kassa.operators import abc, customers, orders, rankings, sales

    return {
        "monthly_revenue": sales.monthly_revenue,
        "monthly_revenue_series": sales.monthly_revenue_series,
        "order_totals": sales.order_totals,
        "avg_order_value_ratio": sales.avg_order_value_ratio,
        "avg_order_value_completed": sales.avg_order_value_completed,
        "avg_order_value_all": sales.avg_order_value_all,
        "order_count": orders.order_count,
        "order_count_by_status": orders.order_count_by_status,
        "top_customers": rankings.top_customers,
        "top_products_by_revenue": rankings.top_products_by_revenue,
        "top_products_by_quantity": rankings.top_products_by_quantity,
        "orders_by_day": orders.orders_by_day,
        "orders_by_week": orders.orders_by_week,
        "orders_by_month": orders.orders_by_month,
        "monthly_status_pivot": orders.monthly_status_pivot,
        "customer_recency": lambda db: customers.customer_recency(db, as_of=as_of),
        "abc_analysis": abc.abc_analysis,
        "order_date_range": orders.order_date_range,
    }


def summarised(db: src.ShopTables) -> src.ShopTables:
    """A stored copy of the products and a summary of all that reports need of the other tables.

    Reads each table of ``db`` once. Lines are summed per order and product first, so neither a hot
    order nor a hot product brings all its lines into one task.
    """
    customers = stage(clean_customers(db.customers), "report-customers")
    products = stage(db.products, "report-products")
    dates = Observation()
    orders = stage(clean_orders(db.orders.observe(dates, *first_and_last_date())), "report-orders")
    units = F.sum("quantity").alias("quantity")
    sold = stage(db.lines.groupBy("order_id", "product_id").agg(units), "report-lines")
    price = products.select(F.col("id").alias("product_id"), "price")
    priced = spread_join(sold, price, ["product_id"], hot_values(sold, ["product_id"]), ["order_id"])
    of_order = orders.select(F.col("id").alias("order_id"), "customer_id", "order_date", "status")
    priced = priced.withColumn("amount", F.col("quantity") * F.col("price")).join(of_order, "order_id", "left")
    priced = stage(priced, "report-priced-orders")
    totals = stage(sales.order_totals_from(priced.where(F.col("order_date").isNotNull())), "report-totals")
    by_product = priced.groupBy("product_id", "status").agg(units, F.sum("amount").alias("revenue"))
    summary = src.SalesSummary(
        customers=customers,
        orders=orders,
        totals=totals,
        products=stage(by_product, "report-products-sold"),
        order_days=stage(orders_per_day(orders), "report-order-days"),
        sales_days=stage(sales.totals_per_day(totals), "report-sales-days"),
        date_range=products.sparkSession.createDataFrame([dates.get], "first_order_date date, last_order_date date"),
    )
    return src.ShopTables(products=products, summary=summary)


def publish_sales_reports(
    spark: SparkSession, location: str, output: str | None = None, as_of="2026-01-01"
) -> DataFrame:
    """Run the standard sales reports and write each to ``<output>/<report_name>`` (overwrite).

    Every shop table is read once; all reports share the summary computed from it. Returns
    ``report_name, row_count``.
    """
    output = output or fresh_output_dir(spark, "reports")
    db = src.load_shop_tables_raw(
        spark, location, ("shop_customers", "catalog_products", "shop_orders", "order_lines")
    )
    db = summarised(db)
    counts = []
    for name, build in sales_report_builders(as_of).items():
        written = Observation()
        report = build(db).observe(written, F.count(F.lit(1)).alias("row_count"))
        report.write.mode("overwrite").parquet(os.path.join(output, name))
        counts.append((name, written.get["row_count"]))
    return spark.createDataFrame(counts, "report_name string, row_count bigint").orderBy("report_name")


# ---------------------------------------------------------------- generated database


def build_shop_database(
    spark: SparkSession,
    pages: DataFrame,
    output: str,
    *,
    n_customers: int = 100,
    n_orders: int = 500,
    n_sellable: int = 50,
    seed=0,
    as_of=None,
) -> DataFrame:
    """Build a reproducible four-table shop database and write it under ``output``.

    Products come from the listing ``pages`` (bad cards dropped); customers, orders and
    order items are generated from ``seed`` and ``as_of``. Primary and foreign keys are
    checked first: any violation raises ``KeyViolation`` before a table is written.
    Returns ``table_name, row_count`` of the written tables.
    """
    from kassa.operators import generate

    products, _ = catalog.build_product_catalog(pages, on_error="drop")
    # Parse the pages once: later steps count, check and write the same products.
    ensure_checkpoint_dir(spark)
    products = products.checkpoint()
    n_products = products.count()
    sellable = max(1, min(n_sellable, n_products))
    customers = generate.generate_customers(spark, n_customers, seed=seed, as_of=as_of)
    orders = generate.generate_orders(spark, n_orders, n_customers, seed=seed, as_of=as_of)
    items = generate.generate_order_items(orders, sellable, seed=seed).drop("line_no")

    db = src.ShopTables(customers=customers, products=products, orders=orders, lines=items)
    pk = constraints.check_primary_keys(db).limit(1).collect()
    fk = constraints.check_foreign_keys(db).limit(1).collect()
    if pk or fk or n_products == 0:
        raise KeyViolation(f"key check failed: {pk or fk or 'no products'}")

    tables = {"customers": customers, "products": products, "orders": orders, "order_items": items}
    counts = []
    for name, df in tables.items():
        path = os.path.join(output, name)
        df.write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return _inventory(spark, counts)


# ---------------------------------------------------------------- database copies


def copy_tables_to_database(
    spark: SparkSession, location: str, url: str | None = None, properties: dict | None = None
) -> DataFrame:
    """Copy the four shop tables to a database over JDBC (replacing earlier copies), read
    them back in parallel slices of their key, and report per table the stored rows, the
    rows read back, and whether both hold the same multiset of rows.

    Without ``url`` an in-process Derby memory database is used; it is visible only to
    the JVM that runs it, so that default suits single-process runs.
    """
    from kassa.sources.jdbc import copy_tables_to_database as copy

    if url is None:
        import uuid

        url = f"jdbc:derby:memory:kassa_{uuid.uuid4().hex[:8]};create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", **(properties or {})}
    db = src.load_shop_tables_raw(
        spark, location, ("shop_customers", "catalog_products", "shop_orders", "order_lines")
    )
    stored = db.named()
    back = copy(spark, stored, url, properties, {"shop_customers": "id", "catalog_products": "id", "shop_orders": "id", "order_lines": "order_id"})
    rows = []
    for name, df in stored.items():
        b = back[name]
        same = df.exceptAll(b).limit(1).count() == 0 and b.exceptAll(df).limit(1).count() == 0
        rows.append((name, df.count(), b.count(), same))
    return spark.createDataFrame(
        rows, "table_name string, rows_stored bigint, rows_read_back bigint, identical boolean"
    ).orderBy("table_name")
