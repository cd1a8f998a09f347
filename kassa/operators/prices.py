"""Price history from the price journal, sales at the prices charged at the time, and how demand
answers to price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.cleaning import clean_orders
from kassa.functions.dates import month_label, month_start
from kassa.functions.hot_keys import hot_values, spread_join
from kassa.sources.tables import ShopTables


def daily_prices(journal: DataFrame) -> DataFrame:
    """The price that each product got on a day: of its entries for that day with a price, the one
    with the greatest ``entry_id``."""
    return (
        journal.where(F.col("price").isNotNull())
        .groupBy("product_id", "valid_from")
        .agg(F.max_by("price", "entry_id").alias("price"))
    )


def product_price_history(journal: DataFrame) -> DataFrame:
    """Each price of each product with the days it was in force, ``valid_to`` not included.

    Entries without a price are ignored. Of a product's entries for one day the one with the
    greatest ``entry_id`` counts. Consecutive equal prices form one period.
    """
    days = Window.partitionBy("product_id").orderBy("valid_from")
    return (
        daily_prices(journal).withColumn("before", F.lag("price").over(days))
        .where(~F.col("price").eqNullSafe(F.col("before")))
        .select("product_id", "price", "valid_from", F.lead("valid_from").over(days).alias("valid_to"))
        .orderBy("product_id", "valid_from")
    )


def monthly_prices(products: DataFrame, journal: DataFrame, first, last) -> DataFrame:
    """For every catalog product and month between the days ``first`` and ``last``: the prices in force
    at some time of that month, each with the day it began.

    A month has one entry a day at most, however often a product's price has changed before.
    """
    day = lambda value: F.lit(value).cast("date")
    months = F.explode(F.sequence(month_start(day(first)), month_start(day(last)), F.expr("INTERVAL 1 MONTH")))
    calendar = products.select(F.col("id").alias("product_id"), months.alias("month"))
    # Changes before the first month count towards it, but only the latest of them.
    begin = month_start(day(first))
    entry, early = F.struct("valid_from", "price"), F.col("valid_from") < begin
    changes = (
        daily_prices(journal)
        .groupBy("product_id", F.greatest(month_start(F.col("valid_from")), begin).alias("month"))
        .agg(
            F.collect_list(F.when(~early, entry)).alias("changes"),
            F.max(F.when(early, entry)).alias("early"),
            F.max(entry).alias("newest"),
        )
    )
    before = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    in_force = F.array_compact(
        F.concat(F.coalesce("changes", F.array()), F.array("early"), F.array(F.max("newest").over(before)))
    )
    return calendar.join(changes, ["product_id", "month"], "left").select("product_id", "month", in_force.alias("prices"))


def sales_at_sale_price(db: ShopTables, journal: DataFrame) -> DataFrame:
    """Every sales line with the unit price in force on its order day, null where none was yet.

    Lines look their price up by product and month. Lines of a product or an order that holds a
    large share of them are dealt over many tasks.
    """
    first, last = db.orders.agg(F.min("order_date"), F.max("order_date")).first()
    orders = clean_orders(db.orders).select(F.col("id").alias("order_id"), "customer_id", "order_date", "status")
    hot = hot_values(db.lines, ["order_id", "product_id"])
    sold = spread_join(db.lines, orders, ["order_id"], hot, ["product_id", "quantity"])
    prices = monthly_prices(db.products, journal, first, last)
    priced = spread_join(
        sold.withColumn("month", month_start(F.col("order_date"))), prices, ["product_id", "month"], hot, ["order_id"]
    )
    in_force = F.array_max(F.filter("prices", lambda entry: entry["valid_from"] <= F.col("order_date")))["price"]
    return priced.withColumn("unit_price", in_force).select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "product_id",
        "quantity",
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).alias("amount"),
    )


def price_change_effect(db: ShopTables, journal: DataFrame, window_days: int = 28, status: str = "completed") -> DataFrame:
    """Units sold in the ``window_days`` before each price change of a catalog product, and from that
    day on; only changes whose windows lie within the days with orders.

    Units are summed per product and day once. A running total over the days then gives each window
    as the difference of two of its values, so windows may overlap without copying any sale.
    """
    first, last = db.orders.agg(F.min("order_date"), F.max("order_date")).first()
    changed = F.col("valid_from")
    changes = (
        product_price_history(journal)
        .withColumn("old_price", F.lag("price").over(Window.partitionBy("product_id").orderBy("valid_from")))
        .where(F.col("old_price").isNotNull())
        .where(F.date_sub(changed, window_days) >= F.lit(first).cast("date"))
        .where(F.date_add(changed, window_days - 1) <= F.lit(last).cast("date"))
        .join(db.products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
        .select("product_id", F.struct(changed.alias("changed_on"), "old_price", F.col("price").alias("new_price")).alias("change"))
    )
    orders = clean_orders(db.orders).where(F.col("status") == status).select(F.col("id").alias("order_id"), "order_date")
    sold = db.lines.join(orders, "order_id").groupBy("product_id", F.col("order_date").alias("day")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")
    )
    # Where the two windows of a change begin and end: everything sold before that day counts.
    edges = changes.select(
        "product_id",
        "change",
        F.posexplode(F.array(*[F.date_add(F.col("change.changed_on"), k * window_days) for k in (-1, 0, 1)])).alias("edge", "day"),
    )
    days = Window.partitionBy("product_id").orderBy("day", F.col("edge").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    upto = sold.unionByName(edges, allowMissingColumns=True).withColumn("upto", F.coalesce(F.sum("units").over(days), F.lit(0)))
    at = lambda edge: F.max(F.when(F.col("edge") == edge, F.col("upto")))
    return (
        upto.where(F.col("edge").isNotNull())
        .groupBy("product_id", "change")
        .agg((at(1) - at(0)).alias("units_before"), (at(2) - at(1)).alias("units_after"))
        .select("product_id", "change.*", "units_before", "units_after")
        .orderBy("product_id", "changed_on")
    )


def revenue_at_sale_price_by_month(db: ShopTables, journal: DataFrame, status: str = "completed") -> DataFrame:
    """Monthly revenue at the prices in force on the order day, next to today's prices.

    Units are summed per product and day before prices are looked up, so the lines of a
    popular product do not meet in one task.
    """
    orders = clean_orders(db.orders).where(F.col("status") == status)
    sold = (
        db.lines.join(orders.select(F.col("id").alias("order_id"), "order_date"), "order_id")
        .groupBy("product_id", "order_date")
        .agg(F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines"))
    )
    products = db.products.select(F.col("id").alias("product_id"), F.col("price").alias("current_price"))
    periods = product_price_history(journal).withColumnRenamed("product_id", "priced_id")
    in_force = (
        (F.col("product_id") == F.col("priced_id"))
        & (F.col("order_date") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("order_date") < F.col("valid_to")))
    )
    return (
        sold.join(products, "product_id")
        .join(periods, in_force, "left")
        .groupBy(month_start(F.col("order_date")).alias("month_start"))
        .agg(
            F.sum(F.col("quantity") * F.col("price")).alias("revenue_at_sale"),
            F.sum(F.col("quantity") * F.col("current_price")).alias("revenue_at_current"),
            F.coalesce(F.sum(F.when(F.col("price").isNull(), F.col("lines"))), F.lit(0)).alias("unpriced_lines"),
        )
        .orderBy("month_start")
        .select(month_label(F.col("month_start")).alias("month"), "revenue_at_sale", "revenue_at_current", "unpriced_lines")
    )
