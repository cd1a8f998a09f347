"""Top-k rankings of customers and products.

Each ranking takes the first ``k`` rows by the metric (ties broken by id) with a
top-k sort, then ranks within those rows. A row's rank counts only rows with a larger
metric, and all of those are inside the first ``k``, so the rank equals the rank over
the whole population while only ``k`` rows per task reach the final step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.cleaning import clean_orders, cleaned_customers_of
from kassa.operators.sales import order_totals_of, sales_lines_from
from kassa.sources.tables import ShopTables


def _top_k(df: DataFrame, metric: str, key: str, k: int) -> DataFrame:
    top = df.orderBy(F.col(metric).desc_nulls_first(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(metric).desc_nulls_first())
    return top.withColumn("rank", F.rank().over(w).cast("int")).orderBy(
        F.col(metric).desc_nulls_first(), F.col(key).asc()
    )


def top_customers(db: ShopTables, k: int = 10, status: str = "completed") -> DataFrame:
    """The ``k`` customers with most revenue from orders with ``status``.

    Orders are reduced to one row per order, then to one row per customer with a
    partial aggregation (a customer holding a large share of orders is combined
    map-side), and only then joined to the customers.
    """
    totals = order_totals_of(db, status)
    per_customer = totals.groupBy("customer_id").agg(
        F.sum("order_total").alias("revenue"), F.count(F.lit(1)).alias("order_count")
    )
    cust = cleaned_customers_of(db).select(
        F.col("id").alias("customer_id"), "name", "city"
    )
    ranked = _top_k(per_customer.join(cust, "customer_id"), "revenue", "customer_id", k)
    return ranked.select("rank", "customer_id", "name", "city", "order_count", "revenue")


def _per_product(db: ShopTables, status: str) -> DataFrame:
    if db.summary:
        return db.summary.products.where(F.col("status") == F.lit(status)).drop("status")
    s = sales_lines_from(clean_orders(db.orders), db.lines, db.products, status)
    return s.groupBy("product_id").agg(
        F.sum("quantity").alias("quantity"), F.sum("amount").alias("revenue")
    )


def _with_names(ranked: DataFrame, products: DataFrame) -> DataFrame:
    """Names for the few ranked rows: those go to the catalog, not the catalog to them."""
    names = products.select(F.col("id").alias("product_id"), "name")
    return names.join(F.broadcast(ranked), "product_id")


def top_products_by_revenue(db: ShopTables, k: int = 10, status: str = "completed") -> DataFrame:
    """The ``k`` products with most revenue from orders with ``status``, with units sold."""
    ranked = _top_k(_per_product(db, status), "revenue", "product_id", k)
    return _with_names(ranked, db.products).orderBy("rank", "product_id").select(
        "rank", "product_id", "name", "quantity", "revenue"
    )


def top_products_by_quantity(db: ShopTables, k: int = 10, status: str = "completed") -> DataFrame:
    """The ``k`` products with most units sold in orders with ``status``."""
    ranked = _top_k(_per_product(db, status).drop("revenue"), "quantity", "product_id", k)
    return _with_names(ranked, db.products).orderBy("rank", "product_id").select(
        "rank", "product_id", "name", "quantity"
    )

