"""Declared schemas of the shop tables.

Every job reads its inputs with these schemas; a stored file whose column types disagree
makes the read fail instead of casting silently.
"""

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CUSTOMERS = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("city", StringType()),
        StructField("registered_at", DateType()),
    ]
)

PRODUCTS = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("category", StringType()),
        StructField("price", LongType()),
    ]
)

ORDERS = StructType(
    [
        StructField("id", LongType()),
        StructField("customer_id", LongType()),
        StructField("order_date", DateType()),
        StructField("status", StringType()),
    ]
)

ORDER_LINES = StructType(
    [
        StructField("order_id", LongType()),
        StructField("product_id", LongType()),
        StructField("quantity", LongType()),
    ]
)

STATUS_CHANGES = StructType(
    [
        StructField("change_id", LongType()),
        StructField("order_id", LongType()),
        StructField("status", StringType()),
        StructField("changed_at", TimestampType()),
        StructField("received_at", TimestampType()),
    ]
)

PAGES = StructType(
    [
        StructField("page_no", LongType()),
        StructField("html", StringType()),
        StructField("category", StringType()),
        StructField("separator", StringType()),
    ]
)

PRICE_CHANGES = StructType(
    [
        StructField("entry_id", LongType()),
        StructField("product_id", LongType()),
        StructField("price", LongType()),
        StructField("valid_from", DateType()),
    ]
)

SNAPSHOTS = StructType(
    [
        StructField("page_id", LongType()),
        StructField("saved_on", DateType()),
        StructField("html", StringType()),
        StructField("category", StringType()),
        StructField("separator", StringType()),
    ]
)

# Stored table name -> declared schema.
SHOP_TABLES = {
    "shop_customers": CUSTOMERS,
    "catalog_products": PRODUCTS,
    "shop_orders": ORDERS,
    "order_lines": ORDER_LINES,
    "order_status_changes": STATUS_CHANGES,
    "catalog_pages": PAGES,
}

ORDER_STATUSES = ("completed", "cancelled", "processing")
