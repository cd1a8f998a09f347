"""Primary and foreign key checks as jobs that return the violations.

Parquet tables carry no constraints, so keys are validated by aggregation and anti-joins.
An empty result means the keys hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.sources.tables import ShopTables

PRIMARY_KEYS = (("shop_customers", "customers"), ("catalog_products", "products"), ("shop_orders", "orders"))

# (constraint name, child table field, child column, parent table field, parent column)
FOREIGN_KEYS = (
    ("shop_orders.customer_id", "orders", "customer_id", "customers", "id"),
    ("order_lines.order_id", "lines", "order_id", "orders", "id"),
    ("order_lines.product_id", "lines", "product_id", "products", "id"),
)


def primary_key_violations(df: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """Key values held by two or more rows (``duplicate``) and null keys (``null``)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return per_key.where(F.col(key).isNull() | (F.col("row_count") > 1)).select(
        F.lit(table_name).alias("table_name"),
        F.col(key).alias("key_value"),
        F.when(F.col(key).isNull(), "null").otherwise("duplicate").alias("violation"),
        "row_count",
    )


def check_primary_keys(db: ShopTables) -> DataFrame:
    """Every primary key violation of customers, products and orders."""
    parts = [primary_key_violations(getattr(db, field), name) for name, field in PRIMARY_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_violations(
    child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, name: str
) -> DataFrame:
    """Child key values with no parent row, with how many child rows hold each.

    Child rows are counted per key first (partial aggregation), then anti-joined with
    the distinct parent keys, so a hot key costs one row per task. Null keys pass.
    """
    counts = child.where(F.col(child_key).isNotNull()).groupBy(child_key).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    parents = parent.select(F.col(parent_key).alias(child_key)).where(F.col(child_key).isNotNull()).distinct()
    return counts.join(parents, child_key, "left_anti").select(
        F.lit(name).alias("constraint_name"), F.col(child_key).alias("key_value"), "row_count"
    )


def check_foreign_keys(db: ShopTables) -> DataFrame:
    """Every foreign key value without a parent, for order customers, line orders and
    line products."""
    parts = [
        foreign_key_violations(getattr(db, cf), ck, getattr(db, pf), pk, name)
        for name, cf, ck, pf, pk in FOREIGN_KEYS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
