"""Approximate aggregates for very large order tables.

Each runs in one pass with bounded memory per task: quantiles with Spark's
Greenwald-Khanna summaries (``percentile_approx``), distinct counts with HyperLogLog++
(``kassa.operators.orders.approx_distinct_customers_by_month``), heavy products with
map-side combined counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.cleaning import clean_orders
from kassa.operators.sales import order_totals_from, sales_lines_from
from kassa.sources.tables import ShopTables

QUANTILES = (0.5, 0.9, 0.99)


def approx_order_total_quantiles(
    db: ShopTables, probabilities=QUANTILES, accuracy: int = 10_000, status: str = "completed"
) -> DataFrame:
    """Approximate quantiles of order value: each returned value is an order total whose
    rank is within ``N / accuracy`` of the exact rank."""
    totals = order_totals_from(
        sales_lines_from(clean_orders(db.orders), db.lines, db.products, status)
    ).where(F.col("order_total").isNotNull())
    ps = list(probabilities)
    q = totals.agg(F.percentile_approx("order_total", ps, accuracy).alias("_q"))
    return q.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("_q").alias("value")))
    ).select(F.col("col.p").alias("p"), F.col("col.value").cast("long").alias("value")).orderBy("p")


def approx_heavy_products(db: ShopTables, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines with a product.

    One pass over the lines: counts are combined map-side, so each task sends one row per
    product it saw, and the per-product table is bounded by the catalog. The total M is
    summed from that small table (one number to the driver), and the threshold is applied
    to the cached counts. The counts are exact, which is within any approximation bound
    asked for.
    """
    counts = (
        db.lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .cache()
    )
    total = counts.agg(F.sum("line_count")).first()[0] or 0
    return (
        counts.where(F.col("line_count") >= F.lit(float(share) * total))
        .orderBy(F.col("line_count").desc(), "product_id")
        .select("product_id", "line_count")
    )
