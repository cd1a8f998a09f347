"""ABC (Pareto) classification of catalog products by revenue share.

Revenue counts every order line of a catalog product, whatever its order (orders are not
read), and unsold products get 0. The running share uses a RANGE ordering by revenue:
products with equal revenue share one cumulative value. Running sums are computed range by
range, so no step orders the whole catalog, or all unsold products, in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.arith import round_div
from kassa.operators.sales import priced_lines
from kassa.functions.ordering import totals_from_greatest
from kassa.sources.tables import ShopTables


def product_revenue(db: ShopTables) -> DataFrame:
    """``product_id, name, category, revenue`` for every catalog product, 0 if unsold.

    Lines are summed per product with a partial aggregation (a best seller on a tenth of
    all lines is combined map-side) and then joined to the catalog.
    """
    if db.summary:
        sold = db.summary.products.withColumnRenamed("revenue", "amount")
    else:
        sold = priced_lines(db.lines.select("product_id", "quantity"), db.products)
    per = sold.groupBy("product_id").agg(F.sum("amount").alias("_rev"))
    return db.products.select(F.col("id").alias("product_id"), "name", "category").join(
        per, "product_id", "left"
    ).select(
        "product_id", "name", "category", F.coalesce("_rev", F.lit(0)).cast("long").alias("revenue")
    )


def _with_total(rev: DataFrame, group_by: list[str]) -> DataFrame:
    if not group_by:
        # The grand total is one number: computed once and attached as a literal.
        total = rev.agg(F.sum("revenue")).first()[0]
        return rev.withColumn("_total", F.lit(total).cast("long"))
    totals = rev.groupBy(*group_by).agg(F.sum("revenue").alias("_total"))
    return rev.join(totals, group_by)


def abc_rounded(rev: DataFrame, bounds: tuple[int, int] = (80, 95)) -> DataFrame:
    """Reference method: each share is rounded to 2 decimals (halves away from zero)
    before accumulating; the class compares the sum of rounded hundredths with the
    bounds. A zero total gives every share 0."""
    t = _with_total(rev, [])
    bp = F.coalesce(round_div(F.col("revenue").cast("decimal(38,0)") * 10000, F.col("_total")), F.lit(0)).cast("long")
    t = t.withColumn("_bp", bp)
    c = totals_from_greatest(t, "revenue", "_bp", "product_id", "_bp_cum")
    cum = F.col("_bp_cum")
    cls = F.when(cum <= bounds[0] * 100, "A").when(cum <= bounds[1] * 100, "B").otherwise("C")
    return c.select(
        "product_id",
        "name",
        "category",
        "revenue",
        (F.col("_bp") / F.lit(100.0)).alias("revenue_pct"),
        (cum / F.lit(100.0)).alias("cumulative_pct"),
        cls.alias("abc_class"),
    )


def abc_exact(rev: DataFrame, bounds: tuple[int, int] = (80, 95), group_by: list[str] | None = None) -> DataFrame:
    """Exact method: shares are not rounded; the class compares cumulative revenue times
    100 with the bounds times the total, in integers. Optionally within ``group_by``."""
    group_by = list(group_by or [])
    t = _with_total(rev, group_by)
    c = totals_from_greatest(t, "revenue", "revenue", "product_id", "revenue_cum", group_by)
    cum = F.col("revenue_cum").cast("decimal(38,0)")
    total = F.col("_total").cast("decimal(38,0)")
    zero = F.col("_total") == 0
    pct = F.when(zero, F.lit(0.0)).otherwise(F.col("revenue") * F.lit(100.0) / F.col("_total"))
    cum_pct = F.when(zero, F.lit(0.0)).otherwise(
        F.col("revenue_cum").cast("double") * F.lit(100.0) / F.col("_total")
    )
    cls = (
        F.when(cum * 100 <= total * bounds[0], "A")
        .when(cum * 100 <= total * bounds[1], "B")
        .otherwise("C")
    )
    return c.select(
        "product_id",
        "name",
        "category",
        "revenue",
        pct.alias("revenue_pct"),
        cum_pct.alias("cumulative_pct"),
        cls.alias("abc_class"),
    )


def abc_analysis(db: ShopTables, bounds: tuple[int, int] = (80, 95), rounded: bool = True) -> DataFrame:
    """ABC class of every catalog product; ``rounded`` follows the reference method.

    Sorted by revenue descending, then product id.
    """
    rev = product_revenue(db)
    out = abc_rounded(rev, bounds) if rounded else abc_exact(rev, bounds)
    return out.orderBy(F.col("revenue").desc(), "product_id").select(
        "product_id", "name", "revenue", "revenue_pct", "cumulative_pct", "abc_class"
    )


def abc_analysis_exact(db: ShopTables, bounds: tuple[int, int] = (80, 95)) -> DataFrame:
    """ABC classes from exact, unrounded cumulative shares (for large catalogs)."""
    return abc_analysis(db, bounds, rounded=False)


def abc_analysis_by_category(db: ShopTables, bounds: tuple[int, int] = (80, 95)) -> DataFrame:
    """Exact ABC class of each product within its own category."""
    rev = product_revenue(db)
    return (
        abc_exact(rev, bounds, group_by=["category"])
        .orderBy("category", F.col("revenue").desc(), "product_id")
        .select("product_id", "category", "revenue", "cumulative_pct", "abc_class")
    )


def compare_abc_methods(db: ShopTables, bounds: tuple[int, int] = (80, 95)) -> DataFrame:
    """Products whose rounded and exact ABC classes differ."""
    rev = product_revenue(db)
    r = abc_rounded(rev, bounds).select("product_id", "revenue", F.col("abc_class").alias("rounded_class"))
    e = abc_exact(rev, bounds).select("product_id", F.col("abc_class").alias("exact_class"))
    return (
        r.join(e, "product_id")
        .where(F.col("rounded_class") != F.col("exact_class"))
        .orderBy(F.col("revenue").desc(), "product_id")
        .select("product_id", "revenue", "rounded_class", "exact_class")
    )
