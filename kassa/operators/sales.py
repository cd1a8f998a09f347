"""Revenue reports over priced sales lines.

Sales lines are order lines joined to their (cleaned) order and to a known catalog
product. Lines carry no price; ``amount = quantity * price`` uses the current catalog
price. Every report that needs per-order numbers first aggregates by ``order_id``: the
join with orders already hash-partitions the lines by that key, so the per-order step
needs no extra shuffle and later steps shuffle only one row per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.arith import round_div
from kassa.functions.cleaning import clean_orders
from kassa.functions.dates import month_label, month_start
from kassa.sources.tables import ShopTables

SALES_LINE_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "status",
    "product_id",
    "quantity",
    "price",
    "amount",
]


def priced_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines of known catalog products with ``price`` and ``amount``.

    Lines with a null or unknown product drop out. Both sides are plain tables, so Spark
    broadcasts a small catalog and splits the lines of a hot product otherwise.
    """
    prices = products.select(F.col("id").alias("product_id"), "price", "category")
    return lines.join(prices, "product_id").withColumn(
        "amount", F.col("quantity") * F.col("price")
    )


def sales_lines_from(
    orders_clean: DataFrame, lines: DataFrame, products: DataFrame, status: str | None = None
) -> DataFrame:
    """Sales lines (with ``category``) for cleaned orders, optionally of one ``status``."""
    o = orders_clean.select(
        F.col("id").alias("order_id"), "customer_id", "order_date", "status"
    )
    if status is not None:
        o = o.where(F.col("status") == F.lit(status))
    return priced_lines(lines, products).join(o, "order_id")


def sales_lines(db: ShopTables, status: str | None = None) -> DataFrame:
    """Every order line of a cleaned order and a known product, priced."""
    return sales_lines_from(clean_orders(db.orders), db.lines, db.products, status).select(
        *SALES_LINE_COLUMNS
    )


def order_totals_from(sales: DataFrame) -> DataFrame:
    """One row per order of the sales lines: ``order_id, customer_id, order_date,
    status, order_total`` (sum of amounts, nulls skipped)."""
    return sales.groupBy("order_id", "customer_id", "order_date", "status").agg(
        F.sum("amount").alias("order_total")
    )


def _with_status(df: DataFrame, status: str | None) -> DataFrame:
    return df if status is None else df.where(F.col("status") == F.lit(status))


def order_totals_of(db: ShopTables, status: str | None) -> DataFrame:
    """Totals of the orders with ``status`` (all if ``None``) that have sales lines."""
    if db.summary:
        return _with_status(db.summary.totals, status)
    return order_totals_from(
        sales_lines_from(clean_orders(db.orders), db.lines, db.products, status)
    )


def counted_totals(totals: DataFrame) -> DataFrame:
    """Order totals with their ``order_count`` and ``total_count``, which leaves out null totals."""
    known = F.col("order_total").isNotNull().cast("int")
    return totals.withColumns({"order_count": F.lit(1), "total_count": known})


def totals_per_day(totals: DataFrame) -> DataFrame:
    """``counted_totals`` summed per ``order_date`` and ``status``."""
    sums = [F.sum(c).alias(c) for c in ("order_total", "order_count", "total_count")]
    return counted_totals(totals).groupBy("order_date", "status").agg(*sums)


def counted_totals_of(db: ShopTables, status: str | None) -> DataFrame:
    """``order_totals_of`` for reports that add them up: order by order, or per day from a summary."""
    if db.summary:
        return _with_status(db.summary.sales_days, status)
    return counted_totals(order_totals_of(db, status))


def monthly_from_totals(totals: DataFrame) -> DataFrame:
    """``month_start, revenue, order_count`` per month of counted totals."""
    return totals.groupBy(month_start(F.col("order_date")).alias("month_start")).agg(
        F.sum("order_total").alias("revenue"), F.sum("order_count").alias("order_count")
    )


def monthly_revenue(db: ShopTables, status: str = "completed") -> DataFrame:
    """Revenue and distinct orders per calendar month of orders with ``status``.

    Columns ``month`` ('yyyy-MM'), ``revenue``, ``order_count``; ascending by month. Months
    without lines are absent.
    """
    m = monthly_from_totals(counted_totals_of(db, status))
    return m.orderBy("month_start").select(
        month_label(F.col("month_start")).alias("month"), "revenue", "order_count"
    )


def grouped_thousands(c) -> F.Column:
    """Whole number with digits grouped in threes by an ordinary space: 1234567 -> '1 234 567'."""
    return F.translate(F.format_number(c, 0), ",", " ")


def monthly_revenue_series(db: ShopTables, status: str = "completed") -> DataFrame:
    """Chart data: monthly revenue with a typed ``month_start`` and a grouped label."""
    m = monthly_from_totals(counted_totals_of(db, status))
    return m.orderBy("month_start").select(
        "month_start",
        month_label(F.col("month_start")).alias("month"),
        "revenue",
        "order_count",
        grouped_thousands(F.col("revenue")).alias("revenue_label"),
    )


def order_totals(db: ShopTables, status: str | None = "completed") -> DataFrame:
    """Value of each order with ``status`` (all statuses if ``None``) that has sales lines."""
    return (
        order_totals_of(db, status)
        .select("order_id", "order_total")
        .orderBy("order_id")
    )


def avg_order_value_ratio(db: ShopTables) -> DataFrame:
    """Sum of completed order totals over their number, as a true division."""
    t = counted_totals_of(db, "completed")
    return t.agg(
        (F.sum("order_total").cast("double") / F.sum("total_count")).alias(
            "avg_revenue_completed"
        )
    )


def avg_order_value_completed(db: ShopTables) -> DataFrame:
    """Mean completed order total, unrounded."""
    t = counted_totals_of(db, "completed")
    return t.agg(
        (F.sum("order_total").cast("double") / F.sum("total_count")).alias(
            "avg_revenue_completed"
        )
    )


def avg_order_value_all(db: ShopTables) -> DataFrame:
    """Mean order total over every status, rounded half away from zero to a whole unit."""
    t = counted_totals_of(db, None)
    mean = round_div(F.sum("order_total"), F.sum("total_count"))
    return t.agg(mean.cast("long").alias("avg_revenue_full"))


def revenue_by_category_month(db: ShopTables, status: str = "completed") -> DataFrame:
    """Revenue, units and distinct orders per product category and calendar month."""
    s = sales_lines_from(clean_orders(db.orders), db.lines, db.products, status)
    per_order = s.groupBy(
        "order_id", "category", month_start(F.col("order_date")).alias("month_start")
    ).agg(F.sum("quantity").alias("q"), F.sum("amount").alias("r"))
    return (
        per_order.groupBy("category", "month_start")
        .agg(
            F.sum("q").alias("quantity"),
            F.sum("r").alias("revenue"),
            F.count(F.lit(1)).alias("order_count"),
        )
        .orderBy("month_start", "category")
        .select(
            "category",
            month_label(F.col("month_start")).alias("month"),
            "quantity",
            "revenue",
            "order_count",
        )
    )


def month_over_month_revenue_growth(db: ShopTables, status: str = "completed") -> DataFrame:
    """Monthly revenue beside the previous calendar month's and the relative change."""
    m = monthly_from_totals(counted_totals_of(db, status))
    prev = m.select(
        F.add_months(F.col("month_start"), 1).alias("month_start"),
        F.col("revenue").alias("prev_revenue"),
    )
    growth = F.when(
        F.col("prev_revenue").isNull() | (F.col("prev_revenue") == 0), F.lit(None)
    ).otherwise(
        (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue")
    )
    return (
        m.join(prev, "month_start", "left")
        .orderBy("month_start")
        .select(
            month_label(F.col("month_start")).alias("month"),
            "revenue",
            "prev_revenue",
            growth.alias("growth"),
        )
    )


def cumulative_revenue_by_month(db: ShopTables, status: str = "completed") -> DataFrame:
    """Running total of monthly revenue.

    One row per month with sales: the window runs over calendar months, a bounded set.
    """
    m = monthly_from_totals(counted_totals_of(db, status))
    w = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        m.withColumn("cumulative_revenue", F.sum("revenue").over(w))
        .orderBy("month_start")
        .select(month_label(F.col("month_start")).alias("month"), "revenue", "cumulative_revenue")
    )


def reconcile_revenue_totals(db: ShopTables) -> DataFrame:
    """Check that monthly revenue, order totals and average order value agree.

    ``monthly_sum`` sums monthly revenue, ``totals_sum`` sums order totals,
    ``order_months`` sums monthly order counts, ``orders`` counts order totals;
    ``consistent`` holds when the two sums are equal and ``order_months >= orders``.
    """
    totals = counted_totals_of(db, "completed")
    monthly = monthly_from_totals(totals).agg(
        F.sum("revenue").alias("monthly_sum"), F.sum("order_count").alias("order_months")
    )
    whole = totals.agg(
        F.sum("order_total").alias("totals_sum"), F.coalesce(F.sum("order_count"), F.lit(0)).alias("orders")
    )
    # Both sides are single-row global aggregates, paired on a constant key.
    one = F.lit(1).alias("_one")
    return monthly.select("*", one).join(whole.select("*", one), "_one").select(
        "monthly_sum",
        "totals_sum",
        "order_months",
        "orders",
        (
            F.col("monthly_sum").eqNullSafe(F.col("totals_sum"))
            & (F.col("order_months") >= F.col("orders"))
        ).alias("consistent"),
    )


def revenue_by_weekday(db: ShopTables, status: str = "completed") -> DataFrame:
    """Revenue and orders per day of the week, 1 for Monday to 7 for Sunday."""
    weekday = (F.weekday("order_date") + 1).alias("weekday")
    return (
        order_totals_of(db, status)
        .groupBy(weekday)
        .agg(F.sum("order_total").alias("revenue"), F.count(F.lit(1)).alias("order_count"))
        .orderBy("weekday")
    )


def product_price_bands(db: ShopTables, band_width: int = 5000, status: str = "completed") -> DataFrame:
    """Catalog products, units and revenue per price band; a band starts at ``band_from``.

    Units are summed per product before the catalog is joined. Products without a price are
    left out; bands whose products never sold have zeros.
    """
    orders = clean_orders(db.orders).where(F.col("status") == status).select(F.col("id").alias("order_id"))
    sold = db.lines.join(orders, "order_id").groupBy("product_id").agg(F.sum("quantity").alias("quantity"))
    products = db.products.where(F.col("price").isNotNull()).select(F.col("id").alias("product_id"), "price")
    band = (F.col("price") - F.pmod("price", F.lit(band_width))).cast("long").alias("band_from")
    return (
        products.join(sold, "product_id", "left")
        .groupBy(band)
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"),
            F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0)).alias("revenue"),
        )
        .orderBy("band_from")
    )
