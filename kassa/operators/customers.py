"""Customer reports: recency, lifetime value, RFM scores, cohorts and order rhythm.

Orders are always aggregated to one row per customer (or per customer and period)
before they meet the customer table. The aggregation combines rows map-side, so a
wholesale account holding a large share of all orders never lands in one task.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kassa.functions.cleaning import clean_customers, clean_orders, cleaned_customers_of, cleaned_orders_of
from kassa.functions.dates import as_date, day_label, month_index, month_label, month_start
from kassa.functions.running import running_totals
from kassa.session import ensure_checkpoint_dir
from kassa.operators.sales import order_totals_from, sales_lines_from
from kassa.sources.tables import ShopTables


def customer_recency(db: ShopTables, as_of=None, bounds: tuple[int, int] = (60, 180)) -> DataFrame:
    """Days since each customer's last order of any status, and a recency segment.

    ``active`` up to ``bounds[0]`` days, ``medium`` up to ``bounds[1]``, else ``lapsed``.
    ``as_of`` defaults to today. Customers without orders are absent.
    """
    last = (
        cleaned_orders_of(db)
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_date"))
    )
    cust = cleaned_customers_of(db).select(F.col("id").alias("customer_id"), "name")
    days = F.datediff(as_date(as_of), F.col("last_date")).cast("long")
    seg = (
        F.when(days <= bounds[0], "active").when(days <= bounds[1], "medium").otherwise("lapsed")
    )
    return (
        last.join(cust, "customer_id")
        .select(
            "customer_id",
            "name",
            day_label(F.col("last_date")).alias("last_order"),
            days.alias("days_since"),
            seg.alias("segment"),
        )
        .orderBy("days_since", "customer_id")
    )


def customer_lifetime_value(db: ShopTables, status: str = "completed") -> DataFrame:
    """Per customer with orders: first and last order, orders, completed orders and
    completed revenue (0 if none)."""
    orders = clean_orders(db.orders)
    per_cust = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col("status") == F.lit(status)).cast("long").alias("completed_orders"),
    )
    revenue = (
        order_totals_from(sales_lines_from(orders, db.lines, db.products, status))
        .groupBy("customer_id")
        .agg(F.sum("order_total").alias("rev"))
    )
    cust = clean_customers(db.customers).select(F.col("id").alias("customer_id"))
    return (
        per_cust.join(cust, "customer_id")
        .join(revenue, "customer_id", "left")
        .select(
            "customer_id",
            "first_order",
            "last_order",
            "order_count",
            "completed_orders",
            F.coalesce("rev", F.lit(0)).cast("long").alias("completed_revenue"),
        )
    )


def strictly_worse_counts(pop: DataFrame, measure: str, worse_is_larger: bool) -> DataFrame:
    """``measure, worse``: how many rows of ``pop`` are strictly worse than each value.

    Rows are counted per distinct value, and a distributed running count over those
    values (best first) gives, for each value, the rows at or below it; removing its own
    count leaves the strictly worse ones.
    """
    per_value = pop.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    cum = running_totals(per_value, measure, ["_n"], descending=worse_is_larger, suffix="_upto")
    return cum.select(measure, (F.col("_n_upto") - F.col("_n")).alias("worse"))


def _score(worse: F.Column, n: F.Column) -> F.Column:
    """``1 + floor(5 * worse / N)``."""
    return (F.lit(1) + F.floor(F.lit(5) * worse / n)).cast("int")


def customer_rfm_scores(db: ShopTables, as_of=None, status: str = "completed") -> DataFrame:
    """Recency, frequency and monetary scores 1..5 for customers with completed orders.

    A score is ``1 + floor(5 * w / N)``, ``w`` being the customers strictly worse on the
    measure. Ranks come from distributed running counts over distinct values, not from a
    window over the whole population. The per-customer population is checkpointed once
    (it feeds four branches), so the order tables are read a single time.
    """
    orders = clean_orders(db.orders).where(F.col("status") == F.lit(status))
    cust = clean_customers(db.customers).select(F.col("id").alias("customer_id"))
    per_cust = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("frequency")
    )
    money = (
        order_totals_from(sales_lines_from(orders, db.lines, db.products, status))
        .groupBy("customer_id")
        .agg(F.sum("order_total").alias("_m"))
    )
    pop = (
        per_cust.join(cust, "customer_id")
        .join(money, "customer_id", "left")
        .select(
            "customer_id",
            F.datediff(as_date(as_of), F.col("_last")).cast("long").alias("recency_days"),
            "frequency",
            F.coalesce("_m", F.lit(0)).cast("long").alias("monetary"),
        )
    )
    ensure_checkpoint_dir(pop.sparkSession)
    pop = pop.checkpoint()
    n = pop.count()
    # Worse recency is a larger day count; worse frequency or monetary is a smaller value.
    r = strictly_worse_counts(pop, "recency_days", True).withColumnRenamed("worse", "_wr")
    f = strictly_worse_counts(pop, "frequency", False).withColumnRenamed("worse", "_wf")
    m = strictly_worse_counts(pop, "monetary", False).withColumnRenamed("worse", "_wm")
    scored = (
        pop.join(r, "recency_days")
        .join(f, "frequency")
        .join(m, "monetary")
        .withColumn("_n", F.lit(n).cast("long"))
    )
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        _score(F.col("_wr"), F.col("_n")).alias("r_score"),
        _score(F.col("_wf"), F.col("_n")).alias("f_score"),
        _score(F.col("_wm"), F.col("_n")).alias("m_score"),
    )


def registration_cohort_retention(db: ShopTables) -> DataFrame:
    """Customers of each registration-month cohort ordering in each month, by offset.

    Orders first become distinct (customer, month) pairs, so the join with customers
    sees at most one row per customer and month.
    """
    cust = (
        clean_customers(db.customers)
        .where(F.col("registered_at").isNotNull())
        .select(F.col("id").alias("customer_id"), month_start(F.col("registered_at")).alias("_c"))
    )
    sizes = cust.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        clean_orders(db.orders)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start(F.col("order_date")).alias("_m"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per = (
        active.join(cust, "customer_id")
        .groupBy("_c", (month_index(F.col("_m")) - month_index(F.col("_c"))).cast("int").alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return (
        per.join(sizes, "_c")
        .orderBy("_c", "month_offset")
        .select(
            month_label(F.col("_c")).alias("cohort_month"),
            "month_offset",
            "cohort_size",
            "active_customers",
        )
    )


def repeat_purchase_rate(db: ShopTables, status: str = "completed") -> DataFrame:
    """Buyers with an order of ``status``, those with two or more, and their share."""
    per = (
        clean_orders(db.orders)
        .where((F.col("status") == F.lit(status)) & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per.agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") >= 2).cast("long").alias("repeat_buyers")
    ).select(
        "buyers",
        "repeat_buyers",
        F.when(F.col("buyers") == 0, F.lit(None))
        .otherwise(F.col("repeat_buyers") / F.col("buyers"))
        .cast("double")
        .alias("repeat_rate"),
    )


def customer_order_gaps(db: ShopTables) -> DataFrame:
    """Mean and longest gap in days between the orders of each repeat customer.

    Orders are reduced to distinct (customer, day) rows first; a window then orders each
    customer's days. Its size is bounded by the calendar, not by the number of orders, so
    a customer with a third of all orders still fits in one task. Same-day orders give a
    gap of 0.
    """
    per_day = (
        clean_orders(db.orders)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = per_day.withColumn(
        "gap", F.datediff("order_date", F.lag("order_date").over(w)).cast("long")
    )
    per_cust = gaps.groupBy("customer_id").agg(
        F.sum("n").cast("long").alias("order_count"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.max("gap").alias("_max_gap"),
    )
    # A customer whose orders all fall on one day has a longest gap of 0.
    max_gap = F.coalesce("_max_gap", F.lit(0)).cast("long")
    return (
        per_cust.where(F.col("order_count") >= 2)
        .select(
            "customer_id",
            "order_count",
            "first_order",
            "last_order",
            (F.datediff("last_order", "first_order") / (F.col("order_count") - 1))
            .cast("double")
            .alias("mean_gap_days"),
            max_gap.alias("max_gap_days"),
        )
        .orderBy("customer_id")
    )


def orders_before_registration(db: ShopTables) -> DataFrame:
    """Orders dated before their customer registered, with how many days early."""
    cust = clean_customers(db.customers).where(F.col("registered_at").isNotNull()).select(
        F.col("id").alias("customer_id"), "registered_at"
    )
    o = clean_orders(db.orders).select(F.col("id").alias("order_id"), "customer_id", "order_date")
    return (
        o.join(cust, "customer_id")
        .where(F.col("registered_at") > F.col("order_date"))
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "registered_at",
            F.datediff("registered_at", "order_date").cast("long").alias("days_early"),
        )
        .orderBy("order_id")
    )


def _nfc(s: str | None) -> str | None:
    return None if s is None else unicodedata.normalize("NFC", s)


@F.pandas_udf(StringType())
def nfc(s):
    """Unicode NFC normal form of each string (Arrow-batched)."""
    return s.map(_nfc, na_action="ignore")


def city_key(city: F.Column) -> F.Column:
    """Normalised town: NFC, trimmed, white space runs collapsed, leading 'г.' removed,
    lower-cased."""
    c = F.regexp_replace(nfc(city), r"(?U)\s+", " ")
    c = F.regexp_replace(c, r"^ | $", "")
    c = F.regexp_replace(c, r"(?iu)^г\.\s*", "")
    return F.lower(c)


def clean_customer_cities(db: ShopTables) -> DataFrame:
    """Group raw town spellings that differ only in case, spacing or a 'г.' prefix.

    One row per normalised ``city_key`` with the distinct customers under it and the
    raw spellings, ascending by code point. Spellings per key are distinct raw values;
    customer ids are counted, never collected.
    """
    rows = db.customers.where(F.col("city").isNotNull()).select(
        "id", "city", city_key(F.col("city")).alias("city_key")
    ).where(F.col("city_key") != "")
    counts = rows.groupBy("city_key").agg(F.count_distinct("id").alias("customer_count"))
    spellings = (
        rows.select("city_key", "city")
        .distinct()
        .groupBy("city_key")
        .agg(F.sort_array(F.collect_list("city")).alias("spellings"))
    )
    return (
        counts.join(spellings, "city_key")
        .orderBy(F.col("customer_count").desc(), F.col("city_key"))
        .select("city_key", "customer_count", "spellings")
    )


def revenue_by_city(db: ShopTables, status: str = "completed") -> DataFrame:
    """Completed revenue, buyers and orders per city exactly as stored (null is a city).

    Orders become per-customer totals before the join with customers, so the join sees
    one row per customer.
    """
    totals = order_totals_from(sales_lines_from(clean_orders(db.orders), db.lines, db.products, status))
    per_cust = totals.groupBy("customer_id").agg(
        F.sum("order_total").alias("revenue"), F.count(F.lit(1)).alias("order_count")
    )
    cust = clean_customers(db.customers).select(F.col("id").alias("customer_id"), "city")
    return (
        per_cust.join(cust, "customer_id")
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.sum("order_count").cast("long").alias("order_count"),
            F.sum("revenue").cast("long").alias("revenue"),
        )
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("city").asc_nulls_first())
    )


def customer_first_purchase_category(db: ShopTables, status: str = "completed") -> DataFrame:
    """The main category of each customer's first purchase, and what they bought later.

    The main category has the largest amount in that order. Lines are reduced to one row per
    customer and category before a customer's rows meet, so a very heavy buyer costs no more
    than the number of categories.
    """
    lines = sales_lines_from(clean_orders(db.orders), db.lines, db.products, status).where(F.col("customer_id").isNotNull())
    amounts = lines.groupBy("customer_id", "order_date", "order_id", "category").agg(
        F.sum(F.coalesce("amount", F.lit(0))).alias("amount")
    )
    # One category of each order, that with the largest amount, is its main one and stands for the order.
    place = F.row_number().over(Window.partitionBy("order_id").orderBy(F.col("amount").desc(), "category"))
    order = F.struct("order_date", "order_id")
    by_category = (
        amounts.withColumn("main", place == 1)
        .groupBy("customer_id", "category")
        .agg(F.count_if("main").alias("orders"), F.min(F.when(F.col("main"), order)).alias("first"), F.max(order).alias("last"))
    )
    bought = by_category.groupBy("customer_id").agg(
        F.sum("orders").alias("orders"),
        F.min(F.when(F.col("first").isNotNull(), F.struct("first.*", "category"))).alias("first"),
        F.collect_list(F.struct("category", "last")).alias("bought"),
    )
    later = F.filter("bought", lambda b: b["last"]["order_id"] != F.col("first.order_id"))
    return bought.select(
        "customer_id",
        F.col("first.order_date").alias("first_order_date"),
        F.col("first.category").alias("first_category"),
        (F.col("orders") - 1).alias("later_orders"),
        F.array_sort(F.transform(later, lambda b: b["category"])).alias("later_categories"),
    )
