"""Order counts by status and by period.

All reports here read cleaned orders of every status, with or without lines. Period
buckets are dates (so they sort by time) and are formatted only for output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.cleaning import cleaned_orders_of
from kassa.functions.dates import (
    day_label,
    month_label,
    month_start,
    month_year_label,
    week_start,
)
from kassa.schemas import ORDER_STATUSES
from kassa.sources.tables import ShopTables


def _counted_orders(db: ShopTables) -> DataFrame:
    """``order_date, status, order_count`` of cleaned orders: one by one, or per day from a summary."""
    return db.summary.order_days if db.summary else cleaned_orders_of(db).withColumn("order_count", F.lit(1))


def _count_orders(counts) -> F.Column:
    return F.coalesce(F.sum(counts), F.lit(0))


def orders_per_day(orders_clean: DataFrame) -> DataFrame:
    """Number of cleaned orders per ``order_date`` and ``status``."""
    return orders_clean.groupBy("order_date", "status").agg(F.count(F.lit(1)).alias("order_count"))


def order_count(db: ShopTables) -> DataFrame:
    """Number of cleaned orders."""
    return _counted_orders(db).agg(_count_orders("order_count").alias("order_count"))


def _status_counts(statuses=ORDER_STATUSES):
    return [
        _count_orders(F.when(F.col("status") == F.lit(s), F.col("order_count"))).alias(s) for s in statuses
    ]


def order_count_by_status(db: ShopTables) -> DataFrame:
    """Orders whose status is exactly completed, cancelled and processing, in one row."""
    return _counted_orders(db).agg(*_status_counts())


def first_and_last_date() -> list[F.Column]:
    """Aggregates of stored orders: their earliest and latest ``order_date``."""
    return [F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")]


def order_date_range(db: ShopTables) -> DataFrame:
    """Earliest and latest ``order_date`` over all stored order rows."""
    return db.summary.date_range if db.summary else db.orders.agg(*first_and_last_date())


def _orders_by(db: ShopTables, bucket) -> DataFrame:
    return (
        _counted_orders(db)
        .groupBy(bucket.alias("_d"))
        .agg(_count_orders("order_count").alias("order_count"))
        .orderBy("_d")
        .select(day_label(F.col("_d")).alias("period"), "order_count")
    )


def orders_by_day(db: ShopTables) -> DataFrame:
    """Orders per day with orders, labelled 'dd.MM.yyyy', in date order."""
    return _orders_by(db, F.col("order_date"))


def orders_by_week(db: ShopTables) -> DataFrame:
    """Orders per Monday-to-Sunday week, labelled by its Monday, in date order."""
    return _orders_by(db, week_start(F.col("order_date")))


def orders_by_month(db: ShopTables) -> DataFrame:
    """Orders per calendar month, labelled by its first day, in date order."""
    return _orders_by(db, month_start(F.col("order_date")))


def monthly_status_pivot(db: ShopTables) -> DataFrame:
    """Orders per month and status, one column per status, 0 where none."""
    return (
        _counted_orders(db)
        .groupBy(month_start(F.col("order_date")).alias("_m"))
        .agg(*_status_counts())
        .orderBy("_m")
        .select(month_year_label(F.col("_m")).alias("month"), *ORDER_STATUSES)
    )


def cancellation_rate_by_month(db: ShopTables) -> DataFrame:
    """Share of each month's orders that were cancelled."""
    return (
        cleaned_orders_of(db)
        .groupBy(month_start(F.col("order_date")).alias("_m"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count_if(F.col("status") == "cancelled").cast("long").alias("cancelled"),
        )
        .orderBy("_m")
        .select(
            month_label(F.col("_m")).alias("month"),
            "order_count",
            "cancelled",
            (F.col("cancelled") / F.col("order_count")).cast("double").alias("cancel_rate"),
        )
    )


def orders_rolling_7_days(db: ShopTables) -> DataFrame:
    """Daily orders with a trailing seven-day total and mean, empty days filled with 0.

    The calendar runs from the first to the last order day; its length is bounded by the
    date range, not by the number of orders.
    """
    daily = cleaned_orders_of(db).groupBy(F.col("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("order_count")
    )
    calendar = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    filled = calendar.join(daily, "day", "left").withColumn(
        "order_count", F.coalesce("order_count", F.lit(0)).cast("long")
    )
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return (
        filled.withColumn("rolling_7d", F.sum("order_count").over(w).cast("long"))
        .withColumn("rolling_avg", F.col("rolling_7d") / F.lit(7.0))
        .orderBy("day")
        .select("day", "order_count", "rolling_7d", "rolling_avg")
    )


def basket_size_distribution(db: ShopTables) -> DataFrame:
    """How many cleaned orders have 0, 1, 2, ... order lines (any product, repeats count)."""
    per_order = db.lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    o = cleaned_orders_of(db).select(F.col("id").alias("order_id"))
    return (
        o.join(per_order, "order_id", "left")
        .groupBy(F.coalesce("n", F.lit(0)).cast("long").alias("line_count"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("line_count")
    )


def weekly_active_customers(db: ShopTables) -> DataFrame:
    """Distinct ordering customers and orders per Monday-to-Sunday week.

    Customers are first reduced to one row per (week, customer) with a partial
    aggregation, so a customer with a huge share of orders costs one row per week.
    """
    per_cust = (
        cleaned_orders_of(db)
        .where(F.col("customer_id").isNotNull())
        .groupBy(week_start(F.col("order_date")).alias("week_start"), "customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_cust.groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.sum("n").cast("long").alias("order_count"),
        )
        .orderBy("week_start")
    )


def approx_distinct_customers_by_month(db: ShopTables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ordering customers per month (HyperLogLog++, ``rsd`` relative
    standard deviation), over stored orders with a customer. Memory per group is fixed
    by ``rsd``, not by the number of customers."""
    return (
        db.orders.where(F.col("customer_id").isNotNull())
        .groupBy(month_start(F.col("order_date")).alias("_m"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
        .orderBy("_m")
        .select(month_label(F.col("_m")).alias("month"), F.col("customers").cast("long"))
    )
