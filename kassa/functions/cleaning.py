"""Row-cleaning rules shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collapse_unique(df: DataFrame, key: str = "id") -> DataFrame:
    """Collapse exact repeated rows, then drop every key still held by differing rows.

    One hash aggregation on ``key``: the smallest and largest record of each key are equal
    exactly when all its rows are copies of one another. Rows with a null key are dropped.
    The result is hash-partitioned on ``key``, so later joins on it reuse the partitioning.
    """
    others = [c for c in df.columns if c != key]
    rec = F.struct(*others)
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(rec).alias("_lo"), F.max(rec).alias("_hi"))
        .where(F.col("_lo").eqNullSafe(F.col("_hi")))
        .select(key, *[F.col(f"_lo.{c}").alias(c) for c in others])
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Orders with exact repeats collapsed and every id still on two rows dropped."""
    return collapse_unique(orders, "id")


def cleaned_orders_of(db) -> DataFrame:
    """The cleaned orders of the loaded shop tables ``db``."""
    return db.summary.orders if db.summary else clean_orders(db.orders)


def clean_customers(customers: DataFrame) -> DataFrame:
    """Customers with exact repeats collapsed and every id still on two rows dropped."""
    return collapse_unique(customers, "id")


def cleaned_customers_of(db) -> DataFrame:
    """The cleaned customers of the loaded shop tables ``db``."""
    return db.summary.customers if db.summary else clean_customers(db.customers)


def trim_white(c: Column) -> Column:
    """``c`` without leading or trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalize_status(c: Column) -> Column:
    """Status text trimmed of white space and lower-cased."""
    return F.lower(trim_white(c))
