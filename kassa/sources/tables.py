"""Reading and writing the shop tables as Parquet.

Tables are read with their declared schemas (see ``kassa.schemas``). Before a read, the
schema stored in the Parquet footers is compared with the declared one, so a file whose
column types disagree fails the job instead of being cast silently.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa import schemas


class SchemaMismatch(ValueError):
    """A stored table does not have the declared column names and types."""


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` under ``location`` (one Parquet file or folder per table)."""
    return os.path.join(location, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table with a declared schema, failing on a type disagreement.

    The footers of all files are compared, on executors; files that disagree with each other
    fail with Spark's own error. The returned DataFrame is lazy and keeps column pruning and
    filter pushdown.
    """
    stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    stored_types = {f.name: f.dataType for f in stored.fields}
    for field in schema.fields:
        if field.name not in stored_types:
            raise SchemaMismatch(f"{path}: column {field.name!r} is missing")
        if stored_types[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{path}: column {field.name!r} is stored as "
                f"{stored_types[field.name].simpleString()}, declared "
                f"{field.dataType.simpleString()}"
            )
    return spark.read.schema(schema).parquet(path)


def scan_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Every stored row and column of shop table ``name``, with its declared schema."""
    return read_table(spark, table_path(location, name), schemas.SHOP_TABLES[name])


@dataclass(frozen=True)
class SalesSummary:
    """What many reports need of orders and lines, computed and stored once.

    ``customers`` and ``orders`` are cleaned. ``totals`` has a row per order with sales lines.
    ``products`` has ``quantity`` and ``revenue`` per catalog product and order status, with a null
    status for lines of unknown orders. ``order_days`` and ``sales_days`` count ``orders`` and sum
    ``totals`` per day and status, so reports over time read no single orders. ``date_range`` has the
    first and last date of all stored orders.
    """

    customers: DataFrame
    orders: DataFrame
    totals: DataFrame
    products: DataFrame
    order_days: DataFrame
    sales_days: DataFrame
    date_range: DataFrame


@dataclass(frozen=True)
class ShopTables:
    """The shop's tables as lazy DataFrames, each with its declared schema.

    Fields are the stored tables; ``None`` marks a table that was not loaded. Reports read the
    ``summary`` where there is one, and the same from the tables otherwise.
    """

    customers: DataFrame | None = None
    products: DataFrame | None = None
    orders: DataFrame | None = None
    lines: DataFrame | None = None
    changes: DataFrame | None = None
    pages: DataFrame | None = None
    summary: SalesSummary | None = None

    def named(self) -> dict[str, DataFrame]:
        """Loaded tables under their stored names."""
        out = {}
        for field, name in FIELD_TO_TABLE.items():
            df = getattr(self, field)
            if df is not None:
                out[name] = df
        return out


FIELD_TO_TABLE = {
    "customers": "shop_customers",
    "products": "catalog_products",
    "orders": "shop_orders",
    "lines": "order_lines",
    "changes": "order_status_changes",
    "pages": "catalog_pages",
}
TABLE_TO_FIELD = {v: k for k, v in FIELD_TO_TABLE.items()}


def load_shop_tables_raw(
    spark: SparkSession, location: str, names: tuple[str, ...] | None = None
) -> ShopTables:
    """Load the stored shop tables found under ``location`` (all, or just ``names``)."""
    wanted = names or tuple(schemas.SHOP_TABLES)
    kwargs = {TABLE_TO_FIELD[n]: scan_table(spark, location, n) for n in wanted}
    return ShopTables(**kwargs)


def preview_table(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of ``df`` in a stable order: ascending by ``order_by``, nulls first.

    ``order_by`` defaults to every column in table order. Runs as a top-k
    (TakeOrderedAndProject), so only ``n`` rows per partition travel.
    """
    keys = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and its stored ``row_count``, sorted by name."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in sorted(tables.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def table_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and null counts of every column of every table, in one pass per table.

    Empty strings are values, not nulls.
    """
    parts = []
    for name, df in sorted(tables.items()):
        aggs = [F.count(F.lit(1)).alias("__rows")] + [
            F.count_if(F.col(c).isNull()).alias(c) for c in df.columns
        ]
        wide = df.agg(*aggs)
        stack_args = ", ".join(f"'{c}', `{c}`" for c in df.columns)
        parts.append(
            wide.selectExpr(
                f"'{name}' AS table_name",
                f"stack({len(df.columns)}, {stack_args}) AS (column_name, null_count)",
                "__rows AS row_count",
            ).select("table_name", "column_name", "row_count", "null_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replace_tables(tables: dict[str, DataFrame], location: str) -> DataFrame:
    """Write each table as Parquet under ``location``, replacing any earlier copy.

    Returns ``table_name, row_count`` of the new copies. Other tables there stay untouched.
    """
    copies = {}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(table_path(location, name))
        copies[name] = df.sparkSession.read.schema(df.schema).parquet(table_path(location, name))
    return table_inventory(copies)


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], text: str, args: dict | None = None) -> DataFrame:
    """Run ad hoc Spark SQL over ``tables`` registered as temporary views by name.

    ``args`` are bound as named parameters (``:name`` markers), never spliced into the text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args or None)
