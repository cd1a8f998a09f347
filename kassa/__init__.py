"""kassa: retail sales analytics on Apache Spark.

Reports, data-quality checks, catalog extraction, table generation and status-feed
processing for an online shop, written as Spark DataFrame jobs.
"""

from kassa.sources.tables import ShopTables, load_shop_tables_raw

__all__ = ["ShopTables", "load_shop_tables_raw"]
