"""Customer reports over small tables that were made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from kassa import schemas
from kassa.operators.customers import customer_first_purchase_category
from kassa.sources.tables import ShopTables, load_shop_tables_raw

JAN, FEB = dt.date(2025, 1, 5), dt.date(2025, 2, 5)


@pytest.fixture()
def shop(spark):
    products = [(1, "p", "b", 10), (2, "q", "a", 5), (3, "r", "c", None), (4, "s", None, 1), (5, "t", "a", 1)]
    orders = [
        (10, 1, JAN, "completed"),  # a and b for 10 each
        (10, 1, JAN, "completed"),
        (11, 1, JAN, "completed"),  # the same day as the first
        (12, 1, FEB, "completed"),
        (20, 2, FEB, "completed"),  # no price
        (30, 3, FEB, "completed"),  # no category
        (31, 3, JAN, "processing"),
        (40, 4, JAN, "completed"),  # one id, two orders
        (40, 4, FEB, "completed"),
        (50, 5, JAN, "completed"),  # nothing of the catalog
        (60, None, JAN, "completed"),
    ]
    lines = [
        *[(10, 1, 1), (10, 2, 1), (10, 5, 5), (11, 3, None), (12, 1, 2), (12, 1, 2), (12, 4, 1)],
        *[(20, 3, 2), (30, 4, 1), (31, 1, 1), (40, 1, 1), (50, 9, 1), (50, None, 1), (60, 1, 1)],
    ]
    return ShopTables(
        products=spark.createDataFrame(products, schemas.PRODUCTS),
        orders=spark.createDataFrame(orders, schemas.ORDERS),
        lines=spark.createDataFrame(lines, schemas.ORDER_LINES),
    )


def test_first_purchase_with_ties_repeated_orders_and_missing_values(shop):
    found = sorted(map(tuple, customer_first_purchase_category(shop).collect()))
    assert found == [(1, JAN, "a", 2, ["b", "c", None]), (2, FEB, "c", 0, []), (3, FEB, None, 0, [])]


def test_first_purchase_reads_and_joins_each_table_once(spark, odd_dir):
    db = load_shop_tables_raw(spark, odd_dir, ("catalog_products", "shop_orders", "order_lines"))
    plan = customer_first_purchase_category(db)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 2 and plan.count("Relation") == 3
