"""Report jobs: each reads the shop tables stored under a folder and returns a report.

Every function here takes ``(spark, location)``, where ``location`` holds one Parquet
table per shop table (``shop_orders.parquet`` and so on), and uses the report's standard
parameters. The operators in ``kassa.operators`` take DataFrames and parameters directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa import schemas
from kassa.functions.cleaning import clean_orders
from kassa.operators import (
    abc,
    approx,
    baskets,
    catalog,
    constraints,
    customers,
    generate,
    learned,
    near_duplicates,
    orders,
    prices,
    rankings,
    sales,
    status_feed,
)
from kassa.session import fresh_output_dir
from kassa.sources import tables as src

# Fixed reporting date used by the recency and ageing reports.
REPORT_AS_OF = "2026-01-01"

_SALES = ("shop_orders", "order_lines", "catalog_products")


def _db(spark: SparkSession, location: str, *names: str) -> src.ShopTables:
    return src.load_shop_tables_raw(spark, location, names)


def sales_lines(spark: SparkSession, location: str) -> DataFrame:
    return sales.sales_lines(_db(spark, location, *_SALES))


def monthly_revenue(spark: SparkSession, location: str) -> DataFrame:
    return sales.monthly_revenue(_db(spark, location, *_SALES))


def monthly_revenue_series(spark: SparkSession, location: str) -> DataFrame:
    return sales.monthly_revenue_series(_db(spark, location, *_SALES))


def order_totals(spark: SparkSession, location: str) -> DataFrame:
    return sales.order_totals(_db(spark, location, *_SALES))


def avg_order_value_ratio(spark: SparkSession, location: str) -> DataFrame:
    return sales.avg_order_value_ratio(_db(spark, location, *_SALES))


def avg_order_value_completed(spark: SparkSession, location: str) -> DataFrame:
    return sales.avg_order_value_completed(_db(spark, location, *_SALES))


def avg_order_value_all(spark: SparkSession, location: str) -> DataFrame:
    return sales.avg_order_value_all(_db(spark, location, *_SALES))


def revenue_by_category_month(spark: SparkSession, location: str) -> DataFrame:
    return sales.revenue_by_category_month(_db(spark, location, *_SALES))


def month_over_month_revenue_growth(spark: SparkSession, location: str) -> DataFrame:
    return sales.month_over_month_revenue_growth(_db(spark, location, *_SALES))


def cumulative_revenue_by_month(spark: SparkSession, location: str) -> DataFrame:
    return sales.cumulative_revenue_by_month(_db(spark, location, *_SALES))


def reconcile_revenue_totals(spark: SparkSession, location: str) -> DataFrame:
    return sales.reconcile_revenue_totals(_db(spark, location, *_SALES))


def order_count(spark: SparkSession, location: str) -> DataFrame:
    return orders.order_count(_db(spark, location, "shop_orders"))


def order_count_by_status(spark: SparkSession, location: str) -> DataFrame:
    return orders.order_count_by_status(_db(spark, location, "shop_orders"))


def order_date_range(spark: SparkSession, location: str) -> DataFrame:
    return orders.order_date_range(_db(spark, location, "shop_orders"))


def orders_by_day(spark: SparkSession, location: str) -> DataFrame:
    return orders.orders_by_day(_db(spark, location, "shop_orders"))


def orders_by_week(spark: SparkSession, location: str) -> DataFrame:
    return orders.orders_by_week(_db(spark, location, "shop_orders"))


def orders_by_month(spark: SparkSession, location: str) -> DataFrame:
    return orders.orders_by_month(_db(spark, location, "shop_orders"))


def monthly_status_pivot(spark: SparkSession, location: str) -> DataFrame:
    return orders.monthly_status_pivot(_db(spark, location, "shop_orders"))


def cancellation_rate_by_month(spark: SparkSession, location: str) -> DataFrame:
    return orders.cancellation_rate_by_month(_db(spark, location, "shop_orders"))


def orders_rolling_7_days(spark: SparkSession, location: str) -> DataFrame:
    return orders.orders_rolling_7_days(_db(spark, location, "shop_orders"))


def basket_size_distribution(spark: SparkSession, location: str) -> DataFrame:
    return orders.basket_size_distribution(_db(spark, location, "shop_orders", "order_lines"))


def weekly_active_customers(spark: SparkSession, location: str) -> DataFrame:
    return orders.weekly_active_customers(_db(spark, location, "shop_orders"))


def approx_distinct_customers_by_month(spark: SparkSession, location: str) -> DataFrame:
    return orders.approx_distinct_customers_by_month(_db(spark, location, "shop_orders"))


def approx_order_total_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_order_total_quantiles(_db(spark, location, *_SALES))


def approx_heavy_products(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_heavy_products(_db(spark, location, "order_lines"), share=0.01)


def product_pair_cooccurrence(spark: SparkSession, location: str) -> DataFrame:
    return baskets.product_pair_cooccurrence(_db(spark, location, *_SALES), min_orders=5)


def frequent_itemsets(spark: SparkSession, location: str) -> DataFrame:
    return baskets.frequent_itemsets(_db(spark, location, *_SALES), min_support=0.005)


def association_rules(spark: SparkSession, location: str) -> DataFrame:
    return baskets.association_rules(_db(spark, location, *_SALES), min_support=0.005, min_confidence=0.1)


def copurchase_product_groups(spark: SparkSession, location: str) -> DataFrame:
    return baskets.copurchase_product_groups(_db(spark, location, *_SALES), min_orders=5)


def top_customers(spark: SparkSession, location: str) -> DataFrame:
    return rankings.top_customers(_db(spark, location, "shop_customers", *_SALES))


def top_products_by_revenue(spark: SparkSession, location: str) -> DataFrame:
    return rankings.top_products_by_revenue(_db(spark, location, *_SALES))


def top_products_by_quantity(spark: SparkSession, location: str) -> DataFrame:
    return rankings.top_products_by_quantity(_db(spark, location, *_SALES))


def customer_recency(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, "shop_customers", "shop_orders")
    return customers.customer_recency(db, as_of=REPORT_AS_OF)


def customer_lifetime_value(spark: SparkSession, location: str) -> DataFrame:
    return customers.customer_lifetime_value(_db(spark, location, "shop_customers", *_SALES))


def customer_rfm_scores(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, "shop_customers", *_SALES)
    return customers.customer_rfm_scores(db, as_of=REPORT_AS_OF)


def registration_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    return customers.registration_cohort_retention(_db(spark, location, "shop_customers", "shop_orders"))


def repeat_purchase_rate(spark: SparkSession, location: str) -> DataFrame:
    return customers.repeat_purchase_rate(_db(spark, location, "shop_orders"))


def customer_order_gaps(spark: SparkSession, location: str) -> DataFrame:
    return customers.customer_order_gaps(_db(spark, location, "shop_orders"))


def orders_before_registration(spark: SparkSession, location: str) -> DataFrame:
    return customers.orders_before_registration(_db(spark, location, "shop_customers", "shop_orders"))


def clean_customer_cities(spark: SparkSession, location: str) -> DataFrame:
    return customers.clean_customer_cities(_db(spark, location, "shop_customers"))


def revenue_by_city(spark: SparkSession, location: str) -> DataFrame:
    return customers.revenue_by_city(_db(spark, location, "shop_customers", *_SALES))


def abc_analysis(spark: SparkSession, location: str) -> DataFrame:
    return abc.abc_analysis(_db(spark, location, "order_lines", "catalog_products"))


def abc_analysis_exact(spark: SparkSession, location: str) -> DataFrame:
    return abc.abc_analysis_exact(_db(spark, location, "order_lines", "catalog_products"))


def abc_analysis_by_category(spark: SparkSession, location: str) -> DataFrame:
    return abc.abc_analysis_by_category(_db(spark, location, "order_lines", "catalog_products"))


def compare_abc_methods(spark: SparkSession, location: str) -> DataFrame:
    return abc.compare_abc_methods(_db(spark, location, "order_lines", "catalog_products"))


def check_primary_keys(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, "shop_customers", "catalog_products", "shop_orders")
    return constraints.check_primary_keys(db)


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, "shop_customers", *_SALES)
    return constraints.check_foreign_keys(db)


def scan_table(spark: SparkSession, location: str) -> DataFrame:
    return src.scan_table(spark, location, "order_lines")


def preview_table(spark: SparkSession, location: str) -> DataFrame:
    return src.preview_table(src.scan_table(spark, location, "shop_orders"), n=10)


def table_inventory(spark: SparkSession, location: str) -> DataFrame:
    return src.table_inventory(src.load_shop_tables_raw(spark, location).named())


def table_null_profile(spark: SparkSession, location: str) -> DataFrame:
    return src.table_null_profile(src.load_shop_tables_raw(spark, location).named())


def run_sql(spark: SparkSession, location: str) -> DataFrame:
    """Completed revenue per status over the named tables, with a bound parameter."""
    db = _db(spark, location, "shop_customers", *_SALES)
    text = (
        "SELECT o.status, COUNT(DISTINCT o.id) AS orders, SUM(l.quantity * p.price) AS revenue "
        "FROM shop_orders o JOIN order_lines l ON l.order_id = o.id "
        "JOIN catalog_products p ON p.id = l.product_id "
        "WHERE o.order_date >= :since GROUP BY o.status ORDER BY o.status"
    )
    return src.run_sql(spark, db.named(), text, {"since": dt.date(2025, 1, 1)})


def unsold_products(spark: SparkSession, location: str) -> DataFrame:
    return catalog.unsold_products(_db(spark, location, "order_lines", "catalog_products"))


def duplicate_product_names(spark: SparkSession, location: str) -> DataFrame:
    return catalog.duplicate_product_names(_db(spark, location, "catalog_products"))


def near_duplicate_products(spark: SparkSession, location: str) -> DataFrame:
    products = _db(spark, location, "catalog_products").products
    return near_duplicates.near_duplicate_products(products, threshold=0.8)


def extract_product_cards(spark: SparkSession, location: str) -> DataFrame:
    return catalog.extract_product_cards(_db(spark, location, "catalog_pages").pages)


def clean_product_names(spark: SparkSession, location: str) -> DataFrame:
    cards = catalog.extract_product_cards(_db(spark, location, "catalog_pages").pages)
    return catalog.clean_product_names(cards).select("page_no", "card_no", "name")


def parse_product_prices(spark: SparkSession, location: str) -> DataFrame:
    cards = catalog.extract_product_cards(_db(spark, location, "catalog_pages").pages)
    return catalog.parse_product_prices(cards, on_error="drop").select("page_no", "card_no", "price")


_FEED = ("shop_orders", "order_status_changes")


def order_status_history(spark: SparkSession, location: str) -> DataFrame:
    return status_feed.order_status_history(_db(spark, location, "order_status_changes"))


def order_status_as_of(spark: SparkSession, location: str) -> DataFrame:
    return status_feed.order_status_as_of(_db(spark, location, "order_status_changes"))


def stuck_processing_orders(spark: SparkSession, location: str) -> DataFrame:
    return status_feed.stuck_processing_orders(_db(spark, location, *_FEED), as_of=REPORT_AS_OF)


def conflicting_final_statuses(spark: SparkSession, location: str) -> DataFrame:
    return status_feed.conflicting_final_statuses(_db(spark, location, "order_status_changes"))


def snapshot_feed_mismatch(spark: SparkSession, location: str) -> DataFrame:
    return status_feed.snapshot_feed_mismatch(_db(spark, location, *_FEED))


def status_transition_counts(spark: SparkSession, location: str) -> DataFrame:
    return status_feed.status_transition_counts(_db(spark, location, "order_status_changes"))


def order_fulfilment_time(spark: SparkSession, location: str) -> DataFrame:
    return status_feed.order_fulfilment_time(_db(spark, location, "order_status_changes"))


def late_status_changes(spark: SparkSession, location: str) -> DataFrame:
    return status_feed.late_status_changes(_db(spark, location, "order_status_changes"))


def current_order_statuses(spark: SparkSession, location: str) -> DataFrame:
    """Current order table after the feed, computed without writing."""
    return status_feed.apply_status_changes(_db(spark, location, *_FEED))


def generate_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Generated lines for every stored order id (seed 0, 50 sellable products)."""
    orders_df = _db(spark, location, "shop_orders").orders
    return generate.generate_order_items(orders_df, n_sellable=50, seed=0)


def load_shop_tables(spark: SparkSession, location: str) -> DataFrame:
    from kassa.plans import pipelines

    return pipelines.load_shop_tables(spark, location)


def build_catalog_from_pages(spark: SparkSession, location: str) -> DataFrame:
    from kassa.plans import pipelines

    return pipelines.build_catalog_from_pages(spark, location, on_error="drop")


def publish_sales_reports(spark: SparkSession, location: str) -> DataFrame:
    from kassa.plans import pipelines

    return pipelines.publish_sales_reports(spark, location, as_of=REPORT_AS_OF)


def copy_tables_to_database(spark: SparkSession, location: str) -> DataFrame:
    from kassa.plans import pipelines

    return pipelines.copy_tables_to_database(spark, location)


def build_shop_database(spark: SparkSession, location: str) -> DataFrame:
    """Generated database from the stored listing pages (seed 0, as of 2026-01-01)."""
    from kassa.plans import pipelines
    from kassa.session import fresh_output_dir

    pages = _db(spark, location, "catalog_pages").pages
    return pipelines.build_shop_database(
        spark, pages, fresh_output_dir(spark, "shop-db"), seed=0, as_of=REPORT_AS_OF
    )


def apply_order_status_changes(spark: SparkSession, location: str) -> DataFrame:
    """The merged order table as written by the status merge job."""
    from kassa.plans import pipelines

    return pipelines.apply_order_status_changes(spark, location)


def product_category_classifier(spark: SparkSession, location: str) -> DataFrame:
    """Category predicted from the card title for every titled card of the listing
    pages, by a model trained on the catalog's names and categories."""
    db = _db(spark, location, "catalog_products", "catalog_pages")
    return learned.predict_card_categories(db.products, catalog.extract_product_cards(db.pages))


def customer_segments_learned(spark: SparkSession, location: str) -> DataFrame:
    """Four k-means customer segments by spending and ordering behaviour."""
    db = _db(spark, location, "shop_customers", *_SALES)
    feats = learned.customer_features(clean_orders(db.orders), db.lines, db.products, as_of=REPORT_AS_OF)
    known = db.customers.select(F.col("id").alias("customer_id")).distinct()
    return learned.customer_segments(feats.join(known, "customer_id"), k=4, seed=0)


def product_recommendations(spark: SparkSession, location: str) -> DataFrame:
    """Five new products per buyer from implicit-feedback ALS on completed purchases."""
    db = _db(spark, location, *_SALES)
    purchases = learned.purchase_counts(clean_orders(db.orders), db.lines, db.products)
    return learned.product_recommendations(purchases, k=5, seed=0)


def cancellation_risk(spark: SparkSession, location: str) -> DataFrame:
    """Chance that each order still processing (after the status feed) ends cancelled."""
    db = _db(spark, location, *_SALES, "order_status_changes")
    now = status_feed.apply_status_changes(db)
    return learned.cancellation_risk(learned.order_features(now, db.lines, db.products))


def daily_revenue_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Completed revenue forecast for the 14 days after the last order day."""
    db = _db(spark, location, *_SALES)
    daily = learned.daily_completed_revenue(clean_orders(db.orders), db.lines, db.products)
    return learned.daily_revenue_forecast(daily, horizon=14)


def revenue_by_weekday(spark: SparkSession, location: str) -> DataFrame:
    return sales.revenue_by_weekday(_db(spark, location, *_SALES))


def product_price_bands(spark: SparkSession, location: str) -> DataFrame:
    return sales.product_price_bands(_db(spark, location, *_SALES))


def customer_first_purchase_category(spark: SparkSession, location: str) -> DataFrame:
    return customers.customer_first_purchase_category(_db(spark, location, *_SALES))


def order_status_sla(spark: SparkSession, location: str) -> DataFrame:
    return status_feed.order_status_sla(_db(spark, location, "order_status_changes"))


def _price_journal(spark: SparkSession, location: str) -> DataFrame:
    return src.read_table(spark, src.table_path(location, "price_changes"), schemas.PRICE_CHANGES)


def product_price_history(spark: SparkSession, location: str) -> DataFrame:
    return prices.product_price_history(_price_journal(spark, location))


def revenue_at_sale_price_by_month(spark: SparkSession, location: str) -> DataFrame:
    return prices.revenue_at_sale_price_by_month(_db(spark, location, *_SALES), _price_journal(spark, location))


def generate_customers(spark: SparkSession, location: str) -> DataFrame:
    """An invented customer for every buyer on the stored orders (seed 0)."""
    buyers = _db(spark, location, "shop_orders").orders.select(F.col("customer_id").alias("id"))
    return generate.customers_with_ids(buyers.where("id IS NOT NULL").distinct(), seed=0, as_of=REPORT_AS_OF)


def replace_tables(spark: SparkSession, location: str) -> DataFrame:
    """Copies of the four shop tables in a new shared folder, with their row counts."""
    db = _db(spark, location, "shop_customers", *_SALES)
    return src.replace_tables(db.named(), fresh_output_dir(spark, "tables"))


def generate_orders(spark: SparkSession, location: str) -> DataFrame:
    """Five orders on average for each stored customer (seed 0)."""
    customers_df = _db(spark, location, "shop_customers").customers
    return generate.generate_orders_for(customers_df, per_customer=5, seed=0, as_of=REPORT_AS_OF)


def record_sale_prices(spark: SparkSession, location: str) -> DataFrame:
    from kassa.plans import pipelines

    return pipelines.record_sale_prices(spark, location)


def price_change_effect(spark: SparkSession, location: str) -> DataFrame:
    return prices.price_change_effect(_db(spark, location, *_SALES), _price_journal(spark, location))


def update_catalog_from_pages(spark: SparkSession, location: str) -> DataFrame:
    from kassa.plans import pipelines

    return pipelines.update_catalog_from_pages(spark, location)


def catalog_price_changes(spark: SparkSession, location: str) -> DataFrame:
    snapshots = src.read_table(spark, src.table_path(location, "listing_snapshots"), schemas.SNAPSHOTS)
    return catalog.catalog_price_changes(_db(spark, location, "catalog_products").products, catalog.read_snapshot_cards(snapshots))
