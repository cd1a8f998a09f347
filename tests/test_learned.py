"""Learned reports: held-out accuracy where a truth exists, and exact checks of which
rows each report scores, computed independently with DuckDB."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from kassa.operators import learned
from kassa.plans import reports

from compare import duckdb_over

CLEAN_ORDERS = """
WITH od AS (SELECT DISTINCT * FROM shop_orders)
SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def location(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_category_classifier_accuracy_on_page_categories(spark, location):
    cards = reports.extract_product_cards(spark, location)
    truth = {(r["page_no"], r["card_no"]): r["category"] for r in cards.where("raw_name IS NOT NULL").collect()}
    rows = reports.product_category_classifier(spark, location).collect()
    got = {(r["page_no"], r["card_no"]): r["predicted_category"] for r in rows}
    assert len(got) == len(rows) == len(truth)
    seen = {r[0] for r in duckdb_over(location).execute("SELECT DISTINCT category FROM catalog_products").fetchall()}
    assert set(got.values()) <= seen
    hits = sum(got[k] == truth[k] for k in truth)
    assert hits >= 0.8 * len(truth)


def test_segments_cover_every_known_buyer(spark, location):
    con = duckdb_over(location)
    expected = {
        r[0]
        for r in con.execute(
            f"SELECT DISTINCT o.customer_id FROM ({CLEAN_ORDERS}) o "
            "JOIN shop_customers c ON c.id = o.customer_id"
        ).fetchall()
    }
    rows = reports.customer_segments_learned(spark, location).collect()
    assert {r["customer_id"] for r in rows} == expected
    assert len(rows) == len(expected)
    assert {r["segment"] for r in rows} <= {0, 1, 2, 3}
    means = {}
    for r in rows:
        means.setdefault(r["segment"], []).append(r["revenue"])
    ordered = [sum(v) / len(v) for _, v in sorted(means.items())]
    assert ordered == sorted(ordered, reverse=True)


def test_recommendations_are_new_ranked_products(spark, location):
    con = duckdb_over(location)
    bought = set(
        con.execute(
            f"SELECT DISTINCT o.customer_id, l.product_id FROM ({CLEAN_ORDERS}) o "
            "JOIN order_lines l ON l.order_id = o.id JOIN catalog_products p ON p.id = l.product_id "
            "WHERE o.status = 'completed' AND o.customer_id IS NOT NULL AND l.quantity IS NOT NULL"
        ).fetchall()
    )
    rows = reports.product_recommendations(spark, location).collect()
    buyers = {c for c, _ in bought}
    per = {}
    for r in rows:
        assert (r["customer_id"], r["product_id"]) not in bought
        per.setdefault(r["customer_id"], []).append((r["rank"], r["score"], r["product_id"]))
    assert set(per) == buyers
    for recs in per.values():
        recs.sort()
        assert [x[0] for x in recs] == list(range(1, len(recs) + 1))
        assert len(recs) == 5
        scores = [x[1] for x in recs]
        assert scores == sorted(scores, reverse=True)


def test_forecast_follows_the_last_day(spark, location):
    con = duckdb_over(location)
    last = con.execute(f"SELECT max(order_date) FROM ({CLEAN_ORDERS})").fetchone()[0]
    rows = reports.daily_revenue_forecast(spark, location).collect()
    assert [r["day"] for r in rows] == [last + dt.timedelta(days=i) for i in range(1, 15)]
    assert all(r["forecast_revenue"] >= 0 for r in rows)


def test_forecast_recovers_a_held_out_weekly_pattern(spark):
    # A made-up series: trend plus a weekly pattern; the last two weeks are held out.
    start = dt.date(2025, 1, 6)
    pattern = [100.0, 80.0, 90.0, 120.0, 200.0, 300.0, 50.0]

    def value(i):
        return 1000.0 + 2.0 * i + pattern[i % 7]

    series = [(start + dt.timedelta(days=i), value(i)) for i in range(140)]
    daily = spark.createDataFrame(series[:126], "day date, revenue double")
    got = learned.daily_revenue_forecast(daily, horizon=14).collect()
    for r, (day, v) in zip(got, series[126:]):
        assert r["day"] == day
        assert abs(r["forecast_revenue"] - v) < 1e-6 * v


def test_recommendations_with_ids_beyond_32_bits(spark):
    # Made-up purchases: ids far above 2**31 so training must re-number them.
    big = 10**12
    rows = [
        (big + c, big * 3 + p, float(1 + (c + p) % 3))
        for c in range(12)
        for p in range(10)
        if (c * 7 + p * 3) % 4 != 0
    ]
    purchases = spark.createDataFrame(rows, "customer_id bigint, product_id bigint, units double")
    got = learned.product_recommendations(purchases, k=2).collect()
    bought = {(c, p) for c, p, _ in rows}
    products = {p for _, p, _ in rows}
    per = {}
    for r in got:
        assert (r["customer_id"], r["product_id"]) not in bought
        assert r["product_id"] in products
        per.setdefault(r["customer_id"], []).append(r["rank"])
    assert set(per) == {c for c, _, _ in rows}
    for c, ranks in per.items():
        fresh = len(products) - sum(1 for cc, _ in bought if cc == c)
        assert sorted(ranks) == list(range(1, min(2, fresh) + 1))


def test_cancellation_risk_computes_its_inputs_once(spark, location):
    """Scoring reads stored inputs instead of joining orders and lines again."""
    plan = reports.cancellation_risk(spark, location)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
