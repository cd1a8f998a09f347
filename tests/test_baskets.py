"""Basket reports against brute-force answers computed in plain Python from the same
baskets: every subset of every basket is counted, and groups come from a union-find."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kassa.plans import reports

from compare import duckdb_over

BASKETS_SQL = """
WITH od AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM od WHERE id IN (SELECT id FROM od WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1))
SELECT l.order_id, list(DISTINCT l.product_id ORDER BY l.product_id) AS items
FROM order_lines l JOIN o ON l.order_id = o.id JOIN catalog_products p ON l.product_id = p.id
WHERE o.status = 'completed' GROUP BY l.order_id
"""


def _baskets(location):
    return [tuple(r[1]) for r in duckdb_over(location).execute(BASKETS_SQL).fetchall()]


def _all_set_counts(baskets):
    counts = Counter()
    for b in baskets:
        for k in range(1, len(b) + 1):
            counts.update(itertools.combinations(b, k))
    return counts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def location(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def test_frequent_itemsets_match_brute_force(spark, location):
    baskets = _baskets(location)
    need = math.ceil(0.005 * len(baskets) - 1e-9)
    expected = {s: c for s, c in _all_set_counts(baskets).items() if c >= need}
    got = {tuple(r["items"]): r["freq"] for r in reports.frequent_itemsets(spark, location).collect()}
    assert got == expected


def test_association_rules_match_brute_force(spark, location):
    baskets = _baskets(location)
    n = len(baskets)
    counts = _all_set_counts(baskets)
    need = math.ceil(0.005 * n - 1e-9)
    expected = {}
    for s, f in counts.items():
        if len(s) < 2 or f < need:
            continue
        for c in s:
            ante = tuple(x for x in s if x != c)
            conf = f / counts[ante]
            if conf >= 0.1:
                expected[(ante, c)] = (conf, conf * n / counts[(c,)], f / n)
    got = {
        (tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["lift"], r["support"])
        for r in reports.association_rules(spark, location).collect()
    }
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got[k], v)), k


def test_copurchase_groups_match_union_find(spark, location):
    baskets = _baskets(location)
    pairs = [s for s, c in _all_set_counts(baskets).items() if len(s) == 2 and c >= 5]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for p in pairs for x in p}
    roots = {x: find(x) for x in nodes}
    members = Counter(roots.values())
    expected = {x: (min(y for y in nodes if roots[y] == r), members[r]) for x, r in roots.items()}
    got = {
        r["product_id"]: (r["group_id"], r["group_size"])
        for r in reports.copurchase_product_groups(spark, location).collect()
    }
    assert got == expected


def test_copurchase_groups_on_a_long_chain(spark):
    from kassa.operators.baskets import connected_components

    # A path 0-1-...-40 plus a separate pair, given in shuffled order.
    edges = [(i, i + 1) for i in range(40)][::-1] + [(100, 7_000)]
    df = spark.createDataFrame(edges, "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 7_000: 100}


def test_order_total_quantiles_within_rank_bound(spark, location):
    con = duckdb_over(location)
    from kassa.operators.reference_sql import reference_sql

    totals = sorted(r[1] for r in con.execute(reference_sql("order_totals")).fetchall() if r[1] is not None)
    n = len(totals)
    rows = reports.approx_order_total_quantiles(spark, location).collect()
    assert [r["p"] for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        target = math.ceil(r["p"] * n)
        ranks = [i + 1 for i, t in enumerate(totals) if t == r["value"]]
        assert ranks, r
        assert min(abs(k - target) for k in ranks) <= 0.01 * n, (r, target)


def test_heavy_products_bounds(spark, location):
    con = duckdb_over(location)
    exact = dict(
        con.execute(
            "SELECT product_id, count(*) FROM order_lines WHERE product_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    m = sum(exact.values())
    rows = reports.approx_heavy_products(spark, location).collect()
    got = {r["product_id"]: r["line_count"] for r in rows}
    for pid, c in exact.items():
        if c >= 0.01 * m:
            assert pid in got
        if c < (0.01 - 0.001) * m:
            assert pid not in got
    for pid, c in got.items():
        assert abs(c - exact[pid]) <= 0.001 * m
    counts = [r["line_count"] for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_pairs_of_large_baskets(spark):
    """Five equal baskets of 300 products have 2^300 frequent sets, but only 44,850 pairs."""
    from kassa import schemas
    from kassa.operators.baskets import product_pair_cooccurrence
    from kassa.sources.tables import ShopTables

    products = spark.range(300).selectExpr("id", "'A' AS name", "'c' AS category", "10L AS price")
    orders = spark.range(5).selectExpr("id", "1L AS customer_id", "DATE'2025-01-01' AS order_date", "'completed' AS status")
    lines = orders.select(F.col("id").alias("order_id")).crossJoin(products.select(F.col("id").alias("product_id")))
    lines = lines.withColumn("quantity", F.lit(1).cast("long")).select(*schemas.ORDER_LINES.names)
    pairs = product_pair_cooccurrence(ShopTables(products=products, orders=orders, lines=lines))
    got = [tuple(r) for r in pairs.collect()]
    assert got == [(a, b, 5) for a, b in itertools.combinations(range(300), 2)]
