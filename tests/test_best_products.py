"""The search for customers' best products equals a comparison with every product."""

from __future__ import annotations

import numpy as np

from kassa.operators import best_products


def test_best_new_products_equal_brute_force(spark, monkeypatch):
    """Small blocks, so that customers go on to later ones; one customer bought nearly everything."""
    monkeypatch.setattr(best_products, "BLOCK", 16)
    draw = np.random.default_rng(0)
    customers = draw.normal(size=(60, 4)).astype("float32")
    products = (draw.normal(size=(200, 4)) * draw.pareto(1.5, size=(200, 1))).astype("float32")
    bought = {(c, int(p)) for c in range(1, 60) for p in draw.integers(0, 200, 8)} | {(0, p) for p in range(200) if p % 60}
    factors = lambda vectors: spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "id int, features array<float>")
    found = best_products.best_new_products(
        factors(customers), factors(products), spark.createDataFrame(sorted(bought), "customer_id int, product_id int"), 5
    )
    got = {}
    for row in found.collect():
        got.setdefault(row.customer_id, []).append((-row.score, row.product_id))
    scores = customers @ products.T
    for c in range(60):
        fresh = sorted((-scores[c, p], p) for p in range(200) if (c, p) not in bought)
        assert [p for _, p in sorted(got[c])[:5]] == [p for _, p in fresh[:5]]


def test_a_buyer_of_much_does_not_lengthen_the_lists(spark, monkeypatch):
    """Every list has as many products as asked for, not as many as somebody has bought."""
    vectors = spark.createDataFrame([(k, [1.0, float(k)]) for k in range(100)], "id int, features array<float>")
    bought = spark.createDataFrame([(0, p) for p in range(90)], "customer_id int, product_id int")
    assert best_products.best_new_products(vectors, vectors, bought, 5).count() == 500
