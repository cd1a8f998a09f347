"""Near-duplicate names against an exact all-pairs comparison in plain Python."""

from __future__ import annotations

import itertools
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from kassa.operators.near_duplicates import near_duplicate_products, normalize_name, shingles
from kassa.plans import reports


def _norm(name: str) -> str:
    return " ".join(name.lower().split())


def _shingles(name: str) -> frozenset:
    n = _norm(name)
    return frozenset(n[i : i + 3] for i in range(len(n) - 2))


def _exact_pairs(products, threshold=0.8):
    out = {}
    sh = [(i, _norm(n), _shingles(n)) for i, n in products]
    for (i, ni, si), (j, nj, sj) in itertools.combinations(sh, 2):
        a, b = min(i, j), max(i, j)
        if ni == nj:
            out[(a, b)] = 1.0
        elif si and sj:
            s = len(si & sj) / len(si | sj)
            if s >= threshold:
                out[(a, b)] = s
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_precision_and_recall_against_all_pairs(spark, folder):
    import os

    location = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    products = duckdb.sql(
        f"SELECT id, name FROM read_parquet('{location}/catalog_products.parquet')"
    ).fetchall()
    expected = _exact_pairs(products)
    rows = reports.near_duplicate_products(spark, location).collect()
    got = {(r["id_a"], r["id_b"]): r["similarity"] for r in rows}
    assert len(got) == len(rows)
    for k, v in got.items():
        assert k in expected, k
        assert math.isclose(v, expected[k], rel_tol=1e-12)
    assert len(got) >= 0.95 * len(expected)
    names = dict(products)
    for a, b in expected:
        if _norm(names[a]) == _norm(names[b]):
            assert (a, b) in got


def test_normalisation_and_short_names(spark):
    # Made-up names: spacing and case variants, a two-letter name twice, and a null name.
    rows = [
        (1, "  Acme  X100   Pro "),
        (2, "acme x100 pro"),
        (3, "ACME\tX100 PRO!"),
        (4, "Zz"),
        (5, "zz"),
        (6, None),
        (7, "Totally different"),
    ]
    df = spark.createDataFrame(rows, "id bigint, name string")
    got = {(r["id_a"], r["id_b"]): r["similarity"] for r in near_duplicate_products(df).collect()}
    s13 = len(_shingles(rows[0][1]) & _shingles(rows[2][1])) / len(_shingles(rows[0][1]) | _shingles(rows[2][1]))
    assert got == {(1, 2): 1.0, (1, 3): s13, (2, 3): s13, (4, 5): 1.0}
    one = df.select(normalize_name(df.name).alias("n"), shingles(normalize_name(df.name)).alias("s")).collect()
    assert one[0]["n"] == "acme x100 pro"
    assert one[3]["s"] == []


def test_bands_are_not_broadcast(spark):
    """The optimizer takes the bands and shingles of a small catalog for as small as the catalog."""
    products = spark.range(50).select("id", F.format_string("name of %d", "id").alias("name"))
    plan = near_duplicate_products(products)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [band" in plan and "BroadcastHashJoin [band" not in plan
