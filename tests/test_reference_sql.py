"""Every report with reference SQL returns the same rows as that SQL, on two data sets."""

from __future__ import annotations

import pytest

from kassa.operators.reference_sql import reference_sql, reference_sql_names
from kassa.plans import reports

from compare import assert_same, duckdb_over


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, sf001, name):
    job = getattr(reports, name)
    assert_same(job(spark, sf001), duckdb_over(sf001), reference_sql(name))


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job = getattr(reports, name)
    assert_same(job(spark, odd_dir), duckdb_over(odd_dir), reference_sql(name))
