"""Type checks on stored tables, replacing tables, and merging statuses into their own table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kassa import schemas
from kassa.operators.generate import customers_with_ids
from kassa.plans.pipelines import apply_order_status_changes
from kassa.sources.tables import SchemaMismatch, read_table, replace_tables


def test_a_wrong_type_in_any_file_fails(spark, scratch):
    path = f"{scratch}/order_lines.parquet"
    rows = spark.range(3).select(F.col("id").alias("order_id"), F.col("id").alias("product_id"), F.col("id").alias("quantity"))
    rows.coalesce(1).write.parquet(path)
    assert read_table(spark, path, schemas.ORDER_LINES).count() == 3
    rows.withColumn("quantity", F.col("quantity").cast("int")).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(Exception, match="CANNOT_MERGE_SCHEMAS"):
        read_table(spark, path, schemas.ORDER_LINES)
    narrow = f"{scratch}/narrow.parquet"
    rows.withColumn("quantity", F.col("quantity").cast("int")).write.parquet(narrow)
    with pytest.raises(SchemaMismatch):
        read_table(spark, narrow, schemas.ORDER_LINES)


def test_replaced_tables_leave_nothing_of_earlier_copies(spark, scratch):
    other = spark.range(4).toDF("other")
    replace_tables({"a": spark.range(9).toDF("old"), "b": other}, scratch)
    for _ in range(2):
        counts = replace_tables({"a": spark.createDataFrame([(1,), (1,), (None,)], "new int")}, scratch)
        assert [tuple(row) for row in counts.collect()] == [("a", 3)]
    assert spark.read.parquet(f"{scratch}/a.parquet").columns == ["new"]
    assert spark.read.parquet(f"{scratch}/b.parquet").count() == 4


def test_merging_statuses_into_their_own_table_twice_changes_nothing(spark, sf0001, scratch):
    stored = lambda name: sorted(map(str, spark.read.parquet(f"{scratch}/{name}").collect()))
    apply_order_status_changes(spark, sf0001, scratch)
    first = stored("orders"), stored("quarantine")
    assert first[0]
    for _ in range(2):
        apply_order_status_changes(spark, sf0001, scratch, orders_path=f"{scratch}/orders")
        assert (stored("orders"), stored("quarantine")) == first


def test_generated_customers_do_not_depend_on_partitions(spark):
    ids = spark.range(50)
    rows = lambda df: sorted(map(tuple, customers_with_ids(df, seed=3, as_of="2026-01-01").collect()))
    assert rows(ids.repartition(1)) == rows(ids.repartition(7))
