"""Distributed running totals over a value ordering, with ties sharing one total.

A running total over a whole table written as a window with no partition runs in one
task. Here the distinct values are first collapsed (so ties become one row), then split
into buckets that are a monotone function of the value: log-scale for integers. Bucket
totals (at most a few thousand rows per group) give each bucket its offset, and only the
rows of one bucket are ordered together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per doubling of the absolute value.
BUCKETS_PER_OCTAVE = 32


def value_bucket(v: Column) -> Column:
    """Monotone non-decreasing bucket of a numeric value (log scale, signed)."""
    mag = F.floor(F.log2(F.abs(v).cast("double") + F.lit(1.0)) * F.lit(BUCKETS_PER_OCTAVE))
    return (F.signum(v) * mag).cast("long")


def running_totals(
    df: DataFrame,
    value: str,
    measures: list[str],
    group_by: list[str] | None = None,
    descending: bool = True,
    suffix: str = "_cum",
) -> DataFrame:
    """Add ``<measure><suffix>``: the sum of ``measure`` over rows of the same group whose
    ``value`` is at or before this row's in the ordering (at least it when descending,
    at most it when ascending). Rows with equal values share the total, as a RANGE frame.

    Nulls in ``value`` are not ordered and get a null total.
    """
    group_by = list(group_by or [])
    keys = group_by + [value]
    per_value = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(*[F.sum(m).alias(f"_v_{m}") for m in measures])
        .withColumn("_bucket", value_bucket(F.col(value)))
    )
    bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    bucket_totals = per_value.groupBy(*group_by, "_bucket").agg(
        *[F.sum(f"_v_{m}").alias(f"_b_{m}") for m in measures]
    )
    before = Window.partitionBy(*group_by).orderBy(bucket_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = bucket_totals.select(
        *group_by,
        "_bucket",
        *[F.coalesce(F.sum(f"_b_{m}").over(before), F.lit(0)).alias(f"_o_{m}") for m in measures],
    )
    if not group_by:
        # One row per bucket: a few thousand at most, whatever the data size.
        offsets = F.broadcast(offsets)
    value_order = F.col(value).desc() if descending else F.col(value).asc()
    within = Window.partitionBy(*group_by, "_bucket").orderBy(value_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = per_value.join(offsets, group_by + ["_bucket"]).select(
        *keys,
        *[(F.sum(f"_v_{m}").over(within) + F.col(f"_o_{m}")).alias(f"{m}{suffix}") for m in measures],
    )
    return df.join(cum, keys, "left")
