"""Row numbers and running totals over a whole table in a given order.

Rows are split into ranges of the order. What the ranges before one add up to is a single row for
each range, so no task ever sees the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.sources.staging import stage


RANGE = "_range"


def _in_ranges(df: DataFrame, *order) -> DataFrame:
    """``df`` stored with the number of the range of ``order`` that each row is in."""
    return stage(df.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id()), "ranges")


def number_rows(df: DataFrame, order_by: list[str], name: str, first: int = 0) -> DataFrame:
    """``df`` with consecutive numbers from ``first`` on in column ``name``, ascending by ``order_by``.

    The numbers do not depend on the ranges as long as no two rows are equal in ``order_by``.
    """
    ranges = _in_ranges(df, *order_by)
    earlier = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(RANGE).agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select(RANGE, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(RANGE).orderBy(*order_by)) - 1
    numbered = ranges.withColumn(name, place).join(F.broadcast(before), RANGE)
    return numbered.withColumn(name, (F.col(name) + F.col("_before") + first).cast("long")).drop(RANGE, "_before")


def totals_from_greatest(
    df: DataFrame, value: str, measure: str, unique: str, name: str, group_by: list[str] | None = None
) -> DataFrame:
    """``df`` with the sum of ``measure`` over all rows of the same group whose ``value`` is at least the
    row's own, in column ``name``. Rows with equal values share their total.

    Ranges are cut by ``value`` and then by ``unique``, so rows with equal values spread as well. Only
    values on both sides of a border need more than their own range: at most one for each border.
    ``value`` has no nulls.
    """
    group = list(group_by or [])
    ranges = _in_ranges(df, *group, F.col(value).desc(), unique)
    own = Window.partitionBy(RANGE, *group).orderBy(F.col(value).desc())
    earlier = Window.partitionBy(*group).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    by_value = ranges.groupBy(RANGE, *group, value).agg(F.sum(measure).alias("_sum"))
    by_range = by_value.groupBy(RANGE, *group).agg(F.sum("_sum").alias("_all"))
    before = by_range.select(RANGE, *group, F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_before"))
    across = (
        by_value.withColumn("_upto", F.sum("_sum").over(own))
        .join(before, [RANGE, *group])
        .groupBy(*group, value)
        .agg(F.count(F.lit(1)).alias("_ranges"), F.max_by(F.col("_upto") + F.col("_before"), RANGE).alias("_across"))
        .where("_ranges > 1")
        .drop("_ranges")
    )
    return (
        ranges.withColumn(name, F.sum(measure).over(own))
        .join(before, [RANGE, *group])
        .join(F.broadcast(across), [*group, value], "left")
        .withColumn(name, F.coalesce("_across", F.col(name) + F.col("_before")))
        .drop(RANGE, "_before", "_across")
    )
