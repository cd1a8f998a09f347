"""Joins in which a few values hold a large share of all rows.

A join sends all rows of one key to one task. Here the values that are on more than a hundredth of
the rows are found first, and only their rows are dealt over many tasks, each of which gets a copy
of what they are joined with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values on a smaller share of the rows are left alone. At most 1 / HOT_SHARE values are hot.
HOT_SHARE = 0.01


def hot_values(df: DataFrame, columns: list[str]) -> dict[str, list]:
    """Every value on more than ``HOT_SHARE`` of the rows of ``df``, by column, in one pass.

    The list may hold some rarer values too; it never has more than ``1 / HOT_SHARE``.
    """
    found = df.stat.freqItems(columns, HOT_SHARE).first()
    return {name: [v for v in values or [] if v is not None] for name, values in zip(columns, found)}


def spread_join(
    df: DataFrame, other: DataFrame, on: list[str], hot: dict[str, list], spread_by: list[str], how: str = "inner"
) -> DataFrame:
    """``df`` joined with ``other`` on ``on``, with rows of ``hot`` values of the first of these columns
    dealt by ``spread_by``. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
    values = hot.get(on[0])
    if not values:
        return df.join(other, on, how)
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = F.coalesce(F.col(on[0]).isin(values), F.lit(False))
    own = F.when(is_hot, F.pmod(F.xxhash64(*spread_by), F.lit(slices)).cast("int")).otherwise(0)
    copies = F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(slices - 1))).otherwise(F.array(F.lit(0))))
    joined = df.withColumn("_slice", own).join(other.withColumn("_slice", copies), [*on, "_slice"], how)
    return joined.drop("_slice")
