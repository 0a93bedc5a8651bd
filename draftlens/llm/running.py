"""Running totals inside groups of any size, without one task per group.

Rows are ordered by a uniform 64-bit hash. Its leading bits cut each group into
blocks of about equal size; totals run inside a block in parallel, and a block
begins at the sum of the group's smaller blocks. That sum comes from a table of
one row per group and block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def running_total(
    df: DataFrame, group: str, order: str, value: Column, out: str, block_bits: int = 10
) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the group's rows that come before this one in the order of ``order``.

    ``group`` must not be NULL, ``order`` is a uniform 64-bit hash (ties may come in either order), and ``df`` is
    read twice, so it should be cheap to read, such as a written table.
    """
    rows = df.withColumns({"_value": value, "_block": F.shiftright(F.col(order), 64 - block_bits)})
    sums = rows.groupBy(group, "_block").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(group, "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_before", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .join(offsets, [group, "_block"])
        .withColumn(out, F.col("_before") + F.col("_offset"))
        .drop("_value", "_block", "_before", "_offset")
    )
