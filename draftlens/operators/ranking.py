"""Global 1-based positions in the order of a uniformly distributed hash key.

A plain ``row_number()`` over an unpartitioned window moves every row into one
task. When the order key is a uniform hash (hex text), its leading digits
split the rows into buckets of about equal size: rows are ranked inside their
bucket in parallel, and each bucket's offset is the running total of the
smaller buckets' sizes. The offsets table has one row per bucket, a bounded
number (16 ** prefix), so ranking it in one task is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_DIGITS = 4


def hash_order_positions(df: DataFrame, hash_col: str, tie_col: str, out: str = "position") -> DataFrame:
    """Adds ``out``: the rank from 1 of each row ordered by ``(hash_col, tie_col)``."""
    bucketed = df.withColumn("_bucket", F.substring(F.col(hash_col), 1, BUCKET_DIGITS))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    ranked = bucketed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(hash_col, tie_col))
    )
    return ranked.join(offsets, "_bucket").withColumn(
        out, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rn")).cast("int")
    ).drop("_bucket", "_rn", "_off")
