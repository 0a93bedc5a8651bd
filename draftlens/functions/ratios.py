"""Safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_ratio(a: Column, b: Column) -> Column:
    """``(a / b) * 100`` as an unrounded double; NULL when ``b`` is 0 or NULL.

    The division comes first and the product second, so the double matches the
    same expression evaluated elsewhere bit for bit.
    """
    return F.try_divide(a.cast("double"), b.cast("double")) * F.lit(100.0)


def rate(a: Column, b: Column) -> Column:
    """``a / b`` as a double; NULL when ``b`` is 0 or NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))
