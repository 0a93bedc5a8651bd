"""Key cleaning and reproducible draw keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_trailing_space(text: Column) -> Column:
    """Remove all trailing Unicode white space (spaces, tabs, CR, no-break spaces).

    Plain ``rtrim`` only removes ASCII spaces. Leading and inner white space stay.
    """
    return F.regexp_replace(text, r"(?U)\s+$", "")


def draw_key(seed: str, key: Column) -> Column:
    """Lowercase hex md5 of ``seed + ':' + key``.

    A deterministic stand-in for a random draw: it depends only on the seed and
    the key, never on partitioning, so reruns and other engines agree.
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


_DAY_MS = 86_400_000
# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999 UTC, the range Spark timestamps cover.
_MIN_MS = -62_135_596_800_000
_MAX_MS = 253_402_300_799_999


def _in_range(ms: Column) -> Column:
    return ms.between(F.lit(_MIN_MS), F.lit(_MAX_MS))


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp; NULL outside the years 1 to 9999 instead of an error."""
    return F.when(_in_range(ms), F.timestamp_millis(ms))


def utc_date_of_millis(ms: Column) -> Column:
    """The UTC calendar date of an epoch-milliseconds value, whatever the session time zone."""
    return F.when(_in_range(ms), F.date_from_unix_date(F.floor(ms / F.lit(_DAY_MS)).cast("int")))
