"""Champion and item catalog documents.

Each catalog row holds one JSON document whose ``data`` object maps a label to
an entry. Entries are exploded with built-in map functions inside the JVM;
nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.schemas import CHAMPION_CATALOG, ITEM_CATALOG


def latest(catalog: DataFrame) -> DataFrame:
    """The catalog row with the greatest ``fetched_at`` (version breaks ties)."""
    best = catalog.agg(
        F.max_by(F.struct("version", "fetched_at", "body"), F.struct("fetched_at", "version")).alias("r")
    )
    return best.where(F.col("r").isNotNull()).select("r.*")


def decimal_id(text: Column) -> Column:
    """Text with surrounding white space removed, read as a decimal integer; NULL if it is not one."""
    trimmed = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))


def _champion_entries_raw(catalog: DataFrame) -> DataFrame:
    doc = catalog.select("version", F.from_json("body", CHAMPION_CATALOG).alias("d"))
    return doc.select("version", F.explode("d.data").alias("label", "e")).select(
        "version",
        "label",
        decimal_id(F.col("e.key")).alias("id"),
        F.get(F.col("e.tags"), 0).alias("class1"),
        F.get(F.col("e.tags"), 1).alias("class2"),
    )


def champion_catalog_entries(catalog: DataFrame) -> DataFrame:
    """Every entry of every champion catalog: ``version, label, id, class1, class2``.

    ``id`` is the entry's ``key``, trimmed and read as an integer; the classes
    are the first two tags, NULL when missing, further tags ignored. Entries
    with a non-integer key are left out (see :func:`champion_catalog_rejects`).
    """
    return _champion_entries_raw(catalog).where(F.col("id").isNotNull())


def champion_catalog_rejects(catalog: DataFrame) -> DataFrame:
    """Quarantined champion entries whose key is not an integer: ``version, label``."""
    return _champion_entries_raw(catalog).where(F.col("id").isNull()).select("version", "label")


def champion_classes(catalog: DataFrame) -> DataFrame:
    """``id, class1, class2`` of the latest-fetched champion catalog."""
    return champion_catalog_entries(latest(catalog)).select("id", "class1", "class2")


def _item_entries_raw(catalog: DataFrame) -> DataFrame:
    doc = catalog.select("version", F.from_json("body", ITEM_CATALOG).alias("d"))
    return doc.select("version", F.explode("d.data").alias("key", "e")).select(
        "version", "key", decimal_id(F.col("key")).alias("id"), F.col("e.name").alias("name")
    )


def item_catalog_entries(catalog: DataFrame) -> DataFrame:
    """Every entry of every item catalog: ``version, id, name`` (name unchanged)."""
    return _item_entries_raw(catalog).where(F.col("id").isNotNull()).select("version", "id", "name")


def item_catalog_rejects(catalog: DataFrame) -> DataFrame:
    """Quarantined item entries whose key is not an integer: ``version, key``."""
    return _item_entries_raw(catalog).where(F.col("id").isNull()).select("version", "key")


def item_names(catalog: DataFrame) -> DataFrame:
    """``id, name`` of the latest-fetched item catalog."""
    return item_catalog_entries(latest(catalog)).select("id", "name")


def catalog_class_changes(catalog: DataFrame) -> DataFrame:
    """Champions whose classes are new or changed against the previously fetched version.

    Versions are ordered by ``fetched_at``; the window runs over the catalog
    rows themselves (one per version), not over entries. Each entry is then
    left-joined with the previous version's entries on id: no partner means
    the champion appeared, a partner with another ordered class pair (NULL
    equal to NULL) means its classes changed.
    """
    versions = catalog.select(
        "version", F.lag("version").over(Window.orderBy("fetched_at", "version")).alias("prev_version")
    ).where(F.col("prev_version").isNotNull())
    entries = champion_catalog_entries(catalog)
    cur = entries.join(versions, "version")
    prev = entries.select(
        F.col("version").alias("prev_version"),
        "id",
        F.col("class1").alias("prev_class1"),
        F.col("class2").alias("prev_class2"),
        F.lit(True).alias("_found"),
    )
    joined = cur.join(prev, ["prev_version", "id"], "left")
    same = F.col("class1").eqNullSafe(F.col("prev_class1")) & F.col("class2").eqNullSafe(F.col("prev_class2"))
    return joined.where(F.col("_found").isNull() | ~same).select(
        "id",
        "version",
        "prev_version",
        "class1",
        "class2",
        "prev_class1",
        "prev_class2",
        F.col("_found").isNull().alias("appeared"),
    )
