"""Reports over the champion table ``C`` and the item-count table ``I``.

Inputs are the stored counters: ``C`` is ``id, name, duo, pick, win, ban,
class1, class2`` and ``I`` is ``championId, itemId, pick``; ``names`` is the
latest item catalog, ``id, name``. The reports never touch raw matches, so
their cost does not grow with the corpus, only with the number of champions
and items.

The score formulas keep their historical form; read them as written:

* Task II ``synergy`` = ``win / duo * 100`` per champion row, where ``win`` is
  bans by winning teams;
* Task IV ``synergy`` = ``sum(duo) / sum(win) * 100`` per item group, the
  inverse ratio, and it does not depend on how often the item was held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions.ratios import percent_ratio


def champion_wins(champions: DataFrame) -> DataFrame:
    """Task I, wins: ``id, name, win`` for every champion row."""
    return champions.select("id", "name", "win")


def champion_picks(champions: DataFrame) -> DataFrame:
    """Task I, picks: ``id, name, pick`` for every champion row."""
    return champions.select("id", "name", "pick")


def champion_bans(champions: DataFrame) -> DataFrame:
    """Task I, bans: ``id, name, ban`` for every champion row."""
    return champions.select("id", "name", "ban")


def champion_synergy(champions: DataFrame) -> DataFrame:
    """Task II: ``id, name, synergy`` with synergy = win / duo * 100, kept when below 100.

    A zero or NULL ``duo`` gives NULL, which the filter drops; 0 is kept.
    """
    scored = champions.select("id", "name", percent_ratio(F.col("win"), F.col("duo")).alias("synergy"))
    return scored.where(F.col("synergy") < 100)


def _item_totals(champions: DataFrame, items: DataFrame, names: DataFrame) -> DataFrame:
    """Per catalogued item: summed champion ``win`` and summed slot ``pick``.

    Written plainly, this is a full outer join of slots and champions followed
    by an inner join with the catalog; champion rows without slots have a NULL
    item and fall out at the inner join, so the full join is written as a left
    join and the catalog filter is applied to the slots first (a semi join
    against a few hundred ids), before the champion join and aggregation.
    """
    catalogued = names.select(F.col("id").alias("itemId"), "name")
    slots = items.join(catalogued.select("itemId"), "itemId", "left_semi")
    wins = champions.select(F.col("id").alias("championId"), "win")
    per_item = (
        slots.join(wins, "championId", "left")
        .groupBy("itemId")
        .agg(F.sum("win").alias("wins"), F.sum("pick").alias("pick"))
    )
    return per_item.join(catalogued, "itemId").select(
        F.col("itemId").alias("id"), "wins", "pick", "name"
    )


def item_wins(champions: DataFrame, items: DataFrame, names: DataFrame) -> DataFrame:
    """Task III, wins: ``id, wins, name`` per catalogued item.

    An item gets the whole ``win`` of each champion row that held it at least
    once, however many slots; an id with k champion rows repeats its slot rows
    k times.
    """
    return _item_totals(champions, items, names).select("id", "wins", "name")


def item_picks(champions: DataFrame, items: DataFrame, names: DataFrame) -> DataFrame:
    """Task III, picks: ``id, pick, name`` per catalogued item."""
    return _item_totals(champions, items, names).select("id", "pick", "name")


def item_champion_rows(champions: DataFrame, items: DataFrame, names: DataFrame) -> DataFrame:
    """Catalogued slot rows full-outer-joined with champion rows on champion id.

    Columns ``id, name`` (item), ``championName, win, duo, class1, class2``.
    Champions without a catalogued item keep NULL item columns.
    """
    catalogued = names.select(F.col("id").alias("itemId"), "name")
    slots = items.join(catalogued, "itemId").select(F.col("itemId").alias("id"), "name", "championId")
    champs = champions.select(
        F.col("id").alias("championId"),
        F.col("name").alias("championName"),
        "win",
        "duo",
        "class1",
        "class2",
    )
    return slots.join(champs, "championId", "full").select(
        "id", "name", "championName", "win", "duo", "class1", "class2"
    )


def item_champion_synergy(champions: DataFrame, items: DataFrame, names: DataFrame) -> DataFrame:
    """Task IV, champions: ``id, name, championName, synergy`` = Σduo / Σwin * 100, below 100.

    All banned-only champions share the group (NULL, NULL, NULL).
    """
    rows = item_champion_rows(champions, items, names)
    sums = rows.groupBy("id", "name", "championName").agg(F.sum("duo").alias("duo"), F.sum("win").alias("win"))
    scored = sums.select("id", "name", "championName", percent_ratio(F.col("duo"), F.col("win")).alias("synergy"))
    return scored.where(F.col("synergy") < 100)


def item_class_synergy(champions: DataFrame, items: DataFrame, names: DataFrame) -> DataFrame:
    """Task IV, classes: ``id, name, class, synergy`` per catalogued item and class, below 100.

    Each joined row counts in full under both of its champion's classes; rows
    with a NULL anywhere are dropped. One ``explode`` replaces a two-way union,
    so the joined rows are computed once.
    """
    rows = item_champion_rows(champions, items, names)
    by_class = rows.select("id", "name", "win", "duo", F.explode(F.array("class1", "class2")).alias("class"))
    sums = by_class.groupBy("id", "name", "class").agg(F.sum("duo").alias("duo"), F.sum("win").alias("win"))
    scored = sums.select("id", "name", "class", percent_ratio(F.col("duo"), F.col("win")).alias("synergy"))
    return scored.where(F.col("synergy") < 100).na.drop("any")


def lookup_champions(champions: DataFrame, name: str | None = None, ids: list[int] | None = None) -> DataFrame:
    """Champion rows whose name equals ``name`` exactly or whose id is in ``ids``.

    A NULL name matches nothing; an id with several names returns all of them.
    """
    cond = F.lit(False)
    if name is not None:
        cond = cond | (F.col("name") == F.lit(name))
    if ids:
        cond = cond | F.col("id").isin([int(i) for i in ids])
    return champions.where(cond)


def first_rows(report: DataFrame, key: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows of a report ordered by its key, ascending, NULL first.

    Strings order by bytes (Spark's default binary collation). ``orderBy``
    followed by ``limit`` plans as a distributed top-k, not a full sort.
    """
    if n <= 0:
        raise ValueError("n must be a positive integer")
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in key]).limit(n)
