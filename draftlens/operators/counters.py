"""Champion and item counters.

Every counter is a grouped count. Spark aggregates partially on the map side,
so a champion picked in nearly every match, or the empty item slot, is reduced
to one row per task before the shuffle and cannot skew a reducer.

Two columns keep their historical meaning:

* ``win`` of a champion counts *bans of that champion by a team that then won*,
  not the champion's own victories, so ``win <= ban``;
* ``duo`` counts appearances whose role is exactly ``'DUO'`` (case and spaces
  matter, NULL is not DUO).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens import workspace
from draftlens.schemas import ITEM_SLOTS


_EVENT = "struct<kind:string,id:bigint,name:string,itemId:bigint,flag:boolean>"


def _event(kind: str, cid, name, item, flag) -> F.Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        cid.cast("bigint").alias("id"),
        name.cast("string").alias("name"),
        item.cast("bigint").alias("itemId"),
        flag.cast("boolean").alias("flag"),
    )


def counter_rows(
    matches: DataFrame,
    picks: bool = True,
    bans: bool = True,
    items: bool = True,
    keys: tuple[str, ...] = (),
    lines: bool = False,
) -> DataFrame:
    """All counters of the corpus in one pass: ``kind, id, name, itemId, flagged, rows``.

    Each distinct match line yields one event per participant (``pick``, flag
    = role is exactly ``'DUO'``), per real ban (``ban``, flag = the banning
    team won) and per item slot (``item``). One generator and one grouped
    count turn them into every counter, so the corpus is parsed, deduplicated
    and shuffled once however many counters a job needs. The aggregate is
    partial per task, which absorbs hot keys such as the empty item slot.
    ``keys`` are further columns of ``matches`` to count by, such as the file.
    With ``lines``, each row also yields one ``file`` event, flagged when its
    column ``ok`` marks a match line; a row that is not a match has a NULL ``m``.
    """
    null_long, null_str, null_bool = F.lit(None).cast("bigint"), F.lit(None).cast("string"), F.lit(None).cast("boolean")
    people = F.coalesce(F.col("m.participants"), F.array())
    parts = []
    if picks:
        parts.append(
            F.transform(
                people, lambda p: _event("pick", p["championId"], p["championName"], null_long, p["role"] == F.lit("DUO"))
            )
        )
    if bans:
        parts.append(
            F.flatten(
                F.transform(
                    F.coalesce(F.col("m.teams"), F.array()),
                    lambda t: F.transform(
                        F.filter(F.coalesce(t["bans"], F.array()), lambda b: b["championId"] > 0),
                        lambda b: _event("ban", b["championId"], null_str, null_long, t["win"]),
                    ),
                )
            )
        )
    if items:
        parts.append(
            F.flatten(
                F.transform(
                    people,
                    lambda p: F.transform(
                        F.array(*[p[c] for c in ITEM_SLOTS]),
                        lambda i: _event("item", p["championId"], null_str, i, null_bool),
                    ),
                )
            )
        )
    if lines:
        parts.append(F.array(_event("file", null_long, null_str, null_long, F.col("ok"))))
    events = matches.select(*keys, F.explode(F.concat(*parts) if len(parts) > 1 else parts[0]).alias("e"))
    return events.groupBy(*keys, "e.kind", "e.id", "e.name", "e.itemId").agg(
        F.count_if(F.col("e.flag")).alias("flagged"), F.count(F.lit(1)).alias("rows")
    )


def sum_rows(rows: DataFrame) -> DataFrame:
    """Counter rows of several batches summed into one set of counter rows."""
    return rows.groupBy("kind", "id", "name", "itemId").agg(
        F.sum("flagged").cast("bigint").alias("flagged"), F.sum("rows").cast("bigint").alias("rows")
    )


def picks_from_rows(rows: DataFrame) -> DataFrame:
    """``id, name, duo, pick`` from counter rows."""
    return rows.where(F.col("kind") == "pick").select("id", "name", F.col("flagged").alias("duo"), F.col("rows").alias("pick"))


def bans_from_rows(rows: DataFrame) -> DataFrame:
    """``id, win, ban`` from counter rows."""
    return rows.where(F.col("kind") == "ban").select("id", F.col("flagged").alias("win"), F.col("rows").alias("ban"))


def items_from_rows(rows: DataFrame) -> DataFrame:
    """``championId, itemId, pick`` from counter rows."""
    return rows.where(F.col("kind") == "item").select(
        F.col("id").alias("championId"), "itemId", F.col("rows").alias("pick")
    )


def counters_from_rows(rows: DataFrame) -> DataFrame:
    """Pick rows carrying their id's ban counters, plus banned-only ids; NULL id and missing counters 0.

    The same result as a full outer join of pick and ban counters on id, done
    as a window over the aggregated rows of each id (its names plus one ban
    row), so the counter rows are read once.
    """
    pb = rows.where(F.col("kind").isin("pick", "ban"))
    w = Window.partitionBy("id")
    x = pb.select(
        "kind",
        "id",
        "name",
        "flagged",
        "rows",
        F.max(F.when(F.col("kind") == "ban", F.col("flagged"))).over(w).alias("_win"),
        F.max(F.when(F.col("kind") == "ban", F.col("rows"))).over(w).alias("_ban"),
        F.count_if(F.col("kind") == "pick").over(w).alias("_names"),
    )
    keep = (F.col("kind") == "pick") | (F.col("_names") == 0)
    is_pick = F.col("kind") == "pick"
    return x.where(keep).select(
        F.coalesce(F.col("id"), F.lit(0)).cast("bigint").alias("id"),
        F.when(is_pick, F.col("name")).alias("name"),
        F.when(is_pick, F.col("flagged")).otherwise(F.lit(0)).cast("bigint").alias("duo"),
        F.when(is_pick, F.col("rows")).otherwise(F.lit(0)).cast("bigint").alias("pick"),
        F.coalesce(F.col("_win"), F.lit(0)).cast("bigint").alias("win"),
        F.coalesce(F.col("_ban"), F.lit(0)).cast("bigint").alias("ban"),
    )


def pick_counts(matches: DataFrame) -> DataFrame:
    """``id, name, duo, pick`` per exact ``(championId, championName)``; NULLs group together."""
    return picks_from_rows(counter_rows(matches, bans=False, items=False))


def ban_counts(matches: DataFrame) -> DataFrame:
    """``id, win, ban`` per champion id over real bans (``championId > 0``)."""
    return bans_from_rows(counter_rows(matches, picks=False, items=False))


def item_counts(matches: DataFrame) -> DataFrame:
    """``championId, itemId, pick``: item slots per champion and item, empty slots included."""
    return items_from_rows(counter_rows(matches, picks=False, bans=False))


def champion_counters(picks: DataFrame, bans: DataFrame) -> DataFrame:
    """Full outer join of pick and ban counters on id, missing counters and a NULL id set to 0.

    Every pick row of an id carries that id's ``win`` and ``ban``; an id that
    was banned but never picked gets a NULL name and ``duo = pick = 0``.
    """
    joined = picks.join(bans, "id", "full")
    return joined.select(
        F.coalesce(F.col("id"), F.lit(0)).cast("bigint").alias("id"),
        "name",
        F.coalesce(F.col("duo"), F.lit(0)).cast("bigint").alias("duo"),
        F.coalesce(F.col("pick"), F.lit(0)).cast("bigint").alias("pick"),
        F.coalesce(F.col("win"), F.lit(0)).cast("bigint").alias("win"),
        F.coalesce(F.col("ban"), F.lit(0)).cast("bigint").alias("ban"),
    )


def with_classes(counters: DataFrame, classes: DataFrame) -> DataFrame:
    """Full outer join with catalog classes on id; catalog-only ids keep NULL name and counters."""
    joined = counters.join(classes, "id", "full")
    return joined.select("id", "name", "duo", "pick", "win", "ban", "class1", "class2")


def champion_stats(matches: DataFrame, classes: DataFrame) -> DataFrame:
    """The champion counter table: ``id, name, duo, pick, win, ban, class1, class2``."""
    return with_classes(counters_from_rows(counter_rows(matches, items=False)), classes)


def counter_tables(matches: DataFrame, classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The champion table and the item-count table from one pass over the corpus.

    The counter rows are written to the shared folder and both tables are
    derived from the stored rows, as the reports read stored counters: the
    corpus is read once, and the reports plan over a few thousand rows.
    """
    rows = workspace.materialize(counter_rows(matches), "counter_rows")
    return with_classes(counters_from_rows(rows), classes), items_from_rows(rows)
