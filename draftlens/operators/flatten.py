"""Unnesting matches: participants, bans and item slots.

Inputs are distinct match lines ``file_name, line_no, m`` from
:func:`draftlens.sources.corpus.matches`. Positions are 1-based. A NULL or
empty array yields no rows; a NULL array element yields a row of NULL fields.
All three are narrow (no shuffle): generators run inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.schemas import ITEM_SLOTS


def participants(matches: DataFrame, fields: list[str]) -> DataFrame:
    """``file_name, line_no, slot`` and the named participant fields."""
    exploded = matches.select("file_name", "line_no", F.posexplode("m.participants").alias("pos", "p"))
    return exploded.select(
        "file_name",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("slot"),
        *[F.col(f"p.{f}").alias(f) for f in fields],
    )


def flatten_participants(matches: DataFrame) -> DataFrame:
    """``file_name, line_no, slot, championId, championName, role`` (role as given)."""
    return participants(matches, ["championId", "championName", "role"])


def flatten_bans(matches: DataFrame) -> DataFrame:
    """One row per ``teams[].bans[]`` entry: ``file_name, line_no, team, turn, championId, win``.

    Each ban carries its team's ``win``. Placeholder ids such as -1 are kept.
    """
    teams = matches.select("file_name", "line_no", F.posexplode("m.teams").alias("tpos", "t"))
    bans = teams.select(
        "file_name",
        "line_no",
        (F.col("tpos") + 1).cast("int").alias("team"),
        F.col("t.win").alias("win"),
        F.posexplode("t.bans").alias("bpos", "b"),
    )
    return bans.select(
        "file_name",
        "line_no",
        "team",
        (F.col("bpos") + 1).cast("int").alias("turn"),
        F.col("b.championId").alias("championId"),
        "win",
    )


def item_slot_rows(matches: DataFrame) -> DataFrame:
    """Seven rows per participant, one per item slot k = 0..6, NULL and 0 kept.

    Columns ``file_name, line_no, slot, item_slot, championId, itemId``. One
    ``posexplode`` over an array of the seven slots replaces a seven-way union,
    so the input is scanned once.
    """
    ps = participants(matches, ["championId", *ITEM_SLOTS])
    slots = ps.select(
        "file_name",
        "line_no",
        "slot",
        "championId",
        F.posexplode(F.array(*[F.col(c) for c in ITEM_SLOTS])).alias("item_slot", "itemId"),
    )
    return slots.select(
        "file_name", "line_no", "slot", F.col("item_slot").cast("int"), "championId", "itemId"
    )
