"""Distinct matches and their fact rows.

A match can sit on several corpus lines (several files, or repeated rows).
The distinct match of a ``gameId`` is its line with the smallest
``(file_name, line_no)``, file names in byte order.

Plan: lines are parsed once, and a grouped ``min_by`` over ``gameId`` keeps each
game's first line. No
self-join: joining the winners back would read and parse the corpus twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from draftlens.functions.keys import millis_to_timestamp
from draftlens.schemas import ITEM_SLOTS, match_schema
from draftlens.sources import corpus

ANALYTIC_MATCH = match_schema(
    top=["gameCreation", "gameDuration", "gameVersion", "queueId"],
    participant=[
        "puuid",
        "teamId",
        "championId",
        "championName",
        "role",
        "teamPosition",
        "win",
        "kills",
        "deaths",
        "assists",
        *ITEM_SLOTS,
    ],
    team=["teamId", "win", "bans"],
)


def distinct_matches(lines: DataFrame, schema: T.StructType = ANALYTIC_MATCH, copies: bool = False) -> DataFrame:
    """One row per ``gameId`` outside the sample file: ``game_id, file_name, line_no, m``.

    One grouped ``min_by`` per game keeps the line with the smallest key. It
    aggregates partially per task, so a game copied many times is reduced
    before the shuffle, and repeated rows of one line need no step of their
    own. With ``copies``, a column of that name counts the accepted lines that
    carry the game; only then are repeated rows removed first.
    """
    if copies:
        m = corpus.matches(lines, schema)
    else:
        m = corpus.parse_lines(lines, schema).where("ok")
    first = F.min_by(F.struct("file_name", "line_no", "m"), F.struct("file_name", "line_no")).alias("w")
    count = [F.count(F.lit(1)).alias("copies")] if copies else []
    per_game = m.groupBy(F.col("m.gameId").alias("game_id")).agg(first, *count)
    return per_game.select("game_id", "w.file_name", "w.line_no", "w.m", *(["copies"] if copies else []))


def patch_of(version) -> F.Column:
    """First two dot-separated parts of a game version; NULL with fewer parts."""
    parts = F.split(version, r"\.", 3)
    return F.when(F.size(parts) >= 2, F.concat_ws(".", F.get(parts, 0), F.get(parts, 1)))


def match_facts(distinct: DataFrame) -> DataFrame:
    """Fact columns of each distinct match.

    ``winner_team`` is the ``teamId`` of the only team with ``win`` true; NULL
    when no team or several teams won.
    """
    winners = F.filter(F.col("m.teams"), lambda t: t["win"])
    return distinct.select(
        "game_id",
        "file_name",
        "line_no",
        millis_to_timestamp(F.col("m.gameCreation")).alias("game_creation"),
        F.col("m.gameDuration").try_cast("int").alias("game_duration"),
        F.col("m.queueId").try_cast("int").alias("queue_id"),
        patch_of(F.col("m.gameVersion")).alias("patch"),
        F.when(F.size(winners) == 1, F.get(winners, 0)["teamId"]).alias("winner_team"),
        F.when(F.col("m.participants").isNotNull(), F.size("m.participants")).cast("int").alias("participants"),
        "copies",
    )


def match_participants(distinct: DataFrame) -> DataFrame:
    """Participants of the distinct matches, one row each, with the match's fields alongside."""
    return distinct.select(
        "game_id",
        F.col("m.gameCreation").alias("game_creation_ms"),
        patch_of(F.col("m.gameVersion")).alias("patch"),
        F.explode("m.participants").alias("p"),
    ).select("game_id", "game_creation_ms", "patch", "p.*")
