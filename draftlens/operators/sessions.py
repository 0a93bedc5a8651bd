"""Sittings: a player's games played one after the other, and how the chance to win changes in their course."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.ratios import rate
from draftlens.schemas import match_schema

SITTING_MATCH = match_schema(top=["gameCreation", "gameDuration"], participant=["puuid", "win"])
DEFAULT_GAP = 30


def plays(distinct: DataFrame) -> DataFrame:
    """``puuid, game_id, start, end, win``: the timed games of each player, times in ms.

    A player listed twice in a match counts in their first place only.
    """
    people = F.filter("m.participants", lambda p: p["puuid"].isNotNull())
    ids = F.transform(people, lambda p: p["puuid"])
    once = F.filter(F.transform(people, lambda p, i: F.struct(p["puuid"], p["win"], (F.array_position(ids, p["puuid"]) == i + 1).alias("first"))),
                    lambda p: p["first"])
    start = F.col("m.gameCreation")
    length = F.coalesce(F.col("m.gameDuration").try_cast("int"), F.lit(0)) * F.lit(1000).cast("bigint")
    timed = distinct.where(start.isNotNull()).select("game_id", start.alias("start"), (start + length).alias("end"), F.explode(once).alias("p"))
    return timed.select("p.puuid", "game_id", "start", "end", "p.win")


def play_sessions(played: DataFrame, gap: int = DEFAULT_GAP) -> DataFrame:
    """``game_no, games, wins, win_rate``: results by a game's place in its sitting.

    A game opens a new sitting if it starts more than ``gap`` minutes after the end of all the player's earlier games.
    Players are sorted once; both windows run along that order.
    """
    order = Window.partitionBy("puuid").orderBy("start", "game_id")
    ended = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = ended.isNull() | (F.col("start") > ended + gap * 60_000)
    placed = played.withColumn("place", F.row_number().over(order)).withColumn("opening", F.when(opens, F.col("place")))
    game_no = F.col("place") - F.max("opening").over(order.rowsBetween(Window.unboundedPreceding, 0)) + 1
    counts = placed.select(game_no.alias("game_no"), "win").groupBy("game_no").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("win")).alias("wins")
    )
    return counts.withColumn("win_rate", rate(F.col("wins"), F.col("games")))
