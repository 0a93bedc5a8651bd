"""Player skill ratings by replaying matches in time order.

An Elo rating per player, updated in *rating periods*: matches are grouped
by period of play (``period_days`` long) and periods are replayed in order.
Within a period every match is scored with the ratings at the start of the
period. A player's surplus of wins over the expected ones then moves the rating
by a step that levels off with the number of games, as in period-based rating
systems: a few games count as in match-by-match Elo, and many games lead to the
rating that explains their results, however many they are. This keeps the one inherently sequential
dependency (later matches need earlier ratings) at the granularity of
periods, while all matches of a period are scored in parallel.

For one match with two teams: a team's rating is the mean of its players'
ratings; its expected score is ``1 / (1 + 10 ** ((opponent - team) / 400))``;
each player of the team gets the surplus ``result - expected``, result 1 for a
win and 0 for a loss. Over a period, a player moves by ``k * surplus / (1 + k *
s * certainty)``, with sums over the games, ``certainty`` the sum of ``expected
* (1 - expected)`` and ``s = ln(10) / 400`` the slope of the expected score.
Matches without exactly two teams, participants without a puuid, a team or a
result, and times of play outside 2000 to 2099 are skipped.

Each period reads only its own slice of a participant table partitioned by
period, and the rating table is written to the shared folder after each
period, so lineage stays one period long. Ratings are joined by merging: a
broadcast in each period would send every player through the driver again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens import workspace
from draftlens.functions.keys import millis_to_timestamp

START = 1500.0
K_FACTOR = 32.0
SLOPE = math.log(10.0) / 400.0
PERIOD_DAYS = 30
_DAY_MS = 86_400_000
_FIRST_MS, _LAST_MS = 946_684_800_000, 4_102_444_799_999
_PARTICIPANTS = "game_id bigint, teamId bigint, puuid string, win boolean, period bigint"


def rated_participants(participants: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """``period, game_id, teamId, puuid, win`` of usable participants of two-team matches."""
    usable = participants.where(
        F.col("puuid").isNotNull() & F.col("teamId").isNotNull() & F.col("win").isNotNull()
        & F.col("game_creation_ms").between(_FIRST_MS, _LAST_MS)
    ).select(
        (F.floor(F.col("game_creation_ms") / F.lit(period_days * _DAY_MS))).cast("bigint").alias("period"),
        "game_id",
        "teamId",
        "puuid",
        "win",
    )
    teams = F.size(F.collect_set("teamId").over(Window.partitionBy("game_id")))
    return usable.withColumn("_teams", teams).where("_teams = 2").drop("_teams")


def period_deltas(players: DataFrame, ratings: DataFrame, k: float = K_FACTOR) -> DataFrame:
    """``puuid, delta, games, wins`` for one period's participants given ratings at its start.

    Team and opponent ratings come from windows over each match (the team
    window refines the match window, so one shuffle serves both): a team's
    rating is the mean over its players, and the sum of both teams' means is
    the sum over the match of each player's rating divided by its team size.
    """
    rated = players.join(ratings.select("puuid", "rating").hint("merge"), "puuid", "left").withColumn(
        "rating", F.coalesce(F.col("rating"), F.lit(START))
    )
    team = Window.partitionBy("game_id", "teamId")
    game = Window.partitionBy("game_id")
    scored = (
        rated.withColumn("team_rating", F.avg("rating").over(team))
        .withColumn("team_size", F.count(F.lit(1)).over(team))
        .withColumn("both", F.sum(F.col("rating") / F.col("team_size")).over(game))
        .withColumn("opponent", F.col("both") - F.col("team_rating"))
        .withColumn(
            "expected",
            F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (F.col("opponent") - F.col("team_rating")) / F.lit(400.0))),
        )
    )
    surplus = F.sum(F.col("win").cast("double") - F.col("expected"))
    certainty = F.sum(F.col("expected") * (1 - F.col("expected")))
    return scored.groupBy("puuid").agg(
        (k * surplus / (1 + k * SLOPE * certainty)).alias("delta"),
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("win")).alias("wins"),
    )


def apply_deltas(ratings: DataFrame, deltas: DataFrame) -> DataFrame:
    """Ratings after one period: ``puuid, rating, games, wins``."""
    merged = ratings.join(deltas, "puuid", "full")
    return merged.select(
        "puuid",
        (F.coalesce(ratings["rating"], F.lit(START)) + F.coalesce(deltas["delta"], F.lit(0.0))).alias("rating"),
        (F.coalesce(ratings["games"], F.lit(0)) + F.coalesce(deltas["games"], F.lit(0))).cast("bigint").alias("games"),
        (F.coalesce(ratings["wins"], F.lit(0)) + F.coalesce(deltas["wins"], F.lit(0))).cast("bigint").alias("wins"),
    )


def _replay(participants: DataFrame, period_days: int, k: float, root: str, keep_history: bool = False) -> DataFrame:
    """Replay every period in time order and return the final ratings.

    With ``keep_history``, ``period, puuid, rating`` of each period's players
    are appended to ``root/history`` as the replay goes.
    """
    spark = participants.sparkSession
    rated_participants(participants, period_days).write.partitionBy("period").parquet(f"{root}/participants")
    stored = spark.read.schema(_PARTICIPANTS).parquet(f"{root}/participants")
    periods = [r.period for r in stored.select("period").distinct().orderBy("period").collect()]
    ratings = spark.createDataFrame([], "puuid string, rating double, games bigint, wins bigint")
    if keep_history:
        spark.createDataFrame([], "period bigint, puuid string, rating double").write.parquet(f"{root}/history")
    for period in periods:
        players = stored.where(F.col("period") == F.lit(period)).drop("period")
        deltas = period_deltas(players, ratings, k)
        if keep_history:
            deltas = workspace.materialize(deltas, "rating-deltas")
        ratings = workspace.materialize(apply_deltas(ratings, deltas), "ratings")
        if keep_history:
            ratings.join(deltas.select("puuid").hint("merge"), "puuid", "left_semi").select(
                F.lit(period).cast("bigint").alias("period"), "puuid", "rating"
            ).write.mode("append").parquet(f"{root}/history")
    return ratings


def player_ratings(participants: DataFrame, period_days: int = PERIOD_DAYS, k: float = K_FACTOR) -> DataFrame:
    """``puuid, rating, games, wins`` after replaying every period in time order."""
    root = workspace.run_dir(participants.sparkSession, "ratings")
    return _replay(participants, period_days, k, root)


def player_match_history(participants: DataFrame, period_days: int = PERIOD_DAYS, k: float = K_FACTOR) -> DataFrame:
    """Each player's distinct matches with the rating at the end of the match's rating period.

    Columns ``puuid, game_id, game_creation, championId, position, win,
    period_start, rating_after``; ``rating_after`` is the player's rating at
    the end of the match's period, NULL when none of the player's matches in
    that period was rated (no result, not two teams). Rows carry the time of
    play for ordering; no per-player window is used, so a very active
    player's matches never gather in one task.
    """
    spark = participants.sparkSession
    root = workspace.run_dir(spark, "rating-history")
    _replay(participants, period_days, k, root, keep_history=True)
    history = spark.read.parquet(f"{root}/history")
    games = participants.where(F.col("puuid").isNotNull() & F.col("game_creation_ms").isNotNull()).select(
        "puuid",
        "game_id",
        millis_to_timestamp(F.col("game_creation_ms")).alias("game_creation"),
        "championId",
        F.col("teamPosition").alias("position"),
        "win",
        F.floor(F.col("game_creation_ms") / F.lit(period_days * _DAY_MS)).cast("bigint").alias("period"),
    )
    return games.join(history.hint("merge"), ["puuid", "period"], "left").select(
        "puuid",
        "game_id",
        "game_creation",
        "championId",
        "position",
        "win",
        F.date_from_unix_date((F.col("period") * F.lit(period_days)).cast("int")).alias("period_start"),
        F.col("rating").alias("rating_after"),
    )
