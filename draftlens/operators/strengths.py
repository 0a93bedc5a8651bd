"""How much each champion adds to its team's chance to win, corrected for team mates and opponents.

Every champion has a strength; a team's is the sum of its members', and the
greater the difference, the likelier the stronger team wins (a Bradley-Terry
model of teams). The strengths that explain all results best, less a penalty for
large ones, are found in a few Newton steps. In each, tasks add up the slopes and
curvatures of their matches and Spark sums them per pair of champions; the driver
solves one system as large as the number of champions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens import workspace
from draftlens.schemas import match_schema

TEAM_MATCH = match_schema(participant=["teamId", "championId"], team=["teamId", "win"])
PRECISION = 1e-4
"""Steps end when no strength (as a logarithm) can be further from the solution."""


def decided_matches(distinct: DataFrame) -> DataFrame:
    """``won, lost``: the champions of both teams, of matches between two teams that one of them won."""
    winners = F.filter("m.teams", lambda t: t["win"])
    winner = F.when(F.size(winners) == 1, F.get(winners, 0)["teamId"])
    people = F.filter("m.participants", lambda p: p["teamId"].isNotNull())
    teams = F.array_distinct(F.transform(people, lambda p: p["teamId"]))

    def champions(won: bool) -> F.Column:
        picked = F.filter(people, lambda p: p["championId"].isNotNull() & ((p["teamId"] == F.col("winner")) == F.lit(won)))
        return F.transform(picked, lambda p: p["championId"])

    decided = distinct.withColumn("winner", winner).where((F.size(teams) == 2) & F.array_contains(teams, F.col("winner")))
    return decided.select(champions(True).alias("won"), champions(False).alias("lost"))


def _step(matches: DataFrame, ids: np.ndarray, strength: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature of the sum over all matches of ln(winner's chance), at ``strength``."""
    width = len(ids)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part, x = batch.iloc[first:first + 1000], np.zeros((min(1000, len(batch) - first), width))
                for side, sign in ((part.won, 1), (part.lost, -1)):
                    champion = np.searchsorted(ids, np.concatenate([*side, np.zeros(0, np.int64)]).astype(np.int64))
                    np.add.at(x, (np.repeat(np.arange(len(part)), side.map(len)), champion), sign)
                lost = 1 / (1 + np.exp(x @ strength))
                total[-1] += lost @ x
                total[:-1] -= (x.T * (lost * (1 - lost))) @ x
        a, b = np.nonzero(total)
        yield pd.DataFrame({"a": a, "b": b, "value": total[a, b]})

    sums = matches.mapInPandas(add, "a int, b int, value double").groupBy("a", "b").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((width + 1, width))
    total[sums.a, sums.b] = sums.value
    return total[-1], total[:-1]


def champion_strengths(distinct: DataFrame, penalty: float = 1.0) -> DataFrame:
    """``championId, games, strength``; 1 is average, and a team's strength is the product of its champions'."""
    matches = workspace.materialize(decided_matches(distinct), "decided-matches")
    games = matches.select(F.explode(F.concat("won", "lost")).alias("championId")).groupBy("championId").agg(F.count(F.lit(1)).alias("games"))
    counted = games.orderBy("championId").toPandas()  # one row for each champion
    ids, strength = counted.championId.to_numpy(np.int64), np.zeros(len(counted))
    while len(ids):
        slope, curvature = _step(matches, ids, strength)
        slope = slope - penalty * strength
        if np.linalg.norm(slope) <= PRECISION * penalty:  # the penalty bounds the curvature from below
            break
        strength = strength + np.linalg.solve(penalty * np.eye(len(ids)) - curvature, slope)
    counted["strength"] = np.exp(strength)
    return matches.sparkSession.createDataFrame(counted, "championId bigint, games bigint, strength double")
