"""Champions that each player should try next, learned from what all players play.

The model is a linear one over champions: how strongly playing one speaks for
another. Its weights have a closed form, from how many players play both
champions of each pair. Tasks add these counts up as matrix products, so no pairs
are formed, and the driver solves one system as large as the champion catalog. A
column that every player has carries what is popular anyway, and is all that counts
for players without a catalogued champion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens import workspace

DEFAULT_SEED = "42"
SUGGESTIONS = 5
RIDGE = 1000.0
"""The greater, the more evidence it takes to suggest anything but what is popular."""
HELD_OUT = 20
"""One of so many plays is held out to measure the hit rate."""


def _tastes(plays: DataFrame, champions: list[int]) -> DataFrame:
    """``puuid, played``: each player's champions as places in ``champions``; others are left out."""
    places = F.transform(F.array_sort(F.collect_set("championId")), lambda c: F.array_position(F.lit(champions), c).cast("int") - 1)
    return plays.groupBy("puuid").agg(F.filter(places, lambda i: i >= 0).alias("played"))


def _matrix(played: pd.Series, width: int) -> np.ndarray:
    """One row per player: 1 for each champion played, and 1 in the last column."""
    rows = np.zeros((len(played), width + 1))
    rows[np.repeat(np.arange(len(played)), played.map(len)), np.concatenate([*played, np.zeros(0)]).astype(int)] = 1
    rows[:, -1] = 1
    return rows


def learn(tastes: DataFrame, width: int) -> np.ndarray:
    """Weights of ``width`` champions and the common column (rows) for each champion (columns)."""
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            rows = _matrix(batch.played, width)
            total += rows.T @ rows
        a, b = np.nonzero(total)
        yield pd.DataFrame({"a": a, "b": b, "n": total[a, b].astype(np.int64)})

    pairs = tastes.select("played").mapInPandas(products, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).toPandas()
    both = np.zeros((width + 1, width + 1))
    both[pairs.a, pairs.b] = pairs.n
    inverse = np.linalg.inv(both + RIDGE * np.eye(width + 1))
    weights = -inverse / np.diag(inverse)
    np.fill_diagonal(weights, 0)
    return weights[:, :-1]


def suggest(tastes: DataFrame, weights: np.ndarray, champions: list[int], most: int = SUGGESTIONS) -> DataFrame:
    """``puuid, rank, championId, score``: the champions with the greatest weight for each player, without those played."""
    ids = np.array(champions, np.int64)

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            played = _matrix(batch.played, len(ids))
            scores = np.where(played[:, :-1] > 0, -np.inf, (played @ weights).round(9))
            best = np.argsort(-scores, axis=1, kind="stable")[:, :most]
            found = np.take_along_axis(scores, best, axis=1)
            row, place = np.nonzero(np.isfinite(found))
            yield pd.DataFrame({"puuid": batch.puuid.to_numpy()[row], "rank": place + 1, "championId": ids[best[row, place]], "score": found[row, place]})

    return tastes.select("puuid", "played").mapInPandas(rank, "puuid string, rank int, championId bigint, score double")


def hit_rates(plays: DataFrame, champions: list[int], seed: str = DEFAULT_SEED) -> DataFrame:
    """``model, held_out, hits, hit_rate``: how often a champion hidden from the model is among the player's suggestions.

    ``most_played`` suggests what most players play. Players need another champion besides the hidden ones.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "puuid", "championId"), F.lit(HELD_OUT))
    drawn = workspace.materialize(plays.where(F.col("championId").isin(champions)).withColumn("hidden", draw == 0), "drawn-plays")
    shown = workspace.materialize(_tastes(drawn.where("NOT hidden"), champions), "tastes")
    hidden = drawn.where("hidden").select("puuid", "championId").join(shown.select("puuid"), "puuid")
    weights = learn(shown, len(champions))
    popular = np.zeros_like(weights)
    counts = shown.select(F.explode("played").alias("i")).groupBy("i").count().toPandas()
    popular[-1, counts.i] = counts["count"]
    found = [suggest(shown, w, champions).withColumn("model", F.lit(name)) for name, w in (("learned", weights), ("most_played", popular))]
    hits = found[0].unionByName(found[1]).join(hidden, ["puuid", "championId"], "left_semi").groupBy("model").agg(F.count(F.lit(1)).alias("hits"))
    models = hidden.agg(F.count(F.lit(1)).alias("held_out")).withColumn("model", F.explode(F.array(F.lit("learned"), F.lit("most_played"))))
    return models.join(hits, "model", "left").selectExpr("model", "held_out", "coalesce(hits, 0L) AS hits", "coalesce(hits, 0L) / held_out AS hit_rate")


def player_champion_suggestions(plays: DataFrame, champions: list[int]) -> DataFrame:
    """Up to five champions for every player of ``plays`` (``puuid, championId``), out of ``champions``."""
    tastes = workspace.materialize(_tastes(plays, champions), "tastes")
    return suggest(tastes, learn(tastes, len(champions)), champions)
