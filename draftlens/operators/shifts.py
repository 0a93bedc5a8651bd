"""Days on which a champion's popularity shifted, and its pick rate before and after.

All days with matches are split into periods in which a champion is picked at one
rate, so that the rates explain the daily picks best and each period is worth its
``penalty``. Matches are counted per day and champion in Spark; each champion's
split is then found exactly from one number a day, by extending the best splits of
the days before.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens import workspace
from draftlens.functions.keys import utc_date_of_millis
from draftlens.schemas import match_schema

DAILY_MATCH = match_schema(top=["gameCreation"], participant=["championId"])
DEFAULT_PENALTY = 12.0


def split_days(matches: np.ndarray, picks: np.ndarray, penalty: float) -> list[int]:
    """The first day of each period of the cheapest split.

    A period costs ``penalty`` less twice the log-likelihood of its picks at its own rate. Of splits that cost the
    same to nine digits, the one with the fewest periods counts, then the one whose periods begin earliest.
    """
    n, k = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (matches, picks))
    cost, starts = np.zeros(len(n)), [()] * len(n)
    for end in range(1, len(n)):
        played, picked = n[end] - n[:end], k[end] - k[:end]
        likely = sum(x * np.log(np.where(x > 0, x / played, 1)) for x in (picked, played - picked))
        total = cost[:end] + penalty - 2 * likely
        equal = np.flatnonzero(total <= total.min() + 1e-9 * max(1.0, abs(total.min())))
        starts[end] = min(((*starts[i], int(i)) for i in equal), key=lambda s: (len(s), s))
        cost[end] = total[starts[end][-1]]
    return list(starts[-1])


def patch_shifts(distinct: DataFrame, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """``championId, first_day, last_day, matches, picks, pick_rate`` for each champion and period."""
    day = utc_date_of_millis(F.col("m.gameCreation"))
    champions = F.array_distinct(F.coalesce(F.transform("m.participants", lambda p: p["championId"]), F.array().cast("array<bigint>")))
    # NULL stands for the match itself.
    once = distinct.where(day.isNotNull()).select(
        day.alias("day"), F.explode(F.array_append(F.array_compact(champions), F.lit(None))).alias("championId")
    )
    counts = workspace.materialize(once.groupBy("championId", "day").agg(F.count(F.lit(1)).alias("n")), "daily-picks")
    days = counts.where("championId IS NULL").orderBy("day").toPandas()  # one row for each day
    place: dict[dt.date, int] = {d: i for i, d in enumerate(days.day)}
    matches = days.n.to_numpy()

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        picks = np.zeros(len(matches), np.int64)
        picks[rows.day.map(place)] = rows.n
        first = split_days(matches, picks, penalty)
        sums = pd.DataFrame({"matches": np.add.reduceat(matches, first), "picks": np.add.reduceat(picks, first)})
        last = [i - 1 for i in [*first[1:], len(matches)]]
        return sums.assign(championId=rows.championId.iloc[0], first_day=[days.day[i] for i in first], last_day=[days.day[i] for i in last],
                           pick_rate=sums.picks / sums.matches)[["championId", "first_day", "last_day", "matches", "picks", "pick_rate"]]

    return counts.where("championId IS NOT NULL").groupBy("championId").applyInPandas(
        periods, "championId bigint, first_day date, last_day date, matches bigint, picks bigint, pick_rate double"
    )
