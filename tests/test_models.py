"""Ratings against a plain replay; learned models against held-out rows.

The matches built here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math
import json
import random
from collections import defaultdict

import pytest

from draftlens import jobs
from draftlens.operators.facts_sql import DISTINCT_CTES
from draftlens.operators.ratings import K_FACTOR, PERIOD_DAYS, START, player_ratings
from tests.builders import CATALOG_DDL, LINES_DDL, T0, champion_catalog_body, item_catalog_body, write_folder
from tests.compare import duck


def replay(rows, history=None):
    """Period Elo in plain Python over (period, game, team, puuid, win) rows."""
    ratings, games, wins = defaultdict(lambda: START), defaultdict(int), defaultdict(int)
    by_period = defaultdict(list)
    for r in rows:
        by_period[r[0]].append(r)
    for period in sorted(by_period):
        teams = defaultdict(list)
        for _, g, t, p, w in by_period[period]:
            teams[(g, t)].append((p, w))
        per_game = defaultdict(dict)
        for (g, t), members in teams.items():
            per_game[g][t] = sum(ratings[p] for p, _ in members) / len(members)
        surplus, certainty = defaultdict(float), defaultdict(float)
        for (g, t), members in teams.items():
            if len(per_game[g]) != 2:
                continue
            mine = per_game[g][t]
            other = sum(per_game[g].values()) - mine
            expected = 1.0 / (1.0 + 10.0 ** ((other - mine) / 400.0))
            for p, w in members:
                surplus[p] += (1.0 if w else 0.0) - expected
                certainty[p] += expected * (1 - expected)
                games[p] += 1
                wins[p] += 1 if w else 0
        for p in surplus:
            ratings[p] += K_FACTOR * surplus[p] / (1 + K_FACTOR * math.log(10) / 400 * certainty[p])
            if history is not None:
                history[(p, period)] = ratings[p]
    return {p: (ratings[p], games[p], wins[p]) for p in games}


def test_ratings_match_plain_replay(spark, tiny):
    rows = duck(tiny).sql(f"""WITH {DISTINCT_CTES}
        SELECT CAST(floor(CAST(json_extract(d.j, '$.gameCreation') AS BIGINT) / ({PERIOD_DAYS} * CAST(86400000 AS BIGINT))) AS BIGINT),
               p.game_id, p.teamId, p.puuid, p.win
        FROM dparts p JOIN dm d ON p.game_id = d.game_id
        WHERE p.puuid IS NOT NULL AND p.teamId IS NOT NULL AND p.win IS NOT NULL
          AND json_extract(d.j, '$.gameCreation') IS NOT NULL""").fetchall()
    expected = replay(rows)
    got = {r.puuid: (r.rating, r.games, r.wins) for r in jobs.player_ratings(spark, tiny).collect()}
    assert set(got) == set(expected)
    for p, (rating, g, w) in expected.items():
        assert got[p][1:] == (g, w)
        assert got[p][0] == pytest.approx(rating, abs=1e-6)


def test_busy_player_stays_near_a_match_by_match_replay(spark):
    # made up: one player wins 51 of every 100 games against ever new opponents, 2,000 games in one period
    start = 1_767_225_600_000
    rows, rating = [], START
    for g in range(2000):
        won = g % 100 < 51 if g % 2 else g % 100 < 52
        rows += [("busy", g, 100, won, start + g), (f"new{g}", g, 200, not won, start + g)]
        rating += K_FACTOR * (won - 1 / (1 + 10 ** ((START - rating) / 400)))
    table = spark.createDataFrame(rows, "puuid string, game_id bigint, teamId bigint, win boolean, game_creation_ms bigint")
    got = {r.puuid: r.rating for r in player_ratings(table).where("puuid = 'busy'").collect()}
    assert abs(got["busy"] - START) < 30
    assert abs(got["busy"] - rating) < 400
    assert player_ratings(table.where("teamId = 100")).count() == 0


def test_match_history_carries_period_ratings(spark, tiny):
    rows = duck(tiny).sql(f"""WITH {DISTINCT_CTES}
        SELECT CAST(floor(CAST(json_extract(d.j, '$.gameCreation') AS BIGINT) / ({PERIOD_DAYS} * CAST(86400000 AS BIGINT))) AS BIGINT),
               p.game_id, p.teamId, p.puuid, p.win
        FROM dparts p JOIN dm d ON p.game_id = d.game_id
        WHERE p.puuid IS NOT NULL AND p.teamId IS NOT NULL AND p.win IS NOT NULL
          AND json_extract(d.j, '$.gameCreation') IS NOT NULL""").fetchall()
    history = {}
    replay(rows, history)
    got = jobs.player_match_history(spark, tiny).collect()
    rated = {(r[3], r[1]) for r in rows}
    assert got
    for r in got:
        if (r.puuid, r.game_id) in rated:
            period = (r.period_start - dt.date(1970, 1, 1)).days // PERIOD_DAYS
            assert r.rating_after == pytest.approx(history[(r.puuid, period)], abs=1e-6)


@pytest.fixture(scope="module")
def synthetic(spark):
    rng = random.Random(7)
    lines = []
    for g in range(600):
        favoured = rng.choice([100, 200])
        parts, teams = [], []
        for team in (100, 200):
            champs = rng.sample(range(2, 40), 5)
            if team == favoured:
                champs[0] = 1
            for c in champs:
                items = [rng.choice([10, 11, 12, 13]) if c % 2 == 0 else rng.choice([20, 21, 22, 23]) for _ in range(6)]
                parts.append({"championId": c, "championName": f"C{c}", "teamId": team, "win": team == favoured,
                              "puuid": f"p{rng.randrange(300)}", **{f"item{k}": items[k] for k in range(6)}, "item6": 0})
            teams.append({"teamId": team, "win": team == favoured,
                          "bans": [{"championId": b} for b in rng.sample(range(40, 60), 3)]})
        m = {"gameId": 1000 + g, "gameCreation": 1767225600000 + g * 3_600_000, "gameVersion": "16.1.1",
             "queueId": 420, "participants": parts, "teams": teams}
        lines.append(("matches/2026-01-01/export-000-000.jsonl", g + 1, json.dumps(m)))
    champs = champion_catalog_body([(f"C{c}", str(c), ["Mage", "Tank"]) for c in range(1, 60)])
    items = item_catalog_body({i: f"Item {i}" for i in (10, 11, 12, 13, 20, 21, 22, 23)})
    return write_folder(spark, {
        "match_lines": (lines, LINES_DDL),
        "champion_catalog": ([("1", T0, champs)], CATALOG_DDL),
        "item_catalog": ([("1", T0, items)], CATALOG_DDL),
    })


def test_draft_model_held_out_accuracy(spark, synthetic):
    out = jobs.draft_win_model(spark, synthetic)
    test = out.where("split = 'test'").collect()
    assert len(test) > 100
    accuracy = sum(r.prediction == r.win for r in test) / len(test)
    assert accuracy >= 0.9


def test_item_recommender_learns_groups(spark, synthetic):
    recs = jobs.item_recommender_model(spark, synthetic).collect()
    by_champ = defaultdict(list)
    for r in recs:
        by_champ[r.championId].append((r.rank, r.itemId))
    hits = total = 0
    for champ, ranked in by_champ.items():
        own = {10, 11, 12, 13} if champ % 2 == 0 else {20, 21, 22, 23}
        top = [i for _, i in sorted(ranked)[:4]]
        hits += sum(i in own for i in top)
        total += len(top)
    assert total > 0 and hits / total >= 0.9
