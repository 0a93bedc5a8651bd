"""The nearest players against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from draftlens import jobs

STATS = "puuid string, championId int, games long"


def likeness_of_all(rows):
    names, champions = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    games = np.zeros((len(names), len(champions)))
    for name, champion, n in rows:
        games[names.index(name), champions.index(champion)] = n
    unit = games / np.linalg.norm(games, axis=1, keepdims=True)
    alike = unit @ unit.T
    np.fill_diagonal(alike, -1)
    return names, alike


def recall(rows, found, k):
    """Share of the rows due that are hits, after checking ranks and likeness of every row."""
    names, alike = likeness_of_all(rows)
    at = {name: i for i, name in enumerate(names)}
    by_player = {}
    for r in found:
        by_player.setdefault(r.puuid, []).append(r)
        assert abs(alike[at[r.puuid], at[r.other]] - r.likeness) < 1e-9 and r.likeness > 0
    due = hits = 0
    for name, i in at.items():
        got = sorted(by_player.get(name, []), key=lambda r: r.rank)
        own = min(k, int((alike[i] > 1e-12).sum()))
        assert [r.rank for r in got] == list(range(1, len(got) + 1)) and len(got) <= own
        assert len({r.other for r in got}) == len(got) and got == sorted(got, key=lambda r: -r.likeness)
        due += own
        hits += sum((alike[i] > r.likeness + 1e-9).sum() < k for r in got)
    return hits / due


def test_players_of_the_corpus(spark, tiny):
    rows = [tuple(r) for r in jobs.player_champion_stats(spark, tiny).select("puuid", "championId", "games").collect()]
    assert recall(rows, jobs.similar_players(spark, tiny).collect(), 10) == 1
