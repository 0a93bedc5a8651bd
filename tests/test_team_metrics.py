"""Item sets and team compositions against plain Python over the same matches."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest

from draftlens import jobs
from draftlens.operators import facts
from draftlens.sources import catalogs
from draftlens.sources.tables import read_table


@pytest.fixture(params=["tiny", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def distinct(spark, folder):
    return [r.m for r in facts.distinct_matches(read_table(spark, folder, "match_lines")).collect()]


@pytest.mark.parametrize("support", [0.005, 0.05])
def test_item_sets_equal_counting_every_subset(spark, folder, support):
    holders, wins, builds = Counter(), Counter(), 0
    for m in distinct(spark, folder):
        for p in m.participants or []:
            build = sorted({p[f"item{k}"] for k in range(7)} - {None, 0}) if p else []
            builds += bool(build)
            for size in range(2, len(build) + 1):
                for items in itertools.combinations(build, size):
                    holders[items] += 1
                    wins[items] += bool(p.win)
    expected = {s: (n, n / builds, wins[s], wins[s] / n) for s, n in holders.items() if n / builds >= support}
    got = {tuple(r[0]): tuple(r[1:]) for r in jobs.frequent_item_sets(spark, folder, support).collect()}
    assert got == expected


def test_compositions_use_the_catalog_in_force(spark, folder):
    catalog = read_table(spark, folder, "champion_catalog")
    classes = {}
    for r in sorted(catalogs.champion_catalog_entries(catalog).collect(), key=lambda r: r.label):
        classes.setdefault((r.version, r.id), r.class1)
    fetched = sorted((t, v) for t, v in catalog.selectExpr("unix_millis(fetched_at)", "version").distinct().collect())
    games, wins = Counter(), Counter()
    for m in distinct(spark, folder):
        before = [v for t, v in fetched if m.gameCreation is not None and t <= m.gameCreation]
        version = before[-1] if before else max(v for t, v in fetched if t == fetched[0][0])
        people = [p for p in m.participants or [] if p and p.teamId is not None]
        for t in {p.teamId for p in people}:
            team = [p for p in people if p.teamId == t]
            key = tuple(sorted(classes.get((version, p.championId)) or "Unknown" for p in team))
            games[key] += 1
            wins[key] += any(p.win for p in team)
    got = {tuple(r.classes): (r.games, r.wins) for r in jobs.team_composition_win_rates(spark, folder).collect()}
    assert got == {k: (n, wins[k]) for k, n in games.items()}
