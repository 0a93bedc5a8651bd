"""Sittings, suggestions and strengths over small made-up matches."""

from __future__ import annotations

import itertools
import json
import math
import random

import numpy as np
import pytest

from draftlens import jobs
from draftlens.operators import recommend, shifts, strengths
from draftlens.sources import corpus, text_io
from tests.builders import LINES_DDL, match, write_folder


def test_suggestions_follow_shared_tastes(spark):
    draw, rows = random.Random(1), []
    for player in range(3000):
        liked = range(20) if player % 3 else range(20, 40)
        rows += [(f"p{player}", c) for c in draw.sample(liked, 8)]
    rows.append(("outsider", 999))
    plays = spark.createDataFrame(rows, "puuid string, championId bigint")
    rates = {r.model: r for r in recommend.hit_rates(plays, list(range(41))).collect()}
    assert rates["learned"].held_out == rates["most_played"].held_out > 500
    assert rates["learned"].hit_rate > 1.3 * rates["most_played"].hit_rate
    got = {}
    for r in recommend.player_champion_suggestions(plays, list(range(41))).collect():
        got.setdefault(r.puuid, []).append((r.rank, r.championId, r.score))
    played = {}
    for player, c in rows:
        played.setdefault(player, set()).add(c)
    assert got.keys() == played.keys()
    for player, found in got.items():
        found.sort()
        assert [f[0] for f in found] == [1, 2, 3, 4, 5]
        assert not played[player] & {f[1] for f in found} and len({f[1] for f in found}) == 5
        assert all(a[2] >= b[2] for a, b in zip(found, found[1:], strict=False))


def test_strengths_solve_the_model(spark):
    draw, true = random.Random(2), [0.6, 0.2, 0.0, -0.3, -0.5, 0.1]
    rows = []
    for _ in range(3000):
        teams = [[draw.randrange(6) for _ in range(2)] for _ in range(2)]
        chance = 1 / (1 + math.exp(sum(true[c] for c in teams[1]) - sum(true[c] for c in teams[0])))
        won, lost = teams if draw.random() < chance else reversed(teams)
        rows.append((won, lost))
    people = [{"teamId": t, "championId": c} for t, c in ((100, 1), (200, 2), (200, None))]
    lines = [("a", i, json.dumps(match(i, [{"teamId": 100, "championId": c} for c in won] + [{"teamId": 200, "championId": c} for c in lost],
                                       [{"teamId": 100, "win": True}, {"teamId": 200, "win": False}]))) for i, (won, lost) in enumerate(rows)]
    lines += [("b", 1, json.dumps(match(9001, people, [{"teamId": 100, "win": True}, {"teamId": 200, "win": True}]))),
              ("b", 2, json.dumps(match(9002, people[:1], [{"teamId": 100, "win": True}])))]
    folder = write_folder(spark, {"match_lines": (lines, LINES_DDL)})
    got = {r.championId: (r.games, math.log(r.strength)) for r in jobs.champion_strengths(spark, folder).collect()}
    s = [got[c][1] for c in range(6)]
    slope = [-x for x in s]
    for won, lost in rows:
        left = 1 / (1 + math.exp(sum(s[c] for c in won) - sum(s[c] for c in lost)))
        for c in won:
            slope[c] += left
        for c in lost:
            slope[c] -= left
    assert max(map(abs, slope)) < 1e-3  # the only solution has slope 0, and is at most this far away
    assert sum(n for n, _ in got.values()) == 12000
    assert all(abs(a - b) < 0.15 for a, b in zip(s, true, strict=True))
    assert strengths.champion_strengths(spark.createDataFrame([], "game_id long, m struct<teams: array<struct<teamId: long, win: boolean>>, "
                                                              "participants: array<struct<teamId: long, championId: long>>>")).count() == 0


def test_matches_with_line_feeds_are_exported(spark):
    games = [match(i, [], [], note="a\\nb") for i in range(3)]
    lines = [("f", i, json.dumps(g, indent=1 if i else None)) for i, g in enumerate(games)] + [("f", 9, json.dumps(games[0]))]
    folder = write_folder(spark, {"match_lines": (lines, LINES_DDL)})
    got = {r.line_no: json.loads(r.line) for r in jobs.export_matches_jsonl(spark, folder).collect()}
    assert got == {**dict(enumerate(games)), 9: games[0]}
    source = spark.createDataFrame([("f", 1, "{}")], LINES_DDL)
    with pytest.raises(text_io.RoundTripMismatch):
        text_io.check_round_trip(source, source.limit(0).select("file_name", "line"))


def test_the_first_matches_are_found_behind_other_lines(spark):
    lines = [("a", i, "no match") for i in range(30)] + [("b", i, json.dumps(match(i, [], []))) for i in range(9)]
    found = corpus.first_matches(spark.createDataFrame(lines, LINES_DDL), 4)
    assert sorted(r.line_no for r in found.collect()) == [0, 1, 2, 3]
    assert corpus.first_matches(spark.createDataFrame([], LINES_DDL), 4).count() == 0


def test_splits_are_the_cheapest_of_all():
    draw = np.random.default_rng(3)

    def cost(n, k):
        return 3 - 2 * sum(x * math.log(x / n) for x in (k, n - k) if x)

    for _ in range(30):
        matches = draw.integers(1, 60, 8)
        picks = draw.binomial(matches, np.repeat(draw.random(2), 4))
        splits = [(0, *s) for r in range(8) for s in itertools.combinations(range(1, 8), r)]
        best = min(splits, key=lambda s: (round(sum(cost(sum(matches[a:b]), sum(picks[a:b])) for a, b in zip(s, [*s[1:], 8], strict=True)), 8), len(s), s))
        assert tuple(shifts.split_days(matches, picks, 3)) == best


def test_a_planted_shift_is_found_and_few_others(spark):
    draw, lines = random.Random(5), []
    for game in range(4000):
        day = game // 100
        picked = [c for c in range(20) if draw.random() < (0.5 if c == 0 and day >= 25 else 0.2)]
        lines.append(("a", game, json.dumps(match(game, [{"championId": c} for c in [*picked, None]], [], gameCreation=86_400_000 * day + game))))
    found = jobs.patch_shifts(spark, write_folder(spark, {"match_lines": (lines, LINES_DDL)})).collect()
    shifted = sorted((r.first_day.toordinal() - 719163, r.picks / r.matches) for r in found if r.championId == 0)
    assert [d for d, _ in shifted] == [0, 25] and shifted[1][1] > 0.4 > 0.3 > shifted[0][1]
    assert len(found) <= 21 + 2  # one period for each other champion, but for rare false alarms
    assert {sum(r.matches for r in found if r.championId == c) for c in range(20)} == {4000}
