"""Odd corpus lines against a plain-Python reading of the same rules.

Every line here is made up for the test; several are deliberately broken.
"""

from __future__ import annotations

import json
from collections import Counter

import pytest

from draftlens import jobs
from draftlens.sources import corpus
from draftlens.sources.tables import read_table
from tests.builders import CATALOG_DDL, LINES_DDL, T0, champion_catalog_body, item_catalog_body, write_folder

P = {"championId": 5, "championName": "Ash", "role": "DUO", "teamId": 100, "win": True,
     **{f"item{k}": k for k in range(7)}}

LINES = [
    json.dumps({"gameId": 1, "participants": [P, dict(P, role="duo"), dict(P, role="DUO "), None],
                "teams": [{"win": True, "bans": [{"championId": 5}, {"championId": -1}, None]}, None]}),
    json.dumps({"gameId": 2, "participants": None, "teams": []}),
    json.dumps({"gameId": 3, "participants": [dict(P, championId=None, championName=None, item0=None)]}),
    json.dumps({"gameId": 4, "participants": [dict(P, championId="7", championName=7)],
                "teams": [{"win": None, "bans": [{"championId": 9}]}]}),
    json.dumps({"gameId": "5"}),
    json.dumps({"gameId": 6.5}),
    json.dumps({"gameId": True}),
    json.dumps([{"gameId": 7}]),
    '{"gameId": 8} trailing',
    '{"gameId": 8} {"gameId": 9}',
    '{"gameId": 8}, {"gameId": 9}',
    '{"gameId": 8}}',
    '{"gameId": 8}] }',
    '{"gameId": 9, "participants": [',
    "",
    " \t ",
    " ",
    '{"status": {"message": "Rate limit exceeded", "status_code": 429}}',
    "  " + json.dumps({"gameId": 10, "participants": [P]}) + "\t",
    "null",
    '"text"',
]


def python_reason(line: str):
    if line.strip() == "" or all(c.isspace() for c in line):
        return "blank"
    try:
        value = json.loads(line)
    except ValueError:
        return "malformed"
    if isinstance(value, dict) and isinstance(value.get("gameId"), int) and not isinstance(value.get("gameId"), bool):
        return None
    return "not_a_match"


@pytest.fixture(scope="module")
def folder(spark):
    rows = [("matches/a.jsonl", i + 1, line) for i, line in enumerate(LINES)]
    rows += rows[:2]
    return write_folder(spark, {
        "match_lines": (rows, LINES_DDL),
        "champion_catalog": ([("1", T0, champion_catalog_body([("Ash", "5", ["Mage"])]))], CATALOG_DDL),
        "item_catalog": ([("1", T0, item_catalog_body({1: "One"}))], CATALOG_DDL),
    })


def test_reasons_match_python(spark, folder):
    expected = {i + 1: python_reason(line) for i, line in enumerate(LINES)}
    got = {r.line_no: r.reason for r in corpus.quarantine(read_table(spark, folder, "match_lines")).collect()}
    assert got == {k: v for k, v in expected.items() if v is not None}
    scanned = {r.line_no for r in jobs.scan_matches(spark, folder).collect()}
    assert scanned == {k for k, v in expected.items() if v is None}


def test_counters_match_python(spark, folder):
    picks, bans, slots = Counter(), Counter(), Counter()
    for line in LINES:
        if python_reason(line) is not None:
            continue
        m = json.loads(line)
        for p in m.get("participants") or []:
            p = p or {}
            cid = p.get("championId") if isinstance(p.get("championId"), int) else None
            name = p.get("championName")
            name = None if name is None else (name if isinstance(name, str) else json.dumps(name))
            picks[(cid, name)] += 1
            for k in range(7):
                slots[(cid, p.get(f"item{k}"))] += 1
        for t in m.get("teams") or []:
            t = t or {}
            for b in t.get("bans") or []:
                b = b or {}
                if isinstance(b.get("championId"), int) and b["championId"] > 0:
                    bans[b["championId"]] += 1
    got_picks = {(r.id, r.name): r.pick for r in jobs.pick_counts(spark, folder).collect()}
    assert got_picks == dict(picks)
    got_slots = {(r.championId, r.itemId): r.pick for r in jobs.item_counts(spark, folder).collect()}
    assert got_slots == dict(slots)
    got_bans = {r.id: r.ban for r in jobs.ban_counts(spark, folder).collect()}
    assert got_bans == dict(bans)
    duo = {(r.id, r.name): r.duo for r in jobs.pick_counts(spark, folder).collect()}
    assert duo[(5, "Ash")] == 2


def test_out_of_range_values_become_null(spark):
    # made-up lines with numbers outside the ranges the columns hold
    extreme = json.dumps({"gameId": 11, "gameCreation": 9_000_000_000_000_000_000, "queueId": 5_000_000_000,
                          "gameDuration": 4_000_000_000, "participants": [P], "teams": []})
    fine = json.dumps({"gameId": 12, "gameCreation": 1_767_225_600_000, "queueId": 420, "participants": [P]})
    rows = [("matches/2026-13-45/export-000-000.jsonl", 1, extreme), ("matches/2026-01-05/export-000-000.jsonl", 1, fine)]
    folder = write_folder(spark, {
        "match_lines": (rows, LINES_DDL),
        "champion_catalog": ([("1", T0, champion_catalog_body([("Ash", "5", ["Mage"])]))], CATALOG_DDL),
        "item_catalog": ([("1", T0, item_catalog_body({1: "One"}))], CATALOG_DDL),
    })
    scanned = {r.game_id: r for r in jobs.scan_matches(spark, folder).collect()}
    assert scanned[11].game_creation is None and scanned[11].queue_id is None
    assert scanned[12].queue_id == 420
    facts = {r.game_id: r for r in jobs.match_facts(spark, folder).collect()}
    assert facts[11].game_duration is None
    late = jobs.late_arrivals(spark, folder, days=-10).collect()
    assert [(r.game_id, r.days_late) for r in late] == [(12, 4)]
    assert jobs.daily_champion_picks_stream(spark, folder).count() == 1
