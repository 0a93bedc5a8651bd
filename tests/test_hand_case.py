"""The hand-worked case: four matches whose counters and reports are known by hand.

All names, ids and matches here are made up for the test.
"""

from __future__ import annotations

import json

import pytest

from draftlens import jobs
from tests.builders import (
    CATALOG_DDL,
    LINES_DDL,
    T0,
    champion_catalog_body,
    item_catalog_body,
    match,
    participant,
    team,
    write_folder,
)

MATCHES = [
    match(1, [participant(1, "Ash", "DUO", [10, 20]), participant(2, "Birch", "DUO", [20, 99])],
          [team(100, True, [3, -1]), team(200, False, [3])]),
    match(2, [participant(1, "Ash", "SOLO", [20, 20])], [team(100, True, [2]), team(200, False, [2])]),
    match(3, [participant(2, "Birch", "DUO", [20])], [team(100, True, [1]), team(200, False, [])]),
    match(4, [participant(2, "Birch", None, [])], [team(100, True, [1]), team(200, False, [1])]),
]


@pytest.fixture(scope="module")
def folder(spark):
    lines = [("matches/a.jsonl", i + 1, json.dumps(m)) for i, m in enumerate(MATCHES)]
    # odd rows: a blank line, a truncated line, an error body and a repeated row
    lines += [("matches/a.jsonl", 10, "  "), ("matches/a.jsonl", 11, '{"gameId": 9, "teams": [{"wi'),
              ("matches/a.jsonl", 12, '{"status": {"status_code": 429}}'), lines[0]]
    lines += [("sample.json", 1, json.dumps(MATCHES[0]))]
    champs = champion_catalog_body([("Ash", "1", ["Mage", "Tank"]), ("Birch", "2", ["Tank"]),
                                    ("Cedar", "3", ["Mage"]), ("Dune", "4", ["Support"])])
    items = item_catalog_body({10: "Sword", 20: "Shield"})
    return write_folder(spark, {
        "match_lines": (lines, LINES_DDL),
        "champion_catalog": ([("1", T0, champs)], CATALOG_DDL),
        "item_catalog": ([("1", T0, items)], CATALOG_DDL),
    })


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_champion_stats(spark, folder):
    assert rows(jobs.champion_stats(spark, folder)) == sorted([
        (1, "Ash", 1, 2, 2, 3, "Mage", "Tank"),
        (2, "Birch", 2, 3, 1, 2, "Tank", None),
        (3, None, 0, 0, 1, 2, "Mage", None),
        (4, None, None, None, None, None, "Support", None),
    ], key=repr)


def test_item_counts(spark, folder):
    assert rows(jobs.item_counts(spark, folder)) == sorted(
        [(1, 0, 10), (1, 10, 1), (1, 20, 3), (2, 0, 18), (2, 20, 2), (2, 99, 1)], key=repr)


def test_reports(spark, folder):
    assert rows(jobs.champion_synergy(spark, folder)) == [(2, "Birch", 50.0)]
    assert rows(jobs.item_wins(spark, folder)) == [(10, 2, "Sword"), (20, 3, "Shield")]
    assert rows(jobs.item_picks(spark, folder)) == [(10, 1, "Sword"), (20, 5, "Shield")]
    assert rows(jobs.item_champion_synergy(spark, folder)) == sorted(
        [(10, "Sword", "Ash", 50.0), (20, "Shield", "Ash", 50.0), (None, None, None, 0.0)], key=repr)
    assert rows(jobs.item_class_synergy(spark, folder)) == sorted(
        [(10, "Sword", "Mage", 50.0), (10, "Sword", "Tank", 50.0), (20, "Shield", "Mage", 50.0)], key=repr)


def test_task_v(spark, folder):
    assert rows(jobs.suggested_champions(spark, folder)) == [(1, "Ash", 1, 2, 2, 3, "Mage", "Tank")]
    assert rows(jobs.suggested_items(spark, folder)) == [(10, "Sword", "Ash", 50.0)]


def test_scan_quarantines_odd_lines(spark, folder):
    from draftlens.sources import corpus
    from draftlens.sources.tables import read_table

    q = rows(corpus.quarantine(read_table(spark, folder, "match_lines")).select("line_no", "reason"))
    assert q == [(10, "blank"), (11, "malformed"), (12, "not_a_match")]
    counts = rows(jobs.match_count_per_file(spark, folder))
    assert counts == [("matches/a.jsonl", 7, 4, 3, 0), ("sample.json", 1, 1, 0, 0)]
