"""Steps that must stay small when the tables are large."""

from __future__ import annotations

import itertools
import json
from collections import Counter

from draftlens import jobs
from draftlens.operators import item_sets, ratings
from tests.builders import LINES_DDL, match, participant, physical_plan, recorded_steps, write_folder


def test_builds_without_a_frequent_set_of_three_are_left_out_of_the_trees(spark, monkeypatch):
    steps = recorded_steps(monkeypatch)
    builds = [(1, 2, 3, 4)] * 6 + [(1, 2, 3)] * 4 + [(1, 2, k) for k in range(10, 20)] + [(k, k + 1, k + 2) for k in range(30, 50)]
    people = [participant(1, "a", "SOLO", b, win=i % 3 == 0) for i, b in enumerate(builds)]
    folder = write_folder(spark, {"match_lines": ([("f.json", 1, json.dumps(match(1, people, [])))], LINES_DDL)})
    found = {tuple(r["items"]): (r.holders, r.wins) for r in jobs.frequent_item_sets(spark, folder, 0.15).collect()}
    holders, wins = Counter(), Counter()
    for i, b in enumerate(builds):
        for s in (s for n in range(2, 5) for s in itertools.combinations(b, n)):
            holders[s] += 1
            wins[s] += i % 3 == 0
    assert found == {s: (n, wins[s]) for s, n in holders.items() if n >= 0.15 * len(builds)}
    trimmed = dict(steps)["trimmed_builds"]
    assert Counter(tuple(r.build) for r in trimmed.collect()) == {(1, 2, 3, 4): 6, (1, 2, 3): 4}
    assert item_sets.frequent_item_sets(jobs.facts.distinct_matches(jobs._lines(spark, folder).limit(0), item_sets.BUILD_MATCH)).count() == 0


def test_ratings_are_not_sent_whole_to_every_machine(spark, monkeypatch):
    steps = recorded_steps(monkeypatch)
    rows = [(g, 1_700_000_000_000 + g * 86_400_000 * 20, t, f"p{t}{g % 2}", 1, "TOP", t == 1) for g in range(4) for t in (1, 2)]
    played = spark.createDataFrame(
        rows, "game_id long, game_creation_ms long, teamId long, puuid string, championId int, teamPosition string, win boolean"
    )
    history = ratings.player_match_history(played)
    assert history.where("rating_after IS NOT NULL").count() == len(rows)
    assert steps and not any("Broadcast" in physical_plan(df) for df in [history, *(df for _, df in steps)])


def test_export_shuffles_and_stores_no_text_but_that_of_copies(spark, monkeypatch):
    steps = recorded_steps(monkeypatch)
    lines = [("a.json", n, json.dumps(match(n, [], []))) for n in range(5)]
    folder = write_folder(spark, {"match_lines": ([*lines, lines[2], lines[2], ("a.json", 9, "no match")], LINES_DDL)})
    assert sorted(tuple(r) for r in jobs.export_matches_jsonl(spark, folder).collect()) == lines
    assert steps and not any("line" in df.columns for _, df in steps)
    assert physical_plan(dict(steps)["line-digests"]).count("ReadSchema: struct<file_name:") == 1
    monkeypatch.setattr(jobs.corpus.few_copies_removed, "__defaults__", (0,))
    assert sorted(tuple(r) for r in jobs.export_matches_jsonl(spark, folder).collect()) == lines


def test_export_keeps_the_least_text_of_unlike_copies(spark):
    """The lines are made up; unlike copies, NULL texts and line feeds are odd on purpose."""
    one, two = (json.dumps(match(n, [], [])) for n in (1, 2))
    lines = [("a", 1, two), ("a", 1, one), ("a", 1, None), ("a", 2, None), ("a", 2, None), ("a", None, two), ("a", None, two),
             ("b", 1, one), ("b", 2, one), ("b", 3, one.replace("{", "{\n\n", 1)), ("b", 4, "!"), ("b", 4, two)]
    folder = write_folder(spark, {"match_lines": (lines, LINES_DDL)})
    got = {(r.file_name, r.line_no): r.line for r in jobs.export_matches_jsonl(spark, folder).collect()}
    assert got == {("a", 1): one, ("a", None): two, ("b", 1): one, ("b", 2): one, ("b", 3): one.replace("{", "{  ", 1)}
