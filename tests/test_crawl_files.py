"""Match files on disk: only files that no earlier run combined are opened.

The files written here are made up for the test.
"""

from __future__ import annotations

import json
import tempfile
from urllib.parse import quote

from draftlens import workspace
from draftlens.plans import combine, crawl
from draftlens.sources import match_files


def put(folder, match_id, text):
    with open(f"{folder}/{quote(match_id, safe='')}.json", "w", encoding="utf-8") as f:
        f.write(text)


def envelope(game):
    return json.dumps({"metadata": {}, "info": {"gameId": game, "note": "é\nx"}}, indent=2)


def test_only_new_files_are_opened(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="draftlens-envelopes-")
    for match_id, game in [("BR1_1", 1), ("BR1/2 +%?", 2), ("BR1_3", "x"), ("old", 4)]:
        put(folder, match_id, envelope(game))
    put(folder, "bad", '{"status": {}}')
    ws = crawl.CrawlWorkspace(spark, workspace.run_dir(spark, "test-combine"))
    combined = spark.createDataFrame([("../match_data/old.json",)], "key string")
    opened, intact = [], combine.opened_files
    monkeypatch.setattr(combine, "opened_files", lambda s, paths: opened.extend(paths) or intact(s, paths))
    monkeypatch.setattr(combine, "FILES_PER_STEP", 2)

    def run():
        opened.clear()
        return sorted((tuple(r) for r in combine.combine_folder(ws, folder, combined).collect()), key=str), len(opened)

    first = [("BR1/2 +%?", "added", 2), ("BR1_1", "added", 1), ("BR1_3", "added", None), ("bad", "rejected", None), ("old", "known", None)]
    assert run() == (first, 4)
    put(folder, "late", envelope(9))
    known = [(m, "known" if s == "added" else s, None) for m, s, _ in first]
    assert run() == (sorted([*known, ("late", "added", 9)], key=str), 2)
    lines = [json.loads(r.line) for r in match_files.read_match_folder(spark, ws.corpus_folder()).collect()]
    assert sorted(lines, key=str) == sorted([{"gameId": g, "note": "é\nx"} for g in (1, 2, "x", 9)], key=str)
    sample = [json.loads(r.value)["gameId"] for r in spark.read.text(f"{ws.root}/sample.json").collect()]
    assert sorted(sample, key=str) == [1, 2, "x"]


def test_a_stored_match_is_never_replaced(spark):
    ws = crawl.CrawlWorkspace(spark, workspace.run_dir(spark, "test-store"))
    for body in ("first", "second"):
        ws.store_envelopes(spark.createDataFrame([("BR1_1", body)], "match_id string, body string"))
    assert [tuple(r) for r in ws.envelopes().collect()] == [("BR1_1", "first")]


def test_lines_survive_when_files_are_cut_anew(spark):
    folder = tempfile.mkdtemp(prefix="draftlens-cut-")
    with open(f"{folder}/a.jsonl", "w", encoding="utf-8") as f:
        f.writelines(f"line {i}\n" for i in range(500))
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
        lines = match_files.read_match_folder(spark, folder)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
        assert sorted((r.line_no, r.line) for r in lines.collect()) == [(i + 1, f"line {i}") for i in range(500)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
