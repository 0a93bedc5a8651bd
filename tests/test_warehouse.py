"""Warehouse laws: any batching equals one batch, replays change nothing, failed runs repair.

The match files here are made up for the test.
"""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F

from draftlens import jobs, workspace
from draftlens.plans.warehouse import Warehouse, WarehouseExists
from draftlens.sources import text_io
from draftlens.schemas import CHAMPIONS
from tests.builders import (
    CATALOG_DDL,
    LEDGER_DDL,
    LINES_DDL,
    T0,
    champion_catalog_body,
    item_catalog_body,
    match,
    participant,
    team,
    write_folder,
)

# Champion 2 is banned but not picked in match 2, and id 7 carries two names:
# the two cases that break a naive merge of the champion table.
MATCHES = [
    match(1, [participant(1, "Ash", "DUO", [10, 20]), participant(7, "Elm", "SOLO", [10]),
              participant(7, "Elder", "DUO", [20])], [team(100, True, [3, 7]), team(200, False, [2])]),
    match(2, [participant(1, "Ash", "SOLO", [20, 20])], [team(100, True, [2]), team(200, False, [7])]),
    match(3, [participant(2, "Birch", "DUO", [20]), participant(7, "Elm", None, [])],
          [team(100, None, [1]), team(200, True, [-1])]),
]


@pytest.fixture(scope="module")
def folder(spark):
    lines = [(f"matches/2026-01-0{i + 1}/export-000-000.jsonl", 1, json.dumps(m)) for i, m in enumerate(MATCHES)]
    lines += [("matches/2026-01-01/export-000-000.jsonl", 2, "{not json"),
              ("matches/2026-01-02/export-000-000.jsonl", 1, json.dumps(MATCHES[1]))]
    lines += [("sample.json", 1, json.dumps(MATCHES[0]))]
    champs = champion_catalog_body([("Ash", "1", ["Mage", "Tank"]), ("Birch", "2", ["Tank"]),
                                    ("Elm", "7", ["Fighter", "Mage"])])
    items = item_catalog_body({10: "Sword", 20: "Shield"})
    ledger = [("matches/2026-01-01/export-000-000.jsonl", 1, T0)]
    return write_folder(spark, {
        "match_lines": (lines, LINES_DDL),
        "champion_catalog": ([("1", T0, champs)], CATALOG_DDL),
        "item_catalog": ([("1", T0, items)], CATALOG_DDL),
        "ingest_ledger": (ledger, LEDGER_DDL),
    })


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def new_warehouse(spark):
    root = workspace.run_dir(spark, "test-warehouse")
    return Warehouse(spark, root, "t_" + uuid.uuid4().hex[:10])


def classes(spark, folder):
    return jobs._classes(spark, folder)


def test_every_batching_equals_one_batch(spark, folder):
    expected_champs = rows(jobs.champion_stats(spark, folder))
    expected_items = rows(jobs.item_counts(spark, folder))
    lines = jobs._lines(spark, folder).where(F.col("file_name") != "sample.json")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    for groups in ([files], [[f] for f in files], [[files[2]], [files[0], files[1]]]):
        wh = new_warehouse(spark)
        wh.create(classes(spark, folder), jobs._item_names(spark, folder))
        for group in groups:
            wh.merge(lines.where(F.col("file_name").isin(group)), classes(spark, folder))
        assert rows(wh.read("champions")) == expected_champs
        assert rows(wh.read("items")) == expected_items
        wh.merge(lines.where(F.col("file_name") == files[0]), classes(spark, folder))
        assert rows(wh.read("champions")) == expected_champs


def test_ingest_skips_ledger_files_and_is_idempotent(spark, folder):
    wh = new_warehouse(spark)
    wh.create(classes(spark, folder), jobs._item_names(spark, folder))
    lines = jobs._lines(spark, folder)
    wh.restore(lines, jobs.read_table(spark, folder, "ingest_ledger"))
    added = wh.ingest(lines, classes(spark, folder), workspace.run_dir(spark, "test-ingest"))
    assert rows(added) == [("matches/2026-01-02/export-000-000.jsonl", 1),
                           ("matches/2026-01-03/export-000-000.jsonl", 1)]
    assert rows(wh.read("champions")) == rows(jobs.champion_stats(spark, folder))
    again = wh.ingest(lines, classes(spark, folder), workspace.run_dir(spark, "test-ingest"))
    assert again.count() == 0
    assert rows(wh.read("champions")) == rows(jobs.champion_stats(spark, folder))
    assert rows(wh.read("config").groupBy("file_name").count().select("count").distinct()) == [(1,)]


@pytest.mark.parametrize("failing", ["_write_deltas", "_add", "_tables", "_store", "_publish"])
def test_readers_see_the_old_state_during_and_after_a_failed_run(spark, folder, monkeypatch, failing):
    wh = new_warehouse(spark)
    wh.create(classes(spark, folder), jobs._item_names(spark, folder))
    lines = jobs._lines(spark, folder)
    wh.restore(lines, jobs.read_table(spark, folder, "ingest_ledger"))
    tables = ["config", "champions", "items", "items_names"]

    def state():
        return [rows(spark.table(f"`{wh.database}`.{t}")) for t in tables], [rows(wh.read(t)) for t in tables]

    before, seen, intact = state(), [], getattr(Warehouse, failing)

    def broken(self, *args, **kwargs):
        seen.append(state())
        if failing == "_store" and len(seen) < 3:
            return intact(self, *args, **kwargs)  # fails when some tables are written
        raise RuntimeError("simulated failure")

    monkeypatch.setattr(Warehouse, failing, broken)
    with pytest.raises(RuntimeError):
        wh.ingest(lines, classes(spark, folder), workspace.run_dir(spark, "test-ingest"))
    monkeypatch.undo()
    assert seen and all(s == before for s in [*seen, state()])
    wh.ingest(lines, classes(spark, folder), workspace.run_dir(spark, "test-ingest"))
    assert rows(wh.read("champions")) == rows(jobs.champion_stats(spark, folder))
    assert rows(wh.read("items")) == rows(jobs.item_counts(spark, folder))
    assert state()[0] == state()[1]


def test_a_merge_reads_no_counters_of_other_files(spark, folder, monkeypatch):
    wh = new_warehouse(spark)
    wh.create(classes(spark, folder), jobs._item_names(spark, folder))
    lines = jobs._lines(spark, folder).where(F.col("file_name") != "sample.json")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    read, intact = [], Warehouse._deltas
    monkeypatch.setattr(Warehouse, "_deltas", lambda self, runs: read.append(len(runs)) or intact(self, runs))
    for file in [*files, files[1]]:
        wh.merge(lines.where(F.col("file_name") == file), classes(spark, folder))
    assert read == [1, 1, 1, 1, 1]  # each run's own, and for the last one those it replaces
    assert rows(wh.read("champions")) == rows(jobs.champion_stats(spark, folder))


def test_bootstrap_refuses_existing_tables(spark, folder):
    wh = new_warehouse(spark)
    wh.create(classes(spark, folder), jobs._item_names(spark, folder))
    before = rows(wh.read("champions"))
    with pytest.raises(WarehouseExists):
        wh.create(classes(spark, folder), jobs._item_names(spark, folder))
    assert rows(wh.read("champions")) == before
    assert all(r[1] is None and r[2] is None for r in before)


def test_text_export_round_trip(spark, folder):
    source = jobs.champion_stats(spark, folder)
    path = workspace.run_dir(spark, "test-text")
    text_io.write_delimited(source, path)
    assert rows(text_io.read_delimited(spark, path, CHAMPIONS)) == rows(source)


def test_jsonl_export_round_trip(spark, sf001):
    out = jobs.export_matches_jsonl(spark, sf001)
    from draftlens.sources import corpus

    expected = corpus.accepted_lines(jobs._lines(spark, sf001)).select("file_name", "line_no", "line")
    assert rows(out) == rows(expected)
