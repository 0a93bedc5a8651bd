"""Loading files from disk, repairs, stored reports and crawls in several runs.

The match files and responses here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from draftlens import jobs, workspace
from draftlens.plans import crawl, crawl_runs
from draftlens.plans.warehouse import Warehouse
from draftlens.schemas import ITEM_NAMES
from draftlens.sources import match_files
from tests.builders import (
    API_DDL,
    LINES_DDL,
    RESPONSES_DDL,
    champion_catalog_body,
    item_catalog_body,
    match,
    participant,
    physical_plan,
    team,
)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def game(n, champion=1):
    return json.dumps(match(n, [participant(champion, "Ash", "DUO", [10, 99])], [team(100, True, [2])]))


def new_warehouse(spark):
    wh = Warehouse(spark, workspace.run_dir(spark, "test-warehouse"), "t_" + uuid.uuid4().hex[:10])
    classes = spark.createDataFrame([(1, "Mage", None)], "id bigint, class1 string, class2 string")
    wh.create(classes, spark.createDataFrame([], ITEM_NAMES))
    return wh, classes


def test_line_numbers_do_not_depend_on_how_files_are_cut(spark):
    folder = tempfile.mkdtemp(prefix="draftlens-files-")
    texts = {"a/one+two 3.jsonl": [f"line {i}" * (i % 5) for i in range(200)], "b.jsonl": ["x\r", "", "é"]}
    for name, lines in texts.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
    expected = sorted((n, i + 1, line) for n, lines in texts.items() for i, line in enumerate(lines))
    for size in ("64", "1000", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            got = match_files.read_match_folder(spark, folder).collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert sorted(map(tuple, got)) == expected


def test_text_is_not_shuffled_to_number_lines(spark):
    folder = tempfile.mkdtemp(prefix="draftlens-files-")
    with open(f"{folder}/a.jsonl", "w", encoding="utf-8") as f:
        f.write("x\ny\n")
    assert "Exchange hashpartitioning" not in physical_plan(match_files.read_match_folder(spark, folder))


def test_from_files_on_disk_to_item_counts(spark):
    folder = tempfile.mkdtemp(prefix="draftlens-load-")
    os.mkdir(f"{folder}/matches")
    for name, text in {
        "matches/a.jsonl": f"{game(1)}\n\n{game(2)}\n",
        "matches/b.jsonl": f'{game(3)}\n{{"status": {{}}}}\n',
        "champions.json": champion_catalog_body([("Ash", "1", ["Mage"])]),
        "items.json": item_catalog_body({10: " Sword "}),
    }.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    got = jobs.load_match_folder(spark, f"{folder}/matches", f"{folder}/champions.json", f"{folder}/items.json")
    assert rows(got) == sorted([(1, 0, 15, None), (1, 10, 3, " Sword "), (1, 99, 3, None)], key=repr)


def test_replaced_files_lose_their_old_counters(spark):
    wh, classes = new_warehouse(spark)
    wh.merge(spark.createDataFrame([("a", 1, game(1)), ("b", 1, game(2))], LINES_DDL), classes)
    assert wh.read("items").agg(F.sum("pick")).first()[0] == 14
    wh.merge(spark.createDataFrame([("b", 1, "no match any more")], LINES_DDL), classes)
    assert wh.read("items").agg(F.sum("pick")).first()[0] == 7


def test_ingest_reads_new_counters_once(spark, monkeypatch):
    wh, classes = new_warehouse(spark)
    sources, store = {}, Warehouse._store

    def recorded(self, run, name, table):
        sources[name] = table.inputFiles()
        store(self, run, name, table)

    monkeypatch.setattr(Warehouse, "_store", recorded)
    lines = [("a", 1, game(1)), ("a", 1, game(1)), ("b", 1, "no match"), ("b", 2, None), (None, 1, game(2)), ("sample.json", 1, game(1))]
    wh.ingest(spark.createDataFrame(lines, LINES_DDL), classes, workspace.run_dir(spark, "test-ingest"))
    assert {name for name, files in sources.items() if any("/deltas/" in f for f in files)} == {"totals"}
    assert sorted(r.batch for r in wh.read("batches").collect()) == ["a", "b"]
    assert rows(wh.read("config")) == [("a", 1), ("b", 0)]
    assert wh.read("items").agg(F.sum("pick")).first()[0] == 7


@pytest.mark.parametrize("failing", [None, "_write_deltas", "_tables", "_publish"])
def test_repair(spark, monkeypatch, failing):
    wh, classes = new_warehouse(spark)
    wh.merge(spark.createDataFrame([("gone", 1, game(9)), ("grown", 1, game(1))], LINES_DDL), classes)
    ledger = [("gone", 1), ("grown", 1), ("same", 1), ("twice", 1), ("twice", 1), ("sample.json", 1)]
    wh.record(spark.createDataFrame(ledger, "file_name string, count int"))
    lines = [("grown", 1, game(1)), ("grown", 2, game(2)), ("grown", 2, game(2)), ("same", 1, game(3)), ("same", 2, "{"),
             ("twice", 1, game(4)), ("sample.json", 1, game(1)), ("new", 1, game(5))]
    lines = spark.createDataFrame(lines, LINES_DDL)
    if failing:
        def broken(*args, **kwargs):
            raise RuntimeError("simulated failure")

        before = rows(wh.read("config")), rows(wh.read("items"))
        monkeypatch.setattr(Warehouse, failing, broken)
        with pytest.raises(RuntimeError):
            wh.repair(lines, classes, workspace.run_dir(spark, "test-repair"))
        monkeypatch.undo()
        assert (rows(wh.read("config")), rows(wh.read("items"))) == before
    found = wh.repair(lines, classes, workspace.run_dir(spark, "test-repair"))
    assert rows(found) == [("gone", 1, 0, "dropped"), ("grown", 1, 2, "recounted"), ("same", 1, 1, "kept"),
                           ("sample.json", 1, 1, "dropped"), ("twice", 2, 1, "recounted")]
    assert rows(wh.read("config")) == [("grown", 2), ("same", 1), ("twice", 1)]
    assert wh.read("items").agg(F.sum("pick")).first()[0] == 4 * 7
    assert rows(wh.quarantine()) == [("same", 2, "malformed", "{")]
    again = wh.repair(lines, classes, workspace.run_dir(spark, "test-repair"))
    assert {r.action for r in again.collect()} == {"kept"}


def test_stored_reports_equal_the_corpus_reports(spark, tiny):
    got = jobs.warehouse_reports(spark, tiny)
    for name, value, detail in [("champion_wins", "win", None), ("champion_bans", "ban", None), ("item_wins", "wins", None),
                                ("item_class_synergy", "synergy", "class"), ("suggested_items", "synergy", "championName")]:
        report = getattr(jobs, name)(spark, tiny)
        expected = report.select("id", "name", F.col(detail) if detail else F.lit(None), F.col(value).cast("double"))
        assert rows(got.where(F.col("report") == name).drop("report")) == rows(expected)


def test_crawl_goes_on_from_earlier_runs(spark):
    def at(month):
        return dt.datetime(2026, month, 15, tzinfo=dt.timezone.utc)

    ladder = json.dumps({"tier": "GOLD", "entries": [{"summonerName": "Ann"}, {"summonerName": "Bo"}]})
    busy = json.dumps({"status": {"status_code": 429}})
    api = spark.createDataFrame([
        ("ladder", "l", 1, at(1), ladder),
        ("summoner", "Ann", 1, at(1), json.dumps({"puuid": "pa"})),
        ("summoner", "Bo", 1, at(1), busy),
        ("summoner", "Bo", 2, at(3), json.dumps({"puuid": "pb"})),
        ("match_ids", "pa", 2, at(1), json.dumps(["M1", "M2"])),
        ("match_ids", "pa", 1, at(2), json.dumps(["M9"])),
        ("match_ids", "pb", 1, at(2), json.dumps(["M2", "M3"])),
    ], API_DDL)

    def payload(n):
        return json.dumps({"info": {"gameId": n}})

    responses = spark.createDataFrame([
        ("M1", 2, at(1), payload(1)), ("M1", 1, at(2), payload(7)), ("M2", 1, at(2), busy), ("M3", 1, at(2), payload(3)),
        ("M8", 1, at(3), payload(8)), (None, 1, at(1), payload(5)),
    ], RESPONSES_DDL)
    ws = crawl.CrawlWorkspace(spark, workspace.run_dir(spark, "test-crawl"))
    jan, feb, mar = (dt.date(2026, m, 1) for m in (1, 2, 3))
    expected = sorted([("M1", jan, jan, 2), ("M2", jan, None, None), ("M3", mar, feb, 1), ("M8", None, mar, 1)], key=repr)
    for _ in range(2):
        assert rows(crawl_runs.crawl_in_runs(ws, api, responses)) == expected
        assert rows(ws.keys("names", "read_names")) == [("Ann",), ("Bo",)]
        assert rows(ws.keys("match", "read_match")) == [("M1",), ("M3",), ("M8",)]
        corpus = match_files.read_match_folder(spark, ws.corpus_folder())
        assert rows(corpus.select("line")) == [('{"gameId":1}',), ('{"gameId":3}',), ('{"gameId":8}',)]
