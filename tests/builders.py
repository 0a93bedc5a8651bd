"""Build small input tables for tests and write them as a data folder."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import SparkSession

from draftlens import workspace

T0 = dt.datetime(2026, 1, 1)


def participant(cid, name, role, items=(), **extra):
    p = {"championId": cid, "championName": name, "role": role}
    for k in range(7):
        p[f"item{k}"] = items[k] if k < len(items) else 0
    p.update(extra)
    return p


def match(game_id, participants, teams, **extra):
    m = {"gameId": game_id, "gameCreation": 1767225600000 + game_id * 1000, "queueId": 420,
         "participants": participants, "teams": teams}
    m.update(extra)
    return m


def team(team_id, win, bans):
    return {"teamId": team_id, "win": win, "bans": [{"championId": b, "pickTurn": i + 1} for i, b in enumerate(bans)]}


def champion_catalog_body(entries):
    """entries: list of (label, key, tags)."""
    return json.dumps({"type": "champion", "version": "x", "data": {
        label: {"id": label, "key": key, "name": label, "tags": tags} for label, key, tags in entries}})


def item_catalog_body(items):
    return json.dumps({"type": "item", "version": "x", "data": {str(k): {"name": v} for k, v in items.items()}})


def write_folder(spark: SparkSession, tables: dict[str, tuple[list, str]]) -> str:
    """Write each ``name: (rows, ddl)`` as ``<folder>/<name>.parquet``; return the folder."""
    folder = tempfile.mkdtemp(prefix="draftlens-data-")
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


LINES_DDL = "file_name string, line_no bigint, line string"
CATALOG_DDL = "version string, fetched_at timestamp, body string"
LEDGER_DDL = "file_name string, count int, ingested_at timestamp"
RESPONSES_DDL = "request_key string, attempt int, fetched_at timestamp, body string"
API_DDL = "stage string, request_key string, attempt int, fetched_at timestamp, body string"
KEYS_DDL = "file_name string, line_no bigint, line string"


def recorded_steps(monkeypatch) -> list[tuple[str, object]]:
    """A list that gets the purpose and the DataFrame of each table that jobs store from now on."""
    steps, store = [], workspace.materialize

    def recorded(df, purpose):
        steps.append((purpose, df))
        return store(df, purpose)

    monkeypatch.setattr(workspace, "materialize", recorded)
    return steps


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
