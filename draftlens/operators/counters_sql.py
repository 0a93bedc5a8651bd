"""Reference SQL (DuckDB) for flattening and the champion and item counters."""

from __future__ import annotations

from draftlens.sources.corpus_sql import (
    BANS_CTE,
    CHAMPION_CLASSES_CTE,
    ITEM_FIELDS,
    SLOTS_CTE,
    corpus_ctes,
    participants_cte,
)

PICK_FIELDS = {"championId": "int", "championName": "str", "role": "str"}

FLATTEN_PARTICIPANTS_SQL = f"""
WITH {corpus_ctes(False)}, {participants_cte(PICK_FIELDS)}
SELECT file_name, line_no, slot, championId, championName, role FROM parts
"""

FLATTEN_BANS_SQL = f"""
WITH {corpus_ctes(False)}, {BANS_CTE}
SELECT file_name, line_no, team, turn, championId, win FROM bans
"""

ITEM_SLOT_ROWS_SQL = f"""
WITH {corpus_ctes(False)}, {participants_cte({"championId": "int", **ITEM_FIELDS})}, {SLOTS_CTE}
SELECT file_name, line_no, slot, item_slot, championId, itemId FROM slots
"""

_PICKS = """
picks AS (
  SELECT championId AS id, championName AS name,
         count(*) FILTER (WHERE role = 'DUO') AS duo, count(*) AS pick
  FROM parts GROUP BY championId, championName)"""

_BAN_COUNTS = """
ban_counts AS (
  SELECT championId AS id, count(*) FILTER (WHERE win) AS win, count(*) AS ban
  FROM bans WHERE championId > 0 GROUP BY championId)"""

PICK_COUNTS_SQL = f"""
WITH {corpus_ctes(False)}, {participants_cte(PICK_FIELDS)}, {_PICKS}
SELECT id, name, CAST(duo AS BIGINT) AS duo, CAST(pick AS BIGINT) AS pick FROM picks
"""

BAN_COUNTS_SQL = f"""
WITH {corpus_ctes(False)}, {BANS_CTE}, {_BAN_COUNTS}
SELECT id, CAST(win AS BIGINT) AS win, CAST(ban AS BIGINT) AS ban FROM ban_counts
"""

ITEM_COUNTS_SQL = f"""
WITH {corpus_ctes(False)}, {participants_cte({"championId": "int", **ITEM_FIELDS})}, {SLOTS_CTE}
SELECT championId, itemId, CAST(count(*) AS BIGINT) AS pick FROM slots GROUP BY championId, itemId
"""

# CTE ``champions``: the champion counter table, for reuse by the report SQL.
CHAMPIONS_CTES = f"""
{corpus_ctes(False)}, {participants_cte(PICK_FIELDS)}, {BANS_CTE}, {_PICKS}, {_BAN_COUNTS},
{CHAMPION_CLASSES_CTE},
counters AS (
  SELECT coalesce(coalesce(p.id, b.id), 0) AS id, p.name,
         coalesce(p.duo, 0) AS duo, coalesce(p.pick, 0) AS pick,
         coalesce(b.win, 0) AS win, coalesce(b.ban, 0) AS ban
  FROM picks p FULL OUTER JOIN ban_counts b ON p.id = b.id),
champions AS (
  SELECT CAST(coalesce(c.id, k.id) AS BIGINT) AS id, c.name,
         CAST(c.duo AS BIGINT) AS duo, CAST(c.pick AS BIGINT) AS pick,
         CAST(c.win AS BIGINT) AS win, CAST(c.ban AS BIGINT) AS ban, k.class1, k.class2
  FROM counters c FULL OUTER JOIN classes k ON c.id = k.id)"""

CHAMPION_STATS_SQL = f"""
WITH {CHAMPIONS_CTES}
SELECT id, name, duo, pick, win, ban, class1, class2 FROM champions
"""
