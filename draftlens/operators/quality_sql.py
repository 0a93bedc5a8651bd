"""Reference SQL (DuckDB) for the data-quality checks and the role mix."""

from __future__ import annotations

from draftlens.operators.counters_sql import PICK_FIELDS
from draftlens.sources.corpus_sql import (
    BANS_CTE,
    CHAMPION_CLASSES_CTE,
    IS_MATCH,
    ITEM_FIELDS,
    ITEM_NAMES_CTE,
    SLOTS_CTE,
    corpus_ctes,
    json_int,
    participants_cte,
)

ROLE_MIX_SQL = f"""
WITH {corpus_ctes(False)}, {participants_cte(PICK_FIELDS)},
per_role AS (SELECT championId, role, count(*) AS picks FROM parts WHERE championId IS NOT NULL
             GROUP BY championId, role)
SELECT championId, role, picks, CAST(picks AS DOUBLE) / sum(picks) OVER (PARTITION BY championId) AS share
FROM per_role
"""

DUPLICATE_MATCH_LINES_SQL = f"""
WITH {corpus_ctes(True)}
SELECT {json_int('j', '$.gameId')} AS game_id, count(*) AS copies, list_sort(list(DISTINCT file_name)) AS files
FROM valid GROUP BY 1 HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = f"""
WITH {corpus_ctes(True)},
dated AS (
  SELECT file_name, line_no, {json_int('j', '$.gameId')} AS game_id,
         CAST(make_timestamp_ms({json_int('j', '$.gameCreation')}) AS DATE) AS game_date,
         TRY_CAST(regexp_extract(file_name, '^matches/(\\d{{4}}-\\d{{2}}-\\d{{2}})/', 1) AS DATE) AS file_date
  FROM valid WHERE regexp_matches(file_name, '^matches/\\d{{4}}-\\d{{2}}-\\d{{2}}/'))
SELECT file_name, line_no, game_id, game_date, file_date, CAST(date_diff('day', game_date, file_date) AS INTEGER) AS days_late
FROM dated WHERE date_diff('day', game_date, file_date) > 30
"""

UNCATALOGUED_CHAMPIONS_SQL = f"""
WITH {corpus_ctes(False)}, {participants_cte(PICK_FIELDS)}, {BANS_CTE}, {CHAMPION_CLASSES_CTE},
p AS (SELECT championId AS id, list_sort(list(DISTINCT championName) FILTER (WHERE championName IS NOT NULL)) AS names,
             count(*) AS picks FROM parts WHERE championId IS NOT NULL GROUP BY championId),
b AS (SELECT championId AS id, count(*) AS bans FROM bans WHERE championId > 0 GROUP BY championId),
ids AS (SELECT coalesce(p.id, b.id) AS id, p.names, p.picks, b.bans FROM p FULL OUTER JOIN b ON p.id = b.id)
SELECT id, coalesce(names, []) AS names, CAST(coalesce(picks, 0) AS BIGINT) AS picks,
       CAST(coalesce(bans, 0) AS BIGINT) AS bans
FROM ids WHERE id NOT IN (SELECT id FROM classes)
"""

UNKNOWN_ITEMS_SQL = f"""
WITH {corpus_ctes(False)}, {participants_cte({"championId": "int", **ITEM_FIELDS})}, {SLOTS_CTE}, {ITEM_NAMES_CTE}
SELECT itemId, count(*) AS slots, count(DISTINCT championId) AS champions
FROM slots WHERE itemId IS NOT NULL AND itemId <> 0 AND itemId NOT IN (SELECT id FROM names)
GROUP BY itemId
"""

LEDGER_AUDIT_SQL = f"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM match_lines),
current AS (SELECT file_name, count(*) FILTER (WHERE {IS_MATCH}) AS n FROM lines GROUP BY file_name),
per_file AS (
  SELECT file_name, count(*) AS times, arg_max(count, (ingested_at, count)) AS recorded
  FROM ingest_ledger GROUP BY file_name)
SELECT f.file_name, f.times, CAST(f.recorded AS INTEGER) AS recorded, CAST(coalesce(c.n, 0) AS BIGINT) AS current,
       c.file_name IS NULL AS missing
FROM per_file f LEFT JOIN current c ON f.file_name = c.file_name
"""

MATCH_TOTAL_SQL = "SELECT CAST(sum(count) AS BIGINT) AS total FROM ingest_ledger"
