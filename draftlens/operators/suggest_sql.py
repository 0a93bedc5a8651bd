"""Reference SQL (DuckDB) for best items and the seeded Task V draw."""

from __future__ import annotations

from draftlens.operators.reports_sql import ITEM_CHAMPION_SYNERGY_CTES

_BEST = """
best AS (
  SELECT id, name, championName, synergy FROM (
    SELECT *, row_number() OVER (PARTITION BY championName
                                 ORDER BY synergy DESC, id ASC NULLS LAST) AS rn
    FROM item_champion_synergy)
  WHERE rn = 1)"""

BEST_ITEM_PER_CHAMPION_SQL = f"""{ITEM_CHAMPION_SYNERGY_CTES}, {_BEST}
SELECT id, name, championName, synergy FROM best
"""

_ELIGIBLE = """
eligible AS (
  SELECT * FROM champions
  WHERE id IS NOT NULL AND name IS NOT NULL AND duo IS NOT NULL AND pick IS NOT NULL
    AND win IS NOT NULL AND ban IS NOT NULL AND class1 IS NOT NULL AND class2 IS NOT NULL
    AND name IN (SELECT championName FROM item_champion_synergy WHERE championName IS NOT NULL))"""

RECOMMENDABLE_CHAMPIONS_SQL = f"""{ITEM_CHAMPION_SYNERGY_CTES}, {_ELIGIBLE}
SELECT id, name, duo, pick, win, ban, class1, class2 FROM eligible
"""

_DRAWN = """
keyed AS (SELECT *, md5('42:' || CAST(id AS VARCHAR)) AS draw FROM eligible),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY class1, class2 ORDER BY draw, id, name) AS rn FROM keyed)
  WHERE rn = 1),
drawn AS (SELECT id FROM firsts ORDER BY draw, id, name LIMIT 4),
chosen AS (SELECT * FROM eligible WHERE id IN (SELECT id FROM drawn))"""

SUGGESTED_CHAMPIONS_SQL = f"""{ITEM_CHAMPION_SYNERGY_CTES}, {_ELIGIBLE}, {_DRAWN}
SELECT id, name, duo, pick, win, ban, class1, class2 FROM chosen
"""

SUGGESTED_ITEMS_SQL = f"""{ITEM_CHAMPION_SYNERGY_CTES}, {_ELIGIBLE}, {_DRAWN}, {_BEST}
SELECT id, name, championName, synergy FROM best WHERE championName IN (SELECT name FROM chosen)
"""
