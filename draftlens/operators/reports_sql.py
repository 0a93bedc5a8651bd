"""Reference SQL (DuckDB) for the Task I-V reports, built on the champion CTEs."""

from __future__ import annotations

from draftlens.operators.counters_sql import CHAMPIONS_CTES
from draftlens.sources.corpus_sql import ITEM_FIELDS, ITEM_NAMES_CTE, json_int

_ITEMS = f"""
{ITEM_NAMES_CTE},
slots2 AS (
  SELECT championId, [item0, item1, item2, item3, item4, item5, item6][k + 1] AS itemId
  FROM item_parts, range(7) r(k)),
items AS (SELECT championId, itemId, count(*) AS pick FROM slots2 GROUP BY championId, itemId)"""


def _item_parts() -> str:
    cols = ",\n         ".join(
        [f"{json_int('u.p', '$.championId')} AS championId"]
        + [f"{json_int('u.p', '$.' + name)} AS {name}" for name in ITEM_FIELDS]
    )
    return f"""
item_parts AS (
  SELECT {cols}
  FROM valid v, unnest(CASE WHEN json_type(v.j, '$.participants') = 'ARRAY'
                            THEN CAST(json_extract(v.j, '$.participants') AS JSON[]) END) AS u(p))"""


BASE = f"WITH {CHAMPIONS_CTES}, {_item_parts()}, {_ITEMS}"

CHAMPION_WINS_SQL = f"{BASE}\nSELECT id, name, win FROM champions"
CHAMPION_PICKS_SQL = f"{BASE}\nSELECT id, name, pick FROM champions"
CHAMPION_BANS_SQL = f"{BASE}\nSELECT id, name, ban FROM champions"

CHAMPION_SYNERGY_SQL = f"""{BASE}
SELECT id, name, synergy FROM (
  SELECT id, name, (CAST(win AS DOUBLE) / NULLIF(CAST(duo AS DOUBLE), 0)) * 100 AS synergy FROM champions)
WHERE synergy < 100
"""

_TOTALS = """
totals AS (
  SELECT i.itemId, sum(c.win) AS wins, sum(i.pick) AS pick
  FROM items i FULL OUTER JOIN (SELECT id AS championId, win FROM champions) c ON i.championId = c.championId
  GROUP BY i.itemId)"""

ITEM_WINS_SQL = f"""{BASE}, {_TOTALS}
SELECT n.id, CAST(t.wins AS BIGINT) AS wins, n.name FROM totals t JOIN names n ON t.itemId = n.id
"""

ITEM_PICKS_SQL = f"""{BASE}, {_TOTALS}
SELECT n.id, CAST(t.pick AS BIGINT) AS pick, n.name FROM totals t JOIN names n ON t.itemId = n.id
"""

_JOINED = """
named AS (SELECT n.id, n.name, i.championId FROM items i JOIN names n ON i.itemId = n.id),
joined AS (
  SELECT s.id, s.name, c.name AS championName, c.win, c.duo, c.class1, c.class2
  FROM named s FULL OUTER JOIN champions c ON s.championId = c.id)"""

ITEM_CHAMPION_SYNERGY_CTES = f"""{BASE}, {_JOINED},
item_champion_synergy AS (
  SELECT id, name, championName, synergy FROM (
    SELECT id, name, championName,
           (CAST(sum(duo) AS DOUBLE) / NULLIF(CAST(sum(win) AS DOUBLE), 0)) * 100 AS synergy
    FROM joined GROUP BY id, name, championName)
  WHERE synergy < 100)"""

ITEM_CHAMPION_SYNERGY_SQL = f"""{ITEM_CHAMPION_SYNERGY_CTES}
SELECT id, name, championName, synergy FROM item_champion_synergy
"""

ITEM_CLASS_SYNERGY_SQL = f"""{BASE}, {_JOINED},
by_class AS (
  SELECT id, name, win, duo, class1 AS class FROM joined
  UNION ALL SELECT id, name, win, duo, class2 AS class FROM joined)
SELECT id, name, class, synergy FROM (
  SELECT id, name, class,
         (CAST(sum(duo) AS DOUBLE) / NULLIF(CAST(sum(win) AS DOUBLE), 0)) * 100 AS synergy
  FROM by_class GROUP BY id, name, class)
WHERE synergy < 100 AND id IS NOT NULL AND name IS NOT NULL AND class IS NOT NULL
"""

REPORT_LIMIT_SQL = f"""{BASE}
SELECT id, name, pick FROM champions ORDER BY id ASC NULLS FIRST, name ASC NULLS FIRST LIMIT 10
"""

# With its defaults (no name, no ids) the lookup matches no row.
CHAMPION_LOOKUP_SQL = f"""{BASE}
SELECT id, name, duo, pick, win, ban, class1, class2 FROM champions WHERE false
"""
