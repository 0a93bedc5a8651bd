"""Reference SQL (DuckDB) for the catalog jobs."""

from __future__ import annotations

_TRIM = "regexp_replace({x}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"

_ENTRIES = f"""
raw AS (
  SELECT version, fetched_at, e.key AS label, e.value AS v
  FROM champion_catalog, unnest(map_entries(CAST(json_extract(body, '$.data') AS MAP(VARCHAR, JSON)))) u(e)),
entries AS (
  SELECT version, fetched_at, label,
         CAST({_TRIM.format(x="json_extract_string(v, '$.key')")} AS BIGINT) AS id,
         CAST(json_extract(v, '$.tags') AS VARCHAR[])[1] AS class1,
         CAST(json_extract(v, '$.tags') AS VARCHAR[])[2] AS class2
  FROM raw WHERE regexp_matches({_TRIM.format(x="json_extract_string(v, '$.key')")}, '^[+-]?[0-9]+$'))"""

CHAMPION_CATALOG_ENTRIES_SQL = f"""
WITH {_ENTRIES}
SELECT version, label, id, class1, class2 FROM entries
"""

ITEM_CATALOG_ENTRIES_SQL = f"""
WITH raw AS (
  SELECT version, e.key AS k, json_extract_string(e.value, '$.name') AS name
  FROM item_catalog, unnest(map_entries(CAST(json_extract(body, '$.data') AS MAP(VARCHAR, JSON)))) u(e))
SELECT version, CAST({_TRIM.format(x="k")} AS BIGINT) AS id, name FROM raw
WHERE regexp_matches({_TRIM.format(x="k")}, '^[+-]?[0-9]+$')
"""

CATALOG_CLASS_CHANGES_SQL = f"""
WITH {_ENTRIES},
versions AS (SELECT version, lag(version) OVER (ORDER BY fetched_at, version) AS prev_version FROM champion_catalog),
cur AS (SELECT e.*, v.prev_version FROM entries e JOIN versions v ON e.version = v.version
        WHERE v.prev_version IS NOT NULL)
SELECT c.id, c.version, c.prev_version, c.class1, c.class2, p.class1 AS prev_class1, p.class2 AS prev_class2,
       p.id IS NULL AS appeared
FROM cur c LEFT JOIN entries p ON p.version = c.prev_version AND p.id = c.id
WHERE p.id IS NULL OR c.class1 IS DISTINCT FROM p.class1 OR c.class2 IS DISTINCT FROM p.class2
"""
