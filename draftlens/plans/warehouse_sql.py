"""Reference SQL (DuckDB) for the warehouse jobs and the exports."""

from __future__ import annotations

from draftlens.operators.counters_sql import CHAMPIONS_CTES, CHAMPION_STATS_SQL, ITEM_COUNTS_SQL
from draftlens.sources.corpus_sql import IS_MATCH, ITEM_NAMES_CTE

BOOTSTRAP_WAREHOUSE_SQL = f"""
WITH {ITEM_NAMES_CTE}
SELECT id, name FROM names
"""

INGEST_MATCH_FILES_SQL = f"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM match_lines WHERE file_name <> 'sample.json')
SELECT file_name, CAST(count(*) FILTER (WHERE {IS_MATCH}) AS INTEGER) AS count
FROM lines WHERE file_name NOT IN (SELECT file_name FROM ingest_ledger)
GROUP BY file_name
"""

# Merging the files one batch at a time must give the one-batch tables.
MERGE_CHAMPION_COUNTERS_SQL = CHAMPION_STATS_SQL
MERGE_ITEM_COUNTS_SQL = ITEM_COUNTS_SQL

WAREHOUSE_TEXT_EXPORT_SQL = f"""
WITH {CHAMPIONS_CTES}
SELECT concat_ws(chr(1), coalesce(CAST(id AS VARCHAR), '\\N'), coalesce(name, '\\N'),
                 coalesce(CAST(duo AS VARCHAR), '\\N'), coalesce(CAST(pick AS VARCHAR), '\\N'),
                 coalesce(CAST(win AS VARCHAR), '\\N'), coalesce(CAST(ban AS VARCHAR), '\\N'),
                 coalesce(class1, '\\N'), coalesce(class2, '\\N')) AS line
FROM champions
"""

EXPORT_MATCHES_JSONL_SQL = f"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM match_lines WHERE file_name <> 'sample.json')
SELECT file_name, line_no, line FROM lines WHERE {IS_MATCH}
"""
