"""Reference SQL for the corpus jobs, written for DuckDB over the input tables.

These queries state what the Spark jobs compute in plain SQL over views named
like the tables (``match_lines``, ``champion_catalog``, ...). The tests run
them on DuckDB and compare rows with the Spark results. The fragments below
are shared by the SQL of several modules; each constant is one complete query.
"""

from __future__ import annotations


def json_int(doc: str, path: str) -> str:
    """SQL for the integer at ``path`` of JSON ``doc``; NULL when absent or not an integer."""
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string({doc}, '{path}') AS BIGINT) END"
    )


def json_bool(doc: str, path: str) -> str:
    """SQL for the boolean at ``path``; NULL when absent or not a boolean."""
    return f"CASE WHEN json_type({doc}, '{path}') = 'BOOLEAN' THEN CAST(json_extract({doc}, '{path}') AS BOOLEAN) END"


def json_str(doc: str, path: str) -> str:
    """SQL for the value at ``path`` as text (strings unquoted, other values as JSON text)."""
    return f"CASE WHEN json_type({doc}, '{path}') <> 'NULL' THEN json_extract_string({doc}, '{path}') END"


def json_array(doc: str, path: str) -> str:
    """SQL for the array at ``path`` as a list of JSON values; NULL when not an array."""
    return f"CASE WHEN json_type({doc}, '{path}') = 'ARRAY' THEN CAST(json_extract({doc}, '{path}') AS JSON[]) END"


# A line is a match when it is a JSON object with an integer gameId that fits a bigint.
IS_MATCH = (
    "CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' "
    f"AND ({json_int('line', '$.gameId')}) IS NOT NULL ELSE false END"
)

REASON = (
    "CASE WHEN regexp_matches(line, '^[\\s\\p{Z}\\x{85}]*$') THEN 'blank' "
    f"WHEN {IS_MATCH} THEN NULL "
    "WHEN NOT json_valid(line) THEN 'malformed' ELSE 'not_a_match' END"
)


def corpus_ctes(include_sample: bool) -> str:
    """CTEs ``lines`` (distinct rows) and ``valid`` (``file_name, line_no, j``, one per line)."""
    where = "" if include_sample else "WHERE file_name <> 'sample.json'"
    return f"""
lines AS (SELECT DISTINCT file_name, line_no, line FROM match_lines {where}),
valid AS (SELECT file_name, line_no, CAST(line AS JSON) AS j FROM lines WHERE {IS_MATCH})"""


def participants_cte(fields: dict[str, str]) -> str:
    """CTE ``parts``: ``file_name, line_no, slot`` and the named fields, by SQL kind."""
    makers = {"int": json_int, "str": json_str, "bool": json_bool}
    cols = ",\n       ".join(f"{makers[kind]('u.p', '$.' + name)} AS {name}" for name, kind in fields.items())
    return f"""
parts AS (
  SELECT v.file_name, v.line_no, CAST(u.i AS INTEGER) AS slot,
       {cols}
  FROM valid v, unnest({json_array('v.j', '$.participants')}) WITH ORDINALITY AS u(p, i))"""


BANS_CTE = f"""
teams AS (
  SELECT v.file_name, v.line_no, CAST(t.i AS INTEGER) AS team, t.x AS t
  FROM valid v, unnest({json_array('v.j', '$.teams')}) WITH ORDINALITY AS t(x, i)),
bans AS (
  SELECT tm.file_name, tm.line_no, tm.team, CAST(b.i AS INTEGER) AS turn,
         {json_int('b.x', '$.championId')} AS championId,
         {json_bool('tm.t', '$.win')} AS win
  FROM teams tm, unnest({json_array('tm.t', '$.bans')}) WITH ORDINALITY AS b(x, i))"""

ITEM_FIELDS = {f"item{k}": "int" for k in range(7)}

SLOTS_CTE = """
slots AS (
  SELECT file_name, line_no, slot, CAST(k AS INTEGER) AS item_slot, championId,
         [item0, item1, item2, item3, item4, item5, item6][k + 1] AS itemId
  FROM parts, range(7) r(k))"""

CHAMPION_CLASSES_CTE = """
latest_champion_catalog AS (
  SELECT body FROM champion_catalog ORDER BY fetched_at DESC, version DESC LIMIT 1),
champion_entries AS (
  SELECT e.key AS label, e.value AS v
  FROM latest_champion_catalog, unnest(map_entries(CAST(json_extract(body, '$.data') AS MAP(VARCHAR, JSON)))) u(e)),
classes AS (
  SELECT CAST(regexp_replace(json_extract_string(v, '$.key'), '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS BIGINT) AS id,
         CAST(json_extract(v, '$.tags') AS VARCHAR[])[1] AS class1,
         CAST(json_extract(v, '$.tags') AS VARCHAR[])[2] AS class2
  FROM champion_entries
  WHERE regexp_matches(regexp_replace(json_extract_string(v, '$.key'), '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$'))"""

ITEM_NAMES_CTE = """
latest_item_catalog AS (
  SELECT body FROM item_catalog ORDER BY fetched_at DESC, version DESC LIMIT 1),
names AS (
  SELECT CAST(e.key AS BIGINT) AS id, json_extract_string(e.value, '$.name') AS name
  FROM latest_item_catalog, unnest(map_entries(CAST(json_extract(body, '$.data') AS MAP(VARCHAR, JSON)))) u(e)
  WHERE regexp_matches(regexp_replace(e.key, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$'))"""

SCAN_MATCHES_SQL = f"""
WITH {corpus_ctes(True)}
SELECT file_name, line_no, {json_int('j', '$.gameId')} AS game_id,
       make_timestamp_ms({json_int('j', '$.gameCreation')}) AS game_creation,
       CAST({json_int('j', '$.queueId')} AS INTEGER) AS queue_id,
       CAST(len({json_array('j', '$.participants')}) AS INTEGER) AS participants,
       CAST(len({json_array('j', '$.teams')}) AS INTEGER) AS teams
FROM valid
"""

MATCH_COUNT_PER_FILE_SQL = f"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM match_lines),
marked AS (
  SELECT file_name, line_no, {IS_MATCH} AS ok,
         CASE WHEN {IS_MATCH} THEN coalesce(len({json_array('line', '$.participants')}), 0) = 0 ELSE false END AS empty
  FROM lines)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE ok) AS matches,
       count(*) FILTER (WHERE NOT ok) AS rejected, count(*) FILTER (WHERE ok AND empty) AS empty_matches
FROM marked GROUP BY file_name
"""
