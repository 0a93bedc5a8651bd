"""Reference SQL (DuckDB) for response handling, key lists and the crawl stages."""

from __future__ import annotations

from draftlens.sources.corpus_sql import IS_MATCH, corpus_ctes, json_int

_RESPONSES = f"""
responses AS (
  SELECT stage, request_key, attempt, fetched_at, body FROM api_responses
  UNION ALL SELECT 'match', request_key, attempt, fetched_at, body FROM match_responses),
classified AS (
  SELECT *, NOT failed AS ok, CASE WHEN failed THEN CAST({json_int('body', '$.status.status_code')} AS INTEGER) END AS status_code
  FROM (SELECT *, CASE WHEN NOT json_valid(body) THEN true
                       WHEN json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'status') THEN true
                       WHEN stage = 'match_ids' AND json_type(body) = 'OBJECT' THEN true
                       ELSE false END AS failed
        FROM responses))"""

SPLIT_ERROR_RESPONSES_SQL = f"""
WITH {_RESPONSES}
SELECT stage, status_code, count(*) AS rows FROM classified GROUP BY stage, status_code
"""

RETRY_BACKLOG_SQL = f"""
WITH {_RESPONSES}
SELECT stage, request_key, count(*) AS attempts,
       arg_max(status_code, (attempt, fetched_at)) AS last_status, max(fetched_at) AS last_fetched_at
FROM classified GROUP BY stage, request_key HAVING count(*) FILTER (WHERE ok) = 0
"""

_KEYS = """
keys AS (
  SELECT file_name, line_no, regexp_replace(line, '[\\s\\p{Z}\\x{85}]+$', '') AS key FROM key_lines),
clean AS (SELECT * FROM keys WHERE key <> ''),
tagged AS (
  SELECT key,
         CASE WHEN starts_with(file_name, 'names/names-') OR starts_with(file_name, 'names/read_names') THEN 'names'
              WHEN starts_with(file_name, 'puuid/puuid-') OR starts_with(file_name, 'puuid/read_puuid') THEN 'puuid'
              WHEN starts_with(file_name, 'match/match-') OR starts_with(file_name, 'match/read_match') THEN 'match'
         END AS stage,
         CASE WHEN starts_with(file_name, 'names/names-') OR starts_with(file_name, 'puuid/puuid-')
                   OR starts_with(file_name, 'match/match-') THEN 'list'
              WHEN starts_with(file_name, 'names/read_names') OR starts_with(file_name, 'puuid/read_puuid')
                   OR starts_with(file_name, 'match/read_match') THEN 'ledger' END AS role
  FROM clean),
pending AS (
  SELECT DISTINCT stage, key FROM tagged l WHERE role = 'list'
    AND NOT EXISTS (SELECT 1 FROM tagged d WHERE d.role = 'ledger' AND d.stage = l.stage AND d.key = l.key))"""

KEY_LIST_SCAN_SQL = f"""
WITH {_KEYS}
SELECT file_name, line_no, key FROM clean
"""

PENDING_KEYS_SQL = f"""
WITH {_KEYS}
SELECT stage, key FROM pending
"""

FETCH_ORDER_SQL = f"""
WITH {_KEYS}
SELECT key AS match_id, CAST(row_number() OVER (ORDER BY md5('42:' || key), key) AS INTEGER) AS position
FROM pending WHERE stage = 'match'
"""

REQUEST_URLS_SQL = f"""
WITH {_KEYS}
SELECT stage, key,
       CASE stage WHEN 'names' THEN 'https://br1.api.example.com/summoner/v4/summoners/by-name/' || key
                  WHEN 'puuid' THEN 'https://americas.api.example.com/match/v5/matches/by-puuid/' || key || '/ids?start=0&count=100'
                  WHEN 'match' THEN 'https://americas.api.example.com/match/v5/matches/' || key END AS url
FROM pending
"""

_LADDER = """
ladders AS (
  SELECT body FROM api_responses
  WHERE stage = 'ladder' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND NOT list_contains(json_keys(body), 'status') AND json_type(body, '$.entries') = 'ARRAY'),
names AS (
  SELECT json_extract_string(e, '$.summonerName') AS summonerName, json_extract_string(body, '$.tier') AS tier
  FROM ladders, unnest(CAST(json_extract(body, '$.entries') AS JSON[])) AS u(e))"""

COLLECT_LADDER_NAMES_SQL = f"""
WITH {_LADDER}
SELECT summonerName, tier FROM names
"""

_RESOLVED = f"""{_LADDER},
summoner_ok AS (
  SELECT request_key, attempt, fetched_at, json_extract_string(body, '$.puuid') AS puuid FROM api_responses
  WHERE stage = 'summoner' AND request_key IN (SELECT summonerName FROM names)
    AND json_valid(body) AND json_type(body) = 'OBJECT' AND NOT list_contains(json_keys(body), 'status')
    AND json_type(body, '$.puuid') = 'VARCHAR'),
resolved AS (
  SELECT request_key AS summonerName, arg_min(puuid, (attempt, fetched_at)) AS puuid
  FROM summoner_ok GROUP BY request_key)"""

RESOLVE_PLAYER_IDS_SQL = f"""
WITH {_RESOLVED}
SELECT summonerName, puuid FROM resolved
"""

_EXPANDED = f"""{_RESOLVED},
history AS (
  SELECT request_key, arg_min(body, (attempt, fetched_at)) AS body FROM api_responses
  WHERE stage = 'match_ids' AND attempt BETWEEN 1 AND 2 AND request_key IN (SELECT puuid FROM resolved)
    AND json_valid(body) AND json_type(body) = 'ARRAY'
  GROUP BY request_key),
expanded AS (
  SELECT request_key AS puuid, m AS match_id FROM history, unnest(CAST(body AS VARCHAR[])) AS u(m))"""

EXPAND_MATCH_IDS_SQL = f"""
WITH {_EXPANDED}
SELECT puuid, match_id FROM expanded
"""

_ACCEPTED = f"""
accepted AS (
  SELECT request_key AS match_id, arg_min(attempt, (attempt, fetched_at)) AS attempt,
         arg_min(fetched_at, (attempt, fetched_at)) AS fetched_at,
         arg_min({json_int('body', '$.info.gameId')}, (attempt, fetched_at)) AS game_id,
         arg_min(body, (attempt, fetched_at)) AS body
  FROM match_responses
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND NOT list_contains(json_keys(body), 'status')
    AND json_type(body, '$.info') = 'OBJECT'
  GROUP BY request_key)"""

ACCEPT_MATCH_PAYLOADS_SQL = f"""
WITH {_ACCEPTED}
SELECT match_id, attempt, fetched_at, game_id FROM accepted
"""

COMPACT_MATCHES_SQL = f"""
WITH {_ACCEPTED},
combined AS (
  SELECT regexp_replace(line, '[\\s\\p{{Z}}\\x{{85}}]+$', '') AS key FROM key_lines
  WHERE starts_with(file_name, 'data_combiner/read_file'))
SELECT match_id, CAST(json_extract(body, '$.info') AS VARCHAR) AS line FROM accepted
WHERE '../match_data/' || match_id || '.json' NOT IN (SELECT key FROM combined)
"""

CRAWL_TO_CORPUS_SQL = f"""
WITH {_EXPANDED}, {_ACCEPTED}, {corpus_ctes(True)},
game_ids AS (SELECT DISTINCT CAST({json_int('j', '$.gameId')} AS VARCHAR) AS gid FROM valid),
listed AS (SELECT match_id, count(DISTINCT puuid) AS listed_by FROM expanded GROUP BY match_id)
SELECT l.match_id, l.listed_by,
       CASE WHEN starts_with(l.match_id, 'BR1_') AND substr(l.match_id, 5) IN (SELECT gid FROM game_ids) THEN 'in_corpus'
            WHEN l.match_id IN (SELECT match_id FROM accepted) THEN 'fetched'
            WHEN l.match_id IN (SELECT request_key FROM match_responses) THEN 'failed'
            ELSE 'pending' END AS status
FROM listed l
"""

BOOTSTRAP_SAMPLE_SQL = f"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM match_lines WHERE file_name <> 'sample.json')
SELECT file_name, line_no, CAST(json_extract(line, '$.gameId') AS BIGINT) AS game_id
FROM lines WHERE {IS_MATCH} ORDER BY file_name, line_no LIMIT 200
"""
