"""Reference SQL (DuckDB) for match facts and the participant-level metrics."""

from __future__ import annotations

from draftlens.sources.corpus_sql import ITEM_FIELDS, corpus_ctes, json_array, json_bool, json_int, json_str

_DISTINCT = f"""
{corpus_ctes(False)},
ranked AS (
  SELECT file_name, line_no, j, {json_int('j', '$.gameId')} AS game_id,
         row_number() OVER (PARTITION BY {json_int('j', '$.gameId')} ORDER BY file_name, line_no) AS rn,
         count(*) OVER (PARTITION BY {json_int('j', '$.gameId')}) AS copies
  FROM valid),
dm AS (
  SELECT game_id, file_name, line_no, j, copies,
         CASE WHEN len(string_split({json_str('j', '$.gameVersion')}, '.')) >= 2
              THEN string_split({json_str('j', '$.gameVersion')}, '.')[1] || '.'
                   || string_split({json_str('j', '$.gameVersion')}, '.')[2] END AS patch
  FROM ranked WHERE rn = 1)"""

_PART_FIELDS = {
    "puuid": "str", "teamId": "int", "championId": "int", "championName": "str", "role": "str",
    "teamPosition": "str", "win": "bool", "kills": "int", "deaths": "int", "assists": "int", **ITEM_FIELDS,
}
_MAKERS = {"int": json_int, "str": json_str, "bool": json_bool}
_PCOLS = ",\n         ".join(f"{_MAKERS[k]('u.p', '$.' + n)} AS {n}" for n, k in _PART_FIELDS.items())

DISTINCT_CTES = f"""{_DISTINCT},
dparts AS (
  SELECT d.game_id, d.patch, {_PCOLS}
  FROM dm d, unnest({json_array('d.j', '$.participants')}) AS u(p))"""

MATCH_FACTS_SQL = f"""
WITH {DISTINCT_CTES}
SELECT game_id, file_name, line_no,
       make_timestamp_ms({json_int('j', '$.gameCreation')}) AS game_creation,
       CAST({json_int('j', '$.gameDuration')} AS INTEGER) AS game_duration,
       CAST({json_int('j', '$.queueId')} AS INTEGER) AS queue_id,
       patch,
       (SELECT CASE WHEN count(*) = 1 THEN max({json_int('t', '$.teamId')}) END
          FROM unnest({json_array('j', '$.teams')}) AS w(t) WHERE {json_bool('t', '$.win')}) AS winner_team,
       CAST(len({json_array('j', '$.participants')}) AS INTEGER) AS participants,
       CAST(copies AS BIGINT) AS copies
FROM dm
"""

CHAMPION_WIN_RATES_SQL = f"""
WITH {DISTINCT_CTES}
SELECT championId, count(*) AS games, count(*) FILTER (WHERE win) AS wins,
       CAST(count(*) FILTER (WHERE win) AS DOUBLE) / count(*) AS win_rate
FROM dparts WHERE championId IS NOT NULL GROUP BY championId
"""

ITEM_WIN_RATES_SQL = f"""
WITH {DISTINCT_CTES},
held AS (
  SELECT DISTINCT game_id, rowid_, win, itemId FROM (
    SELECT game_id, win, row_number() OVER () AS rowid_,
           [item0, item1, item2, item3, item4, item5, item6] AS items FROM dparts) x,
    unnest(items) AS u(itemId)
  WHERE itemId IS NOT NULL AND itemId <> 0)
SELECT itemId, count(*) AS holders, count(*) FILTER (WHERE win) AS wins,
       CAST(count(*) FILTER (WHERE win) AS DOUBLE) / count(*) AS win_rate
FROM held GROUP BY itemId
"""

_NUMBERED = """
numbered AS (SELECT *, row_number() OVER () AS pid FROM dparts
             WHERE championId IS NOT NULL AND teamId IS NOT NULL)"""

CHAMPION_PAIR_WIN_RATES_SQL = f"""
WITH {DISTINCT_CTES}, {_NUMBERED}
SELECT a.championId AS champion_a, b.championId AS champion_b, count(*) AS games,
       count(*) FILTER (WHERE a.win) AS wins,
       CAST(count(*) FILTER (WHERE a.win) AS DOUBLE) / count(*) AS win_rate
FROM numbered a JOIN numbered b
  ON a.game_id = b.game_id AND a.teamId = b.teamId AND a.championId < b.championId
GROUP BY a.championId, b.championId
"""

CHAMPION_MATCHUPS_SQL = f"""
WITH {DISTINCT_CTES}, {_NUMBERED}
SELECT a.teamPosition AS position, a.championId AS champion, b.championId AS opponent, count(*) AS games,
       count(*) FILTER (WHERE a.win) AS wins,
       CAST(count(*) FILTER (WHERE a.win) AS DOUBLE) / count(*) AS win_rate
FROM numbered a JOIN numbered b
  ON a.game_id = b.game_id AND a.teamPosition = b.teamPosition AND a.teamId <> b.teamId
WHERE a.teamPosition IS NOT NULL AND a.teamPosition <> ''
GROUP BY a.teamPosition, a.championId, b.championId
"""

CHAMPION_TREND_BY_PATCH_SQL = f"""
WITH {DISTINCT_CTES},
games AS (SELECT patch, count(*) AS games FROM dm WHERE patch IS NOT NULL GROUP BY patch),
picks AS (SELECT patch, championId, count(*) AS picks FROM dparts
          WHERE patch IS NOT NULL AND championId IS NOT NULL GROUP BY patch, championId),
teams AS (SELECT d.patch, u.t FROM dm d, unnest({json_array('d.j', '$.teams')}) AS u(t) WHERE d.patch IS NOT NULL),
bans AS (SELECT patch, {json_int('b.x', '$.championId')} AS championId, count(*) AS bans
         FROM teams, unnest({json_array('t', '$.bans')}) AS b(x)
         WHERE {json_int('b.x', '$.championId')} > 0 GROUP BY 1, 2),
both_ AS (
  SELECT coalesce(p.patch, b.patch) AS patch, coalesce(p.championId, b.championId) AS championId,
         coalesce(p.picks, 0) AS picks, coalesce(b.bans, 0) AS bans
  FROM picks p FULL OUTER JOIN bans b ON p.patch = b.patch AND p.championId = b.championId)
SELECT x.patch, x.championId, g.games, CAST(x.picks AS BIGINT) AS picks, CAST(x.bans AS BIGINT) AS bans,
       CAST(x.picks AS DOUBLE) / g.games AS pick_rate, CAST(x.bans AS DOUBLE) / g.games AS ban_rate
FROM both_ x JOIN games g ON x.patch = g.patch
WHERE x.picks + x.bans > 0
"""

PLAYER_CHAMPION_STATS_SQL = f"""
WITH {DISTINCT_CTES}
SELECT puuid, championId, count(*) AS games, count(*) FILTER (WHERE win) AS wins,
       CAST(coalesce(sum(kills), 0) AS BIGINT) AS kills, CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths,
       CAST(coalesce(sum(assists), 0) AS BIGINT) AS assists
FROM dparts WHERE puuid IS NOT NULL AND championId IS NOT NULL GROUP BY puuid, championId
"""

STREAM_DEDUP_MATCHES_SQL = f"""
WITH {DISTINCT_CTES}
SELECT game_id, make_timestamp_ms({json_int('j', '$.gameCreation')}) AS game_creation,
       CAST({json_int('j', '$.queueId')} AS INTEGER) AS queue_id
FROM dm
"""

DAILY_CHAMPION_PICKS_STREAM_SQL = f"""
WITH {DISTINCT_CTES},
days AS (SELECT game_id, CAST(make_timestamp_ms({json_int('j', '$.gameCreation')}) AS DATE) AS day FROM dm)
SELECT d.day, p.championId, count(*) AS picks
FROM dparts p JOIN days d ON p.game_id = d.game_id
WHERE d.day IS NOT NULL AND p.championId IS NOT NULL
GROUP BY d.day, p.championId
"""

CHAMPION_ITEM_WIN_RATES_SQL = f"""
WITH {DISTINCT_CTES},
held AS (
  SELECT DISTINCT rowid_, championId, win, itemId FROM (
    SELECT championId, win, row_number() OVER () AS rowid_,
           [item0, item1, item2, item3, item4, item5, item6] AS items FROM dparts WHERE championId IS NOT NULL) x,
    unnest(items) AS u(itemId)
  WHERE itemId IS NOT NULL AND itemId <> 0)
SELECT championId, itemId, count(*) AS holders, count(*) FILTER (WHERE win) AS wins,
       CAST(count(*) FILTER (WHERE win) AS DOUBLE) / count(*) AS win_rate
FROM held GROUP BY championId, itemId
"""

QUEUE_SUMMARY_SQL = f"""
WITH {DISTINCT_CTES},
games AS (
  SELECT game_id, CAST({json_int('j', '$.queueId')} AS INTEGER) AS queue_id,
         CAST(make_timestamp_ms({json_int('j', '$.gameCreation')}) AS DATE) AS day,
         {json_int('j', '$.gameDuration')} AS duration
  FROM dm WHERE {json_int('j', '$.gameCreation')} IS NOT NULL),
per_game AS (SELECT queue_id, day, count(*) AS matches, avg(duration) AS avg_duration FROM games GROUP BY 1, 2),
per_player AS (
  SELECT g.queue_id, g.day, count(DISTINCT p.puuid) AS players
  FROM games g JOIN dparts p ON g.game_id = p.game_id WHERE p.puuid IS NOT NULL GROUP BY 1, 2)
SELECT g.queue_id, g.day, g.matches, g.avg_duration, coalesce(p.players, 0) AS players
FROM per_game g LEFT JOIN per_player p ON g.queue_id IS NOT DISTINCT FROM p.queue_id AND g.day = p.day
"""

_PLAYS_CTES = f"""{DISTINCT_CTES},
places AS (
  SELECT game_id, {json_int('j', '$.gameCreation')} AS start, coalesce(TRY_CAST({json_int('j', '$.gameDuration')} AS INTEGER), 0) AS seconds,
         {json_array('j', '$.participants')} AS people, unnest(generate_series(1, len({json_array('j', '$.participants')}))) AS i
  FROM dm),
listed AS (
  SELECT game_id, start, start + 1000 * seconds AS ended, i, {json_str('people[i]', '$.puuid')} AS puuid, {json_bool('people[i]', '$.win')} AS win
  FROM places WHERE start IS NOT NULL),
plays AS (
  SELECT * FROM listed WHERE puuid IS NOT NULL QUALIFY row_number() OVER (PARTITION BY game_id, puuid ORDER BY i) = 1)"""

PLAY_SESSIONS_SQL = f"""
WITH {_PLAYS_CTES},
opened AS (
  SELECT *, coalesce(start > 30 * 60000 + max(ended) OVER (PARTITION BY puuid ORDER BY start, game_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
  FROM plays),
sittings AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY puuid ORDER BY start, game_id ROWS UNBOUNDED PRECEDING) AS sitting FROM opened),
placed AS (SELECT win, CAST(row_number() OVER (PARTITION BY puuid, sitting ORDER BY start, game_id) AS INTEGER) AS game_no FROM sittings)
SELECT game_no, count(*) AS games, count(*) FILTER (WHERE win) AS wins, CAST(count(*) FILTER (WHERE win) AS DOUBLE) / count(*) AS win_rate
FROM placed GROUP BY game_no
"""

WIN_RATE_CUBE_SQL = f"""
WITH {DISTINCT_CTES},
plays AS (
  SELECT p.championId, p.patch, TRY_CAST({json_int('d.j', '$.queueId')} AS INTEGER) AS queue_id, p.teamPosition AS position, p.win
  FROM dparts p JOIN dm d USING (game_id) WHERE p.championId IS NOT NULL)
SELECT concat_ws('+', CASE WHEN grouping(patch) = 0 THEN 'patch' END, CASE WHEN grouping(queue_id) = 0 THEN 'queue' END,
                 CASE WHEN grouping(position) = 0 THEN 'position' END) AS chosen,
       championId, patch, queue_id, position, count(*) AS games, count(*) FILTER (WHERE win) AS wins,
       CAST(count(*) FILTER (WHERE win) AS DOUBLE) / count(*) AS win_rate
FROM plays GROUP BY championId, CUBE (patch, queue_id, position)
"""

STREAM_LOSING_STREAKS_SQL = f"""
WITH {_PLAYS_CTES},
decided AS (
  SELECT *, count(*) FILTER (WHERE win) OVER (PARTITION BY puuid ORDER BY start, game_id ROWS UNBOUNDED PRECEDING) AS won,
         last_value(game_id) OVER (PARTITION BY puuid ORDER BY start, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_game
  FROM plays WHERE win IS NOT NULL)
SELECT puuid, arg_min(game_id, (start, game_id)) AS first_game_id, make_timestamp_ms(min(start)) AS started, make_timestamp_ms(max(start)) AS last_lost,
       count(*) AS losses, NOT bool_or(game_id = last_game) AS over
FROM decided WHERE NOT win GROUP BY puuid, won HAVING count(*) >= 3
"""
