"""A crawl that goes on over many runs in one workspace.

What a run settles stays: the player id of a name, the match list of a player,
the stored payload of a match. A later run skips these keys and works only on
the others, so running it again over the same responses adds nothing. Every
settled row carries the first day of its run's month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions.keys import utc_date_of_millis
from draftlens.plans import crawl

NAMES = "summonerName string, puuid string, month date"
PLAYERS = "puuid string, match_ids array<string>, month date"
MATCHES = "match_id string, attempt int, body string, month date"


def _months(api: DataFrame, matches: DataFrame) -> list[dt.date]:
    """UTC months in which a response was fetched, oldest first: one value a month, however many responses."""
    fetched = api.select("fetched_at").unionByName(matches.select("fetched_at"))
    month = F.trunc(utc_date_of_millis(F.unix_millis("fetched_at")), "month").alias("month")
    return [r.month for r in fetched.select(month).where("month IS NOT NULL").distinct().orderBy("month").collect()]


def _until(responses: DataFrame, month: dt.date) -> DataFrame:
    """Responses fetched up to the end of ``month``."""
    after = (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return responses.where(F.col("fetched_at") < F.lit(dt.datetime(after.year, after.month, 1, tzinfo=dt.timezone.utc)))


def run_month(ws: crawl.CrawlWorkspace, api: DataFrame, matches: DataFrame, month: dt.date) -> None:
    """Settle what the responses fetched up to the end of ``month`` answer and no earlier run settled."""
    api, matches = _until(api, month), _until(matches, month)

    listed = crawl.collect_ladder_names(api).select("summonerName").distinct()
    open_names = listed.join(ws.settled("names", NAMES), "summonerName", "left_anti")
    names = ws.settle("names", crawl.resolve_player_ids(api, open_names), month)
    ws.append_keys(names.select("summonerName"), "names", "read_names")
    ws.append_keys(names.select("puuid"), "puuid", "puuid")

    known = ws.settled("names", NAMES).select("puuid").distinct()
    open_players = known.join(ws.settled("players", PLAYERS), "puuid", "left_anti")
    players = ws.settle("players", crawl.match_id_lists(api, open_players), month)
    ws.append_keys(players.select("puuid"), "puuid", "read_puuid")
    ws.append_keys(players.select(F.explode("match_ids")), "match", "match")

    wanted = matches.where(F.col("request_key").isNotNull())
    stored = ws.settled("matches", MATCHES).select(F.col("match_id").alias("request_key"))
    accepted = crawl.accepted_envelopes(wanted.join(stored, "request_key", "left_anti"))
    new = ws.settle("matches", accepted.select("match_id", "attempt", "body"), month)
    ws.append_keys(new.select("match_id"), "match", "read_match")
    ws.combine(ws.settled("matches", MATCHES))  # also those of a run that failed before this step


def crawl_in_runs(ws: crawl.CrawlWorkspace, api: DataFrame, matches: DataFrame) -> DataFrame:
    """``match_id, listed_in, stored_in, attempt`` after one run for each month with responses.

    ``listed_in`` and ``stored_in`` are the months of the runs that first listed
    the match and that accepted its payload, NULL if none did.
    """
    for month in _months(api, matches):
        run_month(ws, api, matches, month)
    listed = ws.settled("players", PLAYERS).select(F.explode("match_ids").alias("match_id"), "month")
    listed = listed.where(F.col("match_id").isNotNull()).groupBy("match_id").agg(F.min("month").alias("listed_in"))
    stored = ws.settled("matches", MATCHES).select("match_id", F.col("month").alias("stored_in"), "attempt")
    return listed.join(stored, "match_id", "full").select("match_id", "listed_in", "stored_in", "attempt")
