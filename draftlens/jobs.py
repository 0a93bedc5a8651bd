"""One function per named query: ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Each job reads the tables it needs, composes operators and returns a lazy
DataFrame; nothing is collected. Jobs that write (warehouse, exports,
streams) write under the session's shared work folder, see
:mod:`draftlens.workspace`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens import workspace
from draftlens.operators import (
    compositions,
    counters,
    facts,
    flatten,
    graph,
    item_sets,
    models,
    quality,
    ratings,
    recommend,
    reports,
    sessions,
    shifts,
    similarity,
    sketches,
    strengths,
    suggest,
    winrates,
)
from draftlens.plans import combine, crawl, crawl_runs, warehouse
from draftlens.schemas import CHAMPIONS, COUNTER_MATCH, ITEM_NAMES, ITEM_SLOTS, match_schema
from draftlens.sources import catalogs, corpus, keys, match_files, responses, text_io
from draftlens.sources.tables import (
    API_RESPONSES,
    CHAMPION_CATALOG,
    INGEST_LEDGER,
    ITEM_CATALOG,
    KEY_LINES,
    MATCH_LINES,
    MATCH_RESPONSES,
    read_table,
)
from draftlens.streaming import streaks, streams


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MATCH_LINES)


def _counter_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct corpus matches outside the sample file, parsed for the counters."""
    return corpus.matches(_lines(spark, data_dir), COUNTER_MATCH)


def _classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogs.champion_classes(read_table(spark, data_dir, CHAMPION_CATALOG))


def _item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogs.item_names(read_table(spark, data_dir, ITEM_CATALOG))


# -- corpus scans ---------------------------------------------------------------


def scan_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid match lines of every file, sample included, with scan fields; the rest is quarantined.

    Lines are parsed and deduplicated once and stored with the text of the
    rejected ones; the quarantine (``file_name, line_no, reason, line``) and
    the returned scan are both read from that stored table.
    """
    parsed = corpus.parse_lines(_lines(spark, data_dir), corpus.SCAN_SCHEMA, include_sample=True)
    one = parsed.dropDuplicates(corpus.LINE_KEY)
    stored = workspace.materialize(corpus.scan_fields(one, "ok", "rejected"), "scan")
    corpus.rejected_rows(stored, F.col("game_id")).write.parquet(workspace.run_dir(spark, "quarantine"))
    return stored.where("ok").drop("ok", "rejected")


def match_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, matches, rejected lines and empty matches per corpus file."""
    return corpus.match_count_per_file(_lines(spark, data_dir))


def flatten_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per participant of the corpus (sample excluded)."""
    return flatten.flatten_participants(_counter_matches(spark, data_dir))


def flatten_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team ban of the corpus, with the team's result."""
    return flatten.flatten_bans(_counter_matches(spark, data_dir))


def item_slot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven item-slot rows per participant of the corpus."""
    return flatten.item_slot_rows(_counter_matches(spark, data_dir))


# -- counters -------------------------------------------------------------------


def pick_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appearances and DUO appearances per champion id and name."""
    return counters.pick_counts(_counter_matches(spark, data_dir))


def ban_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real bans and winning-team bans per champion id."""
    return counters.ban_counts(_counter_matches(spark, data_dir))


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item slots per champion id and item id, empty slots included."""
    return counters.item_counts(_counter_matches(spark, data_dir))


def champion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The champion counter table with catalog classes."""
    return counters.champion_stats(_counter_matches(spark, data_dir), _classes(spark, data_dir))


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    champs, items = counters.counter_tables(_counter_matches(spark, data_dir), _classes(spark, data_dir))
    return champs, items, _item_names(spark, data_dir)


# -- reports --------------------------------------------------------------------


def champion_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task I, wins."""
    return reports.champion_wins(champion_stats(spark, data_dir))


def champion_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task I, picks."""
    return reports.champion_picks(champion_stats(spark, data_dir))


def champion_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task I, bans."""
    return reports.champion_bans(champion_stats(spark, data_dir))


def champion_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task II."""
    return reports.champion_synergy(champion_stats(spark, data_dir))


def item_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task III, wins."""
    return reports.item_wins(*_tables(spark, data_dir))


def item_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task III, picks."""
    return reports.item_picks(*_tables(spark, data_dir))


def item_champion_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task IV, champions."""
    return reports.item_champion_synergy(*_tables(spark, data_dir))


def item_class_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task IV, classes."""
    return reports.item_class_synergy(*_tables(spark, data_dir))


def best_item_per_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best item-synergy row per champion name."""
    return suggest.best_per_champion(item_champion_synergy(spark, data_dir))


def recommendable_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champions eligible for Task V."""
    champs, items, names = _tables(spark, data_dir)
    return suggest.recommendable_champions(champs, reports.item_champion_synergy(champs, items, names))


def suggested_champions(spark: SparkSession, data_dir: str, seed: str = suggest.DEFAULT_SEED) -> DataFrame:
    """Task V, champions, drawn from ``seed``."""
    champs, items, names = _tables(spark, data_dir)
    return suggest.suggested_champions(champs, reports.item_champion_synergy(champs, items, names), seed)


def suggested_items(spark: SparkSession, data_dir: str, seed: str = suggest.DEFAULT_SEED) -> DataFrame:
    """Task V, items, for the champions drawn from ``seed``."""
    champs, items, names = _tables(spark, data_dir)
    return suggest.suggested_items(champs, reports.item_champion_synergy(champs, items, names), seed)


# Reports the menu can show, with their key columns in order.
REPORTS = {
    "champion_stats": (champion_stats, ["id", "name"]),
    "champion_wins": (champion_wins, ["id", "name"]),
    "champion_picks": (champion_picks, ["id", "name"]),
    "champion_bans": (champion_bans, ["id", "name"]),
    "champion_synergy": (champion_synergy, ["id", "name"]),
    "item_wins": (item_wins, ["id"]),
    "item_picks": (item_picks, ["id"]),
    "item_champion_synergy": (item_champion_synergy, ["id", "name", "championName"]),
    "item_class_synergy": (item_class_synergy, ["id", "name", "class"]),
    "suggested_champions": (suggested_champions, ["id", "name"]),
    "suggested_items": (suggested_items, ["championName"]),
    "best_item_per_champion": (best_item_per_champion, ["championName"]),
    "recommendable_champions": (recommendable_champions, ["id", "name"]),
}


def report_limit(
    spark: SparkSession, data_dir: str, report: str = "champion_picks", n: int = 10
) -> DataFrame:
    """The first ``n`` rows of a report in key order, as the report menu shows them."""
    job, key = REPORTS[report]
    return reports.first_rows(job(spark, data_dir), key, n)


def champion_lookup(
    spark: SparkSession, data_dir: str, name: str | None = None, ids: list[int] | None = None
) -> DataFrame:
    """Champion rows by exact name or by a list of ids."""
    return reports.lookup_champions(champion_stats(spark, data_dir), name, ids)


# -- catalogs -------------------------------------------------------------------


def champion_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of id and up to two classes from every champion catalog; non-integer keys quarantined."""
    catalog = read_table(spark, data_dir, CHAMPION_CATALOG)
    catalogs.champion_catalog_rejects(catalog).write.parquet(workspace.run_dir(spark, "quarantine"))
    return catalogs.champion_catalog_entries(catalog)


def item_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of item id and name from every item catalog; non-integer keys quarantined."""
    catalog = read_table(spark, data_dir, ITEM_CATALOG)
    catalogs.item_catalog_rejects(catalog).write.parquet(workspace.run_dir(spark, "quarantine"))
    return catalogs.item_catalog_entries(catalog)


def catalog_class_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champions new or reclassified in a catalog version."""
    return catalogs.catalog_class_changes(read_table(spark, data_dir, CHAMPION_CATALOG))


# -- distinct matches and true win rates ------------------------------------------


def _distinct(spark: SparkSession, data_dir: str, *participant: str, copies: bool = False) -> DataFrame:
    """Distinct matches with all analytic fields, or with the named ones of their participants only."""
    schema = match_schema(top=["gameCreation", "gameVersion"], participant=list(participant))
    return facts.distinct_matches(_lines(spark, data_dir), schema if participant else facts.ANALYTIC_MATCH, copies)


def match_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact row per distinct match, written as a Parquet table and read back."""
    path = workspace.run_dir(spark, "match_facts")
    facts.match_facts(_distinct(spark, data_dir, copies=True)).write.parquet(path)
    return spark.read.parquet(path)


def champion_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate per champion from participants' own results."""
    return winrates.champion_win_rates(_distinct(spark, data_dir, "championId", "win"))


def item_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate of participants holding each item."""
    return winrates.item_win_rates(_distinct(spark, data_dir, "win", *ITEM_SLOTS))


def champion_pair_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games and wins of champion pairs on one team."""
    return winrates.champion_pair_win_rates(
        _distinct(spark, data_dir, "championId", "teamId", "teamPosition", "win")
    )


def champion_item_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate of each champion when holding each item."""
    return winrates.champion_item_win_rates(_distinct(spark, data_dir, "championId", "win", *ITEM_SLOTS))


def queue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, mean game length and distinct players per queue and UTC day."""
    return winrates.queue_summary(_distinct(spark, data_dir))


def champion_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head results per position."""
    return winrates.champion_matchups(
        _distinct(spark, data_dir, "championId", "teamId", "teamPosition", "win")
    )


def champion_trend_by_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick and ban rates per patch."""
    return winrates.champion_trend_by_patch(_distinct(spark, data_dir))


def player_champion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and champion: games, wins, kills, deaths, assists."""
    return winrates.player_champion_stats(
        _distinct(spark, data_dir, "puuid", "championId", "win", "kills", "deaths", "assists")
    )


def similar_players(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` players whose choice of champions is most like each player's."""
    return similarity.similar_players(player_champion_stats(spark, data_dir), k)


def team_composition_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate per mix of champion classes, by the catalog in force at each match."""
    distinct = facts.distinct_matches(_lines(spark, data_dir), compositions.TEAM_MATCH)
    return compositions.team_composition_win_rates(distinct, read_table(spark, data_dir, CHAMPION_CATALOG))


def frequent_item_sets(spark: SparkSession, data_dir: str, min_support: float = 0.005) -> DataFrame:
    """Sets of items held together in at least ``min_support`` of all builds, with their win rate."""
    return item_sets.frequent_item_sets(
        facts.distinct_matches(_lines(spark, data_dir), item_sets.BUILD_MATCH), min_support
    )


def play_sessions(spark: SparkSession, data_dir: str, gap: int = sessions.DEFAULT_GAP) -> DataFrame:
    """Win rate by a game's place in its player's sitting; ``gap`` minutes without a game end a sitting."""
    return sessions.play_sessions(sessions.plays(facts.distinct_matches(_lines(spark, data_dir), sessions.SITTING_MATCH)), gap)


def win_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games and win rate per champion for every choice of patch, queue and position, written as a table."""
    return workspace.materialize(
        winrates.win_rate_cube(facts.distinct_matches(_lines(spark, data_dir), winrates.CUBE_MATCH)), "win_rate_cube"
    )


def patch_shifts(spark: SparkSession, data_dir: str, penalty: float = shifts.DEFAULT_PENALTY) -> DataFrame:
    """Periods between the days on which a champion's popularity shifted; a greater ``penalty`` finds fewer."""
    return shifts.patch_shifts(facts.distinct_matches(_lines(spark, data_dir), shifts.DAILY_MATCH), penalty)


def role_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picks per raw role value and their share per champion."""
    return winrates.role_mix(flatten_participants(spark, data_dir))


def approx_distinct_players_per_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct players per champion."""
    return sketches.approx_distinct_players_per_champion(_distinct(spark, data_dir, "puuid", "championId"))


def approx_game_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated duration percentiles per queue."""
    return sketches.approx_game_duration_quantiles(facts.match_facts(_distinct(spark, data_dir, copies=True)))


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items filling at least 1% of non-empty item slots."""
    return sketches.approx_top_items(item_slot_rows(spark, data_dir))


def player_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected communities of players who shared a match."""
    return graph.player_communities(facts.match_participants(_distinct(spark, data_dir, "puuid")))


# -- data quality ---------------------------------------------------------------


def duplicate_match_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games stored on more than one corpus line."""
    return quality.duplicate_match_lines(_lines(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Lines of dated exports arriving more than ``days`` after play."""
    return quality.late_arrivals(_lines(spark, data_dir), days)


def uncatalogued_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picked or banned champion ids missing from the latest catalog."""
    ids = catalogs.champion_catalog_entries(catalogs.latest(read_table(spark, data_dir, CHAMPION_CATALOG)))
    return quality.uncatalogued_champions(_counter_matches(spark, data_dir), ids)


def unknown_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held item ids missing from the latest item catalog."""
    ids = catalogs.item_names(read_table(spark, data_dir, ITEM_CATALOG))
    return quality.unknown_items(_counter_matches(spark, data_dir), ids)


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ledger against the corpus: repeats, growth, missing files."""
    return quality.ledger_audit(read_table(spark, data_dir, INGEST_LEDGER), _lines(spark, data_dir))


def match_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total matches ingested, as the ledger records it."""
    return quality.match_total(read_table(spark, data_dir, INGEST_LEDGER))


# -- responses, key lists and the crawl ----------------------------------------------

DEFAULT_API_BASE = "api.example.com"
API_BASE_SETTING = "draftlens.api.base"


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.all_responses(read_table(spark, data_dir, API_RESPONSES), read_table(spark, data_dir, MATCH_RESPONSES))


def split_error_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rows per stage and error status code."""
    return responses.split_error_responses(_responses(spark, data_dir))


def retry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that never succeeded, with their latest error."""
    return responses.retry_backlog(_responses(spark, data_dir))


def key_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key lists and ledgers as clean keys."""
    return keys.key_list_scan(read_table(spark, data_dir, KEY_LINES))


def pending_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys still to fetch per crawl stage."""
    return keys.pending_keys(key_list_scan(spark, data_dir))


def fetch_order(spark: SparkSession, data_dir: str, seed: str = crawl.DEFAULT_SEED) -> DataFrame:
    """Pending match ids in a seeded random order."""
    pending = pending_keys(spark, data_dir).where(F.col("stage") == "match")
    return crawl.fetch_order(pending, seed)


def request_urls(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    platform: str = "BR1",
    region: str = "americas",
) -> DataFrame:
    """Request addresses of all pending keys.

    ``base`` is the API host with any path prefix; when not given it is read
    from the session setting ``draftlens.api.base``, else a placeholder host.
    """
    base = base or spark.conf.get(API_BASE_SETTING, None) or DEFAULT_API_BASE
    return crawl.request_urls(pending_keys(spark, data_dir), base, platform, region)


def _crawl_inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, API_RESPONSES), read_table(spark, data_dir, MATCH_RESPONSES)


def collect_ladder_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names on the fetched ladders, written as a new key list."""
    api, _ = _crawl_inputs(spark, data_dir)
    ws = crawl.CrawlWorkspace(spark, workspace.run_dir(spark, "crawl"))
    names = ws.stage_table(crawl.collect_ladder_names(api), "names")
    ws.append_keys(names.select("summonerName").where(F.col("summonerName").isNotNull()), "names", "names")
    return names


def resolve_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player ids of ladder names; resolved names join the name ledger, puuids a new key list."""
    api, _ = _crawl_inputs(spark, data_dir)
    ws = crawl.CrawlWorkspace(spark, workspace.run_dir(spark, "crawl"))
    resolved = ws.stage_table(crawl.resolve_player_ids(api, crawl.collect_ladder_names(api)), "resolved")
    ws.append_keys(resolved.select("summonerName"), "names", "read_names")
    ws.append_keys(resolved.select("puuid"), "puuid", "puuid")
    return resolved


def expand_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ids of resolved players; puuids join the puuid ledger, ids a new key list."""
    api, _ = _crawl_inputs(spark, data_dir)
    ws = crawl.CrawlWorkspace(spark, workspace.run_dir(spark, "crawl"))
    players = crawl.resolve_player_ids(api, crawl.collect_ladder_names(api))
    expanded = ws.stage_table(crawl.expand_match_ids(api, players), "expanded")
    ws.append_keys(expanded.select("puuid").distinct(), "puuid", "read_puuid")
    ws.append_keys(expanded.select("match_id"), "match", "match")
    return expanded


def accept_match_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first successful payload per match id, stored once; ids join the match ledger."""
    _, matches = _crawl_inputs(spark, data_dir)
    ws = crawl.CrawlWorkspace(spark, workspace.run_dir(spark, "crawl"))
    accepted = ws.stage_table(crawl.accepted_envelopes(matches), "accepted")
    ws.store_envelopes(accepted)
    ws.append_keys(accepted.select("match_id"), "match", "read_match")
    return accepted.select("match_id", "attempt", "fetched_at", "game_id")


def compact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Info lines of accepted, not yet combined envelopes, appended to the corpus."""
    _, matches = _crawl_inputs(spark, data_dir)
    ws = crawl.CrawlWorkspace(spark, workspace.run_dir(spark, "crawl"))
    combined = keys.combined_paths(key_list_scan(spark, data_dir))
    return ws.combine(crawl.accepted_envelopes(matches), combined)


def combine_match_folder(spark: SparkSession, folder: str, combined: DataFrame) -> DataFrame:
    """What became of each file of a folder of fetched matches (see :func:`combine.combine_folder`).

    ``combined`` (``key``) lists the paths of files that are in the corpus already.
    """
    ws = crawl.CrawlWorkspace(spark, workspace.run_dir(spark, "crawl"))
    return combine.combine_folder(ws, folder, combined)


def crawl_to_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole crawl, ladder to corpus, and the fate of every listed match id."""
    api, matches = _crawl_inputs(spark, data_dir)
    ws = crawl.CrawlWorkspace(spark, workspace.run_dir(spark, "crawl"))
    combined = keys.combined_paths(key_list_scan(spark, data_dir))
    game_ids = corpus.matches(_lines(spark, data_dir), match_schema(), include_sample=True).select(
        F.col("m.gameId").alias("game_id")
    )
    return crawl.run_crawl(ws, api, matches, combined, game_ids)


def crawl_in_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each match id was first listed and stored by a crawl that runs month by month."""
    ws = crawl.CrawlWorkspace(spark, workspace.run_dir(spark, "crawl"))
    return crawl_runs.crawl_in_runs(ws, *_crawl_inputs(spark, data_dir))


def crawl_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion counters stored after the corpus and every newly fetched match were ingested."""
    ws = crawl.CrawlWorkspace(spark, workspace.run_dir(spark, "crawl"))
    combined = keys.combined_paths(key_list_scan(spark, data_dir))
    ws.combine(crawl.accepted_envelopes(read_table(spark, data_dir, MATCH_RESPONSES)), combined)
    fetched = match_files.read_match_folder(spark, ws.corpus_folder())
    wh, classes = _new_warehouse(spark), _classes(spark, data_dir)
    wh.create(classes, spark.createDataFrame([], ITEM_NAMES))
    lines = _lines(spark, data_dir).select(fetched.columns).unionByName(fetched)
    wh.ingest(lines, classes, workspace.run_dir(spark, "ingest"))
    return wh.read("champions")


# -- warehouse and exports ------------------------------------------------------------


def _new_warehouse(spark: SparkSession) -> warehouse.Warehouse:
    root = workspace.run_dir(spark, "warehouse")
    return warehouse.Warehouse(spark, root, "draftlens_" + root.rsplit("-", 1)[-1])


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse from the catalogs and an empty first batch; returns the item names written."""
    wh = _new_warehouse(spark)
    wh.create(_classes(spark, data_dir), _item_names(spark, data_dir))
    return wh.read("items_names")


def ingest_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the corpus files the ledger does not name; returns their ledger rows.

    The warehouse first gets back the state its ledger describes (deltas of
    the files already ingested), so afterwards its tables cover every file.
    """
    wh = _new_warehouse(spark)
    classes = _classes(spark, data_dir)
    wh.create(classes, _item_names(spark, data_dir))
    lines = _lines(spark, data_dir)
    wh.restore(lines, read_table(spark, data_dir, INGEST_LEDGER))
    return wh.ingest(lines, classes, workspace.run_dir(spark, "ingest"))


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a repair finds and does for each file of the ledger (see :meth:`Warehouse.repair`)."""
    wh, classes = _new_warehouse(spark), _classes(spark, data_dir)
    wh.create(classes, spark.createDataFrame([], ITEM_NAMES))
    wh.record(read_table(spark, data_dir, INGEST_LEDGER))
    return wh.repair(_lines(spark, data_dir), classes, workspace.run_dir(spark, "repair"))


def warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All report tasks, from the stored tables of a warehouse filled with the whole corpus."""
    wh, classes = _new_warehouse(spark), _classes(spark, data_dir)
    wh.create(classes, _item_names(spark, data_dir))
    wh.ingest(_lines(spark, data_dir), classes, workspace.run_dir(spark, "ingest"))
    return wh.reports()


def load_match_folder(spark: SparkSession, folder: str, champion_catalog: str, item_catalog: str) -> DataFrame:
    """Item counts with item names, stored after loading a folder of match files and two catalog files."""
    wh = _new_warehouse(spark)
    classes = catalogs.champion_classes(match_files.read_catalog_file(spark, champion_catalog))
    wh.create(classes, catalogs.item_names(match_files.read_catalog_file(spark, item_catalog)))
    wh.ingest(match_files.read_match_folder(spark, folder), classes, workspace.run_dir(spark, "ingest"))
    return wh.named_item_counts()


def _merged_warehouse(spark: SparkSession, data_dir: str) -> warehouse.Warehouse:
    """A warehouse fed every corpus file as a batch, in two runs split by file-name hash."""
    wh = _new_warehouse(spark)
    classes = _classes(spark, data_dir)
    wh.create(classes, _item_names(spark, data_dir))
    lines = _lines(spark, data_dir).where(F.col("file_name") != F.lit(corpus.SAMPLE_FILE))
    first_half = F.substring(F.md5(F.col("file_name")), 1, 1) < F.lit("8")
    wh.merge(lines.where(first_half), classes)
    wh.merge(lines.where(~first_half), classes)
    return wh


def merge_champion_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion counters after merging every file as its own batch."""
    return _merged_warehouse(spark, data_dir).read("champions")


def merge_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item counts after merging every file as its own batch."""
    return _merged_warehouse(spark, data_dir).read("items")


def warehouse_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion counters exported as 0x01-delimited text, read back and checked; returns the lines written."""
    path = workspace.run_dir(spark, "text_export")
    source = workspace.materialize(champion_stats(spark, data_dir), "champions")
    text_io.write_delimited(source, path)
    text_io.check_same_rows(source, text_io.read_delimited(spark, path, CHAMPIONS))
    return spark.read.text(path).select(F.col("value").alias("line"))


def export_matches_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid corpus lines written as JSON Lines, as read back from the files and proven equal to the source.

    With few copies among the lines, the export and the check both read the
    corpus, and its text is neither shuffled nor stored before it is exported.
    With many, the distinct valid lines are stored once for both.
    """
    path = workspace.run_dir(spark, "jsonl_export")
    lines = _lines(spark, data_dir)
    once = corpus.few_copies_removed(lines)
    accepted = corpus.accepted_lines(lines if once is None else once, copies=once is None)
    source = accepted.select("file_name", "line_no", text_io.one_line(F.col("line")).alias("line"))
    if once is None:
        source = workspace.materialize(source, "jsonl_source")
    text_io.write_json_lines(source, path)
    return text_io.check_round_trip(source, text_io.read_json_lines(spark, path))


def bootstrap_sample(spark: SparkSession, data_dir: str, size: int = 200) -> DataFrame:
    """The first ``size`` valid match lines by file name and line number."""
    found = corpus.first_matches(_lines(spark, data_dir), size)
    return found.select("file_name", "line_no", F.col("m.gameId").alias("game_id"))


# -- streams ------------------------------------------------------------------------


def stream_dedup_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct games kept by a stream over the corpus lines (sample excluded)."""
    root = workspace.run_dir(spark, "stream_dedup")
    lines = streams.table_stream(spark, data_dir, MATCH_LINES, streams.LINES_SCHEMA)
    lines = lines.where(F.col("file_name") != F.lit(corpus.SAMPLE_FILE))
    streams.dedup_matches_stream(lines, f"{root}/games", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/games")


def daily_champion_picks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion picks per day of play, kept by a stream over the corpus lines."""
    root = workspace.run_dir(spark, "stream_daily_picks")
    lines = streams.table_stream(spark, data_dir, MATCH_LINES, streams.LINES_SCHEMA)
    corpus_lines = lines.where(F.col("file_name") != F.lit(corpus.SAMPLE_FILE))
    q = streams.quarantine_stream(lines, f"{root}/quarantine", f"{root}/checkpoint-quarantine")
    streams.daily_picks_stream(corpus_lines, f"{root}/picks", f"{root}/checkpoint").awaitTermination()
    q.awaitTermination()
    return spark.read.parquet(f"{root}/picks")


def stream_retry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retry backlog, kept by a stream over both response tables."""
    root = workspace.run_dir(spark, "stream_backlog")
    api = streams.table_stream(spark, data_dir, API_RESPONSES, streams.API_SCHEMA)
    matches = streams.table_stream(spark, data_dir, MATCH_RESPONSES, streams.MATCH_RESPONSES_SCHEMA)
    both = responses.all_responses(api, matches)
    streams.retry_backlog_stream(both, f"{root}/backlog", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/backlog")


def stream_losing_streaks(spark: SparkSession, data_dir: str, length: int = 3) -> DataFrame:
    """Runs of at least ``length`` lost games per player, kept by streams over the corpus lines."""
    root = workspace.run_dir(spark, "stream_losing_streaks")
    lines = streams.table_stream(spark, data_dir, MATCH_LINES, streams.LINES_SCHEMA)
    rejected = streams.quarantine_stream(lines, f"{root}/quarantine", f"{root}/checkpoint-quarantine")
    streaks.results_stream(lines, f"{root}/results", f"{root}/checkpoint-results").awaitTermination()
    streaks.streaks_stream(spark, f"{root}/results", f"{root}/streaks", f"{root}/checkpoint-streaks", length).awaitTermination()
    rejected.awaitTermination()
    return streaks.losing_streaks(spark, f"{root}/streaks")


def stream_ingest_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion counters kept current by a stream over the corpus lines."""
    wh = _new_warehouse(spark)
    classes = _classes(spark, data_dir)
    wh.create(classes, _item_names(spark, data_dir))
    lines = streams.table_stream(spark, data_dir, MATCH_LINES, streams.LINES_SCHEMA)
    streams.ingest_stream(lines, wh, classes, f"{wh.root}/checkpoint").awaitTermination()
    return wh.read("champions")


# -- ratings and learned models -----------------------------------------------------


def player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo ratings of every player, replaying distinct matches period by period."""
    return ratings.player_ratings(facts.match_participants(_distinct(spark, data_dir)))


def player_match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's distinct matches with the rating after the match's rating period."""
    return ratings.player_match_history(facts.match_participants(_distinct(spark, data_dir)))


def champion_strengths(spark: SparkSession, data_dir: str, penalty: float = 1.0) -> DataFrame:
    """What each champion adds to its team's chance to win."""
    return strengths.champion_strengths(facts.distinct_matches(_lines(spark, data_dir), strengths.TEAM_MATCH), penalty)


def player_champion_suggestions(spark: SparkSession, data_dir: str, seed: str = recommend.DEFAULT_SEED) -> DataFrame:
    """Five champions for every player to try next; the model's hit rate is written beside that of the most played ones.

    ``seed`` decides which plays are held out to measure the hit rate.
    """
    entries = catalogs.champion_catalog_entries(catalogs.latest(read_table(spark, data_dir, CHAMPION_CATALOG)))
    champions = [r.id for r in entries.select("id").distinct().orderBy("id").collect()]  # the catalog lists some hundred
    played = facts.match_participants(_distinct(spark, data_dir, "puuid", "championId")).where("puuid IS NOT NULL AND championId IS NOT NULL")
    plays = workspace.materialize(played.select("puuid", "championId").distinct(), "plays")
    recommend.hit_rates(plays, champions, seed).write.parquet(workspace.run_dir(spark, "suggestion_hit_rates"))
    return recommend.player_champion_suggestions(plays, champions)


def draft_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team win probabilities from picks and bans, trained on held-in matches."""
    return models.draft_win_model(_distinct(spark, data_dir))


def item_recommender_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top items per champion learned from champion-item slot counts."""
    return models.item_recommender_model(item_counts(spark, data_dir), _item_names(spark, data_dir))
