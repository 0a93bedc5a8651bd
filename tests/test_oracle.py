"""Spark jobs against their reference SQL, run on DuckDB over the same tables."""

from __future__ import annotations

import pytest

from draftlens import jobs
from draftlens.operators import counters_sql, facts_sql, quality_sql, reports_sql, suggest_sql
from draftlens.plans import crawl_sql, warehouse_sql
from draftlens.sources import catalogs_sql, corpus_sql
from tests.compare import diff, duck

CASES = {
    "scan_matches": corpus_sql.SCAN_MATCHES_SQL,
    "match_count_per_file": corpus_sql.MATCH_COUNT_PER_FILE_SQL,
    "flatten_participants": counters_sql.FLATTEN_PARTICIPANTS_SQL,
    "flatten_bans": counters_sql.FLATTEN_BANS_SQL,
    "item_slot_rows": counters_sql.ITEM_SLOT_ROWS_SQL,
    "pick_counts": counters_sql.PICK_COUNTS_SQL,
    "ban_counts": counters_sql.BAN_COUNTS_SQL,
    "item_counts": counters_sql.ITEM_COUNTS_SQL,
    "champion_stats": counters_sql.CHAMPION_STATS_SQL,
    "champion_wins": reports_sql.CHAMPION_WINS_SQL,
    "champion_bans": reports_sql.CHAMPION_BANS_SQL,
    "champion_synergy": reports_sql.CHAMPION_SYNERGY_SQL,
    "item_wins": reports_sql.ITEM_WINS_SQL,
    "item_picks": reports_sql.ITEM_PICKS_SQL,
    "item_champion_synergy": reports_sql.ITEM_CHAMPION_SYNERGY_SQL,
    "item_class_synergy": reports_sql.ITEM_CLASS_SYNERGY_SQL,
    "best_item_per_champion": suggest_sql.BEST_ITEM_PER_CHAMPION_SQL,
    "recommendable_champions": suggest_sql.RECOMMENDABLE_CHAMPIONS_SQL,
    "suggested_champions": suggest_sql.SUGGESTED_CHAMPIONS_SQL,
    "suggested_items": suggest_sql.SUGGESTED_ITEMS_SQL,
    "report_limit": reports_sql.REPORT_LIMIT_SQL,
    "champion_catalog_entries": catalogs_sql.CHAMPION_CATALOG_ENTRIES_SQL,
    "item_catalog_entries": catalogs_sql.ITEM_CATALOG_ENTRIES_SQL,
    "catalog_class_changes": catalogs_sql.CATALOG_CLASS_CHANGES_SQL,
    "match_facts": facts_sql.MATCH_FACTS_SQL,
    "champion_win_rates": facts_sql.CHAMPION_WIN_RATES_SQL,
    "item_win_rates": facts_sql.ITEM_WIN_RATES_SQL,
    "champion_pair_win_rates": facts_sql.CHAMPION_PAIR_WIN_RATES_SQL,
    "champion_matchups": facts_sql.CHAMPION_MATCHUPS_SQL,
    "champion_trend_by_patch": facts_sql.CHAMPION_TREND_BY_PATCH_SQL,
    "player_champion_stats": facts_sql.PLAYER_CHAMPION_STATS_SQL,
    "role_mix": quality_sql.ROLE_MIX_SQL,
    "duplicate_match_lines": quality_sql.DUPLICATE_MATCH_LINES_SQL,
    "late_arrivals": quality_sql.LATE_ARRIVALS_SQL,
    "uncatalogued_champions": quality_sql.UNCATALOGUED_CHAMPIONS_SQL,
    "unknown_items": quality_sql.UNKNOWN_ITEMS_SQL,
    "ledger_audit": quality_sql.LEDGER_AUDIT_SQL,
    "match_total": quality_sql.MATCH_TOTAL_SQL,
    "champion_item_win_rates": facts_sql.CHAMPION_ITEM_WIN_RATES_SQL,
    "queue_summary": facts_sql.QUEUE_SUMMARY_SQL,
    "play_sessions": facts_sql.PLAY_SESSIONS_SQL,
    "win_rate_cube": facts_sql.WIN_RATE_CUBE_SQL,
    "split_error_responses": crawl_sql.SPLIT_ERROR_RESPONSES_SQL,
    "retry_backlog": crawl_sql.RETRY_BACKLOG_SQL,
    "key_list_scan": crawl_sql.KEY_LIST_SCAN_SQL,
    "pending_keys": crawl_sql.PENDING_KEYS_SQL,
    "fetch_order": crawl_sql.FETCH_ORDER_SQL,
    "request_urls": crawl_sql.REQUEST_URLS_SQL,
    "collect_ladder_names": crawl_sql.COLLECT_LADDER_NAMES_SQL,
    "resolve_player_ids": crawl_sql.RESOLVE_PLAYER_IDS_SQL,
    "expand_match_ids": crawl_sql.EXPAND_MATCH_IDS_SQL,
    "accept_match_payloads": crawl_sql.ACCEPT_MATCH_PAYLOADS_SQL,
    "compact_matches": crawl_sql.COMPACT_MATCHES_SQL,
    "crawl_to_corpus": crawl_sql.CRAWL_TO_CORPUS_SQL,
    "bootstrap_sample": crawl_sql.BOOTSTRAP_SAMPLE_SQL,
    "bootstrap_warehouse": warehouse_sql.BOOTSTRAP_WAREHOUSE_SQL,
    "ingest_match_files": warehouse_sql.INGEST_MATCH_FILES_SQL,
    "merge_champion_counters": warehouse_sql.MERGE_CHAMPION_COUNTERS_SQL,
    "merge_item_counts": warehouse_sql.MERGE_ITEM_COUNTS_SQL,
    "warehouse_text_export": warehouse_sql.WAREHOUSE_TEXT_EXPORT_SQL,
    "export_matches_jsonl": warehouse_sql.EXPORT_MATCHES_JSONL_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_sf001(spark, sf001, name):
    assert diff(getattr(jobs, name)(spark, sf001), duck(sf001), CASES[name]) == ""


@pytest.mark.parametrize("name", ["scan_matches", "match_count_per_file", "champion_stats", "item_counts",
                                  "item_champion_synergy", "item_class_synergy", "suggested_items",
                                  "match_facts", "champion_pair_win_rates", "play_sessions", "win_rate_cube", "bootstrap_sample", "uncatalogued_champions",
                                  "ledger_audit", "catalog_class_changes", "retry_backlog",
                                  "pending_keys", "crawl_to_corpus", "ingest_match_files"])
def test_matches_sql_odd(spark, odd, name):
    assert diff(getattr(jobs, name)(spark, odd), duck(odd), CASES[name]) == ""
