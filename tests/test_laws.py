"""Laws the counters obey, plan shapes, and stability of the seeded draw."""

from __future__ import annotations

import contextlib
import io

import pytest

from draftlens import jobs
from draftlens.operators import counters
from draftlens.schemas import COUNTER_MATCH
from draftlens.sources import corpus
from draftlens.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_counter_laws(spark, sf001):
    champs = jobs.champion_stats(spark, sf001).collect()
    assert all(r.duo <= r.pick for r in champs if r.pick is not None)
    assert all(r.win <= r.ban for r in champs if r.ban is not None)
    participants = jobs.flatten_participants(spark, sf001).count()
    assert sum(r.pick for r in champs if r.pick is not None) == participants
    slots = sum(r.pick for r in jobs.item_counts(spark, sf001).collect())
    assert slots == 7 * participants


@pytest.mark.parametrize("name", ["champion_stats", "item_counts", "pick_counts", "champion_win_rates",
                                  "champion_trend_by_patch", "role_mix", "uncatalogued_champions", "ledger_audit",
                                  "player_champion_stats", "champion_pair_win_rates", "duplicate_match_lines",
                                  "match_count_per_file", "late_arrivals", "unknown_items", "item_win_rates",
                                  "champion_matchups", "approx_game_duration_quantiles", "bootstrap_sample",
                                  "queue_summary"])
def test_corpus_is_scanned_and_parsed_once(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert text.count("match_lines.parquet]") == 1
    line_parses = [row for row in text.splitlines() if "from_json(" in row and ", line#" in row]
    assert len(line_parses) == 1


@pytest.mark.parametrize("name", ["champion_stats", "item_class_synergy", "champion_pair_win_rates", "retry_backlog",
                                  "pending_keys", "fetch_order", "player_champion_stats"])
def test_no_python_in_plans(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_draw_is_stable_under_repartitioning(spark, sf001):
    before = sorted(tuple(r) for r in jobs.suggested_champions(spark, sf001).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = sorted(tuple(r) for r in jobs.suggested_champions(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
    other = sorted(tuple(r) for r in jobs.suggested_champions(spark, sf001, seed="7").collect())
    assert len(other) == len(before) == 4



def test_window_form_equals_full_join(spark, odd):
    rows = counters.counter_rows(corpus.matches(read_table(spark, odd, "match_lines"), COUNTER_MATCH), items=False)
    by_window = counters.counters_from_rows(rows)
    by_join = counters.champion_counters(counters.picks_from_rows(rows), counters.bans_from_rows(rows))
    assert sorted(map(tuple, by_window.collect()), key=repr) == sorted(map(tuple, by_join.collect()), key=repr)
