"""Approximate and iterative jobs against exact or brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

from draftlens import jobs
from draftlens.operators.facts_sql import DISTINCT_CTES
from draftlens.operators.counters_sql import ITEM_SLOT_ROWS_SQL
from tests.compare import duck


def test_distinct_players_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).sql(f"""WITH {DISTINCT_CTES}
        SELECT championId, count(DISTINCT puuid) FROM dparts
        WHERE puuid IS NOT NULL AND championId IS NOT NULL GROUP BY 1""").fetchall())
    est = {r.championId: r.players_est for r in jobs.approx_distinct_players_per_champion(spark, sf001).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_duration_quantiles_rank_error(spark, sf001):
    rows = duck(sf001).sql(f"""WITH {DISTINCT_CTES}
        SELECT CAST(json_extract(j, '$.queueId') AS INTEGER), CAST(json_extract(j, '$.gameDuration') AS INTEGER)
        FROM dm WHERE json_extract(j, '$.gameDuration') IS NOT NULL""").fetchall()
    groups = defaultdict(list)
    for q, d in rows:
        groups[q].append(d)
    got = {r.queue_id: r for r in jobs.approx_game_duration_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for q, values in groups.items():
        values.sort()
        n = len(values)
        assert got[q].matches == n
        for frac, v in [(0.5, got[q].p50), (0.9, got[q].p90), (0.99, got[q].p99)]:
            target = math.ceil(frac * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_top_items_bounds(spark, sf001):
    counts = dict(duck(sf001).sql(f"""SELECT itemId, count(*) FROM ({ITEM_SLOT_ROWS_SQL})
        WHERE itemId IS NOT NULL AND itemId <> 0 GROUP BY 1""").fetchall())
    s = sum(counts.values())
    got = {r.itemId: r.slots_est for r in jobs.approx_top_items(spark, sf001).collect()}
    for item, n in counts.items():
        if n >= 0.01 * s:
            assert item in got
        if n < 0.009 * s:
            assert item not in got
    for item, est in got.items():
        assert abs(est - counts[item]) <= 0.001 * s


def test_communities_match_union_find(spark, sf001):
    edges = duck(sf001).sql(f"""WITH {DISTINCT_CTES}
        SELECT DISTINCT game_id, puuid FROM dparts WHERE puuid IS NOT NULL""").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_of_game = {}
    for g, p in edges:
        find(p)
        if g in first_of_game:
            a, b = find(first_of_game[g]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_of_game[g] = p
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    expected = {}
    for ms in members.values():
        low = min(ms)
        for p in ms:
            expected[p] = (low, len(ms))
    got = {r.puuid: (r.community, r.size) for r in jobs.player_communities(spark, sf001).collect()}
    assert got == expected


def test_communities_on_a_long_chain(spark):
    from draftlens.operators import graph

    # made-up players: match k links player k and player k + 1, plus a separate pair
    rows = [(k, f"p{k:03d}") for k in range(80)] + [(k, f"p{k + 1:03d}") for k in range(80)]
    rows += [(1000, "q1"), (1000, "q2"), (1001, None)]
    participants = spark.createDataFrame(rows, "game_id long, puuid string")
    got = {r.puuid: (r.community, r.size) for r in graph.player_communities(participants).collect()}
    expected = {f"p{k:03d}": ("p000", 81) for k in range(81)}
    expected.update({"q1": ("q1", 2), "q2": ("q1", 2)})
    assert got == expected
