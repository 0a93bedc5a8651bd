"""Approximate statistics with bounded error and bounded memory per task.

Each estimate is a mergeable sketch aggregated partially on the map side:
HyperLogLog++ for distinct counts and a quantile summary for percentiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens import workspace
from draftlens.operators.facts import match_participants

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% bound
# is five standard deviations away.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error about 1 / 10000 of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_players_per_champion(distinct: DataFrame) -> DataFrame:
    """``championId, players_est``: estimated distinct puuids per champion."""
    ps = match_participants(distinct).where(F.col("puuid").isNotNull() & F.col("championId").isNotNull())
    return ps.groupBy("championId").agg(
        F.approx_count_distinct("puuid", DISTINCT_RSD).cast("double").alias("players_est")
    )


def approx_game_duration_quantiles(facts: DataFrame) -> DataFrame:
    """``queue_id, matches, p50, p90, p99`` of game durations per queue (NULL queue its own group)."""
    known = facts.where(F.col("game_duration").isNotNull())
    q = known.groupBy("queue_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.percentile_approx("game_duration", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select(
        "queue_id",
        "matches",
        F.get("q", 0).try_cast("int").alias("p50"),
        F.get("q", 1).try_cast("int").alias("p90"),
        F.get("q", 2).try_cast("int").alias("p99"),
    )


def approx_top_items(slots: DataFrame, share: float = 0.01) -> DataFrame:
    """``itemId, slots_est``: items filling at least ``share`` of all non-empty slots.

    Item ids form a small domain, so a hash aggregate reduces each task's
    slots to one counter per item before the shuffle; the counts are then
    exact, which is within any error bound, at the cost of one counter per
    distinct item. The per-item counts are written once to the shared folder;
    the total is a scalar subquery over them, so the slots are counted once.
    """
    held = slots.where(F.col("itemId").isNotNull() & (F.col("itemId") != 0))
    counts = workspace.materialize(held.groupBy("itemId").agg(F.count(F.lit(1)).alias("slots_est")), "item_slots")
    total = counts.agg(F.sum("slots_est")).scalar()
    return counts.where(F.col("slots_est") >= total * F.lit(share))
