"""Player communities: connected components of the played-together graph.

Two players are linked when they appear in the same match. Rather than
emitting every pair of players of a match (quadratic in the roster), the
graph is kept bipartite, players on one side and matches on the other, which
has the same connected components with one edge per participant.

Components are found by min-label propagation: every player starts with its
own puuid as label; each round a match takes the smallest label among its
players, and each player the smallest label among its matches. Labels only
decrease, and a round that changes nothing ends the loop. Each round is a
few joins and grouped minimums (partial on the map side, so a player in a
very large share of matches still merges per task first; a label shared by a
whole component is a hot join key, which adaptive execution splits); the
label table is written to the shared folder every round so lineage stays
short and a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens import workspace

def player_match_edges(participants: DataFrame) -> DataFrame:
    """Distinct ``(game_id, puuid)`` edges for non-NULL puuids."""
    return participants.where(F.col("puuid").isNotNull()).select("game_id", "puuid").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``puuid, community``: the smallest puuid (byte order) of each player's component.

    Each round propagates labels through the matches and then jumps pointers:
    a player whose label is another player takes that player's label too.
    A label is always a player of the same component, so jumping keeps the
    answer, and it halves long chains, so the rounds grow with the logarithm
    of a component's diameter rather than with the diameter. The loop stops
    when a round changes no label; labels only decrease, so it always ends.
    """
    edges = workspace.materialize(edges, "graph-edges")
    labels = workspace.materialize(
        edges.select("puuid").distinct().select("puuid", F.col("puuid").alias("label")), "graph-labels"
    )
    while True:
        per_match = edges.join(labels, "puuid").groupBy("game_id").agg(F.min("label").alias("label"))
        reached = edges.join(per_match, "game_id").groupBy("puuid").agg(F.min("label").alias("label"))
        parent = reached.select(F.col("puuid").alias("label"), F.col("label").alias("parent_label"))
        jumped = reached.join(parent, "label", "left").select(
            "puuid", F.least(F.col("label"), F.coalesce(F.col("parent_label"), F.col("label"))).alias("label")
        )
        updated = workspace.materialize(jumped, "graph-labels")
        changed = updated.join(labels.withColumnRenamed("label", "old"), "puuid").where(
            F.col("label") < F.col("old")
        )
        labels = updated
        if changed.isEmpty():
            return labels.select("puuid", F.col("label").alias("community"))


def player_communities(participants: DataFrame) -> DataFrame:
    """``puuid, community, size`` for every player of the given participants."""
    comps = connected_components(player_match_edges(participants))
    sizes = comps.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "community").select("puuid", "community", "size")
