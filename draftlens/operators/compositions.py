"""How mixes of champion classes fare, each match classed by the catalog in force when it was played."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.functions.keys import millis_to_timestamp
from draftlens.functions.ratios import rate
from draftlens.schemas import match_schema
from draftlens.sources import catalogs

TEAM_MATCH = match_schema(top=["gameCreation"], participant=["championId", "teamId", "win"])
UNKNOWN = "Unknown"


def _fetches(catalog: DataFrame) -> Column:
    """All catalogs' times and versions, in order."""
    dated = catalog.where(F.col("fetched_at").isNotNull())
    return dated.agg(F.sort_array(F.collect_list(F.struct("fetched_at", "version")))).scalar()


def _version_in_force(fetches: str, at: str) -> Column:
    """Version fetched last before ``at``, else the one fetched first; ties go to the greatest version."""
    before = F.filter(fetches, lambda f: f["fetched_at"] <= F.col(at))
    first = F.filter(fetches, lambda f: f["fetched_at"] == F.get(fetches, 0)["fetched_at"])
    found = F.when(F.size(before) > 0, before).otherwise(first)
    return F.get(found, F.size(found) - 1)["version"]


def _classes_by_version(catalog: DataFrame) -> Column:
    """Version to champion id to first class. An id with several labels takes that of the first one."""
    entries = catalogs.champion_catalog_entries(catalog).where(F.col("version").isNotNull())
    one = entries.groupBy("version", "id").agg(F.min_by("class1", "label").alias("class1"))
    per_version = one.groupBy("version").agg(
        F.map_from_entries(F.collect_list(F.struct("id", "class1"))).alias("classes")
    )
    return per_version.agg(F.map_from_entries(F.collect_list(F.struct("version", "classes")))).scalar()


def team_composition_win_rates(distinct: DataFrame, catalog: DataFrame) -> DataFrame:
    """``classes, games, wins, win_rate`` per sorted list of a team's champion classes.

    A team is the participants of one match with the same ``teamId``. It won if
    one of them did. Champions the catalog in force does not class count as
    ``Unknown``. The catalogs, a few hundred entries that do not grow with the
    corpus, are looked up inside each match row, so only counts are shuffled.
    """
    played = distinct.select(
        F.coalesce(F.col("m.participants"), F.array()).alias("people"),
        millis_to_timestamp(F.col("m.gameCreation")).alias("at"),
        _fetches(catalog).alias("fetches"),
    ).select("people", _version_in_force("fetches", "at").alias("version"))
    classed = played.select("people", F.try_element_at(_classes_by_version(catalog), F.col("version")).alias("known"))
    team_ids = F.array_distinct(F.filter(F.transform("people", lambda p: p["teamId"]), lambda t: t.isNotNull()))
    members = classed.select("people", "known", F.explode(team_ids).alias("team")).select(
        "known", F.filter("people", lambda p: p["teamId"] == F.col("team")).alias("team")
    )
    teams = members.select(
        F.sort_array(
            F.transform("team", lambda p: F.coalesce(F.try_element_at(F.col("known"), p["championId"]), F.lit(UNKNOWN)))
        ).alias("classes"),
        F.exists("team", lambda p: F.coalesce(p["win"], F.lit(False))).alias("won"),
    )
    counts = teams.groupBy("classes").agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
    return counts.withColumn("win_rate", rate(F.col("wins"), F.col("games")))
