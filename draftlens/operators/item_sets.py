"""Items that players hold together, and how often their holders win."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens import workspace
from draftlens.functions.ratios import rate
from draftlens.schemas import ITEM_SLOTS, match_schema

BUILD_MATCH = match_schema(participant=["win", *ITEM_SLOTS])


def _subsets(build: Column, longest: Column) -> Column:
    """All subsets of a sorted list of at most seven items, up to a length."""
    return F.aggregate(
        build,
        F.array(F.array().cast("array<bigint>")),
        lambda found, item: F.concat(
            found,
            F.transform(F.filter(found, lambda s: F.size(s) < longest), lambda s: F.concat(s, F.array(item))),
        ),
    )


def _pairs(builds: DataFrame) -> DataFrame:
    """``first, second, holders, wins`` of all pairs of items in builds."""
    firsts = builds.select("build", "win", F.posexplode("build").alias("at", "first"))
    pairs = firsts.select("win", "first", F.explode(F.slice("build", F.col("at") + 2, len(ITEM_SLOTS))).alias("second"))
    return pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("holders"), F.count_if("win").alias("wins"))


def _trimmed(builds: DataFrame, pairs: DataFrame) -> DataFrame:
    """Builds without the items that are in no frequent set of three; builds that have no such set left are dropped.

    In a frequent set every pair is frequent, so each item of a set of three needs two partners in the build.
    """
    both = pairs.select("first", "second").union(pairs.select("second", "first"))
    partners = both.groupBy("first").agg(F.collect_list("second").alias("partners"))
    table = F.broadcast(partners.agg(F.map_from_entries(F.collect_list(F.struct("first", "partners"))).alias("partners")))
    kept = F.filter("build", lambda i: F.size(F.array_intersect("build", F.element_at("partners", i))) >= 2)
    return builds.crossJoin(table).select(kept.alias("build"), "win").where(F.size("build") >= 3)


def frequent_item_sets(distinct: DataFrame, min_support: float = 0.005) -> DataFrame:
    """``items, holders, support, wins, win_rate`` per set of two or more items in enough builds.

    A build is the set of a participant's items; empty builds are left out. Pairs
    are counted directly; at most ``21 / min_support`` of them are frequent, however
    large the corpus. They tell which items of a build can be in a larger set.
    FP-growth finds the larger sets in what is left of the builds: its trees hold
    every different build, so items that cannot matter would make them as large as
    the corpus. A second pass counts holders and winners of these sets: each equal
    build lists its few subsets once.
    """
    slots = F.transform(F.col("m.participants"), lambda p: F.struct(
        F.array_sort(F.array_distinct(F.filter(F.array(*[p[c] for c in ITEM_SLOTS]), lambda i: i != 0))).alias("build"),
        p["win"].alias("win"),
    ))
    held = distinct.select(F.inline(slots)).where(F.size("build") > 0)
    builds = workspace.materialize(held, "builds")
    total = builds.count()
    enough = F.col("holders") / total >= min_support
    pairs = workspace.materialize(_pairs(builds).where(enough), "item_pairs")
    trimmed = workspace.materialize(_trimmed(builds, pairs), "trimmed_builds")

    # A little below the limit, so that rounding loses no set that is exactly at it; the limit is applied below.
    least = min(1.0, min_support * (1 - 1e-12) * total / max(trimmed.count(), 1))
    model = FPGrowth(itemsCol="build", minSupport=least).fit(trimmed.select("build"))
    found = model.freqItemsets.where(F.size("items") > 2).select(F.array_sort("items").alias("items"))
    sets = workspace.materialize(found, "item_sets")

    longest = sets.agg(F.coalesce(F.max(F.size("items")), F.lit(0))).scalar()
    equal = trimmed.groupBy("build").agg(F.count(F.lit(1)).alias("holders"), F.count_if("win").alias("wins"))
    parts = equal.withColumn("longest", longest).select(F.explode(_subsets(F.col("build"), F.col("longest"))).alias("items"), "holders", "wins")
    larger = parts.join(sets, "items").groupBy("items").agg(
        F.sum("holders").alias("holders"), F.sum("wins").alias("wins")
    )
    counts = pairs.select(F.array("first", "second").alias("items"), "holders", "wins").unionByName(larger)
    return counts.where(enough).select(
        "items", "holders", (F.col("holders") / total).alias("support"), "wins", rate(F.col("wins"), F.col("holders")).alias("win_rate")
    )
