"""Spread documents over shards of equal bytes and keep linked documents together: balanced label propagation.

Documents of equal text are linked. Every document starts in a shard drawn from
its id. Then rounds of joins move linked documents towards their neighbours: each
link group asks for the shard that holds most of it among those with room for all of
it, or, if there is none, for as much of the emptiest shards as it takes. A shard
grants what it has room for, the largest requests first, and groups turned down ask
again with the room that is left. The rounds end when nothing moves. As all documents
of a group are linked with each other and start apart by chance, rounds work on the
number of its documents in each shard, one row a group.

A shard's room is its quota, its equal part of all bytes. Other documents even out
the rest: what a shard holds beyond its quota, small documents first, fills the gaps
of the others. Shard sizes then differ by about the size of the small documents at
the cuts. Members of a group that no shard had room for are placed with them.

Defined results: a NULL text has size 1 and is linked with other NULL texts,
not with empty ones. Repeated rows are placed one by one. Fewer documents than
shards leave shards empty, and no documents give no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens import workspace
from draftlens.llm.running import running_total

_BLOCK_BITS = 13


def _loads(rows: DataFrame, shards: int) -> list[int]:
    found = {r["shard"]: r["bytes"] for r in rows.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def _requests(groups: DataFrame, room: list[float]) -> DataFrame:
    """``link, size, left, votes, shard, taken``: how many documents each group would move to which shards."""
    wanted = F.transform(F.lit(room), lambda r, s: F.struct(
        (r >= F.col("left") * F.col("size")).alias("fits"),
        F.when(r >= F.col("left") * F.col("size"), F.coalesce(F.get(F.col("votes"), s), F.lit(0)).cast("double")).otherwise(r).alias("pull"),
        F.xxhash64("link", s).alias("tie"),
        s.cast("int").alias("shard"),
        F.floor(r / F.col("size")).cast("long").alias("most"),
    ))
    ranked = groups.withColumn("wanted", F.reverse(F.array_sort(wanted)))
    parts = F.transform("wanted", lambda w, i: F.struct(w["shard"].alias("shard"), F.least(
        w["most"], F.col("left") - F.aggregate(F.slice("wanted", F.lit(1), i), F.lit(0).cast("long"), lambda n, x: n + x["most"])
    ).alias("taken")))
    return ranked.select("link", "size", "left", "votes", F.inline(F.filter(parts, lambda p: p["taken"] > 0)))


def _settle(groups: DataFrame, shards: int, quota: float) -> DataFrame:
    """``link, size, homes, ends``: the shards that each group moves to, and how many of its documents lie up to each."""
    room, rounds = [quota] * shards, []
    while True:
        asked = F.col("taken") * F.col("size")
        largest_first = F.shiftleft(63 - F.floor(F.log2(asked.cast("double"))).cast("long"), 57)
        asking = _requests(groups, room).withColumn("order", largest_first.bitwiseOR(F.shiftrightunsigned(F.xxhash64("link", "shard"), 7)))
        answered = running_total(asking, "shard", "order", asked, "before", _BLOCK_BITS)
        granted = F.col("before") + asked <= F.get(F.lit(room), F.col("shard"))
        answered = workspace.materialize(answered.withColumn("granted", granted).drop("order", "before"), "shard-round")
        moved = {r["shard"]: r["bytes"] for r in answered.where("granted").groupBy("shard").agg(F.sum(asked).alias("bytes")).collect()}
        rounds.append(answered.where("granted").select("link", "size", F.struct(F.lit(len(rounds)).alias("round"), "shard", "taken").alias("part")))
        if not moved:
            break
        room = [r - moved.get(s, 0) for s, r in enumerate(room)]
        left = F.first("left") - F.sum(F.when(F.col("granted"), F.col("taken")).otherwise(0))
        groups = answered.groupBy("link", "size").agg(left.alias("left"), F.first("votes").alias("votes")).where("left > 0")
    parts = reduce(DataFrame.unionByName, rounds).groupBy("link", "size").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    taken = F.transform("parts", lambda p, i: F.aggregate(F.slice("parts", F.lit(1), i + 1), F.lit(0).cast("long"), lambda n, x: n + x["taken"]))
    return parts.select("link", "size", F.col("parts.shard").alias("homes"), taken.alias("ends"))


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``; ``size`` is the text's UTF-8 bytes plus 1, slots count from 0."""
    text = F.col("text").cast("string")
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.when(text.isNull(), F.lit(0)).otherwise(F.xxhash64(text, F.lit(seed))).alias("link"),
        F.xxhash64(F.lit(seed), "doc_id", text).alias("draw"),
    ).withColumn("shard", F.pmod("draw", F.lit(shards)).cast("int"))
    sized = workspace.materialize(sized, "shard-sizes")
    total = sized.agg(F.sum("size")).first()[0] or 0
    quota = total / shards
    votes = workspace.materialize(sized.groupBy("link", "size", "shard").agg(F.count(F.lit(1)).alias("votes")), "shard-votes")
    by_shard = F.map_from_entries(F.collect_list(F.struct("shard", "votes")))
    groups = votes.groupBy("link", "size").agg(
        F.sum("votes").alias("left"), F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.element_at(by_shard, s)).alias("votes")
    ).where("left > 1")
    homes = votes.select("link", "size", "shard").join(_settle(groups, shards, quota), ["link", "size"])
    housed = workspace.materialize(sized.join(homes, ["link", "size", "shard"], "left"), "shard-homes")
    several = F.coalesce(F.size("homes") > 1, F.lit(False))
    divided = running_total(housed.where(several), "link", "draw", F.lit(1), "rank")
    home = F.get("homes", F.size(F.filter("ends", lambda end: end <= F.col("rank"))))
    housed = divided.withColumn("home", home).drop("rank").unionByName(housed.where(~several).withColumn("home", F.get("homes", F.lit(0))))
    # Moved groups first, within the quota, then other documents from large to small: what lies beyond it is small.
    bits = F.least(F.floor(F.log2(F.col("size").cast("double"))), F.lit(31)).cast("long")
    by_size = F.shiftleft(F.lit(31).cast("long") - bits, 57).bitwiseOR(F.shiftrightunsigned("draw", 7))
    place = F.when(F.col("home").isNotNull(), F.shiftrightunsigned("draw", 1).bitwiseOR(F.lit(-(1 << 63)))).otherwise(by_size)
    columns = ["doc_id", "size", "text_crc32", "shard", "draw"]
    placed = workspace.materialize(
        housed.withColumn("place", place).withColumn("shard", F.coalesce("home", "shard")).select(*columns, "place"), "shard-places"
    )
    over = workspace.materialize(
        running_total(placed, "shard", "place", F.col("size"), "before", _BLOCK_BITS)
        .withColumn("spare", F.col("before") + F.col("size") / 2 > quota),
        "shard-spare",
    )
    gaps = [max(quota - x, 0.0) for x in _loads(over.where("not spare"), shards)]
    ends = [sum(gaps[:s + 1]) for s in range(shards)]
    middle = F.col("line") + F.col("size") / 2
    filled = F.least(
        F.size(F.filter(F.array(*[F.lit(float(e)) for e in ends]), lambda end: end <= middle)), F.lit(shards - 1)
    )
    spare = running_total(
        over.where("spare").withColumn("all", F.lit(0)), "all", "place", F.col("size"), "line", _BLOCK_BITS
    ).withColumn("shard", filled.cast("int"))
    final = workspace.materialize(over.where("not spare").select(*columns).unionByName(spare.select(*columns)), "shards")
    return running_total(final, "shard", "draw", F.lit(1), "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")
    )
