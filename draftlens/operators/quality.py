"""Data-quality checks over the corpus, the catalogs and the ingest ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions.keys import utc_date_of_millis
from draftlens.operators.counters import counter_rows
from draftlens.operators.flatten import item_slot_rows
from draftlens.schemas import match_schema
from draftlens.sources import corpus

_DATED_FILE = r"^matches/(\d{4}-\d{2}-\d{2})/"


def duplicate_match_lines(lines: DataFrame) -> DataFrame:
    """``game_id, copies, files``: games on two or more accepted lines, sample included.

    ``files`` is the sorted set of file names; ``collect_set`` merges map-side,
    so a game copied very often still reduces to its distinct file names.
    """
    m = corpus.matches(lines, match_schema(), include_sample=True)
    per_game = m.groupBy(F.col("m.gameId").alias("game_id")).agg(
        F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set("file_name")).alias("files")
    )
    return per_game.where(F.col("copies") >= 2)


def late_arrivals(lines: DataFrame, days: int = 30) -> DataFrame:
    """Lines of dated export files that arrived more than ``days`` after the game was played.

    ``file_date`` comes from the ``matches/YYYY-MM-DD/`` folder of the file name;
    ``game_date`` is the UTC date of ``gameCreation``. The prefix test on the
    file name reaches the Parquet scan as a pushed filter; the date pattern is
    checked on what remains.
    """
    dated = lines.where(F.col("file_name").startswith("matches/") & F.col("file_name").rlike(_DATED_FILE))
    m = corpus.matches(dated, match_schema(top=["gameCreation"]), include_sample=True)
    rows = m.select(
        "file_name",
        "line_no",
        F.col("m.gameId").alias("game_id"),
        utc_date_of_millis(F.col("m.gameCreation")).alias("game_date"),
        F.try_to_date(F.regexp_extract("file_name", _DATED_FILE, 1), "yyyy-MM-dd").alias("file_date"),
    ).withColumn("days_late", F.datediff("file_date", "game_date").cast("int"))
    return rows.where(F.col("days_late") > days)


def uncatalogued_champions(matches: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Champion ids picked or really banned that the catalog does not know.

    ``names`` is the sorted set of non-NULL names carried by the id's picks
    (empty if none), ``picks`` and ``bans`` its participant and ban rows. The
    pick and ban counter rows come from one pass over the corpus and are
    folded per id in one more aggregate over those few rows.
    """
    rows = counter_rows(matches, items=False).where(F.col("id").isNotNull())
    per_id = rows.groupBy("id").agg(
        F.collect_set(F.when(F.col("kind") == "pick", F.col("name"))).alias("names"),
        F.sum(F.when(F.col("kind") == "pick", F.col("rows")).otherwise(F.lit(0))).alias("picks"),
        F.sum(F.when(F.col("kind") == "ban", F.col("rows")).otherwise(F.lit(0))).alias("bans"),
    )
    unknown = per_id.join(catalog_ids.select("id"), "id", "left_anti")
    return unknown.select(
        "id",
        F.array_sort("names").alias("names"),
        F.col("picks").cast("bigint").alias("picks"),
        F.col("bans").cast("bigint").alias("bans"),
    )


def unknown_items(matches: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """``itemId, slots, champions`` for held items (not NULL, not 0) the catalog does not list."""
    slots = item_slot_rows(matches).where(F.col("itemId").isNotNull() & (F.col("itemId") != 0))
    unknown = slots.join(catalog_ids.select(F.col("id").alias("itemId")), "itemId", "left_anti")
    return unknown.groupBy("itemId").agg(
        F.count(F.lit(1)).alias("slots"), F.countDistinct("championId").alias("champions")
    )


def ledger_audit(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Per ledger file name: repeats, the recorded count, today's count and whether the file is missing.

    ``recorded`` is the count of the latest ledger row (greatest count on
    ties); ``current`` applies the ingest count rule to the file as it is now.
    Only the ledger's files are read from the corpus (a semi join on names),
    and one aggregate gives both today's count and whether any line exists.
    """
    per_file = ledger.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("times"),
        F.max_by("count", F.struct("ingested_at", "count")).alias("recorded"),
    )
    present = lines.join(per_file.select("file_name"), "file_name", "left_semi")
    parsed = corpus.parse_lines(present, match_schema(), include_sample=True)
    counts = (
        parsed.select("file_name", "line_no", "ok")
        .dropDuplicates(corpus.LINE_KEY)
        .groupBy("file_name")
        .agg(F.count_if("ok").alias("count"))
    )
    return per_file.join(counts, "file_name", "left").select(
        "file_name",
        "times",
        F.col("recorded").cast("int").alias("recorded"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("current"),
        F.col("count").isNull().alias("missing"),
    )


def match_total(ledger: DataFrame) -> DataFrame:
    """One row, ``total``: the sum of ledger counts (NULL for an empty ledger)."""
    return ledger.agg(F.sum("count").cast("bigint").alias("total"))
