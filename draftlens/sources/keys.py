"""The crawler's key lists and ledgers, stored as text lines ``(file_name, line_no, line)``.

Key lists name what to fetch (ladder names, puuids, match ids); ledgers name
what has been fetched. A stage's pending keys are its listed keys that its
ledger does not hold, compared exactly after trailing white space is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.functions.keys import trim_trailing_space

# File-name prefixes of each crawl stage: (stage, key list prefix, ledger prefix).
STAGES = [
    ("names", "names/names-", "names/read_names"),
    ("puuid", "puuid/puuid-", "puuid/read_puuid"),
    ("match", "match/match-", "match/read_match"),
]
COMBINE_LEDGER_PREFIX = "data_combiner/read_file"


def key_list_scan(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, key``: each line with trailing white space removed; empty keys dropped."""
    keyed = lines.select("file_name", "line_no", trim_trailing_space(F.col("line")).alias("key"))
    return keyed.where(F.col("key") != "")


def _role(file_name: Column) -> tuple[Column, Column]:
    stage = F.lit(None).cast("string")
    role = F.lit(None).cast("string")
    for name, list_prefix, ledger_prefix in reversed(STAGES):
        stage = F.when(file_name.startswith(list_prefix) | file_name.startswith(ledger_prefix), F.lit(name)).otherwise(stage)
        role = (
            F.when(file_name.startswith(list_prefix), F.lit("list"))
            .when(file_name.startswith(ledger_prefix), F.lit("ledger"))
            .otherwise(role)
        )
    return stage, role


def pending_keys(keys: DataFrame) -> DataFrame:
    """``stage, key``: distinct listed keys of each stage that its ledger does not hold.

    One pass and one grouped aggregate: a match-id list repeats its earlier ids
    many times, and each task collapses the repeats before anything is shuffled.
    """
    stage, role = _role(F.col("file_name"))
    tagged = keys.select(stage.alias("stage"), role.alias("role"), "key").where(F.col("stage").isNotNull())
    per_key = tagged.groupBy("stage", "key").agg(F.bool_and(F.col("role") == "list").alias("open"))
    return per_key.where("open").select("stage", "key")


def combined_paths(keys: DataFrame) -> DataFrame:
    """``key``: envelope paths already combined into the corpus."""
    return keys.where(F.col("file_name").startswith(COMBINE_LEDGER_PREFIX)).select("key")
