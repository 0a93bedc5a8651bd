"""Combine a folder of fetched match files, one envelope each, into the corpus.

Files are listed first. Those that a combine ledger names are never opened, so a
run costs what was added since the last one. The others are opened in steps of
``FILES_PER_STEP`` files; each step appends its matches to the corpus and then
records its files in the ledger. A run after a failed one goes on from the step that
failed, whose matches may then be in the corpus twice; jobs over distinct matches
count them once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.functions.json import is_object, json_int
from draftlens.plans.crawl import CrawlWorkspace, envelope_path, parsed_bodies
from draftlens.workspace import read_if_present

FILES_PER_STEP = 100_000
SAMPLE_LINES = 200


def _match_id(path: Column) -> Column:
    """The id that a file is named by; characters that file names cannot hold are percent-encoded."""
    return F.url_decode(F.replace(F.regexp_extract(path, r"([^/]*)\.json$", 1), F.lit("+"), F.lit("%2B")))


def listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, match_id`` of the match files in ``folder``, which are listed but not opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
    return files.select("path", _match_id(F.col("path")).alias("match_id"))


def opened_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``match_id, status, game_id, line, body`` of files, each read whole; ``line`` is the match of an ``added`` file."""
    bodies = spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_name").alias("name"), F.col("value").alias("body"))
    parsed = parsed_bodies(bodies).withColumn("ok", F.coalesce(F.col("is_obj") & is_object(F.col("v"), "$.info"), F.lit(False)))
    return parsed.select(
        _match_id(F.url_decode(F.replace("name", F.lit("+"), F.lit("%2B")))).alias("match_id"),
        F.when(F.col("ok"), F.lit("added")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("ok"), json_int(F.col("v"), "$.info.gameId")).alias("game_id"),
        F.when(F.col("ok"), F.get_json_object("body", "$.info")).alias("line"),
        F.when(~F.col("ok"), F.col("body")).alias("body"),
    )


def _steps(paths: DataFrame) -> Iterator[list[str]]:
    rows = (r.path for r in paths.toLocalIterator())
    while step := list(islice(rows, FILES_PER_STEP)):
        yield step


def combine_folder(ws: CrawlWorkspace, folder: str, combined: DataFrame) -> DataFrame:
    """``match_id, status, game_id`` for every file: ``known``, ``added`` or ``rejected``.

    A file is known if the workspace's combine ledger or ``combined`` (``key``) names it. Rejected files hold no JSON
    object with an ``info`` object. They are quarantined and stay out of the ledger, so later runs open them again.
    """
    spark = ws.spark
    done = ws.keys("data_combiner", "read_file").unionByName(combined.select("key")).select(F.col("key").alias("ledger_path")).distinct()
    files = listed_files(spark, folder).withColumn("ledger_path", envelope_path(F.col("match_id")))
    known = F.col("found").isNotNull()
    listed = ws.stage_table(files.join(done.withColumn("found", F.lit(True)), "ledger_path", "left").select("path", "match_id", known.alias("known")), "listed")
    results = [listed.where("known").select("match_id", F.lit("known").alias("status"), F.lit(None).cast("bigint").alias("game_id"))]
    for paths in _steps(listed.where("NOT known").select("path")):
        opened = ws.stage_table(opened_files(spark, paths), "opened")
        added = opened.where("status = 'added'")
        ws.append_corpus(added)
        opened.where("status = 'rejected'").select("match_id", "body").write.mode("append").parquet(f"{ws.root}/quarantine")
        ws.append_keys(added.select(envelope_path(F.col("match_id"))), "data_combiner", "read_file")
        results.append(opened.select("match_id", "status", "game_id"))
    write_sample(ws)
    return reduce(DataFrame.unionByName, results)


def write_sample(ws: CrawlWorkspace) -> None:
    """Write the first lines of the corpus as its sample, unless there is one; files are opened until there are enough lines."""
    if read_if_present(ws.spark, f"{ws.root}/sample.json", "text") is not None:
        return
    lines = []
    if read_if_present(ws.spark, ws.corpus_folder(), "text") is not None:
        files = ws.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(ws.corpus_folder())
        for file in files.select("path").where("length > 0").orderBy("path").toLocalIterator():
            lines += ws.spark.read.text(file.path).take(SAMPLE_LINES - len(lines))
            if len(lines) == SAMPLE_LINES:
                break
    ws.spark.createDataFrame(lines, "value string").coalesce(1).write.text(f"{ws.root}/sample.json")
