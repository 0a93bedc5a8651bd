"""Match files and catalog files on disk, read as the tables the jobs work on."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens import workspace


def _name_below(folder: str, path: Column) -> Column:
    """A file's decoded path below ``folder``; the whole path if the folder is not part of it."""
    plain = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    at = F.locate(plain, decoded)
    return F.when(at > 0, F.substring(decoded, at + len(plain), F.length(decoded))).otherwise(decoded)


def read_match_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, line`` of every text file below ``folder``; lines end with a line feed.

    Spark reads a large file in blocks by several tasks, none of which knows
    how many lines come before its block. The lines of each block are counted
    first; a line's number is then its place in its block plus the lines of the
    file's earlier blocks. It does not depend on how the file was cut. Spark may cut
    a file anew each time it is read, so the lines are read once and stored.

    The numbers before each block are stored too: Spark then knows their size
    before it joins, and shuffles the text of all lines only if they are many.
    """
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    read = text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )
    lines = workspace.materialize(read, "match_file_lines")
    blocks = lines.groupBy("path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "path", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("offset")
    )
    numbered = lines.join(workspace.materialize(offsets, "match_file_offsets"), ["path", "block"])
    return numbered.select(
        _name_below(folder, F.col("path")).alias("file_name"),
        (F.col("place") + F.col("offset")).alias("line_no"),
        "line",
    )


def read_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """A catalog table ``version, fetched_at, body`` of one JSON document; its file time stands for the fetch."""
    return spark.read.text(path, wholetext=True).select(
        F.get_json_object("value", "$.version").alias("version"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )
