"""Text exports: the 0x01-delimited table format and JSON Lines match files.

The delimited format is the classic warehouse text layout: fields separated
by the byte 0x01, NULL written as ``\\N``, no quoting, one row per line.
Lines are built and split with built-in string functions, so both directions
stay inside the JVM and write or read in parallel, one file per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from draftlens import workspace

FIELD_SEP = "\x01"


class RoundTripMismatch(RuntimeError):
    """Raised when files read back differ from the rows written."""

NULL_TEXT = "\\N"


def to_delimited_lines(df: DataFrame) -> DataFrame:
    """``line``: each row's columns as text, 0x01-separated, NULL as ``\\N``."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)) for c in df.columns]
    return df.select(F.concat_ws(FIELD_SEP, *fields).alias("line"))


def write_delimited(df: DataFrame, path: str) -> None:
    to_delimited_lines(df).write.option("lineSep", "\n").text(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a delimited text folder, typed by ``schema``; ``\\N`` becomes NULL."""
    parts = F.split(F.col("value"), FIELD_SEP, -1)
    cols = [
        F.when(F.get(parts, i) == F.lit(NULL_TEXT), F.lit(None)).otherwise(F.get(parts, i)).cast(f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    return spark.read.option("lineSep", "\n").text(path).select(*cols)


def check_same_rows(source: DataFrame, read_back: DataFrame) -> None:
    """Raise :class:`RoundTripMismatch` unless both hold the same rows, repeats and NULLs included."""
    missing = source.exceptAll(read_back).count()
    extra = read_back.exceptAll(source).count()
    if missing or extra:
        raise RoundTripMismatch(f"{missing} rows missing and {extra} rows extra after the round trip")


def write_json_lines(lines: DataFrame, path: str) -> None:
    """Write each ``line`` (a whole JSON value) as one line, in folders per source file.

    The text is written unchanged, so every field of the match survives,
    including fields no schema of this package knows.
    """
    lines.select(F.col("line").alias("value"), F.col("file_name").alias("source")).write.partitionBy(
        "source"
    ).option("lineSep", "\n").text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line`` of a folder written by :func:`write_json_lines`."""
    return spark.read.schema("value string, source string").option("lineSep", "\n").text(path).select(
        F.col("source").alias("file_name"), F.col("value").alias("line")
    )


def one_line(json_text: Column) -> Column:
    """JSON text without line feeds; valid JSON has them between its parts only."""
    return F.replace(json_text, F.lit("\n"), F.lit(" "))


def check_round_trip(source: DataFrame, read_back: DataFrame) -> DataFrame:
    """The lines read back, with the ``file_name`` and ``line_no`` of the ``source`` lines they are proven equal to.

    Lines are compared by SHA-256 digest and counted per ``(file_name,
    digest)`` on both sides; identical lines of a file are counted per task
    before the shuffle. Any difference raises :class:`RoundTripMismatch`; only
    the number of differing keys reaches the driver.
    """
    key = ["file_name", "digest"]
    digest = F.sha2(F.col("line"), 256).alias("digest")
    numbered = workspace.materialize(source.select("file_name", digest, "line_no"), "line-digests")
    written = numbered.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    back = read_back.select("file_name", digest, "line").groupBy(key).agg(F.count(F.lit(1)).alias("m"), F.min("line").alias("line"))
    differing = written.join(back.drop("line"), key, "full").where(~F.col("n").eqNullSafe(F.col("m"))).count()
    if differing:
        raise RoundTripMismatch(f"{differing} (file, line) groups differ after the round trip")
    return numbered.join(back, key).select("file_name", "line_no", "line")
