"""The match corpus: JSON Lines files stored as rows ``(file_name, line_no, line)``.

A line is a *match* when it is a JSON object with an integer ``gameId``. Other
lines are quarantined with a reason: ``blank`` (empty or white space only),
``malformed`` (not JSON, truncated JSON) or ``not_a_match`` (JSON, but not an
object with an integer ``gameId``, such as an error body).

Rows equal in ``(file_name, line_no)`` are copies of one line, so each such key
counts once. Deduplication is the one shuffle every corpus job pays; it runs
after the lines are parsed into the narrow struct a job needs, so the shuffle
carries a few ids and names per match rather than the whole JSON text. The
result is hash-partitioned on ``(file_name, line_no)``, which later joins on
that key reuse without shuffling the corpus again.

``sample.json`` is a bootstrap sample whose lines copy lines of other files;
jobs that count matches leave it out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from draftlens import workspace
from draftlens.functions.json import enclosed, enclosed_schema, is_blank, is_json, looks_like_object
from draftlens.functions.keys import millis_to_timestamp
from draftlens.schemas import match_schema

SAMPLE_FILE = "sample.json"
LINE_KEY = ["file_name", "line_no"]
MOST_REPEATED = 1_000_000
"""Keys of repeated lines that may be sent to every machine."""

SCAN_SCHEMA = match_schema(top=["gameCreation", "queueId"], participant=[], team=[])


def _without_sample(lines: DataFrame, include_sample: bool) -> DataFrame:
    return lines if include_sample else lines.where(F.col("file_name") != F.lit(SAMPLE_FILE))


def reject_reason(line: Column, game_id: Column) -> Column:
    """NULL for a match line, else ``blank``, ``malformed`` or ``not_a_match``."""
    return (
        F.when(is_blank(line), F.lit("blank"))
        .when(looks_like_object(line) & game_id.isNotNull(), F.lit(None).cast("string"))
        .when(~is_json(line), F.lit("malformed"))
        .otherwise(F.lit("not_a_match"))
    )


def _read_lines(lines: DataFrame, schema: T.StructType, include_sample: bool) -> DataFrame:
    """``file_name, line_no, line, m, ok``: every line parsed once with ``schema``; ``ok`` marks match lines.

    The parsed value comes out of a one-row generator: Catalyst does not push
    a filter on generated columns below the generator, so it cannot copy the
    JSON parse into the filter and parse each line twice.
    """
    parsed = _without_sample(lines, include_sample).select(
        "file_name",
        "line_no",
        "line",
        F.inline(F.array(F.struct(
            F.from_json(enclosed(F.col("line")), enclosed_schema(schema)).alias("whole"),
            looks_like_object(F.col("line")).alias("shaped"),
        ))),
    )
    alone = F.coalesce(F.col("shaped") & F.col("whole.closed") & (F.size("whole.value") == 1), F.lit(False))
    found = parsed.withColumn("m", F.when(alone, F.get("whole.value", 0)))
    return found.select("file_name", "line_no", "line", "m", F.col("m.gameId").isNotNull().alias("ok"))


def parse_lines(lines: DataFrame, schema: T.StructType, include_sample: bool = False) -> DataFrame:
    """Parse every line once with ``schema``: ``file_name, line_no, m, ok, rejected``.

    ``ok`` marks match lines; ``rejected`` holds the text of the other lines
    only (NULL for matches), so that a job can quarantine them without reading
    the input again and without carrying the text of valid lines. Copies are
    not removed here; see :func:`matches`.
    """
    return _read_lines(lines, schema, include_sample).select(
        "file_name", "line_no", "m", "ok", F.when(~F.col("ok"), F.col("line")).alias("rejected")
    )


def rejected_rows(parsed: DataFrame, game_id: Column | None = None) -> DataFrame:
    """``file_name, line_no, reason, line`` of the non-match rows of :func:`parse_lines` output.

    ``game_id`` is where the parsed game id sits (``m.gameId`` by default).
    """
    gid = F.col("m.gameId") if game_id is None else game_id
    bad = parsed.where(~F.col("ok"))
    return bad.select(
        "file_name",
        "line_no",
        reject_reason(F.col("rejected"), gid).alias("reason"),
        F.col("rejected").alias("line"),
    )


def matches(lines: DataFrame, schema: T.StructType, include_sample: bool = False) -> DataFrame:
    """Distinct match lines: ``file_name, line_no, m`` with ``m`` typed by ``schema``.

    Invalid lines are dropped before the dedup shuffle, and so is the text.
    """
    parsed = parse_lines(lines, schema, include_sample)
    return each_once(parsed.where("ok").select("file_name", "line_no", "m"))


def first_matches(lines: DataFrame, size: int) -> DataFrame:
    """The first ``size`` match lines in order of file name and line number, as :func:`matches` gives them.

    Only line keys are read to find where enough lines end, and only the lines up to there are parsed. The search
    goes on further when too many of them turn out not to be matches.
    """
    keys, taken = _without_sample(lines, False).select(*LINE_KEY), 2 * size
    while True:
        head = keys.orderBy(*LINE_KEY).limit(taken).agg(F.count(F.lit(1)).alias("n"), F.max(F.struct(*LINE_KEY)).alias("last")).first()
        last = head["last"] or ("", 0)
        until = (F.col("file_name") < last[0]) | ((F.col("file_name") == last[0]) & (F.col("line_no") <= last[1]))
        found = matches(lines.where(until), match_schema()).orderBy(*LINE_KEY).limit(size)
        if head["n"] < taken or found.count() == size:
            return found
        taken *= 4


def each_once(parsed: DataFrame) -> DataFrame:
    """Parsed lines without further copies of a ``(file_name, line_no)``.

    Copies are rare, so looking for them in each task before the shuffle would
    sort every match and remove almost nothing. The rows are dealt out by key
    first and compared once.
    """
    return parsed.repartition(*LINE_KEY).dropDuplicates(LINE_KEY)


def accepted_lines(lines: DataFrame, include_sample: bool = False, copies: bool = True) -> DataFrame:
    """Distinct match lines with their text: ``file_name, line_no, game_id, line``.

    Without ``copies``, the lines are known to be distinct.
    """
    accepted = _read_lines(lines, match_schema(), include_sample).where("ok").select(
        "file_name", "line_no", F.col("m.gameId").alias("game_id"), "line"
    )
    return accepted.dropDuplicates(LINE_KEY) if copies else accepted


def few_copies_removed(lines: DataFrame, most: int = MOST_REPEATED) -> DataFrame | None:
    """The lines without further copies of a ``(file_name, line_no)``, or None if more than ``most`` keys have copies.

    Only copies are shuffled, and stored; the text of all other lines stays where it is read. So each use of the result
    reads ``lines`` once.
    """
    counted = lines.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = workspace.materialize(counted.select(*(F.col(c).alias(f"repeated_{c}") for c in LINE_KEY)), "repeated-lines")
    if repeated.count() > most:
        return None
    same = F.lit(True)
    for c in LINE_KEY:
        same &= F.col(c).eqNullSafe(F.col(f"repeated_{c}"))
    copies = lines.join(F.broadcast(repeated), same).groupBy(repeated.columns).agg(F.min("line").alias("repeated_line"))
    kept = workspace.materialize(copies, "repeated-texts").toDF(*LINE_KEY, "line")
    return lines.join(F.broadcast(repeated), same, "left_anti").select(*LINE_KEY, "line").unionByName(kept)


def scan_fields(distinct: DataFrame, *extra: str) -> DataFrame:
    """Scan columns of distinct match lines ``file_name, line_no, m`` read with :data:`SCAN_SCHEMA`.

    Columns: ``file_name, line_no, game_id, game_creation, queue_id,
    participants, teams`` (array lengths; NULL for a NULL or absent array),
    then the ``extra`` columns of ``distinct``.
    """
    def length(c: str) -> Column:
        n = F.size(F.col(f"m.{c}"))
        return F.when(n >= 0, n).cast("int").alias(c)

    return distinct.select(
        "file_name",
        "line_no",
        F.col("m.gameId").alias("game_id"),
        millis_to_timestamp(F.col("m.gameCreation")).alias("game_creation"),
        F.col("m.queueId").try_cast("int").alias("queue_id"),
        length("participants"),
        length("teams"),
        *extra,
    )


def scan_matches(lines: DataFrame, include_sample: bool = True) -> DataFrame:
    """Valid match lines with the scan schema's fields, each line once (see :func:`scan_fields`)."""
    return scan_fields(matches(lines, SCAN_SCHEMA, include_sample))


def quarantine(lines: DataFrame, include_sample: bool = True) -> DataFrame:
    """Rejected lines, each once: ``file_name, line_no, reason, line``."""
    return rejected_rows(parse_lines(lines, match_schema(), include_sample)).dropDuplicates(LINE_KEY)


def match_count_per_file(lines: DataFrame) -> DataFrame:
    """Per file: distinct lines, valid matches, rejected lines, matches without participants.

    One parse and one shuffle: lines are deduplicated on ``(file_name, line_no)``,
    then counted per file. The per-file aggregate is partial (map-side), so a
    file holding a large share of all lines does not land in one task.
    """
    parsed = parse_lines(lines, match_schema(participant=[]), include_sample=True)
    flags = parsed.select(
        "file_name",
        "line_no",
        "ok",
        (F.coalesce(F.size("m.participants"), F.lit(-1)) <= 0).alias("empty"),
    )
    one = flags.dropDuplicates(LINE_KEY)
    return one.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("ok").alias("matches"),
        (F.count(F.lit(1)) - F.count_if("ok")).alias("rejected"),
        F.count_if(F.col("ok") & F.col("empty")).alias("empty_matches"),
    )
