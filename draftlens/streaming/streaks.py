"""Players' losing streaks, kept current while match lines stream in.

Two streams work in a row. The first keeps the counted copy of every match in
state, the one with the smallest ``(file_name, line_no)``, and appends the result of
each of its players whenever a match is new or a better copy arrives. A player whom
only an earlier copy named gets an empty result, which takes the play back. The
second stream keeps each player's plays in state and writes the player's streaks
anew when a result changes, so a match that arrives late lengthens, joins, splits or
removes streaks as if it had come in time.

Both sinks append rows stamped with the micro-batch that made them, and readers take
the newest stamp. A batch replayed after a failure repeats equal rows under its own
stamp and changes nothing.

Lines may come in any order, so no play is ever too old to matter: state holds four
numbers a play and grows with the corpus. On a cluster, use the RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from draftlens.functions.keys import millis_to_timestamp
from draftlens.operators.sessions import SITTING_MATCH
from draftlens.sources import corpus
from draftlens.streaming.streams import run

RESULTS = "puuid string, game_id long, start long, won int, stamp long"
"""``won`` is 1, 0, or -1 for a play that does not count."""
STREAKS = "puuid string, streaks array<struct<first_game_id: long, started: long, last_lost: long, losses: long, over: boolean>>"


def _append(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("stamp", F.lit(batch_id).cast("long")).write.mode("append").parquet(out)

    return write


def results_stream(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append ``RESULTS`` of new and changed matches to ``out``."""
    names = F.transform("m.participants", lambda p: p["puuid"])
    games = corpus.parse_lines(lines, SITTING_MATCH).where("ok").groupBy(F.col("m.gameId").alias("game_id")).agg(
        F.min_by("m", F.struct("file_name", "line_no")).alias("m"), F.collect_set(names).alias("named")
    )
    place = F.array_position(names, F.col("puuid"))  # a player listed twice counts in the first place only
    win = F.when((place > 0) & F.col("m.gameCreation").isNotNull(), F.get("m.participants", place.cast("int") - 1)["win"])
    results = (
        games.withColumn("puuid", F.explode(F.array_distinct(F.flatten("named")))).where(F.col("puuid").isNotNull())
        .select("puuid", "game_id", F.coalesce("m.gameCreation", F.lit(0)).cast("long").alias("start"), F.coalesce(win.cast("int"), F.lit(-1)).alias("won"))
    )
    return run(results.writeStream.outputMode("update").foreachBatch(_append(out)), checkpoint, available_now)


def _runs(games: np.ndarray, starts: np.ndarray, won: np.ndarray, length: int) -> list[dict]:
    """Runs of at least ``length`` lost games of one player."""
    order = np.lexsort((games, starts))
    games, starts, lost = games[order], starts[order], won[order] == 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], lost, [False]]).astype(int)))
    return [
        {"first_game_id": int(games[a]), "started": int(starts[a]), "last_lost": int(starts[b - 1]), "losses": int(b - a), "over": bool(b < len(lost))}
        for a, b in edges.reshape(-1, 2) if b - a >= length
    ]


def streaks_stream(
    spark: SparkSession, results: str, out: str, checkpoint: str, length: int = 3, available_now: bool = True
) -> StreamingQuery:
    """Append the streaks of every player with a new result in the folder ``results`` to ``out``."""
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        columns = ["game_id", "stamp", "start", "won"]
        known = [np.array(state.get, np.int64).reshape(4, -1)] if state.exists else []
        plays = np.concatenate([*known, *(batch[columns].to_numpy(np.int64).T for batch in batches)], axis=1)
        plays = plays[:, np.lexsort((plays[1], plays[0]))]
        plays = plays[:, np.append(plays[0, 1:] != plays[0, :-1], True)]  # the newest result of each game
        state.update(tuple(row.tolist() for row in plays))
        games, _, starts, won = plays[:, plays[3] >= 0]
        yield pd.DataFrame({"puuid": [key[0]], "streaks": [_runs(games, starts, won, length)]})

    plays = "game_id array<long>, stamp array<long>, start array<long>, won array<long>"
    changed = spark.readStream.schema(RESULTS).parquet(results).groupBy("puuid").applyInPandasWithState(
        update, STREAKS, plays, "update", GroupStateTimeout.NoTimeout
    )
    return run(changed.writeStream.outputMode("update").foreachBatch(_append(out)), checkpoint, available_now)


def losing_streaks(spark: SparkSession, out: str) -> DataFrame:
    """``puuid, first_game_id, started, last_lost, losses, over``: the streaks in ``out`` as they stand now."""
    newest = spark.read.schema(f"{STREAKS}, stamp long").parquet(out).groupBy("puuid").agg(F.max_by("streaks", "stamp").alias("streaks"))
    return newest.select("puuid", F.inline("streaks")).select(
        "puuid", "first_game_id", millis_to_timestamp(F.col("started")).alias("started"),
        millis_to_timestamp(F.col("last_lost")).alias("last_lost"), "losses", "over",
    )
