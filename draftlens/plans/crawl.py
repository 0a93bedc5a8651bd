"""The crawl, ladder to corpus, as Spark jobs over already-fetched responses.

Fetching itself (HTTP, API keys, rate limits) happens outside; each stage
here reads the responses of its requests and decides, in bulk, what
succeeded, what to ask next and what to record as done:

1. ladder responses -> summoner names (a new key list);
2. summoner responses -> puuids (a key list; resolved names join the name ledger);
3. match-id responses -> match ids (a key list; expanded puuids join the puuid ledger);
4. match responses -> one accepted envelope per match id (stored once; ids join the match ledger);
5. accepted envelopes not yet combined -> ``info`` lines appended to the corpus
   (their paths join the combine ledger).

Key lists and ledgers are text folders under a crawl workspace; each run adds
new files and never rewrites old ones. "First success" always means the row
with the lowest ``(attempt, fetched_at)`` among successes, found with
``min_by`` in one grouped aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from draftlens.functions.json import has_top_level, is_array, is_object, json_int, json_string, with_parsed_json
from draftlens.functions.keys import draw_key
from draftlens.operators.ranking import hash_order_positions
from draftlens.schemas import LADDER
from draftlens.workspace import read_if_present

DEFAULT_SEED = "42"


def parsed_bodies(responses: DataFrame) -> DataFrame:
    """Responses with the parsed body ``v`` and whether it is an object or an array."""
    with_v = with_parsed_json(responses, "body")
    return with_v.withColumn("is_obj", is_object(F.col("v"))).withColumn("is_arr", is_array(F.col("v")))


def _first_success(ok: DataFrame, key: str, value) -> DataFrame:
    return ok.groupBy(key).agg(F.min_by(value, F.struct("attempt", "fetched_at")).alias("first"))


def collect_ladder_names(api: DataFrame) -> DataFrame:
    """``summonerName, tier``: every entry of every successful ladder response, repeats kept."""
    ladders = parsed_bodies(api.where(F.col("stage") == "ladder"))
    ok = ladders.where(
        F.col("is_obj") & ~has_top_level(F.col("v"), "status") & is_array(F.col("v"), "$.entries")
    )
    doc = ok.select(F.from_json("body", LADDER).alias("d"))
    return doc.select(F.col("d.tier").alias("tier"), F.explode("d.entries").alias("e")).select(
        F.col("e.summonerName").alias("summonerName"), "tier"
    )


def resolve_player_ids(api: DataFrame, names: DataFrame) -> DataFrame:
    """``summonerName, puuid`` from each listed name's first successful summoner response.

    Names with only errors, or never requested, give no row and stay pending.
    """
    wanted = names.select(F.col("summonerName").alias("request_key")).where(F.col("request_key").isNotNull()).distinct()
    summoner = parsed_bodies(api.where(F.col("stage") == "summoner").join(wanted, "request_key", "left_semi"))
    ok = summoner.where(
        F.col("is_obj") & ~has_top_level(F.col("v"), "status") & json_string(F.col("v"), "$.puuid").isNotNull()
    ).withColumn("puuid", json_string(F.col("v"), "$.puuid"))
    first = _first_success(ok, "request_key", F.col("puuid"))
    return first.select(F.col("request_key").alias("summonerName"), F.col("first").alias("puuid"))


def match_id_lists(api: DataFrame, players: DataFrame, max_attempt: int = 2) -> DataFrame:
    """``puuid, match_ids``: the list of each player's first successful history request, empty lists included.

    Only attempts 1..``max_attempt`` count; a body succeeds when it is a JSON array.
    """
    wanted = players.select(F.col("puuid").alias("request_key")).where(F.col("request_key").isNotNull()).distinct()
    hist = parsed_bodies(
        api.where((F.col("stage") == "match_ids") & F.col("attempt").between(1, max_attempt)).join(
            wanted, "request_key", "left_semi"
        )
    )
    first = _first_success(hist.where(F.col("is_arr")), "request_key", F.col("body"))
    return first.select(
        F.col("request_key").alias("puuid"), F.from_json("first", T.ArrayType(T.StringType())).alias("match_ids")
    )


def expand_match_ids(api: DataFrame, players: DataFrame, max_attempt: int = 2) -> DataFrame:
    """``puuid, match_id``: the ids that :func:`match_id_lists` finds, one row each."""
    return match_id_lists(api, players, max_attempt).select("puuid", F.explode("match_ids").alias("match_id"))


def accepted_envelopes(matches: DataFrame) -> DataFrame:
    """``match_id, attempt, fetched_at, body, game_id``: the first success per requested match id.

    A success is a JSON object with an ``info`` object and no top-level status.
    """
    parsed = parsed_bodies(matches)
    ok = parsed.where(
        F.col("is_obj") & ~has_top_level(F.col("v"), "status") & is_object(F.col("v"), "$.info")
    ).withColumn("game_id", json_int(F.col("v"), "$.info.gameId"))
    first = _first_success(ok, "request_key", F.struct("attempt", "fetched_at", "body", "game_id"))
    return first.select(
        F.col("request_key").alias("match_id"),
        "first.attempt",
        "first.fetched_at",
        "first.body",
        "first.game_id",
    )


def envelope_path(match_id) -> F.Column:
    """Combine-ledger path of an envelope: ``../match_data/<match id>.json``."""
    return F.concat(F.lit("../match_data/"), match_id, F.lit(".json"))


def compact_matches(envelopes: DataFrame, combined: DataFrame) -> DataFrame:
    """``match_id, line``: the ``info`` JSON of every accepted envelope not yet combined."""
    done = combined.select(F.col("key").alias("_path")).distinct()
    fresh = envelopes.withColumn("_path", envelope_path(F.col("match_id"))).join(done, "_path", "left_anti")
    return fresh.select("match_id", F.get_json_object("body", "$.info").alias("line"))


def fetch_order(pending_match_ids: DataFrame, seed: str = DEFAULT_SEED) -> DataFrame:
    """``match_id, position``: pending ids in a seeded, reproducible random order."""
    keyed = pending_match_ids.select(F.col("key").alias("match_id")).withColumn(
        "_draw", draw_key(seed, F.col("match_id"))
    )
    return hash_order_positions(keyed, "_draw", "match_id").select("match_id", "position")


def request_urls(pending: DataFrame, base: str, platform: str = "BR1", region: str = "americas") -> DataFrame:
    """``stage, key, url``: the request address of every pending key; keys are not escaped."""
    host = base.strip("/")
    url = (
        F.when(
            F.col("stage") == "names",
            F.concat(F.lit(f"https://{platform.lower()}.{host}/summoner/v4/summoners/by-name/"), F.col("key")),
        )
        .when(
            F.col("stage") == "puuid",
            F.concat(
                F.lit(f"https://{region}.{host}/match/v5/matches/by-puuid/"),
                F.col("key"),
                F.lit("/ids?start=0&count=100"),
            ),
        )
        .when(F.col("stage") == "match", F.concat(F.lit(f"https://{region}.{host}/match/v5/matches/"), F.col("key")))
    )
    return pending.select("stage", "key", url.alias("url"))


def corpus_status(
    expanded: DataFrame, accepted: DataFrame, matches: DataFrame, corpus_game_ids: DataFrame, platform: str = "BR1"
) -> DataFrame:
    """``match_id, listed_by, status`` for every listed match id.

    Status, first that applies: ``in_corpus`` (its game is on a corpus line),
    ``fetched`` (an envelope was accepted), ``failed`` (requested, never
    accepted), else ``pending``.
    """
    listed = expanded.groupBy("match_id").agg(F.countDistinct("puuid").alias("listed_by"))
    prefix = f"{platform}_"
    with_game = listed.withColumn(
        "_gid", F.when(F.col("match_id").startswith(prefix), F.substring(F.col("match_id"), len(prefix) + 1, 1 << 30))
    )
    in_corpus = corpus_game_ids.select(F.col("game_id").cast("string").alias("_gid"), F.lit(True).alias("_in")).distinct()
    fetched = accepted.select("match_id", F.lit(True).alias("_fetched"))
    tried = matches.select(F.col("request_key").alias("match_id")).distinct().withColumn("_tried", F.lit(True))
    joined = (
        with_game.join(in_corpus, "_gid", "left")
        .join(fetched, "match_id", "left")
        .join(tried, "match_id", "left")
    )
    status = (
        F.when(F.col("_in"), F.lit("in_corpus"))
        .when(F.col("_fetched"), F.lit("fetched"))
        .when(F.col("_tried"), F.lit("failed"))
        .otherwise(F.lit("pending"))
    )
    return joined.select("match_id", "listed_by", status.alias("status"))


class CrawlWorkspace:
    """Key lists, ledgers, the envelope store and the corpus of one crawl, under ``root``.

    Every write adds files; nothing is rewritten, so a stage that fails can be
    rerun and its ledger still tells what was done.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def _stamp() -> str:
        return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")

    def append_keys(self, keys: DataFrame, folder: str, stem: str) -> str:
        """Write a new key file set ``<folder>/<stem>-<time>``, one key per line."""
        path = f"{self.root}/{folder}/{stem}-{self._stamp()}"
        keys.toDF("value").select(F.col("value").cast("string")).write.text(path)
        return path

    def keys(self, folder: str, stem: str) -> DataFrame:
        """Every key written under ``<folder>/<stem>-*`` (empty when none)."""
        found = read_if_present(self.spark, f"{self.root}/{folder}/{stem}-*", "text")
        if found is None:
            return self.spark.createDataFrame([], "key string")
        return found.select(F.col("value").alias("key"))

    def store_envelopes(self, envelopes: DataFrame) -> None:
        """Add the envelopes whose match id the store lacks; a stored envelope is never replaced."""
        store = f"{self.root}/match_data"
        existing = read_if_present(self.spark, store)
        fresh = envelopes if existing is None else envelopes.join(existing.select("match_id"), "match_id", "left_anti")
        fresh.select("match_id", "body").write.mode("append").parquet(store)

    def envelopes(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/match_data")

    def stage_table(self, df: DataFrame, name: str) -> DataFrame:
        """Write a stage's output once as a table of the crawl and read it back for later stages."""
        path = f"{self.root}/stages/{name}-{self._stamp()}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def settled(self, name: str, schema: str) -> DataFrame:
        """Rows that earlier runs settled in table ``name``."""
        found = read_if_present(self.spark, f"{self.root}/settled/{name}", schema=schema)
        return self.spark.createDataFrame([], schema) if found is None else found

    def settle(self, name: str, rows: DataFrame, month: dt.date) -> DataFrame:
        """Add a run's new rows to table ``name`` and return them."""
        new = self.stage_table(rows.withColumn("month", F.lit(month)), name)
        new.write.mode("append").parquet(f"{self.root}/settled/{name}")
        return new

    def combine(self, envelopes: DataFrame, combined: DataFrame | None = None) -> DataFrame:
        """Append the match lines of envelopes that no combine ledger names to the corpus; returns them.

        The ledgers are this workspace's own and, if given, ``combined`` (``key``).
        """
        done = self.keys("data_combiner", "read_file")
        done = done if combined is None else done.unionByName(combined.select("key"))
        fresh = self.stage_table(compact_matches(envelopes, done), "compacted")
        self.append_corpus(fresh)
        self.append_keys(fresh.select(envelope_path(F.col("match_id"))), "data_combiner", "read_file")
        return fresh

    def corpus_folder(self) -> str:
        return f"{self.root}/corpus"

    def append_corpus(self, lines: DataFrame) -> str:
        """Append JSON Lines (column ``line``) to the crawl's corpus folder."""
        path = f"{self.root}/corpus/matches-{self._stamp()}.jsonl"
        lines.select(F.col("line").alias("value")).write.text(path)
        return path


def run_crawl(
    ws: CrawlWorkspace,
    api: DataFrame,
    matches: DataFrame,
    combined: DataFrame,
    corpus_game_ids: DataFrame,
) -> DataFrame:
    """Every stage, ladder to corpus, then the status of each listed match id.

    Each stage's output is written once as a table of the crawl and read back
    by the next stage, so no stage is computed twice; key lists and ledgers
    are appended along the way. ``combined`` is the combine ledger
    (``key``), ``corpus_game_ids`` the game ids already on corpus lines.
    """
    names = ws.stage_table(collect_ladder_names(api), "names")
    ws.append_keys(names.select("summonerName").where(F.col("summonerName").isNotNull()), "names", "names")
    resolved = ws.stage_table(resolve_player_ids(api, names), "resolved")
    ws.append_keys(resolved.select("summonerName"), "names", "read_names")
    ws.append_keys(resolved.select("puuid"), "puuid", "puuid")
    expanded = ws.stage_table(expand_match_ids(api, resolved), "expanded")
    ws.append_keys(expanded.select("puuid").distinct(), "puuid", "read_puuid")
    ws.append_keys(expanded.select("match_id"), "match", "match")
    ws.store_envelopes(accepted_envelopes(matches))
    envelopes = ws.envelopes()
    ws.append_keys(envelopes.select("match_id"), "match", "read_match")
    ws.combine(envelopes, combined)
    return corpus_status(expanded, envelopes.select("match_id"), matches, corpus_game_ids)
